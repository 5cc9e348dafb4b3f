"""Data-quality reports that show why and where a delivery would fail validation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtledger.functions.sql import (
    all_not_null,
    first_matching_label,
    literal,
    to_aliased_columns,
    record,
    inline_structs,
)
from courtledger.functions.values import compact_date, stored_length
from courtledger.operators.constraints import (
    any_violated,
    count_by_key,
    find_missing_parents,
    find_duplicate_keys,
    build_row_constraints,
)
from courtledger.operators.frames import (
    count_row_occurrences,
    union_with_labels,
    create_small_dataframe,
)
from courtledger.schema import (
    DIMENSIONS,
    FACTS,
    MATCHES,
    PLAYERS,
    RANKINGS,
    TOURNAMENTS,
)
from courtledger.sides import unpivot_sides
from courtledger.warehouse.batches import DELIVERED_FIELDS, VERSION_TRANSFORMS
from courtledger.warehouse.validation import validated


def find_load_violations(df: DataFrame) -> DataFrame:
    """Dry-run load validation and count violating rows by season, table and rule."""
    with validated(df) as delivery:
        violations = delivery.report.violations
    schema = "season int, table_name string, rule string, n_rows bigint"
    violations_df = create_small_dataframe(df.sparkSession, violations, schema)
    return violations_df.select("table_name", "season", "rule", "n_rows")


def find_primary_key_problems(df: DataFrame) -> DataFrame:
    """Find tournament and player ids that are null or have multiple versions within a season."""
    problems = {
        spec.name: count_by_key(VERSION_TRANSFORMS[spec](df), spec.season_key)
        .toDF("season", "key_value", "n_versions")
        .filter("key_value IS NULL OR n_versions > 1")
        for spec in DIMENSIONS
    }
    return union_with_labels("table_name", problems).selectExpr(
        "table_name",
        "season",
        "key_value",
        "if(key_value IS NULL, 'null_key', 'duplicate_key') AS problem",
        "n_versions",
    )


def find_conflicting_natural_keys(df: DataFrame) -> DataFrame:
    """Find match and ranking keys with conflicting values, ignoring keys that contain nulls."""
    conflicts = {
        spec.name: find_duplicate_keys(
            VERSION_TRANSFORMS[spec](df).filter(all_not_null(spec.key)), spec.key
        )
        for spec in FACTS
    }
    return union_with_labels("table_name", conflicts).select(
        "table_name", *MATCHES.key, "player_id", "n_versions"
    )


def find_missing_required_values(df: DataFrame) -> DataFrame:
    """Count nulls by season and required field, and report the lowest affected match number."""
    field_metrics = (
        record(
            field_name=literal(rule.column),
            n_rows="count(*)",
            n_null=f"count_if({rule.broken})",
            first_match_num=f"min(match_num) FILTER (WHERE {rule.broken})",
        )
        for rule in build_row_constraints(df, DELIVERED_FIELDS)
        if rule.kind == "required"
    )
    return (
        df.groupBy("season")
        .agg(*to_aliased_columns(fields=f"array({', '.join(field_metrics)})"))
        .selectExpr("season", "inline(fields)")
        .selectExpr("*", "n_null = 0 AS passed")
    )


def find_invalid_hands(df: DataFrame) -> DataFrame:
    """Count occurrences of each invalid, non-null hand code by season and player."""
    sides = unpivot_sides(df, ["season"], ["player_id", "hand"]).drop("type")
    rules = [
        rule
        for rule in build_row_constraints(sides, [PLAYERS.field("hand")])
        if rule.kind == "domain"
    ]
    return count_row_occurrences(sides.filter(any_violated(rules)), "n_sides")


def find_length_violations(df: DataFrame) -> DataFrame:
    """Report the full value, length and limit of each string that is too long for its column."""
    max_lengths = {field.name: field.max_length for field in DELIVERED_FIELDS}
    rules = [
        rule
        for rule in build_row_constraints(df, DELIVERED_FIELDS)
        if rule.kind == "length"
    ]
    field_structs = (
        record(
            field_name=literal(rule.column),
            field_value=rule.column,
            actual_length=stored_length(rule.column),
            max_length=str(max_lengths[rule.column]),
        )
        for rule in rules
    )
    candidates_df = df.filter(any_violated(rules)).selectExpr(
        "season", inline_structs(field_structs)
    )
    return count_row_occurrences(
        candidates_df.filter("actual_length > max_length"), "n_rows"
    )


def tournament_date_findings(df: DataFrame) -> DataFrame:
    """Classify each tournament date as ``ok``, ``other_year``, ``invalid`` or ``missing``."""
    status_expr = first_matching_label(
        {
            "missing": "date_text IS NULL",
            "invalid": "start_date IS NULL",
            "other_year": "year(start_date) != season",
            "ok": "true",
        }
    )
    return (
        df.selectExpr("season", "tourney_id", "tourney_date AS date_text")
        .distinct()
        .selectExpr("*", f"{compact_date('date_text')} AS start_date")
        .selectExpr("*", f"{status_expr} AS status")
    )


def find_unmatched_foreign_keys(
    df: DataFrame, tournaments: DataFrame, players: DataFrame
) -> DataFrame:
    """Find foreign keys in delivered matches and rankings with no stored tournament or player."""
    parent_keys = {
        TOURNAMENTS.name: tournaments.select("tourney_id"),
        PLAYERS.name: players.select("player_id"),
    }
    child_tables = {
        MATCHES: df.select(*MATCHES.key, "winner_id", "loser_id"),
        RANKINGS: unpivot_sides(df, ["season", "tourney_id"], ["player_id"]).drop(
            "type"
        ),
    }
    violations = {
        spec.name: find_missing_parents(
            child_df.distinct(),
            spec.foreign_keys,
            parent_keys,
            n_rows="count(*)",
            first_season="min(season)",
        )
        for spec, child_df in child_tables.items()
    }
    return union_with_labels("table_name", violations)
