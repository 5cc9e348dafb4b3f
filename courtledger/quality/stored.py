"""Warehouse data-quality reports: constraint violations, invalid values and completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtledger.functions.sql import (
    all_not_null,
    matching_labels,
    listed,
    to_aliased_columns,
)
from courtledger.operators.constraints import count_violations
from courtledger.operators.frames import union_with_labels, union_all
from courtledger.operators.joins import Lookup, join_lookups
from courtledger.schema import DIMENSIONS, RANKINGS, STATISTICS, TABLES
from courtledger.sides import unpivot_sides, player_lookup, tournament_lookup
from courtledger.tables import MatchTables

# Comparisons with null pass. `least` skips nulls, so a null cannot mask a negative value.
SERVE_RULES = {
    "negative": f"least({listed(STATISTICS)}) < 0",
    "first_in": "first_serve_in > serve_points",
    "first_won": "first_serve_won > first_serve_in",
    "second_won": "second_serve_won > bigint(serve_points) - first_serve_in",
    "aces": "aces > serve_points",
    "break_points": "break_points_saved > break_points_faced",
}

# Columns that must be non-null for a side to count towards each coverage metric.
_COVERAGE = {
    "n_complete": STATISTICS,
    "n_height_aces": ("aces", "height"),
    "n_first_serve": ("first_serve_in", "first_serve_won"),
    "n_ranked": ("rank",),
}


def check_integrity(tables: MatchTables) -> DataFrame:
    """Count the rows that violate each constraint of each stored table, normally zero.

    Loads enforce the constraints, but other writers can bypass them by writing Parquet directly.
    """
    parent_keys = {
        spec.name: tables.read(spec).select(*spec.key) for spec in DIMENSIONS
    }
    violations = {
        spec.name: count_violations(tables.read(spec), spec, parent_keys)
        for spec in TABLES
    }
    return union_with_labels("table_name", violations)


def find_invalid_statistics(matches: DataFrame) -> DataFrame:
    """Return one row per match, side and violated serve rule."""
    return unpivot_sides(matches, ["match_id"], ["player_id", *STATISTICS]).selectExpr(
        "match_id",
        "type",
        f"explode({matching_labels(SERVE_RULES)}) AS rule_name",
        "player_id",
    )


def coverage(tables: MatchTables) -> DataFrame:
    """Count the sides each study can use, by season and tournament level, with subtotals."""
    sides = unpivot_sides(
        tables.matches, ["match_id", "season", "tourney_id"], ["player_id", *STATISTICS]
    )
    joined_df = join_lookups(
        sides,
        tournament_lookup(tables.tournaments, "tourney_level"),
        player_lookup(tables.players, "height", how="left"),
        Lookup(tables.rankings.select(*RANKINGS.key, "rank"), RANKINGS.key, "left"),
        spread_by=["match_id"],
    )
    count_exprs = {"n_sides": "count(*)"}
    count_exprs |= {
        name: f"count_if({all_not_null(columns)})"
        for name, columns in _COVERAGE.items()
    }
    scope_expr = (
        "CASE grouping_id() WHEN 0 THEN 'level' WHEN 1 THEN 'season' ELSE 'all' END"
    )
    # Pre-aggregate so the rollup does not replicate every input row for each grouping set.
    level_counts_df = joined_df.groupBy("season", "tourney_level").agg(
        *to_aliased_columns(**count_exprs)
    )
    # Add a row of zeros so an empty warehouse still produces a grand total.
    zeros_df = tables.spark.range(1).select(
        *to_aliased_columns(**dict.fromkeys(count_exprs, "0L"))
    )
    return (
        union_all([level_counts_df, zeros_df])
        .rollup("season", "tourney_level")
        .agg(
            *to_aliased_columns(
                scope=scope_expr, **{name: f"sum({name})" for name in count_exprs}
            )
        )
        .filter("n_sides > 0 OR scope = 'all'")
        .select("scope", "season", "tourney_level", *count_exprs)
    )
