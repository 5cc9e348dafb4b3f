"""Load a delivery with row-level validation: quarantine invalid rows and write the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.sql import first_matching_label, first_matching_label_wide
from courtledger.functions.values import birth_year
from courtledger.operators.constraints import (
    Constraint,
    any_violated,
    find_duplicate_keys,
    build_row_constraints,
)
from courtledger.operators.frames import count_row_occurrences
from courtledger.operators.joins import Lookup, join_lookups
from courtledger.parallel import run_in_parallel
from courtledger.schema import SIDES, Field, TableSpec
from courtledger.scratch import Workspace, materialize
from courtledger.seasons import collect_seasons
from courtledger.warehouse.batches import DELIVERED_FIELDS, VERSION_TRANSFORMS
from courtledger.warehouse.database import Warehouse
from courtledger.warehouse.loading import load_rows

# Row-level error categories, in order of precedence.
_ROW_ERROR_KINDS = ("required", "length", "hand", "date")


def quarantine_table(df: DataFrame) -> TableSpec:
    """Return the quarantine table spec: the source columns plus ``outcome``."""
    fields = (*(Field(name, dtype) for name, dtype in df.dtypes), Field("outcome"))
    return TableSpec("quarantine", fields, key=("season",))


def load_with_quarantine(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the input seasons with their valid rows and write the rest to ``quarantine``.

    Returns row counts by season, tournament and outcome.
    """
    spec = quarantine_table(df)
    with Workspace(warehouse.spark, "quarantine") as workspace:
        classified_df = workspace.save(with_outcomes(df, workspace))
        outcomes_df = classified_df.select("season", "tourney_id", "outcome")
        counts_df = materialize(
            count_row_occurrences(outcomes_df, "n_rows"), "outcomes"
        )
        seasons = collect_seasons(counts_df)
        rejected_df = classified_df.filter("outcome != 'loaded'")
        warehouse.create([spec]).table(spec).replace_seasons(rejected_df, seasons)
        valid_df = classified_df.filter("outcome = 'loaded'").drop("outcome")
        load_rows(_nullify_out_of_range_ages(valid_df), warehouse, seasons=seasons)
    return counts_df


def with_outcomes(df: DataFrame, workspace: Workspace) -> DataFrame:
    """Label each row with the first ``outcome`` that applies.

    ``required``, ``length``, ``hand`` and ``date`` are row-level errors. ``conflict`` means one of
    the row's keys has multiple versions among the season's rows without such errors. ``range``
    means a number overflows its column. All other rows are ``loaded``, regardless of age values.
    """
    rules: dict[str, list[Constraint]] = {
        outcome: [] for outcome in (*_ROW_ERROR_KINDS, "range")
    }
    for rule in build_row_constraints(df, DELIVERED_FIELDS):
        rules[_get_rule_outcome(rule)].append(rule)
    error_conditions = {
        outcome: any_violated(rules[outcome]) for outcome in _ROW_ERROR_KINDS
    }

    conflict_lookups = _build_conflict_lookups(
        df.filter(f"NOT ({' OR '.join(error_conditions.values())})"), workspace
    )
    flagged_df = df.selectExpr(
        "*",
        f"{first_matching_label_wide(error_conditions)} AS fault",
        f"{any_violated(rules['range'])} AS too_large",
    )
    outcome_conditions = {
        "conflict": " OR ".join(conflict_lookups),
        "range": "too_large",
        "loaded": "true",
    }
    return join_lookups(flagged_df, *conflict_lookups.values()).selectExpr(
        *df.columns,
        f"coalesce(fault, {first_matching_label(outcome_conditions)}) AS outcome",
    )


def _nullify_out_of_range_ages(df: DataFrame) -> DataFrame:
    """Set ages to null where the derived birth year overflows INT.

    Ages are not stored, so an out-of-range age must not cause its season to be rejected.
    """
    age_columns = [f"{side}_age" for side in SIDES]
    birth_year_exprs = {
        column: f"try_cast({birth_year('season', column)} AS INT)"
        for column in age_columns
    }
    return df.withColumns(
        {
            column: F.expr(f"nvl2({birth_year_exprs[column]}, {column}, NULL)")
            for column in age_columns
        }
    )


def _get_rule_outcome(rule: Constraint) -> str:
    if rule.kind == "type":
        return "date" if rule.column == "tourney_date" else "range"
    return "hand" if rule.kind == "domain" else rule.kind


def _build_conflict_lookups(df: DataFrame, workspace: Workspace) -> dict[str, Lookup]:
    """Return lookups of conflicting keys, indexed by the flag column each lookup adds."""

    def find_conflicting_keys(spec: TableSpec) -> DataFrame:
        duplicate_keys_df = find_duplicate_keys(
            VERSION_TRANSFORMS[spec](df), spec.season_key
        )
        return workspace.save(duplicate_keys_df.drop("n_versions"))

    lookups = {}
    for spec, keys_df in zip(
        VERSION_TRANSFORMS,
        run_in_parallel(df.sparkSession, find_conflicting_keys, VERSION_TRANSFORMS),
        strict=True,
    ):
        for side in SIDES if "player_id" in spec.key else ("match",):
            flag = f"{side}_{spec.name}_disputed"
            side_keys_df = keys_df.withColumnRenamed("player_id", f"{side}_id")
            lookups[flag] = Lookup(
                side_keys_df.selectExpr("*", f"true {flag}"),
                side_keys_df.columns,
                "left",
            )
    return lookups
