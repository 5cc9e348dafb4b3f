"""Rebuild a warehouse modified by external tools so that it satisfies all constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from courtledger.functions.sql import (
    first_matching_label,
    first_matching_label_wide,
    literal,
    to_aliased_columns,
    record,
)
from courtledger.operators.constraints import (
    any_violated,
    find_missing_parents,
    find_duplicate_keys,
    build_row_constraints,
)
from courtledger.operators.frames import count_row_occurrences, union_with_labels
from courtledger.operators.joins import Lookup, join_lookups, join_sparse_lookups
from courtledger.parallel import run_in_parallel
from courtledger.quality.stored import check_integrity
from courtledger.schema import DIMENSIONS, FACTS, TABLES, Field, TableSpec
from courtledger.scratch import Workspace
from courtledger.tables import MatchTables
from courtledger.warehouse.database import Warehouse


def rejects_table(spec: TableSpec) -> TableSpec:
    """Return the quarantine spec for a table's rejected rows: original columns plus ``outcome``."""
    fields = (
        *(Field(field.name, field.dtype) for field in spec.fields),
        Field("outcome"),
    )
    return TableSpec(f"quarantined_{spec.name}", fields, key=())


def repair(source: MatchTables, warehouse: Warehouse) -> None:
    """Copy valid rows from ``source`` into an empty ``warehouse`` and quarantine the rest.

    Each row gets the first outcome that applies. A check only sees rows that passed earlier checks:

    ``invalid``: the row has a missing required value, an overlong string or an unknown hand.
    ``repeat``: the row duplicates another, ignoring surrogate keys. The lowest ID passes.
    ``conflict``: another row has the same ID or natural key. All such rows are rejected.
    ``orphan``: the row references a tournament or player that is missing or rejected.
    """
    warehouse.create([*TABLES, *map(rejects_table, TABLES)])
    if not all(warehouse.read(spec).isEmpty() for spec in TABLES):
        raise ValueError(f"The warehouse at {warehouse.folder} is not empty.")

    def rebuild_table(spec: TableSpec) -> None:
        parent_specs = DIMENSIONS if spec.foreign_keys else ()
        parent_ids = {
            parent.name: warehouse.read(parent).select(*parent.key)
            for parent in parent_specs
        }
        with Workspace(warehouse.spark, "repair") as workspace:
            flagged_df = _flag_invalid_and_duplicate_rows(
                source.read(spec), spec, workspace
            )
            classified_df = workspace.save(
                _with_repair_outcome(flagged_df, spec, parent_ids, workspace)
            )
            warehouse.table(spec).append(
                classified_df.filter("outcome IS NULL").drop("outcome")
            )
            warehouse.table(rejects_table(spec)).append(
                classified_df.filter("outcome IS NOT NULL")
            )

    for specs in (DIMENSIONS, FACTS):
        run_in_parallel(warehouse.spark, rebuild_table, specs)
    violations = check_integrity(warehouse).filter("n_rows > 0").collect()
    if violations:
        raise RuntimeError(f"The repaired warehouse still breaks rules: {violations}")


def count_outcomes(warehouse: Warehouse) -> DataFrame:
    """Count rows by table, ID and repair outcome (``kept`` or the rejection reason)."""
    outcomes = {}
    for spec in TABLES:
        row_id_expr = f"string({spec.columns[0]}) AS row_id"
        rejected_df = warehouse.read(rejects_table(spec)).selectExpr(
            row_id_expr, "outcome"
        )
        outcomes[spec.name] = rejected_df.union(
            warehouse.read(spec).selectExpr(row_id_expr, "'kept'")
        )
    return count_row_occurrences(union_with_labels("table_name", outcomes), "n_rows")


def _flag_invalid_and_duplicate_rows(
    df: DataFrame, spec: TableSpec, workspace: Workspace
) -> DataFrame:
    """Add a unique ``number`` to each row and set ``outcome`` for invalid and duplicate rows."""
    invalid_expr = first_matching_label_wide(
        {"invalid": any_violated(build_row_constraints(df, spec.fields))}
    )
    # Adding zero normalises -0.0 to 0.0, so equal values have the same hash.
    value_exprs = {
        f.name: f.name + " + 0D" * (f.dtype == "double") for f in spec.delivered_fields
    }
    numbered_df = workspace.save(
        df.selectExpr(
            "*", "monotonically_increasing_id() AS number", f"{invalid_expr} AS outcome"
        )
    )
    valid_df = numbered_df.filter("outcome IS NULL").selectExpr(
        "*", f"xxhash64({record(**value_exprs)}) hash"
    )
    duplicate_hashes_df = workspace.save(find_duplicate_keys(valid_df, ["hash"]))
    # Only rows with the same hash can be duplicates, so only those are compared in full.
    candidates_df = workspace.save(
        join_sparse_lookups(
            valid_df,
            Lookup(duplicate_hashes_df, ["hash"], "left"),
            spread_by=["number"],
        )
        .filter("n_versions IS NOT NULL")
        .selectExpr(
            f"{spec.columns[0]} AS id", "number", f"{record(**value_exprs)} AS content"
        )
    )
    originals_df = workspace.save(
        candidates_df.groupBy("content").agg(
            *to_aliased_columns(original="min(struct(id, number)).number")
        )
    )
    joined_df = join_lookups(
        candidates_df, Lookup(originals_df, ["content"]), spread_by=["number"]
    )
    duplicates_df = workspace.save(
        joined_df.filter("number != original").selectExpr(
            "number", "'repeat' AS verdict"
        )
    )
    flagged_df = join_sparse_lookups(
        numbered_df, Lookup(duplicates_df, ["number"], "left"), spread_by=["number"]
    )
    outcome_expr = "coalesce(outcome, verdict) AS outcome"
    return workspace.supersede(
        numbered_df, flagged_df.selectExpr(*spec.columns, "number", outcome_expr)
    )


def _with_repair_outcome(
    df: DataFrame,
    spec: TableSpec,
    parent_ids: Mapping[str, DataFrame],
    workspace: Workspace,
) -> DataFrame:
    """Return the table's columns plus the final ``outcome``, which is null for valid rows."""
    valid_df = df.filter("outcome IS NULL")
    lookups = []
    conflict_flags, orphan_flags = [], ["false"]
    for key in [spec.key, (spec.surrogate,)] if spec.surrogate else [spec.key]:
        conflict_flags.append(f"{key[0]}_disputed")
        conflicts_df = find_duplicate_keys(valid_df, key).selectExpr(
            *key, f"true AS {conflict_flags[-1]}"
        )
        lookups.append(Lookup(workspace.save(conflicts_df), key, "left"))
    if spec.foreign_keys:
        missing_parents_df = workspace.save(
            find_missing_parents(valid_df, spec.foreign_keys, parent_ids, n="count(*)")
        )
        for column in spec.foreign_keys:
            orphan_flags.append(f"{column.name}_missing")
            missing_ids_df = missing_parents_df.filter(
                f"column_name = {literal(column.name)}"
            )
            flagged_df = missing_ids_df.selectExpr(
                f"missing_id AS {column.name}", f"true AS {orphan_flags[-1]}"
            )
            lookups.append(Lookup(flagged_df, [column.name], "left"))
    outcome_expr = first_matching_label(
        {"conflict": " OR ".join(conflict_flags), "orphan": " OR ".join(orphan_flags)}
    )
    return join_sparse_lookups(df, *lookups, spread_by=["number"]).selectExpr(
        *spec.columns, f"coalesce(outcome, {outcome_expr}) AS outcome"
    )
