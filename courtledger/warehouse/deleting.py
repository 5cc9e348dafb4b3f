"""Delete warehouse rows while preserving referential integrity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from courtledger.functions.sql import first_matching_label, literal
from courtledger.operators.frames import union_with_labels
from courtledger.operators.joins import Lookup, join_lookups
from courtledger.parallel import run_in_parallel
from courtledger.schema import DIMENSIONS, FACTS, PLAYERS, TOURNAMENTS, TableSpec
from courtledger.scratch import materialize
from courtledger.warehouse.database import Warehouse
from courtledger.warehouse.storage import StoredTable

# Maps each dimension to its ``kind`` value in a removal list.
REMOVAL_KINDS = {TOURNAMENTS: "tournament", PLAYERS: "player"}


def delete_season(
    warehouse: Warehouse, season: int, facts: Sequence[TableSpec] = FACTS
) -> None:
    """Delete one season's facts. Other seasons are neither read nor rewritten."""
    run_in_parallel(
        warehouse.spark,
        lambda spec: warehouse.table(spec).delete_seasons([season]),
        facts,
    )


def delete_dependants(
    table: StoredTable, parent_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Delete fact rows that reference ``parent_ids``, a map of parent table name to distinct IDs.

    Returns the deleted rows' IDs and keys, with the first matching foreign key column as ``cause``.
    """
    spec = table.spec
    foreign_keys = [key for key in spec.foreign_keys if key.parent in parent_ids]
    lookups = [
        Lookup(
            parent_ids[key.parent]
            .toDF(key.name)
            .selectExpr("*", f"true AS {key.name}_hit"),
            [key.name],
            "left",
        )
        for key in foreign_keys
    ]
    cause_expr = first_matching_label(
        {key.name: f"{key.name}_hit" for key in foreign_keys}
    )
    to_delete_df = materialize(
        join_lookups(table.read(), *lookups, spread_by=[spec.surrogate])
        .selectExpr(spec.surrogate, *spec.key, f"{cause_expr} AS cause")
        .filter("cause IS NOT NULL"),
        "deleted-facts",
    )
    table.delete_keys(to_delete_df)
    return to_delete_df


def delete_listed(warehouse: Warehouse, removals_df: DataFrame) -> DataFrame:
    """Delete the players and tournaments listed in ``removals_df`` by ``kind`` and ``removed_id``.

    Their matches and rankings are deleted first, so an interrupted run leaves no orphans and is
    safe to retry. Returns one row per deleted row: ``table_name``, ``row_id`` and ``cause``.
    """
    spark = warehouse.spark

    def find_existing_ids(spec: TableSpec) -> tuple[str, DataFrame]:
        table_removals_df = removals_df.filter(f"kind = {literal(REMOVAL_KINDS[spec])}")
        requested_df = table_removals_df.select("removed_id").distinct().toDF(*spec.key)
        existing_df = (
            warehouse.read(spec)
            .select(*spec.key)
            .join(requested_df, list(spec.key), "left_semi")
        )
        return spec.name, materialize(existing_df, "deleted-ids")

    parent_ids = dict(run_in_parallel(spark, find_existing_ids, DIMENSIONS))
    deleted_facts = run_in_parallel(
        spark, lambda spec: delete_dependants(warehouse.table(spec), parent_ids), FACTS
    )
    run_in_parallel(
        spark,
        lambda spec: warehouse.table(spec).delete_keys(parent_ids[spec.name]),
        DIMENSIONS,
    )

    deleted_by_table = {
        name: df.selectExpr(f"{df.columns[0]} AS row_id", "'listed' AS cause")
        for name, df in parent_ids.items()
    }
    for spec, df in zip(FACTS, deleted_facts, strict=True):
        deleted_by_table[spec.name] = df.selectExpr(
            f"string({spec.surrogate}) AS row_id", "cause"
        )
    return union_with_labels("table_name", deleted_by_table)
