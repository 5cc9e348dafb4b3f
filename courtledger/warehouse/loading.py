"""Load source data into a warehouse. All loads are idempotent."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from courtledger.functions.sql import listed
from courtledger.operators.compare import compute_checksums
from courtledger.parallel import run_in_parallel
from courtledger.schema import TABLES, TableSpec
from courtledger.scratch import Workspace
from courtledger.seasons import season_predicate
from courtledger.sources.season_files import SeasonFiles
from courtledger.warehouse.batches import STANDARD_JOBS, TableJob
from courtledger.warehouse.database import SOURCE_SEASON, Warehouse
from courtledger.warehouse.deleting import delete_dependants
from courtledger.warehouse.validation import ValidatedDelivery, LoadReport, validated

log = logging.getLogger(__name__)


def load_season_files(
    files: SeasonFiles,
    warehouse: Warehouse,
    jobs: Sequence[TableJob] = STANDARD_JOBS,
    resume: bool = False,
) -> LoadReport:
    """Load a range of seasons from CSV files, which are parsed once for all tables.

    A season with no file or a malformed line is reported as unreadable and keeps its existing
    rows. A season with header-only files is loaded as empty.
    """
    with Workspace(warehouse.spark, "season-files") as workspace:
        scan = files.scan(warehouse.spark, workspace)
        unreadable = scan.report_malformed()
        for season in sorted(files.seasons - scan.seasons):
            unreadable[season] = "no file"
            log.warning("Season %d has no file", season)
        readable = scan.seasons - unreadable.keys()
        report = load_rows(
            scan.rows.drop("file_name"), warehouse, jobs, readable, resume=resume
        )
    return replace(report, unreadable=unreadable)


def load_rows(
    df: DataFrame,
    warehouse: Warehouse,
    jobs: Sequence[TableJob] = STANDARD_JOBS,
    seasons: Collection[int] | None = None,
    check_foreign_keys: bool = True,
    resume: bool = False,
) -> LoadReport:
    """Validate all seasons in a delivery, then write those that pass.

    Dimensions are written first to avoid orphaned facts. Foreign keys to tables outside this load
    are checked against the warehouse. With ``resume``, fact partitions already written by an
    interrupted run are detected by checksum and skipped, preserving their IDs.
    """
    target_specs = [job.table for job in jobs]
    parent_names = {
        key.parent
        for spec in target_specs
        for key in spec.foreign_keys
        if check_foreign_keys
    }
    parent_specs = [
        spec
        for spec in TABLES
        if spec.name in parent_names and spec not in target_specs
    ]
    warehouse.create([*parent_specs, *target_specs])
    parent_ids = {
        spec.name: warehouse.read(spec).select(*spec.key) for spec in parent_specs
    }

    with validated(df, jobs, seasons, parent_ids) as delivery:

        def write_table(spec: TableSpec) -> None:
            already_loaded = (
                _find_loaded_seasons(delivery, warehouse, spec) if resume else set()
            )
            store(delivery, warehouse, spec, delivery.report.loaded - already_loaded)

        run_in_parallel(
            warehouse.spark,
            write_table,
            [spec for spec in target_specs if not spec.seasonal],
        )
        run_in_parallel(
            warehouse.spark,
            write_table,
            [spec for spec in target_specs if spec.seasonal],
        )
        return delivery.report


def reload_with_cascade(df: DataFrame, warehouse: Warehouse, season: int) -> LoadReport:
    """Reload one season as a delete and insert with ``ON DELETE CASCADE`` semantics.

    Replacing a tournament or player also deletes its facts in all other seasons. This is rarely
    intended, and ``load_rows`` avoids it; use this function to demonstrate or reproduce the data
    loss. Nothing changes if the season is rejected or absent from ``df``.
    """
    warehouse.create()
    with validated(df.filter(season_predicate([season]))) as delivery:
        replaced_ids = {}
        for spec, batch_df in delivery.batches.items():
            if not spec.seasonal:
                replaced_ids[spec.name] = batch_df.select(*spec.key)
            elif delivery.report.loaded:
                delete_dependants(warehouse.table(spec), replaced_ids)
            store(delivery, warehouse, spec, delivery.report.loaded)
        return delivery.report


def store(
    delivery: ValidatedDelivery,
    warehouse: Warehouse,
    spec: TableSpec,
    seasons: Collection[int],
) -> None:
    """Write accepted ``seasons`` to one table: overwrite fact partitions or upsert dimension rows.

    If a dimension key appears in several seasons, the latest season's row is used, including nulls.
    """
    if not seasons:
        return
    table = warehouse.table(spec)
    batch_df = delivery.batches[spec]
    if spec.seasonal:
        table.replace_seasons(batch_df, seasons)
        return
    # Validation guarantees at most one row per key and season, which bounds the window size.
    latest_season_expr = (
        f"max(season) OVER (PARTITION BY {listed(spec.key)}) AS {SOURCE_SEASON.name}"
    )
    versions_df = batch_df.filter(season_predicate(seasons)).selectExpr(
        "*", latest_season_expr
    )
    table.upsert(
        versions_df.filter(f"season = {SOURCE_SEASON.name}").select(*table.spec.columns)
    )


def _find_loaded_seasons(
    delivery: ValidatedDelivery, warehouse: Warehouse, spec: TableSpec
) -> set[int]:
    if not spec.seasonal:
        return set()
    columns = [field.name for field in spec.delivered_fields]
    target_df = warehouse.read(spec).filter(season_predicate(delivery.report.loaded))
    target_checksums_df = compute_checksums(target_df, ["season"], columns)
    source_checksums_df = compute_checksums(delivery.batches[spec], ["season"], columns)
    return {
        row.season
        for row in source_checksums_df.intersect(target_checksums_df).collect()
    }
