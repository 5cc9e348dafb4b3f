"""Jobs that load season files or source rows into a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtledger.analysis.report import run_studies_from_files
from courtledger.plans.places import (
    copy_to_new_warehouse,
    new_warehouse,
    new_output_folder,
    unpacked_season_files,
)
from courtledger.schema import FIRST_SEASON, LAST_SEASON, MATCHES
from courtledger.seasons import season_predicate
from courtledger.sources.data_folder import DataFolder
from courtledger.sources.line_archive import with_archived_names
from courtledger.warehouse import batches, changes, quarantine, totals
from courtledger.warehouse.loading import (
    load_rows,
    load_season_files,
    reload_with_cascade,
    store,
)
from courtledger.warehouse.ranking_lists import RANKING_LIST_FILES, SEASON_END_JOB
from courtledger.warehouse.validation import validated, with_first_violation


def scan_season_files(
    spark: SparkSession,
    data_dir: str,
    first: int = FIRST_SEASON,
    last: int = LAST_SEASON,
) -> DataFrame:
    """Read a range of CSV season files into typed rows."""
    data = DataFolder(spark, data_dir)
    with unpacked_season_files(data, first, last) as files:
        return with_archived_names(files.read(spark), data.season_lines)


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    first: int = FIRST_SEASON,
    last: int = LAST_SEASON,
) -> DataFrame:
    """Load the season files into an empty warehouse and summarise the load by season."""
    warehouse = new_warehouse(spark)
    with unpacked_season_files(DataFolder(spark, data_dir), first, last) as files:
        report = load_season_files(files, warehouse)
    return totals.summarise_load(warehouse, report)


def reload_season_range(
    spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2021
) -> DataFrame:
    """Reload a season range from corrected files, then summarise the fact tables by season."""
    data = DataFolder(spark, data_dir)
    warehouse = copy_to_new_warehouse(data)
    with unpacked_season_files(data, first, last) as files:
        report = load_season_files(files, warehouse)
    return totals.summarise_season_facts(warehouse, report)


def files_to_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the season files into a new warehouse and run both serve studies on it."""
    warehouse = new_warehouse(spark)
    report_folder = new_output_folder(spark, "report")
    with unpacked_season_files(DataFolder(spark, data_dir)) as files:
        return run_studies_from_files(files, warehouse, report_folder)


def _build_validated_batch(
    spark: SparkSession, data_dir: str, job: batches.TableJob
) -> DataFrame:
    return with_first_violation(
        job.transform(DataFolder(spark, data_dir).season_rows), job.table
    )


def build_tournaments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each season's tournament rows for loading, flagged with their first rule violation."""
    return _build_validated_batch(spark, data_dir, batches.TOURNAMENT_JOB)


def build_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each season's player rows for loading, flagged with their first rule violation."""
    return _build_validated_batch(spark, data_dir, batches.PLAYER_JOB)


def build_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ranking rows for loading, flagged with their first rule violation."""
    return _build_validated_batch(spark, data_dir, batches.RANKING_JOB)


def build_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match rows for loading, flagged with their first rule violation."""
    return _build_validated_batch(spark, data_dir, batches.MATCH_JOB)


def _load_one_table(
    spark: SparkSession, data_dir: str, job: batches.TableJob
) -> DataFrame:
    data = DataFolder(spark, data_dir)
    warehouse = copy_to_new_warehouse(data, [job.table])
    load_rows(data.season_rows, warehouse, [job], check_foreign_keys=False)
    return warehouse.table(job.table).read()


def load_tournaments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each valid season's tournaments into the tournaments table."""
    return _load_one_table(spark, data_dir, batches.TOURNAMENT_JOB)


def load_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each valid season's players, using the season's most frequent birth year."""
    return _load_one_table(spark, data_dir, batches.PLAYER_JOB)


def load_players_with_own_birth_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each valid season's players, estimating each birth year from that player's ages."""
    return _load_one_table(spark, data_dir, batches.OWN_BIRTH_YEAR_PLAYER_JOB)


def load_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stored rankings for each valid season in the source data."""
    return _load_one_table(spark, data_dir, batches.RANKING_JOB)


def load_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stored matches for each valid season in the source data."""
    return _load_one_table(spark, data_dir, batches.MATCH_JOB)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the source data into all four warehouse tables and count the changes in each."""
    data = DataFolder(spark, data_dir)
    warehouse = copy_to_new_warehouse(data)
    load_rows(data.season_rows, warehouse)
    return changes.count_changes(before=data, after=warehouse)


def reload_season_cascading(
    spark: SparkSession, data_dir: str, season: int = 2022
) -> DataFrame:
    """Reload one season with cascading deletes and count deleted and inserted rows per season."""
    data = DataFolder(spark, data_dir)
    warehouse = copy_to_new_warehouse(data)
    report = reload_with_cascade(data.season_rows, warehouse, season)
    inserted_count_sql = f"if({season_predicate(report.loaded)}, n_after, 0)"
    return totals.compare_fact_counts(data, warehouse).selectExpr(
        "table_name",
        "season",
        "n_before",
        f"n_before + {inserted_count_sql} - n_after AS n_deleted",
        f"{inserted_count_sql} AS n_inserted",
        "n_after",
    )


def resume_stopped_load(
    spark: SparkSession, data_dir: str, stop_after: int = 2005
) -> DataFrame:
    """Interrupt a load after the matches of season ``stop_after``, then resume and summarise it.

    No state is passed between the runs; the second infers the remaining work from storage.
    """
    source_df = DataFolder(spark, data_dir).season_rows
    warehouse = new_warehouse(spark).create()
    with validated(source_df) as delivery:
        for spec in delivery.batches:
            seasons = {
                s for s in delivery.report.loaded if spec != MATCHES or s <= stop_after
            }
            store(delivery, warehouse, spec, seasons)
    load_rows(source_df, warehouse, resume=True)
    return totals.summarise_tournament_facts(warehouse)


def append_new_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the source matches that are not yet stored and return them with their new ids."""
    data = DataFolder(spark, data_dir)
    return changes.append_new_matches(
        data.season_rows, copy_to_new_warehouse(data, [MATCHES])
    ).rows


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid source rows, quarantine the rest and count the outcomes per tournament."""
    source_df = DataFolder(spark, data_dir).season_rows
    return quarantine.load_with_quarantine(source_df, new_warehouse(spark))


def custom_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load season-end ranks from the ranking lists, then refresh the latest season."""
    ranking_lists_df = DataFolder(spark, data_dir).delivery(
        "ranking_lists", RANKING_LIST_FILES
    )
    warehouse = new_warehouse(spark)
    report = load_rows(ranking_lists_df, warehouse, [SEASON_END_JOB])
    load_rows(
        ranking_lists_df,
        warehouse,
        [SEASON_END_JOB],
        seasons=sorted(report.loaded)[-1:],
    )
    return warehouse.read(SEASON_END_JOB.table)
