"""Jobs that replay a table as a stream, in several micro-batches with a restart between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtledger.plans.places import new_warehouse, new_output_folder
from courtledger.sides import MATCH_FIELDS
from courtledger.sources.data_folder import DataFolder
from courtledger.sources.line_archive import with_archived_names
from courtledger.streaming import monitors, tables
from courtledger.streaming.ingest import SeasonIngest, match_file_totals
from courtledger.streaming.replay import replay_files, replay_table


def stream_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest season files as they arrive, and return per-file totals."""
    ingest = SeasonIngest(spark, new_output_folder(spark, "ingested-files"))
    lines = DataFolder(spark, data_dir).season_lines
    replay_files(lines, ingest.watch)
    return with_archived_names(match_file_totals(ingest), lines)


def stream_distinct_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming matches, regardless of how late the duplicates arrive."""
    folder = new_output_folder(spark, "distinct-matches")
    source_df = DataFolder(spark, data_dir).season_rows.select(MATCH_FIELDS)
    return replay_table(
        source_df, lambda stream: tables.distinct_matches(stream, folder)
    )


def stream_player_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert players so late-arriving rows from older seasons never overwrite newer attributes."""
    warehouse = new_warehouse(spark, provenance=False)
    folder = new_output_folder(spark, "player-stream")
    source_df = DataFolder(spark, data_dir).season_rows.select(tables.PLAYER_FIELDS)
    return replay_table(
        source_df, lambda stream: tables.current_players(stream, warehouse, folder)
    )


def stream_match_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming matches with stored tournament and player attributes."""
    data = DataFolder(spark, data_dir)
    folder = new_output_folder(spark, "enriched-matches")
    return replay_table(
        data.season_rows.select(tables.MATCH_IDS),
        lambda stream: tables.enriched_matches(
            stream, data.tournaments, data.players, folder
        ),
    )


def stream_first_serve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each season's first-serve linear regression as matches are stored."""
    folder = new_output_folder(spark, "first-serve-fits")
    matches = DataFolder(spark, data_dir).matches.select(monitors.FIRST_SERVE_COLUMNS)
    return replay_table(
        matches, lambda stream: monitors.first_serve_fits(stream, folder)
    )


def stream_ranking_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on players with conflicting ranks or ranking points within a tournament."""
    folder = new_output_folder(spark, "ranking-alerts")
    source_df = DataFolder(spark, data_dir).season_rows.select(monitors.RANKING_FIELDS)
    return replay_table(
        source_df, lambda stream: monitors.ranking_conflicts(stream, folder)
    )


def stream_surface_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute match count and ace rate by surface and sliding 4-week window, including late data."""
    folder = new_output_folder(spark, "surface-windows")
    source_df = DataFolder(spark, data_dir).season_rows.select(monitors.SURFACE_FIELDS)
    return replay_table(
        source_df, lambda stream: monitors.surface_windows(stream, folder)
    )
