"""Data quality jobs for the source data, the warehouse tables and the player register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtledger.operators.frames import count_row_occurrences
from courtledger.quality import delivery, register, stored
from courtledger.sources.data_folder import DataFolder
from courtledger.sources.line_archive import audit


def audit_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the archive for header drift, empty files and malformed lines."""
    return audit(DataFolder(spark, data_dir).season_lines)


def preview_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source seasons that a load would reject, by table and violated rule."""
    return delivery.find_load_violations(DataFolder(spark, data_dir).season_rows)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tournament and player ids that are null or have conflicting records within a season."""
    return delivery.find_primary_key_problems(DataFolder(spark, data_dir).season_rows)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find match and ranking natural keys that have conflicting values in the source data."""
    return delivery.find_conflicting_natural_keys(
        DataFolder(spark, data_dir).season_rows
    )


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per season in the fields that the warehouse requires."""
    return delivery.find_missing_required_values(
        DataFolder(spark, data_dir).season_rows
    )


def check_hand_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players in the source data whose playing hand is not an allowed code."""
    return delivery.find_invalid_hands(DataFolder(spark, data_dir).season_rows)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tournament and player ids in the source data that are missing from the warehouse."""
    data = DataFolder(spark, data_dir)
    return delivery.find_unmatched_foreign_keys(
        data.season_rows, data.tournaments, data.players
    )


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source strings that exceed their column's maximum length."""
    return delivery.find_length_violations(DataFolder(spark, data_dir).season_rows)


def check_tournament_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse source dates and flag those that are missing, invalid or outside the season's year."""
    return delivery.tournament_date_findings(DataFolder(spark, data_dir).season_rows)


def distinct_delivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical source rows and count the occurrences of each."""
    return count_row_occurrences(DataFolder(spark, data_dir).season_rows)


def check_stored_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the warehouse rows that violate each unique, foreign key and column constraint."""
    return stored.check_integrity(DataFolder(spark, data_dir))


def check_serve_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored serve statistics that are negative or inconsistent."""
    return stored.find_invalid_statistics(DataFolder(spark, data_dir).matches)


def statistics_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each study's input data, by season and tournament level."""
    return stored.coverage(DataFolder(spark, data_dir))


def reconcile_player_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored players against the source's player register."""
    data = DataFolder(spark, data_dir)
    return register.reconcile(data.players, data.player_register)


def duplicate_player_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate players registered under different ids."""
    return register.find_duplicate_candidates(
        DataFolder(spark, data_dir).player_register
    )
