"""Jobs that denormalise and profile the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtledger.analysis import detail, reach, report
from courtledger.operators import correlation, profiling, sketches
from courtledger.operators.frames import numeric_columns
from courtledger.plans.places import new_warehouse, new_output_folder
from courtledger.sources.data_folder import DataFolder

PROFILED_TEXT_FIELDS = (
    "tourney_id",
    "winner_id",
    "loser_id",
    "winner_ioc",
    "loser_ioc",
    "score",
)


def _read_joined_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return detail.build_match_details(DataFolder(spark, data_dir))


def match_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each match to its tournament, players and rankings, in chronological order."""
    return detail.build_match_details(DataFolder(spark, data_dir), ordered=True)


def sort_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each match a global row number in chronological order."""
    data = DataFolder(spark, data_dir)
    return detail.add_match_numbers(data.matches, data.tournaments)


def match_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the winner and loser statistics into one row per player and match."""
    return detail.unpivot_player_sides(DataFolder(spark, data_dir).matches)


def parse_set_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the free-text scores into one row per set."""
    return detail.set_scores(DataFolder(spark, data_dir).matches)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, data type and non-null count of each column of the joined matches."""
    return profiling.column_profile(_read_joined_matches(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    return profiling.summarise_numeric_columns(_read_joined_matches(spark, data_dir))


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, distinct count and mode per string or date column."""
    joined_df = detail.build_match_details(DataFolder(spark, data_dir), ranked=False)
    return profiling.summarise_categorical_columns(joined_df)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all pairwise correlations in long format, with a heatmap shade for each."""
    return correlation.add_heatmap_shade(
        correlation.compute_pairwise_correlations(_read_joined_matches(spark, data_dir))
    )


def correlation_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot all pairwise correlations into a matrix with one row and one column per variable."""
    joined_df = _read_joined_matches(spark, data_dir)
    correlations_df = correlation.compute_pairwise_correlations(joined_df)
    return correlation.pivot_correlation_matrix(
        correlations_df, numeric_columns(joined_df)
    )


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all analysis results to a report directory and list its contents."""
    results = report.write_report(
        DataFolder(spark, data_dir), new_output_folder(spark, "report")
    )
    return report.contents(results)


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles per season for each double column in the source data."""
    source_df = DataFolder(spark, data_dir).season_rows
    double_columns = [name for name, dtype in source_df.dtypes if dtype == "double"]
    return sketches.approximate_quartiles(source_df, double_columns, by=["season"])


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which ids, countries and scores make up at least 1% of their source column."""
    return sketches.find_frequent_values(
        DataFolder(spark, data_dir).season_rows, PROFILED_TEXT_FIELDS
    )


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per season, then estimate per-season and cumulative distinct player counts."""
    matches_df = DataFolder(spark, data_dir).matches
    return reach.estimate_players_by_season(
        reach.write_player_sketches(matches_df, new_warehouse(spark))
    )
