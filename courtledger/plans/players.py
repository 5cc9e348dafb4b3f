"""Player-level jobs: season summaries, head-to-head records, form, attributes and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtledger.analysis import careers, strength
from courtledger.plans.places import new_warehouse
from courtledger.sources.data_folder import DataFolder
from courtledger.warehouse.ranking_lists import RANKING_LIST_FILES


def player_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of each player's results, serve statistics and rank per season."""
    return careers.write_player_seasons(
        DataFolder(spark, data_dir), new_warehouse(spark)
    )


def season_ace_leaders(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return each season's top players by ace count, with their heights."""
    data = DataFolder(spark, data_dir)
    return careers.get_ace_leaders(data.matches, data.players, places)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the head-to-head record for every pair of players who have played each other."""
    return careers.compute_head_to_head(DataFolder(spark, data_dir).matches)


def rolling_serve_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's results and ace rate over the 52 weeks before each date they played."""
    data = DataFolder(spark, data_dir)
    return careers.compute_rolling_form(data.matches, data.tournaments)


def longest_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's longest win streak."""
    data = DataFolder(spark, data_dir)
    return careers.compute_win_streaks(data.matches, data.tournaments)


def ranks_as_of_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing stored ranks from the latest ranking list as of each tournament date."""
    data = DataFolder(spark, data_dir)
    ranking_lists = data.delivery("ranking_lists", RANKING_LIST_FILES)
    return careers.backfill_rankings(data.rankings, data.tournaments, ranking_lists)


def player_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of name, hand, height and country, which the player upsert overwrites."""
    return careers.build_attribute_history(DataFolder(spark, data_dir).season_rows)


def birth_year_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's modal birth year and the season-wide mode the standard load stores."""
    return careers.birth_years(DataFolder(spark, data_dir).season_rows)


def win_graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score players by the quality of their wins, using PageRank on the win graph."""
    return strength.prestige(DataFolder(spark, data_dir).matches)


def opponent_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the opponent graph's connected components, within which strengths are comparable."""
    data = DataFolder(spark, data_dir)
    return strength.find_player_components(data.matches, data.players)


def player_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's strength, adjusted for opponent strength."""
    return strength.strengths(DataFolder(spark, data_dir).matches)


def season_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's Elo rating, carried forward from season to season."""
    return strength.compute_elo_ratings(DataFolder(spark, data_dir).matches)
