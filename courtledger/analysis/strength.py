"""Player strength ratings derived from match results rather than published rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtledger.functions.sql import to_aliased_columns
from courtledger.operators.frames import create_small_dataframe
from courtledger.operators.graphs import (
    symmetrise_edges,
    fit_bradley_terry,
    connected_components,
    pagerank,
)
from courtledger.operators.joins import Lookup, join_lookups
from courtledger.scratch import Workspace, materialize
from courtledger.seasons import collect_seasons

INITIAL_RATING = 1500.0
RATING_SCALE = 400.0

# A rating changes by at most MATCH_K_FACTOR per match and SEASON_K_FACTOR per season.
MATCH_K_FACTOR = 32.0
SEASON_K_FACTOR = 320.0

_RATINGS_SCHEMA = (
    "player_id string, n_matches bigint, rating_before double, rating_after double"
)


def prestige(matches: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank on the match graph, with edges directed from loser to winner."""
    scores = pagerank(
        matches.selectExpr("loser_id AS src", "winner_id AS dst"), iterations
    )
    return scores.toDF("player_id", "wins", "losses", "prestige")


def strengths(matches: DataFrame, iterations: int = 25) -> DataFrame:
    """Fit Bradley-Terry strengths, where the ratio of two strengths gives the odds of winning."""
    fitted = fit_bradley_terry(
        matches.selectExpr("winner_id AS src", "loser_id AS dst"), iterations
    )
    return fitted.withColumnRenamed("id", "player_id")


def find_player_components(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Find the connected components of the match graph, each labelled by its lowest player id."""
    components = connected_components(
        matches.selectExpr("winner_id AS src", "loser_id AS dst")
    )
    members = materialize(
        players.join(
            components.toDF("player_id", "component"), "player_id", "left"
        ).selectExpr("player_id", "coalesce(component, player_id) AS component"),
        "pool-members",
    )
    component_stats = members.groupBy("component").agg(
        *to_aliased_columns(pool_id="min(player_id)", pool_size="count(*)")
    )
    return join_lookups(members, Lookup(component_stats, ["component"])).drop(
        "component"
    )


def compute_elo_ratings(matches: DataFrame) -> DataFrame:
    """Compute each player's Elo rating before and after every season they played.

    All matches in a season use the pre-season ratings, so each season is one parallel batch update.
    """
    spark = matches.sparkSession
    edges = matches.selectExpr("season", "winner_id AS src", "loser_id AS dst")
    history_path = Workspace(spark, "ratings").folder
    with Workspace(spark, "meetings") as workspace:
        symmetric_edges = symmetrise_edges(edges, "season").hint("rebalance", "season")
        matchups = workspace.save(symmetric_edges, partition_by="season")
        ratings = create_small_dataframe(spark, [], _RATINGS_SCHEMA)
        for season in sorted(collect_seasons(matchups)):
            partition_path = f"{history_path}/season={season}"
            _update_ratings(
                ratings, matchups.filter(f"season = {season}")
            ).write.parquet(partition_path)
            ratings = spark.read.schema(_RATINGS_SCHEMA).parquet(partition_path)
    all_seasons = spark.read.schema(f"{_RATINGS_SCHEMA}, season int").parquet(
        history_path
    )
    return all_seasons.filter("n_matches > 0").select("season", *ratings.columns)


def _update_ratings(ratings: DataFrame, matchups: DataFrame) -> DataFrame:
    """Apply one season's Elo update, carrying forward the ratings of inactive players."""
    rating_lookups = (
        Lookup(
            ratings.selectExpr(
                f"player_id {endpoint}", f"rating_after {endpoint}_rating"
            ),
            [endpoint],
            "left",
        )
        for endpoint in ("src", "dst")
    )
    src_rating, dst_rating = (
        f"coalesce({endpoint}_rating, {INITIAL_RATING}D)" for endpoint in ("src", "dst")
    )
    expected_score = (
        f"1 / (1 + pow(10, ({dst_rating} - {src_rating}) / {RATING_SCALE}D))"
    )
    k_factor = f"least({MATCH_K_FACTOR}D, try_divide({SEASON_K_FACTOR}D, sum(n)))"
    return (
        ratings.selectExpr(
            "player_id", "rating_after AS rating", "0L AS n", "0D AS surprise"
        )
        .union(
            join_lookups(matchups, *rating_lookups).selectExpr(
                "src", src_rating, "n", f"n_out - n * {expected_score}"
            )
        )
        .groupBy("player_id")
        .agg(
            *to_aliased_columns(
                n_matches="sum(n)",
                rating_before="max(rating)",
                rating_after=f"max(rating) + {k_factor} * sum(surprise)",
            )
        )
    )
