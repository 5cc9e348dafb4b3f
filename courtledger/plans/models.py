"""Jobs that train models on the stored tables and apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtledger.models.aces import ACE_MODEL, build_ace_examples
from courtledger.models.heights import estimate_heights
from courtledger.models.length import DURATION_MODEL, build_duration_examples
from courtledger.models.outcome import OUTCOME_MODEL, build_outcome_examples
from courtledger.models.styles import cluster_serving_styles
from courtledger.operators.correlation import compute_principal_components
from courtledger.plans.places import new_output_folder
from courtledger.schema import MATCH_STATISTICS
from courtledger.sources.data_folder import DataFolder


def ace_count_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ace counts for later seasons from height, serve points and surface."""
    examples = build_ace_examples(DataFolder(spark, data_dir))
    predictions = ACE_MODEL.forecast(examples, new_output_folder(spark, "ace-model"))
    return predictions.select("match_id", "type", "aces", "predicted_aces")


def match_length_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict match duration for later seasons, including matches with no recorded duration."""
    examples = build_duration_examples(DataFolder(spark, data_dir).matches)
    predictions = DURATION_MODEL.forecast(
        examples, new_output_folder(spark, "length-model")
    )
    return predictions.select("match_id", "minutes", "predicted_minutes")


def match_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict win probabilities for later seasons from rank, points, height and handedness."""
    examples = build_outcome_examples(DataFolder(spark, data_dir))
    predictions = OUTCOME_MODEL.forecast(
        examples, new_output_folder(spark, "outcome-model")
    )
    return predictions.select(
        "match_id", "player_a", "player_b", "a_won", "probability_a"
    )


def impute_player_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate heights from serve statistics to impute missing values in the player table."""
    data = DataFolder(spark, data_dir)
    return estimate_heights(data.matches, data.players)


def serve_style_clusters(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Cluster players into four serving styles, and write the cluster centroids and sizes."""
    clusters = cluster_serving_styles(DataFolder(spark, data_dir).matches, seed)
    clusters.centres.write.parquet(new_output_folder(spark, "style-centres"))
    return clusters.players


def serve_principal_components(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Compute the top ``k`` principal components of match duration and serve statistics."""
    matches = DataFolder(spark, data_dir).matches
    return compute_principal_components(matches, ["minutes", *MATCH_STATISTICS], k)
