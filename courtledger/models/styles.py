"""Cluster players by serving style with k-means."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.sql import to_aliased_columns
from courtledger.models.features import SERVE_RATES, compute_career_serve_rates
from courtledger.parallel import run_in_parallel
from courtledger.scratch import materialize

N_CLUSTERS = 4

# k-means can converge to a poor local optimum, so keep the best of several initialisations.
_N_INIT = 3
_MAX_ITERATIONS = 100
# Centroid shifts below this, in standard deviations, rarely change a cluster assignment.
_TOLERANCE = 0.01
_PLAYERS_PER_TASK = 100_000


class StyleClusters(NamedTuple):
    """Each player's serve rates and ``cluster``, and each cluster's size and mean rates."""

    players: DataFrame
    centres: DataFrame


def cluster_serving_styles(
    matches: DataFrame, seed: int, k: int = N_CLUSTERS
) -> StyleClusters:
    """Cluster players by standardised career serve rates. Deterministic for a given seed."""
    rates = materialize(
        compute_career_serve_rates(matches).drop("serve_points"), "serve-rates"
    )
    stats_exprs = {
        name: f"struct(avg({name}) mean, if(min({name}) < max({name}), stddev_pop({name}), 0) std)"
        for name in SERVE_RATES
    }
    summary = rates.agg(*to_aliased_columns(n="count(*)", **stats_exprs)).first()
    z_scores = [
        f"({name} - {summary[name].mean!r}D) / {summary[name].std!r}D"
        for name in SERVE_RATES
        if summary[name].std
    ]
    if z_scores:
        features_df = rates.withColumn(
            "features", array_to_vector(F.array(*map(F.expr, z_scores)))
        )
        players = (
            _fit_best_model(features_df, summary.n, k, seed)
            .transform(features_df)
            .drop("features")
        )
    else:
        players = rates.withColumn("cluster", F.lit(0))
    means = {name: f"avg({name})" for name in SERVE_RATES}
    return StyleClusters(
        players,
        players.groupBy("cluster").agg(
            *to_aliased_columns(n_players="count(*)", **means)
        ),
    )


def _fit_best_model(
    features_df: DataFrame, n_players: int, k: int, seed: int
) -> KMeansModel:
    # Initialisation depends on partitioning and row order, so make both deterministic.
    training_df = (
        features_df.repartition(math.ceil(n_players / _PLAYERS_PER_TASK), "player_id")
        .sortWithinPartitions("player_id")
        .persist()
    )

    def fit(init_index: int) -> KMeansModel:
        # Each outlier can consume an initialisation step, and only the row solver handles fewer
        # distinct players than clusters.
        return KMeans(
            k=k,
            initSteps=k,
            solver="row",
            seed=seed * _N_INIT + init_index,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
            predictionCol="cluster",
        ).fit(training_df)

    try:
        models = run_in_parallel(features_df.sparkSession, fit, range(_N_INIT))
        return min(models, key=lambda model: model.summary.trainingCost)
    finally:
        training_df.unpersist()
