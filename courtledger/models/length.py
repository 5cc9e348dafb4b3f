"""Predict match duration from point and game counts and serve statistics."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.models.features import (
    OUTLIER_FENCE_FACTOR,
    between,
    compute_outlier_bounds,
)
from courtledger.models.forecasting import LAST_TRAINING_SEASON, Forecaster

# Statistics are summed over both players; a missing total is imputed from these per-point rates.
_BASELINE_RATES_PER_POINT = {
    "service_games": 0.16,
    "aces": 0.07,
    "first_serve_in": 0.61,
    "break_points_faced": 0.09,
}

_OUTLIER_WEIGHT = 1e-6


def build_duration_examples(
    matches: DataFrame,
    last_season: int = LAST_TRAINING_SEASON,
    fence_factor: float = OUTLIER_FENCE_FACTOR,
) -> DataFrame:
    """Build duration features for matches that have serve points for both players.

    Matches with outlying minutes per point, such as data entry errors, get a near-zero training
    weight. The outlier bounds come from ``fence_factor`` and the matches up to ``last_season``.
    """
    total_exprs = (
        f"coalesce(double(winner_{name}) + loser_{name}, {rate}D * points) AS {name}"
        for name, rate in _BASELINE_RATES_PER_POINT.items()
    )
    valid_matches = matches.filter(
        "winner_serve_points IS NOT NULL AND loser_serve_points IS NOT NULL"
    )
    valid_matches = valid_matches.selectExpr(
        "*", "double(winner_serve_points) + loser_serve_points AS points"
    )
    pace_expr = "try_divide(minutes, points)"
    bounds = compute_outlier_bounds(
        valid_matches.filter(f"season <= {last_season:d}"), pace_expr, fence_factor
    ).first()
    within_bounds = between(pace_expr, bounds.low, bounds.high) if bounds else "true"
    weight_expr = f"if({within_bounds}, 1D, {_OUTLIER_WEIGHT}) AS weight"
    return valid_matches.selectExpr(
        "match_id", "season", "minutes", "points", *total_exprs, weight_expr
    )


DURATION_MODEL = Forecaster(
    inputs=("points", *_BASELINE_RATES_PER_POINT),
    label="minutes",
    estimator=lambda: LinearRegression(
        weightCol="weight", solver="normal", regParam=0.01
    ),
    estimate=lambda: F.expr("greatest(prediction, 0D)"),
    output="predicted_minutes",
)
