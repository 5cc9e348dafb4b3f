"""Estimate player heights from serve statistics."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.sql import to_aliased_columns
from courtledger.models.features import (
    OUTLIER_FENCE_FACTOR,
    SERVE_RATES,
    compute_career_serve_rates,
    compute_outlier_bounds,
)
from courtledger.operators.frames import create_small_dataframe
from courtledger.scratch import materialize

N_FOLDS = 10

_OUTLIER_WEIGHT = 1e-9
_REGRESSION_TERMS = ("1D", *SERVE_RATES)


def estimate_heights(
    matches: DataFrame,
    players: DataFrame,
    n_folds: int = N_FOLDS,
    iqr_factor: float = OUTLIER_FENCE_FACTOR,
) -> DataFrame:
    """Return the recorded and estimated height of each player with enough serve points.

    Estimates are out-of-fold predictions from a linear regression on the four serve rates. Folds
    are assigned by hashing the player id, so a player's own height never leaks into their estimate.
    Heights outside the training folds' outlier bounds, such as a few recorded in another unit, get
    negligible weight. A single aggregation computes the normal equations for all folds.
    """
    player_stats = materialize(
        compute_career_serve_rates(matches)
        .join(players.select("player_id", "height"), "player_id", "left")
        .selectExpr("*", f"int(pmod(xxhash64(player_id), {n_folds:d})) AS fold"),
        "servers",
    )
    training_rows = (
        player_stats.filter("abs(height) < double('inf')")
        .selectExpr("*", f"explode(sequence(0, {n_folds - 1:d})) AS taught")
        .filter("taught != fold")
    )
    weight = f"if(height BETWEEN low AND high, 1D, {_OUTLIER_WEIGHT})"
    products = (
        f"sum({weight} * {a} * {b})"
        for a in _REGRESSION_TERMS
        for b in (*_REGRESSION_TERMS, "height")
    )
    equations_by_fold = dict(
        training_rows.join(
            F.broadcast(
                compute_outlier_bounds(training_rows, "height", iqr_factor, ["taught"])
            ),
            "taught",
        )
        .groupBy("taught")
        .agg(*to_aliased_columns(sums=f"array({', '.join(products)})"))
        .collect()
    )

    coefficients = create_small_dataframe(
        matches.sparkSession,
        [
            (fold, _solve_normal_equations(equations_by_fold.get(fold)))
            for fold in range(n_folds)
        ],
        "fold int, beta array<double>",
    )
    estimate = " + ".join(
        f"beta[{i}] * {term}" for i, term in enumerate(_REGRESSION_TERMS)
    )
    return player_stats.join(F.broadcast(coefficients), "fold").selectExpr(
        "player_id", "serve_points", "height", f"{estimate} AS estimated_height"
    )


def _solve_normal_equations(equations: list[float] | None) -> list[float] | None:
    """Return the least-squares coefficients, or None if there are no normal equations to solve."""
    if not equations:
        return None
    system = np.reshape(equations, (len(_REGRESSION_TERMS), -1))
    return np.linalg.lstsq(system[:, :-1], system[:, -1], rcond=1e-10)[0].tolist()
