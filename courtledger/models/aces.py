"""Predict ace counts from height, serve points and surface.

Aces are modelled as serve points times a rate, so height and surface enter as interaction terms
with serve points.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.sql import all_not_null, to_aliased_columns
from courtledger.models.features import make_centred_height_expr
from courtledger.models.forecasting import Forecaster
from courtledger.operators.joins import join_lookups
from courtledger.sides import unpivot_sides, player_lookup, tournament_lookup
from courtledger.tables import MatchTables

# Surfaces with their own coefficient; other or missing surfaces use the hard court baseline.
_SURFACES = ("clay", "grass", "carpet")

_SURFACE_FEATURES = {
    f"points_on_{s}": f"if(lower(trim(surface)) = '{s}', serve_points, 0)"
    for s in _SURFACES
}


def build_ace_examples(tables: MatchTables) -> DataFrame:
    """Build model features for each match side with non-null aces, serve points and height."""
    count_cols = ["aces", "serve_points"]
    sides = unpivot_sides(
        tables.matches, ["match_id", "season", "tourney_id"], ["player_id", *count_cols]
    )
    height_interaction = (
        f"serve_points * {make_centred_height_expr(tables.players)('height')}"
    )
    interactions = to_aliased_columns(
        points_by_height=height_interaction, **_SURFACE_FEATURES
    )
    return join_lookups(
        sides.filter(all_not_null(count_cols)),
        player_lookup(tables.players.filter("height IS NOT NULL"), "height"),
        tournament_lookup(tables.tournaments, "surface", how="left"),
        spread_by=["match_id"],
    ).select("match_id", "type", "season", *count_cols, "height", *interactions)


ACE_MODEL = Forecaster(
    inputs=("height", "serve_points", "points_by_height", *_SURFACE_FEATURES),
    label="aces",
    estimator=lambda: LinearRegression(solver="normal", regParam=0.01),
    estimate=lambda: F.expr("greatest(prediction, 0D)"),
    output="predicted_aces",
)
