"""Predict the match winner from pre-match features.

Every feature is a difference between the two players and the model has no intercept, so swapping
the players turns a probability p into 1 - p.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from courtledger.models.features import make_centred_height_expr
from courtledger.models.forecasting import Forecaster
from courtledger.operators.joins import join_lookups
from courtledger.sides import side_player_lookups, side_ranking_lookups
from courtledger.tables import MatchTables

_PLAYER_FEATURES = {
    "rank_edge": "-ln({side}_rank)",
    "points_edge": "log1p({side}_points)",
    "left_hand_edge": "if({side}_hand = 'L', 1D, 0D)",
}


def build_outcome_examples(tables: MatchTables) -> DataFrame:
    """Build features for matches between ranked players, relative to ``player_a`` (lower id)."""
    joined = join_lookups(
        tables.matches.filter("winner_id != loser_id"),
        *side_ranking_lookups(tables.rankings.filter("rank > 0"), "rank", "points"),
        *side_player_lookups(tables.players, "height", "hand", how="left"),
        spread_by=["match_id"],
    )
    features = _PLAYER_FEATURES | {
        "height_edge": make_centred_height_expr(tables.players)("{side}_height")
    }
    diff_exprs = (
        f"if(winner_id < loser_id, 1, -1) * "
        f"coalesce(({template.format(side='winner')}) - ({template.format(side='loser')}), 0D) AS {name}"
        for name, template in features.items()
    )
    return joined.selectExpr(
        "match_id",
        "season",
        "least(winner_id, loser_id) AS player_a",
        "greatest(winner_id, loser_id) AS player_b",
        "winner_id < loser_id AS a_won",
        "double(winner_id < loser_id) AS label",
        *diff_exprs,
    )


OUTCOME_MODEL = Forecaster(
    inputs=(*_PLAYER_FEATURES, "height_edge"),
    label="label",
    estimator=lambda: LogisticRegression(
        family="binomial", fitIntercept=False, regParam=0.001
    ),
    estimate=lambda: vector_to_array("probability")[1],
    output="probability_a",
    untrained=0.5,
)
