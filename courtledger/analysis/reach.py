"""Approximate distinct player counts for any range of seasons, without rescanning matches."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from courtledger.functions.sql import to_aliased_columns
from courtledger.operators.sketches import distinct_sketch_sql
from courtledger.schema import Field, TableSpec
from courtledger.warehouse.database import Warehouse

PLAYER_SKETCHES = TableSpec(
    name="player_sketches",
    fields=(
        Field("season", "int", required=True),
        Field("n_matches", "bigint"),
        Field("players", "binary"),
    ),
    key=("season",),
)


def write_player_sketches(
    matches: DataFrame, target: Warehouse, seasons: Collection[int] | None = None
) -> DataFrame:
    """Write a mergeable HyperLogLog sketch of player ids for each given season (default: all)."""
    table = target.create([PLAYER_SKETCHES]).table(PLAYER_SKETCHES)
    sketch_expr = f"hll_union({distinct_sketch_sql('winner_id')}, {distinct_sketch_sql('loser_id')})"
    sketches = matches.groupBy("season").agg(
        *to_aliased_columns(n_matches="count(*)", players=sketch_expr)
    )
    table.replace_seasons(sketches, seasons)
    return table.read()


def estimate_players_by_season(sketches: DataFrame) -> DataFrame:
    """Estimate per-season and cumulative distinct players. The window has one row per season."""
    cumulative_sketch = (
        "hll_union_agg(players) OVER (ORDER BY season ROWS UNBOUNDED PRECEDING)"
    )
    return sketches.selectExpr(
        "season",
        "n_matches",
        "hll_sketch_estimate(players) AS players_in_season",
        f"hll_sketch_estimate({cumulative_sketch}) AS players_to_date",
    )


def estimate_players_between(
    sketches: DataFrame, first_season: int, last_season: int
) -> int:
    """Estimate the distinct player count from ``first_season`` to ``last_season``, inclusive."""
    in_range = sketches.filter(f"season BETWEEN {first_season:d} AND {last_season:d}")
    return in_range.selectExpr("hll_sketch_estimate(hll_union_agg(players))").first()[0]
