"""Deterministic surrogate keys derived from natural keys, stable across runs and warehouses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtledger.operators.frames import union_with_labels
from courtledger.operators.ordering import add_row_numbers
from courtledger.schema import MATCHES, RANKINGS
from courtledger.sides import unpivot_sides

IDS_PER_SEASON = 10_000_000_000


def generate_deterministic_ids(
    df: DataFrame, ids_per_season: int = IDS_PER_SEASON
) -> DataFrame:
    """Assign surrogate IDs to each season's match and ranking keys in natural key order.

    Each ID is ``season * ids_per_season`` plus the key's row number, so it is independent of other
    seasons. A season that exceeds its ID range raises an error instead of causing collisions.
    """
    sources = {
        MATCHES: df,
        RANKINGS: unpivot_sides(df, ["season", "tourney_id"], ["player_id"]),
    }
    non_null_keys = {
        spec.name: source_df.select(*spec.key).dropna()
        for spec, source_df in sources.items()
    }
    keys_df = union_with_labels("table_name", non_null_keys).distinct()
    sort_columns = ["tourney_id", "match_num", "player_id"]
    id_expr = f"""if(position <= {ids_per_season:d}L, season * {ids_per_season:d}L + position,
                          raise_error(concat('Season ', season, ' has more keys than ids.')))"""
    return add_row_numbers(
        keys_df, sort_columns, within=["table_name", "season"]
    ).selectExpr("table_name", f"{id_expr} AS surrogate_id", "season", *sort_columns)
