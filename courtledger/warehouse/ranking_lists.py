"""Source and table definitions for season-end ranks derived from published ranking lists.

This module shows everything needed to add a table. Pass the source to ``SeasonFiles`` and the job
to ``load_season_files`` or ``load_rows`` to validate and store it like the built-in tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtledger.functions.sql import all_not_null, to_aliased_columns
from courtledger.operators.constraints import conform_columns
from courtledger.schema import Field, SeasonSource, TableSpec
from courtledger.warehouse.batches import TableJob

RANKING_LIST_FILES = SeasonSource(
    prefix="tour_rankings_",
    fields=(
        Field("ranking_date"),
        Field("ranking", "double"),
        Field("player_id"),
        Field("ranking_points", "double"),
    ),
)

SEASON_END_RANKS = TableSpec(
    name="season_end_ranks",
    fields=(
        Field("season", "int", required=True),
        Field("player_id", required=True),
        Field("n_lists", "bigint"),
        Field("best_rank", "double"),
        Field("last_date", "date"),
        Field("last_rank", "double"),
        Field("last_points", "double"),
    ),
    key=("season", "player_id"),
)


def filter_valid_entries(rankings_df: DataFrame) -> DataFrame:
    """Keep entries with a player, a ranking and a valid date, which is renamed to ``list_date``."""
    parsed_df = rankings_df.selectExpr(
        *conform_columns(rankings_df, [Field("ranking_date", "date")])
    )
    valid_df = parsed_df.filter(all_not_null(["player_id", "ranking", "ranking_date"]))
    return valid_df.withColumnRenamed("ranking_date", "list_date")


def season_end_ranks(rankings_df: DataFrame) -> DataFrame:
    """Return each player's best and latest ranking per season.

    Ties on the latest date are broken by the lowest ranking value, then the most points.
    """
    return (
        filter_valid_entries(rankings_df)
        .groupBy("season", "player_id")
        .agg(
            *to_aliased_columns(
                n_lists="count(DISTINCT list_date)",
                best_rank="min(ranking)",
                final="max(struct(list_date, -ranking, ranking_points, ranking))",
            )
        )
        .selectExpr(
            "* EXCEPT (final)",
            "final.list_date AS last_date",
            "final.ranking AS last_rank",
            "final.ranking_points AS last_points",
        )
    )


SEASON_END_JOB = TableJob(SEASON_END_RANKS, season_end_ranks)
