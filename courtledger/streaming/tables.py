"""Incrementally update tables from a stream of source matches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtledger.functions.sql import all_not_null, listed, quoted
from courtledger.operators.frames import deduplicate_stream, create_small_dataframe
from courtledger.operators.joins import join_lookups
from courtledger.schema import MATCHES, PLAYER_DETAILS, PLAYERS, SIDES, Field, TableSpec
from courtledger.sides import (
    MATCH_FIELDS,
    unpivot_sides,
    side_player_lookups,
    tournament_lookup,
)
from courtledger.streaming.plumbing import BatchTable, StreamJob
from courtledger.warehouse.database import Warehouse

PLAYER_UPDATES = TableSpec(
    name="player_updates",
    fields=(
        Field("player_id", required=True),
        *(Field(name, PLAYERS.field(name).dtype) for name in PLAYER_DETAILS),
        Field("first_season", "int"),
        Field("last_season", "int"),
    ),
    key=("player_id",),
)

_MERGED_PLAYERS = f"""
    SELECT player_id, {", ".join(f"newest.{name}" for name in PLAYER_DETAILS)},
           first_season, newest.last_season
    FROM (SELECT player_id, min(first_season) AS first_season,
                 max(struct(last_season, {listed(PLAYER_DETAILS)})) AS newest
          FROM {{updates}} GROUP BY player_id)"""

# Source fields read by the player upsert and the match enrichment.
PLAYER_FIELDS = [
    "season",
    *(
        f"{side}_{name}"
        for side in SIDES
        for name in ("id", "name", "hand", "ht", "ioc")
    ),
]
MATCH_IDS = [*MATCHES.key, "winner_id", "loser_id"]


def distinct_matches(rows: DataFrame, folder: str) -> StreamJob:
    """Deduplicate match rows and append them to a table.

    Corrections can arrive years late, so there is no watermark and state retains every row seen.
    """
    spark = rows.sparkSession
    path = f"{folder}/matches"
    deduped = deduplicate_stream(rows.selectExpr(*MATCH_FIELDS))
    writer = deduped.writeStream.format("parquet").option("path", path)
    return StreamJob(
        spark, writer, folder, lambda: spark.read.schema(deduped.schema).parquet(path)
    )


def current_players(rows: DataFrame, warehouse: Warehouse, folder: str) -> StreamJob:
    """Upsert each player's latest details into the warehouse's ``current_players``.

    The latest season takes precedence, with ties broken by the greatest detail values. This merge
    is idempotent and order-independent, so each micro-batch only appends one row per player to
    ``player_updates``, and ``current_players`` is a view that merges them on read. The table is
    compacted whenever it doubles in size, keeping the amortised cost proportional to batch size.
    """
    spark = warehouse.spark
    view = f"{quoted(warehouse.name)}.current_players"
    table = warehouse.create([PLAYER_UPDATES]).table(PLAYER_UPDATES)
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS {_MERGED_PLAYERS.format(updates=table.name)}"
    )

    def merge_updates(updates: DataFrame) -> DataFrame:
        return updates.sparkSession.sql(_MERGED_PLAYERS, updates=updates)

    def upsert(batch_df: DataFrame, _batch_id: int) -> None:
        table.append(merge_updates(batch_df))
        spark.catalog.refreshTable(table.name)
        if table.has_doubled():
            table.rewrite(merge_updates(table.read()))

    player_updates = (
        unpivot_sides(rows, ["season"], ["player_id", *PLAYER_DETAILS])
        .filter("player_id IS NOT NULL")
        .selectExpr(
            "player_id",
            *PLAYER_DETAILS,
            "season AS first_season",
            "season AS last_season",
        )
    )
    writer = player_updates.writeStream.foreachBatch(upsert)
    return StreamJob(spark, writer, folder, lambda: spark.table(view))


def enriched_matches(
    rows: DataFrame, tournaments: DataFrame, players: DataFrame, folder: str
) -> StreamJob:
    """Append matches with tournament and player details. ``resolved`` means all lookups matched."""

    def enrich(matches: DataFrame) -> DataFrame:
        return join_lookups(
            matches,
            tournament_lookup(tournaments, "tourney_name", "tourney_date", how="left"),
            *side_player_lookups(players, "name", "height", how="left"),
        ).selectExpr(
            *MATCH_IDS,
            "tourney_name",
            "tourney_date",
            *(f"{side}_{name}" for side in SIDES for name in ("name", "height")),
            f"{all_not_null(['tourney_name', 'winner_name', 'loser_name'])} AS resolved",
        )

    spark = rows.sparkSession
    stream = rows.select(*MATCH_IDS)
    empty_df = create_small_dataframe(spark, [], stream.schema.toDDL())
    table = BatchTable(spark, f"{folder}/matches", enrich(empty_df).schema)
    # Join inside foreachBatch so that each micro-batch can handle its own skewed keys.
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: table.write(enrich(df), batch_id)
    )
    return StreamJob(spark, writer, folder, table.read)
