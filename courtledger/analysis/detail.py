"""Denormalised views of the warehouse, with one row per match, side or set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.sql import literal
from courtledger.operators.joins import join_lookups, join_lookups_copartitioned
from courtledger.operators.ordering import add_row_numbers
from courtledger.schema import (
    MATCH_STATISTICS,
    PLAYERS,
    RANKINGS,
    SIDES,
    STATISTICS,
    TOURNAMENTS,
)
from courtledger.sides import (
    unpivot_sides,
    side_player_lookups,
    side_ranking_lookups,
    tournament_lookup,
)
from courtledger.tables import MatchTables

DETAIL_COLUMNS = (
    *TOURNAMENTS.value_columns,
    "season",
    *(f"{side}_{name}" for side in SIDES for name in PLAYERS.value_columns),
    "score",
    "best_of",
    "round",
    "minutes",
    *MATCH_STATISTICS,
    *(f"{side}_{name}" for side in SIDES for name in RANKINGS.value_columns),
)

# Matches both sides' games and optional tie-break points, delimited by spaces or string boundaries.
_SET_SCORE_PATTERN = literal(
    r"(?<![^ ])[0-9]{1,2}-[0-9]{1,2}(?:\([0-9]{1,2}\))?(?![^ ])"
)


def build_match_details(
    tables: MatchTables, ordered: bool = False, ranked: bool = True
) -> DataFrame:
    """Join each match to its tournament, both players and, where available, both rankings.

    ``ordered=True`` sorts the rows by tournament date (nulls last), then by match number.
    ``ranked=False`` omits the four ranking columns, which skips the two largest joins. Spark
    cannot eliminate those joins itself because it does not know that they never add rows.
    """
    ranking_lookups = (
        side_ranking_lookups(tables.rankings, *RANKINGS.value_columns, how="left")
        if ranked
        else []
    )
    joined = join_lookups_copartitioned(
        tables.matches,
        *ranking_lookups,
        tournament_lookup(tables.tournaments, *TOURNAMENTS.value_columns),
        *side_player_lookups(tables.players, *PLAYERS.value_columns),
        by=["tourney_id"],
        spread_by=["match_id"],
    )
    if ordered:
        # match_id breaks ties, which also lets rows with the same date and number span partitions.
        joined = joined.orderBy(
            F.asc_nulls_last("tourney_date"), "match_num", "match_id"
        )
    return joined.selectExpr(
        *(name for name in DETAIL_COLUMNS if name in joined.columns)
    )


def add_match_numbers(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Assign global 1-based row numbers in chronological order, for exports and pagination."""
    columns = ["match_id", "tourney_date", "match_num", "tourney_id", "season"]
    dated_matches = join_lookups(
        matches, tournament_lookup(tournaments, "tourney_date"), spread_by=["match_id"]
    )
    order_by = [F.asc_nulls_last("tourney_date"), "match_num", "tourney_id", "season"]
    return add_row_numbers(dated_matches.select(*columns), order_by).select(
        "position", *columns
    )


def unpivot_player_sides(matches: DataFrame) -> DataFrame:
    """Unpivot each match into two rows, each with a player, their opponent and their statistics."""
    side_columns = ["player_id", "opponent_id", *STATISTICS]
    sides = unpivot_sides(matches, ["match_id", "season", "tourney_id"], side_columns)
    return sides.selectExpr("match_id", "type", "season", "tourney_id", *side_columns)


def set_scores(matches: DataFrame) -> DataFrame:
    """Parse the free-text score into one row per set, such as ``6-4`` or ``7-6(10)``."""
    return (
        matches.selectExpr("*", "concat(' ', score, ' ') ILIKE '% ret %' AS retired")
        .selectExpr(
            "*",
            f"posexplode(regexp_extract_all(score, {_SET_SCORE_PATTERN}, 0)) AS (place, piece)",
        )
        .selectExpr(
            "*", "split(replace(replace(piece, ')'), '(', '-'), '-') AS numbers"
        )
        .selectExpr(
            "match_id",
            "place + 1 AS set_no",
            "int(numbers[0]) AS winner_games",
            "int(numbers[1]) AS loser_games",
            "int(get(numbers, 2)) AS tiebreak_points",
            "retired",
        )
    )
