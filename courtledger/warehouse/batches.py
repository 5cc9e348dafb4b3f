"""Normalise source matches into the four warehouse tables, for all seasons at once.

Rows are deduplicated on all columns, never by key: conflicting versions of a key must be retained
so that validation can detect them. Values keep their source types until validation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from courtledger.functions.values import birth_year
from courtledger.operators.frames import get_mode_by_group
from courtledger.operators.joins import Lookup, join_lookups
from courtledger.schema import (
    MATCHES,
    PLAYER_DETAILS,
    PLAYERS,
    RANKINGS,
    SIDES,
    TOURNAMENTS,
    TableSpec,
)
from courtledger.scratch import materialize
from courtledger.seasons import join_season_metrics
from courtledger.sides import (
    MATCH_FIELDS,
    SOURCE_NAMES,
    unpivot_sides,
    with_stored_names,
)


@dataclass(frozen=True)
class TableJob:
    """A table's load definition. ``transform`` maps source rows to table rows plus ``season``."""

    table: TableSpec
    transform: Callable[[DataFrame], DataFrame]


def tournament_batches(rows: DataFrame) -> DataFrame:
    """Return the distinct tournaments for each season."""
    return rows.select("season", *TOURNAMENTS.columns).distinct()


def player_versions(rows: DataFrame) -> DataFrame:
    """Return the distinct player details for each season, across winners and losers."""
    return (
        unpivot_sides(rows, ["season"], ["player_id", *PLAYER_DETAILS])
        .drop("type")
        .distinct()
    )


def estimate_birth_years(rows: DataFrame) -> DataFrame:
    """Estimate each winner's and loser's ``birth_year`` from season and age; null if age is null."""
    return unpivot_sides(rows, ["season"], ["player_id", "age"]).selectExpr(
        "season", "player_id", f"{birth_year('season', 'age')} AS birth_year"
    )


def get_most_frequent_birth_years(
    rows: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return each group's modal ``birth_year`` (earliest on ties) and its estimate count ``n``."""
    estimates = estimate_birth_years(rows).filter("birth_year IS NOT NULL")
    return get_mode_by_group(estimates, group_cols, ["birth_year"])


def player_batches(rows: DataFrame) -> DataFrame:
    """Return players, all assigned the most frequent birth year across their season."""
    per_season = get_most_frequent_birth_years(rows, ["season"]).drop("n")
    return join_season_metrics(player_versions(rows), per_season)


def player_batches_with_own_years(rows: DataFrame) -> DataFrame:
    """Return players, each with their own most frequent birth year estimate for the season."""
    join_key = ["season", "player_id"]
    per_player = materialize(
        get_most_frequent_birth_years(rows, join_key).drop("n"), "birth-years"
    )
    versions = materialize(player_versions(rows), "player-versions")
    return join_lookups(versions, Lookup(per_player, join_key, "left"))


def ranking_batches(rows: DataFrame) -> DataFrame:
    """Return each player's ranking at each tournament, including null ranks."""
    sides = unpivot_sides(
        rows, ["season", "tourney_id"], ["player_id", "rank", "points"]
    )
    return sides.drop("type").distinct()


def match_batches(rows: DataFrame) -> DataFrame:
    """Return the distinct matches with warehouse column names."""
    return with_stored_names(rows.selectExpr(*MATCH_FIELDS)).distinct()


TOURNAMENT_JOB = TableJob(TOURNAMENTS, tournament_batches)
PLAYER_JOB = TableJob(PLAYERS, player_batches)
OWN_BIRTH_YEAR_PLAYER_JOB = TableJob(PLAYERS, player_batches_with_own_years)
RANKING_JOB = TableJob(RANKINGS, ranking_batches)
MATCH_JOB = TableJob(MATCHES, match_batches)

STANDARD_JOBS = (TOURNAMENT_JOB, PLAYER_JOB, RANKING_JOB, MATCH_JOB)
OWN_BIRTH_YEAR_JOBS = (
    TOURNAMENT_JOB,
    OWN_BIRTH_YEAR_PLAYER_JOB,
    RANKING_JOB,
    MATCH_JOB,
)

# Warehouse column constraints, mapped to the corresponding source field names.
DELIVERED_FIELDS = (
    *TOURNAMENTS.fields,
    *(
        replace(MATCHES.field(name), name=SOURCE_NAMES.get(name, name))
        for name in MATCHES.value_columns
    ),
    *(
        replace(PLAYERS.field(name), name=f"{side}_{name}")
        for side in SIDES
        for name in ("name", "hand", "ioc")
    ),
)

# Transforms producing the distinct source rows in which each table's key must be unique per season.
VERSION_TRANSFORMS = {
    TOURNAMENTS: tournament_batches,
    PLAYERS: player_versions,
    MATCHES: match_batches,
    RANKINGS: ranking_batches,
}
