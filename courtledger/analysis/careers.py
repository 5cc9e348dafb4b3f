"""Player career analyses: season totals, head-to-head, form, streaks, ranks, attribute history."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.sql import listed, to_aliased_columns
from courtledger.operators.frames import get_mode_by_group
from courtledger.operators.joins import join_as_of, join_lookups
from courtledger.operators.ordering import add_running_total, top_k
from courtledger.schema import PLAYER_DETAILS, Field, TableSpec
from courtledger.seasons import join_season_metrics
from courtledger.sides import unpivot_sides, tournament_lookup
from courtledger.tables import MatchTables
from courtledger.warehouse.batches import (
    estimate_birth_years,
    get_most_frequent_birth_years,
)
from courtledger.warehouse.database import Warehouse
from courtledger.warehouse.ranking_lists import filter_valid_entries

PLAYER_SEASONS = TableSpec(
    name="player_seasons",
    fields=(
        Field("season", "int", required=True),
        Field("player_id", required=True),
        Field("wins", "bigint"),
        Field("losses", "bigint"),
        Field("n_tournaments", "bigint"),
        Field("aces", "bigint"),
        Field("serve_points", "bigint"),
        Field("ace_rate", "double"),
        Field("best_rank", "double"),
    ),
    key=("season", "player_id"),
)

ROLLING_FORM_DAYS = 364

# Only sum sides where both counts are non-null, to avoid biasing the ace rate.
_ACE_AGGREGATES = {
    "aces": "sum(aces) FILTER (WHERE serve_points IS NOT NULL)",
    "serve_points": "sum(serve_points) FILTER (WHERE aces IS NOT NULL)",
}


def player_seasons(matches: DataFrame, rankings: DataFrame) -> DataFrame:
    """Aggregate results, serve statistics and best rank per player and season played."""
    key_columns = list(PLAYER_SEASONS.key)
    results = (
        unpivot_sides(
            matches, ["season", "tourney_id"], ["player_id", *_ACE_AGGREGATES]
        )
        .groupBy(*key_columns)
        .agg(
            *to_aliased_columns(
                wins="count_if(type = 'winner')",
                losses="count_if(type = 'loser')",
                n_tournaments="count(DISTINCT tourney_id)",
                **{
                    name: f"coalesce({expr}, 0)"
                    for name, expr in _ACE_AGGREGATES.items()
                },
            )
        )
        .selectExpr("*", "try_divide(aces, serve_points) AS ace_rate")
    )
    return results.join(
        rankings.groupBy(*key_columns).agg(*to_aliased_columns(best_rank="min(rank)")),
        key_columns,
        "left",
    )


def write_player_seasons(
    tables: MatchTables, target: Warehouse, seasons: Collection[int] | None = None
) -> DataFrame:
    """Rebuild ``player_seasons`` for the given seasons (default: all), reading only those."""
    table = target.create([PLAYER_SEASONS]).table(PLAYER_SEASONS)
    table.replace_seasons(player_seasons(tables.matches, tables.rankings), seasons)
    return table.read()


def get_ace_leaders(
    matches: DataFrame, players: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each season's top players by aces, with their heights. Ties share a rank."""
    totals = (
        unpivot_sides(matches, ["season"], ["player_id", "aces"])
        .filter("aces IS NOT NULL")
        .groupBy("season", "player_id")
        .agg(*to_aliased_columns(total_aces="sum(aces)", n_sides="count(*)"))
    )
    return (
        top_k(totals, top_n, [F.desc("total_aces")], ["season"])
        .join(players, "player_id", "left")
        .select(
            "season", "player_id", "place", "name", "height", "total_aces", "n_sides"
        )
    )


def compute_head_to_head(matches: DataFrame) -> DataFrame:
    """Compute the head-to-head record of each pair of opponents; ``player_a`` is the lower id."""
    pair = to_aliased_columns(
        player_a="least(winner_id, loser_id)", player_b="greatest(winner_id, loser_id)"
    )
    return (
        matches.filter("winner_id != loser_id")
        .groupBy(*pair)
        .agg(
            *to_aliased_columns(
                wins_a="count_if(winner_id < loser_id)",
                wins_b="count_if(winner_id > loser_id)",
                first_season="min(season)",
                last_season="max(season)",
                total_minutes="sum(minutes)",
            )
        )
    )


def _add_tournament_date(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    date_lookup = tournament_lookup(
        tournaments.filter("tourney_date IS NOT NULL"), "tourney_date"
    )
    return join_lookups(matches, date_lookup, spread_by=["match_id"])


def compute_rolling_form(
    matches: DataFrame, tournaments: DataFrame, days: int = ROLLING_FORM_DAYS
) -> DataFrame:
    """Compute each player's results and ace rate over the ``days`` before each date they played.

    Sides are pre-aggregated by day, so a window has at most one row per day for any player.
    """
    daily_totals = (
        unpivot_sides(
            _add_tournament_date(matches, tournaments),
            ["tourney_date"],
            ["player_id", *_ACE_AGGREGATES],
        )
        .groupBy("player_id", "tourney_date")
        .agg(
            *to_aliased_columns(
                n_sides="count(*)", wins="count_if(type = 'winner')", **_ACE_AGGREGATES
            )
        )
    )
    window = f"""OVER (PARTITION BY player_id ORDER BY unix_date(tourney_date)
                       RANGE BETWEEN {days:d} PRECEDING AND 1 PRECEDING)"""
    return daily_totals.selectExpr(
        "player_id",
        "tourney_date",
        f"coalesce(sum(n_sides) {window}, 0) AS n_sides",
        f"coalesce(sum(wins) {window}, 0) AS wins",
        f"try_divide(sum(aces) {window}, sum(serve_points) {window}) AS ace_rate",
    )


def compute_win_streaks(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Compute each player's longest win streak (the earliest on ties) and number of streaks.

    Uses gaps and islands: wins with the same running loss count form one streak.
    """
    order_by = ["tourney_date", "tourney_id", "season", "match_num"]
    dated_matches = _add_tournament_date(
        matches.filter("winner_id != loser_id"), tournaments
    )
    sides = unpivot_sides(dated_matches, [*order_by, "match_id"], ["player_id"])
    timeline = add_running_total(
        sides, "int(type = 'loser')", order_by, ["player_id"], "losses"
    )
    sort_key = f"struct({listed(order_by)}, match_id)"
    return (
        timeline.filter("type = 'winner'")
        .groupBy("player_id", "losses")
        .agg(
            *to_aliased_columns(
                streak_length="count(*)",
                first_match_id=f"min({sort_key}).match_id",
                last_match_id=f"max({sort_key}).match_id",
            )
        )
        .groupBy("player_id")
        .agg(
            *to_aliased_columns(
                best="max(struct(streak_length, -losses, first_match_id, last_match_id))",
                n_streaks="count(*)",
            )
        )
        .select(
            "player_id",
            "best.streak_length",
            "best.first_match_id",
            "best.last_match_id",
            "n_streaks",
        )
    )


def backfill_rankings(
    rankings: DataFrame, tournaments: DataFrame, ranking_lists: DataFrame
) -> DataFrame:
    """Join each ranking to the latest published list as of its tournament date to fill nulls."""
    grouped_entries = filter_valid_entries(ranking_lists).groupBy(
        "player_id", "list_date"
    )
    published_ranks = grouped_entries.agg(*to_aliased_columns(list_rank="min(ranking)"))
    dated_rankings = join_lookups(
        rankings.selectExpr(
            "ranking_id", "tourney_id", "player_id", "rank AS stored_rank"
        ),
        tournament_lookup(tournaments, "tourney_date", how="left"),
    ).drop("tourney_id")
    return join_as_of(
        dated_rankings,
        published_ranks,
        ["player_id"],
        "tourney_date",
        "list_date",
        probe=rankings,
    ).selectExpr(
        "ranking_id",
        "player_id",
        "stored_rank",
        "list_date",
        "list_rank",
        "coalesce(stored_rank, list_rank) AS filled_rank",
    )


def build_attribute_history(df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each player's name, hand, height and country.

    Each season is reduced to its most frequent version, so the window functions see at most one
    row per player and season. ``until_season`` is null for the current period.
    """
    sides = unpivot_sides(df, ["season"], ["player_id", *PLAYER_DETAILS])
    season_modes = get_mode_by_group(
        sides.filter("player_id IS NOT NULL"), ["player_id", "season"], PLAYER_DETAILS
    )
    attributes = f"struct({listed(PLAYER_DETAILS)})"
    window = "OVER (PARTITION BY player_id ORDER BY season)"
    return (
        season_modes.selectExpr(
            "*",
            f"NOT {attributes} <=> lag({attributes}) {window} AS starts_period",
            f"row_number() {window} AS nth",
            "count(*) OVER (PARTITION BY player_id) AS n_all",
        )
        .filter("starts_period")
        .selectExpr(
            "player_id",
            "season AS from_season",
            f"lead(season) {window} AS until_season",
            *PLAYER_DETAILS,
            f"int(coalesce(lead(nth) {window}, n_all + 1) - nth) AS n_seasons",
        )
    )


def birth_years(df: DataFrame) -> DataFrame:
    """Return the modal birth year estimate per player and season, with the season-wide mode."""
    counts = (
        estimate_birth_years(df)
        .filter("player_id IS NOT NULL")
        .groupBy("season", "player_id", "birth_year")
        .agg(*to_aliased_columns(n="count(birth_year)"))
    )
    player_modes = counts.groupBy("season", "player_id").agg(
        *to_aliased_columns(
            n_estimates="sum(n)", own_year="min(struct(-n, birth_year)).birth_year"
        )
    )
    season_modes = get_most_frequent_birth_years(df, ["season"])
    return join_season_metrics(player_modes, season_modes).selectExpr(
        "season",
        "player_id",
        "n_estimates",
        "try_cast(own_year AS INT) AS player_birth_year",
        "try_cast(birth_year AS INT) AS season_birth_year",
    )
