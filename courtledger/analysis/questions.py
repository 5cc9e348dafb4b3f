"""Follow-up analyses of serving, match duration and rank, based on the correlation matrix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from courtledger.functions.sql import all_not_null, to_aliased_columns
from courtledger.operators.correlation import compute_grouped_correlations
from courtledger.operators.frames import count_row_occurrences
from courtledger.operators.joins import join_lookups
from courtledger.operators.quantiles import summarise_counts
from courtledger.scratch import materialize
from courtledger.sides import (
    unpivot_sides,
    player_lookup,
    side_player_lookups,
    side_ranking_lookups,
    tournament_lookup,
)
from courtledger.tables import MatchTables

CORRELATION_PAIRS = (
    ("draw_size", "minutes"),
    ("draw_size", "best_of"),
    ("winner_height", "winner_aces"),
    ("minutes", "winner_serve_points"),
    ("minutes", "winner_break_points_faced"),
    ("winner_first_serve_in", "winner_first_serve_won"),
    ("winner_serve_points", "winner_double_faults"),
)
RANK_GAP_BOUNDS = (0, 10, 25, 50, 100, 250, 500, 1000)
HEIGHT_BAND_CM = 5
TOP_RANK = 100


def compute_correlations_by_season(
    tables: MatchTables, pairs: Sequence[tuple[str, str]] = CORRELATION_PAIRS
) -> DataFrame:
    """Compute each column pair's correlation per season and across all seasons."""
    winner_lookup, _ = side_player_lookups(tables.players, "height")
    joined = join_lookups(
        tables.matches,
        tournament_lookup(tables.tournaments, "draw_size"),
        winner_lookup,
        spread_by=["match_id"],
    )
    return compute_grouped_correlations(joined, pairs, by=["season"])


def serve_rates(matches: DataFrame) -> DataFrame:
    """Compute first-serve-in and serve win rates as ratios of totals per season and side."""
    serve_columns = [
        "serve_points",
        "first_serve_in",
        "first_serve_won",
        "second_serve_won",
    ]
    second_serves = "sum(serve_points) - sum(first_serve_in)"
    return (
        unpivot_sides(matches, ["season"], serve_columns)
        .filter(all_not_null(serve_columns))
        .groupBy("season", "type")
        .agg(
            *to_aliased_columns(
                n_sides="count(*)",
                first_in_rate="try_divide(sum(first_serve_in), sum(serve_points))",
                first_won_rate="try_divide(sum(first_serve_won), sum(first_serve_in))",
                second_won_rate=f"try_divide(sum(second_serve_won), {second_serves})",
            )
        )
    )


def compute_ace_rates_by_height(
    tables: MatchTables, band_cm: int = HEIGHT_BAND_CM
) -> DataFrame:
    """Compute aces per serve point by surface and height band, normalising for match length."""
    sides = unpivot_sides(
        tables.matches,
        ["match_id", "tourney_id"],
        ["player_id", "aces", "serve_points"],
    )
    return (
        join_lookups(
            sides.filter("aces IS NOT NULL AND serve_points > 0"),
            tournament_lookup(tables.tournaments, "surface"),
            player_lookup(tables.players.filter("height IS NOT NULL"), "height"),
            spread_by=["match_id"],
        )
        .groupBy(
            "surface",
            *to_aliased_columns(
                height_band=f"try_multiply(floor(height / {band_cm:d}), {band_cm:d})"
            ),
        )
        .agg(
            *to_aliased_columns(
                n_sides="count(*)",
                n_players="count(DISTINCT player_id)",
                mean_aces="avg(aces)",
                ace_rate="sum(aces) / sum(serve_points)",
            )
        )
    )


def summarise_match_durations(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile of minutes over a cube of three dimensions.

    ``rolled_up`` is a bitmask of omitted dimensions: draw size (4), best-of (2) and surface (1).
    """
    dimensions = {"draw_size": 4, "best_of": 2, "surface": 1}
    grouping_exprs = {
        name: f"if(rolled_up & {bit} = 0, {name}, NULL)"
        for name, bit in dimensions.items()
    }
    timed_matches = join_lookups(
        matches.filter("minutes IS NOT NULL"),
        tournament_lookup(tournaments, "draw_size", "surface"),
        spread_by=["match_id"],
    )
    # Pre-aggregate so the eight grouping sets expand the frequency table, not the match rows.
    counts = (
        count_row_occurrences(
            timed_matches.selectExpr(*dimensions, "minutes AS value"), "n"
        )
        .selectExpr("*", "explode(sequence(0, 7)) AS rolled_up")
        .groupBy("rolled_up", *to_aliased_columns(**grouping_exprs), "value")
        .agg(*to_aliased_columns(n="sum(n)"))
    )
    quantiles = {"median_minutes": 0.5, "p90_minutes": 0.9}
    return summarise_counts(counts, ["rolled_up", *dimensions], quantiles).selectExpr(
        "rolled_up", *dimensions, "n AS n_matches", "mean AS mean_minutes", *quantiles
    )


def summarise_ranks_by_age(df: DataFrame) -> DataFrame:
    """Summarise the rank distribution by age. Players count once per tournament, not per match."""
    required_columns = ["tourney_id", "player_id", "age", "rank"]
    entries = materialize(
        unpivot_sides(df, ["season", "tourney_id"], required_columns[1:])
        .filter(all_not_null(required_columns))
        .groupBy("season", "tourney_id", "player_id")
        .agg(
            *to_aliased_columns(
                age_years="try_cast(floor(min(age)) AS INT)", value="min(rank)"
            )
        )
        .select("age_years", "player_id", "value"),
        "entries",
    )
    counts = count_row_occurrences(entries.drop("player_id"), "n")
    rank_stats = summarise_counts(counts, ["age_years"], {"median_rank": 0.5})
    player_counts = entries.groupBy(*to_aliased_columns(age="age_years")).agg(
        *to_aliased_columns(
            n_players="count(DISTINCT player_id)",
            n_top=f"count_if(value <= {TOP_RANK})",
        )
    )
    return rank_stats.join(
        player_counts, rank_stats["age_years"].eqNullSafe(player_counts["age"])
    ).selectExpr(
        "age_years",
        "n AS n_entries",
        "n_players",
        "min_value AS best_rank",
        "median_rank",
        f"n_top / n AS top_{TOP_RANK}_share",
    )


def compute_upset_rates(
    matches: DataFrame, rankings: DataFrame, gap_bounds: Sequence[int] = RANK_GAP_BOUNDS
) -> DataFrame:
    """Compute the worse-ranked player's win rate by best-of format and rank gap bucket."""
    ranking_lookups = side_ranking_lookups(rankings.filter("rank IS NOT NULL"), "rank")
    when_clauses = (
        f"WHEN abs(winner_rank - loser_rank) >= {g:d} THEN {g:d}"
        for g in sorted(gap_bounds)[::-1]
    )
    return (
        join_lookups(matches, *ranking_lookups, spread_by=["match_id"])
        .filter("winner_rank != loser_rank")
        .groupBy(
            "best_of",
            *to_aliased_columns(gap_from=f"CASE {' '.join(when_clauses)} END"),
        )
        .agg(
            *to_aliased_columns(
                n_matches="count(*)", n_upsets="count_if(winner_rank > loser_rank)"
            )
        )
        .selectExpr("*", "n_upsets / n_matches AS upset_rate")
    )
