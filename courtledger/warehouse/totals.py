"""Control totals computed from the stored tables to reconcile loads and deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtledger.functions.sql import to_aliased_columns
from courtledger.operators.frames import union_with_labels, union_all
from courtledger.operators.joins import join_lookups
from courtledger.schema import FACTS, PLAYERS, TOURNAMENTS
from courtledger.sides import player_lookup
from courtledger.tables import MatchTables
from courtledger.warehouse.database import Warehouse
from courtledger.warehouse.validation import LoadReport

_TOTAL_ACES = "coalesce(bigint(winner_aces), 0) + coalesce(loser_aces, 0) AS aces"


def summarise_load(warehouse: Warehouse, report: LoadReport) -> DataFrame:
    """Return each season's load status and control totals for the rows stored from it."""
    season_expr = "source_season AS season"
    combined_df = union_all(
        [
            warehouse.table(TOURNAMENTS).read().selectExpr(season_expr, "tourney_id"),
            warehouse.table(PLAYERS)
            .read()
            .selectExpr(season_expr, "player_id", "birth_year", "height"),
            warehouse.rankings.select("season", "ranking_id", "points"),
            warehouse.matches.selectExpr("season", "match_id", _TOTAL_ACES),
        ]
    )
    aggregations = {
        "n_tournaments": "count(tourney_id)",
        "n_players": "count(player_id)",
        "n_rankings": "count(ranking_id)",
        "n_matches": "count(match_id)",
        "birth_year": "min(birth_year)",
        "total_height": "sum(height)",
        "total_points": "sum(points)",
        "total_aces": "sum(aces)",
    }
    return (
        report.status_table(warehouse.spark)
        .join(
            combined_df.groupBy("season").agg(*to_aliased_columns(**aggregations)),
            "season",
            "left",
        )
        .fillna(0, [name for name in aggregations if name != "birth_year"])
    )


def summarise_season_facts(tables: MatchTables, report: LoadReport) -> DataFrame:
    """Return fact totals per stored or reloaded season; those outside the load are ``untouched``."""
    facts_df = union_all(
        [
            tables.rankings.select("season", "player_id"),
            tables.matches.selectExpr("season", "match_id", _TOTAL_ACES),
        ]
    )
    aggregations = to_aliased_columns(
        n_matches="count(match_id)",
        n_rankings="count(player_id)",
        n_players="count(DISTINCT player_id)",
        total_aces="sum(aces)",
    )
    return (
        report.status_table(tables.spark)
        .join(facts_df.groupBy("season").agg(*aggregations), "season", "full")
        .fillna(0)
        .fillna("untouched")
    )


def summarise_tournament_facts(tables: MatchTables) -> DataFrame:
    """Count matches, rankings and distinct countries of ranked players per tournament."""
    match_counts_df = tables.matches.groupBy("tourney_id").agg(
        *to_aliased_columns(n_matches="count(*)")
    )
    ranking_counts_df = (
        join_lookups(
            tables.rankings,
            player_lookup(tables.players, "ioc"),
            spread_by=["ranking_id"],
        )
        .groupBy("tourney_id")
        .agg(
            *to_aliased_columns(
                n_rankings="count(*)", n_countries="count(DISTINCT ioc)"
            )
        )
    )
    return (
        tables.tournaments.select("tourney_id", "tourney_name")
        .join(match_counts_df, "tourney_id", "left")
        .join(ranking_counts_df, "tourney_id", "left")
        .fillna(0)
    )


def compare_fact_counts(before: MatchTables, after: MatchTables) -> DataFrame:
    """Return before and after row counts and the remaining ID range per fact table and season."""
    rows_by_table = {
        spec.name: union_all(
            [
                before.read(spec).selectExpr("season", "true AS earlier"),
                after.read(spec).selectExpr("season", f"{spec.surrogate} AS id"),
            ]
        )
        for spec in FACTS
    }
    aggregations = to_aliased_columns(
        n_before="count(earlier)",
        n_after="count(id)",
        min_id="min(id)",
        max_id="max(id)",
    )
    return (
        union_with_labels("table_name", rows_by_table)
        .groupBy("table_name", "season")
        .agg(*aggregations)
    )
