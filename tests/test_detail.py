"""Test that the match detail joins shuffle each match once and handle a skewed tournament."""

import pytest

from courtledger.analysis.detail import DETAIL_COLUMNS, build_match_details
from courtledger.plans import exploration
from courtledger.schema import PLAYERS, RANKINGS, TOURNAMENTS
from courtledger.sides import (
    side_player_lookups,
    side_ranking_lookups,
    tournament_lookup,
)
from tests.shuffles import N_MATCHES, create_synthetic_tables, count_shuffled_rows
from tests.support import assert_rows_equal, largest_partition_share, to_rows

SKEWED_TOURNAMENT_EXPR = "if(id % 3 > 0, 0, id DIV 20)"


@pytest.mark.parametrize("tourney", ["id DIV 20", SKEWED_TOURNAMENT_EXPR])
def test_matches_are_shuffled_once_for_join_and_once_for_sort(
    spark, as_if_large, tmp_path, tourney
):
    data = create_synthetic_tables(spark, tmp_path, tourney)
    expected = data.matches
    for lookup in (
        tournament_lookup(data.tournaments, *TOURNAMENTS.value_columns),
        *side_player_lookups(data.players, *PLAYERS.value_columns),
        *side_ranking_lookups(data.rankings, *RANKINGS.value_columns, how="left"),
    ):
        expected = expected.join(lookup.table, lookup.on, lookup.how)
    result = build_match_details(data, ordered=True)
    assert count_shuffled_rows(result, "winner_aces") == N_MATCHES + expected.count()
    assert_rows_equal(result, to_rows(expected.select(*DETAIL_COLUMNS)))


def test_skewed_tournament_is_split_across_partitions(
    spark, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr("courtledger.operators.joins._ROWS_PER_PART", 1000)
    data = create_synthetic_tables(spark, tmp_path, SKEWED_TOURNAMENT_EXPR)
    assert largest_partition_share(build_match_details(data)) < 0.3


def test_only_skewed_tournament_rankings_are_replicated(spark, as_if_large, tmp_path):
    data = create_synthetic_tables(spark, tmp_path, SKEWED_TOURNAMENT_EXPR)
    n_hot_key_rankings = data.rankings.filter("tourney_id = '0'").count()
    n_replicated = n_hot_key_rankings * spark.sparkContext.defaultParallelism
    result = exploration.match_detail(spark, data.path)
    n_sorted = len(result.collect())
    assert (
        count_shuffled_rows(result, "_rank:") - n_sorted
        <= data.rankings.count() + n_replicated
    )


def test_column_profile_shuffles_each_match_once(spark, as_if_large, tmp_path):
    profile = exploration.profile_columns(
        spark, create_synthetic_tables(spark, tmp_path).path
    )
    assert count_shuffled_rows(profile, "winner_aces") == N_MATCHES
    non_null_counts = {row.column_name: row.n_present for row in profile.collect()}
    assert (
        non_null_counts["loser_name"] == N_MATCHES
        and non_null_counts["winner_rank"] == N_MATCHES * 4 // 5
    )


def test_player_lookup_requests_are_batched_across_partitions(
    spark, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr("courtledger.operators.joins._ROWS_PER_PART", 100)
    data = create_synthetic_tables(spark, tmp_path)
    profile = exploration.profile_columns(spark, data.path)
    n_stored = N_MATCHES + data.rankings.count() + data.tournaments.count()
    n_players_shuffled = count_shuffled_rows(profile, "_ioc:")
    assert (
        count_shuffled_rows(profile) - n_stored - n_players_shuffled
        < n_players_shuffled / 2
    )
    non_null_counts = {row.column_name: row.n_present for row in profile.collect()}
    assert non_null_counts["winner_name"] == non_null_counts["loser_name"] == N_MATCHES
