"""Check that the main jobs avoid unneeded scans and shuffles and recover from shuffle file loss."""

import re

import pytest

from courtledger.plans import (
    exploration,
    exploration_sql,
    players,
    players_sql,
    studies,
)
from tests.support import (
    assert_rows_equal,
    run_duckdb_query,
    get_executed_plan,
    to_rows,
)


def columns_read(plan: str) -> set[str]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return {name for scan in scans for name in re.findall(r"(\w+)#", scan)}


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_height_study_prunes_columns_and_shuffles_once(spark, sample_dir):
    plan = get_executed_plan(studies.height_vs_aces(spark, sample_dir))
    side_columns = {
        f"{side}_{name}" for side in ("winner", "loser") for name in ("id", "aces")
    }
    assert columns_read(plan) == {"season", "player_id", "height", *side_columns}
    assert count_shuffles(plan) == 1 and "PushedFilters: [IsNotNull(height)" in plan


def test_first_serve_study_scans_once_without_joins(spark, sample_dir):
    plan = get_executed_plan(studies.first_serve_effect(spark, sample_dir))
    assert (
        len(columns_read(plan)) == 4
        and plan.count("FileScan") == 1
        and "Join" not in plan
    )


def test_categorical_profile_does_not_sort_matches_or_read_rankings(spark, sample_dir):
    plan = get_executed_plan(exploration.describe_categorical(spark, sample_dir))
    assert plan.count("FileScan") == 4 and "rangepartitioning" not in plan


@pytest.mark.parametrize("job", [exploration.match_sides, exploration.parse_set_scores])
def test_reshaping_needs_no_shuffle(spark, sample_dir, job):
    assert count_shuffles(get_executed_plan(job(spark, sample_dir))) == 0


def unregister_first_map_outputs(spark) -> None:
    """Unregister the first map output of every shuffle to simulate executor loss."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    shuffle_statuses = tracker.shuffleStatuses().values().iterator()
    while shuffle_statuses.hasNext():
        status = shuffle_statuses.next()
        if status.numAvailableMapOutputs():
            status.removeMapOutput(0, block_manager_id)
    tracker.incrementEpoch()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (exploration.match_detail, exploration_sql.JOINED_MATCHES),
        (exploration.sort_matches, exploration_sql.NUMBERED_MATCHES),
        (players.longest_win_streaks, players_sql.WIN_STREAKS),
        (players.ranks_as_of_tournament, players_sql.FILLED_RANKS),
    ],
    ids=["detail", "numbering", "streaks", "as_of"],
)
def test_results_are_correct_after_partial_shuffle_recomputation(
    spark, as_if_large, sample_dir, job, statement
):
    result = job(spark, sample_dir)
    result.toArrow()
    unregister_first_map_outputs(spark)
    assert_rows_equal(result, to_rows(run_duckdb_query(sample_dir, statement)))
