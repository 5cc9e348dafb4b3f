"""Tests for row numbering, running totals, top-k, sampling and quantiles across partitions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtledger.operators.frames import count_row_occurrences
from courtledger.operators.ordering import (
    add_row_numbers,
    add_running_total,
    sample_groups,
    top_k,
)
from courtledger.operators.quantiles import summarise_counts
from tests.support import assert_rows_equal, largest_partition_share, to_rows


@pytest.fixture
def rows(spark, as_if_large):
    """Return a skewed DataFrame with a hot key, a null key and a single-row group."""
    return spark.range(0, 6000, 1, 5).selectExpr(
        "id",
        "CASE WHEN id < 4000 THEN 'hot' WHEN id = 4000 THEN 'one' WHEN id > 4500 THEN 'z' END team",
        "pmod(xxhash64(id), 700) AS value",
    )


@pytest.mark.parametrize("within", [[], ["team"]])
def test_row_numbers_match_window_function(rows, within):
    partition_clause = "PARTITION BY team" if within else ""
    expected = rows.selectExpr(
        "*", f"row_number() OVER ({partition_clause} ORDER BY value DESC, id)"
    )
    assert_rows_equal(
        add_row_numbers(rows, [F.desc("value"), "id"], within), to_rows(expected)
    )


def test_running_totals_accumulate_across_partitions(rows):
    actual = add_running_total(rows, "value", ["id"], ["team"], "total")
    expected = rows.selectExpr("*", "sum(value) OVER (PARTITION BY team ORDER BY id)")
    assert_rows_equal(actual, to_rows(expected))
    assert largest_partition_share(actual) < 0.5


def test_top_k_keeps_all_ties(rows):
    ranked = rows.selectExpr(
        "*", "rank() OVER (PARTITION BY team ORDER BY value) AS place"
    )
    assert_rows_equal(
        top_k(rows, 3, ["value"], ["team"]), to_rows(ranked.filter("place <= 3"))
    )


def test_sample_depends_on_seed_not_partitioning(rows):
    sampled = sample_groups(rows, 200, ["team"], ["id"], seed=1)
    sizes = sampled.groupBy("team", "group_size").agg(
        F.count_distinct("id"), F.count("*")
    )
    expected = [("hot", 4000), ("one", 1), (None, 500), ("z", 1499)]
    assert_rows_equal(
        sizes, [(team, size, min(size, 200), min(size, 200)) for team, size in expected]
    )
    assert_rows_equal(
        sample_groups(rows.repartition(7), 200, ["team"], ["id"], seed=1),
        to_rows(sampled),
    )
    assert set(to_rows(sample_groups(rows, 200, ["team"], ["id"], seed=2))) != set(
        to_rows(sampled)
    )


def test_quantiles_match_numpy(rows):
    quantiles = {"p0": 0, "p25": 0.25, "p90": 0.9, "p100": 1}
    values_by_team: dict = {}
    for _, team, value in rows.collect():
        values_by_team.setdefault(team, []).append(float(value))
    expected = [
        (team, len(v), np.mean(v), np.std(v, ddof=1) if len(v) > 1 else None, min(v))
        + (*np.quantile(v, list(quantiles.values())), max(v))
        for team, v in values_by_team.items()
    ]
    assert_rows_equal(
        summarise_counts(
            count_row_occurrences(rows.drop("id"), "n"), ["team"], quantiles
        ),
        expected,
    )
