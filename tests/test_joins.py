"""Tests for correctness and skew handling in lookup and as-of joins."""

import random

import pytest
from pyspark.sql import functions as F

from courtledger.operators.frames import create_small_dataframe
from courtledger.operators.joins import (
    Lookup,
    fits_broadcast,
    join_as_of,
    join_lookups,
    join_lookups_copartitioned,
    join_many_to_many,
)
from tests.shuffles import count_shuffled_rows
from tests.support import (
    assert_rows_equal,
    largest_partition_share,
    get_executed_plan,
    to_rows,
)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: half of the rows have key 0, and a few have a null key."""
    key_expr = "CASE WHEN id < 15000 THEN 0 WHEN id < 29900 THEN id DIV 3 END AS key"
    return spark.range(0, 30_000, 1, 4).selectExpr("id", key_expr)


@pytest.fixture
def names(spark):
    return spark.range(9000).selectExpr("int(id) AS key", "string(id) AS name")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_standard_join(as_if_large, facts, names, how):
    actual = join_lookups(facts, Lookup(names, ["key"], how))
    expected = facts.join(names, "key", how)
    assert "_salt_key" in get_executed_plan(actual)
    assert sorted(actual.columns) == sorted(expected.columns)
    assert_rows_equal(actual.select(*expected.columns), to_rows(expected))


@pytest.mark.parametrize("by", ["key", "lot"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_copartitioned_lookups_match_joins_on_null_and_duplicate_keys(
    as_if_large, facts, names, how, by
):
    df = facts.union(facts.filter("id % 9 = 0")).selectExpr(
        "*", "nullif(id % 500, 7) AS lot"
    )
    names_with_duplicates = names.union(names.filter("key % 5 = 1"))
    lots = names_with_duplicates.selectExpr("nullif(key, 3) AS lot", "name AS lot_name")
    lookups = Lookup(names_with_duplicates, ["key"], how), Lookup(lots, ["lot"], how)
    actual = join_lookups_copartitioned(df, *lookups, by=[by], spread_by=["id"])
    expected = df.join(names_with_duplicates, "key", how).join(lots, "lot", how)
    assert count_shuffled_rows(actual, "id:") <= df.count()
    assert_rows_equal(actual.select(*expected.columns), to_rows(expected))


def test_hot_key_is_split_across_partitions(as_if_large, facts, names):
    assert largest_partition_share(facts.join(names, "key", "left")) > 0.5
    assert (
        largest_partition_share(join_lookups(facts, Lookup(names, ["key"], "left")))
        < 0.25
    )


def test_duplicate_rows_are_split_across_partitions(as_if_large, spark, names):
    duplicates = spark.range(0, 30_000, 1, 40).selectExpr(
        "greatest(id - 25000, 0) AS key"
    )
    assert (
        largest_partition_share(join_lookups(duplicates, Lookup(names, ["key"]))) < 0.33
    )


def test_small_lookup_is_broadcast_without_shuffling_facts(facts, names):
    plan = get_executed_plan(join_lookups(facts, Lookup(names, ["key"])))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_table_with_large_uncompressed_size_is_not_broadcast(spark, facts, tmp_path):
    layouts = spark.range(300_000).selectExpr(
        "id AS key", "array_repeat('field', 49) AS layout"
    )
    layouts.write.parquet(str(tmp_path / "layouts"))
    assert (
        sum(file.stat().st_size for file in (tmp_path / "layouts").iterdir())
        < 5_000_000
    )
    parquet_df = spark.read.parquet(str(tmp_path / "layouts"))
    assert "Broadcast" not in get_executed_plan(
        join_lookups(facts.filter("key > 0"), Lookup(parquet_df, ["key"]))
    )
    assert fits_broadcast(parquet_df.filter("key < 100"))


def test_many_to_many_join_splits_hot_key_across_partitions(spark):
    people = spark.range(2003).selectExpr(
        "id", "if(id < 2000, 'common', 'rare') AS name"
    )
    pairs = join_many_to_many(people.toDF("a", "name"), people.toDF("b", "name"))
    partition_sizes = [
        n for _, n in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 2000**2 + 3**2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_as_of_join_selects_latest_record_at_or_before_fact_time(as_if_large, spark):
    rng = random.Random(2)
    keys = ["hot"] * 6 + ["a", "b", "unlisted", None]
    times = [None, *range(30)]
    facts = [(n, rng.choice(keys), rng.choice(times)) for n in range(5000)]
    history = [
        (key, time, rng.choice([None, 1, 2]))
        for key in ("hot", "a", "b", None)
        for time in rng.sample(times, 8)
    ]

    def lookup_as_of(key, time):
        comparable = [entry for entry in history if None not in (key, time, entry[1])]
        candidates = [
            entry for entry in comparable if entry[0] == key and entry[1] <= time
        ]
        return (
            max(candidates, key=lambda entry: entry[1])[1:]
            if candidates
            else (None, None)
        )

    joined = join_as_of(
        create_small_dataframe(spark, facts, "id int, key string, day int"),
        create_small_dataframe(spark, history, "key string, since int, value int"),
        ["key"],
        "day",
        "since",
    )
    assert "_salt_key" in get_executed_plan(joined)
    assert_rows_equal(joined, [(*fact, *lookup_as_of(*fact[1:])) for fact in facts])


def test_as_of_join_detects_hot_keys_from_probe_without_evaluating_facts(spark, facts):
    failing_df = facts.filter("assert_true(id < 0) IS NULL")
    history = create_small_dataframe(spark, [(0, 0)], "key bigint, since bigint")
    assert "_salt_key" in get_executed_plan(
        join_as_of(failing_df, history, ["key"], "id", "since", probe=facts)
    )
