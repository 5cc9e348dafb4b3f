"""Test that sharding writes each row once, balances sizes and moves little data on rebalance."""

import zlib
from collections import Counter

import numpy as np
import pytest

from courtledger.llm import jobs
from courtledger.llm.sharding import ShardStore, rebalance_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
)
from tests.support import assert_rows_equal, run_duckdb_query, to_rows


@pytest.fixture
def store(spark, tmp_path) -> ShardStore:
    return ShardStore(spark, str(tmp_path / "shards"), n_slots=1024)


def assert_contiguous_positions(positions: list[tuple[int, int]]) -> None:
    sizes = Counter(shard for shard, _ in positions)
    assert sorted(positions) == [
        (shard, n) for shard in sorted(sizes) for n in range(sizes[shard])
    ]


def skew_ratio(rows) -> float:
    shard_bytes = Counter()
    for row in rows:
        shard_bytes[row.shard] += len(row.text.encode()) + 8
    return max(shard_bytes.values()) / min(shard_bytes.values())


@pytest.mark.parametrize("n_shards", [23, 24, 25])
def test_rebalance_data_movement_is_near_minimal(n_shards):
    slot_bytes = np.random.default_rng(1).lognormal(10, 1, 4096).astype(np.int64)
    before = rebalance_shards(np.arange(4096) % 24, slot_bytes, 24, tolerance=0.01)
    after = rebalance_shards(before, slot_bytes, n_shards, tolerance=0.01)
    shard_bytes = np.bincount(after, slot_bytes)
    assert (
        len(shard_bytes) == n_shards
        and np.ptp(shard_bytes) <= 0.01 * shard_bytes.mean()
    )
    assert (
        slot_bytes[after != before].sum()
        <= 1.4 * abs(n_shards - 24) * shard_bytes.mean()
    )


def test_resharding_preserves_old_versions_and_virtual_slots(spark, store):
    docs = documents(
        spark, [(n, generate_text(5 + n % 50, n % 1500)) for n in range(2000)]
    )
    v1_rows = store.write(docs, store.rebalance(docs, 4)).collect()
    v2_slot_map = ShardStore(spark, store.folder).rebalance(docs, 5)
    v2_by_id = {row.doc_id: row for row in store.write(docs, v2_slot_map).collect()}
    assert v2_slot_map.version == store.slot_map().version == 2
    assert skew_ratio(v1_rows) < 1.01 and skew_ratio(v2_by_id.values()) < 1.01
    assert len({(row.text, row.shard) for row in v1_rows}) == len(
        {row.text for row in v1_rows}
    )
    assert all(row.virtual_slot == v2_by_id[row.doc_id].virtual_slot for row in v1_rows)
    assert sum(row.shard != v2_by_id[row.doc_id].shard for row in v1_rows) < 2000 / 4
    assert sorted(store.read(store.slot_map(1)).collect()) == sorted(v1_rows)


def test_hot_key_is_spread_across_shards(spark, store, as_if_large):
    docs = documents(
        spark, [(n, generate_text(20, n if n % 3 else -1)) for n in range(3000)]
    )
    rows = store.write(docs, store.rebalance(docs, 8)).collect()
    assert skew_ratio(rows) < 1.02
    assert_contiguous_positions([(row.shard, row.position) for row in rows])


def test_handles_edge_case_rows(odd_docs, store):
    sharded_df = store.write(odd_docs, store.rebalance(odd_docs, 24))
    assert_rows_equal(
        sharded_df.select("doc_id", "text", "lang", "source"), EDGE_CASE_ROWS
    )
    assert_contiguous_positions(to_rows(sharded_df.select("shard", "position")))
    assert_columns_preserved(sharded_df, replaced=("shard", "virtual_slot", "position"))


def test_handles_empty_input(no_docs, store):
    assert store.write(no_docs, store.rebalance(no_docs, 4)).count() == 0
    assert np.bincount(store.slot_map().shards).tolist() == [256] * 4


def test_sample_documents_round_trip_through_24_balanced_shards(spark, sample_dir):
    result = jobs.sharding(spark, sample_dir).toArrow()
    texts = to_rows(
        run_duckdb_query(sample_dir, "SELECT doc_id, encode(text) FROM documents")
    )
    expected = [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts]
    assert_rows_equal(result.select(["doc_id", "size", "text_crc32"]), expected)
    assert_contiguous_positions(to_rows(result.select(["shard", "slot"])))
    shard_bytes = np.bincount(result["shard"], result["size"])
    assert len(shard_bytes) == 24 and shard_bytes.max() < 1.02 * shard_bytes.min()
