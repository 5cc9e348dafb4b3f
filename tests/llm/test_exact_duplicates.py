"""Test streaming deduplication across micro-batches, restarts and hash collisions."""

import hashlib
import re
from collections import defaultdict

import pytest

from courtledger.llm import jobs, jobs_sql
from courtledger.llm.exact_duplicates import Deduplicator
from tests.llm.corpus import EDGE_CASE_ROWS, documents, lowercase_ascii
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    remove_batch_commit,
    get_executed_plan,
)


def expected_groups(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[lowercase_ascii(text)].append(doc_id)
    expected = []
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id))
        expected += [
            (member_id, ids[-1], len(ids), n == len(ids))
            for n, member_id in enumerate(ids, 1)
        ]
    return expected


def get_current_groups(deduplicator: Deduplicator):
    deduplicator.job().catch_up()
    return deduplicator.groups().select("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    return str(tmp_path / "new files"), str(tmp_path / "state")


def deliver(spark, source_dir: str, rows) -> None:
    documents(spark, rows, partitions=1).write.mode("append").parquet(source_dir)


def test_rocksdb_state_is_recovered_after_crash_and_restart(spark, folders):
    first_batch = [(5, "Same text"), (1, "École"), (2, "same  text")]
    second_batch = [(3, "SAME TEXT"), (9, "same Text"), (7, "école"), (8, "ÉCOLE")]
    deliver(spark, folders[0], first_batch)
    get_current_groups(Deduplicator(spark, *folders))
    remove_batch_commit(folders[1], 0)
    deliver(spark, folders[0], second_batch)

    restarted = Deduplicator(spark, *folders)
    query = restarted.job().start(availableNow=True)
    query.awaitTermination()
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert_rows_equal(
        get_current_groups(restarted), expected_groups(first_batch + second_batch)
    )
    assert_rows_equal(
        restarted.groups().where("keep_id = 9").select("witness_id"), [(5,)] * 3
    )
    expected_docs = [(9, "same Text"), (8, "ÉCOLE"), (7, "école"), (2, "same  text")]
    assert_rows_equal(restarted.kept_documents(), expected_docs)


def test_hash_collisions_do_not_merge_different_texts(spark, as_if_large, folders):
    rows = [(n, ["ab", "AB", "cd", "ef", "Ef", "ghi", None][n % 7]) for n in range(60)]
    deliver(spark, folders[0], rows[:25])
    deliver(spark, folders[0], rows[25:])
    length_digest = "binary(string(length(text)))"
    deduplicator = Deduplicator(
        spark, *folders, files_per_batch=1, digest=length_digest
    )
    assert_rows_equal(get_current_groups(deduplicator), expected_groups(rows))


def test_handles_edge_case_rows(spark, odd_path, folders):
    deduplicator = Deduplicator(spark, odd_path, folders[1])
    assert_rows_equal(get_current_groups(deduplicator), expected_groups(EDGE_CASE_ROWS))
    digests = [
        (row[0], hashlib.sha256(lowercase_ascii(row[1]).encode()).hexdigest())
        for row in EDGE_CASE_ROWS
    ]
    assert_rows_equal(deduplicator.groups().select("doc_id", "digest"), digests)


def test_handles_empty_table(spark, folders):
    deliver(spark, folders[0], [])
    assert get_current_groups(Deduplicator(spark, *folders)).count() == 0


def test_exact_dedup_matches_reference_sql_without_python_udfs(spark, sample_dir):
    result_df = jobs.exact_dedup(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, jobs_sql.EXACT_DUPLICATE_GROUPS_SQL)
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result_df))
