"""Test mix targets against hand-computed values, and Pareto sampling against a reference sort."""

import math
from collections import Counter

import pytest

from courtledger.llm import jobs
from courtledger.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
    split,
)
from tests.support import assert_rows_equal


def make_source_docs(spark, sizes_by_source: dict, partitions: int = 3):
    """Create one document for each word count listed under each source."""
    doc_specs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [
        (n, generate_text(size, n), "en", source)
        for n, (source, size) in enumerate(doc_specs)
    ]
    return documents(spark, rows, partitions)


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    docs_df = make_source_docs(spark, {"B": [10], "a": [100], "é": [40], None: [50]})
    # The 300-word budget is split with weights 3, 1, 2, 3. Source B is capped at 20, then é at 80
    # and the null source at 100, leaving 100 for source a.
    plan_df = plan_mix(docs_df, MixConfig((3, 1, 2), budget=1.5)).select(
        "source", "target", "copies"
    )
    assert_rows_equal(
        plan_df, [("B", 20.0, 2), ("a", 100.0, 1), ("é", 80.0, 2), (None, 100.0, 2)]
    )


def test_named_weights_exclude_unlisted_sources(spark):
    docs_df = make_source_docs(spark, {"a": [10], "b": [10], None: [10]})
    plan_df = plan_mix(
        docs_df, MixConfig({"a": 1, None: 9, "absent": 5}, budget=5, max_repeats=3)
    )
    assert_rows_equal(
        plan_df.select("source", "copies"), [("a", 3), ("b", 0), (None, 3)]
    )


def test_samples_lowest_pareto_ranks_up_to_target(spark, as_if_large):
    docs_df = make_source_docs(
        spark, {"a": [1 + n * n % 90 for n in range(300)], "b": range(1, 120)}
    )
    config = MixConfig({"a": 1, "b": 2}, budget=0.9, seed=4)
    plan_rows = (
        plan_mix(docs_df, config)
        .selectExpr("*", "xxhash64(4L, doc_id, text) AS hash")
        .collect()
    )
    for source, full_copies in (("a", 0), ("b", 1)):
        rows = [row for row in plan_rows if row.source == source]
        remaining_words = rows[0].target - full_copies * rows[0].source_size
        scale = remaining_words / sum(row.size * math.log1p(row.size) for row in rows)

        def compute_pareto_rank(row) -> float:
            u = ((row.hash % 2**64 >> 12) + 0.5) / 2**52
            p = scale * math.log1p(row.size)
            return u / (1 - u) / (p / (1 - p))

        for row in sorted(rows, key=compute_pareto_rank):
            assert row.copies == full_copies + (row.size / 2 <= remaining_words)
            remaining_words -= row.size
        assert abs(sum(row.size * row.copies for row in rows) - rows[0].target) <= 60


def test_sampling_is_proportional_to_priority_and_independent_of_partitioning(spark):
    config = MixConfig([1], budget=0.3, priority="doc_id % 4")
    sampled_ids = [
        sorted(row.doc_id for row in mix_sources(docs_df, config).collect())
        for docs_df in (
            make_source_docs(spark, {"a": [3] * 4000}, partitions)
            for partitions in (1, 5)
        )
    ]
    assert sampled_ids[0] == sampled_ids[1] and len(sampled_ids[0]) == 1200
    counts = Counter(doc_id % 4 for doc_id in sampled_ids[0])
    assert [counts[n] / 1000 for n in range(4)] == pytest.approx(
        [0, 0.2, 0.4, 0.6], abs=0.04
    )


def test_handles_edge_case_rows(odd_docs):
    plan_df = plan_mix(odd_docs, jobs.MIX_CONFIG)
    plan_rows = plan_df.collect()
    assert len(plan_rows) == len(EDGE_CASE_ROWS)
    for row in plan_rows:
        assert row.size == len(split(row.text)) and 0 <= row.copies <= 2
        assert row.source_size == sum(
            other.size for other in plan_rows if other.source == row.source
        )
    assert len({row.copies for row in plan_rows if row.doc_id == 9}) == 1
    assert_columns_preserved(plan_df, replaced=("size", "copies"))
    mixed_df = mix_sources(odd_docs, jobs.MIX_CONFIG)
    assert mixed_df.columns == odd_docs.columns
    assert_rows_equal(
        mixed_df.select("doc_id"),
        [(row.doc_id,) for row in plan_rows for _ in range(row.copies)],
    )
    assert_columns_preserved(mixed_df)


def test_handles_empty_table_and_blank_texts(spark, no_docs):
    assert mix_sources(no_docs, jobs.MIX_CONFIG).count() == 0
    plan_df = plan_mix(documents(spark, [(1, None), (2, " ")]), jobs.MIX_CONFIG)
    assert_rows_equal(
        plan_df.select("size", "source_size", "target", "copies"), [(0, 0, 0.0, 0)] * 2
    )


def test_sample_source_totals_are_within_half_max_document_size_of_target(
    spark, sample_dir
):
    result_df = jobs.source_mix(spark, sample_dir).join(
        jobs.read_table(spark, sample_dir), "doc_id"
    )
    result_pdf = result_df.select("source", "size", "target", "taken").toPandas()
    by_source = result_pdf.groupby("source").agg(
        {"size": "max", "target": "max", "taken": "sum"}
    )
    assert by_source["target"].sum() == pytest.approx(1.5 * result_pdf["size"].sum())
    assert (
        (by_source["taken"] - by_source["target"]).abs() <= by_source["size"] / 2
    ).all()
