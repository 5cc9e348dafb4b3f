"""Test that the pipeline removes exactly the bad documents injected into a synthetic corpus."""

from collections import Counter

import pytest

import corpus_pipeline
from courtledger.operators.frames import create_small_dataframe
from courtledger.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
)

CLEAN_IDS = range(100)
TOXIC_IDS = range(100, 130)
DUPLICATE_IDS = range(130, 140)
CONTAMINATED_IDS = range(140, 145)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    texts = {
        **{n: generate_text(60, n) for n in CLEAN_IDS},
        **{
            n: f"{generate_text(30, n)} zwaffy quöxhead {generate_text(28, -n - 500)}"
            for n in TOXIC_IDS
        },
        **{n: generate_text(60, n - 130) + " more" * (n % 2) for n in DUPLICATE_IDS},
        **{
            n: f"{generate_text(40, n)} {generate_text(20, 999)}"
            for n in CONTAMINATED_IDS
        },
    }
    tables = {
        "documents": documents(
            spark, [(n, text, "en", "ab"[n % 2]) for n, text in texts.items()]
        ),
        "labels": create_small_dataframe(
            spark,
            [(n, int(n in TOXIC_IDS)) for n in range(120)],
            "doc_id bigint, toxic int",
        ),
        "benchmark": create_small_dataframe(
            spark, [(1, generate_text(20, 999))], "item_id bigint, text string"
        ),
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_shards_contain_only_clean_documents_sampled_by_source_weight(
    spark, corpus_dir
):
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    # Equal-sized sources weighted 3:1. The first is capped at 2x its size; the second fills the rest.
    assert Counter(row.doc_id for row in rows) == {n: 2 - n % 2 for n in CLEAN_IDS}
    assert all(row.text == generate_text(60, row.doc_id) for row in rows)
    assert {row.shard for row in rows} == set(range(24))


def test_every_stage_handles_edge_case_rows(spark, corpus_dir, odd_docs):
    docs, counts = odd_docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir), "stage")
        assert docs.dtypes == odd_docs.dtypes
        counts.append(docs.count())
    assert counts[:3] == [
        len(EDGE_CASE_ROWS),
        len(EDGE_CASE_ROWS) - 1,
        len(EDGE_CASE_ROWS) - 1,
    ]
    assert_columns_preserved(docs)
    assert corpus_pipeline.sharding(spark, docs, corpus_dir).count() == counts[-1]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_every_stage_handles_empty_input(spark, corpus_dir, no_docs, name):
    assert dict(corpus_pipeline.STAGES)[name](spark, no_docs, corpus_dir).count() == 0
