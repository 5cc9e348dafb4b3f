"""Test the attention network's gradients and evaluate the quality classifier on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from courtledger.llm import jobs
from courtledger.llm.attention import AttentionNetwork
from courtledger.llm.quality import extract_passage_features, fit_quality, score_quality
from courtledger.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
)
from tests.support import get_executed_plan

# Synthetic spam, long enough to fill a passage.
JUNK = " $$$ BUY!!! ###" * 50


def make_text(seed: int, is_clean: int) -> str:
    return (
        generate_text(100 + seed * 37 % 900, seed)
        + ("" if is_clean else JUNK)
        + " "
        + generate_text(200, -seed)
    )


def make_labeled_df(spark, rows):
    return create_small_dataframe(spark, rows, "text string, label int")


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality(
        make_labeled_df(spark, [(make_text(n, n % 2), n % 2) for n in range(120)]),
        steps=300,
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = AttentionNetwork.random(5, 4, rng)
    x = rng.normal(size=(9, 5))
    bounds = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])

    def compute_loss() -> float:
        probability = network.forward(x, bounds).probability
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    for weights, gradients in zip(
        network, network.gradient(x, bounds, labels), strict=True
    ):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-6
            loss_plus = compute_loss()
            weights[index] -= 2e-6
            assert (loss_plus - compute_loss()) / 2e-6 == pytest.approx(
                gradients[index], abs=1e-8
            )
            weights[index] += 1e-6


def test_texts_are_split_evenly_into_passages():
    passages = extract_passage_features(
        pa.array(["a" * 10, "", "b b b b"]), passage_bytes=4
    )
    assert passages.bounds.tolist() == [0, 3, 4, 6]
    assert passages.cuts.tolist() == [0, 3, 6, 10, 10, 13, 17]


def test_features_are_independent_of_batching():
    texts = ["to be or to be or", "or to be or not", "", "not not"]
    unbatched = [
        extract_passage_features(pa.array([text]), 8).features for text in texts
    ]
    assert np.array_equal(
        extract_passage_features(pa.array(texts), 8).features, np.vstack(unbatched)
    )


def test_attention_locates_low_quality_passage(spark, model):
    docs = documents(spark, [(n, make_text(n, n % 2)) for n in range(1000, 1040)])
    result = score_quality(docs, model)
    for row in result.collect():
        assert row.predicted == row.doc_id % 2
        assert row.predicted or "$$$" in row.text[row.focus_start : row.focus_stop]
    assert "Exchange" not in get_executed_plan(result)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    train_df = make_labeled_df(spark, [(make_text(n, n % 2), n % 2) for n in range(40)])
    baseline = fit_quality(train_df.repartition(5), max_texts=10, steps=5)
    refitted = fit_quality(train_df.union(train_df), max_texts=10, steps=5)
    assert np.array_equal(baseline.network.encoder, refitted.network.encoder)
    for limits in ({"max_texts": 11}, {"max_texts": 10, "max_bytes": 20_000}):
        assert not np.array_equal(
            baseline.centre, fit_quality(train_df, steps=5, **limits).centre
        )


def test_handles_edge_case_rows(odd_docs):
    fitted = fit_quality(
        odd_docs.selectExpr("text", "int(doc_id % 3) AS label"), steps=20
    )
    result = score_quality(odd_docs, fitted)
    rows = result.collect()
    by_text = {row.text: row for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert by_text[None].score == pytest.approx(by_text[""].score)
    assert (by_text[None].n_passages, by_text[None].focus_stop) == (1, 0)
    assert by_text[LONG_TEXT].n_passages == -(-len(LONG_TEXT) // fitted.passage_bytes)
    assert_columns_preserved(result, replaced=("score", "predicted"))


def test_handles_empty_scoring_and_training_input(spark, no_docs, model):
    assert score_quality(no_docs, model).count() == 0
    untrained = fit_quality(make_labeled_df(spark, []))
    assert (
        score_quality(documents(spark, [(1, "some text")]), untrained).first().score
        == 0.5
    )


def test_held_out_accuracy(spark, larger_sample_dir):
    labels = jobs.read_table(spark, larger_sample_dir, "labels")
    predictions = (
        jobs.quality(spark, larger_sample_dir).filter("held_out").join(labels, "doc_id")
    )
    by_class = (
        predictions.groupBy("quality").avg("predicted").orderBy("quality").collect()
    )
    assert by_class[0][1] < 0.05 and by_class[1][1] > 0.98
