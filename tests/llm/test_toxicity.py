"""Test the toxicity classifier on held-out texts, using made-up words as insults."""

import math
import random

import pyarrow as pa
import pytest

from courtledger.llm import jobs
from courtledger.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from courtledger.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
    words,
)
from tests.support import assert_rows_equal, get_executed_plan

INSULTS = ["zwaffy", "quöxhead", "vychwit"]


def make_text(seed: int, is_toxic: int) -> str:
    tokens = words(20 + seed % 80, seed)
    for _ in range(is_toxic * (1 + len(tokens) // 30)):
        tokens.insert(
            seed % len(tokens), random.Random(seed + len(tokens)).choice(INSULTS)
        )
    return " ".join(tokens)


def make_labeled_df(spark, rows):
    return create_small_dataframe(spark, rows, "text string, label int")


@pytest.fixture(scope="module")
def model(spark):
    labels = {seed: int(seed % 5 == 0) for seed in range(400)}
    return fit_toxicity(
        make_labeled_df(spark, [(make_text(*pair), pair[1]) for pair in labels.items()])
    )


def test_classifies_unseen_texts_without_shuffle(spark, model):
    rows = [(seed, make_text(seed, seed % 2)) for seed in range(1000, 1100)]
    result = score_toxicity(documents(spark, rows), model)
    assert_rows_equal(
        result.select("doc_id", "predicted"), [(seed, seed % 2) for seed, _ in rows]
    )
    assert "Exchange" not in get_executed_plan(result)


def test_detects_insults_regardless_of_case_suffix_or_position(spark, model):
    long_text = generate_text(3000, 1) + " zwaffy" * 120
    rows = [
        (1, "such a ZWAFFY! mid"),
        (2, "all quöxheads and vychwits"),
        (3, long_text),
    ]
    assert drop_toxic(documents(spark, rows), model).count() == 0


def test_features_are_densities_times_log_count_ratios(spark):
    rows = [
        ("ab", 1),
        ("ab", 1),
        ("ab cd", 1),
        ("cd", 0),
        ("ef", 0),
        ("cd ef", 0),
        ("gh", None),
    ]
    fitted = fit_toxicity(make_labeled_df(spark, rows), orders=[4])
    # " ab " occurs in 2 distinct toxic texts and no clean ones. Total n-grams: 3 toxic, 4 clean.
    log_ratio = math.log((2 + 4 * 3 / 7) / 3) - math.log((0 + 4 * 4 / 7) / 4)
    _, _, values = fitted.features(pa.array(["ab, ab gh"]))
    assert values == pytest.approx(
        [math.sqrt(2 * 1000 / (len(" ab ab gh ") + 200)) * log_ratio]
    )


def test_term_frequency_is_log_scaled(spark):
    rows = [("ab " * 1000 + "cd", 1), ("ab cd cd", 0)]
    fitted = fit_toxicity(make_labeled_df(spark, rows), orders=[4])
    # Log-scaled (toxic, clean) counts are (10, 1) for " ab " and (1, 2) for " cd ", (11, 3) in total.
    log_ratios = [
        math.log((toxic + 4 * 11 / 14) / 11) - math.log((clean + 4 * 3 / 14) / 3)
        for toxic, clean in [(1, 2), (10, 1)]
    ]
    assert sorted(fitted.ratios) == pytest.approx(log_ratios)


def test_handles_edge_case_rows(odd_docs, model):
    result = score_toxicity(odd_docs, model)
    scores = {(row.doc_id, row.text): row.score for row in result.collect()}
    assert all(0 <= score < 0.3 for score in scores.values())
    assert (
        scores[1, None]
        == scores[2, ""]
        == pytest.approx(1 / (1 + math.exp(-model.intercept)))
    )
    assert_columns_preserved(result, replaced=("score", "predicted"))
    filtered_df = drop_toxic(odd_docs, model)
    assert filtered_df.columns == odd_docs.columns and filtered_df.count() == len(
        EDGE_CASE_ROWS
    )
    assert_columns_preserved(filtered_df)


def test_trains_on_edge_case_rows(odd_docs):
    fitted = fit_toxicity(odd_docs.selectExpr("text", "int(doc_id = 9) AS label"))
    toxic_df = score_toxicity(odd_docs, fitted).filter("predicted = 1")
    assert_rows_equal(toxic_df.select("doc_id"), [(9,)] * 2)


@pytest.mark.parametrize(
    ("rows", "score"), [([], 0.1), ([("a b", 0)], 0.05), ([("", 1)], 0.55)]
)
def test_score_is_constant_when_a_class_is_missing(spark, rows, score):
    result = score_toxicity(
        documents(spark, [(1, "zwaffy")]), fit_toxicity(make_labeled_df(spark, rows))
    )
    assert result.first().score == pytest.approx(score)


def test_handles_empty_input(no_docs, model):
    assert drop_toxic(no_docs, model).count() == 0


def test_held_out_precision_and_recall(spark, larger_sample_dir):
    labels = jobs.read_table(spark, larger_sample_dir, "labels")
    predictions = (
        jobs.toxicity(spark, larger_sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    true_positives, predicted_positives, actual_positives = predictions.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives / predicted_positives > 0.95
        and true_positives / actual_positives > 0.9
    )
