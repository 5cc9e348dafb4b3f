"""Test Kneser-Ney against its recursive definition, and language ID on held-out texts."""

import sys
from collections import Counter

import numpy as np
import pytest

from courtledger.llm import jobs
from courtledger.llm.language import (
    KneserNey,
    fit_language_identifier,
    identify_languages,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
)
from tests.support import assert_rows_equal, get_executed_plan, to_rows

ALPHABETS = {"aa": "aaeeikklmnt", "bb": "aeeoorrsstü", "cc": "аеиклмнор"}


def code_points(ngrams) -> np.ndarray:
    return np.array([[ord(char) for char in ngram] for ngram in ngrams], np.uint32)


def reference_probability(ngram: str, counts: Counter) -> float:
    if not ngram:
        return 1 / (sys.maxunicode + 1)
    backoff_prob = reference_probability(
        ngram[1:], Counter(observed[1:] for observed in counts)
    )
    context_counts = [
        n for observed, n in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return backoff_prob
    n1, n2 = (list(counts.values()).count(n) for n in (1, 2))
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
    return (
        max(counts[ngram] - discount, 0) + discount * len(context_counts) * backoff_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def trigrams() -> Counter:
    text = generate_text(60, seed=1, alphabet="abcde")
    return Counter(text[i : i + 3] for i in range(len(text) - 2))


@pytest.fixture(scope="module")
def model(trigrams) -> KneserNey:
    return KneserNey.estimate(code_points(trigrams), np.array(list(trigrams.values())))


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (seed, generate_text(5 + seed % 60, seed, alphabet), language)
        for language, alphabet in ALPHABETS.items()
        for seed in range(300)
    ]
    return fit_language_identifier(documents(spark, rows))


def test_probabilities_match_reference_implementation(model, trigrams):
    ngrams = [a + b + c for a in "ab z" for b in "ce z" for c in "ade z"]
    expected = [reference_probability(ngram, trigrams) for ngram in ngrams]
    assert model.probabilities(code_points(ngrams)) == pytest.approx(
        expected, rel=1e-12
    )


@pytest.mark.parametrize("context", ["ab", "za", "zz"])
def test_probabilities_sum_to_one_over_all_characters(model, context):
    ngrams = np.tile(code_points([context + " "]), (sys.maxunicode + 1, 1))
    ngrams[:, -1] = np.arange(len(ngrams))
    assert model.probabilities(ngrams).sum() == pytest.approx(1)


def test_identifies_unseen_texts_without_a_shuffle(spark, identifier):
    rows = [
        (n, generate_text(30, 1000 + n, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(30)
    ]
    result_df = identify_languages(documents(spark, rows), identifier)
    predictions = result_df.collect()
    assert all(
        row.best_language == row.lang and 0.9 < row.score <= 1 for row in predictions
    )
    assert sum(row.rejected for row in predictions) <= 5
    assert "Exchange" not in get_executed_plan(result_df)


def test_rejects_unknown_language(spark, identifier):
    docs_df = documents(
        spark,
        [(1, generate_text(40, 1, "αβγδεζ")), (2, generate_text(40, 1, "aeiouqxzvw"))],
    )
    for row in identify_languages(docs_df, identifier).collect():
        assert row.rejected and row.language == "und" and row.best_language in ALPHABETS


def test_prediction_uses_full_text(spark, identifier):
    text = (
        generate_text(2000, 1, ALPHABETS["aa"])
        + " "
        + generate_text(20_000, 2, ALPHABETS["bb"])
    )
    result_df = identify_languages(documents(spark, [(1, text)]), identifier)
    assert result_df.first().best_language == "bb"


def test_breaks_ties_alphabetically_by_language(spark):
    docs_df = documents(spark, [(1, "same words", "zz"), (2, "same words", "yy")])
    result_df = identify_languages(docs_df, fit_language_identifier(docs_df))
    assert_rows_equal(result_df.select("best_language", "score"), [("yy", 0.5)] * 2)


def test_retains_rare_ngrams_when_model_exceeds_memory_limit(spark):
    # Synthetic texts: the languages differ only in their least frequent word.
    rows = [(1, "abab " * 50 + "qrst", "aa"), (2, "abab " * 50 + "wxyz", "bb")]
    identifier = fit_language_identifier(documents(spark, rows), max_grams=4)
    result_df = identify_languages(
        documents(spark, [(1, "qrst"), (2, "wxyz")]), identifier
    )
    assert_rows_equal(
        result_df.select("doc_id", "best_language"), [(1, "aa"), (2, "bb")]
    )


def test_table_backed_models_match_in_memory_models(spark, as_if_large, odd_docs):
    rows = [
        (n, generate_text(20, n, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(120)
    ]
    train_df = documents(spark, rows)
    docs_df = train_df.select("doc_id", "text").union(odd_docs.select("doc_id", "text"))
    in_memory = fit_language_identifier(train_df)
    table_backed = fit_language_identifier(train_df, max_grams=300)
    assert np.isfinite(table_backed.calibration.limit)
    assert table_backed.calibration.limit == pytest.approx(in_memory.calibration.limit)
    assert_rows_equal(
        identify_languages(docs_df, table_backed),
        to_rows(identify_languages(docs_df, in_memory)),
    )


def test_handles_edge_case_rows(odd_docs):
    result_df = identify_languages(odd_docs, fit_language_identifier(odd_docs))
    predictions = result_df.collect()
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for row in predictions:
        if any(char.isalpha() for char in row.text or ""):
            assert row.best_language in ("en", "xx") and 0 < row.score <= 1
        else:
            assert (row.language, row.best_language, row.score) == ("und", "und", 0)
            assert row.rejected and row.cross_entropy is None
    assert_columns_preserved(result_df, replaced=("score",))


def test_handles_empty_tables(spark, no_docs, identifier):
    assert identify_languages(no_docs, identifier).count() == 0
    untrained_result_df = identify_languages(
        documents(spark, [(1, "some text")]), fit_language_identifier(no_docs)
    )
    assert_rows_equal(untrained_result_df.select("language", "score"), [("und", 0.0)])


def test_held_out_accuracy(spark, sample_dir):
    result_df = jobs.language_id(spark, sample_dir).join(
        jobs.read_table(spark, sample_dir), "doc_id"
    )
    assert (
        result_df.filter("held_out").selectExpr("avg(int(lang_pred = lang))").first()[0]
        > 0.97
    )
