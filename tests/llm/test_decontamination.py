"""Test greedy string tiling against brute force, and leak detection on synthetic documents."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from courtledger.llm import jobs, tiling
from courtledger.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_leaks,
    flag_contamination,
)
from courtledger.llm.tiling import SeedIndex, greedy_tiles
from courtledger.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
    words,
)
from tests.support import assert_rows_equal, run_duckdb_query, to_rows


def brute_force_tiles(pattern, text, min_match) -> list[tuple]:
    pattern = list(pattern)
    text = list(text)
    tiles = []
    while True:
        longest = (0, 0, 0)
        for p in range(len(pattern)):
            for t in range(len(text)):
                n = 0
                while (
                    p + n < len(pattern)
                    and t + n < len(text)
                    and pattern[p + n] == text[t + n]
                ):
                    n += 1
                longest = max(longest, (p, t, n), key=lambda tile: tile[2])
        p, t, n = longest
        if n < min_match:
            return tiles
        tiles.append(longest)
        pattern[p : p + n], text[t : t + n] = ["marked here"] * n, ["marked there"] * n


def benchmark(spark, rows):
    return create_small_dataframe(spark, rows, "item_id bigint, text string")


TOKENS = st.lists(st.integers(-1, 1), max_size=50)


@given(TOKENS, TOKENS, TOKENS, st.sampled_from([1, 2, 3, 5, 25]))
@settings(deadline=None, database=None)
def test_greedy_tiles_match_brute_force(prefix, shared, suffix, min_match):
    pattern, text = prefix + shared, shared + suffix
    assert greedy_tiles(pattern, text, min_match) == brute_force_tiles(
        pattern, text, min_match
    )


@given(
    st.lists(st.integers(-1, 1), max_size=12),
    st.lists(st.sampled_from([-1, 0, 1, 7, None]), max_size=12),
    st.integers(1, 15),
    TOKENS,
    st.sampled_from([1, 2, 3, 5]),
)
@settings(deadline=None, database=None, max_examples=500)
def test_seed_index_matches_brute_force_with_gaps_and_repeats(
    pattern, repeated_tokens, repeats, suffix, min_match
):
    text = repeated_tokens * repeats + suffix
    positions = np.flatnonzero([token is not None for token in text])
    index = SeedIndex(
        np.array([text[n] for n in positions], np.int64), positions, min_match
    )
    assert index.tiles(np.array(pattern, np.int64)) == brute_force_tiles(
        pattern, text, min_match
    )


def test_seed_index_tiles_pattern_against_candidate_spans_only(monkeypatch):
    patterns = [
        np.append(np.arange(7), np.arange(30) + 100 * n) for n in range(1, 2001)
    ]
    text, lengths = np.concatenate(patterns), []

    def greedy_tiles_spy(pattern, candidate_tokens, min_match):
        lengths.append(len(candidate_tokens))
        return greedy_tiles(pattern, candidate_tokens, min_match)

    monkeypatch.setattr(tiling, "greedy_tiles", greedy_tiles_spy)
    assert SeedIndex(text, np.arange(len(text)), 5).tiles(patterns[-1]) == [
        (0, 1999 * 37, 37)
    ]
    assert sum(lengths) < 100


def test_finds_every_item_in_document_containing_entire_benchmark(spark):
    # Synthetic items: a shared template followed by words unique to each item.
    template = "answer the following question with care"
    items = [
        " ".join([template, *(f"q{n}w{i}" for i in range(14))]) for n in range(2500)
    ]
    docs_df = documents(spark, [(1, "\n".join(items)), (2, template)])
    leaks_df = find_leaks(docs_df, benchmark(spark, list(enumerate(items))))
    actual = sorted(
        to_rows(leaks_df.select("key.doc_id", "item_id", "tiles.doc_word", "coverage"))
    )
    assert [
        (doc_id, n, list(starts), coverage) for doc_id, n, starts, coverage in actual
    ] == [(1, n, [20 * n], 1.0) for n in range(len(items))]


def test_find_leaks_matches_brute_force_over_all_pairs(spark, as_if_large):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 30))) for _ in range(70)]
    items = list(enumerate(texts[:20]))
    docs = list(enumerate(texts[20:]))
    expected = []
    for item_id, item in items:
        for doc_id, text in docs:
            matched_words = sum(
                n for _, _, n in brute_force_tiles(item.split(), text.split(), 3)
            )
            if matched_words and 100 * matched_words >= 45 * len(item.split()):
                expected.append((doc_id, item_id, matched_words / len(item.split())))
    leaks_df = find_leaks(
        documents(spark, docs), benchmark(spark, items), ContaminationConfig(3, 45)
    )
    assert 50 < len(expected) < 900
    assert_rows_equal(leaks_df.select("key.doc_id", "item_id", "coverage"), expected)


def test_flags_reordered_and_reformatted_items_but_not_low_coverage_matches(spark):
    item = words(40, seed=1)
    texts = [
        generate_text(3, 2)
        + " "
        + " ".join(item[25:] + ["and"] + item[10:25] + item[:10]),
        "“" + ", \n".join(item).upper() + "”",
        " ".join(item[:20]),
        " ".join(item[:19] * 3),
        " ".join(reversed(item)),
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    flagged_df = flag_contamination(
        docs_df, benchmark(spark, [(7, " ".join(item))])
    ).orderBy("doc_id")
    assert to_rows(flagged_df.select("contaminated", "coverage", "item_id")) == [
        (True, 1.0, 7),
        (True, 1.0, 7),
        (True, 0.5, 7),
        (False, 0.0, None),
        (False, 0.0, None),
    ]
    assert flagged_df.first().tiles == [(3, 25, 15), (19, 10, 15), (34, 0, 10)]


def test_shared_template_counts_towards_coverage_but_is_not_flagged_alone(spark):
    template = generate_text(12, seed=0)
    items = [(n, f"{template} {generate_text(18, seed=n)}") for n in range(1, 30)]
    docs_df = documents(
        spark, [(1, template), (2, f"{template} {generate_text(3, seed=5)}")]
    )
    leaks_df = find_leaks(docs_df, benchmark(spark, items))
    assert_rows_equal(
        leaks_df.select("key.doc_id", "item_id", "coverage"), [(2, 5, 0.5)]
    )


def test_handles_edge_case_rows(spark, odd_docs):
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (4, LONG_TEXT[-200:]),
        (6, generate_text(30, seed=2)),
        (5, generate_text(30, seed=2)),
        (5, generate_text(30, seed=2)),
        (7, generate_text(30, seed=3)),
        (None, generate_text(30, seed=5)),
    ]
    flagged_df = flag_contamination(odd_docs, benchmark(spark, items))
    assert flagged_df.count() == len(EDGE_CASE_ROWS)
    assert_rows_equal(
        flagged_df.filter("contaminated").select("doc_id", "item_id", "n_items"),
        [(7, 4, 1), (9, 5, 2), (9, 5, 2), (10, 7, 1), (None, None, 1)],
    )
    assert_columns_preserved(flagged_df, replaced=("coverage", "item_id"))
    clean_df = drop_contaminated(odd_docs, benchmark(spark, items))
    assert (
        clean_df.columns == odd_docs.columns
        and clean_df.count() == len(EDGE_CASE_ROWS) - 5
    )
    assert_columns_preserved(clean_df)


def test_handles_empty_tables(spark, no_docs):
    assert (
        flag_contamination(
            no_docs, benchmark(spark, [(1, generate_text(9, 1))])
        ).count()
        == 0
    )
    docs_df = documents(spark, [(1, generate_text(9, 1))])
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == 1


def test_flags_sample_documents_containing_a_benchmark_item(spark, sample_dir):
    def normalise(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalise(text)
        for (text,) in to_rows(
            run_duckdb_query(sample_dir, "SELECT text FROM benchmark")
        )
    ]
    docs = to_rows(run_duckdb_query(sample_dir, "SELECT doc_id, text FROM documents"))
    texts = {doc_id: normalise(text) for doc_id, text in docs}
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        jobs.decontamination(spark, sample_dir).select("doc_id", "contaminated"),
        expected,
    )
