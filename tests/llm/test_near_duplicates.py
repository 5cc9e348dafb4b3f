"""Test the position-filtered similarity join, locally and on Spark, against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtledger.llm import jobs, jobs_sql, near_duplicates
from courtledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
    find_similar_pairs,
)
from courtledger.llm.skipping import SkippingIndex, find_similar_sets
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    lowercase_ascii,
    generate_text,
    split,
    words,
)
from tests.support import assert_matches_sql, assert_rows_equal


def shingles(text: str | None, width: int = 5) -> frozenset:
    tokens = split(lowercase_ascii(text))
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else []
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def meets_jaccard_threshold(a: frozenset, b: frozenset, percent: int) -> bool:
    return bool(a & b) and 100 * len(a & b) >= percent * len(a | b)


def build_index(sets: list[frozenset]) -> SkippingIndex:
    frequencies = Counter(element for elements in sets for element in elements)
    sorted_sets = [
        np.array(sorted(elements, key=lambda x: (frequencies[x], x)))
        for elements in sets
    ]
    return SkippingIndex(np.array([len(elements) for elements in sets]), sorted_sets)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Clusters of progressively edited copies, texts with a shared prefix, and short texts."""
    rng, corpus = random.Random(5), []
    for cluster_id, n_copies in enumerate([120, 40, 8, 3, 2, 1]):
        copies = [words(rng.randint(30, 120), cluster_id)]
        for _ in range(n_copies):
            copy = list(rng.choice(copies))
            position = rng.randrange(len(copy))
            copy[position : position + rng.randrange(3)] = words(
                rng.randrange(3), len(copies)
            )
            copies.append(copy)
        corpus += map(" ".join, copies)
    corpus += [
        f"{generate_text(60, 99)} {generate_text(n % 25, 100 + n)}" for n in range(60)
    ]
    return [
        *corpus,
        "a b",
        "A\tB",
        "b a",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a",
        "a a a a",
        "",
        "",
    ]


@given(
    st.lists(st.frozensets(st.integers(0, 13), min_size=1), min_size=1, max_size=25),
    st.sampled_from([1, 30, 50, 80, 100]),
)
@settings(deadline=None, database=None)
def test_local_join_matches_brute_force(sets, percent):
    results = find_similar_sets(build_index(sets), np.arange(len(sets)), percent)
    actual = [
        (a, b, n)
        for a, neighbours, overlaps in results
        for b, n in zip(neighbours, overlaps)
    ]
    assert sorted(actual) == [
        (a, b, len(sets[a] & sets[b]))
        for a in range(len(sets))
        for b in range(len(sets))
        if a != b and meets_jaccard_threshold(sets[a], sets[b], percent)
    ]


def test_position_filter_prunes_candidates():
    common = frozenset(range(85))
    sets = [common | frozenset(range(100 * n, 100 * n + 15)) for n in range(1, 50)]
    assert build_index(sets).candidates(0, 0.8).tolist() == [0]


def test_similar_sets_reuse_one_index_search(monkeypatch):
    index = build_index([frozenset(range(100)) - {n} for n in range(50)])
    searched_ids, search = set(), index.search
    monkeypatch.setattr(
        index,
        "search",
        lambda n, threshold: searched_ids.add(n) or search(n, threshold),
    )
    assert [
        len(neighbours)
        for _, neighbours, _ in find_similar_sets(index, np.arange(50), 80)
    ] == [49] * 50
    assert searched_ids == {0}


@pytest.mark.parametrize(
    "rule",
    [
        SimilarityConfig(),
        SimilarityConfig(tile_shingles=500),
        SimilarityConfig(2, 90, 900),
    ],
)
def test_duplicate_groups_match_brute_force(spark, as_if_large, texts, rule):
    sets = [shingles(text, rule.width) for text in texts]
    component_ids = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if component_ids[a] != component_ids[b] and meets_jaccard_threshold(
            sets[a], sets[b], rule.percent
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    groups_df = find_duplicate_groups(documents(spark, list(enumerate(texts))), rule)
    assert_rows_equal(
        groups_df.select("doc_id", "n_shingles", "component_id", "component_size"),
        [
            (n, len(s), component_ids[n], component_ids.count(component_ids[n]))
            for n, s in enumerate(sets)
        ],
    )


def test_pairs_and_membership_cover_all_similar_sets(spark, texts):
    docs = documents(spark, list(enumerate(texts)))
    pairs_df, membership_df = find_similar_pairs(
        docs, SimilarityConfig(tile_shingles=2000)
    )
    sets = {row.set_id: shingles(texts[row.doc_id]) for row in membership_df.collect()}
    assert len([s for s in sets.values() if s]) == len(set(map(shingles, texts))) - 1
    pairs = combinations(sorted(sets), 2)
    expected = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in pairs
        if meets_jaccard_threshold(sets[a], sets[b], 80)
    ]
    assert_rows_equal(pairs_df, expected)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    tokens = words(104, seed=1)
    half = LONG_TEXT[: len(LONG_TEXT) // 2]
    texts = [
        tokens,
        tokens[:84],
        tokens[21:],
        [LONG_TEXT],
        [LONG_TEXT, "more"],
        [half, generate_text(75_000, 9)],
    ]
    groups_df = find_duplicate_groups(
        documents(spark, list(enumerate(map(" ".join, texts))))
    )
    assert_rows_equal(
        groups_df.select("doc_id", "component_id"), list(enumerate([0, 0, 2, 3, 3, 5]))
    )


def test_large_cluster_is_split_into_small_tiles_with_minimal_replication(
    spark, monkeypatch
):
    original_join = near_duplicates._join_tiles
    tile_sizes = []

    def join_tiles_spy(tiles, *args, **kwargs):
        tile_sizes.extend(
            row["count"] for row in tiles.groupBy("tile").count().collect()
        )
        return original_join(tiles, *args, **kwargs)

    monkeypatch.setattr(near_duplicates, "_join_tiles", join_tiles_spy)
    docs = documents(
        spark, [(n, f"{generate_text(100, 0)} copy{n}") for n in range(2000)]
    )
    groups_df = find_duplicate_groups(docs, SimilarityConfig(tile_shingles=5000))
    assert_rows_equal(groups_df.select("component_id").distinct(), [(0,)])
    assert max(tile_sizes) < 100 and sum(tile_sizes) < 2100


def test_handles_edge_case_rows(odd_docs):
    groups_df = find_duplicate_groups(odd_docs).drop("key", "first")
    assert_rows_equal(
        groups_df,
        [(n, len(shingles(text)), n, 1 + (n == 9)) for n, text, *_ in EDGE_CASE_ROWS],
    )
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "lang", "source"),
        list(set(EDGE_CASE_ROWS)),
    )
    assert_columns_preserved(deduplicated_df)


def test_deduplication_keeps_smallest_id_with_nulls_last(spark):
    text = generate_text(50, 1)
    rows = [
        (None, text),
        (8, text),
        (3, f"{text} end"),
        (3, text.upper()),
        (5, "other"),
    ]
    assert_rows_equal(
        drop_near_duplicates(documents(spark, rows)).select("doc_id"), [(3,), (5,)]
    )


def test_handles_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).count() == 0


def test_jaccard_join_matches_sql_on_sample_documents(spark, sample_dir):
    result = jobs.jaccard_join(spark, sample_dir)
    assert_matches_sql(result, sample_dir, jobs_sql.NEAR_DUPLICATE_GROUPS_SQL)
