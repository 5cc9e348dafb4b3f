"""Test the vectorised text kernels against pure Python reference implementations."""

import unicodedata
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from courtledger.llm import arrays
from tests.llm.corpus import split

TEXTS = st.lists(st.text("ab Z\t\n\x00\x1cé日 ́.", max_size=70), min_size=1, max_size=6)


def make_sliced_array(texts: list[str]) -> pa.Array:
    return pa.array(["before", *texts, "after"])[1:-1]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_spans_respect_row_boundaries_and_hashes_match_iff_words_match(texts):
    data, offsets = arrays.flatten_bytes(make_sliced_array(texts))
    starts, stops = arrays.find_word_spans(arrays.non_whitespace_mask(data), offsets)
    actual = [data[start:stop].tobytes().decode() for start, stop in zip(starts, stops)]
    assert actual == [word for text in texts for word in split(text)]
    hashes = arrays.hash_spans(data, starts, stops).tolist()
    assert len(set(hashes)) == len(set(actual)) == len(set(zip(hashes, actual)))


def test_hash_depends_on_every_byte_at_any_word_length():
    words = {"a" * i + "b" + "a" * j for i in range(70) for j in (0, 1, 7, 8, 9, 50)}
    data, offsets = arrays.flatten_bytes(pa.array(sorted(words)))
    assert len(set(arrays.hash_spans(data, offsets[:-1], offsets[1:]))) == len(words)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_normalisation_lowercases_letters_and_collapses_non_letters_to_one_space(texts):
    def normalise(text: str) -> str:
        chars = (c.lower() if unicodedata.category(c)[0] in "LM" else " " for c in text)
        return "  " + "".join(f"{word} " for word in "".join(chars).split())

    code_points, offsets = arrays.to_normalised_code_points(
        make_sliced_array(texts), padding=2
    )
    actual = [
        "".join(map(chr, code_points[start:stop])) for start, stop in pairwise(offsets)
    ]
    assert actual == [normalise(text) for text in texts]


def test_iter_chunks_does_not_split_rows():
    chunks = arrays.iter_chunks(pa.array(["aa", "", "bb", "cccccccc", "d"]), size=4)
    assert [chunk.to_pylist() for chunk in chunks] == [
        ["aa", "", "bb"],
        ["cccccccc"],
        ["d"],
    ]


def test_concat_ranges_skips_empty_and_reversed_ranges():
    assert arrays.concat_ranges(
        np.array([5, 9, 3, 0]), np.array([7, 2, 3, 1])
    ).tolist() == [5, 6, 0]
