"""Words, letters and their hashes for many texts at once, for use inside tasks.

Ragged data is one flat array with ``bounds``: row ``i`` owns ``flat[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from courtledger.functions.draws import GOLDEN_GAMMA, mix64

SPACE = ord(" ")

# Working arrays are some ten times the text, so a piece of this size stays in the CPU's cache.
CHUNK_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 48


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of each flat element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All integers of the ranges ``starts[i]`` up to ``stops[i]``, one range after the other."""
    lengths = np.maximum(stops - starts, 0)
    shifts = np.repeat(starts + lengths - np.cumsum(lengths), lengths)
    return shifts + np.arange(len(shifts))


def run_start_mask(ordered: np.ndarray) -> np.ndarray:
    """True for each element that differs from the one before it."""
    starts = np.ones(len(ordered), bool)
    starts[1:] = ordered[1:] != ordered[:-1]
    return starts


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values. On hashes this is many times faster than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def to_list_array(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)


def to_binary_array(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each row's elements as one byte string."""
    buffers = [None, pa.py_buffer(bounds * flat.itemsize), pa.py_buffer(flat)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array, not copied, and their bounds."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def iter_chunks(values: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Cut an array into slices of whole rows and about ``size`` bytes."""
    _, bounds = flatten_bytes(values)
    start = 0
    while start < len(values):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1
        )
        yield values[start:stop]
        start = stop


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each row of a matrix of unsigned integers."""
    hashes = np.ones(len(matrix), np.uint64)
    for column in matrix.T:
        hashes *= GOLDEN_GAMMA
        hashes += column
    return hashes


def sliding_windows(values: np.ndarray, width: int) -> np.ndarray:
    """A matrix view whose row ``i`` is ``values[i:i + width]``."""
    if len(values) < width:
        return np.empty((0, width), values.dtype)
    return np.lib.stride_tricks.sliding_window_view(values, width)


def hash_windows(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive word hashes."""
    return mix64(hash_rows(sliding_windows(words.view(np.uint64), width))).view(
        np.int64
    )


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """True for each byte that is not ASCII white space."""
    return (data != SPACE) & ((data < ord("\t")) | (data > ord("\r")))


def word_start_mask(inside: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """True where a run of ``inside`` bytes begins. No run goes on into the next text."""
    continued = np.concatenate([[False], inside])
    continued[bounds] = False
    return inside & ~continued[:-1]


def find_word_spans(
    inside: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The start and stop of every run of ``inside`` bytes."""
    followed = np.concatenate([inside, [False]])
    followed[bounds] = False
    return (
        np.flatnonzero(word_start_mask(inside, bounds)),
        np.flatnonzero(inside & ~followed[1:]) + 1,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, taken in eight at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_from = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = stops - starts
    hashes = lengths.astype(np.uint64) * GOLDEN_GAMMA
    unfinished = np.arange(len(starts))
    for done in range(0, _LONG_WORD_BYTES, 8):
        left = lengths[unfinished] - done
        chunk = (
            eight_from[starts[unfinished] + done] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
        )
        hashes[unfinished] = mix64(hashes[unfinished] ^ chunk)
        unfinished = unfinished[left > 8]
    for word in unfinished:
        hashes[word] = xxhash.xxh3_64_intdigest(data[starts[word] : stops[word]])
    return hashes.view(np.int64)


def to_normalised_code_points(
    texts: pa.Array, padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased code points of valid UTF-8 texts, and their bounds.

    Each run of characters other than letters and their marks becomes one space. A text starts with
    ``padding`` spaces, and its last word is followed by one.
    """
    lead, trail, glue = (
        pa.scalar(text, texts.type) for text in (" " * padding, " ", "")
    )
    padded = pc.binary_join_element_wise(lead, texts, trail, glue)
    points = np.frombuffer(
        str(flatten_bytes(padded)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    bounds = lengths_to_offsets(pc.utf8_length(padded).to_numpy())

    occurs = np.bincount(points)
    folded = np.full(len(occurs), SPACE, np.uint32)
    for point in np.flatnonzero(occurs):
        if unicodedata.category(chr(point))[0] in "LM":
            folded[point] = ord(chr(point).lower()[0])
    points = folded[points]

    surplus = points == SPACE
    surplus[1:] &= points[:-1] == SPACE
    surplus[concat_ranges(bounds[:-1], bounds[:-1] + padding)] = False
    return points[~surplus], bounds - np.searchsorted(np.flatnonzero(surplus), bounds)
