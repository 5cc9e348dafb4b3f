"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for use inside tasks."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np

from courtledger.functions.draws import GOLDEN_GAMMA, mix64
from courtledger.llm import arrays

_MODULUS = (1 << 61) - 1
_BASE = 1_000_003
_INITIAL_SEARCH_LENGTH = 20


class Tile(NamedTuple):
    """``length`` equal tokens, from position ``in_pattern`` of one text and ``in_text``."""

    in_pattern: int
    in_text: int
    length: int


def _rolling_hashes(
    tokens: Sequence[int | None], width: int
) -> Iterator[tuple[int, int]]:
    """The start and Karp-Rabin hash of each window that holds no marked token."""
    leaving = pow(_BASE, width, _MODULUS)
    value = run = 0
    for position, token in enumerate(tokens):
        if token is None:
            value = run = 0
            continue
        run += 1
        value = value * _BASE + token
        if run > width:
            value -= tokens[position - width] * leaving
        value %= _MODULUS
        if run >= width:
            yield position - width + 1, value


def _find_maximal_matches(pattern: list, text: list, width: int) -> Iterator[Tile]:
    """All unmarked matches of ``width`` tokens or more that cannot grow at either end."""

    def agree(p: int, t: int) -> bool:
        inside = 0 <= p < len(pattern) and 0 <= t < len(text)
        return inside and pattern[p] is not None and pattern[p] == text[t]

    starts = defaultdict(list)
    for p, value in _rolling_hashes(pattern, width):
        starts[value].append(p)
    if not starts:
        return
    for t, value in _rolling_hashes(text, width):
        for p in starts.get(value, ()):
            if not agree(p - 1, t - 1):
                length = 0
                while agree(p + length, t + length):
                    length += 1
                if length >= width:
                    yield Tile(p, t, length)


def greedy_tiles(
    pattern: Sequence[int], text: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Mark the longest match of unmarked tokens again and again, down to ``min_match`` tokens.

    Of equally long matches, the one that starts first in the pattern wins, then first in the text.
    A token that is ``None`` counts as marked.
    """
    pattern, text, tiles = list(pattern), list(text), []
    width = max(_INITIAL_SEARCH_LENGTH, min_match)
    while True:
        queue = [
            (-length, p, t)
            for p, t, length in _find_maximal_matches(pattern, text, width)
        ]
        heapq.heapify(queue)
        while queue:
            negated, p, t = heapq.heappop(queue)
            length = -negated
            free = [None not in (pattern[p + i], text[t + i]) for i in range(length)]
            if all(free):
                tiles.append(Tile(p, t, length))
                pattern[p : p + length] = text[t : t + length] = [None] * length
                continue
            # Earlier tiles cover part of this match; what they leave competes again.
            for is_free, run in groupby(range(length), free.__getitem__):
                first, *others = run
                if is_free and 1 + len(others) >= width:
                    heapq.heappush(queue, (-1 - len(others), p + first, t + first))
        if width == min_match:
            return tiles
        width = max(width // 2, min_match)


class SeedIndex:
    """A text indexed by its seeds, the runs of ``min_match`` tokens, to tile many patterns.

    ``tokens`` are 64-bit hashes that stand at the ascending ``positions``; no tile crosses a gap in
    those. A pattern is tiled only against the stretches that its own seeds cover, which gives the
    tiles of the whole text without reading it again for every pattern.
    """

    def __init__(self, tokens: np.ndarray, positions: np.ndarray, min_match: int):
        self._tokens = tokens
        self._positions = positions
        self._width = min_match
        spans = arrays.sliding_windows(positions, min_match)
        starts = np.flatnonzero(spans[:, -1] - spans[:, 0] < min_match)
        seeds = arrays.hash_windows(tokens, min_match)[starts]
        order = np.argsort(seeds)
        self._seeds = seeds[order]
        self._seed_starts = starts[order]

    def tiles(self, pattern: np.ndarray) -> list[Tile]:
        """The ``greedy_tiles`` of ``pattern``, with ``in_text`` as one of the positions."""
        starts, stops = self._shared_stretches(pattern)
        most_tiles = len(pattern) // self._width
        if len(starts) > most_tiles:
            # Ties go to the earlier place, so tiles run out before a later repeat gets one.
            reachable = self._earlier_repeats(starts, stops) < most_tiles
            starts = starts[reachable]
            stops = stops[reachable]
        text, positions = [], []
        for start, stop in zip(starts.tolist(), stops.tolist(), strict=True):
            text += [*self._tokens[start:stop].tolist(), None]
            positions += [*self._positions[start:stop].tolist(), None]
        found = greedy_tiles(pattern.tolist(), text, self._width)
        return [tile._replace(in_text=positions[tile.in_text]) for tile in found]

    def _shared_stretches(self, pattern: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The start and stop of each unbroken run of tokens that the pattern's seeds cover."""
        seeds = arrays.distinct(arrays.hash_windows(pattern, self._width))
        first, beyond = (
            self._seeds.searchsorted(seeds, side) for side in ("left", "right")
        )
        hits = np.sort(self._seed_starts[arrays.concat_ranges(first, beyond)])
        breaks = np.ones(len(hits) + 1, bool)
        breaks[1:-1] = np.diff(self._positions[hits]) > self._width
        return hits[breaks[:-1]], hits[breaks[1:]] + self._width

    def _earlier_repeats(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """For each stretch, how many of those before it have the same tokens."""
        lengths = stops - starts
        places = arrays.concat_ranges(starts, stops)
        offsets = (places - np.repeat(starts, lengths)).view(np.uint64)
        terms = mix64(self._tokens[places].view(np.uint64) + offsets * GOLDEN_GAMMA)
        hashes = np.add.reduceat(terms, arrays.lengths_to_offsets(lengths)[:-1])
        order = np.argsort(hashes, kind="stable")
        repeats = np.empty(len(order), np.int64)
        repeats[order] = np.arange(len(order)) - hashes[order].searchsorted(
            hashes[order]
        )
        return repeats
