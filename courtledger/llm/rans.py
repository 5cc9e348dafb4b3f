"""Static range asymmetric numeral systems (Duda, 2013) with interleaved lanes (Giesen, 2014).

The id at position ``i`` of a block is assigned to lane ``i % n_lanes``. All lanes advance together
in one vectorised operation and share a single stream of 32-bit words.
"""

from __future__ import annotations

import numpy as np

# Between steps, each lane's state is in the range [2^31, 2^63).
_STATE_LOWER_BOUND = 1 << 31
_STATE_BITS, _WORD_BITS = 63, 32

# Each lane adds 8 bytes to the checkpoint, but more lanes mean fewer steps.
_IDS_PER_LANE = 400


def quantise_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` to integer frequencies that sum to a power of two. Only unused ids get 0."""
    total = 1 << max(16, len(counts).bit_length() + 3)
    is_used = counts > 0
    probabilities = counts / max(counts.sum(), 1)
    frequencies = (probabilities * (total - is_used.sum())).astype(np.int64) + is_used
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes independent blocks using a shared frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies.astype(np.int64)
        self._below = np.cumsum(self._frequencies) - self._frequencies
        self._id_of_slot = np.repeat(
            np.arange(len(frequencies), dtype="<u4"), frequencies
        )
        self._bits = len(self._id_of_slot).bit_length() - 1

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """Encode a block into a checkpoint (each lane's initial decoder state) and a payload."""
        n_lanes = 1 + len(ids) // _IDS_PER_LANE
        states = np.full(n_lanes, _STATE_LOWER_BOUND, "<i8")
        words = []
        for start in reversed(range(0, len(ids), n_lanes)):
            symbols = ids[start : start + n_lanes].astype(np.int64)
            state = states[: len(symbols)]
            frequency = self._frequencies[symbols]
            if not frequency.all():
                raise ValueError("An id has no frequency in the table.")
            renorm_lanes = np.flatnonzero(
                state >> (_STATE_BITS - self._bits) >= frequency
            )
            words.append(state[renorm_lanes].astype("<u4").tobytes())
            state[renorm_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << self._bits) + remainder + self._below[symbols]
        return states.tobytes(), b"".join(reversed(words))

    def decode(self, checkpoint: bytes, payload: bytes, n_ids: int) -> np.ndarray:
        """Decode a block and return its ids as little-endian unsigned 32-bit integers."""
        states = np.frombuffer(checkpoint, "<i8").copy()
        words = np.frombuffer(payload, "<u4")
        ids = np.empty(n_ids, "<u4")
        for start in range(0, n_ids, len(states)):
            state = states[: n_ids - start]
            slot = state & (len(self._id_of_slot) - 1)
            symbols = ids[start : start + len(state)] = self._id_of_slot[slot].astype(
                np.int64
            )
            state[:] = (
                self._frequencies[symbols] * (state >> self._bits)
                + slot
                - self._below[symbols]
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[renorm_lanes] = (
                state[renorm_lanes] << _WORD_BITS | words[: len(renorm_lanes)]
            )
            words = words[len(renorm_lanes) :]
        if len(words) or (states != _STATE_LOWER_BOUND).any():
            raise ValueError("The block does not decode back to its first state.")
        return ids
