"""Random numbers that follow from a key alone, for many keys at once inside a task."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# From this mean on, a skewed normal distribution is within 0.001 of the Poisson distribution.
_NORMAL_APPROX_THRESHOLD = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection on unsigned 64-bit integers in which every input bit reaches every output bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def _poisson_inverse_cdf(bits: np.ndarray, mean: int) -> np.ndarray:
    """Invert the distribution function, tabulated to well over ten deviations above the mean."""
    counts = np.arange(1, 3 * mean + 20)
    cumulative = np.cumsum(np.cumprod(np.append(1, mean / counts)))
    return np.searchsorted(
        cumulative / cumulative[-1], (bits >> 11) * 2.0**-53, "right"
    )


def _poisson_normal_approx(bits: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Round a Box-Muller normal number that has the Cornish-Fisher correction for skewness."""
    radius = np.sqrt(-2 * np.log(((bits >> 24) + 1) * 2.0**-40))
    normal = radius * np.cos((bits & 0xFFFFFF).astype(np.float32) * (2 * np.pi / 2**24))
    return np.rint(means + np.sqrt(means) * normal + (normal * normal - 1) / 6)


def sample_poisson(keys: np.ndarray, means: np.ndarray, size: int) -> np.ndarray:
    """A row of ``size`` Poisson counts, as floats, for each integer key and its integer mean."""
    steps = np.arange(1, size + 1, dtype=np.uint64) * GOLDEN_GAMMA
    bits = mix64(keys.astype(np.uint64)[:, None] + steps)
    draws = np.empty(bits.shape)
    large = means >= _NORMAL_APPROX_THRESHOLD
    draws[large] = _poisson_normal_approx(bits[large], means[large, None])
    for mean in np.unique(means[~large]):
        draws[means == mean] = _poisson_inverse_cdf(bits[means == mean], mean)
    return draws
