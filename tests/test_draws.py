"""Test keyed Poisson sampling against the theoretical distribution."""

import math

import numpy as np
import pytest

from courtledger.functions.draws import sample_poisson


@pytest.mark.parametrize("mean", [1, 7, 63, 64, 5000])
def test_samples_follow_poisson_distribution(mean):
    samples = sample_poisson(np.arange(1000), np.full(1000, mean), 1000)
    empirical_pmf = np.bincount(samples.astype(int).ravel()) / samples.size
    expected_pmf = [
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        for k in range(len(empirical_pmf))
    ]
    assert np.abs(np.cumsum(empirical_pmf) - np.cumsum(expected_pmf)).max() < 0.002


@pytest.mark.parametrize("mean", [1, 10**12])
def test_keys_and_resamples_are_independent(mean):
    samples = sample_poisson(np.arange(1000), np.full(1000, mean), 1000)
    for axis in (0, 1):
        assert samples.sum(axis).var() == pytest.approx(1000 * mean, rel=0.15)


def test_samples_depend_only_on_row_key_and_mean():
    keys = np.array([5, 2**63 - 1, -3, 8])
    means = np.array([1, 900, 1, 12])
    unbatched = [sample_poisson(keys[[n]], means[[n]], 50)[0] for n in range(4)]
    np.testing.assert_array_equal(sample_poisson(keys, means, 50), unbatched)
