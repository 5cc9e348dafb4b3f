"""Test profiling, correlation, regression and distribution operators against pandas and NumPy."""

import numpy as np
import pandas as pd
import pytest

from courtledger.operators.bootstrap import compute_bootstrap_band
from courtledger.operators.correlation import (
    compute_pairwise_correlations,
    compute_principal_components,
    pivot_correlation_matrix,
    add_heatmap_shade,
)
from courtledger.operators.distributions import estimate_densities, compute_histograms
from courtledger.operators.frames import create_small_dataframe
from courtledger.operators.profiling import (
    summarise_categorical_columns,
    column_profile,
    summarise_numeric_columns,
)
from courtledger.operators.regression import (
    RegressionData,
    compute_confidence_band,
    fit_lines,
    robust_lines,
)
from tests.support import assert_rows_equal, to_rows, settings


@pytest.fixture(scope="module")
def measurements() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    x = rng.normal(size=900)
    pdf = pd.DataFrame({"x": x, "far off": 1e9 + np.rint(9 * x + rng.normal(size=900))})
    pdf["gappy"] = np.where(rng.random(900) < 0.6, np.nan, rng.normal(size=900) - x)
    pdf["flat beside gappy"] = np.where(pdf["gappy"].isna(), x, 0.1)
    pdf["stepped"] = np.repeat([1.0, 2.0, 3.0], 300)
    pdf["flat"] = 0.1
    pdf["void"] = np.nan
    return pdf


def test_correlations_use_pairwise_complete_rows(spark, measurements):
    expected = measurements.corr()
    expected.loc["flat", :] = expected.loc[:, "flat"] = np.nan
    expected.loc["gappy", "flat beside gappy"] = expected.loc[
        "flat beside gappy", "gappy"
    ] = np.nan
    df = spark.createDataFrame(measurements).repartition(3, "stepped")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        corr_df = compute_pairwise_correlations(df)
        actual = (
            pivot_correlation_matrix(corr_df, list(measurements))
            .toPandas()
            .set_index("column_name")
        )
        counts = corr_df.toPandas().pivot(
            index="column_a", columns="column_b", values="n"
        )
    assert list(actual.index) == list(measurements)
    np.testing.assert_allclose(actual.astype(float), expected, atol=1e-7)
    not_null = measurements.notna().astype(int)
    np.testing.assert_array_equal(
        counts.loc[actual.index, actual.index], not_null.T @ not_null
    )


def test_heatmap_shade_is_null_when_all_correlations_are_equal(spark):
    df = create_small_dataframe(
        spark, [(0.1, 0.3), (0.2, 0.6), (0.7, 2.1)], "a double, b double"
    )
    assert_rows_equal(
        add_heatmap_shade(compute_pairwise_correlations(df)).select("r", "shade"),
        [(1.0, None)] * 4,
    )


def test_principal_components_are_empty_with_constant_column(spark, measurements):
    assert compute_principal_components(
        spark.createDataFrame(measurements), ["x", "flat"], 1
    ).isEmpty()


def test_profiles_include_all_null_columns(spark):
    rows = [
        (1, None, "b", None),
        (2, None, "a", None),
        (3, None, "", None),
        (10, None, None, None),
    ]
    df = create_small_dataframe(
        spark, rows, "`a.b` int, void double, word string, day date"
    )
    assert_rows_equal(
        summarise_numeric_columns(df),
        [
            ("a.b", 4, 4.0, (50 / 3) ** 0.5, 1.0, 1.75, 2.5, 4.75, 10.0),
            ("void", 0, *[None] * 7),
        ],
    )
    assert_rows_equal(
        summarise_categorical_columns(df),
        [("word", 3, 3, "", 1), ("day", 0, 0, None, None)],
    )
    assert to_rows(column_profile(df).select("kind", "n_rows", "n_present")) == [
        ("numeric", 4, 4),
        ("numeric", 4, 0),
        ("categorical", 4, 3),
        ("categorical", 4, 0),
    ]


def test_fit_requires_two_distinct_x_values_and_band_requires_three_rows(spark):
    rows = [
        ("upright", 0.1, 1),
        ("upright", 0.1, 2),
        ("upright", 0.1, 4),
        ("gap", None, 1),
    ]
    rows += [
        (None, 1.0, 3),
        (None, 2.0, 5),
        *(("level", x, 7) for x in (1.0, 2.0, 4.0)),
    ]
    df = create_small_dataframe(spark, rows, "kind string, x double, y int")
    assert_rows_equal(
        fit_lines(df, "x", "y", ["kind"]),
        [
            ("upright", 3, None, None, None),
            (None, 2, 2.0, 1.0, 1.0),
            ("level", 3, 0.0, 7.0, None),
        ],
    )
    assert_rows_equal(
        compute_confidence_band(RegressionData.of(df, "x", "y", ["kind"]), steps=2),
        [
            (None, 0, 1.0, 3.0, None, None),
            (None, 1, 2.0, 5.0, None, None),
            ("level", 0, 1.0, 7.0, 7.0, 7.0),
            ("level", 1, 4.0, 7.0, 7.0, 7.0),
        ],
    )


def test_robust_regression_is_insensitive_to_outlier(spark):
    df = create_small_dataframe(
        spark, [*((x, 2 * x) for x in range(50)), (49, 5000)], "x int, y int"
    )
    robust_fit = robust_lines(
        RegressionData.of(df, "x", "y"), threshold=1, iterations=5
    ).first()
    assert fit_lines(df, "x", "y").first().slope > 10
    assert robust_fit.slope == pytest.approx(2, abs=0.01)


def test_bootstrap_band_matches_numpy_resampling(spark):
    rng = np.random.default_rng(3)
    x = np.append(np.rint(rng.normal(185, 7, 119)), 1.85)
    y = rng.poisson(np.maximum(x - 170, 1) / 2).astype(float)
    df = spark.createDataFrame(pd.DataFrame({"x": x, "y": y}))
    regression_data = RegressionData.of(df, "x", "y")
    band = compute_bootstrap_band(regression_data, seed=5).toArrow()

    sample_indices = rng.integers(len(x), size=(20_000, len(x)))
    dx = x[sample_indices] - x[sample_indices].mean(axis=1, keepdims=True)
    slopes = (dx * y[sample_indices]).sum(axis=1) / (dx * dx).sum(axis=1)
    assert len(band) == 100
    for _, x0, fitted, lower, upper in to_rows(band):
        predictions = y[sample_indices].mean(axis=1) + slopes * (
            x0 - x[sample_indices].mean(axis=1)
        )
        assert fitted == pytest.approx(np.polyval(np.polyfit(x, y, 1), x0))
        assert 0.005 <= np.mean(predictions < lower) <= 0.06
        assert 0.94 <= np.mean(predictions < upper) <= 0.995

    repartitioned_data = RegressionData.of(df.repartition(5), "x", "y")
    assert_rows_equal(compute_bootstrap_band(repartitioned_data, seed=5), to_rows(band))
    assert set(to_rows(compute_bootstrap_band(regression_data, seed=6))).isdisjoint(
        to_rows(band)
    )


def test_histogram_assigns_edge_value_to_higher_bin(spark):
    df = create_small_dataframe(
        spark, [(v, 5, None) for v in (0, 3, 3, 12)], "v int, flat int, void int"
    )
    assert_rows_equal(
        compute_histograms(df, df.columns, bins=4),
        [
            ("v", 0, 0.0, 3.0, 1),
            ("v", 1, 3.0, 6.0, 2),
            ("v", 2, 6.0, 9.0, 0),
            ("v", 3, 9.0, 12.0, 1),
            ("flat", 0, 5.0, 5.0, 4),
        ],
    )


def test_bin_count_depends_only_on_row_count_when_iqr_is_zero(spark):
    df = create_small_dataframe(spark, [(v,) for v in (0, *[4] * 14, 10)], "v int")
    assert compute_histograms(df, ["v"]).count() == 5


def test_densities_match_gaussian_kde(spark, measurements):
    densities_df = estimate_densities(
        spark.createDataFrame(measurements), ["x", "flat", "void"], steps=20
    )
    x = measurements["x"].to_numpy()
    bandwidth = x.std(ddof=1) * len(x) ** -0.2
    expected = [
        (
            "x",
            step,
            x0,
            np.exp(-(((x0 - x) / bandwidth) ** 2) / 2).mean()
            / (bandwidth * np.sqrt(2 * np.pi)),
        )
        for step, x0 in enumerate(np.linspace(x.min(), x.max(), 20))
    ]
    assert_rows_equal(densities_df, expected)
