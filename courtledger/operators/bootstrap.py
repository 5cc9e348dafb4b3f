"""Reproducible bootstrap confidence bands for least-squares regression lines."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.draws import sample_poisson
from courtledger.functions.sql import to_aliased_columns
from courtledger.operators.joins import get_shuffle_partitions
from courtledger.operators.regression import (
    BAND_STEPS,
    RegressionData,
    evaluate_lines,
    refit_lines,
)

_SUM_COLUMNS = ("s1", "sx", "sxx", "se", "sxe")

# Points processed at a time. Together with the number of resamples, this bounds task memory.
_POINTS_PER_BLOCK = 1024


def compute_bootstrap_band(
    data: RegressionData,
    seed: int,
    n_resamples: int = 1000,
    confidence: float = 0.95,
    steps: int = BAND_STEPS,
    margin: float = 0.0,
) -> DataFrame:
    """Return each group's fitted line with ``lower`` and ``upper`` bootstrap percentile bounds.

    Uses the Poisson bootstrap (Hanley and MacGibbon, 2006): each resample gives every row a
    Poisson(1) weight, which samples with replacement without any task needing a whole group.
    The weights depend only on ``seed`` and the point, so they are unaffected by partitioning or
    task retries. Resamples with only one distinct x value are skipped.
    """
    # Serialise the group key to JSON so pandas can group by one column whatever the key's schema.
    points = (
        data.residuals()
        .selectExpr(
            "to_json(panel) AS label",
            "dx",
            "e",
            "weight",
            f"shiftrightunsigned(xxhash64({seed:d}L, panel, x, y), 1) AS entropy",
        )
        .repartitionByRange(
            get_shuffle_partitions(data.points.sparkSession), "label", "entropy"
        )
        .sortWithinPartitions("label")
    )
    schema = "label string, resample int, low double, high double, " + ", ".join(
        f"{name} double" for name in _SUM_COLUMNS
    )
    sums = (
        points.mapInPandas(_make_resample_mapper(n_resamples), schema)
        .groupBy("label", "resample")
        .agg(
            *to_aliased_columns(
                varies="min(low) < max(high)",
                **{name: f"sum({name})" for name in _SUM_COLUMNS},
            )
        )
        .where("varies")
    )
    # One entry per resample, so the collected lists are bounded by ``n_resamples``.
    deviations = (
        refit_lines(sums.selectExpr("*", "0D AS level", "0D AS slope"))
        .where("slope IS NOT NULL")
        .groupBy("label")
        .agg(*to_aliased_columns(departures="collect_list(struct(level, slope))"))
    )
    grid = evaluate_lines(
        data.lines.selectExpr("*", "to_json(panel) AS label"), steps, margin
    )
    x_offsets = grid.groupBy("label").agg(
        *to_aliased_columns(places="sort_array(collect_list(x0 - mean_x))")
    )
    percentiles_udf = _make_deviation_percentiles_udf(confidence)
    bounds = deviations.join(x_offsets, "label").select(
        "label",
        percentiles_udf("departures.level", "departures.slope", "places").alias(
            "limits"
        ),
    )
    return grid.join(bounds, "label", "left").selectExpr(
        *data.group_columns,
        "step",
        "x0",
        "fitted",
        "fitted + limits[0][step] AS lower",
        "fitted + limits[1][step] AS upper",
    )


def _make_resample_mapper(
    n_resamples: int,
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build a ``mapInPandas`` function that yields weighted sums per group, block and resample."""

    def compute_block_sums(label: str, block: pd.DataFrame) -> pd.DataFrame:
        draws = sample_poisson(
            block["entropy"].to_numpy(), block["weight"].to_numpy(), n_resamples
        )
        dx = block["dx"].to_numpy()
        e = block["e"].to_numpy()
        sums = np.array([np.ones_like(dx), dx, dx * dx, e, dx * e]) @ draws
        return pd.DataFrame(
            {
                "label": label,
                "resample": np.arange(n_resamples, dtype=np.int32),
                "low": np.where(draws > 0, dx[:, None], np.inf).min(axis=0),
                "high": np.where(draws > 0, dx[:, None], -np.inf).max(axis=0),
                **dict(zip(_SUM_COLUMNS, sums)),
            }
        )

    def resample_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, points in batch.groupby("label"):
                for start in range(0, len(points), _POINTS_PER_BLOCK):
                    yield compute_block_sums(
                        label, points.iloc[start : start + _POINTS_PER_BLOCK]
                    )

    return resample_partition


def _make_deviation_percentiles_udf(confidence: float):
    """Build a UDF for percentiles of the resampled lines' deviations from the fit at each x."""
    probabilities = [(1 - confidence) / 2, (1 + confidence) / 2]

    @F.pandas_udf("array<array<double>>")
    def compute_percentiles(
        levels: pd.Series, slopes: pd.Series, x_offsets: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [
                np.quantile(level + np.outer(dx, slope), probabilities, axis=1).tolist()
                for level, slope, dx in zip(levels, slopes, x_offsets)
            ]
        )

    return compute_percentiles
