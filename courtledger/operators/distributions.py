"""Histograms and kernel density estimates, using value counts to avoid reprocessing duplicates.

Data collected or broadcast by this module has only one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.sql import literal, literals, to_aliased_columns
from courtledger.operators.frames import (
    count_row_occurrences,
    melt,
    create_small_dataframe,
    union_all,
)
from courtledger.operators.quantiles import summarise_counts
from courtledger.scratch import materialize

DENSITY_STEPS = 200
MIN_DENSITY = 1e-100

# ceil(log2(n)) + 1 in integer arithmetic, because log2 slightly overestimates at some powers of two.
_STURGES = "length(bin(n - 1)) + 1"
_FREEDMAN_DIACONIS = (
    "ceil(try_divide((max_value - min_value) * cbrt(n), 2 * (q75 - q25)))"
)


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    counts = count_row_occurrences(melt(df, columns, "double"), "n")
    name_expr = f"array({literals(columns)})[position] AS column_name"
    return materialize(counts.selectExpr(name_expr, "value", "n"), "value-counts")


def compute_histograms(
    df: DataFrame, columns: Sequence[str], bins: int | None = None
) -> DataFrame:
    """Count each column's values in equal-width bins, including empty bins.

    ``bins`` defaults to the larger of the Sturges and Freedman-Diaconis bin counts. Bins include
    their lower edge, and the last also includes the maximum. A constant column has one bin.
    """
    if bins is not None and bins < 1:
        raise ValueError("A histogram needs at least one bin.")
    counts = _value_counts(df, columns)
    n_bins_expr = f"{bins:d}" if bins else f"greatest({_STURGES}, {_FREEDMAN_DIACONIS})"
    bin_specs = summarise_counts(
        counts, ["column_name"], {"q25": 0.25, "q75": 0.75}
    ).selectExpr(
        "column_name",
        "min_value",
        "max_value - min_value AS span",
        f"CAST(if(max_value = min_value, 1, {n_bins_expr}) AS INT) AS k",
    )
    spark = df.sparkSession
    spec_rows = bin_specs.collect()
    bin_specs = F.broadcast(
        create_small_dataframe(spark, spec_rows, bin_specs.schema.toDDL())
    )

    bin_expr = (
        "CAST(least(floor(try_divide((value - min_value) * k, span)), k - 1) AS INT)"
    )
    binned_counts = counts.join(bin_specs, "column_name").select(
        "column_name", *to_aliased_columns(bin=bin_expr), "n"
    )
    # A single extreme outlier can produce millions of bins, so generate them on the executors.
    empty_bins = (
        spark.range(row.k).selectExpr(
            f"{literal(row.column_name)} column_name", "int(id) bin"
        )
        for row in spec_rows
    )
    return (
        union_all([binned_counts, *empty_bins])
        .groupBy("column_name", "bin")
        .agg(*to_aliased_columns(n="coalesce(sum(n), 0)"))
        .join(bin_specs, "column_name")
        .selectExpr(
            "column_name",
            "bin",
            "min_value + bin * span / k AS low_edge",
            "min_value + (bin + 1) * span / k AS high_edge",
            "n",
        )
    )


def estimate_densities(
    df: DataFrame, columns: Sequence[str], steps: int = DENSITY_STEPS
) -> DataFrame:
    """Estimate each column's Gaussian kernel density on an evenly spaced grid over its range.

    The bandwidth follows Scott's rule. A column with fewer than two distinct values gives no rows.
    """
    if steps < 2:
        raise ValueError("A density curve needs at least two steps.")
    counts = _value_counts(df, columns)
    means = counts.groupBy("column_name").agg(
        *to_aliased_columns(mean="sum(n * value) / sum(n)")
    )
    stddev_expr = "sqrt(try_divide(sum(n * pow(value - mean, 2)), sum(n) - 1))"
    kernel_params = (
        counts.join(F.broadcast(means), "column_name")
        .groupBy("column_name")
        .agg(
            *to_aliased_columns(
                total="sum(n)",
                low="min(value)",
                high="max(value)",
                h=f"{stddev_expr} * pow(sum(n), -0.2D)",
            )
        )
        .filter("low < high")
    )
    kernel_expr = (
        "n * exp(-pow((x0 - value) / h, 2) / 2) / (total * h * sqrt(2 * pi()))"
    )
    return (
        counts.join(F.broadcast(kernel_params), "column_name")
        .selectExpr("*", f"explode(sequence(0, {steps - 1:d})) AS step")
        .selectExpr("*", f"low + (high - low) * step / {steps - 1:d} AS x0")
        .groupBy("column_name", "step")
        .agg(*to_aliased_columns(x0="max(x0)", density=f"sum({kernel_expr})"))
        .withColumn("density", F.expr(f"if(density < {MIN_DENSITY}, 0D, density)"))
    )
