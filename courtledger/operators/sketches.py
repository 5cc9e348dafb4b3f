"""Approximate column profiling with bounded error, using fixed-size mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from courtledger.functions.sql import (
    literal,
    to_aliased_columns,
    quoted,
    record,
    inline_structs,
)
from courtledger.operators.profiling import QUARTILES

# An HLL sketch with 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
_DISTINCT_PRECISION = 14

# A KLL sketch of this size has a rank error below 0.2% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 2048

# Pre-aggregate the per-partition sketches into buckets so that no single task merges them all.
_PARTITION_BUCKET = "pmod(spark_partition_id(), 256) AS _heat"


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact count, min and max, and approximate quartiles, per group and column.

    Quartiles are observed values, not interpolated. Columns are aggregated before unpivoting to
    avoid exploding the input rows.
    """
    partial_aggs, profiles = {}, []
    for index, name in enumerate(columns):
        value = f"double({quoted(name)})"
        partial_aggs[f"n{index}"] = f"count({value})"
        partial_aggs[f"low{index}"] = f"min({value})"
        partial_aggs[f"high{index}"] = f"max({value})"
        partial_aggs[f"sketch{index}"] = (
            f"kll_sketch_agg_double({value}, {_QUANTILE_SKETCH_SIZE})"
        )
        profiles.append(
            record(
                column_name=literal(name),
                n=f"coalesce(sum(n{index}), 0)",
                min_value=f"min(low{index})",
                sketch=f"kll_merge_agg_double(sketch{index}, {_QUANTILE_SKETCH_SIZE})",
                max_value=f"max(high{index})",
            )
        )
    quartiles = (
        f"if(n > 0, kll_sketch_get_quantile_double(sketch, {p}D), NULL) AS {name}"
        for name, p in QUARTILES.items()
    )
    return (
        df.selectExpr("*", _PARTITION_BUCKET)
        .groupBy(*by, "_heat")
        .agg(*to_aliased_columns(**partial_aggs))
        .groupBy(*by)
        .agg(*to_aliased_columns(profiles=f"array({', '.join(profiles)})"))
        .selectExpr(*map(quoted, by), "inline(profiles)")
        .selectExpr(
            *map(quoted, by), "column_name", "n", "min_value", *quartiles, "max_value"
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find and count values that make up at least ``support`` of a column's non-null values.

    Values with a relative frequency below ``support / 2`` are never returned. Estimated counts
    are accurate to within ``support / 4`` of the non-null count.
    """
    # A frequent-items sketch that tracks m values has an error below 3.5 / m of the total count.
    max_items_tracked = math.ceil(16 / support)
    threshold = 0.75 * support
    partial_aggs, final_aggs = {}, {}
    for index, name in enumerate(columns):
        count_col, top_k_col = f"n{index}", f"top{index}"
        not_null_filter = f"FILTER (WHERE {quoted(name)} IS NOT NULL)"
        partial_aggs[count_col] = f"count({quoted(name)})"
        partial_aggs[top_k_col] = (
            f"approx_top_k_accumulate(string({quoted(name)}), {max_items_tracked}) {not_null_filter}"
        )
        merged_sketch = f"approx_top_k_combine({top_k_col}, {max_items_tracked})"
        final_aggs[count_col] = f"sum({count_col})"
        final_aggs[top_k_col] = (
            f"approx_top_k_estimate({merged_sketch}, {math.ceil(2 / support)})"
        )
    column_structs = (
        record(column_name=literal(name), n=f"n{index}", top=f"top{index}")
        for index, name in enumerate(columns)
    )
    return (
        df.selectExpr("*", _PARTITION_BUCKET)
        .groupBy("_heat")
        .agg(*to_aliased_columns(**partial_aggs))
        # Group by a dummy key so that empty input yields no rows instead of merging zero sketches.
        .groupBy(*to_aliased_columns(_all="_heat >= 0"))
        .agg(*to_aliased_columns(**final_aggs))
        .selectExpr(inline_structs(column_structs))
        .selectExpr("column_name", "n", "inline(top) AS (field_value, estimated_count)")
        .filter(f"estimated_count >= {threshold!r}D * n")
        .select("column_name", "field_value", "n", "estimated_count")
    )


def distinct_sketch_sql(column: str) -> str:
    """Build the SQL aggregate for an HLL sketch. Values are hashed so empty strings count too."""
    hashed = f"if({column} IS NULL, NULL, xxhash64({column}))"
    return f"hll_sketch_agg({hashed}, {_DISTINCT_PRECISION})"
