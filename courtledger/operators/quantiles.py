"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from courtledger.functions.sql import listed, to_aliased_columns, quoted
from courtledger.operators.joins import Lookup, fits_broadcast, join_lookups
from courtledger.operators.ordering import group_key, add_running_total
from courtledger.scratch import materialize


def summarise_counts(
    counts: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute per-group statistics from a frequency table with columns ``value`` and ``n``.

    Returns ``n``, ``mean``, the sample standard deviation ``std``, ``min_value``, ``max_value``
    and one column per named quantile p: the linearly interpolated value at index ``p * (n - 1)``
    of the sorted values. The built-in ``percentile`` gives the same result but holds all of a
    group's distinct values in one task, regardless of cardinality.
    """
    aggregates = to_aliased_columns(
        n="sum(n)",
        mean="max(mean)",
        std="sqrt(try_divide(sum(n * pow(value - mean, 2)), sum(n) - 1))",
        min_value="min(value)",
        **{name: _quantile_sql(p) for name, p in quantiles.items()},
        max_value="max(value)",
    )
    counts = counts.selectExpr(*map(quoted, by), "CAST(value AS DOUBLE) AS value", "n")
    return _with_cumulative_counts(counts, by).groupBy(*by).agg(*aggregates)


def _with_cumulative_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each group's ``total`` and ``mean``, and each value's cumulative count ``through``.

    Per-group windows are used only if the table is small enough to broadcast. Larger tables are
    range-partitioned.
    """
    if not fits_broadcast(counts):
        counts = materialize(counts, "frequencies")
    if fits_broadcast(counts):
        partition_clause = f"PARTITION BY {listed(by)}" if by else ""
        return counts.selectExpr(
            "*",
            f"sum(n) OVER ({partition_clause} ORDER BY value ROWS UNBOUNDED PRECEDING) AS through",
            f"sum(n) OVER ({partition_clause}) AS total",
            f"sum(n * value) OVER ({partition_clause}) / sum(n) OVER ({partition_clause}) AS mean",
        )
    key = to_aliased_columns(_group=group_key(by))
    totals = counts.groupBy(*key).agg(
        *to_aliased_columns(total="sum(n)", mean="sum(n * value) / sum(n)")
    )
    cumulative_counts = add_running_total(counts, "n", ["value"], by, "through").select(
        "*", *key
    )
    return join_lookups(
        cumulative_counts, Lookup(materialize(totals, "totals"), ["_group"])
    )


def _quantile_sql(p: float) -> str:
    if not 0 <= p <= 1:
        raise ValueError(f"A quantile lies between 0 and 1, not at {p}.")
    index = f"{float(p)!r}D * (total - 1)"
    lower = f"min(value) FILTER (WHERE through > floor({index}))"
    upper = f"min(value) FILTER (WHERE through > ceil({index}))"
    return f"{lower} + ({upper} - {lower}) * max({index} - floor({index}))"
