"""Row numbering, running totals and top-k without processing a whole group in one task.

A window function sorts each group in a single task. These operators instead split the sorted rows
into evenly sized range partitions, process each independently, and then add an offset from the
preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtledger.functions.sql import listed, to_aliased_columns, quoted, record
from courtledger.operators.joins import Lookup, join_lookups
from courtledger.scratch import materialize

_TOP_K_BUCKETS = 256


def group_key(columns: Sequence[str]) -> str:
    """Build a struct of the grouping columns as a null-safe join key. ``columns`` may be empty."""
    return record(_all="true", **{name: quoted(name) for name in columns})


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[str | Column], within: Sequence[str]
) -> DataFrame:
    """Range-partition and sort, adding the partition id ``_slice`` and the row id ``_place``.

    Range bounds are sampled, so the result is materialized to keep them stable for all consumers.
    """
    sorted_df = df.repartitionByRange(*within, *order).sortWithinPartitions(
        *within, *order
    )
    indexed_df = sorted_df.selectExpr(
        "*", "spark_partition_id() AS _slice", "monotonically_increasing_id() AS _place"
    )
    return materialize(indexed_df, "sorted").selectExpr(
        "*", f"{group_key(within)} AS _group"
    )


_SLICE_OFFSET_SQL = """sum(_size) OVER (
    PARTITION BY _group ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def add_row_numbers(
    df: DataFrame,
    order: Sequence[str | Column],
    within: Sequence[str] = (),
    output_col: str = "position",
) -> DataFrame:
    """Number the rows of each group from 1, without gaps, in the given order."""
    sorted_df = _range_partition_and_sort(df, order, within)
    offsets = (
        sorted_df.groupBy("_group", "_slice")
        .agg(*to_aliased_columns(_size="count(*)", _first="min(_place)"))
        .selectExpr(
            "_group",
            "_slice",
            f"coalesce({_SLICE_OFFSET_SQL}, 0) + 1 - _first AS _shift",
        )
    )
    with_offsets = join_lookups(
        sorted_df, Lookup(materialize(offsets, "shifts"), ["_group", "_slice"])
    )
    return with_offsets.selectExpr(
        *map(quoted, df.columns), f"_place + _shift AS {quoted(output_col)}"
    )


def add_running_total(
    df: DataFrame,
    amount_expr: str,
    order: Sequence[str | Column],
    within: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add each group's cumulative sum of ``amount_expr`` through the current row, ignoring nulls."""
    sorted_df = _range_partition_and_sort(df, order, within)
    # Only a partition's first group can have earlier rows, so each has at most one offset.
    offsets = (
        sorted_df.groupBy("_group", "_slice")
        .agg(*to_aliased_columns(_size=f"sum({amount_expr})"))
        .selectExpr("_group", "_slice", f"{_SLICE_OFFSET_SQL} AS _carried")
        .filter("_carried IS NOT NULL")
    )
    local_total = f"""sum({amount_expr}) OVER (
        PARTITION BY {listed([*within, "_slice"])} ORDER BY _place ROWS UNBOUNDED PRECEDING)"""
    return sorted_df.join(
        F.broadcast(offsets), ["_group", "_slice"], "left"
    ).selectExpr(
        *map(quoted, df.columns),
        f"{local_total} + coalesce(_carried, 0) AS {quoted(output_col)}",
    )


def top_k(
    df: DataFrame,
    k: int,
    order: Sequence[str | Column],
    within: Sequence[str],
    output_col: str = "place",
) -> DataFrame:
    """Return the rows ranked ``k`` or better in each group. Ties share a rank and are all kept.

    Rows are first ranked within buckets of partitions, so only each bucket's top rows reach the
    final ranking.
    """
    group_window = Window.partitionBy(*within).orderBy(*order)
    bucket_window = Window.partitionBy(*within, "_heat").orderBy(*order)
    return (
        df.selectExpr("*", f"pmod(spark_partition_id(), {_TOP_K_BUCKETS}) AS _heat")
        .withColumn(output_col, F.rank().over(bucket_window))
        .filter(f"{quoted(output_col)} <= {k:d}")
        .withColumn(output_col, F.rank().over(group_window))
        .filter(f"{quoted(output_col)} <= {k:d}")
        .drop("_heat")
    )


def sample_groups(
    df: DataFrame,
    sample_size: int,
    within: Sequence[str],
    id_columns: Sequence[str],
    seed: int,
) -> DataFrame:
    """Sample ``sample_size`` rows from each group without replacement, and add ``group_size``.

    The sample depends only on ``seed`` and ``id_columns``, which must uniquely identify a row.
    ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    sample_hash = F.expr(f"xxhash64({seed:d}L, {listed(id_columns)})")
    sampled = top_k(df, sample_size, [sample_hash, *id_columns], within, "_place")
    sizes = df.groupBy(*to_aliased_columns(_group=group_key(within))).agg(
        *to_aliased_columns(group_size="count(*)")
    )
    with_sizes = sampled.selectExpr("*", f"{group_key(within)} AS _group").join(
        sizes, "_group"
    )
    return with_sizes.drop("_group", "_place")
