"""Exact column profiles for any table, each computed in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.sql import (
    literal,
    to_aliased_columns,
    quoted,
    record,
    inline_structs,
)
from courtledger.operators.frames import (
    categorical_columns,
    count_row_occurrences,
    melt,
    numeric_columns,
    create_small_dataframe,
)
from courtledger.operators.quantiles import summarise_counts

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, kind, row count and non-null count."""
    numeric_names = numeric_columns(df)
    non_null_counts = ", ".join(f"count({quoted(name)})" for name in df.columns)
    records = (
        record(
            column_name=literal(name),
            position=str(position),
            data_type=literal(dtype),
            kind=literal("numeric" if name in numeric_names else "categorical"),
            n_rows="n_rows",
            n_present=f"present[{position}]",
        )
        for position, (name, dtype) in enumerate(df.dtypes)
    )
    counts = df.agg(
        *to_aliased_columns(n_rows="count(*)", present=f"array({non_null_counts})")
    )
    return counts.selectExpr(inline_structs(records))


def summarise_numeric_columns(df: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles for each numeric column."""
    columns = numeric_columns(df)
    counts = count_row_occurrences(melt(df, columns, "double"), "n")
    return _complete_column_summary(
        summarise_counts(counts, ["position"], QUARTILES), columns, ["n"]
    )


def summarise_categorical_columns(df: DataFrame) -> DataFrame:
    """Compute count, distinct count and mode (lowest value on ties) for each categorical column."""
    columns = categorical_columns(df)
    summary = (
        count_row_occurrences(melt(df, columns, "string"), "n")
        .groupBy("position")
        .agg(
            *to_aliased_columns(
                n="sum(n)",
                n_distinct="count(*)",
                top_value="min(struct(-n, value)).value",
                top_count="max(n)",
            )
        )
    )
    return _complete_column_summary(summary, columns, ["n", "n_distinct"])


def _complete_column_summary(
    summary: DataFrame, columns: Sequence[str], count_columns: list[str]
) -> DataFrame:
    """Add column names and rows for all-null columns to a summary of at most one row per column."""
    names = create_small_dataframe(
        summary.sparkSession, enumerate(columns), "position int, column_name string"
    )
    return (
        names.join(F.broadcast(summary), "position", "left")
        .drop("position")
        .fillna(0, count_columns)
    )
