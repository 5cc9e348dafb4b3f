"""Reshaping, column selection by type and exact deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from courtledger.functions.sql import (
    literal,
    to_aliased_columns,
    quoted,
    record,
    inline_structs,
)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(label: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label`` column that identifies each row's source."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {quoted(label)}", "*")
        for name, df in dfs.items()
    )


def unpivot_roles(
    df: DataFrame,
    id_columns: Sequence[str],
    roles: Mapping[str, Mapping[str, str]],
    label: str,
) -> DataFrame:
    """Unpivot each row into one row per role, in a single scan.

    ``roles`` maps each role to a mapping of output column name to SQL expression. The result has
    the ``id_columns``, the role name in the ``label`` column, and the output columns.
    """
    role_structs = (
        record(**{label: literal(role)}, **columns) for role, columns in roles.items()
    )
    return df.selectExpr(*map(quoted, id_columns), inline_structs(role_structs))


def melt(df: DataFrame, columns: Sequence[str], dtype: str) -> DataFrame:
    """Unpivot to one row per non-null ``value``, with its column's ``position`` in ``columns``."""
    casts = ", ".join(f"CAST({quoted(name)} AS {dtype})" for name in columns)
    array_expr = f"CAST(array({casts}) AS ARRAY<{dtype}>)"
    return df.selectExpr(f"posexplode({array_expr}) AS (position, value)").where(
        "value IS NOT NULL"
    )


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def categorical_columns(df: DataFrame) -> list[str]:
    """Return the names of all non-numeric columns, including dates."""
    return [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]


def count_row_occurrences(df: DataFrame, count_column: str = "n_copies") -> DataFrame:
    """Count the occurrences of each distinct row. Duplicates are combined before the shuffle."""
    return df.groupBy(*map(quoted, df.columns)).agg(
        *to_aliased_columns(**{count_column: "count(*)"})
    )


def get_mode_by_group(
    df: DataFrame, by: Sequence[str], value_columns: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Return each group's most frequent combination of ``value_columns`` and the group size ``n``.

    Ties resolve to the lowest combination, nulls first. Counting in a separate step bounds memory
    use, whereas the built-in ``mode`` holds all of a group's values at once.
    """
    counts = df.groupBy(*by, *value_columns).agg(
        *to_aliased_columns(n=f"sum({weight})")
    )
    sort_key = record(rarity="-n", **{name: quoted(name) for name in value_columns})
    modes = counts.groupBy(*by).agg(
        *to_aliased_columns(best=f"min({sort_key})", n="sum(n)")
    )
    return modes.selectExpr(
        *map(quoted, by), *(f"best.{quoted(name)}" for name in value_columns), "n"
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the micro-batch where it first appears.

    Streaming deduplication has no map-side combine and would shuffle all copies of a row to one
    task, so each task first drops the duplicates within its own Arrow batches.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, False).aggregate(
                []
            ).to_batches()

    # Rows are compared as bytes, so add zero to normalise -0.0 to 0.0.
    columns = {
        c: f"{quoted(c)} + 0D" if t == "double" else quoted(c) for c, t in stream.dtypes
    }
    normalised = stream.select(*to_aliased_columns(**columns))
    return normalised.mapInArrow(
        deduplicate_batches, normalised.schema
    ).dropDuplicates()
