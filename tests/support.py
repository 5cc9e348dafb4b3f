"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# Disable auto-broadcast and partition coalescing so Spark plans small tables like large ones.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def to_rows(table: DataFrame | pa.Table) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sorted(rows: list[tuple]) -> list[tuple]:
    """Sort by non-float columns first so that rounding error cannot change the order."""
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for i, value in enumerate(row) if i not in float_indices
        ]
        return exact_values, [
            (row[i] is None, row[i] or 0) for i in sorted(float_indices)
        ]

    return sorted(rows, key=sort_key)


def _equal(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual_rows = to_rows(actual)
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        _sorted(actual_rows), _sorted(expected), strict=True
    ):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _equal(*pair) for pair in pairs
        ), f"found {actual_row}, expected {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_duckdb_query(data_dir, query)
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_rows_equal(actual, to_rows(expected))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = (
        df.selectExpr("spark_partition_id() AS task", "*")
        .toPandas()["task"]
        .value_counts()
    )
    return sizes.max() / sizes.sum()


def remove_batch_commit(output_dir: str, batch_id: int) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (Path(output_dir) / "progress" / "commits" / name).unlink()


@contextmanager
def settings(spark, overrides: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
