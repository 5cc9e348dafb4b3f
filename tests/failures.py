"""Inject a failure at a given step of a dimension table rewrite."""

from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from courtledger import files

REWRITE_STEPS = ("rows", "pointer", "catalog")


@contextmanager
def dying_rewrites(step: str):
    real_write = DataFrameWriter.parquet
    real_make_folder = files.make_folder
    real_sql = SparkSession.sql

    def write_or_fail(writer, path, **options):
        if ".db/" in path:
            failing_df = writer._df.sparkSession.range(1).filter(
                "raise_error('died') IS NULL"
            )
            real_write(failing_df.write.mode("overwrite"), path)
        real_write(writer, path, **options)

    def make_folder_or_fail(spark, path):
        if "/_versions/" in path:
            raise OSError("died")
        real_make_folder(spark, path)

    def run_sql_or_fail(spark, statement, *args, **kwargs):
        if "SET LOCATION" in statement:
            raise OSError("died")
        return real_sql(spark, statement, *args, **kwargs)

    patches = {
        "rows": (DataFrameWriter, "parquet", write_or_fail),
        "pointer": (files, "make_folder", make_folder_or_fail),
        "catalog": (SparkSession, "sql", run_sql_or_fail),
    }
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(*patches[step])
        yield
