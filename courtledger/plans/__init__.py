"""Predefined jobs with the signature ``job(spark, data_dir)`` over a directory of Parquet tables.

Jobs never modify their input directory. Any output is written to a new directory under the
session's ``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module with the DuckDB
reference queries that the tests compare against.
"""
