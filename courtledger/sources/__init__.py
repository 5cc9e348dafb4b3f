"""Readers and writers for season files, Parquet folders and relational databases."""
