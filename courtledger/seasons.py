"""Helpers for filtering, collecting and joining on the ``season`` column.

A season is a year, so a table with a few rows per season stays small at any data volume.
These are the only tables that are collected or broadcast without a size check.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def season_predicate(seasons: Collection[int]) -> str:
    """Build a SQL predicate that filters to ``seasons`` and enables partition pruning."""
    years = ", ".join(f"{season:d}" for season in sorted(seasons))
    return f"season IN ({years})" if seasons else "false"


def collect_seasons(df: DataFrame) -> set[int]:
    """Collect the distinct seasons in ``df`` to the driver."""
    return {season for (season,) in df.select("season").distinct().collect()}


def join_season_metrics(
    df: DataFrame, metrics_df: DataFrame, on: Sequence[str] = ("season",)
) -> DataFrame:
    """Left join metrics per season, or season and side, broadcasting them to avoid a shuffle."""
    return df.join(F.broadcast(metrics_df), list(on), "left")
