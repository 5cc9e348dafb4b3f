"""Entry points that write analysis results to a report folder."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from courtledger import files
from courtledger.analysis import studies
from courtledger.analysis.detail import build_match_details
from courtledger.functions.sql import to_aliased_columns
from courtledger.operators.correlation import (
    compute_pairwise_correlations,
    add_heatmap_shade,
)
from courtledger.operators.distributions import estimate_densities, compute_histograms
from courtledger.operators.frames import union_with_labels
from courtledger.operators.profiling import (
    summarise_categorical_columns,
    column_profile,
    summarise_numeric_columns,
)
from courtledger.operators.regression import compute_confidence_band
from courtledger.parallel import run_in_parallel
from courtledger.sources.season_files import SeasonFiles
from courtledger.tables import MatchTables
from courtledger.warehouse.database import Warehouse
from courtledger.warehouse.loading import load_season_files


def _write_result(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.mode("overwrite").parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def _write_results(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]], folder: str
) -> dict[str, DataFrame]:
    results = run_in_parallel(
        spark, lambda name: _write_result(builders[name](), folder, name), builders
    )
    return dict(zip(builders, results, strict=True))


def write_report(tables: MatchTables, folder: str) -> dict[str, DataFrame]:
    """Write and return the match details, their profiles and correlations, and both studies.

    Each result is written to its own subfolder, overwriting earlier output. The five joins run
    once; the profiles read only the columns they need from the materialized table.
    """
    files.mark_managed_folder(tables.spark, folder, "report")
    detail = _write_result(
        build_match_details(tables, ordered=True), folder, "match_detail"
    )
    builders = {
        "profile_columns": lambda: column_profile(detail),
        "describe_numeric": lambda: summarise_numeric_columns(detail),
        "describe_categorical": lambda: summarise_categorical_columns(detail),
        "correlation_matrix": lambda: add_heatmap_shade(
            compute_pairwise_correlations(detail)
        ),
        "height_vs_aces": lambda: studies.fit_height_regressions(
            tables.matches, tables.players
        ),
        "first_serve_effect": lambda: studies.fit_first_serve_regression(
            tables.matches
        ),
    }
    return {"match_detail": detail, **_write_results(tables.spark, builders, folder)}


def write_chart_data(tables: MatchTables, folder: str) -> dict[str, DataFrame]:
    """Write the points, confidence bands and marginal distributions for both serve charts."""
    files.mark_managed_folder(tables.spark, folder, "report")
    matches, players = tables.matches, tables.players
    first_serves = studies.get_first_serve_sides(matches)
    builders = {
        "scatter_points": lambda: studies.get_weighted_points(matches, players),
        "height_aces_band": lambda: compute_confidence_band(
            studies.build_height_point_cloud(matches, players)
        ),
        "first_serve_band": lambda: compute_confidence_band(
            studies.build_first_serve_point_cloud(matches), margin=studies.CHART_MARGIN
        ),
        "first_serve_histograms": lambda: compute_histograms(
            first_serves, studies.FIRST_SERVE
        ),
        "first_serve_densities": lambda: estimate_densities(
            first_serves, studies.FIRST_SERVE
        ),
    }
    return _write_results(tables.spark, builders, folder)


def contents(report: Mapping[str, DataFrame]) -> DataFrame:
    """Return each result's row count, column count and number of source values (``n_values``)."""

    def summarise_result(df: DataFrame) -> DataFrame:
        count_columns = [name for name in ("n", "n_present") if name in df.columns]
        non_null_count = " + ".join(f"count({name})" for name in df.columns)
        n_values = (
            f"coalesce(sum({count_columns[0]}), 0)" if count_columns else non_null_count
        )
        return df.agg(
            *to_aliased_columns(
                n_rows="count(*)", n_columns=str(len(df.columns)), n_values=n_values
            )
        )

    return union_with_labels(
        "result_name", {name: summarise_result(df) for name, df in report.items()}
    )


def run_studies_from_files(
    season_files: SeasonFiles, warehouse: Warehouse, folder: str
) -> DataFrame:
    """Load season files, run both studies on the loaded tables, and write the regression fits."""
    files.mark_managed_folder(warehouse.spark, folder, "report")
    load_season_files(season_files, warehouse)
    fits = studies.findings(warehouse.matches, warehouse.players)
    return _write_result(fits, folder, "findings")
