"""Jobs that compute the data for the two serve charts and their follow-up analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtledger.analysis import questions, studies
from courtledger.operators.bootstrap import compute_bootstrap_band
from courtledger.operators.distributions import estimate_densities, compute_histograms
from courtledger.operators.regression import compute_confidence_band, robust_lines
from courtledger.sources.data_folder import DataFolder


def height_vs_aces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress aces on height for each season, separately for winners and losers."""
    data = DataFolder(spark, data_dir)
    return studies.fit_height_regressions(data.matches, data.players)


def height_aces_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regressions of aces on height with their 95% confidence bands."""
    data = DataFolder(spark, data_dir)
    return compute_confidence_band(
        studies.build_height_point_cloud(data.matches, data.players)
    )


def bootstrap_height_aces_band(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Regress aces on height, with 95% bootstrap bands from 1,000 seeded resamples."""
    data = DataFolder(spark, data_dir)
    return compute_bootstrap_band(
        studies.build_height_point_cloud(data.matches, data.players), seed
    )


def robust_height_aces(
    spark: SparkSession, data_dir: str, threshold: float = 5.0, iterations: int = 10
) -> DataFrame:
    """Regress aces on height, downweighting absolute residuals above ``threshold``."""
    data = DataFolder(spark, data_dir)
    return robust_lines(
        studies.build_height_point_cloud(data.matches, data.players),
        threshold,
        iterations,
    )


def aces_above_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's ace count with the count predicted from their height."""
    data = DataFolder(spark, data_dir)
    return studies.compare_aces_to_expected(data.matches, data.players)


def first_serve_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress first-serve points won on first serves in, pooling all seasons and both sides."""
    return studies.fit_first_serve_regression(DataFolder(spark, data_dir).matches)


def first_serve_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-serve regression and its 95% confidence band over the chart's x range."""
    point_cloud = studies.build_first_serve_point_cloud(
        DataFolder(spark, data_dir).matches
    )
    return compute_confidence_band(point_cloud, margin=studies.CHART_MARGIN)


def bootstrap_first_serve_band(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return the first-serve regression with a 95% bootstrap band from 1,000 seeded resamples."""
    point_cloud = studies.build_first_serve_point_cloud(
        DataFolder(spark, data_dir).matches
    )
    return compute_bootstrap_band(point_cloud, seed, margin=studies.CHART_MARGIN)


def first_serve_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the marginal histograms for the first-serve chart."""
    sides = studies.get_first_serve_sides(DataFolder(spark, data_dir).matches)
    return compute_histograms(sides, studies.FIRST_SERVE).withColumnRenamed(
        "n", "n_sides"
    )


def first_serve_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the marginal densities for the first-serve chart."""
    sides = studies.get_first_serve_sides(DataFolder(spark, data_dir).matches)
    return estimate_densities(sides, studies.FIRST_SERVE)


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct points of both charts, weighted by frequency."""
    data = DataFolder(spark, data_dir)
    return studies.get_weighted_points(data.matches, data.players)


def sample_scatter_points(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, uniform sample of points for each panel of the height chart."""
    data = DataFolder(spark, data_dir)
    return studies.sample_points(data.matches, data.players, size, seed)


def season_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the main correlations in each season with their overall values."""
    return questions.compute_correlations_by_season(DataFolder(spark, data_dir))


def first_serve_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report first-serve performance as rates instead of counts."""
    return questions.serve_rates(DataFolder(spark, data_dir).matches)


def ace_rate_by_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute aces per serve point by height band and surface."""
    return questions.compute_ace_rates_by_height(DataFolder(spark, data_dir))


def match_length_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise match duration over a cube of draw size, number of sets and surface."""
    data = DataFolder(spark, data_dir)
    return questions.summarise_match_durations(data.matches, data.tournaments)


def rank_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of player ranks at each age."""
    return questions.summarise_ranks_by_age(DataFolder(spark, data_dir).season_rows)


def upsets_by_rank_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often the worse-ranked player wins, by rank gap and number of sets."""
    data = DataFolder(spark, data_dir)
    return questions.compute_upset_rates(data.matches, data.rankings)
