"""Two serve regression studies: aces on height, and first serves won on first serves in.

Both use counts rather than rates, and drop a side with a null value while keeping its opponent.
They join only the tables they need instead of starting from the wide match table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from courtledger.functions.fits import linear_fit_aggregates
from courtledger.functions.sql import all_not_null, to_aliased_columns
from courtledger.operators.frames import union_with_labels
from courtledger.operators.joins import join_lookups
from courtledger.operators.ordering import sample_groups
from courtledger.operators.regression import RegressionData, distinct_points, fit_lines
from courtledger.scratch import materialize
from courtledger.seasons import join_season_metrics
from courtledger.sides import unpivot_sides, player_lookup

# The height study fits one regression per panel; the first-serve study pools all sides.
PANEL_COLUMNS = ("season", "type")
POOLED_PANEL_EXPRS = ("0 AS season", "'both' AS type")
FIRST_SERVE = ("first_serve_in", "first_serve_won")

# Fraction of the x range by which the first-serve chart's line extends past each end of the data.
CHART_MARGIN = 0.05


def height_sides(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Return the sides with non-null ``aces`` and a non-null player ``height``."""
    sides = unpivot_sides(matches, ["match_id", "season"], ["player_id", "aces"])
    height_lookup = player_lookup(players.filter("height IS NOT NULL"), "height")
    return join_lookups(
        sides.filter("aces IS NOT NULL"), height_lookup, spread_by=["match_id"]
    )


def get_first_serve_sides(matches: DataFrame) -> DataFrame:
    """Return the sides where both first-serve counts are non-null."""
    return unpivot_sides(matches, ["season"], FIRST_SERVE).filter(
        all_not_null(FIRST_SERVE)
    )


def fit_height_regressions(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Fit a linear regression of aces on height per season and side, including ``r2``."""
    fits = fit_lines(height_sides(matches, players), "height", "aces", PANEL_COLUMNS)
    return fits.selectExpr("* EXCEPT (r)", "r * r AS r2")


def fit_first_serve_regression(matches: DataFrame) -> DataFrame:
    """Fit one pooled linear regression of first serves won on first serves in, including ``r``."""
    return fit_lines(get_first_serve_sides(matches), *FIRST_SERVE)


def build_height_point_cloud(matches: DataFrame, players: DataFrame) -> RegressionData:
    """Build the height study's points and fits for a confidence band or robust refit."""
    return RegressionData.of(
        height_sides(matches, players), "height", "aces", PANEL_COLUMNS
    )


def build_first_serve_point_cloud(matches: DataFrame) -> RegressionData:
    """Build the first-serve study's points and fit for a confidence band or robust refit."""
    return RegressionData.of(get_first_serve_sides(matches), *FIRST_SERVE)


def _apply_to_studies(
    operator: Callable[..., DataFrame], matches: DataFrame, players: DataFrame
) -> DataFrame:
    by_panel = operator(height_sides(matches, players), "height", "aces", PANEL_COLUMNS)
    pooled = operator(get_first_serve_sides(matches), *FIRST_SERVE).selectExpr(
        *POOLED_PANEL_EXPRS, "*"
    )
    return union_with_labels("study", {"height_aces": by_panel, "first_serve": pooled})


def findings(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Return the regression fits of both studies in one DataFrame."""
    return _apply_to_studies(fit_lines, matches, players)


def get_weighted_points(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Return both studies' distinct points, weighted by count, for plotting at any data volume."""
    return _apply_to_studies(distinct_points, matches, players).withColumnRenamed(
        "n", "n_sides"
    )


def sample_points(
    matches: DataFrame, players: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Draw a uniform, reproducible sample of sides from each panel of the height study."""
    columns = ["match_id", "type", "season", "height", "aces"]
    sides = materialize(height_sides(matches, players).select(*columns), "sides")
    return sample_groups(sides, sample_size, PANEL_COLUMNS, ["match_id"], seed)


def compare_aces_to_expected(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Compare each player's total aces with the total predicted by the height regressions."""
    sides = materialize(height_sides(matches, players).drop("match_id"), "height-sides")
    slope = f"coalesce({linear_fit_aggregates('height', 'aces')['slope']}, 0)"
    fits = sides.groupBy(*PANEL_COLUMNS).agg(
        *to_aliased_columns(slope=slope, mean_x="avg(height)", level="avg(aces)")
    )
    return (
        join_season_metrics(sides, fits, PANEL_COLUMNS)
        .groupBy("player_id", "height")
        .agg(
            *to_aliased_columns(
                n_sides="count(*)",
                total_aces="sum(aces)",
                expected_aces="sum(level + slope * (height - mean_x))",
            )
        )
    )
