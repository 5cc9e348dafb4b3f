"""Features shared by several models."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from courtledger.functions.sql import all_not_null, to_aliased_columns
from courtledger.operators.frames import count_row_occurrences
from courtledger.operators.quantiles import summarise_counts
from courtledger.sides import unpivot_sides

# Tukey's outer fence: values over this many interquartile ranges past the quartiles are outliers.
OUTLIER_FENCE_FACTOR = 3.0

# Minimum sample size for reliable serve rates.
MIN_SERVE_POINTS = 500

SERVE_RATES = {
    "ace_rate": "aces / serve_points",
    "fault_rate": "double_faults / serve_points",
    "first_in_rate": "first_serve_in / serve_points",
    "first_won_rate": "first_serve_won / first_serve_in",
}


def compute_outlier_bounds(
    df: DataFrame, value: str, iqr_factor: float, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``median`` and Tukey fences ``low`` and ``high`` of each group's finite values.

    The bounds are derived from the data, so they work in any unit, and at least half of the values
    lie between them.
    """
    values = df.selectExpr(*by, f"double({value}) AS value").filter(
        "abs(value) < double('inf')"
    )
    quartiles = summarise_counts(
        count_row_occurrences(values, "n"), by, dict(q1=0.25, median=0.5, q3=0.75)
    )
    margin = f"{float(iqr_factor)!r}D * (q3 - q1)"
    bounds = quartiles.selectExpr(
        *by, "median", f"q1 - {margin} AS low", f"q3 + {margin} AS high"
    )
    return bounds.filter("median IS NOT NULL")


def between(value: str, low: float, high: float) -> str:
    return f"{value} BETWEEN double('{low}') AND double('{high}')"


def make_centred_height_expr(
    players: DataFrame, iqr_factor: float = OUTLIER_FENCE_FACTOR
) -> Callable[[str], str]:
    """Return a function that builds SQL for median-centred height. Nulls and outliers map to 0."""
    median, low, high = compute_outlier_bounds(
        players, "height", iqr_factor
    ).first() or (0.0, 0.0, 0.0)
    return (
        lambda height: f"if({between(height, low, high)}, {height} - {median!r}D, 0D)"
    )


def compute_career_serve_rates(matches: DataFrame) -> DataFrame:
    """Compute career ``serve_points`` and serve rates for players meeting ``MIN_SERVE_POINTS``."""
    count_cols = [
        "aces",
        "double_faults",
        "first_serve_in",
        "first_serve_won",
        "serve_points",
    ]
    return (
        unpivot_sides(matches, [], ["player_id", *count_cols])
        .filter(all_not_null(count_cols))
        .groupBy("player_id")
        .agg(*to_aliased_columns(**{name: f"sum({name})" for name in count_cols}))
        .filter(f"serve_points >= {MIN_SERVE_POINTS} AND first_serve_in > 0")
        .select("player_id", "serve_points", *to_aliased_columns(**SERVE_RATES))
    )
