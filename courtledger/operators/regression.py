"""Per-group linear regression: least squares, confidence bands and robust (Huber) fits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from courtledger.functions.fits import linear_fit_aggregates
from courtledger.functions.sql import all_not_null, to_aliased_columns, quoted
from courtledger.operators.frames import count_row_occurrences
from courtledger.operators.joins import Lookup, join_lookups
from courtledger.operators.ordering import group_key
from courtledger.scratch import Workspace, materialize

# The 97.5th percentile of the standard normal distribution.
Z_95 = 1.959964

BAND_STEPS = 100

_RESIDUAL = "(y - level - slope * (x - mean_x))"


def fit_lines(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Fit ``y`` on ``x`` by least squares per group, giving ``n``, ``slope``, ``intercept``, ``r``.

    Rows where either value is null are skipped. As a single aggregation, it supports streaming.
    """
    aggregates = to_aliased_columns(**linear_fit_aggregates(quoted(x), quoted(y)))
    return df.filter(all_not_null([x, y])).groupBy(*by).agg(*aggregates)


def distinct_points(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's distinct (``x``, ``y``) points with their counts ``n``."""
    points = df.filter(all_not_null([x, y])).selectExpr(
        *map(quoted, by), f"CAST({quoted(x)} AS DOUBLE) AS x", f"{quoted(y)} AS y"
    )
    return count_row_occurrences(points, "n")


@dataclass(frozen=True)
class RegressionData:
    """Weighted distinct points and their least-squares lines, for multi-pass computations.

    Both tables use the struct ``panel`` as the group key. ``level`` is the fitted value at
    ``mean_x``. Groups with fewer than two distinct x values have no line and are excluded from
    all results.
    """

    by: Sequence[str]
    points: DataFrame
    lines: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, x: str, y: str, by: Sequence[str] = ()
    ) -> RegressionData:
        """Build from a single scan of ``df``. Later passes read only the distinct points."""
        points = materialize(
            distinct_points(df, x, y, by).selectExpr(
                f"{group_key(by)} AS panel",
                "x",
                "CAST(y AS DOUBLE) AS y",
                "n AS weight",
            ),
            "points",
        )
        group_means = points.groupBy("panel").agg(
            *to_aliased_columns(
                mean_x="sum(weight * x) / sum(weight)",
                level="sum(weight * y) / sum(weight)",
            )
        )
        sxx = "sum(weight * pow(x - mean_x, 2))"
        lines = (
            join_lookups(points, Lookup(group_means, ["panel"]))
            .groupBy("panel")
            .agg(
                *to_aliased_columns(
                    n="sum(weight)",
                    min_x="min(x)",
                    max_x="max(x)",
                    mean_x="max(mean_x)",
                    level="max(level)",
                    sxx=sxx,
                    slope=f"try_divide(sum(weight * (x - mean_x) * (y - level)), {sxx})",
                )
            )
            .filter("min_x < max_x")
        )
        return cls(by, points, materialize(lines, "lines"))

    @property
    def group_columns(self) -> list[str]:
        return [f"panel.{quoted(name)}" for name in self.by]

    def residuals(self, lines: DataFrame | None = None) -> DataFrame:
        """Join each point to its line, adding the mean-centred x ``dx`` and the residual ``e``."""
        joined = join_lookups(
            self.points, Lookup(self.lines if lines is None else lines, ["panel"])
        )
        return joined.selectExpr("*", "x - mean_x AS dx", f"{_RESIDUAL} AS e")


def evaluate_lines(lines: DataFrame, steps: int, margin: float) -> DataFrame:
    """Evaluate each line at ``steps`` evenly spaced points over its x range.

    ``margin`` extends the range at each end by that fraction of its width.
    """
    if steps < 2:
        raise ValueError("A line needs at least two steps.")
    range_fraction = (
        f"(step / {steps - 1:d} * {1 + 2 * float(margin)!r}D - {float(margin)!r}D)"
    )
    return (
        lines.selectExpr("*", f"explode(sequence(0, {steps - 1:d})) AS step")
        .selectExpr("*", f"min_x + (max_x - min_x) * {range_fraction} AS x0")
        .selectExpr("*", "level + slope * (x0 - mean_x) AS fitted")
    )


def compute_confidence_band(
    data: RegressionData, steps: int = BAND_STEPS, margin: float = 0.0, z: float = Z_95
) -> DataFrame:
    """Return each group's line with ``lower`` and ``upper`` bounds, null for fewer than three rows.

    Uses the heteroskedasticity-consistent variance of White (1980), which approximates a row-level
    bootstrap in a single pass.
    """
    moments = (
        data.residuals()
        .groupBy(*data.lines.columns)
        .agg(
            *to_aliased_columns(
                **{f"m{k}": f"sum(weight * e * e * pow(dx, {k}))" for k in range(3)}
            )
        )
    )
    scaled_dx = "((x0 - mean_x) / sxx)"
    variance = f"m0 / n / n + 2 * {scaled_dx} * m1 / n + pow({scaled_dx}, 2) * m2"
    half_width = f"if(n < 3, NULL, {float(z)!r}D * sqrt(greatest({variance}, 0D)))"
    return evaluate_lines(moments, steps, margin).selectExpr(
        *data.group_columns,
        "step",
        "x0",
        "fitted",
        f"fitted - {half_width} AS lower",
        f"fitted + {half_width} AS upper",
    )


def refit_lines(sums: DataFrame) -> DataFrame:
    """Update each line by adding the weighted least-squares fit of its residuals.

    ``sums`` holds each line with the weighted sums ``s1``, ``sx``, ``sxx``, ``se`` and ``sxe`` of
    1, dx, dx^2, e and dx * e. Fitting residuals keeps the sums small, which preserves precision.
    """
    with_slope_delta = sums.selectExpr(
        "*", "try_divide(s1 * sxe - sx * se, s1 * sxx - sx * sx) AS turn"
    )
    return with_slope_delta.selectExpr(
        "* EXCEPT (level, slope, turn, s1, sx, sxx, se, sxe)",
        "level + (se - turn * sx) / s1 AS level",
        "slope + turn AS slope",
    )


def robust_lines(data: RegressionData, threshold: float, iterations: int) -> DataFrame:
    """Fit Huber regression by iterative reweighting, capping residual influence at ``threshold``."""
    weight = f"weight * {float(threshold)!r}D / greatest(abs(e), {float(threshold)!r}D)"
    terms = {"s1": "1", "sx": "dx", "sxx": "dx * dx", "se": "e", "sxe": "dx * e"}
    sums = to_aliased_columns(
        **{name: f"sum({weight} * {term})" for name, term in terms.items()}
    )
    workspace = Workspace(data.points.sparkSession, "robust-lines")
    lines = data.lines.select("panel", "n", "mean_x", "level", "slope")
    for _ in range(iterations):
        lines = workspace.save(
            refit_lines(data.residuals(lines).groupBy(*lines.columns).agg(*sums))
        )
    return lines.selectExpr(
        *data.group_columns, "n", "slope", "level - slope * mean_x AS intercept"
    )
