"""Metrics and alerts computed over a stream of matches.

No monitor uses a watermark, because results can arrive arbitrarily late and must still be counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtledger.analysis.studies import FIRST_SERVE, get_first_serve_sides
from courtledger.functions.sql import all_not_null, to_aliased_columns
from courtledger.functions.values import compact_date
from courtledger.operators.frames import deduplicate_stream
from courtledger.operators.regression import fit_lines
from courtledger.schema import RANKINGS, SIDES
from courtledger.sides import unpivot_sides
from courtledger.streaming.plumbing import StreamJob, publish_updates

WINDOW_WEEKS = 4

_ACE_COUNTS = ["w_ace", "l_ace", "w_svpt", "l_svpt"]

# Input columns for each monitor.
FIRST_SERVE_COLUMNS = [
    "season",
    *(f"{side}_{name}" for side in SIDES for name in FIRST_SERVE),
]
RANKING_FIELDS = [
    "season",
    "tourney_id",
    *(f"{side}_{name}" for side in SIDES for name in ("id", "rank", "rank_points")),
]
SURFACE_FIELDS = ["tourney_date", "surface", *_ACE_COUNTS]


def first_serve_fits(matches: DataFrame, folder: str) -> StreamJob:
    """Incrementally fit each season's first-serve regression. State is a few moments per season."""
    fits = fit_lines(get_first_serve_sides(matches), *FIRST_SERVE, by=["season"])
    return publish_updates(fits, ["season"], folder)


def ranking_conflicts(rows: DataFrame, folder: str) -> StreamJob:
    """Alert on conflicting rankings per player and tournament in the micro-batch that adds them."""
    rankings = unpivot_sides(
        rows, ["season", "tourney_id"], ["player_id", "rank", "points"]
    )
    conflicts = (
        deduplicate_stream(rankings.drop("type").filter(all_not_null(RANKINGS.key)))
        .groupBy(*RANKINGS.key)
        .agg(
            *to_aliased_columns(
                n_versions="count(*)", lowest_rank="min(rank)", highest_rank="max(rank)"
            )
        )
        .filter("n_versions > 1")
    )
    return publish_updates(conflicts, RANKINGS.key, folder)


def surface_windows(
    rows: DataFrame, folder: str, weeks: int = WINDOW_WEEKS
) -> StreamJob:
    """Compute match count and ace rate by surface over sliding windows of ``weeks`` weeks.

    A window starts every Monday. Windows use date arithmetic because timestamp windows would
    depend on the time zone.
    """
    non_null = f"FILTER (WHERE {all_not_null(_ACE_COUNTS)})"
    ace_rate = (
        f"try_divide(sum(w_ace + l_ace) {non_null}, sum(w_svpt + l_svpt) {non_null})"
    )
    window_starts = ", ".join(
        f"date_sub(day, weekday(day) + {7 * lag})" for lag in range(weeks)
    )
    window_metrics = (
        rows.selectExpr("*", f"{compact_date('tourney_date')} AS day")
        .filter("day IS NOT NULL")
        .selectExpr("*", f"explode(array({window_starts})) AS window_start")
        .groupBy("window_start", "surface")
        .agg(*to_aliased_columns(n_rows="count(*)", ace_rate=ace_rate))
    )
    return publish_updates(window_metrics, ["window_start", "surface"], folder)
