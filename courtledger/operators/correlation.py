"""Pearson correlations across many columns, using pairwise-complete observations.

Data collected or broadcast by this module has only one row per column pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.fits import clamp_correlation
from courtledger.functions.sql import (
    listed,
    literal,
    literals,
    to_aliased_columns,
    quoted,
    record,
    inline_structs,
)
from courtledger.operators.frames import numeric_columns, create_small_dataframe
from courtledger.scratch import materialize

_MOMENTS_SCHEMA = (
    "a int, b int, n bigint, mean_a double, mean_b double, ss_a double, ss_b double, sp double, "
    "low_a double, high_a double, low_b double, high_b double"
)

# Differences between correlations below this are treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-12


def compute_pairwise_correlations(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute the row count ``n`` and correlation ``r`` for each ordered pair of numeric columns.

    ``r`` is null where either column has fewer than two distinct values among the pair's rows.
    Each task reduces its rows to one set of moments per pair with a few matrix products, so the
    data is read once and only those moments are shuffled.
    """
    columns = list(columns or numeric_columns(df))
    values = df.selectExpr(
        *(f"CAST({quoted(c)} AS DOUBLE) AS c{i}" for i, c in enumerate(columns))
    )
    correlations = _correlations_from_moments(
        values.mapInArrow(_make_moments_mapper(len(columns)), _MOMENTS_SCHEMA),
        ["a", "b"],
    )
    column_pairs = create_small_dataframe(
        df.sparkSession,
        [
            (column_a, column_b, min(i, j), max(i, j))
            for i, column_a in enumerate(columns)
            for j, column_b in enumerate(columns)
        ],
        "column_a string, column_b string, a int, b int",
    )
    return column_pairs.join(F.broadcast(correlations), ["a", "b"], "left").selectExpr(
        "column_a", "column_b", "coalesce(n, 0) AS n", "if(a = b, signum(r), r) AS r"
    )


def compute_grouped_correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str]
) -> DataFrame:
    """Compute ``n`` and ``r`` per group for the given pairs, plus ``r_overall`` across all rows."""
    pair_structs = (
        record(
            column_a=literal(a),
            column_b=literal(b),
            x=f"double({quoted(a)})",
            y=f"double({quoted(b)})",
        )
        for a, b in pairs
    )
    pair_key = ["column_a", "column_b"]
    agg_exprs = {"n": "count(x)", "sp": "regr_sxy(y, x)"}
    for suffix, column in (("a", "x"), ("b", "y")):
        agg_exprs |= {
            f"mean_{suffix}": f"avg({column})",
            f"ss_{suffix}": f"var_pop({column}) * count(x)",
        }
        agg_exprs |= {
            f"low_{suffix}": f"min({column})",
            f"high_{suffix}": f"max({column})",
        }
    moments = materialize(
        df.selectExpr(*map(quoted, by), inline_structs(pair_structs))
        .select(
            *by,
            *pair_key,
            *to_aliased_columns(x="if(y IS NULL, NULL, x)", y="if(x IS NULL, NULL, y)"),
        )
        .groupBy(*by, *pair_key)
        .agg(*to_aliased_columns(**agg_exprs)),
        "moments",
    )
    overall = _correlations_from_moments(moments, pair_key).selectExpr(
        *pair_key, "r AS r_overall"
    )
    joined = _correlations_from_moments(moments, [*by, *pair_key]).join(
        F.broadcast(overall), pair_key
    )
    return joined.select(*by, *pair_key, "n", "r", "r_overall")


def _correlations_from_moments(moments: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge partial moments, each centred on its own means, into ``n`` and ``r`` per key."""
    window = f"OVER (PARTITION BY {listed(key)})"
    offsets = (
        f"mean_{suffix} - try_divide(sum(n * mean_{suffix}) {window}, sum(n) {window}) AS off_{suffix}"
        for suffix in "ab"
    )
    denominator = " * ".join(
        f"sqrt(sum(ss_{suffix} + n * off_{suffix} * off_{suffix}))" for suffix in "ab"
    )
    r = f"try_divide(sum(sp + n * off_a * off_b), {denominator})"
    has_variance = "min(low_a) < max(high_a) AND min(low_b) < max(high_b)"
    agg_exprs = to_aliased_columns(
        n="sum(n)", r=f"if({has_variance}, {clamp_correlation(r)}, NULL)"
    )
    return moments.selectExpr("*", *offsets).groupBy(*key).agg(*agg_exprs)


def _make_moments_mapper(
    width: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that computes pairwise moments for a partition.

    Matrix entry [i, j] describes column i over the rows where column j is non-null.
    """

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, mean, sum_squares, sum_products = np.zeros((4, width, width))
        low, high = np.full((2, width, width), np.nan)
        for batch in filter(len, batches):
            values = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            not_null = ~np.isnan(values)
            weights = not_null.astype(float)
            # Sums of squares lose precision far from zero, so centre on a sample median.
            samples = (column[mask][:99] for column, mask in zip(values, not_null))
            origin = np.array(
                [[np.median(sample) if len(sample) else 0] for sample in samples]
            )
            shifted = np.where(not_null, values - origin, 0)
            batch_n = weights @ weights.T
            sums = shifted @ weights.T
            offset = sums / np.maximum(batch_n, 1)

            # Merge with the earlier batches (Chan, Golub and LeVeque, 1979).
            batch_fraction = batch_n / np.maximum(n + batch_n, 1)
            delta = origin + offset - mean
            sum_squares += (
                (shifted * shifted) @ weights.T
                - sums * offset
                + n * batch_fraction * delta * delta
            )
            sum_products += (
                shifted @ shifted.T
                - sums * offset.T
                + n * batch_fraction * delta * delta.T
            )
            mean += batch_fraction * delta
            n += batch_n

            # The bounds only detect constant columns, so pairs known to vary need no update.
            for i in np.flatnonzero(~(low < high).all(axis=1)):
                masked = np.where(not_null, values[i], np.nan)
                low[i] = np.fmin(low[i], np.fmin.reduce(masked, axis=1))
                high[i] = np.fmax(high[i], np.fmax.reduce(masked, axis=1))

        a, b = np.nonzero(np.triu(n))
        yield pa.record_batch(
            {
                "a": a.astype(np.int32),
                "b": b.astype(np.int32),
                "n": n[a, b].astype(np.int64),
                "mean_a": mean[a, b],
                "mean_b": mean[b, a],
                "ss_a": sum_squares[a, b],
                "ss_b": sum_squares[b, a],
                "sp": sum_products[a, b],
                "low_a": low[a, b],
                "high_a": high[a, b],
                "low_b": low[b, a],
                "high_b": high[b, a],
            }
        )

    return compute_moments


def add_heatmap_shade(correlations: DataFrame) -> DataFrame:
    """Add the heatmap ``shade`` column: ``r`` min-max scaled to [0, 1].

    The matrix has one cell per column pair regardless of row count, so it fits in a single row.
    """
    cell = record(column_a="column_a", column_b="column_b", n="n", r="r")
    return (
        correlations.agg(
            *to_aliased_columns(
                cells=f"collect_list({cell})", lowest="min(r)", span="max(r) - min(r)"
            )
        )
        .selectExpr("inline(cells)", "lowest", "span")
        .selectExpr(
            *correlations.columns,
            f"if(span > {_ROUNDING_TOLERANCE}, (r - lowest) / span, NULL) AS shade",
        )
    )


def pivot_correlation_matrix(
    correlations: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Pivot the correlations into a matrix with one row and one column per variable."""
    agg_exprs = {
        name: f"max(r) FILTER (WHERE column_b = {literal(name)})" for name in columns
    }
    matrix = correlations.groupBy(*to_aliased_columns(column_name="column_a")).agg(
        *to_aliased_columns(**agg_exprs)
    )
    return matrix.orderBy(
        *to_aliased_columns(
            place=f"array_position(array({literals(columns)}), column_name)"
        )
    )


def compute_principal_components(
    df: DataFrame, columns: Sequence[str], k: int
) -> DataFrame:
    """Compute the ``k`` leading eigenvectors of the correlation matrix, using only complete rows.

    Returns one row per component and column, or no rows if any column is constant. Each vector's
    sign is chosen so that its largest-magnitude entry is positive. Only the correlation matrix
    is collected to the driver.
    """
    cells = compute_pairwise_correlations(
        df.select(*columns).dropna(), columns
    ).collect()
    r = {(cell.column_a, cell.column_b): cell.r for cell in cells}
    rows = []
    if None not in r.values():
        eigenvalues, eigenvectors = np.linalg.eigh(
            [[r[a, b] for b in columns] for a in columns]
        )
        for component in range(1, min(k, len(columns)) + 1):
            vector = eigenvectors[:, -component]
            vector = vector * np.sign(vector[np.argmax(np.abs(vector))])
            variance_share = float(eigenvalues[-component]) / len(columns)
            rows += [
                (component, name, float(x), variance_share)
                for name, x in zip(columns, vector)
            ]
    schema = "component int, column_name string, loading double, variance_share double"
    return create_small_dataframe(df.sparkSession, rows, schema)
