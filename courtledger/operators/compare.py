"""Compare two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from courtledger.functions.sql import (
    first_matching_label,
    matching_labels,
    listed,
    to_aliased_columns,
    quoted,
)


def compare_by_key(
    before: DataFrame,
    after: DataFrame,
    key: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Join two versions of a table on their unique ``key`` and classify each row's change.

    ``change`` is ``added``, ``removed``, ``changed`` or ``unchanged``, and ``changed_columns``
    is the sorted list of ``value_columns`` that differ in a changed row. Comparisons are
    null-safe. The structs ``old`` and ``new`` hold the full rows.
    """
    old = before.selectExpr(
        *map(quoted, key), f"struct({listed(before.columns)}) AS old"
    )
    new = after.selectExpr(*map(quoted, key), f"struct({listed(after.columns)}) AS new")
    diff_conditions = {
        name: f"NOT old.{quoted(name)} <=> new.{quoted(name)}"
        for name in sorted(value_columns)
    }
    changed_columns = matching_labels(diff_conditions)
    change_type = first_matching_label(
        {
            "added": "old IS NULL",
            "removed": "new IS NULL",
            "changed": " OR ".join(diff_conditions.values()) or "false",
            "unchanged": "true",
        }
    )
    return (
        old.join(new, list(key), "full")
        .selectExpr("*", f"{change_type} AS change")
        .selectExpr(
            "*",
            f"if(change = 'changed', {changed_columns}, array()) AS changed_columns",
        )
    )


def compute_checksums(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute each group's row count and an order-independent ``checksum`` of its rows."""
    # xxhash64 skips nulls, so without the null flags (1, null) and (null, 1) would collide.
    hash_inputs = ", ".join(
        f"{quoted(name)}, {quoted(name)} IS NULL" for name in columns
    )
    checksum = f"sum(CAST(xxhash64({hash_inputs}) AS DECIMAL(28, 0)))"
    return df.groupBy(*by).agg(
        *to_aliased_columns(n_rows="count(*)", checksum=checksum)
    )
