"""Integrity constraints implemented as queries, since Parquet tables do not enforce them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from courtledger.functions.sql import (
    literal,
    literals,
    to_aliased_columns,
    quoted,
    record,
    inline_structs,
)
from courtledger.functions.values import compact_date, rounded, stored_length
from courtledger.operators.frames import union_with_labels, union_all
from courtledger.schema import Field, TableSpec


@dataclass(frozen=True)
class Constraint:
    """A single-column constraint. ``broken`` is the SQL predicate that matches violating rows.

    ``kind`` is ``required``, ``length``, ``domain`` or ``type``.
    """

    kind: str
    column: str
    broken: str

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.column}"


def cast_expr(field: Field, source_type: str) -> str:
    """Return SQL that casts a source column to its target type, giving null if the cast fails."""
    column = quoted(field.name)
    if source_type == field.dtype:
        return column
    if field.dtype == "date" and source_type == "string":
        return compact_date(column)
    if field.dtype in ("int", "bigint") and source_type in ("float", "double"):
        return rounded(column, field.dtype)
    return f"try_cast({column} AS {field.dtype})"


def _cast_failure_condition(field: Field, source_type: str) -> str:
    column = quoted(field.name)
    if (source_type, field.dtype) == ("double", "int"):
        # Use a range check: twenty try_casts make the generated code too long for the JVM to compile.
        return f"{column} <= -2147483648.5D OR {column} >= 2147483647.5D"
    return f"{column} IS NOT NULL AND {cast_expr(field, source_type)} IS NULL"


def conform_columns(df: DataFrame, fields: Iterable[Field]) -> list[str]:
    """Return SQL for every column of ``df``, casting those in ``fields`` to their target types."""
    fields_by_name = {field.name: field for field in fields}
    return [
        f"{cast_expr(fields_by_name.get(name, Field(name, dtype)), dtype)} AS {quoted(name)}"
        for name, dtype in df.dtypes
    ]


def build_row_constraints(df: DataFrame, fields: Iterable[Field]) -> list[Constraint]:
    """Build the row-level constraints for ``df``. A null violates only ``required``."""
    source_types = dict(df.dtypes)
    constraints = []
    for field in fields:
        column = quoted(field.name)
        if field.required:
            constraints.append(Constraint("required", field.name, f"{column} IS NULL"))
        if field.max_length is not None:
            # The byte length is cheap and short-circuits the character count for most strings.
            lengths = (f"octet_length({column})", stored_length(column))
            exceeds_length = " AND ".join(
                f"{length} > {field.max_length}" for length in lengths
            )
            constraints.append(Constraint("length", field.name, exceeds_length))
        if field.allowed:
            not_allowed = f"{column} NOT IN ({literals(field.allowed)})"
            constraints.append(Constraint("domain", field.name, not_allowed))
        if source_types[field.name] != field.dtype:
            constraints.append(
                Constraint(
                    "type",
                    field.name,
                    _cast_failure_condition(field, source_types[field.name]),
                )
            )
    return constraints


def any_violated(constraints: Iterable[Constraint]) -> str:
    """Return a SQL predicate that is true if a row violates any constraint, and never null."""
    return f"coalesce({' OR '.join(f'({c.broken})' for c in constraints) or 'false'}, false)"


def count_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count the rows for each key as ``n_versions``."""
    return df.groupBy(*key).agg(*to_aliased_columns(n_versions="count(*)"))


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that appear in more than one row."""
    return count_by_key(df, key).filter("n_versions > 1")


def find_missing_parents(
    child_df: DataFrame,
    foreign_keys: Sequence[Field],
    parents: Mapping[str, DataFrame],
    **agg_exprs: str,
) -> DataFrame:
    """Return orphaned non-null foreign keys as ``column_name`` and ``missing_id``, with aggregates.

    ``parents`` maps each table name to a single-column DataFrame of ids. All foreign keys are
    checked in one pass, and child rows are pre-aggregated by id so hot keys do not skew the join.
    """
    fk_structs = (
        record(
            column_name=literal(f.name),
            parent=literal(f.parent),
            missing_id=quoted(f.name),
        )
        for f in foreign_keys
    )
    parent_ids = union_with_labels(
        "parent", {name: ids.toDF("missing_id") for name, ids in parents.items()}
    )
    return (
        child_df.selectExpr("*", inline_structs(fk_structs))
        .filter("missing_id IS NOT NULL")
        .groupBy("column_name", "parent", "missing_id")
        .agg(*to_aliased_columns(**agg_exprs))
        .join(parent_ids, ["parent", "missing_id"], "left_anti")
        .select("column_name", "missing_id", *agg_exprs)
    )


def count_violations(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per table constraint (``rule``) with its violating row count (``n_rows``)."""

    def aggregate_counts(
        source_df: DataFrame, count_exprs: dict[str, str]
    ) -> DataFrame:
        structs = (
            record(rule=literal(rule), n_rows=f"coalesce({expr}, 0)")
            for rule, expr in count_exprs.items()
        )
        return source_df.agg(
            *to_aliased_columns(cells=f"array({', '.join(structs)})")
        ).selectExpr("inline(cells)")

    results = [
        aggregate_counts(
            df,
            {
                c.name: f"count_if({c.broken})"
                for c in build_row_constraints(df, spec.fields)
            },
        )
    ]
    for key in (spec.key, (spec.surrogate,)) if spec.surrogate else (spec.key,):
        results.append(
            aggregate_counts(
                find_duplicate_keys(df, key),
                {f"unique:{','.join(key)}": "sum(n_versions)"},
            )
        )
    if spec.foreign_keys:
        orphan_counts = {
            f"foreign_key:{key.name}": f"sum(n) FILTER (WHERE column_name = {literal(key.name)})"
            for key in spec.foreign_keys
        }
        results.append(
            aggregate_counts(
                find_missing_parents(df, spec.foreign_keys, parents, n="count(*)"),
                orphan_counts,
            )
        )
    return union_all(results)
