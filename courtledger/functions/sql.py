"""Small helpers for writing Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def listed(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def literal(text: str) -> str:
    """Format ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literals(texts: Iterable[str]) -> str:
    """Format ``texts`` as a comma-separated list of SQL string literals."""
    return ", ".join(map(literal, texts))


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def record(**expressions: str) -> str:
    """Build a ``named_struct`` expression with the given fields."""
    pairs = ", ".join(f"{literal(name)}, {sql}" for name, sql in expressions.items())
    return f"named_struct({pairs})"


def inline_structs(structs: Iterable[str]) -> str:
    """Build a generator expression that explodes each input row into one row per struct."""
    return f"inline(array({', '.join(structs)}))"


def all_not_null(names: Iterable[str]) -> str:
    """Build a predicate that is true when all the given columns are non-null."""
    return "(" + " AND ".join(f"{quoted(name)} IS NOT NULL" for name in names) + ")"


def matching_labels(conditions: dict[str, str]) -> str:
    """Build an array expression of the labels whose condition is true, preserving order."""
    labels = ", ".join(
        f"if({sql}, {literal(label)}, NULL)" for label, sql in conditions.items()
    )
    return f"CAST(array_compact(array({labels})) AS ARRAY<STRING>)"


def first_matching_label(conditions: dict[str, str]) -> str:
    """Build an expression that returns the first label whose condition is true, or null."""
    cases = " ".join(
        f"WHEN {sql} THEN {literal(label)}" for label, sql in conditions.items()
    )
    return f"CASE {cases} END"


def first_matching_label_wide(conditions: dict[str, str]) -> str:
    """Build the equivalent of ``first_matching_label`` for dozens of conditions on a wide row.

    Under whole-stage codegen, such a projection exceeds the JIT method size limit and runs several
    times slower. Using an array makes Spark generate its code separately, in small methods.
    """
    return f"get({matching_labels(conditions)}, 0)"
