"""SQL conversions for raw source values. Invalid input yields null instead of raising."""

from __future__ import annotations

from courtledger.functions.sql import literal

_COMPACT_DATE_PATTERN = literal(r"\A(?!0000)[0-9]{8}\z")


def compact_date(text: str) -> str:
    """Parse a ``yyyyMMdd`` date. Out-of-range days yield null instead of rolling over."""
    iso = f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2))"
    return f"if({text} RLIKE {_COMPACT_DATE_PATTERN}, try_cast({iso} AS DATE), NULL)"


def rounded(number: str, dtype: str = "int") -> str:
    """Round half away from zero and cast to an integer type.

    ``round`` converts through a decimal, so it is skipped for the common case of whole numbers.
    """
    return (
        f"try_cast(if({number} = rint({number}), {number}, round({number})) AS {dtype})"
    )


def stored_length(text: str) -> str:
    """Count code points, excluding trailing spaces, for checking a column's length limit."""
    return f"length(rtrim({text}))"


def birth_year(season: str, age: str) -> str:
    """Estimate the birth year from a season and the age during that season."""
    return f"try_subtract({season}, floor({age}))"
