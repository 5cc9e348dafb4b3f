"""Expressions for parsing a single CSV line."""

from __future__ import annotations

import re

from courtledger.functions.sql import literal

# Field values treated as missing, whether or not they are quoted.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_QUOTED_TEXT_PATTERN = r'"((?:[^"]++|"")*+)"'
_FIELD_PATTERN = rf'{_QUOTED_TEXT_PATTERN}[^,]*+|(?!")[^,]*+'
_DELIMITED_FIELD_PATTERN = literal(rf"({_FIELD_PATTERN}),")
_COMPLETE_LINE_PATTERN = literal(rf"\A(?:(?:{_FIELD_PATTERN}),)*+\z")
_OUTER_QUOTES_PATTERN = literal(rf"\A{_QUOTED_TEXT_PATTERN}")


def split_fields(line: str) -> str:
    """Build SQL that splits a line into an array of unquoted fields (null on an unclosed quote)."""
    terminated_line = f"concat({line}, ',')"
    unquoted = (
        f"""replace(regexp_replace(field, {_OUTER_QUOTES_PATTERN}, '$1'), '""', '"')"""
    )
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {terminated_line} RLIKE {_COMPLETE_LINE_PATTERN} THEN transform(
            regexp_extract_all({terminated_line}, {_DELIMITED_FIELD_PATTERN}, 1),
            field -> if(startswith(field, '"'), {unquoted}, field))
    END"""


def split_line(line: str) -> list[str] | None:
    """Parse a single line, such as a header, in Python with the same rules as ``split_fields``."""
    if not re.fullmatch(rf"(?:(?:{_FIELD_PATTERN}),)*+", f"{line},"):
        return None

    def unquote(field: str) -> str:
        return re.sub(_QUOTED_TEXT_PATTERN, r"\1", field, count=1).replace('""', '"')

    fields = (match[1] for match in re.finditer(rf"({_FIELD_PATTERN}),", f"{line},"))
    return [unquote(field) if field.startswith('"') else field for field in fields]
