"""Parse CSV lines into typed rows, resolving fields against each file's own header.

Spark's CSV reader applies one schema to all files by position. Season files reorder and add
fields from year to year, so Spark splits the lines and tasks select fields by header name, one
Arrow batch at a time. Each distinct string in a column is converted once per batch.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from courtledger.functions.csv_text import MISSING_TOKENS, split_fields, split_line
from courtledger.functions.sql import literal, literals, quoted
from courtledger.schema import SeasonSource, to_ddl

_DECIMAL = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*+|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
_WHOLE_NUMBER = re.compile(r"([+-]?)0*([0-9]{1,19})(?:\.0*)?")
_COMPACT_DATE = re.compile("[0-9]{8}")


def decimal_number(text: str) -> float | None:
    """Parse a decimal like ``-1.5`` or ``1e3``; return None for the rest (``7d``, ``Infinity``)."""
    return float(text) if _DECIMAL.fullmatch(text) else None


def whole_number(text: str) -> int | None:
    """Parse text like ``32`` or ``32.0`` as an exact BIGINT, or return None if invalid."""
    match = _WHOLE_NUMBER.fullmatch(text)
    if match and -(2**63) <= (value := int(match[1] + match[2])) < 2**63:
        return value
    return None


def calendar_day(text: str) -> date | None:
    """Parse a ``yyyyMMdd`` date like ``20200106``, or return None if invalid."""
    try:
        return date.fromisoformat(text) if _COMPACT_DATE.fullmatch(text) else None
    except ValueError:
        return None


_CONVERSIONS: dict[str, tuple[Callable, pa.DataType]] = {
    "double": (decimal_number, pa.float64()),
    "bigint": (whole_number, pa.int64()),
    "date": (calendar_day, pa.date32()),
}


def null_if_missing(values: pa.Array) -> pa.Array:
    """Replace missing-value tokens with null."""
    return pc.if_else(pc.is_in(values, pa.array(MISSING_TOKENS)), None, values)


def season_from_file_name(file_name: str, source: SeasonSource) -> str:
    """Build SQL that extracts the year from a ``<prefix><year>.csv`` base name, else null."""
    pattern = literal(rf"(?:\A|/){re.escape(source.prefix)}([0-9]{{4}})\.csv\z")
    return f"try_cast(regexp_extract({file_name}, {pattern}, 1) AS INT)"


def with_schema_drift(headers_df: DataFrame, source: SeasonSource) -> DataFrame:
    """Add sorted ``lacking_fields`` and ``extra_fields`` arrays for each ``header`` line."""
    expected_names = f"CAST(array({literals(field.name for field in source.fields)}) AS ARRAY<STRING>)"
    actual_names = f"coalesce({split_fields('header')}, array())"
    return headers_df.selectExpr("*", f"{actual_names} AS names").selectExpr(
        *headers_df.columns,
        f"array_sort(array_except({expected_names}, names)) AS lacking_fields",
        f"array_sort(array_except(names, {expected_names})) AS extra_fields",
    )


def typed_schema(source: SeasonSource) -> str:
    """Return the output schema of ``cast_lines`` as a DDL string."""
    for field in source.fields:
        if field.dtype != "string" and field.dtype not in _CONVERSIONS:
            raise ValueError(
                f"A source field is string, double, bigint or date: {field}"
            )
    return f"problem string, {to_ddl(source.fields)}"


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Split each ``line_text`` into a ``fields`` array column."""
    return lines_df.selectExpr("*", f"{split_fields('line_text')} AS fields")


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def cast_lines(
    batch: pa.RecordBatch, headers: pa.DictionaryArray, source: SeasonSource
) -> dict[str, pa.Array]:
    """Cast a batch of ``line_text`` and ``fields`` to the source schema using each line's header.

    Returns ``problem`` and the source columns with lowercase names. ``problem`` is null for a
    well-formed line and otherwise describes the first validation error.
    """
    parsed_headers = [
        split_line(header) or [] for header in headers.dictionary.to_pylist()
    ]
    header_indices = headers.indices.to_numpy()
    offsets = batch["fields"].offsets.to_numpy()
    field_counts = np.diff(offsets)
    has_missing_fields = [
        any(field.name not in names for field in source.fields)
        for names in parsed_headers
    ]
    matched_header_indices = (
        pc.index_in(batch["line_text"], headers.dictionary).fill_null(-1).to_numpy()
    )
    error_masks = {
        "header lacks a field": np.array(has_missing_fields)[header_indices],
        "header line": matched_header_indices == header_indices,
        "open quote": _to_numpy_mask(batch["fields"].is_null()),
        "more fields than the header": field_counts
        > np.array([len(names) for names in parsed_headers])[header_indices],
    }
    columns, required_null_masks = {}, {}
    for field in source.fields:
        position_by_header = [
            names.index(field.name) if field.name in names else -1
            for names in parsed_headers
        ]
        positions = np.array(position_by_header)[header_indices]
        value_indices = pa.array(
            offsets[:-1] + positions, mask=(positions < 0) | (positions >= field_counts)
        )
        values = raw_values = null_if_missing(
            batch["fields"].values.take(value_indices)
        )
        if field.dtype in _CONVERSIONS:
            convert, arrow_type = _CONVERSIONS[field.dtype]
            encoded = raw_values.dictionary_encode()
            converted = [
                convert(text)
                for text in encoded.dictionary.to_numpy(zero_copy_only=False)
            ]
            values = pa.array(converted, arrow_type).take(encoded.indices)
            cast_failed = _to_numpy_mask(values.is_null()) & _to_numpy_mask(
                raw_values.is_valid()
            )
            error_masks[f"not a {field.dtype}"] = (
                error_masks.get(f"not a {field.dtype}", False) | cast_failed
            )
        if field.required:
            required_null_masks[f"no {field.name}"] = _to_numpy_mask(values.is_null())
        columns[field.name.lower()] = values
    error_masks |= required_null_masks
    first_error_indices = np.select(
        list(error_masks.values()), list(range(len(error_masks))), len(error_masks)
    )
    return {
        "problem": pa.array([*error_masks, None]).take(first_error_indices),
        **columns,
    }


def parse_lines(
    lines_df: DataFrame, source: SeasonSource, keep_columns: Sequence[str]
) -> DataFrame:
    """Apply ``cast_lines`` to each ``line_text`` and its ``header``, retaining ``keep_columns``."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            typed_columns = cast_lines(
                batch, batch["header"].dictionary_encode(), source
            )
            yield pa.record_batch(
                {name: batch[name] for name in keep_columns} | typed_columns
            )

    schema = f"{lines_df.select(*keep_columns).schema.toNullable().toDDL()}, {typed_schema(source)}"
    utf8_exprs = (
        f"make_valid_utf8({name}) AS {name}" for name in ("line_text", "header")
    )
    input_df = lines_df.selectExpr(
        *utf8_exprs, *(quoted(name) for name in keep_columns if name != "line_text")
    )
    return with_fields(input_df).mapInArrow(parse_batches, schema)
