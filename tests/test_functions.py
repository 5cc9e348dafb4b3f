"""Tests for scalar conversions and CSV line parsing."""

import csv
import io
import random
from datetime import date

import pyarrow as pa

from courtledger.functions.csv_text import MISSING_TOKENS, split_fields, split_line
from courtledger.functions.sql import literal
from courtledger.functions.values import (
    birth_year,
    compact_date,
    rounded,
    stored_length,
)
from courtledger.operators.frames import create_small_dataframe
from courtledger.sources.csv_lines import (
    calendar_day,
    decimal_number,
    null_if_missing,
    whole_number,
)


def evaluate(spark, build_expr, inputs, dtype="string") -> dict:
    df = create_small_dataframe(spark, [(value,) for value in inputs], f"value {dtype}")
    return dict(df.selectExpr("value", build_expr("value")).collect())


def test_parses_only_valid_dates(spark):
    invalid_dates = [
        "20190229",
        "19000229",
        "20201340",
        "00000101",
        "2020016",
        "20200106\n",
        " 2020010",
    ]
    expected = {
        "20200229": date(2020, 2, 29),
        "00010101": date(1, 1, 1),
        "15821010": date(1582, 10, 10),
        "99991231": date(9999, 12, 31),
        **dict.fromkeys([*invalid_dates, "2020-1-6", "２0200106", "", None]),
    }
    assert evaluate(spark, compact_date, expected) == expected
    assert {text: calendar_day(text or "") for text in expected} == expected


def test_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    expected = {0.5: 1, 2.5: 3, -2.5: -3, 0.49999999999999994: 0, 7.0: 7, None: None}
    expected |= {2147483647.4: 2147483647, 2147483647.5: None, float("inf"): None}
    assert evaluate(spark, rounded, expected, "double") == expected


def test_numbers_must_be_plain_decimals():
    expected = {"32": 32.0, "-1": -1.0, "007.50": 7.5, ".5": 0.5, "1e3": 1000.0}
    expected |= dict.fromkeys(["7d", "Infinity", " 7", "1,05", "0x1p3", "-", ".", ""])
    expected |= dict.fromkeys(["1e", "1_0", "7\n"])
    assert {text: decimal_number(text) for text in expected} == expected


def test_parses_integers_without_precision_loss():
    expected = {
        "9007199254740993": 9007199254740993,
        "8.00": 8,
        "8.5": None,
        "9" * 20: None,
    }
    assert {text: whole_number(text) for text in expected} == expected


def test_length_counts_code_points_without_trailing_spaces(spark):
    expected = {"\U0001f3be\U0001f3be  ": 2, " a": 2, "a\t": 2, "   ": 0}
    assert evaluate(spark, stored_length, expected) == expected


def test_birth_year_truncates_fractional_age(spark):
    expected = {25.9: 1994, 25.0: 1994, None: None}
    assert (
        evaluate(spark, lambda age: birth_year("2019", age), expected, "double")
        == expected
    )


def test_missing_tokens_are_matched_exactly():
    expected = dict.fromkeys(MISSING_TOKENS) | {
        text: text for text in (" NA", "na", "none", "0")
    }
    assert null_if_missing(pa.array(list(expected))).to_pylist() == list(
        expected.values()
    )


def test_csv_fields_round_trip(spark):
    rng = random.Random(1)
    expected = {}
    for _ in range(400):
        fields = [
            "".join(rng.choices('ab,"\\ $1é', k=rng.randrange(5))) for _ in range(4)
        ]
        line = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(line, lineterminator="", quoting=quoting).writerow(fields)
        expected[line.getvalue()] = fields
    assert evaluate(spark, split_fields, expected) == expected
    assert {line: split_line(line) for line in expected} == expected


def test_rejects_unclosed_quote_but_allows_quote_in_unquoted_field(spark):
    long_text = 'x""' * 50_000
    expected = {
        'a,"b': None,
        'a,"b""': None,
        '"': None,
        "6'2\",tall": ["6'2\"", "tall"],
        f'"{long_text}",': [long_text.replace('""', '"'), ""],
    }
    assert evaluate(spark, split_fields, expected) == expected
    assert {line: split_line(line) for line in expected} == expected


def test_sql_literal_escapes_special_characters(spark):
    text = "it's a \\' \\n \"test\" -- ;"
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text
