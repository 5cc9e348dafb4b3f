"""Reconciliation and duplicate detection using the source's player register."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from courtledger.functions.sql import (
    first_matching_label,
    matching_labels,
    listed,
    to_aliased_columns,
)
from courtledger.functions.values import compact_date
from courtledger.operators.similarity import near_duplicates

# Stored birth years are estimated from age, so a one-year difference still counts as a match.
_BIRTH_YEAR_TOLERANCE = 1


def reconcile(players: DataFrame, register: DataFrame) -> DataFrame:
    """Compare stored players with the register, returning a status and differing columns per id.

    A null on either side does not count as a mismatch. An id with multiple distinct register rows
    is ``ambiguous``.
    """
    entry_expr = (
        f"struct({listed(name for name in register.columns if name != 'player_id')})"
    )
    entries_df = (
        register.filter("player_id IS NOT NULL")
        .groupBy("player_id")
        .agg(
            *to_aliased_columns(
                entry=f"min({entry_expr})",
                ambiguous=f"min({entry_expr}) != max({entry_expr})",
            )
        )
    )
    birth_year_expr = f"year({compact_date('entry.birth_date')})"
    mismatches_expr = matching_labels(
        {
            "birth_year": f"abs(bigint(birth_year) - {birth_year_expr}) > {_BIRTH_YEAR_TOLERANCE}",
            "hand": "hand != entry.hand",
            "height": "height != entry.height",
            "ioc": "ioc != entry.country_code",
        }
    )
    status_expr = first_matching_label(
        {
            "register_only": "stored IS NULL",
            "stored_only": "entry IS NULL",
            "ambiguous": "ambiguous",
            "differs": "size(differing_columns) > 0",
            "agrees": "true",
        }
    )
    return (
        players.selectExpr("*", "true AS stored")
        .join(entries_df, "player_id", "full")
        .selectExpr(
            "*", f"if(ambiguous, array(), {mismatches_expr}) AS differing_columns"
        )
        .selectExpr("player_id", f"{status_expr} AS status", "differing_columns")
    )


def find_duplicate_candidates(register: DataFrame) -> DataFrame:
    """Find id pairs with the same birth date and country and a name edit distance of at most 2."""
    full_name_expr = "concat(trim(first_name), ' ', trim(last_name))"
    normalised_df = register.selectExpr(
        "player_id",
        f"translate({full_name_expr}, '{ascii_uppercase}', '{ascii_lowercase}') AS name",
        f"{compact_date('birth_date')} AS born",
        "country_code",
    )
    pairs_df = near_duplicates(
        normalised_df, "player_id", "name", block=["born", "country_code"]
    )
    return pairs_df.toDF("player_a", "player_b", "distance")
