"""Compare incoming and stored matches to preview a reload or append only new records."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from courtledger.functions.sql import listed, to_aliased_columns
from courtledger.operators.compare import compare_by_key
from courtledger.operators.frames import union_with_labels
from courtledger.schema import MATCHES, TABLES
from courtledger.scratch import materialize
from courtledger.seasons import season_predicate, collect_seasons
from courtledger.sides import MATCH_FIELDS, with_stored_names
from courtledger.tables import MatchTables
from courtledger.warehouse.database import Warehouse
from courtledger.warehouse.validation import validate_rows

log = logging.getLogger(__name__)


class AppendResult(NamedTuple):
    """The appended rows as stored, and the rejected new keys, each with a ``reason``."""

    rows: DataFrame
    left_out: DataFrame


def _deduplicate_matches(rows: DataFrame) -> DataFrame:
    """Return one validated row per match key, flagged ``conflicting`` if other versions exist.

    A key has multiple versions exactly when its min and max differ, so one shuffle is enough.
    """
    value_struct = f"struct({listed(MATCHES.value_columns)})"
    deduped = (
        with_stored_names(rows.selectExpr(*MATCH_FIELDS))
        .groupBy(*MATCHES.key)
        .agg(
            *to_aliased_columns(
                lowest=f"min({value_struct})", highest=f"max({value_struct})"
            )
        )
        .selectExpr(*MATCHES.key, "lowest.*", "lowest != highest AS conflicting")
    )
    return validate_rows(deduped, MATCHES)


def preview_reload(rows: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the matches that reloading the incoming seasons would add, remove or change.

    A key with multiple incoming versions is reported as a ``conflict``. Nothing is written.
    """
    incoming = _deduplicate_matches(rows.filter("tourney_id IS NOT NULL"))
    existing = matches.filter(season_predicate(collect_seasons(rows)))
    return (
        compare_by_key(existing, incoming, MATCHES.key, MATCHES.value_columns)
        .selectExpr(
            *MATCHES.key,
            "if(new.conflicting, 'conflict', change) AS change",
            "old.match_id",
            "if(new.conflicting, array(), changed_columns) AS changed_columns",
        )
        .filter("change != 'unchanged'")
    )


def append_new_matches(rows: DataFrame, warehouse: Warehouse) -> AppendResult:
    """Append incoming matches whose key is not in the table, leaving existing rows unchanged.

    Matches that have conflicting versions or fail validation are rejected. Foreign keys are not
    checked.
    """
    table = warehouse.create([MATCHES]).table(MATCHES)
    existing_keys = (
        table.read()
        .filter(season_predicate(collect_seasons(rows) - {None}))
        .select(*MATCHES.key)
    )
    new_matches = materialize(
        _deduplicate_matches(rows)
        .join(existing_keys, list(MATCHES.key), "left_anti")
        .selectExpr("*", "if(conflicting, 'unique', get(broken_rules, 0)) AS reason")
        .drop("conflicting", "broken_rules"),
        "unseen-matches",
    )
    rejected = new_matches.filter("reason IS NOT NULL").select(*MATCHES.key, "reason")
    for reason, n_matches in sorted(rejected.groupBy("reason").count().collect()):
        log.warning(
            "%d new matches are left out: they break rule %s", n_matches, reason
        )
    previous_max_id = table.highest_id()
    table.append(
        new_matches.filter("reason IS NULL").drop("reason"), ids_above=previous_max_id
    )
    return AppendResult(table.read().filter(f"match_id > {previous_max_id}L"), rejected)


def count_changes(before: MatchTables, after: MatchTables) -> DataFrame:
    """Count added, removed, changed and unchanged rows per table, ignoring surrogate keys."""
    counts = to_aliased_columns(
        n_added="count_if(change = 'added')",
        n_removed="count_if(change = 'removed')",
        n_changed="count_if(change = 'changed')",
        n_unchanged="count_if(change = 'unchanged')",
        n_after="count_if(change != 'removed')",
    )
    diffs = {
        spec.name: compare_by_key(
            before.read(spec), after.read(spec), spec.key, spec.value_columns
        )
        for spec in TABLES
    }
    return union_with_labels(
        "table_name", {name: df.agg(*counts) for name, df in diffs.items()}
    )
