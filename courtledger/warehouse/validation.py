"""Pre-load validation. A violation in any table rejects the season for all tables."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from courtledger.functions.sql import (
    matching_labels,
    listed,
    literal,
    to_aliased_columns,
    quoted,
)
from courtledger.operators.constraints import (
    conform_columns,
    find_duplicate_keys,
    build_row_constraints,
)
from courtledger.operators.frames import create_small_dataframe, union_all
from courtledger.operators.joins import Lookup, join_lookups
from courtledger.parallel import run_in_parallel
from courtledger.schema import TableSpec
from courtledger.scratch import Workspace, materialize
from courtledger.seasons import season_predicate, collect_seasons
from courtledger.warehouse.batches import STANDARD_JOBS, TableJob

log = logging.getLogger(__name__)


class Violation(NamedTuple):
    season: int
    table_name: str
    rule: str
    n_rows: int


@dataclass(frozen=True)
class LoadReport:
    """The load status of each season, with the reasons for any failures."""

    loaded: frozenset[int]
    violations: tuple[Violation, ...]
    unreadable: Mapping[int, str] = field(default_factory=dict)

    @property
    def statuses(self) -> dict[int, str]:
        """The status of each season: ``loaded``, ``refused`` or ``unreadable``."""
        statuses = {
            **dict.fromkeys(self.loaded, "loaded"),
            **{violation.season: "refused" for violation in self.violations},
            **dict.fromkeys(self.unreadable, "unreadable"),
        }
        return dict(sorted(statuses.items()))

    def status_table(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(
            spark, self.statuses.items(), "season int, status string"
        )


@dataclass(frozen=True)
class ValidatedDelivery:
    """Each table's rows for the accepted seasons, cast to the target types."""

    batches: Mapping[TableSpec, DataFrame]
    report: LoadReport


def validate_rows(batch_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast a batch to the target types and list row-level violations in ``broken_rules``."""
    rules = build_row_constraints(batch_df, spec.delivered_fields)
    violations_expr = matching_labels({rule.name: rule.broken for rule in rules})
    return batch_df.selectExpr(
        *conform_columns(batch_df, spec.fields), f"{violations_expr} AS broken_rules"
    )


def with_first_violation(batch_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast a batch to the target types and add ``broken_rule``, which is null for valid rows.

    The value is ``unique`` for a duplicate key within a season, otherwise the first violated
    column constraint.
    """
    validated_df = materialize(validate_rows(batch_df, spec), "batch")
    keyed_df = validated_df.selectExpr(
        "*", f"struct({listed(spec.season_key)}) AS _key"
    )
    duplicate_lookup = Lookup(
        materialize(find_duplicate_keys(keyed_df, ["_key"]), "conflicts"),
        ["_key"],
        "left",
    )
    violation_expr = "if(n_versions > 1, 'unique', get(broken_rules, 0)) AS broken_rule"
    return join_lookups(keyed_df, duplicate_lookup).selectExpr(
        *map(quoted, batch_df.columns), violation_expr
    )


def count_rule_violations(
    validated_df: DataFrame,
    spec: TableSpec,
    parent_ids: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Count violating rows by season and rule, given the output of ``validate_rows``.

    Keys must be unique within a season, even for dimensions: selecting the latest season first
    would hide conflicts. ``parent_ids`` maps parent table names to IDs for foreign key checks.
    """
    duplicate_keys_df = find_duplicate_keys(validated_df, spec.season_key)
    violation_dfs = [
        validated_df.selectExpr("season", "explode(broken_rules) AS rule", "1 AS n"),
        duplicate_keys_df.selectExpr("season", "'unique' AS rule", "n_versions AS n"),
    ]
    for column in spec.foreign_keys:
        if column.parent in (parent_ids or {}):
            parent_lookup = Lookup(
                parent_ids[column.parent].toDF(column.name), [column.name], "left_anti"
            )
            orphans_df = join_lookups(
                validated_df.select("season", column.name).dropna(), parent_lookup
            )
            rule = literal(f"foreign_key:{column.name}")
            violation_dfs.append(
                orphans_df.selectExpr("season", f"{rule} AS rule", "1 AS n")
            )
    return (
        union_all(violation_dfs)
        .groupBy("season", "rule")
        .agg(*to_aliased_columns(n_rows="sum(n)"))
    )


@contextmanager
def validated(
    df: DataFrame,
    jobs: Sequence[TableJob] = STANDARD_JOBS,
    seasons: Collection[int] | None = None,
    parent_ids: Mapping[str, DataFrame] | None = None,
) -> Iterator[ValidatedDelivery]:
    """Build and validate each job's batch for ``seasons``, defaulting to all seasons in ``df``.

    Batches stay materialized until the context exits, so exactly the validated data is written.
    """
    spark = df.sparkSession
    if seasons is None:
        seasons = collect_seasons(df)
    else:
        df = df.filter(season_predicate(seasons))

    with Workspace(spark, "batches") as workspace:

        def validate_batch(job: TableJob) -> tuple[DataFrame, list[Violation]]:
            validated_df = workspace.save(validate_rows(job.transform(df), job.table))
            violation_counts = count_rule_violations(
                validated_df, job.table, parent_ids
            ).collect()
            return validated_df, [
                Violation(season, job.table.name, rule, n_rows)
                for season, rule, n_rows in violation_counts
            ]

        results = run_in_parallel(spark, validate_batch, jobs)
        violations = tuple(
            sorted(
                violation
                for _, job_violations in results
                for violation in job_violations
            )
        )
        for violation in violations:
            log.warning(
                "Season %d is refused: %s breaks rule %s in %d rows", *violation
            )
        accepted_seasons = frozenset(seasons) - {
            violation.season for violation in violations
        }
        batches = {
            job.table: validated_df.filter(season_predicate(accepted_seasons)).drop(
                "broken_rules"
            )
            for job, (validated_df, _) in zip(jobs, results, strict=True)
        }
        yield ValidatedDelivery(batches, LoadReport(accepted_seasons, violations))
