"""A storage-independent interface for querying the four warehouse tables."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from threading import RLock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from courtledger.functions.sql import quoted
from courtledger.schema import (
    MATCHES,
    PLAYERS,
    RANKINGS,
    TABLES,
    TOURNAMENTS,
    TableSpec,
)

_TEMP_VIEW_LOCK = RLock()


@contextmanager
def _temp_view(df: DataFrame, name: str) -> Iterator[None]:
    """Register ``df`` as a temp view, restoring any existing temp view of that name on exit."""
    spark, backup_name = df.sparkSession, None
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary:
        backup_name = f"{name}_{uuid.uuid4().hex}"
        spark.sql(f"ALTER VIEW {quoted(name)} RENAME TO {quoted(backup_name)}")
    try:
        df.createTempView(name)
        yield
    finally:
        spark.catalog.dropTempView(name)
        if backup_name:
            spark.sql(f"ALTER VIEW {quoted(backup_name)} RENAME TO {quoted(name)}")


class MatchTables(ABC):
    """The tournament, player, ranking and match tables of a warehouse or snapshot."""

    spark: SparkSession

    @abstractmethod
    def read(self, spec: TableSpec) -> DataFrame:
        """Return the current rows of a table."""

    @property
    def tournaments(self) -> DataFrame:
        return self.read(TOURNAMENTS)

    @property
    def players(self) -> DataFrame:
        return self.read(PLAYERS)

    @property
    def rankings(self) -> DataFrame:
        return self.read(RANKINGS)

    @property
    def matches(self) -> DataFrame:
        return self.read(MATCHES)

    def sql(
        self,
        statement: str,
        parameters: Mapping[str, Any] | None = None,
        specs: Sequence[TableSpec] = TABLES,
    ) -> DataFrame:
        """Run Spark SQL with the tables registered as temp views for this statement only.

        Each ``:name`` marker is bound as a parameter, never interpolated into the SQL text.
        """
        with _TEMP_VIEW_LOCK, ExitStack() as stack:
            for spec in specs:
                stack.enter_context(_temp_view(self.read(spec), spec.name))
            return self.spark.sql(statement, args=dict(parameters or {}))
