"""Warehouse backed by a catalog database of Parquet tables."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from courtledger import files
from courtledger.functions.sql import literal, quoted
from courtledger.parallel import run_in_parallel
from courtledger.schema import TABLES, Field, TableSpec
from courtledger.tables import MatchTables
from courtledger.warehouse.storage import StoredTable

SOURCE_SEASON = Field("source_season", "int")

# Database directories created by this process. Only these may be dropped.
_created_databases: set[str] = set()


@dataclass(frozen=True)
class Warehouse(MatchTables):
    """The catalog database ``name``, stored at ``<root>/<name>.db``.

    If ``provenance`` is enabled, each dimension row also records its ``source_season``.
    All state is stored in the directory, so ``open`` can restore the warehouse in a new session.
    """

    spark: SparkSession
    root: str
    name: str = "tennis"
    provenance: bool = True

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[a-z][a-z0-9_]*", self.name):
            raise ValueError(
                f"Not a database name of lower-case letters and digits: {self.name!r}"
            )

    @cached_property
    def folder(self) -> str:
        return files.qualify_path(self.spark, f"{self.root}/{self.name}.db")

    def table(self, spec: TableSpec) -> StoredTable:
        if self.provenance and not spec.seasonal:
            spec = replace(spec, fields=(*spec.fields, SOURCE_SEASON))
        return StoredTable(self.spark, self.name, self.folder, spec)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read().drop(SOURCE_SEASON.name)

    def create(self, specs: Sequence[TableSpec] = TABLES) -> Warehouse:
        """Create the database and tables if they do not exist, preserving existing rows."""
        if not self._registered():
            if files.mark_managed_folder(self.spark, self.folder, "warehouse"):
                _created_databases.add(self.folder)
            location = literal(self.folder)
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} LOCATION {location}"
            )
        run_in_parallel(self.spark, lambda spec: self.table(spec).create(), specs)
        return self

    def open(self) -> Warehouse:
        """Open an existing warehouse. Unlike ``create``, this fails on a mistyped path."""
        if not files.exists(self.spark, self.folder):
            raise FileNotFoundError(f"There is no warehouse at {self.folder}.")
        return self.create()

    def fill_from(
        self, source: MatchTables, specs: Sequence[TableSpec] = TABLES
    ) -> Warehouse:
        """Append all rows from another warehouse or a snapshot, preserving their IDs."""
        run_in_parallel(
            self.spark, lambda spec: self.table(spec).append(source.read(spec)), specs
        )
        return self

    def drop(self) -> None:
        """Drop a database created in this run, including its tables and files but not ``root``.

        To prevent accidental data loss, a pre-existing warehouse must be dropped explicitly by
        running ``DROP DATABASE <name> CASCADE`` through ``sql``.
        """
        if not self._registered():
            return
        if self.folder not in _created_databases:
            raise PermissionError(f"{self.folder} was not created in this run.")
        self.spark.sql(f"DROP DATABASE {quoted(self.name)} CASCADE")
        _created_databases.remove(self.folder)

    def _registered(self) -> bool:
        """Return whether the database is in the catalog. Raise if its location does not match."""
        if not self.spark.catalog.databaseExists(self.name):
            return False
        location = self.spark.catalog.getDatabase(self.name).locationUri
        if files.qualify_path(self.spark, location) != self.folder:
            raise ValueError(
                f"Database {self.name} at {location} is not this warehouse."
            )
        return True
