"""Read and write operations for a Parquet warehouse table. Assumes a single writer at a time."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from courtledger import files
from courtledger.functions.sql import literal, quoted
from courtledger.schema import TableSpec, to_ddl
from courtledger.seasons import season_predicate, collect_seasons

# Estimated cost of opening a file, expressed as the equivalent number of bytes scanned.
_BYTES_PER_FILE = 4 << 20


class _Version(NamedTuple):
    """A dimension's rewrite count and its estimated read cost after the last rewrite."""

    number: int = 0
    cost: int = 0


@dataclass(frozen=True)
class StoredTable:
    """A catalog table in its own directory. Writes resolve columns by name without validating rows.

    A dimension has two directories and a pointer to the active one. A rewrite goes to the inactive
    directory and is atomic: after any failure, readers see all the old rows or all the new ones.
    """

    spark: SparkSession
    database: str
    database_folder: str
    spec: TableSpec

    @property
    def name(self) -> str:
        return f"{quoted(self.database)}.{quoted(self.spec.name)}"

    @property
    def folder(self) -> str:
        """The data directory of the current version."""
        return self._folder_of(self._version().number)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(self) -> None:
        """Register the table in the catalog if missing, including any data in its directory."""
        files.make_folder(self.spark, self.folder)
        if not self.exists():
            partition_clause = (
                "OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (season)"
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(self.spec.fields)}) USING parquet "
                f"{partition_clause if self.spec.seasonal else ''} LOCATION {literal(self.folder)}"
            )
            if self.spec.seasonal and self.seasons():
                self.spark.catalog.recoverPartitions(self.name)
        self._follow_pointer()

    def read(self) -> DataFrame:
        """Read the current data by path, which gives Spark accurate table size statistics."""
        return self._read(self.folder).selectExpr(*map(quoted, self.spec.columns))

    def append(self, df: DataFrame, ids_above: int | None = None) -> None:
        """Append rows, generating surrogate IDs if absent, by default above the current maximum."""
        self._follow_pointer()
        self._insert(df, overwrite=False, ids_above=ids_above)

    def upsert(self, df: DataFrame) -> None:
        """Upsert entire dimension rows by key. Fact tables are unaffected."""
        existing_df = self.read()
        join_keys = list(self.spec.key)
        if not existing_df.inputFiles():
            self.append(df)
            return
        self.rewrite(
            existing_df.join(df.select(*join_keys), join_keys, "left_anti").unionByName(
                self._bind(df)
            )
        )

    def seasons(self) -> set[int]:
        """Return a fact table's seasons, parsed from its partition directory names."""
        name_parts = (
            name.partition("season=") for name in files.entries(self.spark, self.folder)
        )
        return {int(year) for prefix, _, year in name_parts if year and not prefix}

    def replace_seasons(
        self, df: DataFrame, seasons: Collection[int] | None = None
    ) -> None:
        """Overwrite the ``seasons`` partitions, or the whole table by default, with ``df``.

        A target season with no input rows is emptied. Old files are deleted only after the new
        ones are fully written, and other seasons are unaffected.
        """
        seasons_to_delete = self.seasons()
        if seasons is not None:
            df = df.filter(season_predicate(seasons))
            seasons_to_delete &= set(seasons)
        if seasons_to_delete:
            seasons_to_delete -= collect_seasons(df)
        self._insert(df, overwrite=True)
        self.delete_seasons(seasons_to_delete)

    def delete_seasons(self, seasons: Collection[int]) -> None:
        """Delete season partitions without scanning their data."""
        null_values = ", ".join(
            "NULL" for name in self.spec.columns if name != "season"
        )
        for season in seasons:
            partition = f"PARTITION (season = {season:d})"
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} {partition} SELECT {null_values} LIMIT 0"
            )
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition}")

    def delete_keys(self, keys: DataFrame) -> None:
        """Delete rows matching ``keys``. Only the affected season partitions are rewritten."""
        remaining_df = self.read().join(
            keys.select(*self.spec.key), list(self.spec.key), "left_anti"
        )
        if self.spec.seasonal:
            self.replace_seasons(remaining_df, collect_seasons(keys))
        else:
            self.rewrite(remaining_df)

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite a dimension with ``df``, which may read from the dimension itself."""
        self._follow_pointer()
        next_version = self._version().number + 1
        folder = self._folder_of(next_version)
        self._bind(df).write.mode("overwrite").parquet(folder)
        files.make_folder(
            self.spark, f"{self._pointers}/{next_version}_{self._cost(folder)}"
        )
        self._follow_pointer()

    def has_doubled(self) -> bool:
        """Return whether appends since the last rewrite have doubled a dimension's read cost."""
        return self._cost(self.folder) > 2 * self._version().cost

    def highest_id(self) -> int:
        """Return the maximum surrogate ID, or 0 if there is none."""
        existing_df = self.read()
        if not existing_df.inputFiles():
            return 0
        return (
            existing_df.selectExpr(f"max({quoted(self.spec.surrogate)})").first()[0]
            or 0
        )

    @property
    def _pointers(self) -> str:
        """The directory of empty version markers. Creating one atomically commits that version."""
        return f"{self.database_folder}/_versions/{self.spec.name}"

    def _version(self) -> _Version:
        if self.spec.seasonal or not files.exists(self.spark, self._pointers):
            return _Version()
        names = files.entries(self.spark, self._pointers)
        return max(
            (_Version(*map(int, name.split("_"))) for name in names), default=_Version()
        )

    def _folder_of(self, version: int) -> str:
        return f"{self.database_folder}/{self.spec.name}{'.odd' if version % 2 else ''}"

    def _follow_pointer(self) -> None:
        """Point the catalog at the current version, in case a failed writer left it stale."""
        if self._version().number:
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {literal(self.folder)}"
            )

    def _cost(self, folder: str) -> int:
        n_files, n_bytes = files.get_disk_usage(self.spark, folder)
        return n_bytes + n_files * _BYTES_PER_FILE

    def _read(self, folder: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.spec.fields)).parquet(folder)

    def _bind(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table's types and column order; absent optional columns are null."""
        input_columns = set(df.columns)
        unknown_columns = input_columns - set(self.spec.columns)
        if unknown_columns:
            raise ValueError(
                f"Table {self.spec.name} has no columns {sorted(unknown_columns)}."
            )
        fields = sorted(
            self.spec.fields, key=lambda f: self.spec.seasonal and f.name == "season"
        )
        return df.selectExpr(
            *(
                f"CAST({quoted(f.name) if f.required or f.name in input_columns else 'NULL'} AS {f.dtype})"
                f" AS {quoted(f.name)}"
                for f in fields
            )
        )

    def _insert(
        self, df: DataFrame, overwrite: bool, ids_above: int | None = None
    ) -> None:
        if self.spec.seasonal:
            # Rebalance to avoid small files while still splitting large seasons across tasks.
            df = df.hint("rebalance", "season")
        surrogate_key = self.spec.surrogate
        if surrogate_key and surrogate_key not in df.columns:
            # Generate IDs in the write stage, where a retry replaces all of a failed task's output.
            max_id = self.highest_id() if ids_above is None else ids_above
            id_expr = f"{max_id:d}L + 1 + monotonically_increasing_id()"
            df = df.selectExpr("*", f"{id_expr} AS {quoted(surrogate_key)}")
        self._bind(df).write.insertInto(self.name, overwrite=overwrite)
