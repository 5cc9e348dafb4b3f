"""A folder of Parquet tables holding a warehouse snapshot and the source data to be loaded."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from courtledger.schema import MATCH_FILES, SeasonSource, TableSpec, to_ddl
from courtledger.tables import MatchTables

SEASON_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
PLAYER_REGISTER_SCHEMA = (
    "player_id string, first_name string, last_name string, hand string, birth_date string, "
    "country_code string, height double"
)
REMOVAL_KEYS_SCHEMA = "kind string, removed_id string"


@dataclass(frozen=True)
class DataFolder(MatchTables):
    """Reads ``<path>/<table>.parquet`` with explicit schemas to avoid a schema inference job.

    The names of the four warehouse tables start with ``prefix``.
    """

    spark: SparkSession
    path: str
    prefix: str = "stored_"

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}.parquet")

    def read(self, spec: TableSpec) -> DataFrame:
        return self._read(self.prefix + spec.name, to_ddl(spec.fields))

    def delivery(self, name: str, source: SeasonSource) -> DataFrame:
        """Read the input table ``name`` using the schema of ``source``."""
        return self._read(name, source.delivery_schema)

    @property
    def season_rows(self) -> DataFrame:
        """Source matches, one per row, with the season and the source fields."""
        return self.delivery("season_rows", MATCH_FILES)

    @property
    def season_lines(self) -> DataFrame:
        """CSV season files, archived as one row per line."""
        return self._read("season_lines", SEASON_LINES_SCHEMA)

    @property
    def player_register(self) -> DataFrame:
        """Player reference data provided by the source."""
        return self._read("player_register", PLAYER_REGISTER_SCHEMA)

    @property
    def removal_keys(self) -> DataFrame:
        """A manually maintained list of players and tournaments to delete."""
        return self._read("removal_keys", REMOVAL_KEYS_SCHEMA)
