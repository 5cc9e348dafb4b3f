"""Ingest CSV season files exactly once as they arrive in a landing folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courtledger.functions.sql import to_aliased_columns
from courtledger.operators.frames import union_all
from courtledger.parallel import run_in_parallel
from courtledger.schema import (
    FIRST_SEASON,
    LAST_SEASON,
    MATCH_FILES,
    SeasonSource,
    to_ddl,
)
from courtledger.scratch import Workspace
from courtledger.sources.season_files import SeasonFiles
from courtledger.streaming.plumbing import BatchTable, StreamJob, file_reader


@dataclass(frozen=True)
class SeasonIngest:
    """Ingests season files into output tables under ``folder``."""

    spark: SparkSession
    folder: str
    source: SeasonSource = MATCH_FILES

    def _table(self, name: str, columns_ddl: str) -> BatchTable:
        schema = StructType.fromDDL(f"file_name string, season int, {columns_ddl}")
        return BatchTable(self.spark, f"{self.folder}/{name}", schema)

    @property
    def rows(self) -> BatchTable:
        """The typed rows of all well-formed lines."""
        return self._table("rows", to_ddl(self.source.fields))

    @property
    def malformed(self) -> BatchTable:
        """Quarantined lines with their parse errors."""
        columns_ddl = "path string, line_no bigint, problem string, line_text string"
        return self._table("malformed", columns_ddl)

    @property
    def files(self) -> BatchTable:
        """All ingested files, including header-only files."""
        return self._table("files", "path string")

    def watch(
        self,
        input_dir: str,
        files_per_batch: int = 1000,
        first: int = FIRST_SEASON,
        last: int = LAST_SEASON,
    ) -> StreamJob:
        """Build a job that ingests new files in ``input_dir`` for seasons ``first`` to ``last``."""
        season_files = SeasonFiles(input_dir, first, last, self.source)
        rows = self.rows
        malformed = self.malformed
        files = self.files

        def ingest(lines: DataFrame, batch_id: int) -> None:
            with Workspace(self.spark, "ingest") as workspace:
                scan = season_files.parse(lines, workspace)
                outputs = [
                    (rows, scan.rows),
                    (malformed, scan.malformed),
                    (files, scan.files),
                ]
                run_in_parallel(
                    self.spark, lambda pair: pair[0].write(pair[1], batch_id), outputs
                )

        lines = season_files.arriving_lines(
            self.spark, file_reader(self.spark, files_per_batch)
        )
        return StreamJob(
            self.spark, lines.writeStream.foreachBatch(ingest), self.folder, rows.read
        )


def match_file_totals(ingest: SeasonIngest) -> DataFrame:
    """Compute control totals for each ingested match file."""
    file_key = ["file_name", "season"]
    dfs = [
        ingest.files.read().select(*file_key),
        ingest.rows.read().select(*file_key, "match_num", "tourney_id", "w_ace"),
        ingest.malformed.read().select(*file_key, "problem"),
    ]
    totals = to_aliased_columns(
        n_rows="count(match_num)",
        n_malformed="count(problem)",
        n_tournaments="count(DISTINCT tourney_id)",
        total_winner_aces="coalesce(sum(w_ace), 0D)",
    )
    return union_all(dfs).groupBy(*file_key).agg(*totals)
