"""Read a folder of CSV season files into typed rows."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from io import BufferedReader
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from courtledger import files
from courtledger.functions.sql import literal, to_aliased_columns, quoted
from courtledger.operators.joins import Lookup, join_lookups
from courtledger.schema import FIRST_SEASON, LAST_SEASON, MATCH_FILES, SeasonSource
from courtledger.scratch import Workspace
from courtledger.sources.csv_lines import (
    parse_lines,
    cast_lines,
    typed_schema,
    with_fields,
)

log = logging.getLogger(__name__)

_LINE_METADATA_SCHEMA = "file_name string, season int, path string, block bigint, place bigint, line_text string"

# Besides parse errors, ``problem`` flags header lines and lines whose header is not yet resolved.
_HEADER, _WAITING = "first line", "header unknown"

# Staging directories where Hadoop and Spark write uncommitted output.
_UNCOMMITTED = literal(r"/(?:_temporary|\.spark-staging-[^/]*)/")

# Streams watch for new hidden folders this many levels below the deepest one found at startup.
_MAX_WATCH_DEPTH = 8


class MissingSeasonError(FileNotFoundError):
    """Raised when a requested season has no file."""


@dataclass(frozen=True)
class SeasonScan:
    """Parsed season files. ``lines`` has one row per line."""

    source: SeasonSource
    seasons: frozenset[int]
    lines: DataFrame

    @property
    def files(self) -> DataFrame:
        """The ``file_name``, ``season`` and ``path`` of every physical file."""
        return self.lines.filter(f"problem = '{_HEADER}'").select(
            "file_name", "season", "path"
        )

    @property
    def rows(self) -> DataFrame:
        """One row per well-formed data line: ``file_name``, ``season`` and the source's fields."""
        well_formed = self.lines.filter("problem IS NULL")
        return well_formed.selectExpr(
            "file_name", "season", *map(quoted, self.source.columns)
        )

    @property
    def malformed(self) -> DataFrame:
        """The data lines that failed to parse, with their file, line number and error."""
        preceding_count = """sum(size) OVER (
            PARTITION BY path ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
        line_offsets = (
            self.lines.groupBy("path", "block")
            .agg(*to_aliased_columns(size="count(*)", start="min(place)"))
            .selectExpr(
                "path", "block", f"coalesce({preceding_count}, 0) + 1 - start AS shift"
            )
        )
        return (
            self.lines.filter("problem IS NOT NULL AND line_text != ''")
            .join(line_offsets, ["path", "block"])
            .selectExpr(
                "file_name",
                "season",
                "path",
                "place + shift AS line_no",
                "problem",
                "line_text",
            )
            .filter("line_no > 1")
        )

    def report_malformed(self) -> dict[int, str]:
        """Log and return each season's malformed line count and first error location."""
        per_season = self.malformed.groupBy("season").agg(
            *to_aliased_columns(
                n="count(*)", first="min(struct(file_name, line_no, problem))"
            )
        )
        messages = {}
        for season, count, (file_name, line_no, problem) in sorted(
            per_season.collect()
        ):
            messages[season] = (
                f"{count} malformed lines, first {file_name}:{line_no} ({problem})"
            )
            log.warning("Season %d has %s", season, messages[season])
        return messages


class _Block(NamedTuple):
    """A file split read by one task. ``header`` is None if it could not be read."""

    path: str
    start: int
    file_name: str | None
    season: int | None
    header: str | None


def _read_header(url: str) -> str | None:
    """Read the header for a split that starts mid-file, or return None if PyArrow cannot."""
    try:
        file_system, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", url))
        with file_system.open_input_stream(path) as stream:
            return (
                BufferedReader(stream)
                .readline()
                .decode("utf-8-sig", "replace")
                .rstrip("\r\n")
            )
    except (OSError, pa.ArrowException):
        return None


def _resolve_name_and_season(
    url: str, root: str, prefix: str
) -> tuple[str | None, int | None]:
    """Return the logical file name (relative to ``root``) and season of a physical file."""
    relative_path = unquote(urlsplit(url).path)[len(root) + 1 :]
    name_pattern = rf"((?:.*/)?{re.escape(prefix)}([0-9]{{4}})\.csv)"
    if partition := re.search("(?:^|/)file_name=([^/]*)/", relative_path):
        match = re.fullmatch(name_pattern, unquote(partition[1]), re.DOTALL)
    else:
        match = re.fullmatch(f"{name_pattern}(?:/.*)?", relative_path, re.DOTALL)
    return (match[1], int(match[2])) if match else (None, None)


def _parse_blocks(
    batches: Iterator[pa.RecordBatch], root: str, source: SeasonSource
) -> Iterator[pa.RecordBatch]:
    """Parse a task's lines into typed columns. Lines must be grouped by block, in file order."""
    block = None
    for batch in batches:
        paths = batch["path"].dictionary_encode().indices
        starts = batch["block"]
        is_boundary = np.diff(paths, prepend=-1).astype(bool) | np.diff(
            starts, prepend=-1
        ).astype(bool)
        blocks, is_header = [], np.zeros(len(batch), bool)
        for row_idx in np.flatnonzero(is_boundary):
            path = batch["path"][row_idx].as_py()
            start = starts[row_idx].as_py()
            if not block or (path, start) != block[:2]:
                header = (
                    _read_header(path) if start else batch["line_text"][row_idx].as_py()
                )
                block = _Block(
                    path,
                    start,
                    *_resolve_name_and_season(path, root, source.prefix),
                    header,
                )
                is_header[row_idx] = not start
            blocks.append(block)

        block_idx = np.cumsum(is_boundary) - 1
        headers = pa.array([b.header for b in blocks], pa.string())
        typed = cast_lines(
            batch, headers.fill_null("").dictionary_encode().take(block_idx), source
        )
        problem = pc.if_else(
            headers.is_null().take(block_idx), _WAITING, typed["problem"]
        )
        problem = pc.if_else(pc.equal(batch["line_text"], ""), "empty line", problem)
        typed["problem"] = pc.if_else(is_header, _HEADER, problem)
        metadata = {
            "file_name": pa.array([b.file_name for b in blocks], pa.string()).take(
                block_idx
            ),
            "season": pa.array([b.season for b in blocks], pa.int32()).take(block_idx),
            **{name: batch[name] for name in ("path", "block", "place")},
            "line_text": pc.if_else(
                typed["problem"].is_null(), None, batch["line_text"]
            ),
        }
        yield pa.record_batch(metadata | typed)


@dataclass(frozen=True)
class SeasonFiles:
    """A source's files for seasons ``first`` to ``last``, found recursively under ``folder``.

    A season file may also be a directory of part files that each start with the header, as Spark
    writes CSV, or a ``file_name=`` partition of such parts. All directories are searched,
    including hidden ones, except Spark's staging directories for uncommitted output.
    """

    folder: str
    first: int = FIRST_SEASON
    last: int = LAST_SEASON
    source: SeasonSource = MATCH_FILES

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"The first season, {self.first}, comes after the last, {self.last}."
            )

    @property
    def seasons(self) -> frozenset[int]:
        return frozenset(range(self.first, self.last + 1))

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the typed rows. The season comes from the file name, never from a date column.

        Malformed lines are dropped and logged. A season with no file raises ``MissingSeasonError``.
        """
        scan = self.scan(spark)
        missing = sorted(self.seasons - scan.seasons)
        if missing:
            raise MissingSeasonError(
                f"No file under {self.folder} for the seasons {missing}."
            )
        scan.report_malformed()
        return scan.rows

    def scan(
        self, spark: SparkSession, workspace: Workspace | None = None
    ) -> SeasonScan:
        """Parse the files, keeping both well-formed rows and malformed lines."""
        roots = [self.folder, *files.list_hidden_folders(spark, self.folder)]
        patterns = [files.escape_glob(root) for root in roots]
        lines = self._wanted(
            spark.read.text(patterns, lineSep="\n", recursiveFileLookup=True)
        )
        return self.parse(lines, workspace or Workspace(spark, "scan"))

    def arriving_lines(
        self, spark: SparkSession, reader: DataStreamReader
    ) -> DataFrame:
        """Return a stream of raw lines whose micro-batches can be passed to ``parse``."""
        root = files.qualify_path(spark, self.folder)
        depths = [
            path[len(root) :].count("/")
            for path in files.list_hidden_folders(spark, root)
        ]
        levels = range(max(depths, default=0) + _MAX_WATCH_DEPTH)
        hidden_globs = ",".join("/*" * level + "/[_.]*" for level in levels)
        pattern = f"{files.escape_glob(root)}{{,{hidden_globs}}}"
        return self._wanted(
            reader.text(pattern, lineSep="\n", recursiveFileLookup=True)
        )

    def parse(self, lines: DataFrame, workspace: Workspace) -> SeasonScan:
        """Parse raw lines in a single pass without a shuffle and materialize the result.

        Large files are split across tasks, each of which reads the header itself. If tasks cannot
        access the file system directly, the header is attached with a join instead.
        """
        root = (
            files.resolve_path(lines.sparkSession, self.folder)[1]
            .toUri()
            .getPath()
            .rstrip("/")
        )
        parsed = workspace.save(
            with_fields(lines.selectExpr("*", "monotonically_increasing_id() AS place"))
            .mapInArrow(
                partial(_parse_blocks, root=root, source=self.source),
                f"{_LINE_METADATA_SCHEMA}, {typed_schema(self.source)}",
            )
            .filter(f"season BETWEEN {self.first:d} AND {self.last:d}")
        )
        flagged_lines = parsed.filter(f"problem IN ('{_HEADER}', '{_WAITING}')")
        season_flags = flagged_lines.select("season", "problem").distinct().collect()
        if any(row.problem == _WAITING for row in season_flags):
            parsed = self._parse_waiting(parsed, workspace)
        return SeasonScan(
            self.source, frozenset(row.season for row in season_flags), parsed
        )

    def _parse_waiting(self, parsed: DataFrame, workspace: Workspace) -> DataFrame:
        metadata_cols = [
            column.split()[0] for column in _LINE_METADATA_SCHEMA.split(",")
        ]
        headers = parsed.filter(f"problem = '{_HEADER}'").selectExpr(
            "path", "line_text AS header"
        )
        pending = parsed.filter(f"problem = '{_WAITING}'").select(metadata_cols)
        joined = join_lookups(pending, Lookup(headers, ["path"]), spread_by=["block"])
        resolved = parsed.filter(f"problem IS DISTINCT FROM '{_WAITING}'")
        return resolved.unionByName(
            workspace.save(parse_lines(joined, self.source, metadata_cols))
        )

    def _wanted(self, text_df: DataFrame) -> DataFrame:
        """Select the requested seasons' lines by path alone, so Spark prunes all other files."""
        prefix = re.sub("[^A-Za-z0-9_-]", ".+", self.source.prefix)
        years = "|".join(map(str, sorted(self.seasons)))
        regex = literal(rf"{prefix}(?:{years})\.csv(?:/|\z)")
        path = "_metadata.file_path"
        line_expr = r"if(endswith(value, '\r'), trim(TRAILING '\r' FROM value), value)"
        return text_df.filter(
            f"{path} RLIKE {regex} AND {path} NOT RLIKE {_UNCOMMITTED}"
        ).selectExpr(
            f"{path} AS path",
            "_metadata.file_block_start AS block",
            f"make_valid_utf8({line_expr}) AS line_text",
        )
