"""Unpack and audit files archived as a table of ``file_name``, ``line_no`` and ``line_text``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.sql import to_aliased_columns
from courtledger.operators.frames import union_all
from courtledger.operators.joins import Lookup, join_lookups, get_shuffle_partitions
from courtledger.schema import MATCH_FILES, SeasonSource
from courtledger.scratch import materialize
from courtledger.sources.csv_lines import (
    parse_lines,
    season_from_file_name,
    with_schema_drift,
)

# About 100 MB of match lines.
LINES_PER_PART = 400_000

# Each file name becomes a partition directory name, which is limited to 255 bytes, and escaping
# can triple its length. Longer names are replaced by their hash and base name.
_NAME_TOO_LONG = "octet_length(file_name) > 80"
_BASE_NAME = "substring_index(file_name, '/', -1)"
_ALIAS = f"md5(file_name) || '/' || if(length(url_encode({_BASE_NAME})) <= 64, {_BASE_NAME}, '')"


def unpack(
    lines: DataFrame,
    folder: str,
    subfolders: Sequence[str] = (),
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write the archived files to a new folder, with one ``file_name=`` partition per file.

    Large files are split into parts that each repeat the header, so no task writes more than
    ``lines_per_part`` lines of a file. ``subfolders`` lists additional leading partition columns.
    Very long names are replaced by an alias; ``with_archived_names`` restores them.
    """
    lines = lines.withColumn(
        "file_name", F.expr(f"if({_NAME_TOO_LONG}, {_ALIAS}, file_name)")
    )
    file_key = [*subfolders, "file_name"]
    chunked = lines.selectExpr("*", f"(line_no - 1) DIV {lines_per_part:d} AS part")
    later_parts = chunked.filter("part > 0").select(*file_key, "part").distinct()
    repeated_headers = lines.filter("line_no = 1").join(later_parts, file_key)
    (
        union_all([chunked, repeated_headers])
        .repartition(get_shuffle_partitions(lines.sparkSession), *file_key, "part")
        .sortWithinPartitions(*file_key, "part", "line_no")
        .select(*file_key, "part", "line_text")
        .write.partitionBy(*file_key, "part")
        .text(folder)
    )


def with_archived_names(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Restore the original ``file_name`` on rows read from the unpacked ``lines`` archive."""
    long_names = lines.filter(f"line_no = 1 AND {_NAME_TOO_LONG}")
    if long_names.isEmpty():
        return df
    aliases = long_names.selectExpr(
        f"{_ALIAS} AS file_name", "file_name AS archived_name"
    )
    joined = join_lookups(
        df, Lookup(materialize(aliases, "aliases"), ["file_name"], "left")
    )
    restored = joined.withColumn("file_name", F.coalesce("archived_name", "file_name"))
    return restored.select(df.columns)


def audit(lines: DataFrame, source: SeasonSource = MATCH_FILES) -> DataFrame:
    """Return the schema drift, data line count and malformed line count of each archived file."""
    first_lines = lines.filter("line_no = 1").selectExpr(
        "file_name", "line_text AS header"
    )
    headers = materialize(
        first_lines.selectExpr("*", "unhex(md5(header)) AS layout"), "headers"
    )
    # Many files share a few distinct headers, so the per-file lookup carries only the header hash.
    data_lines = join_lookups(
        lines.filter("line_no > 1 AND line_text != ''"),
        Lookup(headers.drop("header"), ["file_name"]),
        spread_by=["line_no"],
    )
    layouts = Lookup(
        materialize(headers.drop("file_name").distinct(), "layouts"), ["layout"]
    )
    data_lines = join_lookups(data_lines, layouts, spread_by=["file_name", "line_no"])
    counts = (
        parse_lines(data_lines, source, ["file_name", "line_no"])
        .groupBy("file_name")
        .agg(
            *to_aliased_columns(
                n_lines="count(*)",
                n_malformed="count(problem)",
                first_malformed="min(line_no) FILTER (WHERE problem IS NOT NULL)",
            )
        )
    )
    return (
        with_schema_drift(headers, source)
        .selectExpr(
            "file_name",
            f"{season_from_file_name('file_name', source)} AS season",
            "lacking_fields",
            "extra_fields",
        )
        .join(counts, "file_name", "left")
        .fillna(0, ["n_lines", "n_malformed"])
    )
