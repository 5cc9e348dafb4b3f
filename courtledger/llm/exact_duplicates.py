"""Exact deduplication of incoming Parquet files, as a stateful stream in pure Spark SQL.

State is stored on disk and never expires. For each digest it records the id, file and row index of
the first occurrence (the ``witness``). Later rows with the same digest are candidate duplicates:
their full text is compared with the first occurrence, so hash collisions cannot merge distinct texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courtledger.functions.sql import to_aliased_columns, record, inline_structs
from courtledger.llm.documents import split_by_bitmap
from courtledger.operators.joins import Lookup, join_lookups
from courtledger.scratch import Workspace, materialize
from courtledger.streaming.plumbing import BatchTable, StreamJob, file_reader

_SOURCE_SCHEMA = "doc_id bigint, text string"
_COLUMNS_WITH_LOCATION = (
    "doc_id",
    "text",
    "_metadata.file_path AS file",
    "_metadata.row_index AS row",
)

# ``variant`` is null if the text matches the digest's first occurrence, else the normalised text.
_DECISION_SCHEMA = "doc_id bigint, file string, row bigint, digest binary, witness_id bigint, variant string"

_FILE_BUCKET = "pmod(xxhash64(file), 65536)"


def _normalise_text(text: str) -> str:
    """Lowercase A-Z only and map null to empty. ASCII text uses ``lower`` as an exact fast path."""
    translated = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    is_ascii = f"octet_length({text}) = length({text}) AND is_valid_utf8({text})"
    return f"coalesce(if({is_ascii}, lower({text}), {translated}), '')"


@dataclass(frozen=True)
class Deduplicator:
    """Finds duplicate texts in the Parquet file or folder ``source``, storing state in ``folder``.

    Texts are compared after lowercasing A-Z, with null treated as empty. The source is append-only:
    files may be added but not modified. Only ``doc_id`` and ``text`` are read. ``digest`` is a SQL
    expression that hashes the normalised ``text`` to bytes.
    """

    spark: SparkSession
    source: str
    folder: str
    files_per_batch: int = 10_000
    digest: str = "unhex(sha2(text, 256))"

    def job(self) -> StreamJob:
        """Build the streaming job. On restart, it processes only new files."""
        # A glob pattern lets the stream read a single file as well as a folder.
        pattern = re.sub(r"([^/]+)/*$", r"{\1}", self.source)
        reader = file_reader(self.spark, self.files_per_batch).schema(_SOURCE_SCHEMA)
        stream_df = self._digested(
            reader.parquet(pattern).selectExpr(*_COLUMNS_WITH_LOCATION)
        )
        # Also aggregate each row by file, so the state updates identify the batch's input files.
        keys = inline_structs(
            [
                record(digest="digest", arrived="string(NULL)"),
                record(digest="binary(NULL)", arrived="file"),
            ]
        )
        state = (
            stream_df.selectExpr(
                keys, "current_timestamp() AS seen", "file", "row", "doc_id"
            )
            .groupBy("digest", "arrived")
            .agg(
                *to_aliased_columns(
                    witness="min(struct(seen, file, row, doc_id))", n_rows="count(*)"
                )
            )
        )
        writer = state.writeStream.outputMode("update").foreachBatch(self._judge_batch)
        return StreamJob(self.spark, writer, self.folder, self.groups)

    def groups(self) -> DataFrame:
        """Return the duplicate group of every processed row, with its source ``file`` and ``row``.

        Exactly one row in each group of ``group_size`` equal texts is ``kept``: the one with the
        largest id, ``keep_id``. Null ids rank lowest, and ties go to the last row in file order.
        ``digest`` is hex-encoded, and ``witness_id`` is stable as new files arrive.
        """
        decisions = self._verdicts.read().selectExpr(
            "*",
            "struct(digest, variant) AS content",
            "struct(doc_id, file, row) AS identity",
        )
        group_stats = decisions.groupBy("content").agg(
            *to_aliased_columns(keeper="max(identity)", n_rows="count(*)")
        )
        duplicate_groups = Lookup(
            materialize(group_stats.filter("n_rows > 1"), "copies"), ["content"], "left"
        )
        return join_lookups(
            decisions, duplicate_groups, spread_by=["file", "row"]
        ).selectExpr(
            "doc_id",
            "coalesce(keeper, identity).doc_id AS keep_id",
            "coalesce(n_rows, 1) AS group_size",
            "coalesce(keeper, identity) = identity AS kept",
            "lower(hex(digest)) AS digest",
            "witness_id",
            "file",
            "row",
        )

    def kept_documents(self) -> DataFrame:
        """Return the ``doc_id`` and original ``text`` of the row retained from each group."""
        duplicates = self.groups().filter("NOT kept").select("file", "row")
        processed = self._rows_in(self._verdicts.read().select("file").distinct())
        return processed.join(
            duplicates.hint("merge"), ["file", "row"], "left_anti"
        ).drop("file", "row")

    @property
    def _verdicts(self) -> BatchTable:
        schema = StructType.fromDDL(_DECISION_SCHEMA)
        return BatchTable(self.spark, f"{self.folder}/verdicts", schema)

    def _digested(self, df: DataFrame) -> DataFrame:
        normalised = df.selectExpr(
            "* EXCEPT (text)", f"{_normalise_text('text')} AS text"
        )
        return normalised.selectExpr("*", f"{self.digest} AS digest")

    def _rows_near(self, locations: DataFrame) -> DataFrame:
        """Read the source files in ``locations``, plus any others in the same hash buckets.

        The filter lists at most 65,536 buckets, and Spark uses it to prune files without opening them.
        """
        buckets = [
            row[0] for row in locations.selectExpr(_FILE_BUCKET).distinct().collect()
        ]
        reader = self.spark.read.schema(_SOURCE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        source_df = reader.parquet(self.source).selectExpr(*_COLUMNS_WITH_LOCATION)
        return source_df.filter(
            f"{_FILE_BUCKET} IN ({', '.join(map(str, [-1, *buckets]))})"
        )

    def _rows_in(self, files: DataFrame) -> DataFrame:
        file_lookup = Lookup(files, ["file"], "left_semi")
        return join_lookups(self._rows_near(files), file_lookup, spread_by=["row"])

    def _fetch(self, locations: DataFrame) -> DataFrame:
        """Add the source ``text`` for each distinct ``(file, row)`` location."""
        location_hash = "xxhash64(file, row) AS place"
        source_df = self._rows_near(locations).selectExpr(
            "file", "row", "text", location_hash
        )
        candidates, _ = split_by_bitmap(
            source_df, locations.selectExpr(location_hash), "place"
        )
        return candidates.drop("place").join(locations.hint("merge"), ["file", "row"])

    def _judge_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Write a deduplication decision for each row of a micro-batch, given its state updates."""
        with Workspace(self.spark, "hits") as workspace:
            updates = workspace.save(updates)
            new_files = updates.filter("arrived IS NOT NULL").selectExpr(
                "arrived AS file"
            )
            first_seen = updates.filter("arrived IS NULL").select(
                "digest", "n_rows", "witness.*"
            )
            locations = first_seen.select("file", "row", "digest").hint("merge")
            batch_df = workspace.save(
                self._rows_in(new_files)
                .drop("text")
                .join(locations, ["file", "row"], "left")
            )
            first_seen_decisions = batch_df.filter("digest IS NOT NULL").selectExpr(
                "doc_id",
                "file",
                "row",
                "digest",
                "doc_id AS witness_id",
                "string(NULL) AS variant",
            )

            candidates = self._digested(
                self._fetch(batch_df.filter("digest IS NULL").drop("digest"))
            )
            first_seen_texts = self._fetch(first_seen.filter("n_rows > 1")).selectExpr(
                "digest",
                "doc_id AS witness_id",
                f"{_normalise_text('text')} AS witness_text",
            )
            candidate_decisions = join_lookups(
                workspace.save(candidates),
                Lookup(workspace.save(first_seen_texts), ["digest"]),
                spread_by=["file", "row"],
            ).selectExpr(
                *first_seen_decisions.columns[:-1],
                "nullif(text, witness_text) AS variant",
            )
            self._verdicts.write(
                first_seen_decisions.union(candidate_decisions), batch_id
            )
