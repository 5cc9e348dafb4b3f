"""Streaming file sources and idempotent sinks for exactly-once processing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from courtledger import files
from courtledger.functions.sql import listed, to_aliased_columns
from courtledger.session import defaults

# Unbounded state would exhaust the heap, so store it on disk with a fixed-size cache.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise each partition preallocates megabytes of disk space, even when empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_START_LOCK = Lock()


def file_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Create a streaming reader that picks up all files under a folder, regardless of age.

    By default Spark skips files over a week older than the newest, such as copies of old files.
    """
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start, and a callable that reads its output so far.

    The query is checkpointed under ``folder`` and resumes from that checkpoint on restart.
    """

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    result: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the query. Keyword arguments are passed to ``DataStreamWriter.trigger``.

        Uses the RocksDB state store unless the session configures another provider.
        """
        files.mark_managed_folder(self.spark, self.folder, "stream")
        writer = self.writer.option("checkpointLocation", f"{self.folder}/progress")
        # A streaming query copies the session config at startup.
        with _START_LOCK, defaults(self.spark, _ROCKSDB_STATE_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by micro-batch. A replayed batch overwrites its partition."""

    spark: SparkSession
    folder: str
    schema: StructType

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.folder}/batch_id={batch_id}")

    def history(self) -> DataFrame:
        """Return all rows, each with the ``batch_id`` that wrote it."""
        schema = StructType([*self.schema, StructField("batch_id", LongType())])
        if not files.exists(self.spark, self.folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.folder)

    def read(self) -> DataFrame:
        return self.history().drop("batch_id")

    def latest(self, key: Sequence[str]) -> DataFrame:
        """Return the most recently written row for each key."""
        latest_row = to_aliased_columns(
            last=f"max_by(struct({listed(self.schema.names)}), batch_id)"
        )
        return self.history().groupBy(*key).agg(*latest_row).select("last.*")


def publish_updates(aggregate: DataFrame, key: Sequence[str], folder: str) -> StreamJob:
    """Write a streaming aggregate in update mode. The job's result is the latest row per key.

    The cost of a micro-batch scales with the rows it changes, not the size of the full result.
    """
    updates = BatchTable(aggregate.sparkSession, f"{folder}/updates", aggregate.schema)
    writer = aggregate.writeStream.outputMode("update").foreachBatch(updates.write)
    return StreamJob(updates.spark, writer, folder, lambda: updates.latest(key))
