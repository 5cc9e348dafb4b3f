"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, cuts a long lineage, and has a true size on storage, so the
choice between a broadcast and a shuffle that follows it rests on a fact instead of an estimate.
"""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from courtledger import files


def runs_locally(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not runs_locally(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="courtledger-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory for persistent output."""
    return (
        f"{_get_shared_root(spark).rstrip('/')}/courtledger/{label}-{uuid.uuid4().hex}"
    )


class Workspace:
    """A temporary directory for intermediate tables, deleted when its ``with`` block exits.

    If not used as a context manager, the directory is deleted when the application ends.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
        self.folder = new_folder(spark, label)
        self._file_system, self._location = files.resolve_path(spark, self.folder)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info) -> None:
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)

    def save(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Eagerly write ``df`` to Parquet and return a DataFrame that reads it back."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(path, partitionBy=partition_by, compression="zstd")
        saved_df = self._spark.read.schema(df.schema).parquet(path)
        self._paths[saved_df] = path
        return saved_df

    def supersede(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Save ``new_df``, which may read ``old_df``, then delete ``old_df`` if saved here."""
        saved_df = self.save(new_df)
        if path := self._paths.pop(old_df, None):
            self._file_system.delete(files.resolve_path(self._spark, path)[1], True)
        return saved_df

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Both paths are relative to the workspace directory."""
        source_path, target_path = (
            self._location.suffix(f"/{name}") for name in (source, target)
        )
        if not self._file_system.rename(source_path, target_path):
            raise OSError(f"Could not move {source} to {target} in {self.folder}.")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Save ``df`` and keep it until the application ends so that lazy results can read it."""
    return Workspace(df.sparkSession, label).save(df)
