"""Directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, including the file system scheme."""
    return resolve_path(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def entries(spark: SparkSession, path: str) -> set[str]:
    """Return the names of a folder's immediate children."""
    file_system, hadoop_path = resolve_path(spark, path)
    return {
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    }


def get_disk_usage(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a folder's recursive file count and total size in bytes."""
    file_system, hadoop_path = resolve_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def list_hidden_folders(spark: SparkSession, path: str) -> list[str]:
    """Recursively list folders prefixed with ``_`` or ``.``, which Spark readers skip."""
    file_system, hadoop_path = resolve_path(spark, path)
    pending = [hadoop_path] if file_system.exists(hadoop_path) else []
    hidden = []
    while pending:
        statuses = file_system.listStatus(pending.pop())
        # Check the whole listing at once to avoid a JVM call per file when there are no subfolders.
        if (
            "isDirectory=true"
            in spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(statuses)
        ):
            folders = [status.getPath() for status in statuses if status.isDirectory()]
            hidden += [
                folder.toString() for folder in folders if folder.getName()[0] in "_."
            ]
            pending += folders
    return hidden


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def mark_managed_folder(spark: SparkSession, path: str, purpose: str) -> bool:
    """Mark a new or empty folder as library-managed. Return True if the folder was created.

    Tables are only overwritten inside managed folders, so a mistyped path cannot cause data loss.
    """
    file_system, hadoop_path = resolve_path(spark, path)
    marker = hadoop_path.suffix(f"/_courtledger_{purpose}")
    if file_system.exists(marker):
        return False
    existed = file_system.exists(hadoop_path)
    if existed and entries(spark, path):
        raise FileExistsError(f"{path} holds other files and is not a {purpose}.")
    file_system.create(marker).close()
    return not existed
