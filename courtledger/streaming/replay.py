"""Replay stored data through a streaming job in batches, for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from courtledger import files
from courtledger.scratch import Workspace
from courtledger.sources.line_archive import unpack
from courtledger.streaming.plumbing import StreamJob, file_reader

# The input batches that arrive before each run. The job is rebuilt for every run, so the second
# run relies only on what the first one persisted.
RUNS = ((0, 1), (2,))
_NUM_BATCHES = sum(map(len, RUNS))


def replay_table(
    df: DataFrame, job_factory: Callable[[DataFrame], StreamJob]
) -> DataFrame:
    """Stream ``df`` in random order through a job from ``job_factory`` and return its result."""
    spark = df.sparkSession

    def write_batches(folder: str) -> None:
        batched = df.selectExpr("*", f"floor(rand(0) * {_NUM_BATCHES}) AS instalment")
        batched.write.partitionBy("instalment").parquet(folder)

    def build_job(input_dir: str, files_per_batch: int) -> StreamJob:
        return job_factory(
            file_reader(spark, files_per_batch).schema(df.schema).parquet(input_dir)
        )

    return _replay(spark, write_batches, build_job)


def replay_files(
    lines: DataFrame, job_factory: Callable[[str, int], StreamJob]
) -> DataFrame:
    """Replay a line archive as whole files arriving in a streaming job's input directory.

    ``job_factory`` takes that directory and the number of files to read per micro-batch.
    """

    def write_batches(folder: str) -> None:
        batched = lines.selectExpr(
            "*", f"pmod(xxhash64(file_name), {_NUM_BATCHES}) AS instalment"
        )
        unpack(batched, folder, subfolders=["instalment"])

    return _replay(lines.sparkSession, write_batches, job_factory)


def _replay(
    spark: SparkSession,
    write: Callable[[str], None],
    build_job: Callable[[str, int], StreamJob],
) -> DataFrame:
    with Workspace(spark, "replay") as workspace:
        staging_dir = f"{workspace.folder}/waiting"
        input_dir = f"{workspace.folder}/inbox"
        write(staging_dir)
        files.make_folder(spark, input_dir)
        n_files, _ = files.get_disk_usage(spark, staging_dir)
        for batch_numbers in RUNS:
            for partition in (f"instalment={number}" for number in batch_numbers):
                if files.exists(spark, f"{staging_dir}/{partition}"):
                    workspace.move(f"waiting/{partition}", f"inbox/{partition}")
            job = build_job(input_dir, max(1, n_files // _NUM_BATCHES))
            job.catch_up()
        return job.result()
