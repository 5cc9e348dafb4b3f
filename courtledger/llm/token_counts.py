"""Count tokens per document in flat token files that have no index.

These files contain only fixed-width ids, with an end-of-document id after each document. Tasks
scan file blocks for that separator. A prefix sum over the per-block separator counts numbers the
documents, and segments of documents that cross a block or file boundary are merged on that number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from courtledger.functions.sql import to_aliased_columns, record
from courtledger.operators.joins import get_shuffle_partitions
from courtledger.operators.ordering import add_running_total
from courtledger.scratch import Workspace

# Zero-pad every number in a path to 20 digits, so that part-10 sorts after part-9.
_NATURAL_SORT_KEY = f"regexp_replace(regexp_replace(file, '[0-9]+', '{'0' * 20}$0'), '0*([0-9]{{20}})', '$1')"


def _read_range(path: str, offset: int, size: int) -> bytes:
    """Read a byte range through Arrow, since Spark's own readers cannot split a binary file."""
    uri = quote(re.sub("^s3[an]:", "s3:", path), safe="/:@")
    file_system, file_path = FileSystem.from_uri(uri)
    with file_system.open_input_file(file_path) as stream:
        return stream.read_at(size, offset)


def _find_separators(
    batches: Iterator[pa.RecordBatch], separator: int, dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, block in enumerate(batch.to_pylist()):
            offset = block["first"] * dtype.itemsize
            size = block["length"] * dtype.itemsize
            ids = np.frombuffer(
                _read_range(block["file"], offset, size), dtype, block["length"]
            )
            stops = pa.array(
                [np.flatnonzero(ids == separator) + 1], pa.list_(pa.int64())
            )
            yield batch.slice(row_index, 1).append_column("stops", stops)


def _blocks(
    spark: SparkSession, path: str, bytes_per_id: int, block_tokens: int
) -> DataFrame:
    """Split each ``file`` into blocks, with the ``first`` token offset and ``length`` in tokens."""
    listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True).filter(
        "length > 0"
    )
    size_error = (
        f"raise_error(path || ' does not hold whole ids of {bytes_per_id} bytes.')"
    )
    n_tokens = (
        f"if(length % {bytes_per_id} = 0, length div {bytes_per_id}, {size_error})"
    )
    return (
        listing.selectExpr("path AS file", f"{n_tokens} AS n_tokens")
        .selectExpr(
            "*", f"explode(sequence(0L, n_tokens - 1, {block_tokens:d}L)) AS first"
        )
        .selectExpr(
            "file", "first", f"least(n_tokens - first, {block_tokens:d}L) AS length"
        )
    )


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Count tokens per document in the files under ``path``, reading ids as NumPy type ``dtype``.

    The files are treated as one stream, in natural sort order of their paths. Returns the
    zero-based ``document`` number, the ``file`` and ``token_offset`` where it starts, ``n_tokens``
    including the separator, and a ``terminated`` flag that can be false only for the last document.

    A lone separator counts as a one-token document. Documents may span blocks and files.
    Empty files and folders produce no rows, and a file that ends in a truncated id raises an error.
    """
    id_dtype = np.dtype(dtype)
    blocks = _blocks(spark, path, id_dtype.itemsize, block_tokens)
    scanned = blocks.repartition(get_shuffle_partitions(spark)).mapInArrow(
        partial(_find_separators, separator=separator, dtype=id_dtype),
        "file string, first bigint, length bigint, stops array<bigint>",
    )
    with Workspace(spark, "separators") as workspace:
        staged = workspace.save(scanned.selectExpr("*", f"{_NATURAL_SORT_KEY} AS name"))
        numbered = add_running_total(
            staged, "size(stops)", ["name", "file", "first"], [], "ended"
        )

    # Segment i of a block ends at separator i. The last segment extends to the end of the block.
    start = "coalesce(get(stops, i - 1), 0)"
    segment = record(
        document="ended - size(stops) + i",
        token_offset=f"first + {start}",
        n_tokens=f"coalesce(get(stops, i), length) - {start}",
        terminated="i < size(stops)",
        whole="i > 0 AND i < size(stops)",
    )
    segments = numbered.selectExpr(
        "name", "file", f"inline(transform(sequence(0, size(stops)), i -> {segment}))"
    )
    aggregations = to_aliased_columns(
        origin="min(struct(name, file, token_offset))",
        n_tokens="sum(n_tokens)",
        terminated="bool_or(terminated)",
    )
    merged = (
        segments.filter("NOT whole AND n_tokens > 0")
        .groupBy("document")
        .agg(*aggregations)
        .select(
            "document", "origin.file", "origin.token_offset", "n_tokens", "terminated"
        )
    )
    return merged.union(segments.filter("whole").select(merged.columns))
