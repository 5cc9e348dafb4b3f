"""Store a corpus as entropy-coded token ids, in blocks that decode independently and in parallel.

An archive is a folder of three Parquet tables:

``frequencies``
    The ``frequency`` of each ``id``, counted over the whole corpus and shared by all blocks.
``blocks``
    Groups of whole documents in ascending id order: their ``doc_ids`` and ``lengths``, the coder's
    ``checkpoint`` and ``payload``, CRC-32 checksums of the stored bytes and of the ids, and the
    ``offset`` of the first token within its partition (``part``).
``parts``
    Each partition's offset in the token stream (``part_start``). This table is written last and
    marks the archive as complete.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtledger import files
from courtledger.functions.sql import to_aliased_columns
from courtledger.llm import arrays
from courtledger.llm.rans import RansCoder, quantise_frequencies
from courtledger.llm.tokenizing import Vocabulary, tokenize
from courtledger.operators.frames import create_small_dataframe
from courtledger.scratch import Workspace

_FREQUENCY_SCHEMA = "id bigint, frequency bigint"
_PART_SCHEMA = "part int, part_start bigint"
_BLOCK_SCHEMA = (
    "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "checkpoint binary, payload binary, stored_crc32 bigint, ids_crc32 bigint"
)


def _compute_block_crc32(lengths: np.ndarray, checkpoint: bytes, payload: bytes) -> int:
    return zlib.crc32(
        payload, zlib.crc32(checkpoint, zlib.crc32(lengths.astype("<i8")))
    )


def _count_ids(tokens: DataFrame, vocab_size: int, dtype: str) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for chunk in arrays.iter_chunks(batch["ids"]):
                counts += np.bincount(
                    arrays.flatten_bytes(chunk)[0].view(dtype), minlength=vocab_size
                )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition, "id bigint, n bigint"
    )
    id_counts = (
        partial_counts.groupBy("id").agg(*to_aliased_columns(n="sum(n)")).toArrow()
    )
    totals = np.zeros(vocab_size, np.int64)
    totals[id_counts["id"].to_numpy()] = id_counts["n"].to_numpy()
    return totals


def _chunk_rows(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[list[dict]]:
    """Yield a partition's rows in chunks, ending each once its ids reach ``target_bytes``."""
    chunk, chunk_bytes = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            chunk.append(row)
            chunk_bytes += len(row["ids"])
            if chunk_bytes >= target_bytes:
                yield chunk
                chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _encode_blocks(
    batches: Iterator[pa.RecordBatch],
    frequencies: np.ndarray,
    dtype: str,
    block_tokens: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    coder = RansCoder(frequencies)
    bytes_per_id = np.dtype(dtype).itemsize
    offset = 0
    for rows in _chunk_rows(batches, block_tokens * bytes_per_id):
        ids = np.frombuffer(b"".join(row["ids"] for row in rows), dtype)
        lengths = np.array([len(row["ids"]) for row in rows]) // bytes_per_id
        checkpoint, payload = coder.encode(ids)
        block = {
            "part": rows[0]["part"],
            "offset": offset,
            "n_tokens": len(ids),
            "doc_ids": [row["doc_id"] for row in rows],
            "lengths": lengths,
            "checkpoint": checkpoint,
            "payload": payload,
            "stored_crc32": _compute_block_crc32(lengths, checkpoint, payload),
            "ids_crc32": zlib.crc32(ids.astype("<u4")),
        }
        offset += len(ids)
        yield pa.RecordBatch.from_pylist([block], schema)


def _decode_blocks(
    batches: Iterator[pa.RecordBatch], frequencies: np.ndarray
) -> Iterator[pa.RecordBatch]:
    coder = RansCoder(frequencies)
    for batch in batches:
        for block in (row.as_py() for row in batch.to_struct_array()):
            start = block["part_start"] + block["offset"]
            lengths = np.array(block["lengths"])
            encoded = block["checkpoint"], block["payload"]
            if _compute_block_crc32(lengths, *encoded) != block["stored_crc32"]:
                raise ValueError(f"The block at token {start} is damaged.")
            ids = coder.decode(*encoded, block["n_tokens"])
            if zlib.crc32(ids) != block["ids_crc32"]:
                raise ValueError(
                    f"The block at token {start} decodes to other ids than it got."
                )
            offsets = arrays.lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "start": start + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": arrays.to_binary_array(ids, offsets),
                }
            )


def write_token_archive(
    docs: DataFrame, vocabulary: Vocabulary, folder: str, block_tokens: int = 1 << 20
) -> None:
    """Encode each full text, followed by the end-of-document id, into a new archive in ``folder``.

    A block ends with the document that brings it to ``block_tokens``. Null text is treated as
    empty. Null ``doc_id`` values sort last, and rows with a duplicate ``doc_id`` are all kept,
    ordered by a hash of their tokens. Empty input produces an archive with no blocks. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    files.mark_managed_folder(spark, folder, "token_archive")
    with Workspace(spark, "tokens") as workspace:
        texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
        tokens = workspace.save(tokenize(texts, vocabulary).drop("text"))
        frequencies = quantise_frequencies(
            _count_ids(tokens, vocabulary.size, vocabulary.dtype)
        )
        freq_table = pa.table(
            {"id": np.arange(len(frequencies)), "frequency": frequencies}
        )
        spark.createDataFrame(freq_table).coalesce(1).write.parquet(
            f"{folder}/frequencies"
        )

        sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("ids")
        encode = partial(
            _encode_blocks,
            frequencies=frequencies,
            dtype=vocabulary.dtype,
            block_tokens=block_tokens,
            schema=to_arrow_schema(StructType.fromDDL(_BLOCK_SCHEMA)),
        )
        (
            tokens.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .selectExpr("*", "spark_partition_id() AS part")
            .mapInArrow(encode, _BLOCK_SCHEMA)
            .write.option("parquet.page.size.row.check.min", 1)
            .parquet(f"{folder}/blocks", compression="none")
        )
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    # Safe to collect: there is at most one row per shuffle partition.
    sizes = dict(sorted(blocks.groupBy("part").agg(F.sum("n_tokens")).collect()))
    starts = zip(
        sizes, arrays.lengths_to_offsets(list(sizes.values()))[:-1], strict=True
    )
    create_small_dataframe(spark, starts, _PART_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/parts"
    )


def read_token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` in the token stream, ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers and include the end-of-document id. Reading
    requires no shuffle. A block that fails either checksum raises an error.
    """
    freq_table = (
        spark.read.schema(_FREQUENCY_SCHEMA).parquet(f"{folder}/frequencies").toArrow()
    )
    parts = spark.read.schema(_PART_SCHEMA).parquet(f"{folder}/parts")
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    return blocks.join(F.broadcast(parts), "part").mapInArrow(
        partial(
            _decode_blocks, frequencies=freq_table.sort_by("id")["frequency"].to_numpy()
        ),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )
