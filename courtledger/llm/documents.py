"""Helpers for annotating and filtering documents while shuffling as little text as possible."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtledger.functions.sql import to_aliased_columns, quoted
from courtledger.llm.arrays import CHUNK_BYTES, iter_chunks
from courtledger.operators.frames import union_all
from courtledger.operators.joins import Lookup, join_lookups

# Composite key that identifies documents even when ids are null or duplicated. All operators treat
# rows with the same key as the same document.
DOCUMENT_KEY = "struct(CAST(doc_id AS BIGINT) AS doc_id, xxhash64(text) AS text_hash)"

_BITMAP_SIZE = 1 << 20


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def add_text_columns(
    docs: DataFrame,
    function: Callable[[pa.Array], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using ``function``, which maps texts to one array per column.

    It receives whole texts in chunks of about ``chunk_bytes``, with nulls replaced by empty strings
    and invalid UTF-8 repaired.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def process_chunk(texts: pa.Array) -> pa.Array:
        columns = zip(function(texts), fields, strict=True)
        arrays = [pa.array(values, field.type) for values, field in columns]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @F.arrow_udf(result_type)
    def compute(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [process_chunk(chunk) for chunk in iter_chunks(texts, chunk_bytes)]
        )

    # Mark the UDF nondeterministic so Spark does not duplicate it into every filter on its result.
    udf_call = compute.asNondeterministic()(
        F.expr("coalesce(make_valid_utf8(text), '')")
    )
    result_col = _temp_column_name()
    columns = {name: F.col(result_col)[name] for name in result_type.names}
    return docs.withColumn(result_col, udf_call).withColumns(columns).drop(result_col)


def split_by_bitmap(
    df: DataFrame, lookup_df: DataFrame, column: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidates whose integer ``column`` may be in ``lookup_df``, and the rest.

    Only the candidates need a join. Membership is tested with a broadcast bitmap of at most 2^20
    64-bit cells; the false positive rate rises as the bitmap fills up.
    """
    hashed = f"xxhash64(CAST({quoted(column)} AS BIGINT))"
    cell = f"pmod({hashed} >> 6, {_BITMAP_SIZE})"
    bit = f"shiftleft(1L, int({hashed} & 63))"
    cell_col = _temp_column_name()
    bits_col = _temp_column_name()
    bitmap = lookup_df.groupBy(*to_aliased_columns(**{cell_col: cell})).agg(
        *to_aliased_columns(**{bits_col: f"bit_or({bit})"})
    )
    joined = df.join(F.broadcast(bitmap), F.expr(f"{cell} = {cell_col}"), "left")
    is_hit = f"(coalesce({bits_col}, 0L) & {bit}) != 0"
    return joined.where(is_hit).drop(cell_col, bits_col), joined.where(
        f"NOT {is_hit}"
    ).drop(cell_col, bits_col)


def join_documents(
    docs: DataFrame, key_expr: str, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``docs`` to ``lookup_df``, matching ``key_expr`` against the lookup's ``key`` column.

    Document columns are temporarily aliased to avoid name collisions with internal join columns.
    """
    added_cols = (
        [] if how in ("left_anti", "left_semi") else lookup_df.drop("key").columns
    )
    doc_cols = docs.drop(*added_cols).columns
    aliases = {
        f"column_{position}": quoted(name) for position, name in enumerate(doc_cols)
    }
    result = join_lookups(
        docs.select(*to_aliased_columns(key=key_expr, **aliases)),
        Lookup(lookup_df, ["key"], how),
    )
    return result.select(*aliases, *added_cols).toDF(*doc_cols, *added_cols)


def annotate_documents(docs: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Left join sparse annotations by document ``key``. Unmatched documents get nulls."""
    candidates, unmatched = split_by_bitmap(
        docs, annotations_df.select("key.doc_id"), "doc_id"
    )
    added_cols = annotations_df.drop("key").columns
    return union_all(
        [
            join_documents(candidates, DOCUMENT_KEY, annotations_df),
            unmatched.drop(*added_cols),
        ]
    )


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join ``docs`` against the ``key`` column of ``keys``."""
    candidates, unmatched = split_by_bitmap(docs, keys.select("key.doc_id"), "doc_id")
    return unmatched.union(
        join_documents(candidates, DOCUMENT_KEY, keys.select("key"), "left_anti")
    )


def select_one_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by document key and inner join ``keys``, adding its non-key columns."""
    candidates, _ = split_by_bitmap(docs, keys.select("key.doc_id"), "doc_id")
    key_col = _temp_column_name()
    deduplicated = candidates.withColumn(key_col, F.expr(DOCUMENT_KEY)).dropDuplicates(
        [key_col]
    )
    return deduplicated.join(
        keys.withColumnRenamed("key", key_col).hint("merge"), key_col
    ).drop(key_col)


def get_labelled_texts(docs: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Return ``text`` and ``label`` for documents labelled 0 or 1 in ``labels[column]``.

    Null ids never match. Conflicting labels for an id resolve to 1.
    """
    doc_labels = (
        labels.where(f"doc_id IS NOT NULL AND int({quoted(column)}) IN (0, 1)")
        .groupBy("doc_id")
        .agg(*to_aliased_columns(label=f"max(int({quoted(column)}))"))
    )
    candidates, _ = split_by_bitmap(docs.select("doc_id", "text"), doc_labels, "doc_id")
    return join_lookups(candidates, Lookup(doc_labels, ["doc_id"])).select(
        "text", "label"
    )


def deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Return distinct ``(text, label)`` rows labelled 0 or 1, so duplicates add no extra weight."""
    normalised = examples.selectExpr(
        "coalesce(text, '') AS text", "int(label) AS label"
    )
    return normalised.where("label IN (0, 1)").distinct()
