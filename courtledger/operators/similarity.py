"""Find all pairs of strings within edit distance 2 without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from courtledger.functions.sql import (
    all_not_null,
    listed,
    to_aliased_columns,
    quoted,
    record,
    inline_structs,
)
from courtledger.operators.joins import (
    Lookup,
    join_lookups,
    join_many_to_many,
    get_shuffle_partitions,
)
from courtledger.scratch import Workspace

MAX_EDITS = 2

# For blocks up to this size, pairwise comparison is cheaper than generating signatures.
_SMALL_BLOCK_THRESHOLD = 64

# Up to this length, a string's signatures are its variants with at most two characters deleted.
# Strings within two edits share a deletion variant, and strings that share one are nearly equal.
_SHORT_TEXT_LENGTH = 32

# The number of deletion variants is quadratic in the length, so longer strings are split into
# eight segments instead. Two edits affect at most two segments of the shorter string; the other
# six also occur in the longer one. Each pair is (length difference, shift of the middle segments).
_NUM_SEGMENTS = 8
_LENGTH_DIFFS_AND_SHIFTS = ((0, -1), (0, 0), (0, 1), (1, 0), (1, 1), (2, 1))


def near_duplicates(
    df: DataFrame, id_col: str, text_col: str, block: Sequence[str]
) -> DataFrame:
    """Return pairs ``id_a`` < ``id_b`` with equal ``block`` columns and text within two edits.

    ``distance`` is the pair's minimum Levenshtein distance in code points. No pair is missed.
    Strings are deduplicated before comparison, and in large blocks only those sharing a signature
    are compared, so the work is distributed and roughly proportional to the number of matches.
    """
    workspace = Workspace(df.sparkSession, "near-duplicates")
    columns = to_aliased_columns(
        id=quoted(id_col), text=quoted(text_col), block=f"struct({listed(block)})"
    )
    non_null_df = df.filter(all_not_null([id_col, text_col, *block]))
    entries = workspace.save(non_null_df.select(*columns).distinct())
    texts = entries.select("block", "text").distinct()

    signatures = _build_blocking_signatures(texts, workspace)
    distance_expr = f"levenshtein(text_a, text_b, {MAX_EDITS}) AS distance"
    text_pairs = (
        join_many_to_many(
            *(
                signatures.toDF("block", side, "signature")
                for side in ("text_a", "text_b")
            )
        )
        .filter("text_a < text_b")
        .selectExpr("block", "text_a", "text_b", distance_expr)
        .filter("distance >= 0")
        .distinct()
        .union(texts.selectExpr("block", "text", "text", "0"))
    )
    with_left_ids = join_many_to_many(
        workspace.save(text_pairs), entries.toDF("a", "text_a", "block")
    )
    return (
        join_many_to_many(with_left_ids, entries.toDF("b", "text_b", "block"))
        .filter("a < b OR a > b AND distance > 0")
        .groupBy(*to_aliased_columns(id_a="least(a, b)", id_b="greatest(a, b)"))
        .agg(*to_aliased_columns(distance="min(distance)"))
    )


def _build_blocking_signatures(texts: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``block``, ``text``, ``signature`` rows where near-duplicates share a signature."""
    large_blocks = workspace.save(
        texts.groupBy("block").count().filter(f"count > {_SMALL_BLOCK_THRESHOLD}")
    )
    small_block_texts = join_lookups(
        texts, Lookup(large_blocks, ["block"], "left_anti")
    )
    small_block_texts = small_block_texts.selectExpr("block", "text", "0L AS signature")
    if large_blocks.isEmpty():
        return small_block_texts

    large_block_texts = join_lookups(
        texts, Lookup(large_blocks, ["block"], "left_semi")
    )
    large_block_texts = large_block_texts.repartition(
        get_shuffle_partitions(texts.sparkSession), "text"
    )
    signatures = workspace.save(
        _build_deletion_signatures(large_block_texts).union(
            _build_segment_signatures(large_block_texts)
        )
    )
    # Nearly all signatures are unique to one string. Finding the shared ones shuffles only hashes.
    shared_signatures = workspace.save(
        signatures.groupBy("signature")
        .agg(*to_aliased_columns(shared="min(xxhash64(text)) < max(xxhash64(text))"))
        .filter("shared")
    )
    return small_block_texts.unionByName(
        signatures.join(shared_signatures, "signature", "left_semi").distinct()
    )


def _build_deletion_signatures(texts: DataFrame) -> DataFrame:
    """Hash each string with positions i < j deleted. A position past the end deletes nothing."""
    deletion_variant = (
        "concat(left(text, i - 1), substr(text, i + 1, j - i - 1), substr(text, j + 1))"
    )
    return (
        texts.filter(f"length(text) <= {_SHORT_TEXT_LENGTH}")
        .selectExpr("*", "explode(sequence(1, length(text) + 1)) AS i")
        .selectExpr("*", "explode(sequence(i + 1, greatest(i, length(text)) + 1)) AS j")
        .selectExpr(
            "block", "text", f"xxhash64(block, {deletion_variant}) AS signature"
        )
    )


def _build_segment_signatures(texts: DataFrame) -> DataFrame:
    """Hash each string with segments i < j omitted, for each candidate match length ``size``."""
    omitted_segments = (
        record(i=str(i), j=str(j)) for i, j in combinations(range(_NUM_SEGMENTS), 2)
    )
    alignments = (
        record(size=f"length(text) - {length_diff}", moved=str(shift))
        for length_diff, shift in _LENGTH_DIFFS_AND_SHIFTS
    )
    boundary = f"int(({{}}) * bigint(size) DIV {_NUM_SEGMENTS})".format
    prefix = f"left(text, {boundary('i')})"
    middle = f"substr(text, {boundary('i + 1')} + 1 + moved, {boundary('j')} - {boundary('i + 1')})"
    suffix = f"right(text, size - {boundary('j + 1')})"
    signature_expr = (
        f"xxhash64(block, size, i, j, {prefix}, {middle}, {suffix}) AS signature"
    )
    return (
        texts.filter(f"length(text) > {_SHORT_TEXT_LENGTH - MAX_EDITS}")
        .selectExpr("*", inline_structs(alignments))
        .selectExpr("*", inline_structs(omitted_segments))
        .selectExpr("block", "text", signature_expr)
    )
