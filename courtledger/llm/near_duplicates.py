"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

1. Deduplicate: documents with identical shingle sets are mapped to a single set.
2. Prune: a set with too many shingles unique to it cannot reach the similarity threshold. Sampling
   a fixed fraction of the hash range proves this for most sets, so their texts are not read again.
3. Prefix filter: the remaining sets sort their shingles by ascending frequency, and similar sets
   must share a shingle in their prefixes. A shingle's anchor is the lowest id of any set containing
   it. Each set is assigned to the anchors of its prefix: usually one or two, regardless of size.
4. Join: each anchor's sets are joined in tiles of bounded size by ``skipping.find_similar_sets``.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from courtledger.functions.sql import to_aliased_columns, record, inline_structs
from courtledger.llm import arrays
from courtledger.llm.documents import (
    DOCUMENT_KEY,
    add_text_columns,
    select_one_per_key,
    split_by_bitmap,
    exclude_documents,
)
from courtledger.llm.skipping import SkippingIndex, find_similar_sets
from courtledger.operators.graphs import connected_components
from courtledger.operators.joins import Lookup, join_lookups, get_shuffle_partitions
from courtledger.scratch import Workspace, materialize
from courtledger.session import defaults

# Every step writes its result to a table, so its shuffle files can be deleted once it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_EDGES_PER_BATCH = 50_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Documents match if their Jaccard similarity is at least ``percent`` percent.

    Texts are split on ASCII whitespace, with A to Z lowercased. A shingle is ``width`` consecutive
    words, or all the words of a shorter text. ``tile_shingles`` and ``tile_sets`` are approximate
    limits on the shingles and sets in each block that a task joins; neither affects the result.
    """

    width: int = 5
    percent: int = 80
    tile_shingles: int = 250_000
    tile_sets: int = 256

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100.")


def _block_count_expr(rule: SimilarityConfig, condition: str = "true") -> str:
    """Return a SQL aggregate for the number of blocks needed by the sets matching ``condition``."""
    by_shingles = f"sum(if({condition}, n_shingles, 0)) / {rule.tile_shingles:d}"
    return f"int(ceil(greatest({by_shingles}, count_if({condition}) / {rule.tile_sets:d})))"


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    data, text_offsets = arrays.flatten_bytes(texts)
    data = data | ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(
        ord("a") - ord("A")
    )
    starts, stops = arrays.find_word_spans(
        arrays.non_whitespace_mask(data), text_offsets
    )
    word_hashes = arrays.hash_spans(data, starts, stops)
    shingles = arrays.hash_windows(word_hashes, width)
    return [
        (
            arrays.distinct(shingles[start : stop - width + 1])
            if stop - start >= width
            else arrays.hash_windows(word_hashes[start:stop], max(stop - start, 1))
        )
        for start, stop in pairwise(np.searchsorted(starts, text_offsets).tolist())
    ]


def _summarise_shingle_sets(texts: pa.Array, rule: SimilarityConfig) -> list[list]:
    """Return each set's size, fingerprint, and shingles in the lowest part of the hash range.

    The sampled fraction is 10 percentage points above the fraction of unique shingles at which a
    set is pruned.
    """
    max_hash = -(1 << 63) + ((1 << 64) - 1) * min(110 - rule.percent, 100) // 100
    shingle_sets = _build_shingle_sets(texts, rule.width)
    return [
        [len(shingles) for shingles in shingle_sets],
        [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        [
            shingles[: shingles.searchsorted(max_hash, "right")]
            for shingles in shingle_sets
        ],
    ]


def _assign_set_ids(summaries: DataFrame, workspace: Workspace) -> DataFrame:
    """Assign each ``row`` the ``set_id`` of its shingle set. Empty sets are not deduplicated."""
    duplicate_sets = workspace.save(
        summaries.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(*to_aliased_columns(set_id="min(row)", n_rows="count(*)"))
        .filter("n_rows > 1")
    )
    rows = join_lookups(
        summaries, Lookup(duplicate_sets, ["fingerprint"], "left"), spread_by=["row"]
    )
    return rows.selectExpr(
        "row", "key", "n_shingles", "coalesce(set_id, row) AS set_id"
    )


def _filter_candidate_sets(
    summaries: DataFrame, members: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return the sets that can still reach the threshold, based on their sampled shingles."""
    duplicates = members.filter("row != set_id").select("row")
    possible_duplicates, originals = split_by_bitmap(
        summaries.select("row", "low_shingles"), duplicates, "row"
    )
    unique_counts = (
        originals.union(
            possible_duplicates.join(duplicates.hint("merge"), "row", "left_anti")
        )
        .selectExpr("row", "explode(low_shingles) AS shingle")
        .groupBy("shingle")
        .agg(*to_aliased_columns(set_id="min(row)", holders="count(*)"))
        .filter("holders = 1")
        .groupBy("set_id")
        .agg(*to_aliased_columns(n_own="count(*)"))
    )
    return (
        members.filter("row = set_id AND n_shingles > 0")
        .join(unique_counts.hint("merge"), "set_id", "left")
        .filter(
            f"100 * (n_shingles - coalesce(n_own, 0)) >= {rule.percent} * n_shingles"
        )
        .select("key", "set_id", "n_shingles")
    )


def _sort_shingles_by_frequency(
    docs: DataFrame, candidates: DataFrame, rule: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return each set's shared ``shingles``, sorted by ascending frequency.

    ``places`` lists each anchor in the set's prefix with the position of its first occurrence.
    """
    texts = select_one_per_key(
        docs.select("doc_id", "text"), candidates.select("key", "set_id")
    )
    shingle_sets = add_text_columns(
        texts,
        lambda batch: [_build_shingle_sets(batch, rule.width)],
        "own array<bigint>",
    )
    postings = workspace.save(
        shingle_sets.selectExpr("set_id", "explode(own) AS shingle")
    )
    shared_shingles = workspace.save(
        postings.groupBy("shingle")
        .agg(*to_aliased_columns(holders="count(*)", anchor="min(set_id)"))
        .filter("holders > 1")
    )
    prefix_length = f"int(size(list) - ({rule.percent} * n_shingles + 99) div 100 + 1)"
    position = "n_shingles - size(shingles) + array_position(anchors, anchor) - 1"
    anchor_struct = record(anchor="anchor", position=position)
    return (
        join_lookups(
            postings, Lookup(shared_shingles, ["shingle"]), spread_by=["set_id"]
        )
        .groupBy("set_id")
        .agg(
            *to_aliased_columns(
                list="sort_array(collect_list(struct(holders, shingle, anchor)))"
            )
        )
        .join(candidates.drop("key").hint("merge"), "set_id")
        .filter(f"{prefix_length} > 0")
        .selectExpr(
            "*",
            "list.shingle AS shingles",
            f"slice(list.anchor, 1, {prefix_length}) AS anchors",
        )
        .selectExpr(
            "set_id",
            "n_shingles",
            "shingles",
            f"transform(array_distinct(anchors), anchor -> {anchor_struct}) AS places",
        )
    )


def _prepare_candidates(
    docs: DataFrame, rule: SimilarityConfig, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the row-to-set mapping, and the candidate sets with one row per set and anchor."""
    with Workspace(docs.sparkSession, "summaries") as step_workspace:
        summaries = step_workspace.save(
            add_text_columns(
                docs.selectExpr(f"{DOCUMENT_KEY} AS key", "text"),
                partial(_summarise_shingle_sets, rule=rule),
                "n_shingles bigint, fingerprint binary, low_shingles array<bigint>",
            ).selectExpr("monotonically_increasing_id() AS row", "* EXCEPT (text)")
        )
        members = workspace.save(_assign_set_ids(summaries, step_workspace))
        candidates = workspace.save(_filter_candidate_sets(summaries, members, rule))
    with Workspace(docs.sparkSession, "postings") as step_workspace:
        sorted_sets = workspace.save(
            _sort_shingles_by_frequency(docs, candidates, rule, step_workspace)
        )
    return members, sorted_sets.selectExpr("* EXCEPT (places)", "inline(places)")


def _find_tile_edges(
    rows: list[tuple], percent: int, spanning: bool
) -> Iterator[np.ndarray]:
    """Yield a tile's edges as arrays with three rows: source ids, destination ids and overlaps.

    If ``spanning`` is true, yield only the edges of a spanning forest.
    """
    _, set_ids, sizes, is_probe, elements = zip(*rows, strict=True)
    set_ids = np.array(set_ids)
    components = np.arange(len(rows))
    index = SkippingIndex(np.array(sizes), elements)
    for set_idx, matches, overlaps in find_similar_sets(
        index, np.flatnonzero(is_probe), percent
    ):
        if spanning:
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            first_indices = first_indices[matched_components != components[set_idx]]
            matches = matches[first_indices]
            overlaps = overlaps[first_indices]
            if len(matches):
                components[np.isin(components, matched_components)] = components[
                    set_idx
                ]
        if len(matches):
            yield np.stack(
                [np.full(len(matches), set_ids[set_idx]), set_ids[matches], overlaps]
            )


def _join_tiles(tiles: DataFrame, percent: int, spanning: bool) -> DataFrame:
    """Join each tile's ``probing`` sets to all its other sets, returning edges with overlaps."""

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            *other_columns, shingle_lists = batch.columns
            values, offsets = (
                shingle_lists.values.to_numpy(),
                shingle_lists.offsets.to_pylist(),
            )
            elements = (values[start:stop] for start, stop in pairwise(offsets))
            yield from zip(
                *(column.to_pylist() for column in other_columns), elements, strict=True
            )

    def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, tile_rows in groupby(iter_rows(batches), itemgetter(0)):
            # A set can be on both sides of the join. Its probe row sorts last, so that one is kept.
            distinct_sets = list({row[1]: row for row in tile_rows}.values())
            if len(distinct_sets) > 1:
                yield from _find_tile_edges(distinct_sets, percent, spanning)

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_names = ["src", "dst", "overlap"]
        buffer = []
        n_buffered = 0
        for edges in iter_edges(batches):
            buffer.append(edges)
            n_buffered += edges.shape[1]
            if n_buffered >= _EDGES_PER_BATCH:
                yield pa.record_batch(list(np.hstack(buffer)), names=column_names)
                buffer, n_buffered = [], 0
        if buffer:
            yield pa.record_batch(list(np.hstack(buffer)), names=column_names)

    return (
        tiles.repartition(get_shuffle_partitions(tiles.sparkSession), "tile")
        # Sort the most representative sets first, so that others can reuse their search results.
        .sortWithinPartitions("tile", "position", "set_id", "probing")
        .select("tile", "set_id", "n_shingles", "probing", "shingles")
        .mapInArrow(join_partition, "src bigint, dst bigint, overlap bigint")
    )


def _build_pending_tiles(
    places: DataFrame, rule: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Build tiles covering each anchor's candidate pairs, except pairs of two ``settled`` sets.

    The smaller set of a matching pair is always a core set: the anchor occurs early enough in it to
    allow a match with a set of the same size. Unsettled core sets therefore probe all sets, while
    other unsettled sets probe only settled core sets. Both sides are split into blocks, and a tile
    pairs one block from each side.
    """
    percent = rule.percent
    is_core = (
        f"({100 + percent} * (n_shingles - position) >= {2 * percent} * n_shingles)"
    )
    roles = inline_structs(
        [
            record(family="0", probing="true", applies=f"NOT settled AND {is_core}"),
            record(family="0", probing="false", applies="true"),
            record(
                family="1", probing="true", applies=f"NOT settled AND NOT {is_core}"
            ),
            record(family="1", probing="false", applies=f"settled AND {is_core}"),
        ]
    )
    sets_with_roles = places.selectExpr("*", roles).filter("applies")
    block_counts = to_aliased_columns(
        n_probing=_block_count_expr(rule, "probing"),
        n_probed=_block_count_expr(rule, "NOT probing"),
    )
    grid_sizes = workspace.save(
        sets_with_roles.groupBy("anchor", "family")
        .agg(*block_counts)
        .filter("n_probing > 0 AND n_probed > 0")
    )
    return (
        join_lookups(
            sets_with_roles,
            Lookup(grid_sizes, ["anchor", "family"]),
            spread_by=["set_id"],
        )
        .selectExpr(
            "*",
            "pmod(xxhash64(set_id), if(probing, n_probing, n_probed)) AS own",
            "explode(sequence(0, if(probing, n_probed, n_probing) - 1)) AS other",
        )
        .selectExpr(
            "*",
            "array(anchor, family, if(probing, own, other), if(probing, other, own)) AS tile",
        )
    )


def _find_components(
    places: DataFrame, rule: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Find each matched set's connected ``component`` without comparing all pairs of a large group.

    A skewed anchor is first split into blocks, and its most representative set, the centre, is
    replicated to each. Sets that end up connected to the centre are marked ``settled`` and do not
    need to be compared with each other.
    """
    anchor_aggs = to_aliased_columns(
        n_blocks=_block_count_expr(rule),
        centre="min(struct(position / n_shingles, set_id)).set_id",
    )
    skewed_anchors = workspace.save(
        places.groupBy("anchor").agg(*anchor_aggs).filter("n_blocks > 1")
    )
    hashed_block = "array(pmod(xxhash64(set_id), coalesce(n_blocks, 1)))"
    block_expr = f"explode(if(set_id = centre, sequence(0L, n_blocks - 1), {hashed_block})) AS block"
    tiles = (
        join_lookups(
            places, Lookup(skewed_anchors, ["anchor"], "left"), spread_by=["set_id"]
        )
        .selectExpr("*", block_expr)
        .selectExpr("*", "array(anchor, block) AS tile", "true AS probing")
    )
    edges = workspace.save(_join_tiles(tiles, rule.percent, spanning=True))
    components = connected_components(edges)
    if skewed_anchors.isEmpty():
        return components

    component_lookup = Lookup(
        components.toDF("centre", "centre_component"), ["centre"], "left"
    )
    centre_lookup = Lookup(
        workspace.save(join_lookups(skewed_anchors, component_lookup)), ["anchor"]
    )
    skewed_anchor_sets = workspace.save(
        join_lookups(places, centre_lookup, spread_by=["set_id"])
        .join(components.toDF("set_id", "component").hint("merge"), "set_id", "left")
        .selectExpr("*", "coalesce(component = centre_component, false) AS settled")
    )
    tiles = _build_pending_tiles(skewed_anchor_sets, rule, workspace)
    extra_edges = workspace.save(_join_tiles(tiles, rule.percent, spanning=True))
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(edges.union(extra_edges))
    )


def find_similar_pairs(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the set of each row of ``docs``.

    Pairs have ``set_a``, ``set_b`` and ``overlap``, with ``set_a < set_b``. Membership rows have
    ``doc_id``, ``set_id`` and ``n_shingles``; rows that share a set are duplicates. Set ids are
    only valid within one call. Nulls, empty texts and duplicate rows are handled as in
    ``find_duplicate_groups``.
    """
    spark = docs.sparkSession
    with defaults(spark, _SHUFFLE_CLEANUP_CONF), Workspace(spark, "pairs") as workspace:
        members, places = _prepare_candidates(docs, rule, workspace)
        tiles = _build_pending_tiles(
            places.selectExpr("*", "false AS settled"), rule, workspace
        )
        pairs = _join_tiles(tiles, rule.percent, spanning=False).selectExpr(
            "least(src, dst) AS set_a", "greatest(src, dst) AS set_b", "overlap"
        )
        membership = members.select("key.doc_id", "set_id", "n_shingles")
        return materialize(pairs.distinct(), "pairs"), materialize(
            membership, "members"
        )


def find_duplicate_groups(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row of ``docs`` to a group: its connected component in the similarity graph.

    Returns ``doc_id``, ``n_shingles``, the group's smallest id as ``component_id``, its row count
    as ``component_size``, the row's ``key``, and whether it is the ``first`` of its group.

    A text that is null or has no words has no shingles and forms a singleton group. Repeated rows
    are duplicates, while rows that share only an id are evaluated independently. Null ids sort
    last, so ``component_id`` is null only if all ids in the group are. Other columns are ignored.
    """
    spark = docs.sparkSession
    with defaults(spark, _SHUFFLE_CLEANUP_CONF), Workspace(
        spark, "groups"
    ) as workspace:
        members, places = _prepare_candidates(docs, rule, workspace)
        components = _find_components(places, rule, workspace).toDF(
            "set_id", "component"
        )
        rows = workspace.save(
            join_lookups(
                members, Lookup(components, ["set_id"], "left"), spread_by=["row"]
            ).selectExpr(
                "row", "key", "n_shingles", "coalesce(component, set_id) AS component"
            )
        )
        groups = workspace.save(
            rows.groupBy("component")
            .agg(
                *to_aliased_columns(
                    lowest="min(struct(key.doc_id IS NULL, key)).key", n_rows="count(*)"
                )
            )
            .filter("n_rows > 1")
        )
        grouped = join_lookups(
            rows, Lookup(groups, ["component"], "left"), spread_by=["row"]
        )
        result = grouped.selectExpr(
            "key.doc_id",
            "n_shingles",
            "coalesce(lowest, key).doc_id AS component_id",
            "coalesce(n_rows, 1) AS component_size",
            "key",
            "coalesce(lowest, key) = key AS first",
        )
        return materialize(result, "groups")


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row with the smallest id from each group, with all columns unchanged."""
    duplicates = find_duplicate_groups(docs, rule).filter("component_size > 1")
    keys = materialize(duplicates.select("key", "first").distinct(), "duplicates")
    return exclude_documents(docs, keys).union(
        select_one_per_key(docs, keys.filter("first").select("key"))
    )
