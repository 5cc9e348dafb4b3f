"""Detect documents that contain benchmark items, even when fragmented or reordered.

Words are lowercased alphanumeric runs, and a seed is an n-gram of ``min_match`` words. A single
corpus scan keeps only the spans whose seeds pass a fixed-size bitmap filter of benchmark seeds.
Joining on seeds produces candidate document-item pairs, which are scored by greedy string tiling.
This supports benchmarks of any size without shuffling document text. Candidate items are grouped
into bounded blocks, so a document quoting a whole benchmark is not copied and searched per item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtledger.functions.sql import to_aliased_columns
from courtledger.llm import arrays
from courtledger.llm.documents import (
    DOCUMENT_KEY,
    annotate_documents,
    add_text_columns,
    exclude_documents,
)
from courtledger.llm.tiling import SeedIndex
from courtledger.operators.joins import Lookup, join_lookups
from courtledger.scratch import Workspace, materialize

_BITMAP_SIZE = 1 << 20
_ITEMS_PER_BLOCK = 1024

_LEAK_SCHEMA = (
    "key struct<doc_id: bigint, text_hash: bigint>, item_id bigint, coverage double, "
    "tiles array<struct<doc_word: int, item_word: int, length: int>>"
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Leak thresholds: tiles of at least ``min_match`` words must cover ``percent`` of an item."""

    min_match: int = 5
    percent: int = 50

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "min_match must be positive, and percent between 1 and 100."
            )


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise texts and return the word hashes and row offsets."""
    non_ascii_separators = r"[^\x00-\x7F\pL\pN\pM]"
    normalised = pc.utf8_lower(
        pc.replace_substring_regex(texts, non_ascii_separators, " ")
    )
    data, byte_offsets = arrays.flatten_bytes(normalised)
    in_word = data >= 0x80
    for first, last in ("az", "09"):
        in_word |= (data >= ord(first)) & (data <= ord(last))
    starts, stops = arrays.find_word_spans(in_word, byte_offsets)
    return arrays.hash_spans(data, starts, stops), np.searchsorted(starts, byte_offsets)


def _hash_words_and_seeds(texts: pa.Array, width: int) -> list[pa.Array]:
    words, offsets = _words(texts)
    starts = arrays.concat_ranges(offsets[:-1], offsets[1:] - width + 1)
    seeds = arrays.hash_windows(words, width)[starts]
    return [
        arrays.to_list_array(words, offsets),
        arrays.to_list_array(seeds, np.searchsorted(starts, offsets)),
    ]


def _extract_candidate_spans(
    texts: pa.Array, width: int, bitmap: np.ndarray
) -> list[pa.Array]:
    """Return each text's seeds that pass the bitmap filter, with their words and word positions."""
    words, offsets = _words(texts)
    seeds = arrays.hash_windows(words, width)
    hits = np.flatnonzero(
        (bitmap[(seeds >> 6) & (len(bitmap) - 1)] >> (seeds & 63)) & 1
    )
    hits = hits[hits + width <= offsets[np.searchsorted(offsets, hits, "right")]]
    covered = arrays.distinct(arrays.concat_ranges(hits, hits + width))
    covered_offsets = np.searchsorted(covered, offsets)
    return [
        arrays.to_list_array(seeds[hits], np.searchsorted(hits, offsets)),
        arrays.to_list_array(words[covered], covered_offsets),
        arrays.to_list_array(
            covered - offsets[arrays.offsets_to_row_indices(covered_offsets)],
            covered_offsets,
        ),
    ]


def _build_seed_bitmap(items: DataFrame) -> np.ndarray:
    cells = (
        items.selectExpr("explode(seeds) AS seed")
        .groupBy(*to_aliased_columns(cell=f"pmod(seed >> 6, {_BITMAP_SIZE})"))
        .agg(*to_aliased_columns(bits="bit_or(shiftleft(1L, int(seed & 63)))"))
        .toArrow()
    )
    bitmap = np.zeros(_BITMAP_SIZE, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap


def _select_blocking_seeds(
    items: DataFrame, rule: ContaminationConfig, workspace: Workspace
) -> DataFrame:
    """Select ``(item, seed)`` blocking keys so that every leak of an item contains at least one.

    An item's most frequent seeds, such as those from a question template, are dropped if they
    cannot reach the coverage threshold alone. They would generate too many candidate pairs.
    """
    occurrences = items.selectExpr("item", "posexplode(seeds) AS (position, seed)")
    seed_counts = workspace.save(
        occurrences.groupBy("seed").agg(*to_aliased_columns(uses="count(*)"))
    )
    width = rule.min_match
    max_frequency_per_word = f"""transform(
        sequence(1, size(uses) + {width - 1}),
        word -> array_max(slice(uses, greatest(word - {width - 1}, 1), least(word, {width}))))"""
    min_covered_words = (
        f"int((bigint(size(uses) + {width - 1}) * {rule.percent} + 99) div 100)"
    )
    cutoff = (
        f"element_at(sort_array({max_frequency_per_word}, false), {min_covered_words})"
    )
    blocking_seeds = "array_distinct(filter(seeds, (seed, i) -> uses[i] <= level))"
    return (
        join_lookups(occurrences, Lookup(seed_counts, ["seed"]), spread_by=["item"])
        .groupBy("item")
        .agg(
            *to_aliased_columns(
                places="sort_array(collect_list(struct(position, seed, uses)))"
            )
        )
        .selectExpr("item", "places.seed AS seeds", "places.uses AS uses")
        # Use a generator so the frequency cutoff is evaluated once per item instead of per seed.
        .selectExpr("*", f"explode(array({cutoff})) AS level")
        .selectExpr("item", f"explode({blocking_seeds}) AS seed")
    )


def _build_item_blocks(
    candidate_pairs: DataFrame, items: DataFrame, workspace: Workspace
) -> DataFrame:
    """Group the candidate ``items`` of each document ``key`` into bounded blocks, one per row."""
    block = f"row_number() OVER (PARTITION BY key ORDER BY item) div {_ITEMS_PER_BLOCK} AS block"
    pairs = workspace.save(
        candidate_pairs.select("key", "item").distinct().selectExpr("*", block)
    )
    return (
        join_lookups(pairs, Lookup(items.drop("seeds"), ["item"]))
        .groupBy("key", "block")
        .agg(*to_aliased_columns(items="collect_list(struct(item_id, item_words))"))
    )


def _find_leaks_in_block(
    block: pa.StructScalar, rule: ContaminationConfig
) -> Iterator[dict]:
    """Yield a leak record for each item in the block that meets the coverage threshold."""
    words, positions = (
        block[name].values.to_numpy() for name in ("words", "positions")
    )
    seed_index = SeedIndex(words, positions, rule.min_match)
    key = block["key"].as_py()
    for item in block["items"].values:
        item_words = item["item_words"].values.to_numpy()
        tiles = seed_index.tiles(item_words)
        n_covered = sum(tile.length for tile in tiles)
        if 100 * n_covered >= rule.percent * len(item_words):
            yield {
                "key": key,
                "item_id": item["item_id"].as_py(),
                "coverage": n_covered / len(item_words),
                "tiles": sorted(
                    (tile.in_text, tile.in_pattern, tile.length) for tile in tiles
                ),
            }


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per document and leaked item. ``benchmark`` needs ``item_id`` and ``text``.

    Output columns are the document ``key``, ``item_id``, ``coverage`` (fraction of the item's words
    matched) and ``tiles`` (zero-based word offsets in the document and the item, plus length).

    Null texts, and texts or items shorter than ``min_match`` words, never match. Null ids are
    preserved. Duplicate documents and duplicate items produce a single row.
    """
    schema = StructType.fromDDL(_LEAK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaks = [
                leak
                for block in batch.to_struct_array()
                for leak in _find_leaks_in_block(block, rule)
            ]
            yield pa.RecordBatch.from_pylist(leaks, arrow_schema)

    with Workspace(docs.sparkSession, "leaks") as workspace:
        items = workspace.save(
            add_text_columns(
                benchmark.selectExpr("bigint(item_id) AS item_id", "text").distinct(),
                partial(_hash_words_and_seeds, width=rule.min_match),
                "item_words array<bigint>, seeds array<bigint>",
            ).selectExpr("monotonically_increasing_id() AS item", "* EXCEPT (text)")
        )
        candidate_docs = workspace.save(
            add_text_columns(
                docs.selectExpr(f"{DOCUMENT_KEY} AS key", "text"),
                partial(
                    _extract_candidate_spans,
                    width=rule.min_match,
                    bitmap=_build_seed_bitmap(items),
                ),
                "seeds array<bigint>, words array<bigint>, positions array<int>",
            )
            .where("size(seeds) > 0")
            .drop("text")
            .dropDuplicates(["key"])
        )
        doc_seeds = candidate_docs.selectExpr(
            "key", "explode(array_distinct(seeds)) AS seed"
        )
        seed_lookup = Lookup(
            workspace.save(_select_blocking_seeds(items, rule, workspace)), ["seed"]
        )
        candidate_pairs = join_lookups(doc_seeds, seed_lookup, spread_by=["key"])
        blocks = workspace.save(_build_item_blocks(candidate_pairs, items, workspace))
        with_words = join_lookups(
            blocks, Lookup(candidate_docs.drop("seeds"), ["key"]), spread_by=["block"]
        )
        return materialize(with_words.mapInArrow(tile_batches, schema), "leaks")


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add a ``contaminated`` flag and the leaked item count, ``n_items``, to every row.

    ``item_id``, ``coverage`` and ``tiles`` describe the highest-coverage item, with ties broken by
    lowest id. They are null, 0 and null for clean rows. See ``find_leaks`` for edge cases.
    """
    leak_summary = (
        find_leaks(docs, benchmark, rule)
        .groupBy("key")
        .agg(
            *to_aliased_columns(
                n_items="count(*)",
                best="min(struct(-coverage AS negated, item_id, tiles))",
            )
        )
        .selectExpr(
            "key", "n_items", "best.item_id", "-best.negated AS coverage", "best.tiles"
        )
    )
    return annotate_documents(docs, materialize(leak_summary, "leaks")).withColumns(
        {
            "contaminated": F.expr("n_items IS NOT NULL"),
            "n_items": F.expr("coalesce(n_items, 0)"),
            "coverage": F.expr("coalesce(coverage, 0)"),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop documents that contain a leaked benchmark item, leaving all columns unchanged."""
    return exclude_documents(docs, find_leaks(docs, benchmark, rule))
