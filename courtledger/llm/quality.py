"""Document quality scoring with attention-based multiple-instance learning.

Labels apply to whole documents, but quality problems are often confined to one section, so each
document is modelled as a bag of passages. Each passage is encoded, gated attention learns from the
document labels which passages matter, and the attention-weighted encoding is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.llm import arrays
from courtledger.llm.attention import AttentionNetwork, train
from courtledger.llm.documents import add_text_columns, deduplicate_examples
from courtledger.scratch import Workspace

THRESHOLD = 0.3

_MAX_WORD_LENGTH = 16
_WORD_BUCKETS = 32

# Added to each standard deviation, so that standardising does not amplify near-constant features.
_SCALE_FLOOR = 0.1


def _build_byte_classes() -> np.ndarray:
    """Build a lookup table from byte value to character class.

    Lowercase letters, uppercase letters, digits, non-ASCII bytes and two ranges of control
    characters each form one class. Every other ASCII character has its own.
    """
    classes = np.arange(256)
    for first, last in ("az", "AZ", "09", "\x80\xff", "\x00\x08", "\x0b\x1f"):
        classes[ord(first) : ord(last) + 1] = ord(first)
    return np.unique(classes, return_inverse=True)[1]


_BYTE_CLASSES = _build_byte_classes()
_N_CLASSES = int(_BYTE_CLASSES.max()) + 1
N_FEATURES = _N_CLASSES + _MAX_WORD_LENGTH + _WORD_BUCKETS + 4


@dataclass(frozen=True)
class PassageFeatures:
    """Passage features for a batch of texts.

    ``features`` has one row per passage, ``bounds`` holds the texts' row offsets into it, and
    ``cuts`` holds the passages' byte offsets.
    """

    features: np.ndarray
    bounds: np.ndarray
    cuts: np.ndarray


def _compute_histograms(
    row_indices: np.ndarray, values: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    counts = np.bincount(row_indices * n_bins + values, minlength=n_rows * n_bins)
    return counts.reshape(n_rows, n_bins)


def _repeated_hash_mask(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that already occurred earlier in the same group."""
    codes = pa.array(hashes + group_ids).dictionary_encode().indices.to_numpy()
    return ~arrays.run_start_mask(np.maximum.accumulate(codes))


def extract_passage_features(texts: pa.Array, passage_bytes: int) -> PassageFeatures:
    """Split each text evenly into passages of at most ``passage_bytes`` and compute their features.

    Every text has at least one passage. Features are based on the relative frequencies of character
    classes, word lengths, hashed words and repetitions.
    """
    data, text_offsets = arrays.flatten_bytes(texts)
    text_sizes = np.diff(text_offsets)
    passage_counts = np.maximum(-(-text_sizes // passage_bytes), 1)
    bag_offsets = arrays.lengths_to_offsets(passage_counts)
    passage_to_text = arrays.offsets_to_row_indices(bag_offsets)
    n_passages = bag_offsets[-1]
    relative_offsets = (
        (np.arange(n_passages) - bag_offsets[passage_to_text])
        * text_sizes[passage_to_text]
        // passage_counts[passage_to_text]
    )
    byte_offsets = np.append(
        text_offsets[passage_to_text] + relative_offsets, len(data)
    )
    char_counts = _compute_histograms(
        arrays.offsets_to_row_indices(byte_offsets),
        _BYTE_CLASSES[data],
        n_passages,
        _N_CLASSES,
    )

    starts, stops = arrays.find_word_spans(
        arrays.non_whitespace_mask(data), text_offsets
    )
    word_hashes = arrays.hash_spans(data, starts, stops)
    word_offsets = np.searchsorted(starts, byte_offsets)
    word_to_passage = arrays.offsets_to_row_indices(word_offsets)
    word_to_text = passage_to_text[word_to_passage]
    adjacent_repeats = 1 + np.flatnonzero(
        (word_hashes[1:] == word_hashes[:-1]) & (word_to_text[1:] == word_to_text[:-1])
    )
    trigram_starts = np.flatnonzero(word_to_text[2:] == word_to_text[:-2])
    repeated_trigrams = trigram_starts[
        _repeated_hash_mask(
            arrays.hash_windows(word_hashes, 3)[trigram_starts],
            word_to_text[trigram_starts],
        )
    ]
    repetitions = (
        adjacent_repeats,
        repeated_trigrams,
        _repeated_hash_mask(word_hashes, word_to_passage),
    )
    word_features = [
        _compute_histograms(
            word_to_passage,
            np.minimum(stops - starts, _MAX_WORD_LENGTH) - 1,
            n_passages,
            _MAX_WORD_LENGTH,
        ),
        _compute_histograms(
            word_to_passage, word_hashes % _WORD_BUCKETS, n_passages, _WORD_BUCKETS
        ),
        *(
            np.bincount(word_to_passage[repeats], minlength=n_passages)
            for repeats in repetitions
        ),
    ]
    n_bytes = np.diff(byte_offsets)[:, None]
    n_words = np.diff(word_offsets)[:, None]
    ratios = [
        char_counts / np.maximum(n_bytes, 1),
        np.column_stack(word_features) / np.maximum(n_words, 1),
        n_bytes / passage_bytes,
    ]
    return PassageFeatures(
        np.sqrt(np.hstack(ratios), dtype=np.float32), bag_offsets, byte_offsets
    )


@dataclass(frozen=True)
class QualityModel:
    """A trained network, with the mean (``centre``) and scale (``spread``) to standardise input."""

    passage_bytes: int
    centre: np.ndarray
    spread: np.ndarray
    network: AttentionNetwork

    def judge(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's score, passage count, and top passage's start, stop and attention."""
        passages = extract_passage_features(texts, self.passage_bytes)
        bag_offsets = passages.bounds
        byte_offsets = passages.cuts
        result = self.network.forward(
            (passages.features - self.centre) / self.spread, bag_offsets
        )
        top_passages = np.lexsort(
            (-result.attention, arrays.offsets_to_row_indices(bag_offsets))
        )[bag_offsets[:-1]]
        text_starts = byte_offsets[bag_offsets[:-1]]
        span = (
            byte_offsets[top_passages] - text_starts,
            byte_offsets[top_passages + 1] - text_starts,
        )
        return [
            result.probability,
            np.diff(bag_offsets),
            *span,
            result.attention[top_passages],
        ]


def _sample_examples(examples: DataFrame, max_texts: int, max_bytes: int) -> DataFrame:
    """Sample whole examples in hash order (``lot``), up to ``max_texts`` and ``max_bytes``."""
    hashed = examples.selectExpr(
        "*", "xxhash64(text, label) AS lot", "octet_length(text) AS size"
    )
    eligible = hashed.filter(f"size <= {max_bytes:d}")
    candidates = (
        eligible.select("lot", "size").orderBy("lot").limit(max_texts).toArrow()
    )
    sampled_hashes = candidates["lot"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy()) <= max_bytes
    ]
    return (
        eligible.filter(F.col("lot") <= int(sampled_hashes[-1]))
        if len(sampled_hashes)
        else eligible
    )


def fit_quality(
    examples: DataFrame,
    passage_bytes: int = 384,
    max_texts: int = 20_000,
    max_bytes: int = 32 << 20,
    width: int = 32,
    steps: int = 800,
    seed: int = 0,
) -> QualityModel:
    """Train a quality model on examples with a ``text`` and a ``label``, 1 for good and 0 for poor.

    The network is fitted on a deterministic random sample of at most ``max_texts`` whole texts,
    totalling at most ``max_bytes``. Null and other labels are ignored, null texts are treated as
    empty, and examples are deduplicated. With no examples, every text scores 0.5.
    """

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        passages = extract_passage_features(texts, passage_bytes)
        return [
            arrays.to_binary_array(
                passages.features.ravel(), passages.bounds * N_FEATURES
            )
        ]

    with Workspace(examples.sparkSession, "quality") as workspace:
        sample = _sample_examples(
            workspace.save(deduplicate_examples(examples)), max_texts, max_bytes
        )
        with_features = add_text_columns(sample, extract_features, "features binary")
        bags = with_features.select("lot", "label", "features").toArrow().sort_by("lot")
    data, offsets = arrays.flatten_bytes(bags["features"].combine_chunks())
    x = data.view(np.float32).reshape(-1, N_FEATURES)
    mean = np.zeros(N_FEATURES)
    scale = np.ones(N_FEATURES)
    if len(x):
        mean = x.mean(axis=0)
        scale = x.std(axis=0) + _SCALE_FLOOR
    offsets = offsets // (N_FEATURES * x.itemsize)
    labels = bags["label"].to_numpy()
    network = train((x - mean) / scale, offsets, labels, width, steps, seed)
    return QualityModel(passage_bytes, mean, scale, network)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability that each document is of good quality, without a shuffle.

    ``predicted`` is 1 if the score is at least ``threshold``, else 0. ``n_passages`` is the passage
    count. The passage with the highest attention (the first on a tie) has the byte range
    [``focus_start``, ``focus_stop``) and the weight ``focus_weight``. A null or empty text counts
    as one empty passage. Rows are scored independently, so duplicates get identical results.
    """
    focus_schema = "focus_start bigint, focus_stop bigint, focus_weight double"
    scored = add_text_columns(
        docs, model.judge, f"score double, n_passages bigint, {focus_schema}"
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
