"""A linear toxicity classifier on naive-Bayes-scaled n-grams (Wang and Manning, 2012).

Features are hashed character n-grams within words, so inflections and compounds of an insult share
them. Each is scaled by its naive Bayes log-count ratio, so the regularised logistic regression
preserves discriminative n-grams and shrinks the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from courtledger.functions.sql import to_aliased_columns
from courtledger.llm.arrays import (
    SPACE,
    to_list_array,
    to_normalised_code_points,
    iter_chunks,
)
from courtledger.llm.documents import add_text_columns, deduplicate_examples
from courtledger.scratch import Workspace

THRESHOLD = 0.3

_BUCKET_BITS = 22
_BUCKETS = 1 << _BUCKET_BITS

# The 32-bit FNV prime is the rolling hash base; the 32-bit golden ratio mixes hashes into buckets.
_ROLL = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)

_PRIOR_TEXTS = 4
_CHI_SQUARE_THRESHOLD = 10.83
_MIN_FEATURES = 100

# A feature is the square root of an n-gram's occurrences per 1,000 characters. Adding 200
# characters to each text's length prevents one word from dominating a very short text.
_PER_CHARACTERS, _EXTRA_CHARACTERS = 1000, 200


def _hash_ngrams(
    texts: pa.Array, orders: Sequence[int], bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's row and bucket packed into one integer, and each text's length."""
    code_points, offsets = to_normalised_code_points(texts, padding=1)
    hashes = code_points
    in_word = np.ones(len(code_points), bool)
    packed = []
    for order in range(2, max(orders) + 1):
        hashes = hashes[:-1] * _ROLL + code_points[order - 1 :]
        in_word = in_word[:-1]
        if order > 2:
            in_word = in_word & (code_points[order - 2 : -1] != SPACE)
        if order in orders:
            buckets = ((hashes + np.uint32(order)) * _SPREAD) >> (32 - _BUCKET_BITS)
            starts = np.flatnonzero(
                in_word if bucket_mask is None else in_word & bucket_mask[buckets]
            )
            rows = np.repeat(
                np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
            )
            packed.append(rows << _BUCKET_BITS | buckets[starts])
    return np.concatenate(packed), np.diff(offsets)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: sorted hash ``buckets`` with log-count ``ratios`` and ``weights``."""

    orders: Sequence[int]
    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each non-zero feature's row, index and scaled value, sorted by row and index."""
        bucket_mask = np.zeros(_BUCKETS, bool)
        bucket_mask[self.buckets] = True
        packed, lengths = _hash_ngrams(texts, self.orders, bucket_mask)
        packed, counts = np.unique(packed, return_counts=True)
        rows = packed >> _BUCKET_BITS
        indices = np.searchsorted(self.buckets, packed % _BUCKETS)
        density = counts * _PER_CHARACTERS / (lengths[rows] + _EXTRA_CHARACTERS)
        return rows, indices, np.sqrt(density) * self.ratios[indices]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        rows, indices, values = self.features(texts)
        margins = (
            np.bincount(rows, values * self.weights[indices], len(texts))
            + self.intercept
        )
        return np.exp(-np.logaddexp(0, -margins))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], orders: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Count n-grams per bucket in a partition's clean and toxic texts.

    Term frequency is sublinear: a text contributes 1 + floor(log2(occurrences)) per n-gram (after
    Rennie et al., 2003), so repetition adds evidence but no single text dominates the counts.
    """
    counts = np.zeros((2, _BUCKETS), np.int32)
    for batch in batches:
        for label in (0, 1):
            for texts in iter_chunks(
                batch["text"].filter(batch["label"].to_numpy() == label)
            ):
                packed, term_freqs = np.unique(
                    _hash_ngrams(texts, orders)[0], return_counts=True
                )
                _, sublinear_tf = np.frexp(term_freqs)
                np.add.at(counts[label], packed % _BUCKETS, sublinear_tf)
    used = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"bucket": used, "clean": counts[0, used], "toxic": counts[1, used]}
    )


def _compute_log_count_ratios(
    counts: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select buckets by chi-square score and return them with their log-count ratios."""
    clean, toxic = counts.selectExpr("sum(clean)", "sum(toxic)").first()
    if not clean or not toxic:
        return np.empty(0, np.int64), np.empty(0)
    # Split the prior in proportion to the class totals, so an unseen n-gram has a log ratio of 0.
    toxic_share = f"{toxic / (clean + toxic)!r}D"
    ratio = (
        f"ln((toxic + {_PRIOR_TEXTS} * {toxic_share}) / {toxic}D)"
        f" - ln((clean + {_PRIOR_TEXTS} * (1 - {toxic_share})) / {clean}D)"
    )
    chi_square = (
        f"pow(toxic - (clean + toxic) * {toxic_share}, 2)"
        f" / ((clean + toxic + {_PRIOR_TEXTS}) * {toxic_share} * (1 - {toxic_share}))"
    )
    top_features = (
        counts.select("bucket", *to_aliased_columns(ratio=ratio, chi_square=chi_square))
        .orderBy(F.desc("chi_square"), "bucket")
        .limit(max_features)
        .toArrow()
    )
    n_significant = int(
        (top_features["chi_square"].to_numpy() > _CHI_SQUARE_THRESHOLD).sum()
    )
    selected = top_features[: max(n_significant, _MIN_FEATURES)].sort_by("bucket")
    return selected["bucket"].to_numpy(), selected["ratio"].to_numpy()


def _build_feature_vectors(examples: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each example's ``label`` and its ``features`` as a Spark ML sparse vector."""
    fields = list(to_arrow_type(VectorUDT()))

    def vectorize(texts: pa.Array) -> pa.Array:
        rows, indices, values = model.features(texts)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        sparse_type = np.zeros(len(texts), np.int8)
        size = np.full(len(texts), len(model.buckets), np.int32)
        parts = (
            sparse_type,
            size,
            to_list_array(indices, offsets),
            to_list_array(values, offsets),
        )
        arrays = [
            pa.array(part, field.type)
            for part, field in zip(parts, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = pa.concat_arrays(
                [vectorize(texts) for texts in iter_chunks(batch["text"])]
            )
            yield pa.record_batch({"label": batch["label"], "features": features})

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return examples.mapInArrow(vectorize_batches, schema)


def fit_toxicity(
    examples: DataFrame,
    orders: Sequence[int] = (4, 6, 8),
    max_features: int = 50_000,
    penalty: float = 1.0,
    max_iterations: int = 40,
) -> ToxicityModel:
    """Fit a classifier on the full ``text`` and binary (0 or 1) ``label`` of all examples.

    ``orders`` lists the n-gram lengths, each at least 3, counting the spaces around a word. At most
    ``max_features`` features are kept, which bounds the model size. ``penalty`` is the L2
    regularisation strength relative to the summed log loss.

    Invalid and null labels are ignored, null text is treated as empty, and examples are
    deduplicated. If either class contains no letters, every text scores the smoothed fraction of
    toxic examples. With no examples the score is 0.1, so nothing is rejected.
    """
    with Workspace(examples.sparkSession, "toxicity") as workspace:
        sanitised = examples.selectExpr("make_valid_utf8(text) AS text", "label")
        examples = workspace.save(deduplicate_examples(sanitised))
        n_texts, n_toxic = examples.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        counts = workspace.save(
            examples.mapInArrow(
                partial(_count_ngrams, orders=orders),
                "bucket bigint, clean int, toxic int",
            )
            .groupBy("bucket")
            .agg(*to_aliased_columns(clean="sum(clean)", toxic="sum(toxic)"))
        )
        buckets, ratios = _compute_log_count_ratios(counts, max_features)
        prior_log_odds = math.log((n_toxic + 0.1) / (n_texts - n_toxic + 0.9))
        model = ToxicityModel(
            orders, buckets, ratios, np.zeros(len(buckets)), prior_log_odds
        )
        if not len(buckets):
            return model
        # Standardising the features would undo the log-count ratio scaling.
        regression = LogisticRegression(
            regParam=penalty / n_texts,
            standardization=False,
            maxIter=max_iterations,
            tol=1e-4,
        ).fit(workspace.save(_build_feature_vectors(examples, model).hint("rebalance")))
    return replace(
        model, weights=regression.coefficients.toArray(), intercept=regression.intercept
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add each full text's toxicity probability as ``score``, without a shuffle.

    ``predicted`` is 1 if the score is at least ``threshold``, otherwise 0. Null or empty text has
    no features, so its score depends only on the intercept. Rows are scored independently, so
    duplicates get identical results.
    """
    scored = add_text_columns(
        docs, lambda texts: [model.probabilities(texts)], "score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    scored = score_toxicity(
        docs.selectExpr("text", "struct(*) AS original"), model, threshold
    )
    return scored.where("predicted = 0").select("original.*")
