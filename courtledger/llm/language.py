"""Language identification by interpolated Kneser-Ney character models (Chen and Goodman, 1999).

Spark counts the character n-grams of all training texts to build one unpruned model per language.
Models are stored as sorted hash arrays if they fit in memory, and as tables otherwise. Each text is
assigned the language with the lowest cross-entropy in bits per character. A text is rejected if its
cross-entropy is unusually high even under the best model.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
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
from courtledger.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    hash_rows,
    to_normalised_code_points,
    iter_chunks,
    concat_ranges,
    sliding_windows,
)
from courtledger.llm.documents import add_text_columns, join_documents
from courtledger.operators.joins import Lookup, join_lookups
from courtledger.scratch import Workspace, materialize

UNDETERMINED = "und"

# Hold out 10% of the texts for calibration. Hashing the text keeps duplicates in the same split.
_HOLDOUT_CONDITION = "pmod(xxhash64(text), 10) = 0"
_MIN_CALIBRATION_TEXTS = 20

_UNIFORM_CHAR_PROBABILITY = 1 / (sys.maxunicode + 1)
_DEFAULT_DISCOUNT = 0.75

_TEXT_KEY = "unhex(sha2(coalesce(text, ''), 256))"

# Builds output columns from the cross-entropies, lengths and has-letter flags of a batch of texts.
DecisionFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], Sequence]


@dataclass(frozen=True)
class HashArray:
    """A map from sorted 64-bit hashes to numbers."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class KneserNey:
    """Discounted n-gram probabilities and context backoff weights for each order, from 1 up."""

    levels: list[tuple[HashArray, HashArray]]

    @classmethod
    def estimate(cls, grams: np.ndarray, counts: np.ndarray) -> KneserNey:
        """Estimate a model from the distinct highest-order n-grams, each a row of code points."""
        levels = []
        while grams.size:
            n1, n2 = (counts == 1).sum(), (counts == 2).sum()
            discount = n1 / (n1 + 2 * n2) if n1 and n2 else _DEFAULT_DISCOUNT
            contexts, context_ids = np.unique(
                hash_rows(grams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            keys, sort_indices = np.unique(hash_rows(grams), return_index=True)
            discounted_probs = HashArray(
                keys, ((counts - discount) / totals[context_ids])[sort_indices]
            )
            backoff_weights = HashArray(
                contexts, discount * np.bincount(context_ids) / totals
            )
            levels.insert(0, (discounted_probs, backoff_weights))
            # Lower orders use continuation counts: the number of distinct preceding characters.
            suffixes = grams[:, 1:]
            _, first_indices, counts = np.unique(
                hash_rows(suffixes), return_index=True, return_counts=True
            )
            grams = suffixes[first_indices]
        return cls(levels)

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        probs = np.full(len(grams), _UNIFORM_CHAR_PROBABILITY)
        for order, (discounted_probs, backoff_weights) in enumerate(self.levels, 1):
            suffixes = grams[:, -order:]
            backoff_probs = (
                backoff_weights.get(hash_rows(suffixes[:, :-1]), 1.0) * probs
            )
            probs = discounted_probs.get(hash_rows(suffixes), 0.0) + backoff_probs
        return probs


@dataclass(frozen=True, eq=False)
class ModelTables:
    """Table-backed ``KneserNey`` models for all languages, kept until the application ends.

    Each level has an n-gram table and a context table, with ``figures`` keyed by language index.
    Tasks keep the surprisal of ``common`` n-grams in memory; all others are looked up with a join.
    """

    n_languages: int
    levels: list[tuple[DataFrame, DataFrame]]
    common: DataFrame

    @classmethod
    def estimate(
        cls, counts: DataFrame, languages: list[str], order: int, max_grams: int
    ) -> ModelTables:
        """Estimate the models from the count ``n`` per ``lang`` and highest-order ``gram``."""
        workspace = Workspace(counts.sparkSession, "language-models")
        levels = []
        ranked = (
            counts.groupBy("gram")
            .agg(*to_aliased_columns(n="sum(n)"))
            .orderBy(F.desc("n"), "gram")
        )
        common_grams = workspace.save(
            ranked.limit(max_grams // len(languages)).select("gram")
        )
        language_index = (
            F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
        )
        counts = counts.withColumn("lang", language_index)
        n1, n2 = "count_if(n = 1)", "count_if(n = 2)"
        estimated_discount = f"{n1} / ({n1} + 2 * {n2})"
        discount = (
            f"if({n1} > 0 AND {n2} > 0, {estimated_discount}, {_DEFAULT_DISCOUNT}D)"
        )

        def save_lookup_table(df: DataFrame, key: str, value_expr: str) -> DataFrame:
            map_expr = f"map_from_entries(collect_list(struct(lang, {value_expr})))"
            return workspace.save(
                df.groupBy(key).agg(*to_aliased_columns(figures=map_expr))
            )

        for length in range(order, 0, -1):
            discounts = counts.groupBy("lang").agg(
                *to_aliased_columns(discount=discount)
            )
            grams = counts.join(F.broadcast(discounts), "lang")
            contexts = grams.groupBy(
                "lang", *to_aliased_columns(context=f"left(gram, {length - 1})")
            ).agg(*to_aliased_columns(total="sum(n)", spare="max(discount) * count(*)"))
            discounted_counts = save_lookup_table(grams, "gram", "n - discount")
            levels.insert(
                0,
                (
                    discounted_counts,
                    save_lookup_table(contexts, "context", "struct(total, spare)"),
                ),
            )
            suffixes = counts.selectExpr("lang", "substr(gram, 2) AS gram")
            counts = suffixes.groupBy("lang", "gram").agg(
                *to_aliased_columns(n="count(*)")
            )
        return cls(len(languages), levels, common_grams)

    def bits(self, grams: DataFrame, workspace: Workspace) -> DataFrame:
        """Return the per-language surprisal, in ``bits``, of each ``gram``'s last character."""
        probs = grams.selectExpr(
            "gram",
            f"array_repeat({_UNIFORM_CHAR_PROBABILITY!r}D, {self.n_languages}) p",
        )
        interpolation_expr = (
            "(coalesce(own[i], 0D) + seen[i].spare * lower) / seen[i].total"
        )
        for length, (discounted_counts, contexts) in enumerate(self.levels, 1):
            suffix = f"right(gram, {length})"
            joined = join_lookups(
                probs.select(
                    "*",
                    *to_aliased_columns(
                        tail=suffix, context=f"left({suffix}, {length - 1})"
                    ),
                ),
                Lookup(discounted_counts.toDF("tail", "own"), ["tail"], "left"),
                Lookup(contexts.toDF("context", "seen"), ["context"], "left"),
                spread_by=["gram"],
            )
            probs_expr = f"transform(p, (lower, i) -> coalesce({interpolation_expr}, lower)) AS p"
            probs = workspace.supersede(probs, joined.selectExpr("gram", probs_expr))
        return probs.selectExpr("gram", "transform(p, each -> -log2(each)) AS bits")

    def judged(
        self, docs: DataFrame, decision_fn: DecisionFunction, schema: str
    ) -> DataFrame:
        """Score each document and add the ``schema`` columns computed by ``decision_fn``."""
        order = len(self.levels)
        n_languages = self.n_languages
        result_schema = StructType.fromDDL(f"key binary, {schema}")
        arrow_schema = to_arrow_schema(result_schema)

        def apply_decision_fn(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lengths, has_letters = (
                    np.asarray(batch[name]) for name in ("length", "lettered")
                )
                bits = batch["bits"].flatten().to_numpy().reshape(-1, n_languages)
                columns = decision_fn(
                    bits / np.maximum(lengths, 1)[:, None], lengths, has_letters
                )
                yield pa.record_batch([batch["key"], *columns], schema=arrow_schema)

        with Workspace(docs.sparkSession, "language-bits") as workspace:
            common_scores = self.bits(self.common, workspace).toArrow()
            keys, sort_indices = np.unique(
                hash_rows(_strings_to_code_points(common_scores["gram"], order)),
                return_index=True,
            )
            bits = (
                pc.list_flatten(common_scores["bits"])
                .to_numpy()
                .reshape(-1, n_languages)[sort_indices]
            )
            partial_scores = add_text_columns(
                docs.select("text"),
                partial(_score_common_ngrams, keys=keys, bits=bits, order=order),
                "bits array<double>, length bigint, lettered boolean, rest array<string>",
            )
            unique_texts = workspace.save(
                partial_scores.selectExpr(
                    f"{_TEXT_KEY} key", "* EXCEPT (text)"
                ).dropDuplicates(["key"])
            )
            rare_grams = unique_texts.selectExpr("key", "explode(rest) AS gram")
            rare_scores = self.bits(
                workspace.save(rare_grams.select("gram").distinct()), workspace
            )
            scored_rare_grams = join_lookups(
                rare_grams, Lookup(rare_scores, ["gram"]), spread_by=["key"]
            )
            sum_exprs = ", ".join(f"sum(bits[{i}])" for i in range(n_languages))
            totals = (
                unique_texts.select("key", "bits", "length", "lettered")
                .union(scored_rare_grams.selectExpr("key", "bits", "0L", "false"))
                .groupBy("key")
                .agg(
                    *to_aliased_columns(
                        bits=f"array({sum_exprs})",
                        length="max(length)",
                        lettered="max(lettered)",
                    )
                )
            )
            results = materialize(
                totals.mapInArrow(apply_decision_fn, result_schema), "languages"
            )
        return join_documents(docs, _TEXT_KEY, results)


@dataclass(frozen=True)
class Calibration:
    """Confidence and rejection parameters fitted on the cross-entropies of held-out texts.

    The cross-entropy of a text of n characters varies around its language's ``typical`` value with
    variance ``variance[0] + variance[1] / n``. Texts more than ``limit`` standard deviations above
    that value are rejected.
    """

    typical: np.ndarray
    variance: tuple[float, float] = (1.0, 0.0)
    limit: float = np.inf
    sharpness: float = 1.0

    @classmethod
    def fit(
        cls,
        entropies: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        rejection_rate: float,
    ) -> Calibration:
        n_texts, n_languages = entropies.shape
        if n_texts < _MIN_CALIBRATION_TEXTS:
            return cls(np.zeros(n_languages))
        label_entropies = entropies[np.arange(n_texts), labels]
        by_language = (
            label_entropies[labels == language] for language in range(n_languages)
        )
        medians = np.array(
            [
                np.median(group if len(group) else label_entropies)
                for group in by_language
            ]
        )
        residuals = label_entropies - medians[labels]
        design_matrix = np.column_stack([np.ones(n_texts), 1 / lengths])
        variance = np.maximum(np.linalg.lstsq(design_matrix, residuals**2)[0], 1e-3)
        z_scores = residuals / np.sqrt(design_matrix @ variance)
        threshold = np.quantile(z_scores, 1 - rejection_rate, method="higher")

        # Label smoothing keeps the confidence finite when no held-out text is misclassified.
        targets = (np.eye(n_languages)[labels] * n_texts + 1 / n_languages) / (
            n_texts + 1
        )
        candidates = [
            cls(medians, tuple(variance), threshold, s)
            for s in np.geomspace(0.01, 10, 61)
        ]
        return max(
            candidates,
            key=lambda c: (targets * c.log_posteriors(entropies, lengths)).sum(),
        )

    def log_posteriors(self, entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        logits = -self.sharpness * np.sqrt(lengths)[:, None] * entropies
        return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)

    def rejects(self, entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        residuals = entropies.min(axis=1) - self.typical[entropies.argmin(axis=1)]
        stddev = np.sqrt(self.variance[0] + self.variance[1] / np.maximum(lengths, 1))
        return residuals > self.limit * stddev


@dataclass(frozen=True)
class LanguageIdentifier:
    """One model for each of the ``languages``, which are in code point order."""

    languages: list[str]
    order: int
    models: list[KneserNey] | ModelTables
    calibration: Calibration


def _verdicts(
    languages: list[str],
    calibration: Calibration,
    entropies: np.ndarray,
    lengths: np.ndarray,
    lettered: np.ndarray,
) -> list[np.ndarray]:
    """Compute the prediction columns that ``identify_languages`` adds."""
    best_language = np.where(
        lettered, np.array(languages)[entropies.argmin(axis=1)], UNDETERMINED
    )
    undetermined = best_language == UNDETERMINED
    rejected = undetermined | calibration.rejects(entropies, lengths)
    score = np.exp(calibration.log_posteriors(entropies, lengths).max(axis=1))
    return [
        np.where(rejected, UNDETERMINED, best_language),
        best_language,
        np.where(undetermined, 0.0, score),
        np.ma.masked_array(entropies.min(axis=1), undetermined),
        rejected,
    ]


def _has_letters(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _code_points_to_strings(grams: np.ndarray) -> pa.Array:
    strings = pa.array(grams.view(f"<U{grams.shape[1]}").ravel(), pa.string())
    return strings.combine_chunks() if isinstance(strings, pa.ChunkedArray) else strings


def _strings_to_code_points(grams: pa.ChunkedArray, order: int) -> np.ndarray:
    return np.array(grams.to_pylist(), f"<U{order}").view("<u4").reshape(-1, order)


def _extract_char_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extract dictionary-encoded character n-grams.

    Return the distinct n-grams as rows of code points, the index of the n-gram ending at each
    character, and each text's offsets into those indices.
    """
    code_points, offsets = to_normalised_code_points(texts, padding=order - 1)
    windows = sliding_windows(code_points, order)
    starts = concat_ranges(offsets[:-1], offsets[1:] - order + 1)
    encoded = pa.array(hash_rows(windows)[starts]).dictionary_encode()
    gram_ids = encoded.indices.to_numpy()
    unique_starts = np.empty(len(encoded.dictionary), np.int64)
    unique_starts[gram_ids] = starts
    return (
        windows[unique_starts],
        gram_ids,
        lengths_to_offsets(np.diff(offsets) - order + 1),
    )


def compute_cross_entropies(
    texts: pa.Array, models: list[KneserNey], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's bits per character under each model, and its length in characters."""
    grams, gram_ids, offsets = _extract_char_ngrams(texts, order)
    lengths = np.diff(offsets)
    non_empty = lengths > 0
    entropies = np.zeros((len(texts), len(models)))
    for i, model in enumerate(models):
        bits = -np.log2(model.probabilities(grams))[gram_ids]
        entropies[non_empty, i] = (
            np.add.reduceat(bits, offsets[:-1][non_empty]) / lengths[non_empty]
        )
    return entropies, lengths


def _score_common_ngrams(
    texts: pa.Array, keys: np.ndarray, bits: np.ndarray, order: int
) -> list:
    """Score the n-grams whose hashes are in ``keys``.

    Return each text's summed bits per language, length, has-letter flag and unscored n-grams.
    """
    grams, gram_ids, offsets = _extract_char_ngrams(texts, order)
    hashes = hash_rows(grams)
    key_indices = np.searchsorted(keys, hashes)
    is_common = (np.searchsorted(keys, hashes, "right") > key_indices)[gram_ids]
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))[is_common]
    matched_indices = key_indices[gram_ids[is_common]]
    rare_positions = np.flatnonzero(~is_common)
    total_bits = np.column_stack(
        [
            np.bincount(text_indices, column[matched_indices], len(texts))
            for column in bits.T
        ]
    )
    rare_grams = to_list_array(
        _code_points_to_strings(grams[gram_ids[rare_positions]]),
        np.searchsorted(rare_positions, offsets),
    )
    return [
        _matrix_to_list_array(total_bits),
        np.diff(offsets),
        _has_letters(texts),
        rare_grams,
    ]


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(
        matrix.astype(float).ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _score_documents(
    docs: DataFrame,
    models: list[KneserNey] | ModelTables,
    order: int,
    decision_fn: DecisionFunction,
    schema: str,
) -> DataFrame:
    if isinstance(models, ModelTables):
        return models.judged(docs, decision_fn, schema)
    return add_text_columns(
        docs,
        lambda texts: decision_fn(
            *compute_cross_entropies(texts, models, order), _has_letters(texts)
        ),
        schema,
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = pa.table(batch.drop_columns("text")).append_column(
            "row", [np.arange(len(batch))]
        )
        for group in (
            keys.group_by(["lang", "held_back"])
            .aggregate([("row", "list")])
            .to_pylist()
        ):
            for texts in iter_chunks(batch["text"].take(group["row_list"])):
                grams, gram_ids, _ = _extract_char_ngrams(texts, order)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(group["lang"], len(grams)),
                        "held_back": pa.repeat(group["held_back"], len(grams)),
                        "gram": _code_points_to_strings(grams),
                        "n": np.bincount(gram_ids),
                    }
                )


def _fit_ngram_models(
    counts: DataFrame,
    languages: list[str],
    count_column: str,
    order: int,
    max_grams: int,
) -> list[KneserNey] | ModelTables:
    nonzero_counts = counts.selectExpr("lang", "gram", f"{count_column} AS n").where(
        "n > 0"
    )
    if nonzero_counts.count() > max_grams:
        return ModelTables.estimate(nonzero_counts, languages, order, max_grams)
    table, models = nonzero_counts.toArrow(), []
    for language in languages:
        language_counts = table.filter(pc.field("lang") == language)
        models.append(
            KneserNey.estimate(
                _strings_to_code_points(language_counts["gram"], order),
                language_counts["n"].to_numpy(),
            )
        )
    return models


def _calibrate(
    holdout: DataFrame,
    languages: list[str],
    models: list[KneserNey] | ModelTables,
    order: int,
    max_texts: int,
    rejection_rate: float,
) -> Calibration:
    def build_entropy_columns(
        entropies: np.ndarray, lengths: np.ndarray, _: np.ndarray
    ) -> list:
        return [_matrix_to_list_array(entropies), lengths]

    sample = (
        _score_documents(
            holdout,
            models,
            order,
            build_entropy_columns,
            "entropies array<double>, length bigint",
        )
        .where("length > 0")
        .selectExpr("xxhash64(text, lang) AS lot", "lang", "entropies", "length")
        .dropDuplicates(["lot"])
        .orderBy("lot")
        .take(max_texts)
    )
    return Calibration.fit(
        np.reshape([row.entropies for row in sample], (-1, len(languages))),
        np.array([row.length for row in sample]),
        np.array([languages.index(row.lang) for row in sample]),
        rejection_rate,
    )


def fit_language_identifier(
    examples: DataFrame,
    order: int = 4,
    max_grams: int = 2_000_000,
    max_calibration_texts: int = 10_000,
    rejection_rate: float = 0.005,
) -> LanguageIdentifier:
    """Train on the ``text`` and ``lang`` columns, using n-grams of ``order`` 2 or more.

    No n-grams are pruned. Models with up to ``max_grams`` n-grams in total are held in memory;
    larger models are stored as tables, which is slower but gives the same results. Up to
    ``max_calibration_texts`` held-out texts calibrate the confidence and the threshold that rejects
    ``rejection_rate`` of texts in known languages. With fewer than 20, the threshold is disabled.

    Rows without a language or without letters are ignored, and duplicate rows are counted each
    time. With no usable training data, every text is identified as ``und``.
    """
    texts = examples.where("lang IS NOT NULL AND text IS NOT NULL").select(
        *to_aliased_columns(
            lang="string(lang)",
            held_back=_HOLDOUT_CONDITION,
            text="make_valid_utf8(text)",
        )
    )
    with Workspace(examples.sparkSession, "languages") as workspace:
        counts = workspace.save(
            texts.mapInArrow(
                partial(_count_ngrams, order=order),
                "lang string, held_back boolean, gram string, n bigint",
            )
            .groupBy("lang", "gram")
            .agg(
                *to_aliased_columns(n_all="sum(n)", n_shown="sum(if(held_back, 0, n))")
            )
        )
        languages = sorted(
            row.lang for row in counts.select("lang").distinct().collect()
        )
        if not languages:
            default_calibration = Calibration(np.zeros(1))
            return LanguageIdentifier(
                [UNDETERMINED], order, [KneserNey([])], default_calibration
            )
        calibration = _calibrate(
            texts.where("held_back"),
            languages,
            _fit_ngram_models(counts, languages, "n_shown", order, max_grams),
            order,
            max_calibration_texts,
            rejection_rate,
        )
        models = _fit_ngram_models(counts, languages, "n_all", order, max_grams)
    return LanguageIdentifier(languages, order, models, calibration)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add document-level language predictions, without a shuffle if the models are in memory.

    ``best_language`` has the lowest ``cross_entropy``, with ties broken by code point order, and
    ``score`` is its probability among the known languages. ``language`` is the same, or ``und`` if
    the text is ``rejected``. A null text or one without letters is ``und`` in both and rejected,
    with score 0 and a null cross-entropy. Rows are scored independently, so duplicates get
    identical results.
    """
    columns = (
        "language string, best_language string, score double, cross_entropy double"
    )
    decision_fn = partial(_verdicts, identifier.languages, identifier.calibration)
    return _score_documents(
        docs,
        identifier.models,
        identifier.order,
        decision_fn,
        f"{columns}, rejected boolean",
    )
