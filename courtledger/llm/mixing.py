"""Mix sources to target weights by Pareto order sampling (Rosén, 1997).

A source whose target is 1.6 times its size contributes one guaranteed copy of every document, plus
a sample for the remaining 0.6. In that sample a document's inclusion probability p is proportional
to its priority. Documents are ranked by the odds of a uniform random number divided by the odds of
p, and the lowest ranks are selected up to a fixed word budget. Unlike independent Bernoulli
sampling, this misses the target by at most half a document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.sql import to_aliased_columns, quoted
from courtledger.llm import arrays
from courtledger.llm.documents import add_text_columns, join_documents
from courtledger.operators.frames import create_small_dataframe
from courtledger.operators.joins import Lookup, join_lookups
from courtledger.operators.ordering import add_row_numbers, add_running_total
from courtledger.scratch import Workspace, materialize

# Wrap the source in a struct to make the join key null-safe.
_SOURCE_KEY = "struct(string(source) AS source)"

_INCLUSION_PROBABILITY = "(priority * inclusion_scale)"
_SAMPLING_RANK = f"""CASE
    WHEN size = 0 THEN NULL
    WHEN {_INCLUSION_PROBABILITY} >= 1 THEN 0D
    WHEN {_INCLUSION_PROBABILITY} > 0 THEN lot / (1 - lot) / ({_INCLUSION_PROBABILITY} / (1 - {_INCLUSION_PROBABILITY})) END"""


@dataclass(frozen=True)
class MixConfig:
    """Source mixing configuration. Sizes are word counts, split on ASCII whitespace.

    ``weights`` maps sources to weights; unlisted sources get 0. A sequence of weights is assigned
    round-robin to the sources in code point order, nulls last. A total of ``budget`` times the
    corpus size is allocated by weight. Each source is capped at ``max_repeats`` times its own size,
    and the excess is redistributed to the others. ``priority`` is a SQL expression over a
    document's columns and its ``size``. The default favours full documents over fragments and
    otherwise has little effect on the length distribution.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 2
    priority: str = "ln(1 + size)"
    seed: int = 0


def _count_words(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = arrays.flatten_bytes(texts)
    word_starts = np.flatnonzero(
        arrays.word_start_mask(arrays.non_whitespace_mask(data), offsets)
    )
    return [np.diff(np.searchsorted(word_starts, offsets))]


def _add_sampling_columns(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each ``original`` row with its source ``key``, ``size``, ``priority`` and ``lot``.

    ``lot`` is a deterministic, hash-based uniform draw from (0, 1).
    """
    wrapped = docs.selectExpr("text", "struct(*) AS original")
    with_size = add_text_columns(wrapped, _count_words, "size bigint")
    # Expose the original columns and the size to the priority expression.
    original_columns = [
        f"original.{quoted(name)}" for name in docs.drop("size", "original").columns
    ]
    hash_bits = (
        f"shiftrightunsigned(xxhash64({config.seed:d}L, bigint(doc_id), text), 12)"
    )
    return with_size.selectExpr("original", "size", *original_columns).selectExpr(
        "original",
        f"{_SOURCE_KEY} AS key",
        "size",
        f"greatest(nanvl(double({config.priority}), 0D), 0D) AS priority",
        f"({hash_bits} + 0.5D) / {1 << 52}D AS lot",
    )


def _assign_source_weights(
    sources: DataFrame, weights: Mapping | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        source_weights = create_small_dataframe(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        weights_by_key = source_weights.selectExpr(f"{_SOURCE_KEY} AS key", "weight")
        return join_lookups(sources, Lookup(weights_by_key, ["key"], "left")).fillna(
            {"weight": 0.0}
        )
    numbered = add_row_numbers(sources, [F.asc_nulls_last("key.source")])
    weight_array = F.lit([float(weight) for weight in weights])
    return numbered.withColumn(
        "weight", weight_array[F.expr(f"int((position - 1) % {len(weights)})")]
    )


def _solve_words_per_weight(sources: DataFrame, config: MixConfig) -> float:
    """Increase the words per unit of weight until no more sources hit their cap (water-filling)."""
    cap = f"{config.max_repeats:d} * source_size"
    words_per_weight, n_capped = 0.0, None
    while True:
        is_capped = f"weight > 0 AND weight * {words_per_weight!r}D >= {cap}"
        stats = sources.selectExpr(
            "sum(source_size) AS corpus",
            f"count_if({is_capped}) AS n_full",
            f"sum(if({is_capped}, {cap}, 0)) AS given",
            f"sum(if({is_capped}, 0, weight)) AS open_weight",
        ).first()
        if stats.n_full == n_capped or not stats.open_weight:
            return words_per_weight
        remaining_per_weight = (
            config.budget * stats.corpus - stats.given
        ) / stats.open_weight
        words_per_weight = max(words_per_weight, remaining_per_weight)
        n_capped = stats.n_full


def _build_source_plans(candidates: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target, guaranteed copy count and sampling rank cutoff."""
    with Workspace(candidates.sparkSession, "mix") as workspace:
        candidates = workspace.save(candidates.drop("original"))
        # Decimal sums are order-independent, which keeps reruns deterministic.
        mass_expr = "double(sum(CAST(size * priority AS DECIMAL(38, 12))))"
        totals = candidates.groupBy("key").agg(
            *to_aliased_columns(source_size="sum(size)", mass=mass_expr)
        )
        sources = workspace.save(
            _assign_source_weights(workspace.save(totals), config.weights)
        )
        words_per_weight = _solve_words_per_weight(sources, config)
        target_expr = f"least(weight * {words_per_weight!r}D, {config.max_repeats:d}D * source_size)"
        plans = workspace.save(
            sources.selectExpr("key", "source_size", "mass", f"{target_expr} AS target")
            .selectExpr("*", "floor(target / greatest(source_size, 1)) AS whole_copies")
            .selectExpr("*", "target - whole_copies * source_size AS sample_size")
            .selectExpr(
                "* EXCEPT (mass)", "try_divide(sample_size, mass) AS inclusion_scale"
            )
        )
        ranked = (
            join_lookups(candidates, Lookup(plans, ["key"]), spread_by=["lot"])
            .groupBy("key", "sample_size", *to_aliased_columns(rank=_SAMPLING_RANK))
            .agg(*to_aliased_columns(size="sum(size)"))
            .filter("rank IS NOT NULL")
        )
        rank_cutoffs = (
            add_running_total(
                workspace.save(ranked), "size", ["rank"], ["key"], "reached"
            )
            .filter("reached - size / 2 <= sample_size")
            .groupBy("key")
            .agg(*to_aliased_columns(last_rank="max(rank)"))
        )
        return materialize(plans.join(rank_cutoffs, "key", "left"), "mix")


def _assign_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Assign copy counts, recomputing each row's rank to avoid joining texts to sampled ids."""
    candidates = _add_sampling_columns(docs, config)
    copies_expr = (
        f"int(whole_copies + if({_SAMPLING_RANK} <= last_rank, 1, 0)) AS copies"
    )
    with_plans = join_documents(
        candidates, "key", _build_source_plans(candidates, config)
    )
    return with_plans.selectExpr(
        "original", "size", "source_size", "target", copies_expr
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and its ``copies``.

    A null ``source`` is treated as its own source. Null or empty texts (size 0) and rows without a
    positive priority get only the guaranteed copies. The random draw depends only on the seed, id
    and text, so reruns are deterministic and rows with the same source, id and text are either all
    sampled or all skipped.
    """
    with_copies = _assign_copy_counts(docs, config)
    added_columns = with_copies.drop("original").columns
    original_columns = [
        f"original.{quoted(name)}" for name in docs.drop(*added_columns).columns
    ]
    return with_copies.selectExpr(*original_columns, *added_columns)


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row, unchanged, once for every copy that ``plan_mix`` assigns to it."""
    repeated = _assign_copy_counts(docs, config).selectExpr(
        "original", "explode(array_repeat(0, copies))"
    )
    return repeated.select("original.*")
