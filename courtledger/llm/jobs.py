"""Predefined jobs over a directory with the ``documents``, ``labels`` and ``benchmark`` tables.

Each job takes ``(spark, data_dir)``, runs one operator, and returns a row for every document.
Files written by a job are kept under ``spark.checkpoint.dir`` because its result reads from them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from courtledger.llm.decontamination import flag_contamination
from courtledger.llm.documents import get_labelled_texts
from courtledger.llm.exact_duplicates import Deduplicator
from courtledger.llm.language import fit_language_identifier, identify_languages
from courtledger.llm.mixing import MixConfig, plan_mix
from courtledger.llm.near_duplicates import find_duplicate_groups
from courtledger.llm.quality import fit_quality, score_quality
from courtledger.llm.sharding import RECORD_BYTES, ShardStore
from courtledger.llm.token_archive import read_token_archive, write_token_archive
from courtledger.llm.tokenizing import Vocabulary
from courtledger.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from courtledger.scratch import new_folder

N_SHARDS = 24
MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_repeats=2)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _holdout_condition(fold: int, n_folds: int) -> str:
    """Return a SQL predicate matching the documents held out from training for evaluation."""
    return f"(crc32(string(doc_id)) % {n_folds} <=> {fold})"


_LANGUAGE_HOLDOUT = _TOXICITY_TEST = _holdout_condition(2, 4)
_QUALITY_HOLDOUT = _holdout_condition(0, 5)


def _load_training_examples(
    spark: SparkSession, data_dir: str, label_column: str, holdout_condition: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(f"NOT {holdout_condition}")
    return get_labelled_texts(read_table(spark, data_dir), labels, label_column)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on 75% of the labelled documents."""
    return fit_toxicity(
        _load_training_examples(spark, data_dir, "toxic", _TOXICITY_TEST)
    )


def write_shards(docs: DataFrame) -> DataFrame:
    """Write ``docs`` to a new store of 24 shards, and read them back."""
    store = ShardStore(docs.sparkSession, new_folder(docs.sparkSession, "shards"))
    return store.write(docs, store.rebalance(docs, N_SHARDS))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read_table(spark, data_dir)
    identifier = fit_language_identifier(docs.filter(f"NOT {_LANGUAGE_HOLDOUT}"))
    return identify_languages(docs, identifier).selectExpr(
        "doc_id",
        f"{_LANGUAGE_HOLDOUT} AS held_out",
        "best_language AS lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and report the item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contamination(read_table(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "coverage",
        "n_items",
        "item_id",
        "coalesce(array_size(tiles), 0) AS n_tiles",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    scored = score_toxicity(
        read_table(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.selectExpr(
        "doc_id", f"{_TOXICITY_TEST} AS held_out", "score", "predicted"
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 24 shards balanced by byte size and return each document's shard and position."""
    return write_shards(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        f"{RECORD_BYTES} AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the corpus size."""
    return plan_mix(read_table(spark, data_dir), MIX_CONFIG).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training on 80% of the labelled set."""
    model = fit_quality(
        _load_training_examples(spark, data_dir, "quality", _QUALITY_HOLDOUT)
    )
    return score_quality(read_table(spark, data_dir), model).selectExpr(
        "doc_id", f"{_QUALITY_HOLDOUT} AS held_out", "score", "predicted", "n_passages"
    )


def token_archive(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all texts to a token archive, read it back, and return per-document metadata."""
    vocabulary = Vocabulary.from_file(get_tokenizer_path(tokenizer_dir), EOS_TOKEN_ID)
    archive_dir = new_folder(spark, "token-archive")
    write_token_archive(read_table(spark, data_dir), vocabulary, archive_dir)
    decoded = read_token_archive(spark, archive_dir)
    return decoded.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate documents in a streaming job, keeping the highest id in each duplicate group."""
    job = Deduplicator(
        spark, f"{data_dir}/documents.parquet", new_folder(spark, "dedup")
    ).job()
    job.catch_up()
    return job.result().selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.8 over five-word shingles."""
    groups = find_duplicate_groups(read_table(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")
