"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input
columns, regardless of their names. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtledger.llm import jobs
from courtledger.llm.decontamination import drop_contaminated
from courtledger.llm.mixing import mix_sources
from courtledger.llm.near_duplicates import drop_near_duplicates
from courtledger.llm.toxicity import drop_toxic
from courtledger.scratch import Workspace


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the labels. Null text counts as empty."""
    return drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target by emitting each row 0, 1 or 2 times."""
    return mix_sources(docs, jobs.MIX_CONFIG)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, adding ``virtual_slot``, ``shard`` and ``position``."""
    return jobs.write_shards(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    *upstream_stages, (_, final_stage) = STAGES
    docs = jobs.read_table(spark, sf_dir)
    with Workspace(spark, "pipeline") as workspace:
        for _, stage in upstream_stages:
            docs = workspace.save(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)
