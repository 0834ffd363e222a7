"""Prepares a training corpus from raw documents, stage by stage.

Toxic documents go, one document of each group of near duplicates stays,
documents with benchmark passages go, the rest is mixed to the sources' target
weights in training order, and the mix is dealt out to shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from cabcarbon.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that aren't toxic, as learned from the labels in ``data_dir``."""
    known, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    grammar = toxicity.learn_grammar(known, labels.where(~toxicity.held_out(F.col("doc_id"))))
    return toxicity.without_toxic(docs, grammar)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    found = stored(near_duplicates.group_near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct(), "kept-documents")
    return docs.join(found, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark in ``data_dir``."""
    found = decontamination.find_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    found = stored(found.where("n_hit > 0").select("doc_id").distinct(), "contaminated-documents")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in training order, each as often as the mix reads it."""
    return mixing.training_order(mixing.mix_sources(docs))


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix with the shard of every row and its place there, in training order."""
    return sharding.shard_in_order(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
