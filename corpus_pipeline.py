"""Prepares raw documents as training sequences, in four stages.

Each stage takes what the one before kept and drops what it rejects; the last
one packs the rest.  Stages are written as Parquet and read again in between,
so a lost executor costs at most one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from vistalog.llm import line_quality, minhash, packing, toxicity


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that read like text."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return line_quality.keep_good(docs, line_quality.fit_lines(docs, labels))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents without toxic sentences."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.keep_clean(docs, toxicity.fit_toxicity(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return minhash.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the documents' tokens in sequences of 2048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; stages in between go to the session's checkpoint folder."""
    shared = spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("set a checkpoint folder that all executors share")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if k < len(STAGES) - 1:
            docs.write.parquet(f"{folder}/{k}")
            docs = spark.read.parquet(f"{folder}/{k}")
    return docs
