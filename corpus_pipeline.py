"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept, and its result is
written before the next stage reads it, so a lost executor costs at most one
stage.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from latepanes.llm import decontamination, near_duplicates, packing, pairwise_quality, quality_rules
from latepanes.llm.common import table
from latepanes.session import new_scratch_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality_rules.keep_good(docs)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents below the quality threshold.  It is learned from labels of
    all raw documents, as few poor ones are left here to learn from."""
    ranking = pairwise_quality.learn_ranking(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return pairwise_quality.keep_preferred(docs, ranking)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of ``benchmark``."""
    return decontamination.drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into pieces and place them in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_dir(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
