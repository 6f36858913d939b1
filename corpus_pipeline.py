"""From raw documents to packed training sequences, stage by stage.

``STAGES`` names the stages in order. Each is a function of (spark, docs, source folder)
that works on all documents its predecessor kept; ``run`` writes each result as Parquet
and gives it to the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from martforge.llm import decontaminate, line_dedup, packing, quality, queries, simhash
from martforge.llm.tokens import read_vocabulary
from martforge.session import shared_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labels, doesn't reject."""
    labels = queries.quality_labels(spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.good_documents(docs, labels)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with one line of each group of alike lines left; those without a line left go."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    return simhash.without_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark; those that are mostly benchmark go."""
    return decontaminate.decontaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 2048 tokens."""
    return packing.pack_documents(docs, read_vocabulary(queries.WORD_VOCABULARY))


STAGES = [
    ("quality", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = f"{shared_dir(spark)}/corpus-pipeline-{uuid.uuid4().hex}"
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{step}")
        docs = spark.read.parquet(f"{root}/{step}")
    return docs
