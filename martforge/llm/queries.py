"""Jobs over the corpus tables of one folder, each the whole of one operator at production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm import (
    collocations, decontaminate, exact_dedup, language_model, licenses, line_dedup, packing, quality, simhash, substring_dedup,
    token_output,
)
from martforge.llm.tokens import read_vocabulary

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_labels(labels: DataFrame) -> DataFrame:
    """A label is good if the document is of quality and not toxic; one without both marks is unknown."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learnt from six sevenths of the corpus."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score", "score")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    found = decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span[1] - span[0])
    items = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def repeated_line_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every document with the line that stays for it."""
    return line_dedup.line_groups(_table(spark, folder, "documents"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), read_vocabulary(WORD_VOCABULARY))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality score and whether it stays."""
    return quality.classified(_table(spark, folder, "documents"), quality_labels(_table(spark, folder, "labels")))


def hex_digits(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group it belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", hex_digits(F.col("fingerprint")))


def training_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as rows of a token-id matrix with 2048 columns."""
    return token_output.token_matrix(_table(spark, folder, "documents"), read_vocabulary(BYTE_VOCABULARY))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of 50 words from earlier ones."""
    return substring_dedup.without_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document."""
    base = F.filter("places", lambda place: place["base"])
    starts = base["start"]

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")

    return licenses.licence_notices(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"),
        F.array_min(starts).cast("bigint").alias("first_word"), F.array_max(starts).cast("bigint").alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.col("places")["share"]), F.lit(0.0)).alias("score"))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best collocations of every language."""
    return collocations.collocations(_table(spark, folder, "documents"))
