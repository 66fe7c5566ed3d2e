"""The corpus operators applied to the tables of a folder.

Every function takes ``(spark, table_dir)`` and works on whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import backoff, contamination, fertility, language, mixing, passages, resampling, sharding, simhash
from faultline.llm.common import saved, table

# Sources take these weights in turn; the mix is 1.5 times the corpus and goes
# through no source more than twice.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_EPOCHS = 2
SHARDS = 40


def fold(id_col: str, folds: int) -> Column:
    """A stable fold number from 0 for every id; fold 2 is held out from training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def language_model(docs: DataFrame) -> language.LanguageModel:
    return language.fit(docs.where(fold("doc_id", 4) != 2), "doc_id", "text", "lang")


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """In which language is each document?  A quarter of the documents is held out from training."""
    docs = table(spark, table_dir, "documents")
    found = language.language_of(F.col("text"), language_model(docs))
    return docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), found.alias("x")).select(
        "doc_id", "held_out", "x.*")


def document_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """Into which shard does each document go, and where if there were one shard more?"""
    placed = sharding.shard_report(table(spark, table_dir, "documents"), "doc_id", "text", SHARDS)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("key").alias("law"),
                         "shard", F.col("slot").cast("long"), "grown_shard")


def document_copies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which documents are near copies of each other by their SimHash?"""
    groups = simhash.near_duplicates(table(spark, table_dir, "documents"), "doc_id", "text")
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         F.col("component").alias("component_id"))


def document_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words of each document does a weighted mix of the sources take?"""
    mixed = mixing.mix(table(spark, table_dir, "documents"), "doc_id", "text", "source",
                       SOURCE_WEIGHTS, MIX_SHARE, MIX_EPOCHS)
    return mixed.withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, word for word or slightly changed?"""
    found = contamination.find_passages(table(spark, table_dir, "documents"), "doc_id", "text",
                                        table(spark, table_dir, "benchmark"), "item_id", "text")
    return found.withColumnsRenamed({"id": "doc_id", "item": "item_id"})


def document_likelihood(spark: SparkSession, table_dir: str) -> DataFrame:
    """How likely is each document under a bigram model?  A seventh of the documents is held out from training."""
    scored = backoff.score_texts(table(spark, table_dir, "documents"), "doc_id", "text", fold("doc_id", 7) != 2)
    return scored.withColumnRenamed("id", "doc_id").withColumn("held_out", fold("doc_id", 7) == 2).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def shared_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which passages occur in several documents, and in which should they go?"""
    found = passages.repeated_passages(table(spark, table_dir, "documents"), "doc_id", "text")
    return found.withColumnsRenamed({"id": "doc_id", "first_id": "first_doc_id"})


def tokenizer_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which documents does a public tokenizer split unlike others of their language?"""
    return fertility.judge(table(spark, table_dir, "documents"), "doc_id", "text", "lang").withColumnRenamed("id", "doc_id")


def target_like_documents(spark: SparkSession, table_dir: str, target_rows: int = 5000) -> DataFrame:
    """Which four fifths of the documents does a draw weighted towards good, non-toxic text choose?

    The target is a bounded sample of ``target_rows`` documents labelled so.
    """
    docs, labels = table(spark, table_dir, "documents"), table(spark, table_dir, "labels")
    good = saved(labels.where("quality = 1 and coalesce(toxic, 0) = 0").orderBy(F.xxhash64("doc_id"), "doc_id")
                 .limit(target_rows).select("doc_id"))
    chosen = resampling.resample(docs, "doc_id", "text", docs.join(good, "doc_id", "left_semi"), share=0.8)
    return chosen.withColumnRenamed("id", "doc_id")
