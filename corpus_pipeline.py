"""From raw documents to training shards.

``run`` takes the ``documents`` of a table folder through every stage.  Each
stage keeps the columns of ``documents``; the last adds each row's place in its
shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import contamination, language, mixing, sharding, simhash
from faultline.llm.common import saved, table
from faultline.llm.queries import MIX_EPOCHS, MIX_SHARE, SHARDS, SOURCE_WEIGHTS, language_model


# A text half in one known language and half in another scores about 0.5 and passes;
# one that is in none of them, or spread over three or more, doesn't.
CLEAR_LANGUAGE = 0.4

# What tells every stored row from all others, whatever its doc_id: its file and its place there.
ROW = "_row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs``, as read from Parquet, with ``ROW``.  Every read sees the same, so no text is stored for it."""
    return docs.withColumn(ROW, F.struct("_metadata.file_path", "_metadata.row_index"))


def without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The ``numbered`` rows whose ``ROW`` isn't in the only column of ``rejected``, without it."""
    return rows.join(saved(rejected.toDF(ROW).distinct()), ROW, "left_anti").drop(ROW)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that aren't clearly in a language that the model knows; those without a letter score 0."""
    return docs.where(language.language_of(F.col("text"), language_model(docs))["score"] >= CLEAR_LANGUAGE)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near copies: the one with the smallest id, null last."""
    rows = numbered(docs)
    ranked = rows.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW).alias("place"), "text")
    copies = simhash.near_duplicates(ranked, "place", "text").where(f"id.{ROW} <> component.{ROW}")
    return without(rows, copies.select(f"id.{ROW}"))


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = numbered(docs)
    return without(rows, contamination.find_passages(rows, ROW, "text", table(spark, sf_dir, "benchmark"),
                                                     "item_id", "text").select("id"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its target number of words; documents taken twice are repeated."""
    rows = numbered(docs)
    order = [F.col("doc_id"), F.when(F.col("doc_id").isNull(), F.col(ROW))]
    return mixing.mixed_rows(rows, ROW, "text", "source", SOURCE_WEIGHTS, MIX_SHARE, MIX_EPOCHS, order_by=order).drop(ROW)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row."""
    return sharding.place(docs, "doc_id", dict.fromkeys(range(SHARDS), 1.0))


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", clean_of_benchmark),
    ("source mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each one keeps."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
