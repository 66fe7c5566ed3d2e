"""Helpers that several corpus operators share."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.session import run_dir

# A word is a run of characters other than ASCII white space.  bytes.split()
# uses the same six separators.
WORD = r"[^\x20\x09-\x0D]+"

# Rows that one task of a running total orders at once.
ROWS_PER_RANGE = 5_000


def words_of(text: bytes | None) -> list[bytes]:
    """The words of UTF-8 ``text`` with A-Z lower-cased; none for null."""
    return text.lower().split() if text else []


def word_count(text: Column) -> Column:
    """The number of words in a string column, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns as ``id`` and ``text`` (UTF-8 bytes), ready for Python tasks."""
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[bytes | None]]]:
    """The ids and texts of each non-empty Arrow batch of ``id_and_text``."""
    for batch in batches:
        if batch.num_rows:
            yield batch.column("id"), batch.column("text").to_pylist()


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, as a table in the shared checkpoint folder, and read it from there.

    Later jobs neither repeat the work nor lose it with an executor, and Spark
    knows the table's true size when it plans a join.
    """
    path = run_dir(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")


def unit_interval(hashed: Column) -> Column:
    """A 64-bit hash as a number strictly between 0 and 1, in the order of its upper 53 bits."""
    return (F.shiftrightunsigned(hashed, 11).cast("double") + 0.5) / float(2**53)


def with_running_total(df: DataFrame, group: str, order: list[str], amount: Column, name: str,
                       rows: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the earlier rows of the same ``group``.

    Rows are ordered by the columns ``order``, of which the first must be
    uniform between 0 and 1.  That key is cut into ranges of about
    ``ROWS_PER_RANGE`` rows; each range is summed first, the sums of the ranges
    before it are its offset, and only the rows of one range are sorted together.
    So no task holds a whole group, however large one is.  A null group is a
    group like any other.  ``df`` should be stored, as it is read twice.
    """
    rows = df.count() if rows is None else rows
    ranges = max(1, math.ceil(rows / ROWS_PER_RANGE))
    cut = df.withColumns({"_range": F.floor(F.col(order[0]) * ranges).cast("int"), "_amount": amount})
    before = Window.partitionBy("_group").orderBy("_sum_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = (cut.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_sum_range"))
            .agg(F.sum("_amount").alias("_sum")))
    # Stored, so that Spark knows how small they are before it decides to shuffle the rows.
    offsets = saved(sums.withColumn("_offset", F.coalesce(F.sum("_sum").over(before), F.lit(0))))
    within = Window.partitionBy(group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (cut.join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_sum_range")))
            .withColumn(name, F.col("_offset") + F.coalesce(F.sum("_amount").over(within), F.lit(0)))
            .drop("_range", "_amount", "_group", "_sum_range", "_sum", "_offset"))
