"""Choosing raw texts that look like a target set, by importance resampling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.common import id_and_text, rows_of, saved, unit_interval
from faultline.llm.wordhash import WordHasher, chunks, mixed

BUCKETS = 10_000
# Rows among which the last one chosen is found by sorting.
SORTED_ROWS = 10_000


def hashed_grams(words: np.ndarray, edges: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words and word pairs of some texts, and the number of the text each is in."""
    text = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    same = text[1:] == text[:-1]
    pairs = mixed(words[:-1] + mixed(words[1:]))[same]
    return (np.concatenate([words, pairs]) % np.uint64(buckets)).astype(np.int64), np.concatenate([text, text[1:][same]])


def bucket_counts(docs: DataFrame, text_col: str, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = WordHasher(), np.zeros(buckets, np.int64)
        for _, texts in rows_of(batches):
            for _, chunk in chunks(texts):
                grams, _ = hashed_grams(*hasher.words([t.lower() for t in chunk]), buckets)
                total += np.bincount(grams, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    counts = id_and_text(docs, text_col, text_col).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).collect()
    total = np.zeros(buckets)
    for bucket, n in counts:
        total[bucket] = n
    return total


def largest(rows: DataFrame, key: str, n: int) -> float:
    """The ``n``-th largest value of ``key``: at least this value have the ``n`` largest.

    Approximate quantiles narrow down where it lies until few rows are left to sort.
    """
    low, high, above = float("-inf"), float("inf"), 0
    inside, left = rows.select(key), rows.count()
    while left > SORTED_ROWS:
        at = 1 - (n - above) / left
        cuts = inside.agg(F.percentile_approx(key, [max(0.0, at - 0.01), min(1.0, at + 0.01)], 1000)).first()[0]
        if cuts[0] == low and cuts[1] == high or cuts[0] == cuts[1]:
            break
        low, high = cuts
        over = inside.where(F.col(key) > high).count()
        inside = rows.select(key).where(F.col(key).between(low, high))
        above, left = above + over, inside.count()
    return inside.orderBy(F.desc(key)).limit(n - above).agg(F.min(key)).first()[0]


def resample(docs: DataFrame, id_col: str, text_col: str, target: DataFrame, share: float = 0.5,
             stretch: int = 100, seed: int = 23) -> DataFrame:
    """Draw ``share`` of the rows, without replacement, with chances after their likeness to ``target``.

    Both sets are described by how often hashed words and word pairs occur in
    them.  ``log_weight`` is the log ratio of the two models for an average
    ``stretch`` of the text, so long texts don't outweigh all others; a text
    without words has weight 0 in logs, as likely in one set as in the other.
    Gumbel noise from the hashed id is added, and the largest sums are drawn
    (``selected``); between rows with equal sums, a hash of where they are stored
    decides.  Returns ``id``, ``log_weight``, ``draw`` and ``selected`` for
    every row.  ``target`` has a text column of the same name and should be bounded.
    """
    raw, wanted = bucket_counts(docs, text_col), bucket_counts(target, text_col)
    ratio = np.log((wanted + 1) / (wanted.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for ids, texts in rows_of(batches):
            for first, chunk in chunks(texts):
                grams, text = hashed_grams(*hasher.words([t.lower() for t in chunk]), BUCKETS)
                sums, sizes = np.bincount(text, ratio[grams], len(chunk)), np.bincount(text, minlength=len(chunk))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(chunk)), pa.array(stretch * sums / np.maximum(sizes, 1))], ["id", "log_weight"])

    rows = id_and_text(docs, id_col, text_col)
    noise = -F.log(-F.log(unit_interval(F.xxhash64("id", F.lit(seed)))))
    drawn = saved(rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, log_weight double")
                  .withColumn("draw", F.col("log_weight") + noise))
    n = round(share * drawn.count())
    if not n:
        return drawn.withColumn("selected", F.lit(False))
    placed = drawn.withColumn("place", unit_interval(F.xxhash64("_metadata.file_path", "_metadata.row_index")))
    last = largest(drawn, "draw", n)
    ties = placed.where(F.col("draw") == last)
    last_place = largest(ties, "place", n - drawn.where(F.col("draw") > last).count())
    return placed.withColumn("selected", (F.col("draw") > last) | (F.col("draw") == last) & (F.col("place") >= last_place)).drop("place")
