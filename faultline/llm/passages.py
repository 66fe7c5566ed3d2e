"""Passages that repeat across documents, exactly or nearly."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.common import id_and_text, rows_of, saved, word_count
from faultline.operators.components import components
from faultline.llm.wordhash import BASE, IS_SPACE, WordHasher, chunks, mixed, powers

SHINGLE_WORDS = 5
# A paragraph ends with its line, or with a sentence; text put into the middle of a paragraph is then found as well.
PARAGRAPH = re.compile(rb"[^\n]+?(?:[.!?](?=[ \n])|(?=\n)|\Z)", re.S)
# Paragraphs a task remembers, to pass each on once.
REMEMBERED = 500_000


def band_count(similarity: float, rows: int, recall: float) -> int:
    """How many bands of ``rows`` minima let two texts of this similarity meet with probability ``recall``."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows)))


def sliding(op: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``op`` (minimum or maximum) over every ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values, done = op(values[:-done], values[done:]), 2 * done
    return op(values[:len(values) - width + done], values[width - done:]) if width > done else values


def chosen(hashes: np.ndarray, usable: np.ndarray, width: int) -> np.ndarray:
    """The places with the smallest hash among any ``width`` neighbours; of equal hashes the first.

    Which place is chosen depends on those neighbours alone, so equal texts
    choose equal places, about two in every ``width + 1``.
    """
    low = np.uint64((1 << 24) - 1)
    order = np.where(usable, (hashes & ~low) | (np.arange(len(hashes), dtype=np.uint64) & low), ~np.uint64(0))
    least = sliding(np.minimum, np.pad(order, width - 1, constant_values=~np.uint64(0)), width)
    return np.flatnonzero((sliding(np.maximum, least, width) == order) & usable)


class Chunk:
    """The words and paragraphs of some texts, as positions in all of them joined by spaces."""

    def __init__(self, hasher: WordHasher, texts: list[bytes]):
        self.words, self.edges = hasher.words([text.lower() for text in texts])
        data = np.frombuffer(b" ".join(texts), np.uint8)
        self.begins, self.ends = np.flatnonzero(np.diff(IS_SPACE[data], prepend=True, append=True)).reshape(-1, 2).T
        self.borders = np.cumsum([0, *(len(text) + 1 for text in texts)])
        spans = np.array([(n, *m.span()) for n, text in enumerate(texts) for m in PARAGRAPH.finditer(text)],
                         np.int64).reshape(-1, 3)
        spans[:, 1:] += self.borders[spans[:, :1]]
        low, high = np.searchsorted(self.begins, spans[:, 1:]).T
        # First and last word (exclusive) of every paragraph that has words.
        self.low, self.high = low[high > low], high[high > low]
        size = len(self.words)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.words * powers(BASE, size), dtype=np.uint64)])
        self._down = powers(pow(BASE, -1, 2**64), size)

    def hashes(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """A hash of the words in each stretch, wherever it stands."""
        return mixed((self._sums[high] - self._sums[low]) * self._down[low])

    def long(self, min_words: int) -> tuple[np.ndarray, np.ndarray]:
        """The paragraphs of at least ``min_words`` words."""
        return self.low[self.high - self.low >= min_words], self.high[self.high - self.low >= min_words]

    def sampled(self, min_words: int, always: int) -> np.ndarray:
        """First words of stretches of ``min_words`` words, one at least in any ``always`` words of a text."""
        low = np.arange(len(self.words) - min_words + 1)
        text = np.searchsorted(self.edges, low, "right") - 1
        return chosen(self.hashes(low, low + min_words), low + min_words <= self.edges[text + 1], always - min_words + 1)


def _cut(docs: DataFrame, min_words: int, emit: Callable, schema: str) -> DataFrame:
    """The batches that ``emit(ids, chunk, seen)`` makes of all chunks of texts with enough words.

    ``seen`` is a set that it may keep between the chunks of a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = WordHasher(), set()
        for ids, texts in rows_of(batches):
            for first, texts_together in chunks(texts):
                chunk = Chunk(hasher, texts_together)
                if len(chunk.words) >= min_words:
                    yield emit(ids.slice(first, len(texts_together)), chunk, seen)

    return docs.mapInArrow(run, schema)


def stretches(docs: DataFrame, min_words: int, always: int) -> DataFrame:
    """The places of each text that are looked for in other texts.

    These are the paragraphs of at least ``min_words`` words, and short stretches
    chosen by their hashes, so that any ``always`` words that two texts share
    hold one that both have chosen.  Returns ``id``, ``start`` and ``length`` (in
    UTF-8 bytes), ``words``, ``paragraph`` (a hash of the lower-cased words), and
    ``before`` and ``after``: in how many bytes on either side equal neighbours are looked for.
    """
    def emit(ids: pa.Array, chunk: Chunk, seen: set[int]) -> pa.RecordBatch:
        low, high = chunk.long(min_words)
        sampled = chunk.sampled(min_words, always)
        low, high = np.concatenate([low, sampled]), np.concatenate([high, sampled + min_words])
        text = np.searchsorted(chunk.edges, low, "right") - 1
        offset, start, end = chunk.borders[text], chunk.begins[low], chunk.ends[high - 1]
        # More equal neighbours than these have a stretch of their own.
        before = np.maximum(low - always, chunk.edges[text])
        after = np.minimum(high + always, chunk.edges[text + 1])
        return pa.RecordBatch.from_arrays([
            ids.take(pa.array(text)), *(pa.array(x, pa.int32()) for x in (start - offset, end - start, high - low)),
            pa.array(chunk.hashes(low, high).view(np.int64)),
            pa.array(start - chunk.begins[before], pa.int32()), pa.array(chunk.ends[after - 1] - end, pa.int32())],
            ["id", "start", "length", "words", "paragraph", "before", "after"])

    return _cut(docs, min_words, emit, f"id {docs.schema['id'].dataType.simpleString()}, start int, length int, "
                                       "words int, paragraph long, before int, after int")


def paragraphs(docs: DataFrame, min_words: int) -> DataFrame:
    """``paragraph`` and packed 32-bit ``shingles`` of the paragraphs of at least ``min_words`` words.

    A task leaves out most that it has passed on before, so a common one isn't shuffled for each of its places.
    """
    def emit(ids: pa.Array, chunk: Chunk, seen: set[int]) -> pa.RecordBatch:
        grams = chunk.words[:-SHINGLE_WORDS + 1].copy()
        for i in range(1, SHINGLE_WORDS):
            grams = mixed(grams + chunk.words[i:len(chunk.words) - SHINGLE_WORDS + 1 + i])
        packed = (grams >> np.uint64(32)).astype("<u4").tobytes()
        low, high = chunk.long(min_words)
        found = {own: (a, b) for own, a, b in zip(chunk.hashes(low, high).view(np.int64).tolist(), low.tolist(), high.tolist())
                 if own not in seen}
        if len(seen) > REMEMBERED:
            seen.clear()
        seen.update(found)
        return pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int64()),
             pa.array([packed[4 * a:4 * (b - SHINGLE_WORDS + 1)] for a, b in found.values()], pa.binary())],
            ["paragraph", "shingles"])

    return _cut(docs, min_words, emit, "paragraph long, shingles binary")


def _bands(texts: DataFrame, rows: int, bands: int, seed: int) -> DataFrame:
    """``paragraph`` and the ``key`` of each of its MinHash bands."""
    odds = np.random.default_rng(seed).integers(0, 2**63, (rows * bands, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 5000):
                part = batch.slice(at, 5000)
                packed = part.column("shingles").to_pylist()
                shingles = np.frombuffer(b"".join(packed), "<u4").astype(np.uint64)
                starts = np.cumsum([0, *(len(x) // 4 for x in packed)])[:-1]
                keys = []
                for band in range(bands):
                    key = np.full(len(packed), band, np.uint64)
                    for a, b in odds[band * rows:(band + 1) * rows]:
                        least = np.minimum.reduceat((shingles * a + b) >> np.uint64(24), starts)
                        key = mixed(key + least)
                    keys.append(key.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.tile(part.column("paragraph").to_numpy(), bands)),
                     pa.array(np.concatenate(keys))], ["paragraph", "key"])

    return texts.select("paragraph", "shingles").mapInArrow(run, "paragraph long, key long")


def jaccard(one: Column, two: Column) -> Column:
    """The shared part of two sets of packed 32-bit shingle hashes."""
    def compare(a: bytes, b: bytes) -> float:
        x, y = set(memoryview(a).cast("I")), set(memoryview(b).cast("I"))
        return len(x & y) / len(x | y)

    @F.pandas_udf("double")
    def compared(ones: pd.Series, twos: pd.Series) -> pd.Series:
        return pd.Series([compare(a, b) for a, b in zip(ones, twos)], dtype=float)

    return compared(one, two)


def outline(shingles: Column) -> Column:
    """How many different shingles a text has, and for each of 64 groups of them whether their number is odd."""
    @F.pandas_udf("size int, parity long")
    def outlined(packed: pd.Series) -> pd.DataFrame:
        sets = [np.unique(np.frombuffer(text, "<u4")) for text in packed]
        odd = [np.bitwise_xor.reduce(np.uint64(1) << (x >> np.uint32(26)).astype(np.uint64)) for x in sets]
        return pd.DataFrame({"size": [len(x) for x in sets], "parity": np.array(odd, np.uint64).view(np.int64)})

    return outlined(shingles)


def may_be_similar(one: Column, two: Column, similarity: float) -> Column:
    """False only for outlines of texts that are less similar.

    Every group that is odd in one text alone holds a shingle that the other
    lacks, and similar texts have few of those.
    """
    apart = F.bit_count(one["parity"].bitwiseXOR(two["parity"]))
    return apart * (1 + similarity) <= (one["size"] + two["size"]) * (1 - similarity) + 1e-6


def _similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Add ``similar`` to pairs ``a``, ``b`` of paragraphs, from their exact Jaccard similarity."""
    one = texts.select(F.col("paragraph").alias("a"), F.col("shingles").alias("_one"))
    two = texts.select(F.col("paragraph").alias("b"), F.col("shingles").alias("_two"))
    return pairs.join(one, "a").join(two, "b").withColumn("similar", jaccard("_one", "_two") >= similarity).drop(
        "_one", "_two")


def _buckets(texts: DataFrame, rows: int, similarity: float, recall: float) -> DataFrame:
    """``key`` and ``paragraph`` of every MinHash bucket that holds different texts, each text once."""
    keyed = _bands(texts, rows, band_count(similarity, rows, recall), seed=rows)
    bucket = Window.partitionBy("key")
    return saved(keyed.withColumns({"low": F.min("paragraph").over(bucket), "high": F.max("paragraph").over(bucket)})
                 .where("low <> high").select("key", "paragraph").distinct())


def _bucket_links(met: DataFrame, texts: DataFrame, similarity: float,
                  crowd: float) -> tuple[list[DataFrame], DataFrame]:
    """Links ``a``, ``b`` that join what is similar in each bucket, and the texts of buckets left for finer bands.

    Every text is compared with the one of its bucket that has most copies; only
    those unlike it are compared with all others there whose outlines allow it.
    What is left out is a pair that this text links anyway, or one that can't be
    similar.  A bucket of more than ``crowd`` texts, some of them unlike, is left
    for finer bands instead.
    """
    counted = met.join(texts.select("paragraph", "copies", "outline"), "paragraph")
    hubs = counted.groupBy("key").agg(F.max(F.struct("copies", "paragraph")).alias("top"), F.count("*").alias("n"))
    members = saved(counted.drop("copies").join(hubs.select("key", "n", F.col("top.paragraph").alias("hub")), "key")
                    .where("hub <> paragraph"))
    to_hub = saved(_similar(members.select(F.col("hub").alias("a"), F.col("paragraph").alias("b")).distinct(),
                            texts, similarity))
    unlike = saved(members.join(to_hub.where("not similar"), (F.col("hub") == F.col("a")) & (F.col("paragraph") == F.col("b")),
                                "left_semi"))
    others = (unlike.where(F.col("n") <= crowd).select("key", F.col("paragraph").alias("a"), F.col("outline").alias("one"))
              .join(members.select("key", F.col("paragraph").alias("b"), F.col("outline").alias("two")), "key")
              .where((F.col("a") != F.col("b")) & may_be_similar(F.col("one"), F.col("two"), similarity))
              .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    crowded = met.join(unlike.where(F.col("n") > crowd).select("key").distinct(), "key", "left_semi")
    return ([to_hub.where("similar").select("a", "b"), _similar(others, texts, similarity).where("similar").select("a", "b")],
            texts.join(crowded.select("paragraph").distinct(), "paragraph", "left_semi"))


def equal_neighbours(before: Column, after: Column, first_before: Column, first_after: Column) -> Column:
    """Over how many bytes and words the texts around two equal stretches are equal too, on either side."""
    def common(ones: list[bytes], twos: list[bytes]) -> int:
        return next((n for n, (one, two) in enumerate(zip(ones, twos)) if one != two), min(len(ones), len(twos)))

    @F.pandas_udf("left int, right int, more int")
    def compared(before: pd.Series, after: pd.Series, first_before: pd.Series, first_after: pd.Series) -> pd.DataFrame:
        rows = []
        for a, b, c, d in zip(before, after, first_before, first_after):
            left = common(a.lower().split()[::-1], c.lower().split()[::-1])
            right = common(b.lower().split(), d.lower().split())
            rows.append((len(a) - len(_without_last(a, left)) if left else 0,
                         len(b) - len(_without_last(b[::-1], right)) if right else 0, left + right))
        return pd.DataFrame(rows, columns=["left", "right", "more"])

    return compared(before, after, first_before, first_after)


def _without_last(text: bytes, words: int) -> bytes:
    """The text up to where its last ``words`` words begin."""
    rest = text.rsplit(None, words)
    kept = rest[0] if len(rest) > words else b""
    return text[:len(text) - len(text[len(kept):].lstrip())]


def _extended(found: DataFrame, rows: DataFrame) -> DataFrame:
    """Leave out places inside others, and extend those to be removed over neighbouring words that the first
    document of their cluster has as well."""
    found = saved(found)
    end = F.col("start") + F.col("length")
    own, removed_end = Window.partitionBy("id"), F.when(F.col("removed"), end)
    earlier = own.orderBy("start", F.desc("length"), F.desc("removed")).rowsBetween(Window.unboundedPreceding, -1)
    later = own.orderBy(end.desc(), "start").rowsBetween(Window.unboundedPreceding, -1)
    # A place to be removed counts also inside one that is kept.
    placed = saved(found.withColumns({
        "_reached": F.when(F.col("removed"), F.max(removed_end).over(earlier)).otherwise(F.max(end).over(earlier)),
        "_next": F.min(F.when(F.col("removed"), F.col("start"))).over(later)})
                   .where(F.coalesce(F.col("_reached") < end, F.lit(True)))
                   .withColumns({"before": F.when(F.col("_reached") >= F.col("start") - 1, 0).otherwise(F.col("before")),
                                 "after": F.when(F.col("_next") <= end + 1, 0).otherwise(F.col("after"))})
                   .withColumn("open", F.coalesce("removed", F.lit(False)) & (F.col("before") + F.col("after") > 0))
                   .drop("_reached", "_next"))
    asked = placed.where("open")
    place = ["id", "start", "length", "before", "after", "words", "first_id"]
    firsts = (found.where("not removed").join(asked.select("cluster").distinct(), "cluster", "left_semi")
              .groupBy("cluster").agg(F.min(F.struct(*place)).alias("first")))
    wanted = saved(asked.select("cluster", *place, F.lit(False).alias("kept")).union(
        firsts.select("cluster", "first.*", F.lit(True))))
    # Texts without such a place are left out before any is shuffled.
    texts = rows.join(saved(wanted.select("id").distinct()), "id", "left_semi")
    around = saved(wanted.join(texts, "id").select(
        "cluster", "id", "start", "length", "words", "first_id", "kept",
        F.expr("substring(text, start - before + 1, before)").alias("before"),
        F.expr("substring(text, start + length + 1, after)").alias("after")))
    firsts = around.where("kept").select("cluster", F.col("before").alias("_before"), F.col("after").alias("_after"))
    grown = around.where("not kept").join(firsts, "cluster").withColumn(
        "x", equal_neighbours(F.col("before"), F.col("after"), F.col("_before"), F.col("_after")))
    return placed.where("not open").select("id", "start", "length", "words", "cluster", "first_id", "removed").union(
        grown.select("id", F.col("start") - F.col("x.left"), F.col("length") + F.col("x.left") + F.col("x.right"),
                     F.col("words") + F.col("x.more"), "cluster", "first_id", F.lit(True)))


def _copies(rows: DataFrame, min_words: int) -> DataFrame:
    """Whole texts that are equal byte for byte, as places like those of ``stretches`` with their cluster.

    What else is found inside a copy needs no place of its own then.
    """
    whole = saved(rows.select("id", F.xxhash64("text").alias("cluster"), F.sha2("text", 256).alias("digest"),
                              F.octet_length("text").alias("length"), word_count(F.col("text").cast("string")).cast("int").alias("words"))
                  .where(F.col("words") >= min_words))
    shared = saved(whole.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last"))
                   .where("first_id <> last").drop("last"))
    return whole.join(shared, "digest").select(
        "id", F.lit(0).alias("start"), "length", "words", F.lit(0).alias("before"), F.lit(0).alias("after"),
        "cluster", "first_id")


def _repeated(places: DataFrame, linked: DataFrame) -> DataFrame:
    """The places whose paragraph, or one linked with it, occurs in several documents, with ``cluster`` and ``first_id``.

    All places are dealt out once, by their paragraph; only those that repeat or are linked are stored.
    """
    same = Window.partitionBy("paragraph")
    kept = saved(places.withColumns({"first_id": F.min("id").over(same), "last": F.max("id").over(same)})
                 .join(linked, F.col("paragraph") == F.col("node"), "left")
                 .where("node is not null or first_id <> last")
                 .withColumn("cluster", F.coalesce("component", "paragraph")).drop("paragraph", "component"))
    joined = kept.where("node is not null")
    across = saved(joined.groupBy("cluster").agg(F.min("first_id").alias("first_id"), F.max("last").alias("last"))
                   .where("first_id <> last").drop("last"))
    return (kept.where("node is null").drop("node", "last")
            .unionByName(joined.drop("node", "first_id", "last").join(across, "cluster")))


def repeated_passages(docs: DataFrame, id_col: str, text_col: str, min_words: int = 10, always: int = 30,
                      similarity: float = 0.8, recall: float = 0.98, band_rows: int = 3, fine_rows: int = 8,
                      crowd: int = 50) -> DataFrame:
    """Passages that also occur in another document, word for word or nearly.

    Returns one row per such place: ``id``, ``start`` and ``length`` (UTF-8
    bytes of the text), ``words``, ``cluster``, ``first_id`` (the smallest id in
    which the cluster occurs) and ``removed``, false only for places in that
    document.  Places may overlap.  Passages of fewer than ``min_words`` words (5
    at least) are left alone; null and empty texts have none, and neither have
    rows without an id.  Ids must be unique.

    Paragraphs of ``min_words`` words or more are found if they are similar.
    Any ``always`` equal words are found as well, wherever they begin and end.
    Places to be removed reach as far as their words equal those around the
    cluster's first place.  A text that equals another as a whole is one place.

    Paragraphs meet in MinHash bands, tuned so that two of the given similarity
    do with probability ``recall``, and are then compared exactly.  Only buckets
    with different texts matter, and equal texts count once in them.  Where many
    versions of one text crowd a bucket, they are dealt out again by bands of
    more minima, which only closer texts share.
    """
    rows = id_and_text(docs, id_col, text_col).where("id is not null")
    min_words = max(min_words, SHINGLE_WORDS)
    comparable = paragraphs(rows, min_words)
    met = _buckets(comparable, band_rows, similarity, recall)
    texts = saved(comparable.join(saved(met.select("paragraph").distinct()), "paragraph", "left_semi").groupBy("paragraph")
                  .agg(F.count("*").alias("copies"), F.first("shingles").alias("shingles"))
                  .withColumn("outline", outline("shingles")))
    links, crowded = _bucket_links(met, texts, similarity, crowd)
    crowded = saved(crowded)
    fine_links, _ = _bucket_links(_buckets(crowded, fine_rows, similarity, recall), crowded, similarity, math.inf)
    linked = saved(components(reduce(DataFrame.union, links + fine_links)))
    places = stretches(rows, min_words, max(always, min_words))
    found = _repeated(places, linked).unionByName(_copies(rows, min_words))
    return _extended(found.withColumn("removed", F.col("id") != F.col("first_id")), rows)
