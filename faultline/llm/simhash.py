"""Near-duplicate texts by SimHash, with candidates from chains of equal segments."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from faultline.llm.common import id_and_text, rows_of, saved, words_of
from faultline.operators.components import components

BITS = 64
# Shingles whose bits are counted at once.
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The SimHash of a text: a bit is 1 if it is 1 in over half the shingles' hashes.

    Shingles are runs of ``shingle_words`` lower-cased words, repeats included;
    a shorter text is one shingle, a text without words has fingerprint 0.
    """
    words = words_of(text)
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    total = len(words) - size + 1
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        n = min(SHINGLES_AT_ONCE, total - start)
        hashes = np.fromiter(map(xxh64_intdigest, islice(shingles, n), repeat(seed)), "<u8", n)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """``id`` and ``fingerprint`` (the 64 bits as a long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in rows_of(batches):
            prints = np.array([fingerprint(t, shingle_words, seed) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([ids, pa.array(prints)], ["id", "fingerprint"])

    rows = id_and_text(docs, id_col, text_col)
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _signed(bits: int) -> int:
    return bits - 2**64 if bits >= 2**63 else bits


def _segment_masks(segments: int) -> list[int]:
    edges = [round(i * BITS / segments) for i in range(segments + 1)]
    return [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]


def _chain_mask(masks: list[int], start: int, length: int) -> int:
    return sum(masks[(start + i) % len(masks)] for i in range(length))


def _links(prints: DataFrame, max_bits: int, segments: int, bucket_size: int) -> DataFrame:
    """Pairs ``a``, ``b`` that join all distinct fingerprints at most ``max_bits`` apart.

    Cut the bits into a ring of segments.  If two fingerprints differ in at most
    ``max_bits`` bits, then from some segment on every chain of the next n
    segments differs in at most ``n * max_bits / segments`` bits.  Chains short
    enough for a budget below one bit must be equal, which makes them a join
    key; longer chains prune what the key brings together before all bits count.

    In a bucket of more than ``bucket_size`` fingerprints nothing is compared in
    pairs.  There, fingerprints are joined through the values halfway between
    them: two are in reach exactly if they share a value within half the
    distance of each, and few distinct fingerprints can share one.
    """
    masks = _segment_masks(segments)
    equal = min(segments, (segments - 1) // max_bits if max_bits else segments)
    keyed = prints.select("fingerprint", F.explode(F.array(*(
        F.struct(F.lit(i).alias("start"),
                 F.col("fingerprint").bitwiseAND(F.lit(_signed(_chain_mask(masks, i, equal)))).alias("key"))
        for i in range(segments)))).alias("x")).select("fingerprint", "x.*")
    crowded = saved(keyed.groupBy("start", "key").agg(F.count("*").alias("n")).where(F.col("n") > bucket_size)
                    .drop("n"))

    calm = keyed.join(crowded, ["start", "key"], "left_anti")
    one, two = calm.withColumnRenamed("fingerprint", "a"), calm.withColumnRenamed("fingerprint", "b")
    differing = F.col("a").bitwiseXOR(F.col("b"))

    def within(length: int) -> Column:
        chains = F.array(*(F.lit(_signed(_chain_mask(masks, i, length))) for i in range(segments)))
        return F.bit_count(differing.bitwiseAND(F.get(chains, F.col("start")))) <= length * max_bits // segments

    close = F.col("a") < F.col("b")
    for length in range(equal + 1, segments):
        close &= within(length)
    pairs = (one.join(two, ["start", "key"]).where(close & (F.bit_count(differing) <= max_bits)).select("a", "b"))

    near, far = max_bits // 2, max_bits - max_bits // 2
    flips = [F.struct(F.lit(_signed(sum(1 << i for i in bits))).alias("flip"), F.lit(n <= near).alias("is_near"))
             for n in range(far + 1) for bits in combinations(range(BITS), n)]
    halfway = (keyed.join(crowded, ["start", "key"], "left_semi").select("fingerprint").distinct()
               .select("fingerprint", F.explode(F.array(*flips)).alias("x"))
               .groupBy(F.col("fingerprint").bitwiseXOR(F.col("x.flip")).alias("middle"))
               .agg(F.min(F.when(F.col("x.is_near"), F.col("fingerprint"))).alias("a"),
                    F.collect_set("fingerprint").alias("all"))
               .where("a is not null and size(all) > 1")
               .select("a", F.explode("all").alias("b")).where("a <> b"))
    return pairs.union(halfway)


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3, max_bits: int = 2,
                    seed: int = 42, segments: int = 5, bucket_size: int = 1000) -> DataFrame:
    """Group the rows whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``id``, ``fingerprint`` (long) and
    ``component``, the smallest id that can be reached over links of at most
    ``max_bits`` differing bits.  Equal fingerprints are always linked, also
    those of null and wordless texts (0).  Rows that share an id share its
    component; an empty table gives an empty result.
    """
    rows = saved(fingerprints(docs, id_col, text_col, shingle_words, seed))
    prints = saved(rows.groupBy("fingerprint").agg(F.min("id").alias("first")))
    linked = components(_links(prints, max_bits, segments, bucket_size))
    grouped = (prints.join(linked, F.col("fingerprint") == F.col("node"), "left")
               .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")))
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component"))
    return (rows.join(grouped.join(smallest, "group").select("fingerprint", "component"), "fingerprint")
            .select("id", "fingerprint", "component"))
