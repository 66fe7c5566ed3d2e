"""Weighted rendezvous sharding with stable keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.common import saved, unit_interval, with_running_total


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard that wins ``key`` among the shards of ``weights``.

    Every shard draws a waiting time for the key from the hash of both, shorter
    for heavier shards, and the shortest wins.  A shard's draw doesn't depend on
    the others, so a new shard only takes rows and a removed one only gives
    them; shares follow the weights.  A null key is a key like any other.
    """
    shards = F.array(*(F.struct(F.lit(int(s)).alias("shard"), F.lit(float(w)).alias("weight"))
                       for s, w in sorted(weights.items()) if w > 0))
    draws = F.transform(shards, lambda x: F.struct(
        (-F.log(unit_interval(F.xxhash64(key, x["shard"]))) / x["weight"]).alias("wait"), x["shard"].alias("shard")))
    return F.array_min(draws)["shard"]


def place(rows: DataFrame, key_col: str, weights: Mapping[int, float]) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, counted from 0 without gaps.

    Within a shard rows lie in random but repeatable order of their keys; rows
    with one key share its shard and lie next to each other.  Columns that already
    have these names are replaced.  ``rows`` should be stored, as it is read twice.
    """
    drawn = rows.drop("shard", "slot").withColumns({"shard": rendezvous_shard(F.col(key_col), weights),
                              "_order": unit_interval(F.xxhash64(F.col(key_col), F.lit("slot")))})
    return with_running_total(drawn, "shard", ["_order", key_col], F.lit(1), "slot").drop("_order")


def shard_report(docs: DataFrame, id_col: str, text_col: str, shards: int) -> DataFrame:
    """Where each row goes, and where it would go with one more shard.

    Returns ``id``, ``size`` (UTF-8 bytes of the text plus 16 for its header),
    ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``.  A null text counts
    as an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = saved(docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 16).cast("long").alias("size"),
                             F.crc32(text.cast("binary")).alias("text_crc32")))
    return place(rows, "id", dict.fromkeys(range(shards), 1.0)).withColumn(
        "grown_shard", rendezvous_shard(F.col("id"), dict.fromkeys(range(shards + 1), 1.0)))
