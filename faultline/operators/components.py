"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.session import stored


def components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (columns ``a``, ``b``; any order, repeats allowed).

    Returns ``node`` and ``component``, the component's smallest node.  Nodes
    without a link to another node don't appear; no links give no rows.

    In each round every node moves to that one of its neighbours, or itself,
    that comes first in an order drawn anew for the round.  Links are then drawn
    between the new places and the round repeats on what is left, a fraction of
    it.  A long chain therefore needs a number of rounds that grows with the
    logarithm of its length.  Minima are taken before rows are shuffled, so a
    node with very many neighbours is no burden.
    """
    left = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                  .distinct(), "links")
    placed = None
    turn = 0
    while not left.isEmpty():
        turn += 1
        first = F.struct(F.xxhash64(F.col("other"), F.lit(turn)).alias("rank"), F.col("other"))
        around = left.select("a", F.explode(F.array(
            F.struct(F.col("a").alias("node"), F.col("a").alias("other")),
            F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
            F.struct(F.col("b").alias("node"), F.col("a").alias("other")),
            F.struct(F.col("b").alias("node"), F.col("b").alias("other")))).alias("x")).select("x.*")
        moves = stored(around.groupBy("node").agg(F.min(first).alias("to")).select("node", F.col("to.other").alias("to")), "moves")
        to_a = moves.select(F.col("node").alias("a"), F.col("to").alias("new_a"))
        to_b = moves.select(F.col("node").alias("b"), F.col("to").alias("new_b"))
        left = stored(left.join(to_a, "a").join(to_b, "b").where("new_a <> new_b")
                      .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(),
                      "links")
        if placed is None:
            placed = moves.withColumnRenamed("to", "place")
        else:
            next_place = moves.withColumnRenamed("node", "place")
            placed = (placed.join(next_place, "place", "left")
                      .select("node", F.coalesce("to", "place").alias("place")))
    if placed is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = placed.groupBy("place").agg(F.min("node").alias("component"))
    return placed.join(smallest, "place").select("node", "component")
