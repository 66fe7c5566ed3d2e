"""Mixing sources of text to target weights, in words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.common import saved, unit_interval, with_running_total, word_count


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, epochs: float) -> DataFrame:
    """How many words each source gives to a mix of ``share`` times all words.

    ``sizes`` has ``source`` and ``source_size``.  Sources take their weights in
    code-point order, null last, starting again when ``weights`` runs out.  Each
    gets words in proportion, but at most ``epochs`` times its size; what it
    can't take goes to the others by weight.

    All words are given out when every source has ``min(limit, weight * level)``
    for one common level.  A source is at its limit exactly if that sum, with
    the level that fills this source, doesn't exceed what is to be given out.
    The windows run over one row per source.
    """
    everywhere = Window.partitionBy()
    ranked = sizes.withColumn("n", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weighed = ranked.withColumns({
        "weight": F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("n") % len(weights) + 1).cast("int")),
        "limit": F.col("source_size") * float(epochs),
        "all": F.sum("source_size").over(everywhere) * float(share)})
    filled = weighed.withColumn("fills_at", F.col("limit") / F.col("weight"))
    up_to_here = Window.orderBy("fills_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    given = (F.sum("limit").over(up_to_here)
             + F.col("fills_at") * (F.sum("weight").over(everywhere) - F.sum("weight").over(up_to_here)))
    at_limit = filled.withColumn("at_limit", given <= F.col("all"))
    rest = F.col("all") - F.sum(F.when(F.col("at_limit"), F.col("limit")).otherwise(0.0)).over(everywhere)
    open_weight = F.sum(F.when(F.col("at_limit"), 0.0).otherwise(F.col("weight"))).over(everywhere)
    return at_limit.select("source", "source_size", F.when(F.col("at_limit"), F.col("limit"))
                           .otherwise(F.least("limit", F.col("weight") * rest / open_weight)).alias("target"))


def _order(id_col: str, order_by: Sequence[Column], seed: int) -> Column:
    return unit_interval(F.xxhash64(*(order_by or [F.col(id_col)]), F.lit(seed)))


def _placed(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: Sequence[float], share: float,
            epochs: float, seed: int, order_by: Sequence[Column]) -> DataFrame:
    """Every row's place in its source, and how often the source is taken whole (``rounds``) before the last round."""
    rows = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                             word_count(F.col(text_col)).alias("size"), _order(id_col, order_by, seed).alias("_order")))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, epochs)
    targets = targets.select(F.col("source").alias("_source"), "source_size", "target")
    placed = with_running_total(rows, "source", ["_order", "id", "size"], F.col("size"), "before")
    budget = F.floor(F.col("target") + 1e-6)
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    # What the last round may still take when it comes to this row.
    left = budget - rounds * F.col("source_size") - F.col("before")
    return placed.join(targets, F.col("source").eqNullSafe(F.col("_source"))).withColumns({"rounds": rounds, "left": left})


def mix(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: Sequence[float],
        share: float = 1.0, epochs: float = 1.0, seed: int = 17, order_by: Sequence[Column] = ()) -> DataFrame:
    """How many words of each row a mix of the sources takes.

    Every source is put in random but repeatable order, drawn from the columns
    ``order_by`` (the id if there are none), and taken from its start
    until its target (see ``source_targets``) is reached to the word, going round
    again where the target exceeds the source.  Returns one row per input row:
    ``id``, ``size`` (words), ``source_size``, ``target`` and ``taken``, repeats
    counted.  So a source is taken whole some number of times, then once more up
    to the row at which it is cut.  Null sources form one source; null and
    wordless texts have size 0 and give nothing.
    """
    placed = _placed(docs, id_col, text_col, source_col, weights, share, epochs, seed, order_by)
    last = F.greatest(F.lit(0), F.least("size", "left"))
    return placed.select("id", "size", "source_size", "target", (F.col("rounds") * F.col("size") + last).cast("long").alias("taken"))


def mixed_rows(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: Sequence[float],
               share: float = 1.0, epochs: float = 1.0, seed: int = 17, order_by: Sequence[Column] = ()) -> DataFrame:
    """The rows of ``docs`` as ``mix`` takes them, with all their columns.  Ids must be unique.

    A row taken more than once is repeated.  The one row at which a source is cut
    keeps only its first words in that round.  A row is compared with the place
    where its source is cut, one for each source, so the texts stay where they are.
    """
    placed = _placed(docs, id_col, text_col, source_col, weights, share, epochs, seed, order_by)
    cuts = saved(placed.groupBy("source").agg(F.max("rounds").alias("rounds"), F.max(F.when(
        (F.col("left") > 0) & (F.col("size") > 0), F.struct(F.struct("_order", "id").alias("place"), "left"))).alias("cut")))
    # The row's own columns stay in one struct, so that their names can't clash.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(text_col).alias("text"),
                       F.col(source_col).alias("row_source"),
                       F.struct(_order(id_col, order_by, seed).alias("_order"), F.col(id_col).alias("id")).alias("here"))
    joined = rows.where(word_count(F.col("text")) > 0).join(cuts, F.col("row_source").eqNullSafe(F.col("source")))
    # Whole copies, and what the last round takes: all of a row before the cut, some words of the row at it.
    texts = F.transform(F.sequence(F.lit(0), F.col("rounds").cast("int")), lambda n: F.when(
        (n < F.col("rounds")) | (F.col("here") < F.col("cut.place")), F.col("text")).when(
        F.col("here") == F.col("cut.place"), _first_words("text", F.col("cut.left").cast("int"))))
    taken = joined.select("row", F.explode(F.filter(texts, lambda text: text.isNotNull())).alias("text"))
    return taken.select(*((F.col("text") if c == text_col else F.col("row").getField(c)).alias(c) for c in docs.columns))


def _first_words(text_col: str, n: Column) -> Column:
    """The text up to its ``n``-th word, whole if it has no more."""
    pieces = F.regexp_extract_all(text_col, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    return F.when(word_count(F.col(text_col)) <= n, F.col(text_col)).otherwise(F.array_join(F.slice(pieces, 1, n), ""))
