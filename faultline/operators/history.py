"""The raw version history (slowly changing dimension, type 2).

Every stored version of an event is one row: the 32 flat columns plus
``is_valid``, ``valid_from``, ``valid_to`` (load times) and ``hash_value`` (a
payload fingerprint).  A merge closes the valid versions whose payload changed
and appends new valid versions; it never deletes.

Payload equality is exact and null-safe over the 31 payload columns (struct
``<=>``), so the stored ``hash_value`` of rows written by another loader never
has to agree with this library's fingerprint.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline import schemas, session
from faultline.functions.fingerprint import fingerprint
from faultline.operators.shape import latest_per_key
from faultline.sources.parted import PartedTable

PAYLOAD = schemas.PAYLOAD_COLUMNS
FLAT = schemas.FLAT_COLUMNS
HISTORY = schemas.HISTORY_COLUMNS

# Rows of a history that one task of a repair holds in memory.
ROWS_PER_TASK = 50_000


def _payload(alias: str | None = None) -> Column:
    prefix = f"{alias}." if alias else ""
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in PAYLOAD])


def ts_literal(value: dt.datetime | str) -> Column:
    """A UTC timestamp literal."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(value))


def empty_history(spark: SparkSession) -> DataFrame:
    """A history table that does not exist yet reads as an empty typed table."""
    return spark.createDataFrame([], schemas.HISTORY_SCHEMA)


def batch_per_id(conformed: DataFrame, landed_at: DataFrame | None = None) -> DataFrame:
    """One row per id: greatest ``properties_updated`` (null lowest), then the
    object landed last, then the greater path and fingerprint (deterministic).

    ``conformed`` carries ``path`` lineage; ``landed_at`` maps ``path`` to its
    landing time.
    """
    df = conformed
    if landed_at is not None:
        df = df.join(landed_at.select("path", "landed_at"), "path", "left")
    else:
        df = df.withColumn("landed_at", F.lit(None).cast("timestamp"))
    df = df.withColumn("_fp", fingerprint(PAYLOAD))
    best = latest_per_key(df.select("id", *PAYLOAD, "landed_at", "path", "_fp"), ["id"],
                          [F.col(schemas.REVISION_TIME), F.col("landed_at"), F.col("path"), F.col("_fp")])
    return best.select(*FLAT)


def new_versions(batch: DataFrame, load_ts: Column, last_valid: Column | None = None) -> DataFrame:
    """Batch rows as history rows valid from ``load_ts``."""
    is_valid = F.lit(True) if last_valid is None else last_valid
    return batch.select(
        *FLAT,
        is_valid.alias("is_valid"),
        load_ts.alias("valid_from"),
        F.when(~is_valid, load_ts).otherwise(F.lit(None).cast("timestamp")).alias("valid_to"),
        fingerprint(PAYLOAD).alias("hash_value"),
    )


def first_load(batch: DataFrame, load_ts: Column) -> DataFrame:
    """Create a history from a first batch (one row per id)."""
    return new_versions(batch, load_ts)


def _match(history: DataFrame, firsts: DataFrame, load_ts: Column,
           close_all: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Join the history with one candidate row per id.

    Returns the rewritten history (changed valid rows closed at ``load_ts``)
    and the ids whose candidate equals one of their valid rows.  History rows
    of ids absent from ``firsts`` pass through untouched; when ``firsts`` is
    small (a daily batch) adaptive execution broadcasts it and the history is
    never shuffled.
    """
    cand_cols = [F.col("id").alias("_bid"), _payload().alias("_bpayload")]
    if close_all is not None:
        cand_cols.append(close_all.alias("_close_all"))
    cand = firsts.select(*cand_cols)
    joined = history.join(cand, F.col("id") == F.col("_bid"), "left")
    matched = F.col("_bid").isNotNull()
    equal = _payload().eqNullSafe(F.col("_bpayload"))
    closing = F.col("is_valid") & matched & ~equal
    if close_all is not None:
        closing = closing | (F.col("is_valid") & matched & F.col("_close_all"))
    rewritten = joined.select(
        *FLAT,
        F.when(closing, F.lit(False)).otherwise(F.col("is_valid")).alias("is_valid"),
        "valid_from",
        F.when(closing, load_ts).otherwise(F.col("valid_to")).alias("valid_to"),
        "hash_value",
    )
    unchanged = joined.where(F.col("is_valid") & matched & equal).select("id").distinct()
    return rewritten, unchanged


def expire(history: DataFrame, batch: DataFrame, load_ts: Column) -> DataFrame:
    """The valid rows a merge closes, in their closed form."""
    closed_now = (F.col("is_valid") & F.col("_bid").isNotNull()
                  & ~_payload().eqNullSafe(F.col("_bpayload")))
    cand = batch.select(F.col("id").alias("_bid"), _payload().alias("_bpayload"))
    return (history.join(cand, F.col("id") == F.col("_bid"))
            .where(closed_now)
            .select(*FLAT, F.lit(False).alias("is_valid"), "valid_from",
                    load_ts.alias("valid_to"), "hash_value"))


def insert(history: DataFrame, batch: DataFrame, load_ts: Column) -> DataFrame:
    """Batch rows with no equal valid version, as new valid versions."""
    valid = history.where("is_valid").select(F.col("id").alias("_hid"), _payload().alias("_hpayload"))
    fresh = batch.join(valid, (F.col("id") == F.col("_hid"))
                       & _payload().eqNullSafe(F.col("_hpayload")), "left_anti")
    return new_versions(fresh, load_ts)


def merge(history: DataFrame, batch: DataFrame, load_ts: Column) -> DataFrame:
    """Merge a batch (one row per id) into the history at one load time.

    Closed, unchanged and absent rows stay as stored; changed valid rows are
    closed; batch rows without an equal valid version are appended.  Merging
    the same batch again changes nothing.
    """
    rewritten, unchanged = _match(history, batch, load_ts)
    fresh = batch.join(unchanged, "id", "left_anti")
    return rewritten.unionByName(new_versions(fresh, load_ts))


def merge_into(table: PartedTable, batch: DataFrame, load_ts: Column) -> list[str]:
    """``merge`` a batch into a history stored in buckets of ids, and write only the buckets with an id of the batch.

    Closed and appended versions become visible in one step.  Returns the buckets
    written.
    """
    batch = session.stored(batch, "batch")
    touched = [r[0] for r in batch.select(table.part).distinct().collect()]
    if touched:
        table.replace(merge(table.read(touched), batch, load_ts), touched)
    return touched


def close_ids(table: PartedTable, ids: DataFrame, load_ts: Column) -> list[str]:
    """Close all valid versions of ``ids`` (one column, no repeats) in a history stored in buckets of ids.

    No row is deleted, so an ordinary merge makes an id valid again.  Returns the
    buckets written.
    """
    touched = [r[0] for r in ids.select(table.part).distinct().collect()]
    if touched:
        rows = table.read(touched)
        marked = rows.join(ids.withColumn("_closing", F.lit(True)), "id", "left")
        closing = F.col("is_valid") & F.col("_closing").isNotNull()
        table.replace(marked.withColumns({"valid_to": F.when(closing, load_ts).otherwise(F.col("valid_to")),
                                          "is_valid": F.col("is_valid") & ~closing}).select(rows.columns), touched)
    return touched


def drop_repeats(versions: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Per id, drop versions whose payload equals the previous one in ``order``."""
    w = Window.partitionBy("id").orderBy(*order)
    prev = F.lag(_payload()).over(w)
    return (versions.withColumn("_prev", prev)
            .where(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(_payload()))
            .drop("_prev"))


def match_versions(history: DataFrame, versions: DataFrame, order: Sequence[Column],
                   load_ts: Column) -> tuple[DataFrame, DataFrame]:
    """The history with changed versions closed, and those of ``versions`` it lacks.

    The latter keep their columns; ``_rn`` of ``_k`` is their place among the
    new versions of their id.
    """
    chain = drop_repeats(versions, order)
    w = Window.partitionBy("id").orderBy(*order)
    chain = (chain.withColumn("_rn", F.row_number().over(w))
             .withColumn("_k", F.count(F.lit(1)).over(Window.partitionBy("id"))))
    firsts = chain.where("_rn = 1")
    rewritten, unchanged = _match(history, firsts, load_ts, close_all=F.col("_k") >= 2)
    return rewritten, chain.join(unchanged.withColumn("_rn", F.lit(1)), ["id", "_rn"], "left_anti")


def merge_versions(history: DataFrame, versions: DataFrame, order: Sequence[Column],
                   load_ts: Column) -> DataFrame:
    """Merge several new versions per id at one load time.

    Equivalent to merging each window's batch in ``order`` one after another
    with the same ``load_ts``: consecutive equal payloads collapse, the first
    version is compared with the valid history rows as in ``merge``, and all
    new versions but the last are stored already closed.
    """
    rewritten, fresh = match_versions(history, versions, order, load_ts)
    return rewritten.unionByName(new_versions(fresh, load_ts, last_valid=F.col("_rn") == F.col("_k")))


def replay(versions: DataFrame, load_ts_col: str, order: Sequence[Column]) -> DataFrame:
    """Build a history from nothing by merging batches one after another,
    each at its own load time (``load_ts_col``), in ``order``.

    Per id, consecutive equal payloads collapse; each remaining version is
    valid from its load time until the next version's load time.
    """
    chain = drop_repeats(versions, order)
    w = Window.partitionBy("id").orderBy(*order)
    nxt = F.lead(F.col(load_ts_col)).over(w)
    last = F.lead(F.lit(1)).over(w).isNull()
    return chain.select(
        *FLAT,
        last.alias("is_valid"),
        F.col(load_ts_col).alias("valid_from"),
        F.when(~last, nxt).otherwise(F.lit(None).cast("timestamp")).alias("valid_to"),
        fingerprint(PAYLOAD).alias("hash_value"),
    )


def as_of(history: DataFrame, at: Column) -> DataFrame:
    """Rows valid at load time ``at`` by their audit interval."""
    return history.where((F.col("valid_from") <= at)
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def null_repair(history: DataFrame, markers: Sequence[str] = ("None", "nan")) -> DataFrame:
    """Turn the text markers an old loader stored for missing strings back
    into nulls, in every string column but the key."""
    strings = set(schemas.string_columns(schemas.HISTORY_FIELDS)) - {schemas.KEY}
    cols = [F.when(F.col(c).isin(*markers), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
            if c in strings else F.col(c) for c in history.columns]
    return history.select(*cols)


def _without_repeats(history: DataFrame) -> DataFrame:
    """One of the rows that are equal in every column but ``hash_value``."""
    return history.groupBy(*(c for c in HISTORY if c != "hash_value")).agg(F.min("hash_value").alias("hash_value"))


def repair(history: DataFrame) -> DataFrame:
    """Give each id at most one valid version, and every version consistent audit columns.

    Of an id's valid versions the last loaded one stays valid, ties by the later
    revision.  A closed version without a possible end ends when the id's next
    version begins, or at once if there is none.  Rows equal but for their hash
    become one.  Repairing again changes nothing.

    A task holds its rows several times over, so a longer history gets more tasks, not larger ones.
    """
    tasks = max(history.sparkSession.sparkContext.defaultParallelism, math.ceil(history.count() / ROWS_PER_TASK))
    rows = _without_repeats(history.repartition(tasks, "id"))
    newest = Window.partitionBy("id").orderBy(F.desc("is_valid"), F.desc("valid_from"), F.desc_nulls_last(schemas.REVISION_TIME))
    later = Window.partitionBy("id").orderBy(F.unix_micros("valid_from")).rangeBetween(1, Window.unboundedFollowing)
    ranked = rows.withColumns({"_stays": F.col("is_valid") & (F.row_number().over(newest) == 1),
                               "_next": F.min("valid_from").over(later)})
    end = F.when(F.col("valid_to") >= F.col("valid_from"), F.col("valid_to")).otherwise(F.coalesce("_next", "valid_from"))
    return _without_repeats(ranked.withColumns({"is_valid": F.col("_stays"), "valid_to": F.when(~F.col("_stays"), end)})
                            ).select(*HISTORY)


def integrity_faults(history: DataFrame) -> DataFrame:
    """Ids with more than one valid row or inconsistent audit columns."""
    bad = ((F.col("is_valid") & F.col("valid_to").isNotNull())
           | (~F.col("is_valid") & F.col("valid_to").isNull())
           | (~F.col("is_valid") & (F.col("valid_to") < F.col("valid_from"))))
    return (history.groupBy("id").agg(
                F.count_if(F.col("is_valid")).alias("n_valid"),
                F.coalesce(F.max(bad), F.lit(False)).alias("bad_audit"))
            .where((F.col("n_valid") > 1) | F.col("bad_audit")))


def version_diffs(history: DataFrame) -> DataFrame:
    """For each stored revision after an id's first: the payload columns that
    differ from the revision before it, in table order.

    Repartitioning on ``id`` first lets the exact-duplicate removal and the
    per-id window share one shuffle.
    """
    distinct = history.repartition("id").dropDuplicates()
    w = Window.partitionBy("id").orderBy("valid_from", schemas.REVISION_TIME, "hash_value", "is_valid")
    changed = F.array(*[
        F.when(~F.col(c).eqNullSafe(F.lag(F.col(c)).over(w)), F.lit(c)) for c in PAYLOAD
    ])
    return (distinct.select("id", "valid_from", schemas.REVISION_TIME,
                            F.row_number().over(w).alias("_rn"),
                            F.filter(changed, lambda x: x.isNotNull()).alias("changed"))
            .where("_rn > 1").drop("_rn"))


def event_cursor(history: DataFrame) -> DataFrame:
    """The latest event time over all rows; no row when there is none."""
    last = F.max(schemas.EVENT_TIME)
    return (history.agg(last.alias("_ms")).where(F.col("_ms").isNotNull())
            .select(F.timestamp_millis("_ms").alias("last_event_time"),
                    F.to_date(F.timestamp_millis("_ms")).alias("cursor_date")))
