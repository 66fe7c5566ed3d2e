"""Merging landed objects into the version history as they arrive.

The source is a file stream of landed lines ``(path, line, landed_at)``; all
lines of an object arrive before the next trigger.  Each micro-batch runs the batch
scan (objects with a malformed line or no window in their name are
rejected), reduces every object to one row per event, and extends each
event's version chain from its valid version: consecutive equal payloads
collapse, a superseded version is closed at its successor's landing time.

The history is an append-only version log partitioned by a bucket of the event
id and by micro-batch id; a micro-batch reads only the buckets of its own events.
A closed version is appended again in its closed form, never rewritten in
place.  Re-running a micro-batch after a failure overwrites only its own
partition, so a restart from the checkpoint neither loses nor duplicates rows.
``history_view`` folds the log into the SCD2 table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline import schemas, session
from faultline.functions.fingerprint import fingerprint
from faultline.operators import history as hist
from faultline.operators import shape
from faultline.plans.landing import dedupe_per_object
from faultline.sources import landing

LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])
BATCH_COL = "batch_id"
BUCKET_COL = "id_bucket"
BUCKETS = 32


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def history_view(log: DataFrame) -> DataFrame:
    """The SCD2 history from the version log: per version, its latest state
    (a closed copy wins over the open one)."""
    key = ["id", "valid_from", "hash_value"]
    best = F.min_by(F.struct(*[F.col(c) for c in schemas.HISTORY_COLUMNS if c not in key]),
                    F.struct(F.col("is_valid"), -F.col(BATCH_COL)))
    return log.groupBy(*key).agg(best.alias("v")).select(*key, "v.*").select(*schemas.HISTORY_COLUMNS)


def merge_micro_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Merge one micro-batch of landed lines into the log under ``root``."""
    scanned = landing.scan(batch.select("path", "line"))
    rows = shape.conform_features(scanned.drop("window_start", "window_end"))
    landed = batch.select("path", "landed_at").distinct()
    versions = session.stored(dedupe_per_object(rows).join(landed, "path")
                              .withColumn("_existing", F.lit(False)), "micro-batch")
    bucket = F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).cast("int")

    log = _read_or_none(spark, f"{root}/log")
    if log is not None:
        touched = [row[0] for row in versions.select(bucket).distinct().collect()]
        log = log.where((F.col(BATCH_COL) != batch_id) & F.col(BUCKET_COL).isin(touched))
        valid = (history_view(log).where("is_valid")
                 .join(versions.select("id").distinct(), "id", "left_semi"))
        prior = valid.select(*schemas.FLAT_COLUMNS, F.lit(None).cast("string").alias("path"),
                             F.col("valid_from").alias("landed_at"), F.lit(True).alias("_existing"),
                             F.col("valid_from").alias("_from"), F.col("hash_value").alias("_hash"))
        versions = versions.withColumns({"_from": F.lit(None).cast("timestamp"),
                                         "_hash": F.lit(None).cast("long")})
        chain_in = prior.unionByName(versions)
    else:
        chain_in = versions.withColumns({"_from": F.lit(None).cast("timestamp"),
                                         "_hash": F.lit(None).cast("long")})

    order = [F.col("landed_at"), F.col("_existing").desc(), F.col("path")]
    chain = hist.drop_repeats(chain_in, order)
    w = Window.partitionBy("id").orderBy(*order)
    nxt = F.lead("landed_at").over(w)
    out = chain.select(
        *schemas.FLAT_COLUMNS, "_existing", "_from", "_hash", "landed_at", nxt.alias("_next"))
    closed_prior = out.where(F.col("_existing") & F.col("_next").isNotNull()).select(
        *schemas.FLAT_COLUMNS, F.lit(False).alias("is_valid"), F.col("_from").alias("valid_from"),
        F.col("_next").alias("valid_to"), F.col("_hash").alias("hash_value"))
    fresh = out.where(~F.col("_existing")).select(
        *schemas.FLAT_COLUMNS, F.col("_next").isNull().alias("is_valid"),
        F.col("landed_at").alias("valid_from"), F.col("_next").alias("valid_to"),
        fingerprint(schemas.PAYLOAD_COLUMNS).alias("hash_value"))
    (closed_prior.unionByName(fresh).withColumns({BATCH_COL: F.lit(batch_id), BUCKET_COL: bucket})
     .hint("rebalance", BUCKET_COL)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET_COL, BATCH_COL).parquet(f"{root}/log"))

    # The last object holding each event, for the current-state view.
    seen = versions.select("id", "path", "landed_at", schemas.REVISION_TIME, "properties_mag")
    last = shape.latest_per_key(seen, ["id"], [F.col("landed_at"), F.col("path")])
    (last.withColumn(BATCH_COL, F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COL).parquet(f"{root}/sightings"))


def start(spark: SparkSession, source_dir: str, root: str, available_now: bool = True):
    """Start the merge stream over ``source_dir`` (Parquet files of landed
    lines); state, log and checkpoint live under ``root``."""
    stream = spark.readStream.schema(LINE_SCHEMA).parquet(source_dir)
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch_id: merge_micro_batch(spark, df, batch_id, root))
              .option("checkpointLocation", f"{root}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_state(spark: SparkSession, root: str) -> DataFrame:
    """One row per event from the last-arriving object holding it."""
    seen = spark.read.parquet(f"{root}/sightings")
    return (shape.latest_per_key(seen.drop(BATCH_COL), ["id"], [F.col("landed_at"), F.col("path")])
            .select("id", "path", schemas.REVISION_TIME, "properties_mag"))


def history(spark: SparkSession, root: str) -> DataFrame:
    return history_view(spark.read.parquet(f"{root}/log"))
