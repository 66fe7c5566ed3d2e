"""The latest fetched revision of every event, from a stream of feed responses.

Responses are classified as they arrive; usable ones are exploded into
features and folded into a stateful aggregate per event id that keeps the
feature with the greatest revision time (then the later fetch, then the
larger response id).  The aggregate's state lives in the checkpoint, so the
query restarts where it stopped.  Each trigger writes only the events it changed,
to a partition of its own, so a repeated trigger replaces what it wrote before.
A second query appends every failed
response to a report table so that no fetch error is swallowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.functions import jsontext
from faultline.sources import responses

RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])
CHANGE_SCHEMA = "id string, response_id long, updated long, mag double, batch_id long"


def feature_revisions(classified: DataFrame) -> DataFrame:
    """Per feature of a usable response: id, revision time and magnitude."""
    feats = responses.explode_features(classified)
    return feats.select(
        "response_id", "requested_at",
        F.get_json_object("feature", "$.id").alias("id"),
        jsontext.to_long(F.get_json_object("feature", "$.properties.updated")).alias("updated"),
        jsontext.to_double(F.get_json_object("feature", "$.properties.mag")).alias("mag"))


def latest_per_event(revisions: DataFrame) -> DataFrame:
    best = F.max_by(F.struct("response_id", "updated", "mag"),
                    F.struct(F.col("updated"), F.col("requested_at"), F.col("response_id")))
    return (revisions.where(F.col("id").isNotNull()).groupBy("id").agg(best.alias("b"))
            .select("id", "b.response_id", "b.updated", "b.mag"))


def start(spark: SparkSession, source_dir: str, root: str):
    """Start both queries over ``source_dir`` (Parquet files of responses)."""
    stream = spark.readStream.schema(RESPONSE_SCHEMA).parquet(source_dir)
    classified = responses.classify(stream)
    failed = (classified.where(~F.col("ok"))
              .select("response_id", "window_start", "window_end", "requested_at", "status_code")
              .writeStream.format("parquet").option("path", f"{root}/failed")
              .option("checkpointLocation", f"{root}/_checkpoint_failed")
              .trigger(availableNow=True).start())

    def write_changed(df: DataFrame, batch_id: int) -> None:
        (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{root}/latest"))

    latest = (latest_per_event(feature_revisions(classified)).writeStream
              .outputMode("update").foreachBatch(write_changed)
              .option("checkpointLocation", f"{root}/_checkpoint_latest")
              .trigger(availableNow=True).start())
    return failed, latest


def latest(spark: SparkSession, root: str) -> DataFrame:
    """One row per event: what the last trigger that changed it wrote."""
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(f"{root}/latest")
    last = F.max_by(F.struct("response_id", "updated", "mag"), "batch_id")
    return changes.groupBy("id").agg(last.alias("b")).select("id", "b.response_id", "b.updated", "b.mag")


def failures(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/failed")
