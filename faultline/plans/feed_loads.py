"""Loading requested ranges straight from a feed that refuses large requests.

What the feed refuses is cut into pieces and asked again, so no counts are needed
beforehand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import schemas, session
from faultline.operators import history as hist
from faultline.operators import shape, windows
from faultline.plans import jobs
from faultline.plans import landing as land_plans
from faultline.sources import landing, responses
from faultline.sources.feed import RANGE, REFUSED, Feed

# How often a range is asked for while the feed answers with an error.
ATTEMPTS = 3
# A refused range is cut into this many.  Fewer would save requests, but need more turns where events are crowded.
PIECES = 8


class FeedError(RuntimeError):
    """Some ranges could not be fetched."""


def pieces(ranges: DataFrame) -> DataFrame:
    """Each range cut into ``PIECES`` at whole milliseconds, fewer if it is shorter."""
    start, end = F.unix_millis("window_start"), F.unix_millis("window_end")
    size = F.ceil((end - start) / PIECES)
    return (ranges.select(end.alias("end"), size.alias("size"), F.explode(F.sequence(start, end - 1, size)).alias("start"))
            .select(F.timestamp_millis("start").alias("window_start"),
                    F.timestamp_millis(F.least(F.col("start") + F.col("size"), "end")).alias("window_end")))


def land_ranges(spark: SparkSession, ranges: DataFrame, feed: Feed, root: str, attempts: int = ATTEMPTS) -> None:
    """Land everything that the feed holds for ``ranges`` under ``root``, one object for each answered request.

    A refused range is never taken as empty: its pieces are asked for, down to one
    millisecond.  Other errors, unreadable bodies and missing answers are tried
    ``attempts`` times.  When all else is landed, ranges that still fail are listed
    in the table ``errors`` under ``root`` and ``FeedError`` is raised.  A repeated
    run asks for no landed range again.
    """
    todo = session.stored(ranges.select(*RANGE).distinct().withColumn("failed", F.lit(0)), "ranges")
    errors = []
    while not todo.isEmpty():
        asked = session.stored(land_plans.not_yet_landed(spark, todo, root), "asked")
        answers = session.stored(responses.classify(feed(asked.select(*RANGE)).withColumns({
            "requested_at": F.current_timestamp(), "response_id": F.monotonically_increasing_id()})), "answers")
        land_plans.land_latest_responses(spark, answers, root)
        statuses = answers.groupBy(*RANGE).agg(F.max("status_code").alias("status_code"))
        left = land_plans.not_yet_landed(spark, asked, root).join(statuses, RANGE, "left").withColumn(
            "failed", F.col("failed") + 1)
        too_many = F.coalesce(F.col("status_code") == REFUSED, F.lit(False))
        divisible = F.unix_millis("window_end") - F.unix_millis("window_start") > 1
        lost = (too_many & ~divisible) | (~too_many & (F.col("failed") >= attempts))
        errors.append(session.stored(left.where(lost).select(*RANGE, "status_code"), "errors"))
        todo = session.stored(pieces(left.where(too_many & divisible)).withColumn("failed", F.lit(0)).unionByName(
            left.where(~too_many & ~lost).select(*RANGE, "failed")), "ranges")
    failed = [e for e in errors if not e.isEmpty()]
    if failed:
        for rows in failed:
            rows.write.mode("append").parquet(f"{root}/errors")
        first = failed[0].first()
        raise FeedError(f"status {first['status_code']} for {first['window_start']} to {first['window_end']}; "
                        f"all failed ranges are in {root}/errors")


def landed_batch(spark: SparkSession, root: str) -> DataFrame:
    """One row per id of the features landed under ``root``, each within the range that was asked for."""
    asked = spark.read.parquet(f"{root}/_landed").select("path", *RANGE, "landed_at")
    scanned = landing.scan(landing.read_landing_store(spark, f"{root}/objects"))
    rows = shape.conform_features(scanned.drop(*RANGE)).join(asked.drop("landed_at"), "path")
    at = F.timestamp_millis(schemas.EVENT_TIME)
    return hist.batch_per_id(rows.where((at >= F.col("window_start")) & (at < F.col("window_end"))).drop(*RANGE), asked)


def load_from_feed(spark: SparkSession, requests: DataFrame, feed: Feed, history: DataFrame, load_ts: str,
                   root: str) -> DataFrame:
    """The history, stored under ``root``, after merging all events that the feed holds for the requested dates.

    Requests for no day at all leave it as it was.
    """
    ranges = windows.month_windows(jobs.checked_requests(requests)).where("window_start < window_end").select(
        *(F.col(c).cast("timestamp").alias(c) for c in RANGE))
    if not ranges.isEmpty():
        land_ranges(spark, ranges, feed, f"{root}/landing")
        history = hist.merge(history, session.stored(landed_batch(spark, f"{root}/landing"), "batch"), hist.ts_literal(load_ts))
    history.write.mode("overwrite").parquet(f"{root}/history")
    return spark.read.schema(history.schema).parquet(f"{root}/history")
