"""Planning load windows: from requested date ranges to count-bounded windows.

A window is a pair of dates ``[window_start, window_end)``.  Requests are cut
at month starts; a month holding more events than the feed returns in one
request is cut again into 7-day pieces counted from its own start.  Counting
and splitting are joins against a table of (day, event id) pairs, so a whole
backfill plans in one pass instead of one remote call per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.times import strict_date

# The feed returns at most this many events per request.
FEED_LIMIT = 20000
WEEK_DAYS = 7


def gaps(windows: DataFrame, start: Column, end: Column) -> DataFrame:
    """The stretches between ``start`` and ``end`` that no row of ``windows`` covers, as windows.

    ``windows`` are those of one load, few enough to be put in one order.
    """
    edges = windows.select("window_start", "window_end").unionByName(windows.sparkSession.range(1).select(
        end.alias("window_start"), end.alias("window_end"))).distinct()
    before = Window.orderBy("window_start", "window_end").rowsBetween(Window.unboundedPreceding, -1)
    covered = edges.withColumn("covered", F.greatest(start, F.max("window_end").over(before)))
    return (covered.select(F.col("covered").alias("window_start"), F.least("window_start", end).alias("window_end"))
            .where("window_start < window_end"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse each request's dates strictly; ``valid`` when both parse."""
    start = strict_date(F.col("start_date"))
    end = strict_date(F.col("end_date"))
    return requests.select(
        "request_id",
        start.alias("start_day"),
        end.alias("end_day"),
        (start.isNotNull() & end.isNotNull()).alias("valid"),
        "replace", "split_time",
    )


def month_windows(valid_requests: DataFrame) -> DataFrame:
    """Cut each valid request into calendar-month windows clipped at both ends.

    Expects ``request_id, start_day, end_day, split_time`` of valid requests.
    An unsplit request is one window whatever its dates; a split request with
    ``start >= end`` gives none.  ``sequence`` is only evaluated where
    ``start < end``, since it fails on a descending range.
    """
    start, end = F.col("start_day"), F.col("end_day")
    months = F.when(F.col("split_time") & (start < end),
                    F.sequence(F.trunc(start, "month"), F.date_sub(end, 1), F.expr("interval 1 month")))
    split = (valid_requests.where(F.col("split_time"))
             .select("request_id", "split_time", start.alias("s"), end.alias("e"),
                     F.explode(months).alias("m"))
             .select("request_id",
                     F.greatest("s", "m").alias("window_start"),
                     F.least("e", F.add_months("m", 1)).alias("window_end"),
                     "split_time"))
    whole = (valid_requests.where(~F.col("split_time"))
             .select("request_id", start.alias("window_start"), end.alias("window_end"), "split_time"))
    return split.unionByName(whole)


def pieces(start: Column, end: Column, days: int) -> Column:
    """Array of ``(start, end)`` pieces of ``days`` days from ``start``; the
    last piece is clipped at ``end``."""
    starts = F.sequence(start, F.date_sub(end, 1), F.expr(f"interval {days} days"))
    return F.transform(starts, lambda s: F.struct(
        s.alias("window_start"), F.least(F.date_add(s, days), end).alias("window_end")))


def event_days(events: DataFrame, id_col: str = "id", time_col: str = "properties_time") -> DataFrame:
    """Distinct ``(day, id)`` pairs of events with an id and an epoch-ms time."""
    return (events.where(F.col(id_col).isNotNull() & F.col(time_col).isNotNull())
            .select(F.to_date(F.timestamp_millis(F.col(time_col))).alias("day"),
                    F.col(id_col).alias("id"))
            .distinct())


def count_windows(windows: DataFrame, days: DataFrame) -> DataFrame:
    """Distinct ids per window.

    ``windows`` holds ``window_start`` and ``window_end``.  Each window is exploded into its days and joined to ``days`` on the day; an id seen on
    several days of a window counts once.  A window that several requests share
    is counted once.  Windows without events count 0.
    """
    span = ["window_start", "window_end"]
    wdays = windows.select(*span).distinct().select(*span, F.explode(F.sequence(
        F.col("window_start"), F.date_sub(F.col("window_end"), 1))).alias("day"))
    counted = days.join(wdays, "day").groupBy(*span).agg(F.count_distinct("id").alias("n"))
    return (windows.join(counted, span, "left")
            .withColumn("n", F.coalesce(F.col("n"), F.lit(0).cast("long"))))


def adaptive_windows(windows: DataFrame, counts: DataFrame, limit: int = FEED_LIMIT) -> DataFrame:
    """Replace each split window holding more than ``limit`` events by 7-day
    pieces from its own start.  Unsplit windows are kept uncounted; pieces are
    not recounted.  ``counts`` holds ``request_id, window_start, n``."""
    joined = windows.join(counts.select("request_id", "window_start", "n"),
                          ["request_id", "window_start"], "left")
    over = F.col("split_time") & F.coalesce(F.col("n") > limit, F.lit(False))
    cut = F.when(over, pieces(F.col("window_start"), F.col("window_end"), WEEK_DAYS)).otherwise(
        F.array(F.struct(F.col("window_start"), F.col("window_end"))))
    return (joined.select("request_id", "split_time", F.explode(cut).alias("w"))
            .select("request_id", "w.window_start", "w.window_end", "split_time"))


def iterative_split(month_plan: DataFrame, days: DataFrame, limit: int = FEED_LIMIT) -> DataFrame:
    """Split until every window fits ``limit``: months, then 7-day pieces,
    then single days, recounting every piece.  All three levels are counted
    in one join, then the coarsest level that fits is kept."""
    months = month_plan.select("request_id", F.lit(0).alias("level"), "window_start", "window_end",
                               F.col("window_start").alias("month_start"),
                               F.lit(None).cast("date").alias("week_start"))
    weeks = (month_plan.select("request_id", F.col("window_start").alias("month_start"),
                               F.explode(pieces(F.col("window_start"), F.col("window_end"), WEEK_DAYS)).alias("w"))
             .select("request_id", F.lit(1).alias("level"), "w.window_start", "w.window_end",
                     "month_start", F.col("w.window_start").alias("week_start")))
    day_pieces = (weeks.select("request_id", "month_start", "week_start",
                               F.explode(pieces(F.col("window_start"), F.col("window_end"), 1)).alias("w"))
                  .select("request_id", F.lit(2).alias("level"), "w.window_start", "w.window_end",
                          "month_start", "week_start"))
    candidates = months.unionByName(weeks).unionByName(day_pieces)
    counted = count_windows(candidates, days)
    month_n = counted.where("level = 0").select("request_id", "month_start", F.col("n").alias("month_n"))
    week_n = counted.where("level = 1").select("request_id", "week_start", F.col("n").alias("week_n"))
    ranked = (counted.join(month_n, ["request_id", "month_start"], "left")
              .join(week_n, ["request_id", "week_start"], "left"))
    keep = (((F.col("level") == 0) & (F.col("n") <= limit))
            | ((F.col("level") == 1) & (F.col("month_n") > limit) & (F.col("n") <= limit))
            | ((F.col("level") == 2) & (F.col("month_n") > limit) & (F.col("week_n") > limit)))
    return ranked.where(keep).select("request_id", "window_start", "window_end", "n")


def coverage(objects: DataFrame, first_day: str, end_day: str) -> DataFrame:
    """Per day in ``[first_day, end_day)``: how many object windows cover it.

    ``objects`` holds ``window_start``/``window_end``; windows are clipped to the
    reported range before being exploded into days.
    """
    lo, hi = F.to_date(F.lit(first_day)), F.to_date(F.lit(end_day))
    clipped = objects.dropna(subset=["window_start", "window_end"]).select(F.greatest("window_start", lo).alias("s"),
                             F.least("window_end", hi).alias("e")).where("s < e")
    per_day = (clipped.select(F.explode(F.sequence("s", F.date_sub("e", 1))).alias("day"))
               .groupBy("day").agg(F.count(F.lit(1)).alias("n_objects")))
    spark = objects.sparkSession
    all_days = spark.range(1).select(F.explode(F.sequence(lo, F.date_sub(hi, 1))).alias("day"))
    return (all_days.join(per_day, "day", "left")
            .select("day", F.coalesce("n_objects", F.lit(0).cast("long")).alias("n_objects")))
