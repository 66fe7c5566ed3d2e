"""Event feeds that answer requests for ranges of time.

A feed takes ranges (``window_start``, ``window_end``, end exclusive) and gives a
response to each: the range, ``status_code`` and ``body``, a feature collection
if the status is 200.  ``from_calls`` makes a feed of a function that asks a
remote service, ``from_events`` one that answers from a table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Feed = Callable[[DataFrame], DataFrame]

RANGE = ["window_start", "window_end"]
# The status by which a feed refuses a range that holds too many events.
REFUSED = 400
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def from_calls(ask: Callable[[dt.datetime, dt.datetime], tuple[int, str]], at_once: int = 8) -> Feed:
    """A feed that calls ``ask(start, end)`` for each range, ``at_once`` calls at the same time.

    ``ask`` runs on the executors and returns a status and a body.  An exception
    that it raises ends the job, so it turns a lost connection into a status.
    """
    def answers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, end in zip(batch["start"].tolist(), batch["end"].tolist()):
                status, body = ask(EPOCH + dt.timedelta(milliseconds=start), EPOCH + dt.timedelta(milliseconds=end))
                yield pd.DataFrame({"start": [start], "end": [end], "status_code": [status], "body": [body]})

    def feed(ranges: DataFrame) -> DataFrame:
        # As numbers, since pandas has no times before 1677.
        asked = ranges.select(F.unix_millis("window_start").alias("start"), F.unix_millis("window_end").alias("end"))
        return asked.repartition(at_once).mapInPandas(answers, "start long, end long, status_code int, body string").select(
            F.timestamp_millis("start").alias("window_start"), F.timestamp_millis("end").alias("window_end"),
            "status_code", "body")

    return feed


def from_events(events: DataFrame, limit: int) -> Feed:
    """A feed that answers from archived ``events`` (``time`` in epoch milliseconds, ``line`` with the feature's JSON text).

    It refuses a range of more than ``limit`` events, so no body outgrows a task.
    """
    time = F.timestamp_millis("time")
    dated = events.select(time.alias("at"), F.to_date(time).alias("day"), "line")

    def feed(ranges: DataFrame) -> DataFrame:
        last = F.to_date(F.col("window_end") - F.expr("interval 1 millisecond"))
        days = ranges.select(*RANGE, F.explode(F.sequence(F.to_date("window_start"), last)).alias("day"))
        inside = dated.join(days, "day").where("at >= window_start and at < window_end")
        sizes = inside.groupBy(*RANGE).agg(F.count("*").alias("n"))
        bodies = (inside.join(sizes.where(F.col("n") <= limit), RANGE, "left_semi")
                  .groupBy(*RANGE).agg(F.array_join(F.collect_list("line"), ",").alias("features")))
        refused = F.coalesce(F.col("n") > limit, F.lit(False))
        body = F.concat(F.lit('{"type":"FeatureCollection","features":['), F.coalesce("features", F.lit("")), F.lit("]}"))
        return ranges.join(sizes, RANGE, "left").join(bodies, RANGE, "left").select(
            *RANGE, F.when(refused, REFUSED).otherwise(200).alias("status_code"),
            F.when(refused, F.lit("too many events")).otherwise(body).alias("body"))

    return feed
