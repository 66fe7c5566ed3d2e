"""End-to-end load jobs: a requested range, the backfill and the daily catch-up.

A range load validates the request, plans count-bounded windows, skips the
windows whose exact landing object exists (unless ``replace``), fetches and
lands the rest, scans every landed object of the plan with the fixed schema
(rejecting malformed objects) and merges all of them into the history in one
plan: an event's new versions are its per-object rows in window order.

Progress is kept in a ledger under the run folder (plan written, windows
landed, history committed), so a stopped run restarts where it stopped and
ends exactly as an uninterrupted one.  The merged history is written to its
own folder and becomes visible only through the ledger's commit entry, which
makes closing and inserting one atomic change.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import schemas, session
from faultline.operators import history as hist
from faultline.operators import shape, windows
from faultline.plans import history as hist_plans
from faultline.plans import landing as land_plans
from faultline.plans import params, refresh
from faultline.sources import landing
from faultline.sources.tables import read_table

# The range request the load_range report runs: the split backfill from 1950.
LOAD_REQUEST_ID = 5100000007919

# A fetcher takes the windows to fetch (request_id, window_start, window_end,
# path) and returns landed lines (path, line) for them.  With no feed
# reachable it is ``None`` and pending windows load nothing.
Fetcher = Callable[[DataFrame], DataFrame]


class InvalidRequestError(ValueError):
    """A requested date is not YYYY-MM-DD."""


class StopRun(RuntimeError):
    """Raised by a test hook to stop a run after a step."""


class Ledger:
    """Steps a run has completed, kept as a small Parquet table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, f"{root}/_ledger"

    def done(self) -> set[str]:
        try:
            return {r["step"] for r in self.spark.read.parquet(self.path).collect()}
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return set()
            raise

    def mark(self, step: str) -> None:
        (self.spark.createDataFrame([(step,)], "step string")
         .withColumn("at", F.current_timestamp())
         .write.mode("append").parquet(self.path))


def _requests_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "request_id bigint, start_date string, end_date string, "
                                       "replace boolean, split_time boolean")


def checked_requests(requests: DataFrame) -> DataFrame:
    """Requests with their dates parsed; raises on a bad date."""
    checked = windows.validate_requests(requests)
    bad = checked.where(~F.col("valid")).select("request_id").limit(1).collect()
    if bad:
        raise InvalidRequestError(f"request {bad[0]['request_id']} has a date that is not YYYY-MM-DD")
    return checked


def plan_windows(requests: DataFrame, lines: DataFrame, limit: int = params.FEED_LIMIT) -> DataFrame:
    """Validate requests (raising on a bad date) and plan their windows with keys."""
    checked = checked_requests(requests)
    months = windows.month_windows(checked)
    scanned = landing.scan(lines)
    days = windows.event_days(scanned.select("id", F.col("properties.time").alias("properties_time")))
    counts = windows.count_windows(months.where("split_time"), days)
    plan = windows.adaptive_windows(months, counts, limit)
    plan = plan.join(checked.select("request_id", "replace"), "request_id")
    return plan.withColumn("path", landing.landing_key(
        F.col("window_start"), F.col("window_end"), F.col("split_time")))


def run_load(spark: SparkSession, requests: DataFrame, objects: DataFrame, lines: DataFrame,
             history: DataFrame, load_ts: str, root: str, fetcher: Fetcher | None = None,
             stop_after: str | None = None, at_once: int = landing.WINDOWS_AT_ONCE,
             stop_between: Callable[[int], None] = lambda turn: None) -> DataFrame:
    """Run (or resume) a range load under ``root``; returns the merged history.

    A window that an earlier attempt has landed under ``root`` isn't fetched
    again, even if it was empty, and a fetched object replaces all lines it had
    before.
    """
    ledger = Ledger(spark, root)
    done = ledger.done()
    if "committed" in done:
        return spark.read.parquet(f"{root}/history")

    if "planned" not in done:
        plan_windows(requests, lines).write.mode("overwrite").parquet(f"{root}/plan")
        ledger.mark("planned")
        if stop_after == "planned":
            raise StopRun("planned")
    plan = spark.read.parquet(f"{root}/plan")

    landed, store = objects.select("path"), f"{root}/landing"
    if fetcher is not None and "landed" not in done:
        pending = plan.join(landed, "path", "left_anti").unionByName(plan.where("replace")).dropDuplicates(["path"])
        landing.land_windows(pending, fetcher, store, at_once, stop_between)
    if "landed" not in done:
        ledger.mark("landed")
        if stop_after == "landed":
            raise StopRun("landed")

    existing = plan.join(landed, "path", "left_semi").select("path").distinct()
    fetched = landing.recorded_windows(spark, store, ", ".join(f"{name} {kind}" for name, kind in plan.dtypes))
    loaded_lines = lines.join(existing, "path", "left_semi").join(fetched, "path", "left_anti")
    if not fetched.isEmpty():
        loaded_lines = loaded_lines.unionByName(landing.read_landing_store(spark, store))
    scanned = landing.scan(loaded_lines)
    rows = shape.conform_features(scanned.drop("window_start", "window_end"))
    per_object = land_plans.dedupe_per_object(rows)
    versions = landing.provenance(per_object).drop("window_end", "valid")
    merged = hist.merge_versions(history, versions, [F.col("window_start"), F.col("path")],
                                 hist.ts_literal(load_ts))
    merged.write.mode("overwrite").parquet(f"{root}/history")
    if stop_after == "merged":
        raise StopRun("merged")
    ledger.mark("committed")
    return spark.read.parquet(f"{root}/history")


def _inputs(spark: SparkSession, table_dir: str):
    return (read_table(spark, table_dir, "landing_objects"),
            read_table(spark, table_dir, "feed_lines"),
            read_table(spark, table_dir, "quake_history").select(*schemas.HISTORY_COLUMNS))


def load_range(spark: SparkSession, table_dir: str) -> DataFrame:
    """Load the 1950 to 2023-05-20 split range into the history."""
    objects, lines, history = _inputs(spark, table_dir)
    requests = read_table(spark, table_dir, "load_requests").where(
        F.col("request_id") == LOAD_REQUEST_ID).select(
        "request_id", "start_date", "end_date", "replace", "split_time")
    return run_load(spark, requests, objects, lines, history, params.LOAD_TS,
                    session.run_dir(spark, "load"))


def resume_load_range(spark: SparkSession, table_dir: str) -> DataFrame:
    """load_range stopped after each of its steps in turn and restarted;
    ends as one uninterrupted run."""
    objects, lines, history = _inputs(spark, table_dir)
    requests = read_table(spark, table_dir, "load_requests").where(
        F.col("request_id") == LOAD_REQUEST_ID).select(
        "request_id", "start_date", "end_date", "replace", "split_time")
    root = session.run_dir(spark, "load")
    for step in ("planned", "landed", "merged"):
        try:
            run_load(spark, requests, objects, lines, history, params.LOAD_TS, root, stop_after=step)
        except StopRun:
            pass
    return run_load(spark, requests, objects, lines, history, params.LOAD_TS, root)


def backfill(spark: SparkSession, table_dir: str) -> DataFrame:
    """Build the history from nothing: 1568 to 1950 unsplit, then split to today."""
    objects, lines, _ = _inputs(spark, table_dir)
    requests = _requests_frame(spark, [
        (1, params.BACKFILL_FIRST_DAY, params.BACKFILL_SPLIT_DAY, False, False),
        (2, params.BACKFILL_SPLIT_DAY, params.TODAY, False, True),
    ])
    return run_load(spark, requests, objects, lines, hist.empty_history(spark), params.LOAD_TS,
                    session.run_dir(spark, "backfill"))


def fetched_batch(responses: DataFrame, start: str, end: str) -> DataFrame:
    """One row per id from usable responses with event time in [start, end):
    greatest revision time, then the later fetch, then the larger response id."""
    from faultline.sources import responses as resp
    feats = resp.explode_features(resp.classify(responses))
    as_lines = feats.select("response_id", "requested_at", F.col("feature").alias("line"))
    raw = F.from_json(F.col("line"), schemas.RAW_FEATURE_SCHEMA, landing.jsontext.STRICT_JSON)
    parsed = (as_lines.select("response_id", "requested_at", raw.alias("_raw"))
              .select("response_id", "requested_at", landing._typed_feature(F.col("_raw")).alias("f"))
              .select("response_id", "requested_at", "f.*"))
    rows = shape.conform(shape.split_coordinates(shape.flatten_nested(
        parsed, keep=["response_id", "requested_at"])), lineage=["response_id", "requested_at"])
    lo = F.unix_millis(F.to_timestamp(F.lit(start)))
    hi = F.unix_millis(F.to_timestamp(F.lit(end)))
    rows = rows.where((F.col(schemas.EVENT_TIME) >= lo) & (F.col(schemas.EVENT_TIME) < hi))
    best = shape.latest_per_key(rows, ["id"], [F.col(schemas.REVISION_TIME), F.col("requested_at"),
                                               F.col("response_id")])
    return best.select(*schemas.FLAT_COLUMNS)


def catch_up(spark: SparkSession, history: DataFrame, responses: DataFrame, today: str, load_ts: str,
             root: str) -> DataFrame:
    """Merge what was fetched for the days from the history's last event up to ``today``.

    The fetched windows of those days are landed under ``root``, except those a
    stopped run has landed there before.  Stretches of time without a usable
    response are still to be fetched; they are listed in ``pending`` under ``root``,
    with a warning.  Returns the stored history.
    """
    start = hist_plans.cursor(history).first()["cursor_date"].isoformat()
    planned = land_plans.responses.classify(responses).where(
        (F.col("window_end") >= F.to_timestamp(F.lit(start))) & (F.col("window_start") < F.to_timestamp(F.lit(today))))
    pending = windows.gaps(planned.where("ok"), F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(today)))
    pending.write.mode("overwrite").parquet(f"{root}/pending")
    if not spark.read.schema(pending.schema).parquet(f"{root}/pending").isEmpty():
        warnings.warn(f"parts of {start} to {today} have no usable response, see {root}/pending", stacklevel=2)
    land_plans.land_latest_responses(spark, land_plans.not_yet_landed(spark, planned, f"{root}/landing"),
                                     f"{root}/landing")
    merged = hist.merge(history, fetched_batch(responses, start, today), hist.ts_literal(load_ts))
    merged.write.mode("overwrite").parquet(f"{root}/history")
    return spark.read.parquet(f"{root}/history")


def daily_catch_up(spark: SparkSession, table_dir: str) -> DataFrame:
    """Merge fetched features from the cursor's date up to today."""
    history = read_table(spark, table_dir, "quake_history").select(*schemas.HISTORY_COLUMNS)
    return catch_up(spark, history, read_table(spark, table_dir, "feed_responses"), params.TODAY, params.LOAD_TS,
                    session.run_dir(spark, "daily"))


def nightly_update(spark: SparkSession, table_dir: str) -> DataFrame:
    """The mart after a night: fetched events are merged into the repaired history, then the models refreshed from it."""
    history, root = hist_plans.history_repair(spark, table_dir), session.run_dir(spark, "night")
    refresh.full_refresh(spark, history, f"{root}/models")
    merged = catch_up(spark, history, read_table(spark, table_dir, "feed_responses"), params.TODAY, params.LOAD_TS, root)
    failed = [r.layer for r in refresh.incremental_refresh(spark, merged, f"{root}/models") if not r.passed]
    if failed:
        raise refresh.FailedChecksError(f"not refreshed: {', '.join(failed)}")
    return refresh.layer_table(spark, f"{root}/models", "mart").read()
