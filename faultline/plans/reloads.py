"""Reloading windows that were fetched again.

A refetched window replaces its landed object whole.  Refetches are listed in
``window_refetches`` and their features are in ``refetch_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import schemas, session
from faultline.functions import jsontext
from faultline.operators import history as hist
from faultline.operators import incremental, shape
from faultline.plans import history as hist_plans
from faultline.plans import landing as land_plans
from faultline.plans import params, refresh
from faultline.sources import landing
from faultline.sources.parted import PartedTable
from faultline.sources.tables import read_table

# Objects are merged in the order of their windows.
WINDOW_ORDER = ("window_start", "window_end", "path")


def taken_refetches(refetches: DataFrame, lines: DataFrame) -> DataFrame:
    """``path`` and ``refetch_id`` of the refetch that becomes each object's content.

    A refetch is usable if it succeeded, its path names a window and none of its
    lines is malformed; having no lines is fine.  The latest one is taken.
    """
    broken = lines.where(~jsontext.is_json_object(F.col("line"))).select("refetch_id").distinct()
    usable = (landing.provenance(refetches.where("status_code = 200")).where("valid")
              .join(broken, "refetch_id", "left_anti"))
    return (usable.groupBy("path").agg(F.max(F.struct("requested_at", "refetch_id")).alias("last"))
            .select("path", "last.refetch_id"))


def land_refetches(spark: SparkSession, taken: DataFrame, lines: DataFrame, root: str) -> None:
    """Replace each object under ``root`` whole, leaving an empty one for a refetch without lines.

    Finished windows are recorded and aren't landed again when a stopped run is
    repeated.
    """
    landing.land_windows(taken, lambda some: some.join(lines, "refetch_id").select("path", "line"), root)


def refetched_versions(taken: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per event of each new object, with the object's window and path."""
    scanned = landing.scan(lines.join(taken, "refetch_id").select("path", "line"))
    rows = shape.conform_features(scanned.drop("window_start", "window_end"))
    return landing.provenance(land_plans.dedupe_per_object(rows)).drop("valid")


def _inputs(spark: SparkSession, table_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All refetches, their lines, and the refetches taken."""
    refetches, lines = (read_table(spark, table_dir, name) for name in ("window_refetches", "refetch_lines"))
    return refetches, lines, session.stored(taken_refetches(refetches, lines), "taken")


def replace_landed_windows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The history after every refetched window has replaced its object and its new lines are merged.

    Windows of which no refetch was usable keep their object and are listed in
    the table ``failed`` beside the landed objects.
    """
    refetches, lines, taken = _inputs(spark, table_dir)
    root = session.run_dir(spark, "reload")
    land_refetches(spark, taken, lines, root)
    refetches.select("path").distinct().join(taken, "path", "left_anti").write.parquet(f"{root}/failed")
    merged = hist.merge_versions(hist_plans.history_table(spark, table_dir), refetched_versions(taken, lines),
                                 [F.col(c) for c in WINDOW_ORDER], hist_plans.load_ts())
    return session.stored(merged, "history")


def reload_ledger(refetches: DataFrame, lines: DataFrame, taken: DataFrame, old_lines: DataFrame,
                  objects: DataFrame, history: DataFrame) -> DataFrame:
    """What reloading did to each refetched window.

    ``n_gone`` counts the events that only the old lines hold, ``n_inserted`` the
    versions that the history gained from the object.
    """
    def ids(rows: DataFrame) -> DataFrame:
        event = F.from_json("line", schemas.RAW_FEATURE_SCHEMA, jsontext.STRICT_JSON)["id"]
        return (rows.where(jsontext.is_json_object(F.col("line"))).select("path", event.alias("id"))
                .where("id is not null").distinct())

    old = old_lines.join(taken, "path", "left_semi")
    new = lines.join(taken, "refetch_id").select("path", "line")
    gone = ids(old).join(ids(new), ["path", "id"], "left_anti")
    _, added = hist.match_versions(history, refetched_versions(taken, lines), [F.col(c) for c in WINDOW_ORDER],
                                   hist_plans.load_ts())
    ledger = (refetches.groupBy("path").agg(F.count("*").alias("n_attempts")).join(taken, "path", "left")
              .join(objects.select("path", F.lit(True).alias("listed")), "path", "left"))
    counted = {"n_old_lines": old_lines, "n_new_lines": new, "n_gone": gone, "n_inserted": added}
    for name, rows in counted.items():
        ledger = ledger.join(rows.groupBy("path").agg(F.count("*").alias(name)), "path", "left")
    failed = F.col("refetch_id").isNull()
    state = F.when(failed, "failed").when(F.col("listed"), "replaced").otherwise("new")
    count = {name: F.coalesce(name, F.lit(0)).alias(name) for name in counted}
    return ledger.select("path", state.alias("state"), "refetch_id", "n_attempts", count["n_old_lines"],
                         *(F.when(~failed, count[name]).alias(name) for name in ("n_new_lines", "n_gone")),
                         count["n_inserted"])


def window_load_ledger(spark: SparkSession, table_dir: str) -> DataFrame:
    """What the reload of each refetched window did: its state, lines and new versions."""
    refetches, lines, taken = _inputs(spark, table_dir)
    land_refetches(spark, taken, lines, session.run_dir(spark, "reload"))
    ledger = reload_ledger(refetches, lines, taken, read_table(spark, table_dir, "feed_lines"),
                           read_table(spark, table_dir, "landing_objects"), hist_plans.history_table(spark, table_dir))
    return session.stored(ledger, "ledger")


def withdrawn_events(history: DataFrame, taken: DataFrame, lines: DataFrame) -> DataFrame:
    """Events that are valid in the history and lie in a refetched window, but that no refetch returned.

    ``successor`` is the smallest id of a returned event that lists the withdrawn id
    as one of its own, ``n_closed`` the number of valid versions.  Windows are
    compared by their days, of which there are few however many windows there are.
    """
    days = (landing.provenance(taken).where("window_start < window_end")
            .select(F.explode(F.sequence("window_start", F.date_sub("window_end", 1))).alias("day")).distinct())
    event = F.from_json("line", schemas.RAW_FEATURE_SCHEMA, jsontext.STRICT_JSON)
    fetched = session.stored(lines.join(taken, "refetch_id").select(event.alias("event")).select(
        "event.id", F.split("event.properties.ids", ",").alias("ids")).where("id is not null"), "fetched-ids")
    successors = (fetched.select(F.col("id").alias("successor"), F.explode("ids").alias("id")).where("id <> ''")
                  .groupBy("id").agg(F.min("successor").alias("successor")))
    valid = (history.where("is_valid and id is not null")
             .select("id", F.to_date(F.timestamp_millis(schemas.EVENT_TIME)).alias("day"))
             .join(days.withColumn("refetched", F.lit(True)), "day", "left")
             .groupBy("id").agg(F.max("refetched").alias("refetched"), F.count("*").alias("n_closed")))
    return (valid.where("refetched").join(fetched, "id", "left_anti").join(successors, "id", "left")
            .select("id", "successor", "n_closed"))


def retire(spark: SparkSession, table: PartedTable, models: str, withdrawn: DataFrame, load_ts: str) -> None:
    """Close withdrawn events in the stored history and take them out of the current table and the mart under ``models``."""
    ids = withdrawn.select("id")
    hist.close_ids(table, ids, hist.ts_literal(load_ts))
    for layer in ("current", "mart"):
        stored = refresh.layer_table(spark, models, layer)
        incremental.upsert(stored, spark.createDataFrame([], stored.read().schema), keys=ids)


def retire_withdrawn_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """The events that refetched windows no longer hold, after they were closed in the history and left the models."""
    _, lines, taken = _inputs(spark, table_dir)
    root, history = session.run_dir(spark, "retire"), hist_plans.history_table(spark, table_dir)
    table = hist_plans.bucketed_history(spark, f"{root}/history")
    table.replace(history)
    refresh.build_layers(spark, history, f"{root}/models")
    withdrawn = session.stored(withdrawn_events(history, taken, lines), "withdrawn")
    retire(spark, table, f"{root}/models", withdrawn, params.LOAD_TS)
    return withdrawn


# ---- reference SQL (DuckDB) --------------------------------------------------------

_WINDOW = r"[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{4}-[0-9]{2}-[0-9]{2}"
RETIRE_WITHDRAWN_EVENTS_SQL = f"""
WITH broken AS (SELECT refetch_id FROM refetch_lines
                WHERE NOT CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END),
usable AS (SELECT *, regexp_extract(regexp_extract(path, '[^/]*$'), '{_WINDOW}') AS span FROM window_refetches
           WHERE status_code = 200 AND refetch_id NOT IN (FROM broken)),
taken AS (SELECT arg_max(refetch_id, (requested_at, refetch_id)) AS refetch_id, any_value(span) AS span
          FROM usable WHERE span <> '' GROUP BY path),
fetched AS (SELECT line ->> '$.id' AS id, line ->> '$.properties.ids' AS ids FROM refetch_lines JOIN taken USING (refetch_id)),
listed AS (SELECT id AS successor, unnest(string_split(ids, ',')) AS id FROM fetched WHERE id IS NOT NULL),
valid AS (SELECT id, epoch_ms(properties_time) AS happened FROM quake_history WHERE is_valid AND id IS NOT NULL),
gone AS (SELECT DISTINCT valid.id FROM valid JOIN taken ON happened >= span[1:10]::DATE AND happened < span[12:21]::DATE
         WHERE valid.id NOT IN (SELECT id FROM fetched WHERE id IS NOT NULL))
SELECT id, (SELECT min(successor) FROM listed WHERE listed.id = gone.id) AS successor,
       (SELECT count(*) FROM valid WHERE valid.id = gone.id) AS n_closed FROM gone
"""
