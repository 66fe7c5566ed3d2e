"""Jobs and reports over the raw version history (``quake_history``).

The batch merged into the history is one row per event id over all accepted
landed objects: the greatest revision time, then the object landed last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import schemas, session
from faultline.operators import history as hist
from faultline.operators import shape
from faultline.plans import landing as land_plans
from faultline.plans import params
from faultline.sources import landing
from faultline.sources.parted import PartedTable, bucket_of
from faultline.sources.tables import read_table

# Buckets of ids in which a history is stored to be merged into.
BUCKETS = 256

# The load time a history report is taken at.
AS_OF = "2025-01-01 00:00:00"


class NoHistoryError(RuntimeError):
    """The history holds no event time, so there is no cursor to resume from."""


def landed_times(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "landing_objects").select("path", "landed_at")


def landed_batch(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per id over all accepted landed objects."""
    return hist.batch_per_id(land_plans.conformed(spark, table_dir), landed_times(spark, table_dir))


def history_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "quake_history").select(*schemas.HISTORY_COLUMNS)


def load_ts():
    return hist.ts_literal(params.LOAD_TS)


def first_load_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """A new history table from the landed batch, when none exists yet."""
    return session.stored(hist.first_load(landed_batch(spark, table_dir), load_ts()), "history")


def scd2_expire(spark: SparkSession, table_dir: str) -> DataFrame:
    """Valid versions the landed batch closes, in closed form."""
    return hist.expire(history_table(spark, table_dir), landed_batch(spark, table_dir), load_ts())


def scd2_insert(spark: SparkSession, table_dir: str) -> DataFrame:
    """Batch rows with no equal valid version, as new valid versions."""
    return hist.insert(history_table(spark, table_dir), landed_batch(spark, table_dir), load_ts())


def scd2_merge(spark: SparkSession, table_dir: str) -> DataFrame:
    """The history table after merging the landed batch, which is computed once."""
    batch = session.stored(landed_batch(spark, table_dir), "batch")
    return session.stored(hist.merge(history_table(spark, table_dir), batch, load_ts()), "history")


def bucketed_history(spark: SparkSession, path: str, buckets: int = BUCKETS) -> PartedTable:
    """A history stored in buckets of neighbouring ids, so that a merge writes few of them."""
    return PartedTable(spark, path, bucket_of("id", buckets))


def newly_landed_batch(history: DataFrame, lines: DataFrame, objects: DataFrame) -> DataFrame:
    """One row per id over the accepted objects landed since the history's last load.  Only their lines are parsed."""
    last = history.agg(F.max(F.unix_micros("valid_from"))).first()[0]
    new = objects.select("path", "landed_at")
    if last is not None:
        new = new.where(F.col("landed_at") > F.timestamp_micros(F.lit(last)))
        lines = lines.join(new, "path", "left_semi")
    return hist.batch_per_id(shape.conform_features(landing.scan(lines).drop("window_start", "window_end")), new)


def history_partitioned_merge(spark: SparkSession, table_dir: str) -> DataFrame:
    """The history after merging newly landed objects into only those of its buckets that hold their ids."""
    history, table = history_table(spark, table_dir), bucketed_history(spark, session.run_dir(spark, "history"))
    table.replace(history)
    hist.merge_into(table, newly_landed_batch(history, read_table(spark, table_dir, "feed_lines"),
                                              read_table(spark, table_dir, "landing_objects")), load_ts())
    return table.read()


def accepted_object_batches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per accepted object, its batch (one row per id) with the object's landing time."""
    return land_plans.dedupe_per_object(land_plans.conformed(spark, table_dir)).join(
        landed_times(spark, table_dir), "path", "left")


def batch_history_replay(spark: SparkSession, table_dir: str) -> DataFrame:
    """The history table rebuilt from nothing by merging every accepted object
    in landing order, each at its landing time."""
    batches = accepted_object_batches(spark, table_dir)
    return session.stored(hist.replay(batches, "landed_at", [F.col("landed_at"), F.col("path")]), "history")


def history_as_of(spark: SparkSession, table_dir: str) -> DataFrame:
    """Versions valid at a given load time, by their audit interval."""
    rows = hist.as_of(history_table(spark, table_dir), hist.ts_literal(AS_OF))
    return rows.select("id", schemas.REVISION_TIME, "properties_mag", "properties_place",
                       "valid_from", "valid_to", "hash_value")


def cursor(history: DataFrame) -> DataFrame:
    """The event cursor; raises ``NoHistoryError`` when the history has no event time."""
    found = hist.event_cursor(history)
    if found.first() is None:
        raise NoHistoryError("no data: the history holds no event time")
    return found


def event_cursor(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest event time in the history and its UTC date."""
    return cursor(history_table(spark, table_dir))


def check_history_integrity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ids with several valid versions or inconsistent audit columns."""
    return hist.integrity_faults(history_table(spark, table_dir))


def version_diffs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Changed payload columns of each stored revision."""
    return hist.version_diffs(history_table(spark, table_dir))


def history_null_repair(spark: SparkSession, table_dir: str) -> DataFrame:
    """History rows with 'None'/'nan' string markers turned back into nulls."""
    return hist.null_repair(history_table(spark, table_dir))


def history_repair(spark: SparkSession, table_dir: str) -> DataFrame:
    """The history table with one valid version per event and consistent audit columns."""
    return session.stored(hist.repair(history_null_repair(spark, table_dir)), "history")


# ---- reference SQL (DuckDB) --------------------------------------------------------

HISTORY_AS_OF_SQL = (
    "SELECT id, properties_updated, properties_mag, properties_place, valid_from, valid_to, hash_value "
    "FROM quake_history WHERE valid_from <= TIMESTAMPTZ '2025-01-01 00:00:00+00' "
    "AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2025-01-01 00:00:00+00')"
)
CHECK_HISTORY_INTEGRITY_SQL = (
    "SELECT id, count(*) FILTER (WHERE is_valid) AS n_valid, "
    "coalesce(bool_or((is_valid AND valid_to IS NOT NULL) OR (NOT is_valid AND valid_to IS NULL) "
    "OR (NOT is_valid AND valid_to < valid_from)), false) AS bad_audit "
    "FROM quake_history GROUP BY id HAVING n_valid > 1 OR bad_audit"
)
HISTORY_NULL_REPAIR_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} IN ('None', 'nan') THEN NULL ELSE {c} END AS {c}"
    if c in set(schemas.string_columns(schemas.HISTORY_FIELDS)) - {schemas.KEY} else c
    for c in schemas.HISTORY_COLUMNS) + " FROM quake_history"
EVENT_CURSOR_SQL = ("SELECT epoch_ms(max(properties_time)) AS last_event_time, "
                    "epoch_ms(max(properties_time))::DATE AS cursor_date FROM quake_history "
                    "HAVING max(properties_time) IS NOT NULL")
