"""The model layers built from the raw history: staging, current and mart.

staging  - every stored version, epoch times as timestamps, magType renamed.
current  - the valid version(s) of each event, without audit columns.
mart     - 14 short-named columns per current event since 1950, with
           calendar parts and normalised place names.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import schemas, session
from faultline.functions import places, times
from faultline.operators import incremental, quality
from faultline.plans import params
from faultline.sources.tables import read_table


def staging(history: DataFrame) -> DataFrame:
    """Full staging build: one row per history row, no validity filter."""
    cols = []
    for name in schemas.HISTORY_COLUMNS:
        col = F.col(name)
        if name in (schemas.EVENT_TIME, schemas.REVISION_TIME):
            col = times.epoch_millis(col)
        cols.append(col.alias(schemas.STAGING_RENAMES.get(name, name)))
    return history.select(*cols)


def current(staged: DataFrame) -> DataFrame:
    """Valid rows of staging without the audit columns."""
    return staged.where(F.col("is_valid") == F.lit(True)).select(*schemas.CURRENT_COLUMNS)


def since_mart_start(current_rows: DataFrame, time_col: str = schemas.EVENT_TIME) -> DataFrame:
    """Events at or after the mart's start; null times drop out."""
    return current_rows.where(F.col(time_col) >= F.to_timestamp(F.lit(params.MART_START)))


def mart(current_rows: DataFrame, rules: places.PlaceRules = places.DEFAULT_RULES) -> DataFrame:
    """Mart build from current rows (applies the 1950 cutoff)."""
    rows = since_mart_start(current_rows)
    t = F.col(schemas.EVENT_TIME)
    parts = times.calendar_parts(t)
    orig = places.place_orig(F.col("properties_place"))
    shaped = rows.select(
        F.col("id"), t.alias("time"), parts["year"].alias("year"), parts["month"].alias("month"),
        parts["day_of_week"].alias("day_of_week"),
        F.col(schemas.REVISION_TIME).alias("updated"),
        F.col("properties_type").alias("type"),
        F.col("geometry_latitude").alias("latitude"),
        F.col("geometry_longitude").alias("longitude"),
        F.col("geometry_altitude").alias("altitude"),
        F.col("properties_mag").alias("mag"),
        F.col("properties_mag_type").alias("mag_type"),
        orig.alias("place_orig"),
    )
    return rules.annotate(shaped).select(*schemas.MART_COLUMNS)


def build_all(history: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    st = staging(history)
    cur = current(st)
    return st, cur, mart(cur)


def history_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "quake_history")


def mart_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return mart(current(staging(history_table(spark, table_dir))))


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return current(staging(history_table(spark, table_dir)))


# ---- reports over the history -------------------------------------------------

def _by_month(df: DataFrame, layer: str, time_col: str) -> DataFrame:
    """Store a layer partitioned by event month, run its checks on the stored table and read it back.

    Failed checks are reported as a warning; the refresh jobs stop at them.
    """
    table = incremental.write_monthly(df, session.run_dir(df.sparkSession, layer), time_col).select(df.columns)
    if not quality.check_layer(table, layer)[1]:
        warnings.warn(f"{layer} has nulls in required columns or an id more than once", stacklevel=3)
    return table


def staging_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """The staging table (full build), stored by event month."""
    return _by_month(staging(history_table(spark, table_dir)), "staging", schemas.EVENT_TIME)


def current_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current table (full build), stored by event month."""
    return _by_month(current_table(spark, table_dir), "current", schemas.EVENT_TIME)


def event_time_cutoff(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current events since the mart's start: id and both times."""
    return since_mart_start(current_table(spark, table_dir)).select(
        "id", schemas.EVENT_TIME, schemas.REVISION_TIME)


def mart_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """The reporting mart (full build), stored by event month."""
    return _by_month(mart_table(spark, table_dir), "mart", "time")


def epoch_millis(spark: SparkSession, table_dir: str) -> DataFrame:
    """Event and revision times of every history row as timestamps."""
    return history_table(spark, table_dir).select(
        "id", "valid_from",
        times.epoch_millis(F.col(schemas.EVENT_TIME)).alias("event_time"),
        times.epoch_millis(F.col(schemas.REVISION_TIME)).alias("updated_time"))


def calendar_parts(spark: SparkSession, table_dir: str) -> DataFrame:
    """UTC year, month and day of week of current events since 1950."""
    rows = since_mart_start(current_table(spark, table_dir))
    t = F.col(schemas.EVENT_TIME)
    parts = times.calendar_parts(t)
    return rows.select("id", t.alias("time"), parts["year"].alias("year"),
                       parts["month"].alias("month"), parts["day_of_week"].alias("day_of_week"))


def preview_limit(spark: SparkSession, table_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` mart rows by id, then updated, then time: a small
    ordered preview for test runs (a top-n, planned as TakeOrderedAndProject)."""
    return mart_table(spark, table_dir).orderBy("id", "updated", "time").limit(n)


# ---- reference SQL (DuckDB) --------------------------------------------------------
# Independent statements of what the reports return, over views named like the
# input tables.  DuckDB's regex engine is RE2, so the place patterns are used
# as written; regexp_extract there yields '' on a miss, hence the CASE guards.

def _re2(pattern: str) -> str:
    return pattern.replace("'", "''")


PLACE_ORIG_SQL = (
    "CASE WHEN NOT contains(lower({p}), ',') THEN lower({p}) "
    f"WHEN regexp_matches(lower({{p}}), '{_re2(places.SUFFIX_PATTERN)}') "
    f"THEN regexp_extract(lower({{p}}), '{_re2(places.SUFFIX_PATTERN)}', 1) END"
)


def place_sql(orig: str, direction: str = places.DIRECTION_PATTERN) -> str:
    isl, sea, reg, d = (_re2(places.ISLAND_PATTERN), _re2(places.SEA_PATTERN),
                        _re2(places.REGION_PATTERN), _re2(direction))
    alias = " ".join(f"WHEN {orig} = '{k}' THEN '{v}'" for k, v in places.ALIASES.items())
    return (f"CASE WHEN regexp_matches({orig}, '{isl}') THEN regexp_extract({orig}, '{isl}', 1) "
            f"WHEN regexp_matches({orig}, '{d}') THEN regexp_replace({orig}, '{d}', '', 'g') "
            f"WHEN regexp_matches({orig}, '{sea}') THEN regexp_extract({orig}, '{sea}', 1) "
            f"WHEN contains({orig}, 'region') THEN CASE WHEN regexp_matches({orig}, '{reg}') "
            f"THEN regexp_extract({orig}, '{reg}', 1) END "
            f"{alias} ELSE {orig} END")


def rule_sql(orig: str, direction: str = places.DIRECTION_PATTERN) -> str:
    isl, sea, d = _re2(places.ISLAND_PATTERN), _re2(places.SEA_PATTERN), _re2(direction)
    keys = ", ".join(f"'{k}'" for k in places.ALIASES)
    return (f"CASE WHEN regexp_matches({orig}, '{isl}') THEN 'island' "
            f"WHEN regexp_matches({orig}, '{d}') THEN 'direction' "
            f"WHEN regexp_matches({orig}, '{sea}') THEN 'sea' "
            f"WHEN contains({orig}, 'region') THEN 'region' "
            f"WHEN {orig} IN ({keys}) THEN 'alias' ELSE 'none' END")


STAGING_SQL = (
    "SELECT " + ", ".join(
        f"epoch_ms({c}) AS {c}" if c in (schemas.EVENT_TIME, schemas.REVISION_TIME)
        else (f"{c} AS {schemas.STAGING_RENAMES[c]}" if c in schemas.STAGING_RENAMES else c)
        for c in schemas.HISTORY_COLUMNS) + " FROM quake_history"
)
CURRENT_SQL = ("SELECT " + ", ".join(schemas.CURRENT_COLUMNS)
               + f" FROM ({STAGING_SQL}) WHERE is_valid IS TRUE")
MART_SQL = (
    "SELECT id, time, year(time)::BIGINT AS year, month(time)::BIGINT AS month, "
    "(dayofweek(time) + 1)::BIGINT AS day_of_week, updated, type, latitude, longitude, altitude, "
    f"mag, mag_type, {place_sql('place_orig')} AS place, place_orig FROM ("
    "SELECT id, properties_time AS time, properties_updated AS updated, properties_type AS type, "
    "geometry_latitude AS latitude, geometry_longitude AS longitude, geometry_altitude AS altitude, "
    "properties_mag AS mag, properties_mag_type AS mag_type, "
    f"{PLACE_ORIG_SQL.format(p='properties_place')} AS place_orig "
    f"FROM ({CURRENT_SQL}) WHERE properties_time >= TIMESTAMP '1950-01-01')"
)
EVENT_TIME_CUTOFF_SQL = (f"SELECT id, properties_time, properties_updated FROM ({CURRENT_SQL}) "
                         "WHERE properties_time >= TIMESTAMP '1950-01-01'")
EPOCH_MILLIS_SQL = ("SELECT id, valid_from, epoch_ms(properties_time) AS event_time, "
                    "epoch_ms(properties_updated) AS updated_time FROM quake_history")
CALENDAR_PARTS_SQL = (f"SELECT id, time, year, month, day_of_week FROM ({MART_SQL})")
