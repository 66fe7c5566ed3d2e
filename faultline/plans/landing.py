"""Planning, landing and scanning: from load requests to conformed batches.

Inputs are the request log (``load_requests``), the landing store listing
(``landing_objects``), the landed lines (``feed_lines``) and fetched feed
documents (``feed_responses``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import schemas, session
from faultline.functions.fingerprint import fingerprint
from faultline.operators import quality, shape, windows
from faultline.plans import params
from faultline.sources import landing, responses
from faultline.sources.tables import read_table


# ---- requests and windows -------------------------------------------------------

def valid_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    return windows.validate_requests(read_table(spark, table_dir, "load_requests"))


def validate_load_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each request with its strictly parsed dates and whether it is valid."""
    return valid_requests(spark, table_dir)


def planned_months(spark: SparkSession, table_dir: str) -> DataFrame:
    return windows.month_windows(valid_requests(spark, table_dir).where("valid"))


def month_windows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Calendar-month windows of every valid request."""
    return planned_months(spark, table_dir)


def landed_event_days(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct (day, id) pairs of the accepted landed features, stored, as plans count them several times."""
    scanned = landing.scan(read_table(spark, table_dir, "feed_lines"))
    return session.stored(windows.event_days(
        scanned.select("id", F.col("properties.time").alias("properties_time"))), "event-days")


def window_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct landed events per monthly window of the split requests."""
    split = planned_months(spark, table_dir).where("split_time")
    return windows.count_windows(split, landed_event_days(spark, table_dir)).select(
        "request_id", "window_start", "window_end", "n")


def planned_windows(spark: SparkSession, table_dir: str, days: DataFrame) -> DataFrame:
    """The windows of every valid request, cut where ``days`` holds more events than the feed returns."""
    months = planned_months(spark, table_dir)
    counts = windows.count_windows(months.where("split_time"), days)
    return session.stored(windows.adaptive_windows(months, counts, params.FEED_LIMIT), "plan")


def adaptive_windows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Monthly windows, with those over the feed limit cut into 7-day pieces."""
    return planned_windows(spark, table_dir, landed_event_days(spark, table_dir))


def iterative_window_split(spark: SparkSession, table_dir: str) -> DataFrame:
    """Windows split (month, week, day) until each fits the feed limit."""
    split = planned_months(spark, table_dir).where("split_time")
    return windows.iterative_split(split, landed_event_days(spark, table_dir), params.FEED_LIMIT)


def window_overflow_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Planned split windows whose recount still exceeds the feed limit."""
    days = landed_event_days(spark, table_dir)
    counted = windows.count_windows(planned_windows(spark, table_dir, days).where("split_time"), days)
    return (counted.where(F.col("n") > params.FEED_LIMIT)
            .select("request_id", "window_start", "window_end", "n"))


def batch_provenance(spark: SparkSession, table_dir: str) -> DataFrame:
    """The window each landing object's name carries, or valid = false."""
    objects = read_table(spark, table_dir, "landing_objects").select("path")
    return landing.provenance(objects).select("path", "window_start", "window_end", "valid")


def landing_coverage(spark: SparkSession, table_dir: str) -> DataFrame:
    """Landed window objects covering each day from 1950 up to yesterday."""
    objects = landing.provenance(read_table(spark, table_dir, "landing_objects").select("path"))
    objects = objects.where(F.col("path").endswith(".ndjson") & F.col("valid"))
    return windows.coverage(objects, params.BACKFILL_SPLIT_DAY, params.TODAY)


def window_paths(plan: DataFrame) -> DataFrame:
    return plan.withColumn("path", landing.landing_key(
        F.col("window_start"), F.col("window_end"), F.col("split_time")))


def pending_windows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Planned windows that need a fetch: replace is set or the exact object is missing."""
    plan = window_paths(planned_windows(spark, table_dir, landed_event_days(spark, table_dir)))
    replace = valid_requests(spark, table_dir).select("request_id", "replace")
    landed = read_table(spark, table_dir, "landing_objects").select("path")
    missing = plan.join(landed, "path", "left_anti")
    forced = plan.join(replace.where("replace"), "request_id", "left_semi")
    pending = missing.unionByName(forced).dropDuplicates(["request_id", "window_start"])
    return pending.select("request_id", "window_start", "window_end", "path")


# ---- scanning -----------------------------------------------------------------------

def scanned(spark: SparkSession, table_dir: str) -> DataFrame:
    return landing.scan(read_table(spark, table_dir, "feed_lines"))


def quarantine_malformed_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Landed lines that are not one complete JSON object, written to a side
    table under the shared folder and returned from it."""
    bad = landing.quarantine(read_table(spark, table_dir, "feed_lines"))
    out = session.run_dir(spark, "quarantine")
    bad.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _flat(spark: SparkSession, table_dir: str) -> DataFrame:
    return shape.flatten_nested(scanned(spark, table_dir).drop("window_start", "window_end"),
                                keep=["path"])


def flatten_nested(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each accepted feature flattened to one level (arrays kept)."""
    return _flat(spark, table_dir)


def split_coordinates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Longitude, latitude and altitude of each accepted feature."""
    return shape.split_coordinates(_flat(spark, table_dir)).select(
        "path", "id", "geometry_longitude", "geometry_latitude", "geometry_altitude")


def conformed(spark: SparkSession, table_dir: str) -> DataFrame:
    return shape.conform_features(scanned(spark, table_dir).drop("window_start", "window_end"))


def conform_schema(spark: SparkSession, table_dir: str) -> DataFrame:
    """Accepted features in the 32-column load schema, with path lineage."""
    return conformed(spark, table_dir)


def dedupe_per_object(conformed_rows: DataFrame) -> DataFrame:
    """One row per (path, id): the latest revision (deterministic on ties)."""
    df = conformed_rows.withColumn("_fp", fingerprint(schemas.PAYLOAD_COLUMNS))
    best = shape.latest_per_key(df, ["path", "id"], [F.col(schemas.REVISION_TIME), F.col("_fp")])
    return best.drop("_fp")


def batch_dedupe(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each object's batch reduced to one row per event id."""
    return dedupe_per_object(conformed(spark, table_dir)).select("path", *schemas.FLAT_COLUMNS)


def row_fingerprint(spark: SparkSession, table_dir: str) -> DataFrame:
    """A 64-bit payload fingerprint per conformed row."""
    return conformed(spark, table_dir).select(
        "path", "id", fingerprint(schemas.PAYLOAD_COLUMNS).alias("fingerprint"))


def schema_drift(spark: SparkSession, table_dir: str) -> DataFrame:
    """Flattened member names the history lacks ('added') and history
    columns the landed lines never carry ('missing')."""
    lines = read_table(spark, table_dir, "feed_lines")
    good = lines.where(landing.jsontext.is_json_object(F.col("line")))
    names = quality.member_names(good)
    coords = ["geometry_longitude", "geometry_latitude", "geometry_altitude"]
    expanded = (names.where(F.col("column_name") != "geometry_coordinates")
                .unionByName(names.where(F.col("column_name") == "geometry_coordinates")
                             .select(F.explode(F.array(*[F.lit(c) for c in coords])).alias("column_name")))
                .distinct())
    history = read_table(spark, table_dir, "quake_history")
    target = [c for c in history.columns if c not in schemas.AUDIT_COLUMNS]
    return quality.drift(expanded, target)


def unmerged_landings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Landed objects that were rejected, or whose events or latest revisions the history lacks.

    ``n_absent`` of an object's ``n_ids`` events are not in the history at all,
    ``n_behind`` only with other revisions.
    """
    ok = landing.jsontext.is_json_object(F.col("line"))
    raw = F.from_json(F.col("line"), schemas.RAW_FEATURE_SCHEMA, landing.jsontext.STRICT_JSON)
    parsed = (read_table(spark, table_dir, "feed_lines").select("path", ok.alias("ok"), raw.alias("raw"))
              .select("path", "ok", F.when(F.col("ok"), landing._typed_feature(F.col("raw"))).alias("feature")))
    events = parsed.groupBy("path", F.col("feature.id").alias("id")).agg(
        F.max("feature.properties.updated").alias("updated"), F.bool_and("ok").alias("ok"))
    stored = read_table(spark, table_dir, "quake_history").select(
        F.col("id").alias("stored_id"), F.col(schemas.REVISION_TIME).alias("stored_updated")).distinct()
    known = stored.select(F.col("stored_id").alias("known_id")).distinct()
    compared = (events.join(known, F.col("id") == F.col("known_id"), "left")
                .join(stored, (F.col("id") == F.col("stored_id")) & F.col("updated").eqNullSafe(F.col("stored_updated")), "left"))
    objects = landing.provenance(compared.groupBy("path").agg(
        F.bool_and("ok").alias("ok"), F.count("id").alias("n_ids"),
        F.count_if(F.col("id").isNotNull() & F.col("known_id").isNull()).alias("n_absent"),
        F.count_if(F.col("known_id").isNotNull() & F.col("stored_id").isNull()).alias("n_behind")))
    return (objects.withColumn("rejected", ~(F.col("ok") & F.col("valid")))
            .where("rejected or n_absent > 0 or n_behind > 0")
            .join(read_table(spark, table_dir, "landing_objects").select("path", "landed_at"), "path", "left")
            .select("path", "landed_at", "rejected", "n_ids", "n_absent", "n_behind"))


# ---- feed responses ------------------------------------------------------------------

def classified_responses(spark: SparkSession, table_dir: str) -> DataFrame:
    return responses.classify(read_table(spark, table_dir, "feed_responses"))


def fetch_window_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every fetched response, usable or not, with its feature count."""
    return classified_responses(spark, table_dir).select(
        "response_id", "window_start", "window_end", "ok", "n_features", "declared_count")


def explode_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """One JSON text per feature of each usable response."""
    return responses.explode_features(classified_responses(spark, table_dir)).select(
        "response_id", F.col("position").cast("int").alias("position"), "feature")


def response_landing_key(window_start, window_end):
    """Landing key of a fetched window given as timestamps: its dates, by which
    the scan knows it, then its times of day."""
    parts = [F.date_format(t, fmt) for fmt in ("yyyy-MM-dd", "HHmmssSSS") for t in (window_start, window_end)]
    name = F.format_string("earthquake_%s_%s_%s-%s.ndjson", *parts)
    return F.concat_ws("/", F.lit(landing.LANDING_PREFIX), F.date_format(window_start, "yyyy"),
                       F.date_format(window_start, "MM"), name)


def not_yet_landed(spark: SparkSession, classified: DataFrame, root: str) -> DataFrame:
    """The responses whose window ``land_latest_responses`` hasn't landed under ``root``."""
    try:
        landed = spark.read.parquet(f"{root}/_landed").select("window_start", "window_end").distinct()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return classified
    return classified.join(landed, ["window_start", "window_end"], "left_anti")


def land_latest_responses(spark: SparkSession, classified: DataFrame, root: str) -> DataFrame:
    """Write the latest usable response of each window as one NDJSON object
    per window under ``root`` and record every landed window, empty ones
    included, in ``root/_landed``.  Returns the written lines."""
    chosen = responses.latest_per_window(classified).withColumn(
        "path", response_landing_key(F.col("window_start"), F.col("window_end")))
    lines = chosen.select("window_start", "window_end", "response_id", "path",
                          F.posexplode_outer("features").alias("line_no", "line"))
    # A line break within JSON text is white space between members; in strings it is escaped.
    lines = lines.withColumn("line", F.translate("line", "\r\n", "  "))
    landing.write_ndjson(lines.select("path", "line_no", "line"), f"{root}/objects")
    (chosen.select("path", "window_start", "window_end", "response_id", "n_features",
                   F.current_timestamp().alias("landed_at"))
           .write.mode("append").parquet(f"{root}/_landed"))
    return lines.where("line is not null").select("window_start", "window_end", "response_id",
                        F.col("line_no").cast("int").alias("line_no"), "line")


def land_responses(spark: SparkSession, table_dir: str) -> DataFrame:
    """Land the latest usable response of every window; the written lines."""
    root = session.run_dir(spark, "landing")
    return land_latest_responses(spark, classified_responses(spark, table_dir), root)


def land_and_reload_round_trip(spark: SparkSession, table_dir: str) -> DataFrame:
    """The features that the landing store gives back once the latest usable response of every window is landed."""
    root = session.run_dir(spark, "landing")
    land_latest_responses(spark, classified_responses(spark, table_dir), root)
    landed = spark.read.parquet(f"{root}/_landed").select("path", "window_start", "window_end")
    features = landing.scan(landing.read_landing_store(spark, f"{root}/objects"), keep=["line"])
    return features.drop("window_start", "window_end").join(landed, "path").select(
        "window_start", "window_end", "id", F.col("properties.updated").alias("updated"), F.col("line").alias("feature"))


# ---- reference SQL (DuckDB) --------------------------------------------------------

_STRICT_DATE = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                "THEN try_strptime({c}, '%Y-%m-%d')::DATE END")
_VALIDATED = (f"SELECT request_id, {_STRICT_DATE.format(c='start_date')} AS start_day, "
              f"{_STRICT_DATE.format(c='end_date')} AS end_day, replace, split_time FROM load_requests")
VALIDATE_LOAD_REQUESTS_SQL = ("SELECT request_id, start_day, end_day, "
                              "start_day IS NOT NULL AND end_day IS NOT NULL AS valid, replace, split_time "
                              f"FROM ({_VALIDATED})")
MONTH_WINDOWS_SQL = (
    "SELECT request_id, greatest(start_day, m)::DATE AS window_start, "
    "least(end_day, m + INTERVAL 1 MONTH)::DATE AS window_end, split_time FROM ("
    "SELECT *, unnest(generate_series(date_trunc('month', start_day), end_day - INTERVAL 1 DAY, "
    f"INTERVAL 1 MONTH)) AS m FROM ({_VALIDATED}) WHERE split_time AND start_day < end_day "
    "AND start_day IS NOT NULL AND end_day IS NOT NULL) "
    "UNION ALL SELECT request_id, start_day, end_day, split_time "
    f"FROM ({_VALIDATED}) WHERE NOT split_time AND start_day IS NOT NULL AND end_day IS NOT NULL"
)
BATCH_PROVENANCE_SQL = (
    "SELECT path, CASE WHEN m <> '' THEN strptime(m[1:10], '%Y-%m-%d')::DATE END AS window_start, "
    "CASE WHEN m <> '' THEN strptime(m[12:21], '%Y-%m-%d')::DATE END AS window_end, m <> '' AS valid "
    "FROM (SELECT path, regexp_extract(regexp_extract(path, '[^/]*$'), "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{4}-[0-9]{2}-[0-9]{2}') AS m FROM landing_objects)"
)
LANDING_COVERAGE_SQL = (
    "SELECT d::DATE AS day, count(o.path) AS n_objects FROM "
    "unnest(generate_series(DATE '1950-01-01', DATE '2027-01-09', INTERVAL 1 DAY)) AS t(d) "
    f"LEFT JOIN ({BATCH_PROVENANCE_SQL}) o ON o.valid AND o.path LIKE '%.ndjson' "
    "AND o.window_start <= d AND d < o.window_end GROUP BY d"
)

# The accepted landed events as (id, epoch-ms time): objects whose name
# carries a window and whose every line is one JSON object.
_ACCEPTED_EVENTS_SQL = (
    "WITH objs AS (SELECT path, bool_and(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END) "
    "AS all_ok FROM feed_lines GROUP BY path) "
    "SELECT CASE WHEN json_valid(line) THEN json_extract_string(line, '$.id') END AS id, "
    "TRY_CAST(TRY_CAST(CASE WHEN json_valid(line) THEN json_extract_string(line, '$.properties.time') END "
    "AS DOUBLE) AS BIGINT) AS t "
    "FROM feed_lines JOIN objs USING (path) WHERE all_ok AND regexp_matches(regexp_extract(path, '[^/]*$'), "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{4}-[0-9]{2}-[0-9]{2}')"
)
WINDOW_COUNTS_SQL = (
    f"WITH w AS ({MONTH_WINDOWS_SQL}), e AS ({_ACCEPTED_EVENTS_SQL}) "
    "SELECT w.request_id, w.window_start, w.window_end, count(DISTINCT e.id) AS n FROM w "
    "LEFT JOIN e ON e.id IS NOT NULL AND e.t IS NOT NULL "
    "AND make_timestamp(e.t * 1000) >= w.window_start AND make_timestamp(e.t * 1000) < w.window_end "
    "WHERE w.split_time GROUP BY ALL"
)
