"""The landing store: NDJSON objects, one per load window.

An object's key names its window, ``usgs/YYYY/MM/earthquake_<start>_<end>.ndjson``
(year and month of the start date) or ``usgs/earthquake_<start>_<end>.ndjson`` for
an unsplit window.  The store is read either from files or from a table of
``(path, line)`` rows; both give the same scan.

Scanning follows the load rules: a line must be exactly one JSON object; an
object holding any malformed line is rejected whole (its lines go to the
quarantine), and so is an object whose name carries no window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline import schemas, session
from faultline.functions import jsontext

# The window in an object name: two ISO dates joined by an underscore.
WINDOW_IN_NAME = r"([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{4}-[0-9]{2}-[0-9]{2})"
LANDING_PREFIX = "usgs"

# Windows that a load fetches before it records them.
WINDOWS_AT_ONCE = 100


def object_name(path: Column) -> Column:
    """Last segment of an object key."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def provenance(objects: DataFrame, path_col: str = "path") -> DataFrame:
    """Add the load window named in each object's file name.

    ``window_start``/``window_end`` come from the first ``DDDD-DD-DD_DDDD-DD-DD``
    in the last path segment; ``valid`` is false (and both dates null) when the
    name carries no window.  A suffix such as ``.tmp`` does not matter.
    """
    name = object_name(F.col(path_col))
    found = name.rlike(WINDOW_IN_NAME)
    return objects.withColumns({
        "window_start": F.when(found, F.try_to_date(F.regexp_extract(name, WINDOW_IN_NAME, 1), "yyyy-MM-dd")),
        "window_end": F.when(found, F.try_to_date(F.regexp_extract(name, WINDOW_IN_NAME, 2), "yyyy-MM-dd")),
        "valid": found,
    })


def landing_key(window_start: Column, window_end: Column, split_time: Column) -> Column:
    """The exact object key of a window."""
    name = F.format_string("earthquake_%s_%s.ndjson",
                           F.date_format(window_start, "yyyy-MM-dd"),
                           F.date_format(window_end, "yyyy-MM-dd"))
    return F.when(split_time, F.concat_ws("/", F.lit(LANDING_PREFIX),
                                          F.date_format(window_start, "yyyy"),
                                          F.date_format(window_start, "MM"), name)
                  ).otherwise(F.concat_ws("/", F.lit(LANDING_PREFIX), name))


def read_landing_store(spark: SparkSession, root: str) -> DataFrame:
    """Read a store written by ``write_ndjson`` as ``(path, line)`` rows.  An
    empty object holds one blank line, which is no row."""
    return (spark.read.text(root, lineSep="\n").where("value <> ''")
            .select(F.col("object_key").alias("path"), F.col("value").alias("line")))


def _typed_feature(raw: Column) -> Column:
    """The feature struct with every field converted to its load type."""
    props = raw["properties"]
    geometry = raw["geometry"]
    return F.struct(
        raw["id"].alias("id"),
        raw["type"].alias("type"),
        F.when(props.isNotNull(), F.struct(*[
            jsontext.convert(props[name], dtype).alias(name)
            for name, dtype in schemas.PROPERTY_FIELDS
        ])).alias("properties"),
        F.when(geometry.isNotNull(), F.struct(
            geometry["type"].alias("type"),
            F.transform(geometry["coordinates"], jsontext.to_double).alias("coordinates"),
        )).alias("geometry"),
    )


def scan(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The accepted features: ``path``, ``window_start``, ``window_end`` and the
    nested, typed feature columns ``id``, ``type``, ``properties``, ``geometry``.
    Columns of ``lines`` named in ``keep`` pass through.

    An object is rejected whole if its name carries no window or one of its
    lines is malformed.  Only the keys of objects with a malformed line are
    stored; Spark then knows how few they are when it plans the join.  So lines
    are read twice, to check them and to parse them, but not shuffled.
    """
    broken = session.stored(quarantine(lines).select("path").distinct(), "broken-objects")
    raw = F.from_json(F.col("line"), schemas.RAW_FEATURE_SCHEMA, jsontext.STRICT_JSON)
    parsed = (provenance(lines.join(broken, "path", "left_anti")).where("valid")
              .select("path", "window_start", "window_end", *keep, raw.alias("_raw")))
    return (parsed.select("path", "window_start", "window_end", *keep,
                          _typed_feature(F.col("_raw")).alias("feature"))
            .select("path", "window_start", "window_end", *keep, "feature.*"))


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines that are not exactly one complete JSON object, unchanged."""
    return lines.where(~jsontext.is_json_object(F.col("line"))).select("path", "line")


def write_ndjson(lines: DataFrame, root: str, key_col: str = "path",
                 order_col: str = "line_no") -> None:
    """Write ``lines`` (``key``, ``order``, ``line``) as one NDJSON object per key.

    Each key becomes a directory under ``root`` whose part files, read in name
    order, give the lines in ``order_col`` order.  A range repartition on
    ``(key, order)`` keeps a very large window spread over several tasks
    instead of one.  Writing a key replaces its previous object only (dynamic
    partition overwrite); other keys are left alone.
    """
    (lines.repartitionByRange(F.col(key_col), F.col(order_col))
          .sortWithinPartitions(key_col, order_col)
          .select(F.col(key_col).alias("object_key"), "line")
          .write.mode("overwrite")
          .option("partitionOverwriteMode", "dynamic")
          .partitionBy("object_key")
          .text(root))


def recorded_windows(spark: SparkSession, root: str, columns: str) -> DataFrame:
    """The windows landed under ``root`` so far, as ``land_windows`` recorded them; ``columns`` are those of its ``pending``."""
    schema = f"{columns}, n_lines long"
    try:
        return spark.read.schema(schema).parquet(f"{root}/_windows")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def land_windows(pending: DataFrame, fetch: Callable[[DataFrame], DataFrame], root: str, at_once: int = WINDOWS_AT_ONCE,
                 landed: Callable[[int], None] = lambda turn: None) -> None:
    """Fetch the windows of ``pending`` and land them under ``root``, ``at_once`` at a time, the first paths first.

    ``fetch`` takes rows of ``pending``, one for each ``path``, and returns their
    lines (``path``, ``line``).  A window without lines becomes an empty object.
    As soon as some windows are landed they are recorded with their number of
    lines, the empty ones too, so that a run that was stopped need not fetch them
    again.  Windows recorded before are left out.  ``landed`` is called after each
    turn; tests stop a run there.
    """
    spark, columns = pending.sparkSession, pending.columns
    done = recorded_windows(spark, root, ", ".join(f"{name} {kind}" for name, kind in pending.dtypes))
    turn = F.floor((F.row_number().over(Window.orderBy("path")) - 1) / at_once)
    todo = session.stored(pending.join(done, columns, "left_anti").withColumn("_turn", turn), "pending")
    for number in range((todo.agg(F.max("_turn")).first()[0] or 0) + 1 if not todo.isEmpty() else 0):
        some = todo.where(F.col("_turn") == number).drop("_turn")
        lines = session.stored(some.join(fetch(some), "path", "left").select(*columns, "line"), "fetched")
        write_ndjson(lines.select("path", F.xxhash64("line").alias("line_no"), "line"), root)
        lines.groupBy(*columns).agg(F.count("line").alias("n_lines")).write.mode("append").parquet(f"{root}/_windows")
        landed(number)
