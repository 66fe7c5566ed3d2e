"""An index of the events in landed objects, so that planning need not parse the landing store again.

The index keeps, beside its rows, which content of each object it holds.  An
update reads only the lines of objects that are new or have other content, and
none if there are none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import session
from faultline.operators import incremental
from faultline.plans import reloads
from faultline.sources import landing
from faultline.sources.parted import PartedTable, bucket_of
from faultline.sources.tables import read_table

BUCKETS = 64


def index_tables(spark: SparkSession, root: str) -> tuple[PartedTable, PartedTable]:
    """The indexed events and the objects they come from, both in buckets of paths."""
    return tuple(PartedTable(spark, f"{root}/{name}", bucket_of("path", BUCKETS, tail=0)) for name in ("events", "objects"))


def events_of(lines: DataFrame) -> DataFrame:
    """One row per accepted object and distinct pair of ``id`` and ``time``: the latest ``updated`` and ``n_lines``."""
    events = landing.scan(lines).select("path", "id", F.col("properties.time").alias("time"),
                                        F.col("properties.updated").alias("updated")).where("id is not null")
    return events.groupBy("path", "id", "time").agg(F.max("updated").alias("updated"), F.count("*").alias("n_lines"))


def update_index(spark: SparkSession, root: str, objects: DataFrame, read_lines: Callable[[DataFrame], DataFrame]) -> int:
    """Bring the index under ``root`` up to date with ``objects``; returns how many were read.

    ``objects`` has one row per ``path`` with its ``content``, a number that
    changes whenever the object's lines do.  Objects that it doesn't name stay as
    they are.  ``read_lines`` gets the changed ones and returns their lines
    (``path``, ``line``).  A stopped update is started again and ends right.
    """
    events, known = index_tables(spark, root)
    held = known.read() if known.exists() else spark.createDataFrame([], objects.schema)
    changed = session.stored(objects.join(held, ["path", "content"], "left_anti"), "changed-objects")
    n = changed.count()
    if n:
        rows = events_of(read_lines(changed))
        if events.exists():
            incremental.upsert(events, rows, "path", keys=changed.select("path"))
        else:
            events.replace(rows)
        if known.exists():
            incremental.upsert(known, changed, "path")
        else:
            known.replace(changed)
    return n


def landed_event_index(spark: SparkSession, table_dir: str) -> DataFrame:
    """The index after refetched windows have replaced their objects; it is first built over the old lines."""
    root, lines = session.run_dir(spark, "index"), read_table(spark, table_dir, "feed_lines").select("path", "line")
    first = lines.select("path").distinct().withColumn("content", F.lit(0).cast("long"))
    update_index(spark, root, first, lambda some: lines)
    refetched = read_table(spark, table_dir, "refetch_lines")
    taken = session.stored(reloads.taken_refetches(read_table(spark, table_dir, "window_refetches"), refetched), "taken")
    update_index(spark, root, taken.withColumnRenamed("refetch_id", "content"), lambda some: refetched.join(
        some, F.col("refetch_id") == F.col("content")).select("path", "line"))
    return index_tables(spark, root)[0].read()
