"""Earthquakes instead of feed entries: ids of one event grouped, aftershocks marked, and how often places shake."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import schemas
from faultline.functions import jsontext
from faultline.operators.aftershocks import with_aftershocks
from faultline.operators.components import components
from faultline.plans import models
from faultline.sources.tables import read_table

# Magnitudes are given to a tenth; counts are taken from this one up, over these years.
STRONG, HALF_STEP, YEARS = 4.5, 0.05, 77


def listed_ids(ids: Column) -> Column:
    """The ids in a text such as ``,us7000abcd,ak0123,``; an old loader wrote None or nan for no text."""
    named = F.when(~ids.isin("None", "nan"), ids)
    return F.filter(F.split(named, ","), lambda piece: piece != "")


def group_ids(rows: DataFrame) -> DataFrame:
    """Group the ids of ``rows`` (``id``, ``ids``), each of which lists other ids of its earthquake.

    A chain of lists of any length joins ids, also through ids without a row.
    Returns one row per distinct id with a row: ``id``, ``event_key``, the group's
    smallest id that has a row, and ``n_ids``, how many have one.
    """
    known = rows.where("id is not null").select("id").distinct()
    links = rows.where("id is not null").select(F.col("id").alias("a"), F.explode(listed_ids(F.col("ids"))).alias("b"))
    grouped = known.join(components(links).withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    groups = grouped.groupBy("component").agg(F.min("id").alias("event_key"), F.count("*").alias("n_ids"))
    return grouped.join(groups, "component").select("id", "event_key", "n_ids")


def event_identity_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which feed ids, given by different networks, name the same earthquake?"""
    lines = read_table(spark, table_dir, "refetch_lines").where(jsontext.is_json_object(F.col("line")))
    raw = F.from_json("line", schemas.RAW_FEATURE_SCHEMA, jsontext.STRICT_JSON)
    return group_ids(read_table(spark, table_dir, "quake_history").select("id", F.col("properties_ids").alias("ids"))
                     .unionByName(lines.select(raw["id"].alias("id"), raw["properties"]["ids"].alias("ids"))))


def mainshock_catalog(spark: SparkSession, table_dir: str) -> DataFrame:
    """The located events of the mart with a magnitude, and whether each is an aftershock of a larger one."""
    located = models.mart_table(spark, table_dir).where(
        " and ".join(f"{c} is not null and not isnan({c})" for c in ("mag", "latitude", "longitude")))
    return with_aftershocks(located).select("id", "time", "mag", "place", "aftershock")


def recurrence(events: DataFrame, groups: DataFrame) -> DataFrame:
    """How many strong earthquakes each place had, how fast their number falls with magnitude
    (``b_value``), and how many of magnitude 6 or more that means for a year.

    ``events`` are those of ``mainshock_catalog``, ``groups`` those of ``group_ids``.
    Of the ids of one earthquake the strongest entry counts, ties by id and place.
    """
    strong = events.where(~F.col("aftershock") & (F.col("mag") >= STRONG) & F.col("place").isNotNull())
    first = F.min(F.struct((-F.col("mag")).alias("order"), "id", "place"))
    quakes = strong.join(groups, "id").groupBy("event_key").agg(first.alias("q"))
    b_value = math.log10(math.e) / (F.avg(-F.col("q.order")) - (STRONG - HALF_STEP))
    return quakes.groupBy(F.col("q.place").alias("place")).agg(F.count("*").alias("n"), b_value.alias("b_value")).withColumn(
        "per_year_6", F.col("n") / YEARS * F.pow(F.lit(10.0), (STRONG - 6) * F.col("b_value")))


def place_recurrence(spark: SparkSession, table_dir: str) -> DataFrame:
    """How often does each place have a strong earthquake, aftershocks and repeated ids left out?"""
    return recurrence(mainshock_catalog(spark, table_dir), event_identity_groups(spark, table_dir))


# ---- reference SQL (DuckDB) --------------------------------------------------------

MAINSHOCK_CATALOG_SQL = f"""
WITH events AS (
    SELECT *, 10 ** (0.1238 * mag + 0.983) AS km,
           86400e6 * CASE WHEN mag >= 6.5 THEN 10 ** (0.032 * mag + 2.7389) ELSE 10 ** (0.5409 * mag - 0.547) END AS micros
    FROM ({models.MART_SQL})
    WHERE NOT isnan(mag) AND NOT isnan(latitude) AND NOT isnan(longitude))
SELECT id, time, mag, place, EXISTS (
    SELECT 1 FROM events big
    WHERE big.id <> small.id AND big.mag > small.mag AND big.time < small.time
      AND epoch_us(small.time) - epoch_us(big.time) <= big.micros
      AND 2 * 6371 * asin(least(1, sqrt(
          sin(radians(small.latitude - big.latitude) / 2) ** 2 + cos(radians(small.latitude)) * cos(radians(big.latitude))
          * sin(radians(small.longitude - big.longitude) / 2) ** 2))) <= big.km) AS aftershock
FROM events small
"""
