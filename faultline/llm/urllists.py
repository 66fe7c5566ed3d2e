"""Checking crawled URLs against block lists as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_patterns(url: Column) -> Column:
    """Every list pattern that would cover a URL: its host, each parent domain, and the host with each leading part
    of its path.  User names, ports, queries and fragments don't count; hosts are compared in lower case."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]+/([^?#]*)", 1)
    labels, parts = F.split(host, r"\."), F.filter(F.split(path, "/"), lambda part: part != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    paths = F.when(F.size(parts) > 0, F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda n: F.concat(host, F.lit("/"), F.array_join(F.slice(parts, 1, n), "/")))).otherwise(F.array().cast("array<string>"))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def in_host_case(pattern: Column) -> Column:
    """The pattern with its host in lower case and no slash at its end; paths tell capitals apart."""
    pattern = F.regexp_replace(pattern, "/+$", "")
    host = F.substring_index(pattern, "/", 1)
    return F.concat(F.lower(host), F.substr(pattern, F.length(host) + 1))


def validity(entries: DataFrame) -> DataFrame:
    """When each pattern was on each list: ``list``, ``pattern``, ``since`` and ``until`` (exclusive, null if still).

    ``entries`` has ``list``, ``pattern``, ``dated`` (a timestamp) and ``listed``,
    false where the pattern was taken off.  Of entries with one date the one that
    lists wins.  Entries with a null in any column say nothing.
    """
    dated = (entries.select("list", in_host_case(F.col("pattern")).alias("pattern"), "dated", "listed").dropna()
             .groupBy("list", "pattern", "dated").agg(F.max("listed").alias("listed")))
    history = Window.partitionBy("list", "pattern").orderBy("dated")
    return (dated.withColumn("was", F.lag("listed").over(history))
            .where("listed <> coalesce(was, false)")
            .withColumn("until", F.lead("dated").over(history))
            .where("listed").select("list", "pattern", F.col("dated").alias("since"), "until"))


def active_listings(captures: DataFrame, id_col: str, url_col: str, fetched_col: str, entries: DataFrame) -> DataFrame:
    """Which lists covered each capture's URL at the moment it was fetched?

    Returns one row per row of ``captures``: ``id``, ``url``, ``fetched_at``,
    ``lists`` (sorted, empty if none) and ``blocked``.  Captures with a null or
    hostless URL or without a fetch time are on no list.

    Equal URLs fetched at one time are looked up once.  The join is on pattern
    and month, so neither a host with very many captures nor a pattern with a
    long history brings all its rows together.
    """
    rows = captures.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(fetched_col).alias("fetched_at"))
    asked = rows.select("url", "fetched_at").dropna().distinct()
    last = asked.agg(F.max("fetched_at")).first()[0]
    month = lambda time: F.trunc(F.to_date(time), "month")
    spans = validity(entries).where(F.col("since") <= F.lit(last)).withColumn("month", F.explode(F.sequence(
        month("since"), month(F.least(F.coalesce("until", F.lit(last)), F.lit(last))), F.expr("interval 1 month"))))
    found = (asked.withColumns({"pattern": F.explode(url_patterns(F.col("url"))), "month": month("fetched_at")})
             .join(spans, ["pattern", "month"])
             .where("fetched_at >= since and (until is null or fetched_at < until)")
             .groupBy("url", "fetched_at").agg(F.sort_array(F.collect_set("list")).alias("lists")))
    return rows.join(found, ["url", "fetched_at"], "left").select(
        "id", "url", "fetched_at", F.coalesce("lists", F.array().cast("array<string>")).alias("lists"),
        F.col("lists").isNotNull().alias("blocked"))
