"""Incremental refresh: high-water marks, month-partitioned writes and keyed
upserts that write only the parts of a table a change touches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline import session
from faultline.operators.shape import latest_per_key
from faultline.sources.parted import PartedTable

MONTH_COL = "event_month"


class SchemaDriftError(ValueError):
    """A model's columns differ from those of the table it refreshes."""


def high_water_mark(target: DataFrame, column: str):
    """The greatest ``column`` in ``target`` (one value to the driver), or None.

    A timestamp mark is returned as epoch microseconds, which is exact and
    independent of the Python process's time zone.
    """
    col = F.col(column)
    if dict(target.dtypes)[column] == "timestamp":
        col = F.unix_micros(col)
    return target.agg(F.max(col).alias("m")).first()["m"]


def mark_literal(source: DataFrame, column: str, mark):
    """The mark as a literal of ``column``'s type (folded into the scan filter)."""
    if dict(source.dtypes)[column] == "timestamp":
        return F.timestamp_micros(F.lit(mark))
    return F.lit(mark)


def high_water_filter(source: DataFrame, target: DataFrame | None, column: str) -> DataFrame:
    """Rows of ``source`` strictly newer than the target's newest ``column``.

    An absent or empty target (null mark) selects everything.  The mark is a
    literal, so on a stored column the comparison is pushed down to the scan.
    """
    if target is None:
        return source
    mark = high_water_mark(target, column)
    if mark is None:
        return source
    return source.where(F.col(column) > mark_literal(source, column, mark))


def newer_history(history: DataFrame, mark_micros, column: str = "properties_updated") -> DataFrame:
    """History rows whose epoch-millisecond ``column`` is after a timestamp
    mark given in microseconds; compares the stored column so the filter
    reaches the Parquet scan."""
    if mark_micros is None:
        return history
    return history.where(F.col(column) > F.lit(mark_micros // 1000))


def newest_per_key(delta: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One row per key: the greatest ``order`` tuple (null lowest)."""
    return latest_per_key(delta, [key], order)


def check_schema(model: DataFrame, target: DataFrame) -> None:
    """Fail when the model's columns or types differ from the target's."""
    if model.dtypes != target.dtypes:
        raise SchemaDriftError(f"model columns {model.dtypes} differ from target {target.dtypes}")


def with_month(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn(MONTH_COL, F.trunc(F.to_date(F.col(time_col)), "month"))


def write_monthly(df: DataFrame, path: str, time_col: str) -> DataFrame:
    """Write a new table at ``path``, partitioned by the month of ``time_col``, and read it back.

    A month too big for one task gets several files, small months share a task.
    """
    dated = with_month(df, time_col)
    dated.hint("rebalance", MONTH_COL).write.partitionBy(MONTH_COL).parquet(path)
    return df.sparkSession.read.schema(dated.schema).parquet(path)


def upsert(table: PartedTable, delta: DataFrame, key: str = "id", keys: DataFrame | None = None) -> list[str]:
    """Replace all rows whose key is in ``delta`` by its rows, and add those with new keys.

    ``keys`` (one column) may name more keys whose rows go.  Nothing is deleted
    otherwise.  Only touched parts are written again: those of the delta and those
    that hold a key of it, which an event whose time moved leaves.  All of them
    change in one step.  Returns their names, at most one for each part of the table.
    """
    delta, target = session.stored(delta, "delta"), table.read()
    check_schema(delta, target)
    if keys is None and delta.isEmpty():
        return []
    keys = delta.select(key).distinct() if keys is None else keys
    touched = [r[0] for r in target.join(keys, key, "left_semi").select(table.part)
               .unionByName(delta.select(table.part)).distinct().collect()]
    if touched:
        kept = table.read(touched).join(keys, key, "left_anti").select(target.columns)
        table.replace(kept.unionByName(delta), touched)
    return touched


def sync_columns(table: PartedTable, model: T.StructType) -> dict[str, list[str]]:
    """Give a stored table the columns of its model; returns those ``added``, ``dropped`` and ``retyped``.

    Added columns are null in the rows there are, and a column of another type is
    converted.  Only a conversion writes the rows again; for the other changes a
    new list of columns is enough.
    """
    now = table.read()
    types, wanted = dict(now.dtypes), {f.name: f.dataType.simpleString() for f in model.fields}
    changes = {"added": [c for c in wanted if c not in types], "dropped": [c for c in types if c not in wanted],
               "retyped": [c for c in wanted if c in types and types[c] != wanted[c]]}
    if changes["retyped"]:
        table.replace(now.select(*((F.col(f"`{f.name}`") if f.name in types else F.lit(None)).cast(f.dataType).alias(f.name)
                                   for f in model.fields)))
    elif list(types) != list(wanted):
        table.set_columns(model)
    return changes
