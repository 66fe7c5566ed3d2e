"""Stored tables whose parts, such as months or buckets of ids, change together in one step."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = "_part"
LIST = "version long, columns string, part string, folder string"


class PartedTable:
    """A table under ``path`` that is read whole, as it was after its last finished change.

    ``part`` names the part a row belongs to: a few letters, digits or dashes,
    never null.  A change writes the parts it touches into a new folder, then one
    small file: the new list of all parts and their folders.  Readers follow the
    newest list, so they see the table before or after a change and nothing in
    between, and a change that was stopped leaves no trace in it.  One job at a
    time may change a table.  Folders that no list needs any more are left to
    whoever keeps the storage.

    ``wrote`` is called after each write with its name; tests stop a job there.
    """

    def __init__(self, spark: SparkSession, path: str, part: Column,
                 wrote: Callable[[str], None] = lambda step: None) -> None:
        self.spark, self.path, self.part, self.wrote = spark, path, part, wrote

    def _newest(self) -> tuple[int, T.StructType | None, dict[str, str]]:
        """Version, columns and the folder of each part, from the newest list."""
        try:
            lists = self.spark.read.schema(LIST).parquet(f"{self.path}/lists")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, None, {}
        last = (lists.groupBy("version").agg(F.first("columns").alias("columns"), F.collect_list(F.struct("part", "folder"))
                                             .alias("parts")).orderBy(F.desc("version")).first())
        if last is None:
            return 0, None, {}
        columns = T.StructType.fromJson(json.loads(last["columns"]))
        return last["version"], columns, {p["part"]: p["folder"] for p in last["parts"] if p["part"] is not None}

    def exists(self) -> bool:
        return self._newest()[0] > 0

    def folders(self) -> dict[str, str]:
        """The folder in which each part lies now."""
        return self._newest()[2]

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The whole table, or only the given parts of it."""
        _, columns, folders = self._newest()
        if columns is None:
            raise FileNotFoundError(f"no table at {self.path}")
        wanted = folders.values() if parts is None else [folders[p] for p in parts if p in folders]
        if not wanted:
            return self.spark.createDataFrame([], columns)
        return self.spark.read.schema(columns).parquet(*wanted)

    def replace(self, rows: DataFrame, parts: Iterable[str] | None = None) -> None:
        """Make ``rows`` the whole table, or the whole content of the given parts.

        Rows are spread so that a part too big for one task gets several files.
        """
        version, _, folders = self._newest()
        new = f"{self.path}/rows-{uuid.uuid4().hex[:12]}"
        rows.withColumn(PART, self.part).hint("rebalance", PART).write.partitionBy(PART).parquet(new)
        self.wrote("rows")
        files = self.spark.read.schema(rows.schema).parquet(new).inputFiles()
        written = {file.rsplit("/", 2)[1].removeprefix(f"{PART}=") for file in files}
        kept = {} if parts is None else {p: f for p, f in folders.items() if p not in set(parts)}
        now = kept | {p: f"{new}/{PART}={p}" for p in written}
        self._list(version + 1, rows.schema, now)

    def set_columns(self, columns: T.StructType) -> None:
        """Read the table with these columns from now on: a new one is null in all rows, one left out is gone."""
        version, _, folders = self._newest()
        self._list(version + 1, T.StructType([T.StructField(f.name, f.dataType) for f in columns.fields]), folders)

    def _list(self, version: int, columns: T.StructType, folders: dict[str, str]) -> None:
        entries = [(version, columns.json(), p, f) for p, f in (folders or {None: None}).items()]
        self.spark.createDataFrame(entries, LIST).coalesce(1).write.mode("append").parquet(f"{self.path}/lists")
        self.wrote("list")


def month_of(time_col: str) -> Column:
    """The month of a timestamp as the name of a part; rows without a time have a part of their own."""
    return F.coalesce(F.date_format(time_col, "yyyy-MM"), F.lit("none"))


def bucket_of(key_col: str, buckets: int, tail: int = 3) -> Column:
    """The bucket of a key, in which keys that differ only in their last ``tail`` characters lie together.

    Feeds number their events, so the keys of a new batch are close to each other
    and fall into few buckets.
    """
    start = F.substr(F.col(key_col), F.lit(1), F.greatest(F.length(key_col) - tail, F.lit(1)))
    return F.pmod(F.xxhash64(start), F.lit(buckets)).cast("string")
