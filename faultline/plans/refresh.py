"""Refreshing the model tables (staging, current, mart) and their checks.

A full refresh rebuilds each layer and overwrites its month-partitioned table.
An incremental refresh takes, per layer, the source rows newer than the
layer's high-water mark, reduces them to one row per id and upserts them,
rewriting only the months the change touches.  After each layer its checks
run; a failed check stops the later layers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import schemas, session
from faultline.operators import incremental, quality
from faultline.plans import history as hist_plans
from faultline.plans import models
from faultline.sources.parted import PartedTable, month_of
from faultline.sources.tables import read_table

# Cut-off of the targets used to show an incremental run against older state.
TARGET_MARK = "2026-01-01 00:00:00"

LAYERS = ("staging", "current", "mart")
MODELS = {"staging": models.staging, "current": models.current, "mart": models.mart}
TIME_COL = {"staging": schemas.EVENT_TIME, "current": schemas.EVENT_TIME, "mart": "time"}
REVISION_COL = {"staging": schemas.REVISION_TIME, "current": schemas.REVISION_TIME, "mart": "updated"}


@dataclass
class LayerResult:
    layer: str
    n_rows: int | None
    passed: bool | None
    refreshed: bool


def results_frame(spark: SparkSession, results: list[LayerResult]) -> DataFrame:
    return spark.createDataFrame(
        [(r.layer, r.n_rows, r.passed, r.refreshed) for r in results],
        "layer string, n_rows bigint, passed boolean, refreshed boolean")


class FailedChecksError(RuntimeError):
    """A layer's checks failed, so later layers are out of date."""


class StopRun(RuntimeError):
    """Raised to stop a refresh after one of its writes."""


def layer_table(spark: SparkSession, root: str, layer: str, wrote: Callable[[str], None] = lambda step: None) -> PartedTable:
    """A stored layer, in which readers see each refresh whole or not at all."""
    return PartedTable(spark, f"{root}/{layer}", month_of(TIME_COL[layer]), lambda step: wrote(f"{layer} {step}"))


def _refresh(layers: Callable[[str, DataFrame], DataFrame], history: DataFrame) -> list[LayerResult]:
    """Bring one layer after the other up to date and check it; a failed check stops the later ones."""
    results: list[LayerResult] = []
    source = history
    for layer in LAYERS:
        if results and not results[-1].passed:
            results.append(LayerResult(layer, None, None, False))
            continue
        source = layers(layer, source)
        n_rows, ok = quality.check_layer(source, layer)
        results.append(LayerResult(layer, n_rows, ok, True))
    return results


def build_layers(spark: SparkSession, history: DataFrame, root: str) -> None:
    """Build each layer under ``root`` from the one before, without checks."""
    source = history
    for layer in LAYERS:
        table = layer_table(spark, root, layer)
        table.replace(MODELS[layer](source))
        source = table.read()


def full_refresh(spark: SparkSession, history: DataFrame, root: str) -> list[LayerResult]:
    """Rebuild each layer under ``root``, checking as it goes."""
    def rebuilt(layer: str, source: DataFrame) -> DataFrame:
        table = layer_table(spark, root, layer)
        table.replace(MODELS[layer](source))
        return table.read()

    return _refresh(rebuilt, history)


def incremental_refresh(spark: SparkSession, history: DataFrame, root: str,
                        wrote: Callable[[str], None] = lambda step: None) -> list[LayerResult]:
    """Upsert each layer under ``root`` from rows newer than its mark.

    A layer and its mark change in one step, so a refresh that was stopped
    anywhere goes on where it was when it is started again.
    """
    def upserted(layer: str, source: DataFrame) -> DataFrame:
        table = layer_table(spark, root, layer, wrote)
        target = table.read() if table.exists() else None
        if layer == "staging" and target is not None:
            # Filter the raw history on its stored epoch column (pushed down).
            mark = incremental.high_water_mark(target, REVISION_COL[layer])
            delta = models.staging(incremental.newer_history(source, mark))
        else:
            delta = incremental.high_water_filter(MODELS[layer](source), target, REVISION_COL[layer])
        order = [F.col(REVISION_COL[layer])]
        if layer == "staging":
            order.append(F.col("is_valid"))
        delta = incremental.newest_per_key(delta, "id", order + [F.col(TIME_COL[layer])])
        if target is None:
            table.replace(delta)
        else:
            incremental.upsert(table, delta.select(target.columns))
        return table.read()

    return _refresh(upserted, history)


def refresh_from_changes(spark: SparkSession, history: DataFrame, root: str, since: Column | None = None) -> None:
    """Bring each layer under ``root`` up to date with what was loaded into the history since the last run.

    All rows of an id change if one of its versions began or ended since then, also
    if a late revision is older than what the layers hold.  The load time up to
    which changes were taken is kept beside the layers, and the next run starts
    there; ``since`` is for the first.
    """
    taken = f"{root}/changes-taken"
    if since is None:
        since = F.timestamp_micros(F.lit(spark.read.parquet(taken).agg(F.max("micros")).first()[0]))
    changed = session.stored(history.where((F.col("valid_from") >= since) | (F.col("valid_to") >= since))
                             .select("id").distinct(), "changed-ids")
    source = history.join(changed, "id", "left_semi")
    for layer in LAYERS:
        table = layer_table(spark, root, layer)
        source = MODELS[layer](source)
        incremental.upsert(table, source.select(table.read().columns), keys=changed)
    last = history.agg(F.unix_micros(F.greatest(F.max("valid_from"), F.max("valid_to"))).alias("micros"))
    last.write.mode("append").parquet(taken)


def upsert_current(table: PartedTable, current: DataFrame) -> dict[str, list[str]]:
    """Give the stored current table the columns of ``current``, then upsert the rows revised since its mark.

    Returns the columns added, dropped and retyped.
    """
    changes = incremental.sync_columns(table, current.schema)
    delta = incremental.high_water_filter(current, table.read(), schemas.REVISION_TIME)
    delta = incremental.newest_per_key(delta, "id", [F.col(schemas.REVISION_TIME), F.xxhash64(*current.columns)])
    incremental.upsert(table, delta.select(current.columns))
    return changes


def history_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "quake_history").select(*schemas.HISTORY_COLUMNS)


def full_refresh_models(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rebuild staging, current and mart; one row per layer."""
    root = session.run_dir(spark, "models")
    return results_frame(spark, full_refresh(spark, history_table(spark, table_dir), root))


def older_models(spark: SparkSession, history: DataFrame, root: str) -> None:
    """Layers as a full refresh left them when the history was shorter."""
    full_refresh(spark, history.where(F.col("valid_from") < F.to_timestamp(F.lit(TARGET_MARK))), root)


def refresh_models(spark: SparkSession, table_dir: str) -> DataFrame:
    """Incremental refresh over targets built from the older history."""
    root, history = session.run_dir(spark, "models"), history_table(spark, table_dir)
    older_models(spark, history, root)
    return results_frame(spark, incremental_refresh(spark, history, root))


def resume_refresh_models(spark: SparkSession, table_dir: str) -> DataFrame:
    """The mart after a refresh from the repaired history that was stopped after each of its writes in turn."""
    root, history = session.run_dir(spark, "models"), hist_plans.history_repair(spark, table_dir)
    older_models(spark, history, root)
    stops = [f"{layer} {step}" for layer in LAYERS for step in ("rows", "list")]

    def stop(step: str) -> None:
        if step in stops:
            stops.remove(step)
            raise StopRun(step)

    while True:
        try:
            incremental_refresh(spark, history, root, stop)
        except StopRun:
            continue
        return layer_table(spark, root, "mart").read()


# ---- checks and single-step reports ----------------------------------------------------

def check_not_null(spark: SparkSession, table_dir: str) -> DataFrame:
    """Null counts of the required columns of every layer (full builds)."""
    history = history_table(spark, table_dir)
    staged, cur, mart = models.build_all(history)
    frames = [quality.null_counts(history, "history", quality.NOT_NULL["history"]),
              quality.null_counts(staged, "staging", quality.NOT_NULL["staging"]),
              quality.null_counts(cur, "current", quality.NOT_NULL["current"]),
              quality.null_counts(mart, "mart", quality.NOT_NULL["mart"])]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_unique(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ids occurring more than once in current or mart (full builds)."""
    _, cur, mart = models.build_all(history_table(spark, table_dir))
    return quality.duplicate_keys(cur, "current").unionByName(quality.duplicate_keys(mart, "mart"))


def high_water_filter(spark: SparkSession, table_dir: str) -> DataFrame:
    """Staging rows newer than the mark of a staging target built from older revisions."""
    history = history_table(spark, table_dir)
    target = models.staging(history).where(
        F.col(schemas.REVISION_TIME) < F.to_timestamp(F.lit(TARGET_MARK)))
    mark = incremental.high_water_mark(target, schemas.REVISION_TIME)
    delta = models.staging(incremental.newer_history(history, mark))
    return delta.select("id", schemas.REVISION_TIME, "is_valid", "valid_from", "hash_value")


def keyed_upsert(spark: SparkSession, table_dir: str) -> DataFrame:
    """Upsert newer current rows into a month-partitioned current table built
    from older revisions; the table as read back after the upsert."""
    cur = models.current(models.staging(history_table(spark, table_dir)))
    target = cur.where(F.col(schemas.REVISION_TIME) < F.to_timestamp(F.lit(TARGET_MARK)))
    table = layer_table(spark, session.run_dir(spark, "upsert"), "current")
    table.replace(target)
    upsert_current(table, cur)
    return table.read()


def monthly_partitioned_write(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the mart by event month; rows per partition as read back."""
    mart = models.mart_table(spark, table_dir)
    stored = incremental.write_monthly(mart, session.run_dir(spark, "mart"), "time")
    return stored.groupBy(incremental.MONTH_COL).agg(F.count(F.lit(1)).alias("n_rows"))


# ---- reference SQL (DuckDB) --------------------------------------------------------

def _nulls_sql(table: str, source: str, cols) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) "
        f"AS null_count, count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {source}"
        for c in cols)


CHECK_NOT_NULL_SQL = " UNION ALL ".join([
    _nulls_sql("history", "quake_history", quality.NOT_NULL["history"]),
    _nulls_sql("staging", f"({models.STAGING_SQL})", quality.NOT_NULL["staging"]),
    _nulls_sql("current", f"({models.CURRENT_SQL})", quality.NOT_NULL["current"]),
    _nulls_sql("mart", f"({models.MART_SQL})", quality.NOT_NULL["mart"]),
])
CHECK_UNIQUE_SQL = (
    f"SELECT 'current' AS table_name, id, count(*) AS n FROM ({models.CURRENT_SQL}) "
    "WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1 UNION ALL "
    f"SELECT 'mart' AS table_name, id, count(*) AS n FROM ({models.MART_SQL}) "
    "WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"
)
HIGH_WATER_FILTER_SQL = (
    f"SELECT id, properties_updated, is_valid, valid_from, hash_value FROM ({models.STAGING_SQL}) "
    f"WHERE properties_updated > coalesce((SELECT max(properties_updated) FROM ({models.STAGING_SQL}) "
    f"WHERE properties_updated < TIMESTAMP '{TARGET_MARK}'), TIMESTAMP '0001-01-01')"
)
MONTHLY_PARTITIONED_WRITE_SQL = (f"SELECT date_trunc('month', time)::DATE AS event_month, count(*) AS n_rows "
                                 f"FROM ({models.MART_SQL}) GROUP BY 1")
