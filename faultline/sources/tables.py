"""Reading the input tables of a table folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline import session

# Tables whose rows carry enough work (JSON text, regex-heavy strings) that a
# scan yielding fewer splits than the cluster has cores should be spread out.
# Only a session that asks for it by this setting shuffles them; it suits single
# files on one machine.
SPREAD_SETTING = "spark.faultline.spreadSmallScans"
SPREAD_TABLES = {"feed_lines", "feed_responses", "quake_history"}


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``table_dir`` (``<dir>/<name>.parquet``)."""
    session.prepare(spark)
    df = spark.read.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")
    spread = spark.conf.get(SPREAD_SETTING, "false") == "true"
    return ensure_parallelism(df) if spread and name in SPREAD_TABLES else df


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster's cores when it yields fewer splits.

    A large table arrives in many splits and passes through unchanged; a
    single-file table with one row group would otherwise be parsed by one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
