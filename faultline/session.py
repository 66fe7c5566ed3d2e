"""Session settings the library relies on, and where it keeps its own tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs for correct results: event times are UTC, and
# timestamps before 1900 (the feed starts in 1568) must survive a Parquet
# round trip, which the legacy INT96 encoding does not guarantee.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.datetimeRebaseModeInRead": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInRead": "CORRECTED",
}

# Tables with many small parts cost time for each file and folder, not for their
# bytes, so several tasks should write them and a few should list them.
PARTS_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}

# Settings that matter for speed at scale; applied only when building a session.
TUNING_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings results depend on, and those for tables in parts, to an existing session."""
    for key, value in (REQUIRED_CONF | PARTS_CONF).items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "faultline",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """Create (or reuse) a session configured for this library."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**TUNING_CONF, **REQUIRED_CONF}.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in extra.items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The folder for tables this library writes and for checkpoints.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``.
    Only when the session names none (a local run or a test) is a private
    folder created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="faultline-")
    sc.setCheckpointDir(local)
    return local


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table under the shared folder and read it from there."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
