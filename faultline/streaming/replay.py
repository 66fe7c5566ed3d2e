"""Running the streaming jobs over stored tables, in the order in which their rows once arrived.

Rows are added to a folder slice by slice, and the stream runs after each
slice from where its checkpoint left it, as a job started every so often does.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import session
from faultline.sources.tables import read_table
from faultline.streaming import landing_merge, response_latest

SLICES = 4


def arrivals(rows: DataFrame, times: DataFrame, at: str, slices: int = SLICES) -> Iterator[DataFrame]:
    """``rows`` cut by their time column ``at``, oldest first, where ``times`` is cut into about equal parts.

    Rows of one time stay together, so a landing object is never divided.
    """
    time = F.unix_micros(at)
    found = times.agg(F.percentile_approx(time, [n / slices for n in range(1, slices)])).first()[0]
    cuts = sorted(set(found or ()))
    for low, high in zip([None, *cuts], [*cuts, None]):
        after = F.lit(True) if low is None else time > low
        yield rows.where(after if high is None else after & (time <= high))


def landing_stream_merge(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current state of every event after all landed objects were merged as they arrived."""
    root = session.run_dir(spark, "landing-stream")
    objects = read_table(spark, table_dir, "landing_objects").select("path", "landed_at")
    lines = read_table(spark, table_dir, "feed_lines").join(objects, "path").select("path", "line", "landed_at")
    for part in arrivals(lines, objects, "landed_at"):
        part.write.mode("append").parquet(f"{root}/source")
        landing_merge.start(spark, f"{root}/source", f"{root}/merge").awaitTermination()
    return landing_merge.current_state(spark, f"{root}/merge")


def response_stream_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest fetched revision of every event after all responses have arrived."""
    root = session.run_dir(spark, "response-stream")
    responses = read_table(spark, table_dir, "feed_responses")
    for part in arrivals(responses, responses, "requested_at"):
        part.write.mode("append").parquet(f"{root}/source")
        for query in response_latest.start(spark, f"{root}/source", f"{root}/out"):
            query.awaitTermination()
    return response_latest.latest(spark, f"{root}/out")
