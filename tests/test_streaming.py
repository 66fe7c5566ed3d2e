"""Streams that are stopped between and within their micro-batches."""

import datetime as dt

from faultline.streaming import landing_merge, response_latest

from tests.test_small_tables import FEBRUARY, JANUARY, RESPONSES, feature


def test_landing_stream_repeats_an_unfinished_batch_without_repeating_rows(spark, tmp_path):
    source, root = f"{tmp_path}/source", f"{tmp_path}/merge"
    first, second = dt.datetime(2023, 2, 1), dt.datetime(2023, 3, 1)

    def arrive(*rows):
        df = spark.createDataFrame(rows, landing_merge.LINE_SCHEMA)
        df.write.mode("append").parquet(source)
        return df

    arrive((JANUARY, feature("a", 1.0, 1, 1), first), (JANUARY, feature("b", 2.0, 1, 1), first))
    landing_merge.start(spark, source, root).awaitTermination()
    late = arrive((FEBRUARY, feature("a", 1.5, 2, 1), second), (FEBRUARY, feature("b", 2.0, 1, 1), second))
    # The stream writes its second batch but stops before its checkpoint says so.
    landing_merge.merge_micro_batch(spark, late, 1, root)
    for _ in range(2):
        landing_merge.start(spark, source, root).awaitTermination()
        got = sorted((r.id, r.properties_mag, r.is_valid, r.valid_from, r.valid_to)
                     for r in landing_merge.history(spark, root).collect())
        assert got == [("a", 1.0, False, first, second), ("a", 1.5, True, second, None), ("b", 2.0, True, first, None)]
    assert sorted((r.id, r.path) for r in landing_merge.current_state(spark, root).collect()) == [("a", FEBRUARY), ("b", FEBRUARY)]


def test_response_stream_goes_on_from_its_checkpoint(spark, tmp_path):
    source, root = f"{tmp_path}/source", f"{tmp_path}/out"
    # The newer revision of "y" arrives first, the older one after a restart.
    for part in (RESPONSES[2:], RESPONSES[:2]):
        spark.createDataFrame(part, response_latest.RESPONSE_SCHEMA).write.mode("append").parquet(source)
        for query in response_latest.start(spark, source, root):
            query.awaitTermination()
    assert sorted((r.id, r.response_id) for r in response_latest.latest(spark, root).collect()) == [("early", 1), ("y", 3), ("z", 2)]
    assert [r.response_id for r in response_latest.failures(spark, root).collect()] == [4]
