"""Version-history merges on hand-built batches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faultline import schemas
from faultline.operators import history as hist
from faultline.plans import history as plans

T1 = "2024-01-01 00:00:00"
T2 = "2024-02-01 00:00:00"


def _batch(spark, rows):
    """Flat rows (id, mag, updated); other columns null."""
    data = [tuple({"id": i, "properties_mag": m, "properties_updated": u}.get(c) for c in schemas.FLAT_COLUMNS)
            for i, m, u in rows]
    return spark.createDataFrame(data, schemas.FLAT_SCHEMA)


def _state(df):
    return sorted((r["id"], r["properties_mag"], r["is_valid"],
                   r["valid_from"].strftime("%m") if r["valid_from"] else None,
                   r["valid_to"].strftime("%m") if r["valid_to"] else None) for r in df.collect())


@pytest.fixture(scope="module")
def two_loads(spark):
    b1 = _batch(spark, [("a", 1.0, 1), ("b", 2.0, 1), ("c", 3.0, 1)])
    b2 = _batch(spark, [("a", 1.0, 1), ("b", 2.5, 2), ("d", 4.0, 2)])
    h1 = spark.createDataFrame(hist.first_load(b1, hist.ts_literal(T1)).collect(), schemas.HISTORY_SCHEMA)
    h2 = spark.createDataFrame(hist.merge(h1, b2, hist.ts_literal(T2)).collect(), schemas.HISTORY_SCHEMA)
    return b1, b2, h1, h2


def test_two_batches(two_loads):
    _, _, _, h2 = two_loads
    assert _state(h2) == [
        ("a", 1.0, True, "01", None),
        ("b", 2.0, False, "01", "02"),
        ("b", 2.5, True, "02", None),
        ("c", 3.0, True, "01", None),
        ("d", 4.0, True, "02", None),
    ]


def test_reload_changes_nothing(spark, two_loads):
    _, b2, _, h2 = two_loads
    again = hist.merge(h2, b2, hist.ts_literal("2024-03-01 00:00:00"))
    assert _state(again) == _state(h2)


def test_reloading_an_old_batch_makes_it_current(spark, two_loads):
    b1, _, _, h2 = two_loads
    again = _state(hist.merge(h2, b1, hist.ts_literal("2024-03-01 00:00:00")))
    assert ("b", 2.0, True, "03", None) in again and ("b", 2.5, False, "02", "03") in again


def test_expire_and_insert_split_the_merge(spark, two_loads):
    _, b2, h1, h2 = two_loads
    closed = _state(hist.expire(h1, b2, hist.ts_literal(T2)))
    added = _state(hist.insert(h1, b2, hist.ts_literal(T2)))
    assert closed == [("b", 2.0, False, "01", "02")]
    assert added == [("b", 2.5, True, "02", None), ("d", 4.0, True, "02", None)]


def test_null_and_none_text_differ(spark):
    base = _batch(spark, [("a", 1.0, 1)])
    h = spark.createDataFrame(hist.first_load(base, hist.ts_literal(T1)).collect(), schemas.HISTORY_SCHEMA)
    # The text "None" stands where an old loader wrote it for a missing value.
    changed = base.withColumn("properties_place", F.lit("None"))
    assert len(hist.expire(h, changed, hist.ts_literal(T2)).collect()) == 1


def test_several_versions_in_one_load(spark, two_loads):
    _, _, h1, _ = two_loads
    versions = _batch(spark, [("b", 2.0, 1), ("b", 2.2, 2), ("b", 2.2, 2), ("b", 2.7, 3), ("e", 5.0, 1)])
    versions = versions.withColumn("w", F.col("properties_updated"))
    merged = _state(hist.merge_versions(h1, versions, [F.col("w")], hist.ts_literal(T2)))
    bs = [r for r in merged if r[0] == "b"]
    # b's first new version equals its valid row, so the chain continues from it.
    assert bs == [("b", 2.0, False, "01", "02"), ("b", 2.2, False, "02", "02"), ("b", 2.7, True, "02", None)]
    assert ("e", 5.0, True, "02", None) in merged


def test_replay_last_load_wins(spark):
    rows = _batch(spark, [("a", 1.0, 1), ("a", 1.0, 1), ("a", 2.0, 2), ("a", 1.0, 1)])
    rows = rows.withColumn("landed_at", F.to_timestamp(F.array(
        F.lit("2024-01-01"), F.lit("2024-02-01"), F.lit("2024-03-01"), F.lit("2024-04-01"))[
        F.monotonically_increasing_id() % 4]))
    data = rows.collect()
    ts = [dt.datetime(2024, m, 1) for m in (1, 2, 3, 4)]
    fixed = spark.createDataFrame([tuple(r[:-1]) + (t,) for r, t in zip(data, ts)], rows.schema)
    got = _state(hist.replay(fixed, "landed_at", [F.col("landed_at")]))
    assert got == [("a", 1.0, False, "01", "03"), ("a", 1.0, True, "04", None), ("a", 2.0, False, "03", "04")]


def test_integrity_and_cursor(spark, two_loads):
    _, _, _, h2 = two_loads
    assert hist.integrity_faults(h2).count() == 0
    assert hist.event_cursor(hist.empty_history(spark)).count() == 0


def test_repair_leaves_one_valid_version_and_sound_audit_columns(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    row = lambda key, mag, valid, start, end, code=1: {
        "id": key, "properties_mag": mag, "is_valid": valid, "valid_from": day(start), "valid_to": end and day(end), "hash_value": code}
    broken = spark.createDataFrame([
        row("a", 1.0, True, 1, None), row("a", 1.0, True, 1, None, code=2), row("a", 2.0, True, 5, 9), row("a", 0.5, False, 3, 2),
        row("b", 1.0, False, 4, None), row("c", 1.0, False, 2, 3), row("c", 2.0, True, 3, None)], schemas.HISTORY_SCHEMA)
    got = hist.repair(broken)
    assert sorted((r.id, r.properties_mag, r.is_valid, r.valid_from.day, r.valid_to and r.valid_to.day) for r in got.collect()) == [
        ("a", 0.5, False, 3, 5), ("a", 1.0, False, 1, 3), ("a", 2.0, True, 5, None), ("b", 1.0, False, 4, 4),
        ("c", 1.0, False, 2, 3), ("c", 2.0, True, 3, None)]
    assert hist.integrity_faults(got).isEmpty() and hist.repair(got).exceptAll(got).isEmpty()


def test_a_longer_history_is_repaired_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(hist, "ROWS_PER_TASK", 10, raising=False)
    rows = spark.range(1000).select(F.col("id").cast("string"), F.lit(True).alias("is_valid"), F.lit(1).cast("long").alias("hash_value"),
                                    F.lit(dt.datetime(2024, 1, 1)).alias("valid_from"))
    history = hist.empty_history(spark).unionByName(rows, allowMissingColumns=True)
    held = hist.repair(history).groupBy(F.spark_partition_id()).count()
    assert held.agg(F.max("count")).first()[0] < 50


def test_a_merge_writes_only_the_buckets_of_its_ids(spark, two_loads, tmp_path):
    _, b2, h1, h2 = two_loads
    for buckets in (1, 50):
        table = plans.bucketed_history(spark, f"{tmp_path}/{buckets}", buckets)
        table.replace(h1)
        before = table.folders()
        batch = b2.where("id <> 'a'")
        touched = hist.merge_into(table, batch, hist.ts_literal(T2))
        assert _state(table.read()) == _state(h2)
        assert {b for b, folder in table.folders().items() if before.get(b) != folder} == set(touched)
        assert len(before) == 1 or set(before) - set(touched)
        hist.merge_into(table, batch, hist.ts_literal("2024-03-01 00:00:00"))
        assert _state(table.read()) == _state(h2)
        assert hist.merge_into(table, batch.where("false"), hist.ts_literal(T2)) == []
