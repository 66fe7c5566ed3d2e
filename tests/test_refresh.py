"""Month-partitioned upserts and layer checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faultline import schemas
from faultline.operators import incremental, quality
from faultline.plans import refresh
from faultline.sources.parted import PartedTable, month_of

SCHEMA = "id string, properties_time timestamp, properties_updated timestamp, v double"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _table(spark, path, rows=None, wrote=lambda step: None):
    table = PartedTable(spark, str(path), month_of("properties_time"), wrote)
    if rows is not None:
        table.replace(_rows(spark, rows))
    return table


def test_upsert_moves_an_event_between_months(spark, tmp_path):
    jan, feb, mar = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5), dt.datetime(2024, 3, 5)
    t0, t1 = dt.datetime(2024, 4, 1), dt.datetime(2024, 5, 1)
    table = _table(spark, tmp_path, [("a", jan, t0, 1.0), ("b", feb, t0, 2.0), ("c", feb, t0, 3.0), ("d", None, t0, 4.0)])
    before = table.folders()
    # a moves from January to March, leaving January empty; b is revised in place.
    touched = incremental.upsert(table, _rows(spark, [("a", mar, t1, 1.5), ("b", feb, t1, 2.5)]))
    assert sorted(touched) == ["2024-01", "2024-02", "2024-03"]
    assert sorted(r[:1] + r[3:] for r in table.read().collect()) == [("a", 1.5), ("b", 2.5), ("c", 3.0), ("d", 4.0)]
    assert sorted(table.folders()) == ["2024-02", "2024-03", "none"] and table.folders()["none"] == before["none"]
    assert incremental.upsert(table, _rows(spark, [])) == []


@pytest.mark.parametrize("stop", ["rows", "list"])
def test_readers_see_a_stopped_change_whole_or_not_at_all(spark, tmp_path, stop):
    jan, feb = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5)
    _table(spark, tmp_path, [("a", jan, jan, 1.0), ("b", feb, jan, 2.0)])
    delta = _rows(spark, [("a", feb, feb, 1.5), ("b", jan, feb, 2.5)])

    def halt(step):
        if step == stop:
            raise refresh.StopRun

    with pytest.raises(refresh.StopRun):
        incremental.upsert(_table(spark, tmp_path, wrote=halt), delta)
    table = _table(spark, tmp_path)
    rows = lambda: sorted((r.id, r.v) for r in table.read().collect())
    assert rows() == ([("a", 1.0), ("b", 2.0)] if stop == "rows" else [("a", 1.5), ("b", 2.5)])
    incremental.upsert(table, delta)
    assert rows() == [("a", 1.5), ("b", 2.5)]


def test_an_empty_table_keeps_its_columns(spark, tmp_path):
    table = _table(spark, tmp_path / "a", [])
    assert table.exists() and table.read().count() == 0 and table.read().columns == _rows(spark, []).columns
    written = incremental.write_monthly(_rows(spark, []), str(tmp_path / "b"), "properties_time")
    assert written.count() == 0 and "v" in written.columns


def test_upsert_rejects_a_changed_schema(spark, tmp_path):
    now = dt.datetime(2024, 1, 1)
    table = _table(spark, tmp_path, [("a", now, now, 1.0)])
    with pytest.raises(incremental.SchemaDriftError):
        incremental.upsert(table, _rows(spark, [("a", now, now, 1.0)]).withColumn("x", F.lit(1)))


def test_high_water_filter_is_strict_and_loads_all_on_empty_target(spark):
    t = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    src = _rows(spark, [("a", t[0], t[0], 1.0), ("b", t[0], t[1], 1.0), ("c", t[0], t[2], 1.0)])
    target = src.where("id = 'b'")
    assert sorted(r.id for r in incremental.high_water_filter(src, target, "properties_updated").collect()) == ["c"]
    empty = src.where("false")
    assert incremental.high_water_filter(src, empty, "properties_updated").count() == 3


def test_layer_checks(spark):
    rows = [("a", 1, dt.datetime(2024, 1, 1), 5), ("a", 2, dt.datetime(2024, 1, 1), 6),
            (None, 3, dt.datetime(2024, 1, 1), 7)]
    df = spark.createDataFrame(rows, "id string, k int, valid_from timestamp, hash_value long")
    assert quality.check_layer(df, "staging") == (3, False)
    assert quality.check_layer(df.where("id is not null"), "staging") == (2, True)
    assert quality.check_layer(df.where("id is not null"), "current") == (2, False)


def test_a_layer_whose_ids_may_repeat_is_checked_without_grouping_them(spark):
    def jobs(layer: str) -> int:
        spark.sparkContext.setJobGroup(f"check {layer}", "layer check")
        rows = spark.range(100).select(F.col("id").cast("string"), F.lit(1).alias("hash_value"), F.lit(1).alias("valid_from"))
        assert quality.check_layer(rows, layer) == (100, True)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"check {layer}"))

    assert jobs("staging") < jobs("current")


def test_a_stored_table_takes_the_columns_of_its_model(spark, tmp_path):
    now = dt.datetime(2024, 1, 1)
    table = _table(spark, tmp_path, [("a", now, now, 1.0), ("b", now, None, None)])
    rows = lambda: sorted(map(tuple, table.read().collect()), key=str)
    before = table.folders()
    model = spark.createDataFrame([], "id string, note string, properties_time timestamp, v double").schema
    assert incremental.sync_columns(table, model) == {"added": ["note"], "dropped": ["properties_updated"], "retyped": []}
    assert rows() == [("a", None, now, 1.0), ("b", None, now, None)] and table.folders() == before
    model = spark.createDataFrame([], "v string, id string, properties_time timestamp").schema
    assert incremental.sync_columns(table, model) == {"added": [], "dropped": ["note"], "retyped": ["v"]}
    assert rows() == [("1.0", "a", now), (None, "b", now)]
    assert incremental.sync_columns(table, model) == {"added": [], "dropped": [], "retyped": []}


def _history(spark, rows):
    """Versions (id, mag, revised, loaded, ended) of events in January 2024; the days are of that year's January."""
    day = lambda n: n and dt.datetime(2024, 1, n)
    millis = lambda n: 1704067200000 + n * 86400000
    data = [{"id": i, "properties_mag": m, "properties_updated": millis(u), "properties_time": millis(0), "hash_value": 1,
             "is_valid": to is None, "valid_from": day(at), "valid_to": day(to)} for i, m, u, at, to in rows]
    return spark.createDataFrame(data, schemas.HISTORY_SCHEMA)


def test_late_and_withdrawn_versions_reach_the_mart(spark, tmp_path):
    root = str(tmp_path)
    refresh.full_refresh(spark, _history(spark, [("a", 1.0, 3, 4, None), ("b", 2.0, 9, 9, None), ("c", 3.0, 1, 4, None)]), root)
    # a was revised on the 5th, before the newest revision in the mart, but loaded on the 20th; c was withdrawn.
    now = _history(spark, [("a", 1.0, 3, 4, 20), ("a", 1.5, 5, 20, None), ("b", 2.0, 9, 9, None), ("c", 3.0, 1, 4, 21)])
    mart = lambda: sorted((r.id, r.mag) for r in refresh.layer_table(spark, root, "mart").read().collect())
    refresh.refresh_from_changes(spark, now, root, F.lit(dt.datetime(2024, 1, 10)))
    assert mart() == [("a", 1.5), ("b", 2.0)]
    later = now.union(_history(spark, [("d", 4.0, 2, 22, None)]))
    refresh.refresh_from_changes(spark, later, root)
    assert mart() == [("a", 1.5), ("b", 2.0), ("d", 4.0)]


def test_a_refresh_stopped_after_each_write_ends_as_an_unbroken_one(spark, tmp_path):
    old = _history(spark, [("a", 1.0, 3, 4, None), ("b", 2.0, 3, 4, None)])
    new = _history(spark, [("a", 1.0, 3, 4, 20), ("a", 1.5, 5, 20, None), ("b", 2.0, 3, 4, None), ("c", 4.0, 6, 20, None)])
    stops = {f"{layer} {step}" for layer in refresh.LAYERS for step in ("rows", "list")}

    def stop(step):
        if step in stops:
            stops.remove(step)
            raise refresh.StopRun(step)

    refresh.full_refresh(spark, old, str(tmp_path))
    mart = lambda: sorted((r.id, r.mag) for r in refresh.layer_table(spark, str(tmp_path), "mart").read().collect())
    seen = []
    while stops:
        with pytest.raises(refresh.StopRun):
            refresh.incremental_refresh(spark, new, str(tmp_path), stop)
        seen.append(mart())
    refresh.incremental_refresh(spark, new, str(tmp_path))
    assert mart() == seen[-1] == [("a", 1.5), ("b", 2.0), ("c", 4.0)]
    assert seen[:-1] == [[("a", 1.0), ("b", 2.0)]] * 5
