"""Jobs and reports over a handful of made-up events, with every result written out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from faultline import schemas
from faultline.operators import history as hist
from faultline.plans import history, jobs, landed_index, landing, params, refresh, reloads
from faultline.streaming import replay

JANUARY = "usgs/2023/01/earthquake_2023-01-01_2023-02-01.ndjson"
FEBRUARY = "usgs/2023/02/earthquake_2023-02-01_2023-03-01.ndjson"
MARCH = "usgs/2023/03/earthquake_2023-03-01_2023-04-01.ndjson"
LOADED = dt.datetime(2023, 3, 5)
NOW = dt.datetime(2027, 1, 10, 6)


def millis(*date):
    return int(dt.datetime(*date, tzinfo=dt.timezone.utc).timestamp() * 1000)


def feature(event, mag, updated, time, **more):
    return json.dumps({"type": "Feature", "id": event, "properties": {"mag": mag, "time": time, "updated": updated, **more},
                       "geometry": None})


LINES = [
    (JANUARY, feature("a", 1.0, 1, millis(2023, 1, 5))),
    (JANUARY, feature("a", 1.1, 2, millis(2023, 1, 5))),
    (JANUARY, feature("b", 2.0, 1, millis(2023, 1, 6))),
    (FEBRUARY, feature("c", 3.0, 1, millis(2023, 2, 6))),
    (FEBRUARY, '{"type":"Feature","id":"d","prop'),
    (MARCH, feature("a", 1.2, 3, millis(2023, 1, 5), depthError={"km": 2})),
]
OBJECTS = [(JANUARY, dt.datetime(2023, 2, 1)), (FEBRUARY, dt.datetime(2023, 3, 1)), (MARCH, dt.datetime(2023, 4, 1)),
           ("usgs/2023/04/earthquake_2023-04-01_2023-05-01.ndjson", dt.datetime(2023, 5, 1))]
REQUESTS = [(jobs.LOAD_REQUEST_ID, "2023-01-01", "2023-03-01", False, True), (2, "2023-02-10", "2023-03-05", False, True),
            (3, "2023-01-01", "2023-02-01", True, True), (4, "2023-1-01", "2023-02-01", True, True)]
VERSION = {"type": "Feature", "is_valid": True, "valid_from": LOADED, "hash_value": 7}
HISTORY = [
    VERSION | {"id": "a", "properties_mag": 1.0, "properties_updated": 1, "properties_time": millis(2023, 1, 5)},
    VERSION | {"id": "x", "properties_mag": 5.0, "properties_updated": millis(2027, 1, 8, 5), "properties_net": "us",
               "properties_time": millis(2027, 1, 8, 3)},
    VERSION | {"id": "x", "properties_mag": 4.0, "properties_updated": 5, "properties_net": "us", "is_valid": False,
               "valid_from": dt.datetime(2023, 3, 1), "valid_to": LOADED, "properties_time": millis(2027, 1, 8, 3)},
]


def document(*features):
    return json.dumps({"type": "FeatureCollection", "metadata": {"count": 9}, "features": [json.loads(f) for f in features]})


DAYS = [dt.datetime(2027, 1, day) for day in range(7, 11)]
RESPONSES = [
    (1, DAYS[0], DAYS[1], DAYS[3], 200, document(feature("early", 1.0, 5, millis(2027, 1, 7, 5)))),
    (2, DAYS[1], DAYS[2], DAYS[3], 200, document(feature("y", 1.0, 5, millis(2027, 1, 8, 5)), feature("z", 2.0, 5, millis(2027, 1, 8, 6)))),
    (3, DAYS[1], DAYS[2], DAYS[3] + dt.timedelta(hours=1), 200, document(feature("y", 1.5, millis(2027, 1, 9), millis(2027, 1, 8, 5)))),
    (4, DAYS[2], DAYS[3], DAYS[3], 503, "<html>busy</html>"),
    (5, DAYS[2], DAYS[3], DAYS[3], 200, document()),
]

MAY = "usgs/2023/05/earthquake_2023-05-01_2023-06-01.ndjson"
REFETCHES = [(1, JANUARY, DAYS[0], 200), (2, JANUARY, DAYS[1], 200), (3, FEBRUARY, DAYS[1], 500), (4, MARCH, DAYS[2], 200),
             (5, MARCH, DAYS[1], 200), (6, MAY, DAYS[1], 200)]
REFETCHED = [(1, feature("b", 9.0, 9, millis(2023, 1, 6))), (2, feature("a", 1.1, 2, millis(2023, 1, 5))), (4, '{"id":'),
             (6, feature("n", 6.0, 1, millis(2023, 5, 6)))]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, rows, schema in (
            ("feed_lines", LINES, "path string, line string"),
            ("landing_objects", OBJECTS, "path string, landed_at timestamp"),
            ("load_requests", REQUESTS, "request_id long, start_date string, end_date string, replace boolean, split_time boolean"),
            ("quake_history", HISTORY, schemas.HISTORY_SCHEMA),
            ("window_refetches", REFETCHES, "refetch_id long, path string, requested_at timestamp, status_code int"),
            ("refetch_lines", REFETCHED, "refetch_id long, line string"),
            ("feed_responses", RESPONSES, "response_id long, window_start timestamp, window_end timestamp, "
                                          "requested_at timestamp, status_code int, body string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def versions(rows):
    return sorted((r.id, r.properties_mag, r.is_valid, r.valid_from, r.valid_to) for r in rows.collect())


OLD_X = [("x", 4.0, False, dt.datetime(2023, 3, 1), LOADED), ("x", 5.0, True, LOADED, None)]


def test_range_loads_merge_accepted_objects(spark, tables):
    want = [("a", 1.0, False, LOADED, NOW), ("a", 1.1, True, NOW, None), ("b", 2.0, True, NOW, None), *OLD_X]
    assert versions(jobs.load_range(spark, tables)) == want
    assert versions(jobs.resume_load_range(spark, tables)) == want


def test_backfill_chains_the_versions_of_all_windows(spark, tables):
    assert versions(jobs.backfill(spark, tables)) == [
        ("a", 1.1, False, NOW, NOW), ("a", 1.2, True, NOW, None), ("b", 2.0, True, NOW, None)]


def test_daily_load_starts_at_the_last_event_and_lands_each_window_once(spark, tables, tmp_path):
    old = ("a", 1.0, True, LOADED, None)
    want = [old, *OLD_X, ("y", 1.5, True, NOW, None), ("z", 2.0, True, NOW, None)]
    assert versions(jobs.daily_catch_up(spark, tables)) == want
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet")
    for _ in range(2):
        merged = jobs.catch_up(spark, read("quake_history"), read("feed_responses"), params.TODAY, params.LOAD_TS, str(tmp_path))
        assert versions(merged) == want
    landed = spark.read.parquet(f"{tmp_path}/landing/_landed").collect()
    assert sorted((r.response_id, r.n_features) for r in landed) == [(1, 1), (3, 1), (5, 0)]


def test_a_night_brings_newer_revisions_into_the_mart(spark, tables):
    mart = jobs.nightly_update(spark, tables)
    assert sorted((r.id, r.mag, r.year) for r in mart.collect()) == [
        ("a", 1.0, 2023), ("x", 5.0, 2027), ("y", 1.5, 2027)]


def test_refetched_windows_replace_their_objects_whole(spark, tables, tmp_path):
    assert versions(reloads.replace_landed_windows(spark, tables)) == [
        ("a", 1.0, False, LOADED, NOW), ("a", 1.1, True, NOW, None), ("n", 6.0, True, NOW, None), *OLD_X]
    assert sorted(map(tuple, reloads.window_load_ledger(spark, tables).collect())) == sorted([
        (JANUARY, "replaced", 2, 2, 3, 1, 1, 1), (FEBRUARY, "failed", None, 1, 2, None, None, 0),
        (MARCH, "replaced", 5, 2, 1, 0, 1, 0), (MAY, "new", 6, 1, 0, 1, 0, 1)])
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet")
    taken = reloads.taken_refetches(read("window_refetches"), read("refetch_lines"))
    for _ in range(2):  # a repeated run lands nothing again
        reloads.land_refetches(spark, taken, read("refetch_lines"), str(tmp_path))
        assert sorted(r.n_lines for r in spark.read.parquet(f"{tmp_path}/_windows").collect()) == [0, 1, 1]
        assert {r.path for r in landing.landing.read_landing_store(spark, str(tmp_path)).collect()} == {JANUARY, MAY}


def test_withdrawn_events_leave_history_and_models(spark, tables, tmp_path):
    # The taken windows are January (which now holds only a), March and May; x lies in none of them.
    day = lambda *date: {"properties_time": millis(*date)}
    rows = [VERSION | {"id": "a"} | day(2023, 1, 5), VERSION | {"id": "b"} | day(2023, 1, 31, 23), VERSION | {"id": "b"} | day(2022, 1, 1),
            VERSION | {"id": "b", "is_valid": False, "valid_to": LOADED} | day(2023, 1, 6), VERSION | {"id": "x"} | day(2023, 2, 1),
            VERSION | {"id": "old", "is_valid": False, "valid_to": LOADED} | day(2023, 1, 6), VERSION | {"id": "m"} | day(2023, 3, 1)]
    stored = spark.createDataFrame(rows, schemas.HISTORY_SCHEMA)
    lines = spark.createDataFrame([(2, feature("a", 1.1, 2, millis(2023, 1, 5), ids=",a,b,")), (6, feature("Z", 1.1, 2, 0, ids=",b,Z,"))],
                                  "refetch_id long, line string")
    taken = spark.createDataFrame([(JANUARY, 2), (MARCH, 5), (MAY, 6)], "path string, refetch_id long")
    withdrawn = reloads.withdrawn_events(stored, taken, lines)
    assert sorted(map(tuple, withdrawn.collect())) == [("b", "Z", 2), ("m", None, 1)]
    table = history.bucketed_history(spark, f"{tmp_path}/history")
    table.replace(stored)
    refresh.build_layers(spark, stored, f"{tmp_path}/models")
    reloads.retire(spark, table, f"{tmp_path}/models", withdrawn, params.LOAD_TS)
    closed = table.read()
    assert closed.count() == len(rows) and sorted(r.id for r in closed.where("is_valid").collect()) == ["a", "x"]
    assert sorted((r.id, r.valid_to) for r in closed.where("not is_valid").collect()) == [
        ("b", LOADED), ("b", NOW), ("b", NOW), ("m", NOW), ("old", LOADED)]
    for layer in ("current", "mart"):
        assert sorted(r.id for r in refresh.layer_table(spark, f"{tmp_path}/models", layer).read().collect()) == ["a", "x"]
    # An event that the feed lists again becomes valid by an ordinary merge.
    back = stored.where("id = 'm'").select(*schemas.FLAT_COLUMNS)
    assert sorted(r.id for r in hist.merge(closed, back, hist.ts_literal("2027-01-11 06:00:00")).where("is_valid").collect()) == ["a", "m", "x"]


def test_pending_and_overflowing_windows(spark, tables, monkeypatch):
    day = dt.date
    pending = sorted((r.request_id, r.window_start, r.window_end) for r in landing.pending_windows(spark, tables).collect())
    assert pending == [(2, day(2023, 2, 10), day(2023, 3, 1)), (2, day(2023, 3, 1), day(2023, 3, 5)),
                       (3, day(2023, 1, 1), day(2023, 2, 1))]
    monkeypatch.setattr(params, "FEED_LIMIT", 1)
    over = sorted((r.request_id, r.window_start, r.window_end, r.n) for r in landing.window_overflow_report(spark, tables).collect())
    assert over == [(3, day(2023, 1, 1), day(2023, 1, 8), 2), (jobs.LOAD_REQUEST_ID, day(2023, 1, 1), day(2023, 1, 8), 2)]


def test_responses_are_classified_and_the_last_of_each_window_landed(spark, tables):
    got = sorted((r.response_id, r.ok, r.n_features, r.declared_count) for r in landing.fetch_window_documents(spark, tables).collect())
    assert got == [(1, True, 1, 9), (2, True, 2, 9), (3, True, 1, 9), (4, False, None, None), (5, True, 0, 9)]
    features = landing.explode_features(spark, tables).collect()
    assert sorted((r.response_id, r.position, json.loads(r.feature)["id"]) for r in features) == [
        (1, 0, "early"), (2, 0, "y"), (2, 1, "z"), (3, 0, "y")]
    landed = landing.land_responses(spark, tables).collect()
    assert sorted((r.response_id, r.line_no, json.loads(r.line)["properties"]["mag"]) for r in landed) == [(1, 0, 1.0), (3, 0, 1.5)]


def test_landed_features_come_back_whole(spark, tmp_path):
    # A made-up document with line breaks between members and line separators inside a text.
    place = "one\u2028two\u0085three\nfour"
    body = document(feature("p", 1.0, 5, 1, place=place, unknown=None), feature("q", 2.0, 6, 1))
    pretty = json.dumps(json.loads(body), indent=1, ensure_ascii=False).replace("\n", "\r\n")
    schema = "response_id long, window_start timestamp, window_end timestamp, requested_at timestamp, status_code int, body string"
    rows = [(1, DAYS[0], DAYS[1], DAYS[3], 200, pretty), (2, DAYS[1], DAYS[2], DAYS[2], 200, body), (3, DAYS[1], DAYS[2], DAYS[3], 200, document())]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/feed_responses.parquet")
    got = sorted(landing.land_and_reload_round_trip(spark, str(tmp_path)).collect(), key=lambda r: r.id)
    assert [(r.window_start, r.window_end, r.id, r.updated) for r in got] == [(DAYS[0], DAYS[1], "p", 5), (DAYS[0], DAYS[1], "q", 6)]
    assert [json.loads(r.feature) for r in got] == json.loads(body)["features"]


def test_batches_and_new_columns_of_landed_lines(spark, tables):
    rows = landing.batch_dedupe(spark, tables).collect()
    assert sorted((r.path, r.id, r.properties_mag) for r in rows) == [(JANUARY, "a", 1.1), (JANUARY, "b", 2.0), (MARCH, "a", 1.2)]
    # Every line's geometry is null, so it is a column of its own.
    drift = {r.column_name: r.change for r in landing.schema_drift(spark, tables).collect()}
    assert [name for name, change in drift.items() if change == "added"] == ["geometry", "properties_depthError_km"]
    assert drift["properties_place"] == "missing" and "properties_mag" not in drift


def test_unmerged_landings_are_rejected_absent_or_behind(spark, tables):
    assert sorted(tuple(r) for r in landing.unmerged_landings(spark, tables).collect()) == [
        (JANUARY, OBJECTS[0][1], False, 2, 1, 1), (FEBRUARY, OBJECTS[1][1], True, 1, 1, 0), (MARCH, OBJECTS[2][1], False, 1, 0, 1)]


def test_streams_end_where_batches_do(spark, tables):
    got = sorted(tuple(r) for r in replay.landing_stream_merge(spark, tables).collect())
    assert got == [("a", MARCH, 3, 1.2), ("b", JANUARY, 1, 2.0)]
    got = sorted(tuple(r) for r in replay.response_stream_latest(spark, tables).collect())
    assert got == [("early", 1, 5, 1.0), ("y", 3, millis(2027, 1, 9), 1.5), ("z", 2, 5, 2.0)]


def test_the_index_reads_only_changed_objects(spark, tables, tmp_path):
    time = millis(2023, 1, 5)
    rows = lambda table: sorted((r.path, r.id, r.time, r.updated, r.n_lines) for r in table.collect())
    # January's new content holds only a, March's is empty, May is new; February stays rejected.
    assert rows(landed_index.landed_event_index(spark, tables)) == [(JANUARY, "a", time, 2, 1), (MAY, "n", millis(2023, 5, 6), 1, 1)]
    lines = spark.createDataFrame([line for line in LINES if line[0] != FEBRUARY], "path string, line string")
    asked = []

    def read(changed):
        asked.append(sorted(r.path for r in changed.collect()))
        return lines.join(changed, "path", "left_semi")

    update = lambda **content: landed_index.update_index(spark, str(tmp_path), spark.createDataFrame(
        [(JANUARY, content["january"]), (MARCH, content["march"])], "path string, content long"), read)
    assert [update(january=1, march=1), update(january=1, march=1), update(january=1, march=2)] == [2, 0, 1]
    assert asked == [[JANUARY, MARCH], [MARCH]]
    index = landed_index.index_tables(spark, str(tmp_path))[0].read()
    assert rows(index) == rows(landed_index.events_of(lines)) == [
        (JANUARY, "a", time, 2, 2), (JANUARY, "b", millis(2023, 1, 6), 1, 1), (MARCH, "a", time, 3, 1)]
