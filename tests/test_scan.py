"""Scanning landed lines: strict JSON, object rejection, lenient typing, fingerprints."""

import datetime as dt

from pyspark.sql import functions as F

from faultline import schemas
from faultline.functions import jsontext
from faultline.functions.fingerprint import fingerprint
from faultline.operators import shape
from faultline.plans.landing import land_latest_responses
from faultline.sources import landing

GOOD = "usgs/2023/01/earthquake_2023-01-01_2023-02-01.ndjson"
BROKEN = "usgs/2023/02/earthquake_2023-02-01_2023-03-01.ndjson"
NAMELESS = "usgs/2023/03/earthquake_manual.ndjson"

# Made-up feature lines, including a truncated one and wrong-typed values.
LINES = [
    (GOOD, '{"type":"Feature","id":"x1","properties":{"mag":"4.5","time":1.6e12,"felt":3.0,'
           '"place":"Sea of Test","extra":1},"geometry":{"type":"Point","coordinates":[1.5,2.5]},"bbox":[1]}'),
    (GOOD, '{"type":"Feature","id":"x2","properties":{"mag":1,"time":1600000000001,"felt":2.5},'
           '"geometry":null}'),
    (GOOD, '{"type":"Feature","id":null,"properties":{}}'),
    (BROKEN, '{"type":"Feature","id":"x3","properties":{"mag":1}}'),
    (BROKEN, '{"type":"Feature","id":"x4","prop'),
    (NAMELESS, '{"type":"Feature","id":"x5","properties":{"mag":1}}'),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "path string, line string")


def test_rejects_broken_and_nameless_objects(spark):
    ids = sorted(str(r["id"]) for r in landing.scan(_lines(spark)).collect())
    assert ids == ["None", "x1", "x2"]


def test_quarantine_keeps_only_malformed_lines(spark):
    bad = landing.quarantine(_lines(spark)).collect()
    assert [(r["path"], r["line"][-5:]) for r in bad] == [(BROKEN, '"prop')]


def test_lenient_types_and_conform(spark):
    rows = shape.conform_features(landing.scan(_lines(spark)).drop("window_start", "window_end"))
    assert rows.columns == ["path"] + schemas.FLAT_COLUMNS
    got = {r["id"]: r for r in rows.collect()}
    assert set(got) == {"x1", "x2"}
    x1, x2 = got["x1"], got["x2"]
    assert (x1.properties_mag, x1.properties_time, x1.properties_felt) == (4.5, 1600000000000, 3)
    assert (x1.geometry_longitude, x1.geometry_latitude, x1.geometry_altitude) == (1.5, 2.5, None)
    assert x2.properties_felt is None and x2.geometry_type is None


def test_provenance(spark):
    df = spark.createDataFrame([(GOOD,), (NAMELESS,), (GOOD + ".tmp",)], "path string")
    got = [(r["valid"], str(r["window_start"])) for r in landing.provenance(df).collect()]
    assert got == [(True, "2023-01-01"), (False, "None"), (True, "2023-01-01")]


def test_fingerprint_laws(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("", None), (None, None), ("a", None), ("ab", "c"), ("a", "bc")],
                               "p string, q string")
    fps = [r[0] for r in df.select(fingerprint(["p", "q"])).collect()]
    assert fps[0] == fps[4]
    assert len({fps[0], fps[1], fps[2], fps[3], fps[5], fps[6]}) == 6


def test_landing_round_trip(spark, tmp_path):
    lines = spark.createDataFrame([("k/a.ndjson", 0, '{"id":"1","x":{"y":null}}'),
                                   ("k/a.ndjson", 1, '{"id":"2"}'), ("k/b.ndjson", 0, '{"id":"3"}')],
                                  "path string, line_no long, line string")
    root = str(tmp_path / "store")
    landing.write_ndjson(lines, root)
    back = sorted((r["path"], r["line"]) for r in landing.read_landing_store(spark, root).collect())
    assert back == [("k/a.ndjson", '{"id":"1","x":{"y":null}}'), ("k/a.ndjson", '{"id":"2"}'),
                    ("k/b.ndjson", '{"id":"3"}')]
    # Rewriting one object replaces it and leaves the other alone.
    landing.write_ndjson(lines.where("path = 'k/b.ndjson'").withColumn("line", F.lit('{"id":"4"}')), root)
    back = sorted(r["line"] for r in landing.read_landing_store(spark, root).collect())
    assert back == ['{"id":"1","x":{"y":null}}', '{"id":"2"}', '{"id":"4"}']


def test_text_that_closes_its_own_wrapping_is_not_one_object(spark):
    # Made-up lines with trailing content.
    texts = ['{"a":1}', '{"a":1}] [{"b":1}', '{"a":1},"c":{"b":1}', '{"a":1} {"b":1}', ' {"a":{}} ']
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    assert [r[0] for r in df.select(jsontext.is_json_object(F.col("line"))).collect()] == [True, False, False, False, True]


def test_landed_windows_scan_back_and_an_empty_refetch_clears_its_object(spark, tmp_path):
    schema = ("response_id long, window_start timestamp, window_end timestamp, requested_at timestamp, ok boolean, "
              "n_features int, features array<string>")
    hour = [dt.datetime(2027, 1, 3, h) for h in (0, 1, 2, 3)]
    lines = [f'{{"type":"Feature","id":"e{n}","properties":{{"mag":{n}}}}}' for n in range(3)]
    land = lambda *rows: land_latest_responses(spark, spark.createDataFrame(rows, schema), str(tmp_path))
    stored = lambda: sorted(r.id for r in landing.scan(landing.read_landing_store(spark, f"{tmp_path}/objects")).collect())
    land((1, hour[0], hour[1], hour[3], True, 2, lines[:2]), (2, hour[1], hour[2], hour[3], True, 1, lines[2:]))
    assert stored() == ["e0", "e1", "e2"]
    land((3, hour[0], hour[1], hour[3], True, 0, []))
    assert stored() == ["e2"]
