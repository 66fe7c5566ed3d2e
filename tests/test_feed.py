"""Loading from a made-up feed that refuses large ranges and sometimes fails."""

import datetime as dt
import json

import pytest

from faultline.operators import history as hist
from faultline.plans import feed_loads
from faultline.sources import feed

UTC = dt.timezone.utc
START = dt.datetime(2024, 1, 31, tzinfo=UTC)
LOADED = "2024-03-02 00:00:00"
HOURS = [0, 1, 5, 23, 24, 30, 31, 36, 47.5]
EVENTS = {f"e{n}": START + dt.timedelta(hours=h) for n, h in enumerate(HOURS)}
REQUEST = [(1, "2024-01-31", "2024-02-02", True, True)]
REQUESTS = "request_id long, start_date string, end_date string, replace boolean, split_time boolean"


def feature(event, at):
    time = round(at.timestamp() * 1000)
    return json.dumps({"type": "Feature", "id": event, "properties": {"mag": 1.5, "time": time, "updated": 7}, "geometry": None})


def service(events, limit, calls, failing=None):
    """A function that answers like a remote feed and notes each call in the folder ``calls``; ``failing`` is a moment it can't answer for."""
    def ask(start, end):
        found = [feature(e, at) for e, at in events.items() if start <= at < end]
        name = f"{calls}/{start.timestamp():.3f}-{end.timestamp():.3f}"
        with open(name, "a") as note:
            note.write("x")
        if len(found) > limit:
            return 400, "too many"
        if failing and start <= failing < end:
            return 503, "<html>busy</html>"
        if len(open(name).read()) == 1 and found:
            return 200, '{"features":['  # a transfer that breaks off the first time
        return 200, '{"type":"FeatureCollection","features":[' + ",".join(found) + "]}"
    return ask


def load(spark, source, root, history=None):
    return feed_loads.load_from_feed(spark, spark.createDataFrame(REQUEST, REQUESTS), source,
                                     hist.empty_history(spark) if history is None else history, LOADED, str(root))


def ids(rows):
    return sorted(r.id for r in rows.where("is_valid").collect())


def archive(spark, events):
    return spark.createDataFrame([(round(at.timestamp() * 1000), feature(e, at)) for e, at in events.items()], "time long, line string")


@pytest.mark.parametrize("limit", [2, 100])
def test_every_event_of_the_range_arrives_whatever_the_limit(spark, tmp_path, limit):
    outside = EVENTS | {"before": START - dt.timedelta(milliseconds=1), "after": START + dt.timedelta(days=2)}
    assert ids(load(spark, feed.from_events(archive(spark, outside), limit), tmp_path)) == sorted(EVENTS)


def test_a_remote_feed_is_asked_again_only_for_what_failed(spark, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()
    asked = lambda: {c.name: len(c.read_text()) for c in calls.iterdir()}
    old = hist.first_load(spark.createDataFrame([("e0", 9.0), ("other", 2.0)], "id string, properties_mag double")
                          .select("*", *(hist.F.lit(None).cast(f.dataType).alias(f.name) for f in hist.schemas.HISTORY_SCHEMA
                                         if f.name in hist.PAYLOAD and f.name != "properties_mag")), hist.ts_literal("2024-01-01 00:00:00"))
    with pytest.raises(feed_loads.FeedError, match="503"):
        load(spark, feed.from_calls(service(EVENTS, 5, calls, failing=EVENTS["e4"])), tmp_path, old)
    errors = spark.read.parquet(f"{tmp_path}/landing/errors").collect()
    assert [r.status_code for r in errors] == [503]
    before = asked()
    merged = load(spark, feed.from_calls(service(EVENTS, 5, calls)), tmp_path, old)
    assert ids(merged) == sorted([*EVENTS, "other"])
    assert [(r.id, r.properties_mag) for r in merged.where("not is_valid").collect()] == [("e0", 9.0)]
    again = {name for name, n in asked().items() if n > before.get(name, 0)}
    whole_month = {f"{(START + dt.timedelta(days=1)).timestamp():.3f}-{(START + dt.timedelta(days=2)).timestamp():.3f}"}
    failed = {f"{r.window_start.replace(tzinfo=UTC).timestamp():.3f}-{r.window_end.replace(tzinfo=UTC).timestamp():.3f}" for r in errors}
    assert failed <= again <= failed | whole_month


def test_ranges_are_cut_down_to_a_millisecond_and_never_taken_as_empty(spark, tmp_path):
    after = lambda ms: START + dt.timedelta(milliseconds=ms)
    ranges = spark.createDataFrame([(START, after(20))], "window_start timestamp, window_end timestamp")
    crowd = {f"c{n}": after(n) for n in range(5)}
    feed_loads.land_ranges(spark, ranges, feed.from_events(archive(spark, crowd), 1), f"{tmp_path}/spread")
    assert sorted(r.id for r in feed_loads.landed_batch(spark, f"{tmp_path}/spread").collect()) == sorted(crowd)
    with pytest.raises(feed_loads.FeedError, match="400"):
        feed_loads.land_ranges(spark, ranges, feed.from_events(archive(spark, crowd | {"twin": after(3)}), 1), f"{tmp_path}/twins")
    assert len(feed_loads.landed_batch(spark, f"{tmp_path}/twins").collect()) == 4


def test_a_request_for_no_day_changes_nothing(spark, tmp_path):
    request = spark.createDataFrame([(1, "2024-01-31", "2024-01-31", True, False)], REQUESTS)
    rows = feed_loads.load_from_feed(spark, request, None, hist.empty_history(spark), LOADED, str(tmp_path))
    assert rows.count() == 0
