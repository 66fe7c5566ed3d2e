"""Range loads over made-up windows: replacing objects and going on after a stop."""

import pytest

from faultline.operators import history
from faultline.plans import jobs

JANUARY = "usgs/2024/01/earthquake_2024-01-01_2024-02-01.ndjson"
FEBRUARY = "usgs/2024/02/earthquake_2024-02-01_2024-03-01.ndjson"


def _line(event, mag, updated, time=1704500000000):
    return (f'{{"type":"Feature","id":"{event}","properties":{{"mag":{mag},"time":{time},"updated":{updated}}},'
            '"geometry":null}')


def test_replaced_windows_load_only_new_lines_and_are_fetched_once(spark, tmp_path):
    requests = spark.createDataFrame([(1, "2024-01-01", "2024-03-01", True, True)],
                                     "request_id long, start_date string, end_date string, replace boolean, split_time boolean")
    objects = spark.createDataFrame([(JANUARY,)], "path string")
    lines = spark.createDataFrame([(JANUARY, _line("a", 1.0, 9)), (JANUARY, _line("withdrawn", 2.0, 9))], "path string, line string")
    new = {JANUARY: [_line("a", 1.5, 5)], FEBRUARY: [_line("b", 3.0, 5)]}
    asked = []

    def fetch(pending):
        paths = sorted(r.path for r in pending.collect())
        asked.append(paths)
        return spark.createDataFrame([(p, line) for p in paths for line in new[p]], "path string, line string")

    run = lambda **stop: jobs.run_load(spark, requests, objects, lines, history.empty_history(spark),
                                       "2024-03-02 00:00:00", str(tmp_path), fetch, **stop)
    for step in ("planned", "landed", "merged"):
        with pytest.raises(jobs.StopRun):
            run(stop_after=step)
    got = sorted((r.id, r.properties_mag, r.is_valid) for r in run().collect())
    assert got == [("a", 1.5, True), ("b", 3.0, True)]
    assert asked == [[JANUARY, FEBRUARY]]


def test_a_run_stopped_between_windows_fetches_none_again(spark, tmp_path):
    requests = spark.createDataFrame([(1, "2024-01-01", "2024-04-01", True, True)],
                                     "request_id long, start_date string, end_date string, replace boolean, split_time boolean")
    objects = spark.createDataFrame([(JANUARY,)], "path string")
    lines = spark.createDataFrame([(JANUARY, _line("withdrawn", 2.0, 9))], "path string, line string")
    asked = []

    def fetch(pending):
        paths = [r.path for r in pending.collect()]
        asked.extend(paths)
        return spark.createDataFrame([(p, _line("b", 3.0, 5)) for p in paths if p == FEBRUARY], "path string, line string")

    def stop(turn):
        raise jobs.StopRun

    run = lambda **more: jobs.run_load(spark, requests, objects, lines, history.empty_history(spark),
                                       "2024-03-02 00:00:00", str(tmp_path), fetch, at_once=1, **more)
    for _ in range(3):
        with pytest.raises(jobs.StopRun):
            run(stop_between=stop)
    # January came back empty: its old event isn't loaded, and it isn't asked for again.
    assert [(r.id, r.is_valid) for r in run().collect()] == [("b", True)]
    assert len(asked) == len(set(asked)) == 3
