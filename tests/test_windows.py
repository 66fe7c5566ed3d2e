"""Window planning: month cuts, weekly splits and the iterative split."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faultline.operators import windows

D = dt.date


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, start_day date, end_day date, split_time boolean")


def _windows(df):
    return sorted((r["window_start"], r["window_end"]) for r in df.collect())


def test_two_month_range(spark):
    req = _requests(spark, [(1, D(2023, 1, 15), D(2023, 2, 15), True)])
    assert _windows(windows.month_windows(req)) == [(D(2023, 1, 15), D(2023, 2, 1)), (D(2023, 2, 1), D(2023, 2, 15))]


def test_unsplit_range_is_one_window(spark):
    req = _requests(spark, [(1, D(2023, 1, 15), D(2023, 2, 15), False)])
    assert _windows(windows.month_windows(req)) == [(D(2023, 1, 15), D(2023, 2, 15))]


def test_empty_and_reversed_ranges(spark):
    req = _requests(spark, [(1, D(2023, 1, 15), D(2023, 1, 15), True), (2, D(2023, 3, 1), D(2023, 1, 1), True)])
    assert _windows(windows.month_windows(req)) == []


def test_month_end_start_and_leap_february(spark):
    req = _requests(spark, [(1, D(2024, 1, 31), D(2024, 3, 2), True)])
    assert _windows(windows.month_windows(req)) == [
        (D(2024, 1, 31), D(2024, 2, 1)), (D(2024, 2, 1), D(2024, 3, 1)), (D(2024, 3, 1), D(2024, 3, 2))]


def _adaptive(spark, start, end, n):
    req = _requests(spark, [(1, start, end, True)])
    months = windows.month_windows(req)
    counts = spark.createDataFrame([(1, start, n)], "request_id bigint, window_start date, n bigint")
    return _windows(windows.adaptive_windows(months, counts, 20000))


def test_over_limit_splits_into_weeks(spark):
    got = _adaptive(spark, D(2023, 1, 1), D(2023, 2, 1), 20001)
    bounds = [w[0] for w in got] + [got[-1][1]]
    assert bounds == [D(2023, 1, 1), D(2023, 1, 8), D(2023, 1, 15), D(2023, 1, 22), D(2023, 1, 29), D(2023, 2, 1)]


def test_at_limit_stays_whole(spark):
    assert _adaptive(spark, D(2023, 1, 1), D(2023, 2, 1), 20000) == [(D(2023, 1, 1), D(2023, 2, 1))]


def test_mid_month_oversized_window_counts_from_its_start(spark):
    got = _adaptive(spark, D(2023, 1, 10), D(2023, 2, 1), 30000)
    assert got[0] == (D(2023, 1, 10), D(2023, 1, 17)) and got[-1] == (D(2023, 1, 31), D(2023, 2, 1))


def test_iterative_split_reaches_days(spark):
    req = _requests(spark, [(1, D(2023, 1, 1), D(2023, 2, 1), True)])
    months = windows.month_windows(req)
    # Made-up events: 3 on Jan 2 (over a limit of 2), 1 on Jan 20.
    days = spark.createDataFrame([(D(2023, 1, 2), "a"), (D(2023, 1, 2), "b"), (D(2023, 1, 2), "c"),
                                  (D(2023, 1, 20), "d")], "day date, id string")
    got = {(r["window_start"], r["window_end"]): r["n"] for r in windows.iterative_split(months, days, 2).collect()}
    assert got[(D(2023, 1, 2), D(2023, 1, 3))] == 3
    assert got[(D(2023, 1, 15), D(2023, 1, 22))] == 1
    assert (D(2023, 1, 1), D(2023, 1, 8)) not in got
    # The final windows tile the month exactly.
    spans = sorted(got)
    assert spans[0][0] == D(2023, 1, 1) and spans[-1][1] == D(2023, 2, 1)
    assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


@settings(max_examples=15, deadline=None)
@given(st.dates(min_value=D(1950, 1, 1), max_value=D(2030, 1, 1)), st.integers(0, 400))
def test_month_windows_tile_the_range(spark, start, length):
    end = start + dt.timedelta(days=length)
    got = _windows(windows.month_windows(_requests(spark, [(1, start, end, True)])))
    if length == 0:
        assert got == []
        return
    assert got[0][0] == start and got[-1][1] == end
    assert all(a[1] == b[0] for a, b in zip(got, got[1:]))
    assert all(a[0].month == (a[1] - dt.timedelta(days=1)).month for a in got)


def test_strict_dates(spark):
    from faultline.functions.times import strict_date
    texts = ["2025-09-01", "2025/08/01", "2025-8-1", " 2025-09-01", "2025-09-31", None,
             "２０２５-10-01", "2025-09-01\n", "2024-02-29", "2023-02-29"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strict_date(F.col("t"))).collect()]
    assert got == [D(2025, 9, 1), None, None, None, None, None, None, None, D(2024, 2, 29), None]


def test_gaps_between_fetched_windows(spark):
    day = lambda n: dt.datetime(2027, 1, n)
    fetched = [(day(1), day(3)), (day(2), day(5)), (day(4), day(5)), (day(5), day(6)), (day(8), day(9)), (day(8), day(9)), (day(11), day(20))]
    found = lambda rows: sorted(map(tuple, windows.gaps(
        spark.createDataFrame(rows, "window_start timestamp, window_end timestamp"), F.lit(day(2)), F.lit(day(12))).collect()))
    assert found(fetched) == [(day(6), day(8)), (day(9), day(11))]
    assert found([]) == [(day(2), day(12))]
    assert found([(day(1), day(30))]) == []
