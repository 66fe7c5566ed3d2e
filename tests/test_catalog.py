"""Aftershocks, groups of ids and recurrence against plain versions, on made-up events."""

import datetime as dt
import math
import random

import pytest

from faultline.operators.aftershocks import with_aftershocks
from faultline.operators.components import components
from faultline.plans import catalog

EVENTS = "id string, time timestamp, mag double, latitude double, longitude double, place string"


def plain_aftershock(event, events):
    def reached(big):
        km = 10 ** (0.1238 * big[2] + 0.983)
        days = 10 ** (0.032 * big[2] + 2.7389 if big[2] >= 6.5 else 0.5409 * big[2] - 0.547)
        a, b, turn = math.radians(event[3]), math.radians(big[3]), math.radians(event[4] - big[4])
        half = math.sin((a - b) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(turn / 2) ** 2
        return (dt.timedelta(0) < event[1] - big[1] <= dt.timedelta(days=days)
                and 2 * 6371 * math.asin(min(1, math.sqrt(half))) <= km)

    return any(big[0] != event[0] and big[2] > event[2] and reached(big) for big in events)


def test_aftershocks_equal_those_of_all_pairs(spark):
    rng, start = random.Random(4), dt.datetime(2001, 1, 1)
    # Clusters at the 180th meridian, at a pole, on the equator, and one far in the past.
    centres = [(0, 179.95, 0), (0, -179.95, 0), (89.9, 10, 0), (-90, 0, 0), (35, -117, 0), (35, -117, -9000)]
    events = []
    for n in range(900):
        lat, lon, days = rng.choice(centres)
        lat, lon = max(-90.0, min(90.0, lat + rng.gauss(0, 0.4))), lon + rng.gauss(0, 0.4) * (60 if abs(lat) > 80 else 1)
        events.append((f"e{n}", start + dt.timedelta(days=days + rng.expovariate(0.02)), round(rng.expovariate(0.7) - 1, 1),
                       lat, lon, "x"))
    events += [("huge", start, 30.0, 0.0, 0.0, "x"), *events[:20], ("e1", *events[0][1:])]
    odd = [("null", None, 5.0, 0.0, 0.0, "x"), ("nan", start, math.nan, 0.0, 0.0, "x"), (None, start, 1.0, 0.0, 0.0, "x")]
    for some in (events, [e for e in events if e[0] != "huge"]):
        got = sorted((r.id, r.mag, r.aftershock) for r in with_aftershocks(spark.createDataFrame(some, EVENTS)).collect())
        assert got == sorted((e[0], e[2], plain_aftershock(e, some)) for e in some)
        assert 20 < sum(r[2] for r in got) < len(some)
    assert [r.aftershock for r in with_aftershocks(spark.createDataFrame(odd, EVENTS)).collect()] == [False] * 3
    assert with_aftershocks(spark.createDataFrame([], EVENTS)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(100)] + [(500, n) for n in range(501, 540)], "a long, b long")
    assert dict(components(links).collect()) == {**{n: 0 for n in range(101)}, **{n: 500 for n in range(500, 540)}}


def test_ids_are_joined_by_chains_also_through_ids_without_a_row(spark):
    chain = [(f"c{n:03}", f",c{n:03},c{n + 1:03},") for n in range(0, 150, 2)] + [(f"c{n:03}", f"c{n + 1:03}") for n in range(1, 150, 2)]
    rows = chain + [("b", "ghost,"), ("a", ",ghost"), ("a", None), ("d", "None"), ("e", "nan"), ("f", ""), (None, "a,d"), ("g", " d")]
    got = {r.id: (r.event_key, r.n_ids) for r in catalog.group_ids(spark.createDataFrame(rows, "id string, ids string")).collect()}
    assert got == {**{f"c{n:03}": ("c000", 150) for n in range(150)}, "a": ("a", 2), "b": ("a", 2),
                   **{i: (i, 1) for i in "defg"}}


def test_recurrence_counts_each_earthquake_once(spark):
    events = spark.createDataFrame([("a", 5.0, "p", False), ("b", 5.5, "q", False), ("c", 4.5, "q", False), ("d", 9.0, "q", True),
                                    ("e", 4.4, "r", False), ("f", 6.0, None, False), ("c", 4.5, "q", False)],
                                   "id string, mag double, place string, aftershock boolean")
    groups = spark.createDataFrame([(i, "a" if i in "ab" else i, 1) for i in "abcdef"], "id string, event_key string, n_ids long")
    row, = catalog.recurrence(events, groups).collect()
    b = math.log10(math.e) / (5.0 - 4.45)
    assert (row.place, row.n) == ("q", 2) and row.b_value == pytest.approx(b)
    assert row.per_year_6 == pytest.approx(2 / 77 * 10 ** (-1.5 * b))
