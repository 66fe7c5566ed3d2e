"""Finding aftershocks: events shortly after, and close to, a larger one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline import session

EARTH_KM = 6371.0
DAY_MICROS = 86_400 * 1_000_000

# Larger events are looked for by magnitude, the strongest first.  Each range ends
# at its own magnitude and begins at the next one's.
MAGNITUDES = (8.0, 7.0, 6.0, 5.0, 4.0, 3.0, 2.0, 1.0)


def reach_km(mag: Column) -> Column:
    """How far from an event of this magnitude its aftershocks lie."""
    return F.pow(F.lit(10.0), 0.1238 * mag + 0.983)


def reach_days(mag: Column) -> Column:
    """How long after an event of this magnitude its aftershocks come."""
    return F.pow(F.lit(10.0), F.when(mag >= 6.5, 0.032 * mag + 2.7389).otherwise(0.5409 * mag - 0.547))


def _cells(at: str, down: Column, up: Column, size: Column) -> Column:
    """The numbers of the cells of this size between ``at + down`` and ``at + up``."""
    return F.sequence(F.floor((F.col(at) + down) / size), F.floor((F.col(at) + up) / size))


def with_aftershocks(events: DataFrame, id_col: str = "id", time_col: str = "time", mag_col: str = "mag",
                     lat_col: str = "latitude", lon_col: str = "longitude") -> DataFrame:
    """``events`` with ``aftershock``: whether an event with another id has a greater
    magnitude and came before, within ``reach_days`` and ``reach_km`` of it.

    The larger event may be an aftershock itself.  Rows that lack one of the five
    values are no aftershocks and have none.

    Epicentres are points in space, so neither the 180th meridian nor a pole needs
    care.  Space and time are cut into cells twice as wide as the strongest events
    of a range of magnitudes reach; such an event is entered in the few cells that
    it reaches, and every other event looks in its own cell.  Ranges follow each
    other from the strongest down, and an event found to be an aftershock isn't
    looked at again.  So the many events of one sequence meet its mainshock and
    not each other.
    """
    lat, lon = F.radians(lat_col), F.radians(lon_col)
    rows = session.stored(events.withColumn("_row", F.monotonically_increasing_id()), "events")
    values = rows.select("_row", F.col(id_col).alias("id"), F.unix_micros(time_col).alias("t"), F.col(mag_col).alias("mag"),
                         (EARTH_KM * F.cos(lat) * F.cos(lon)).alias("x"), (EARTH_KM * F.cos(lat) * F.sin(lon)).alias("y"),
                         (EARTH_KM * F.sin(lat)).alias("z"))
    complete = values.dropna().where(" and ".join(f"not isnan({c})" for c in ("mag", "x", "y", "z")))
    larger = session.stored(complete.drop("_row").distinct(), "larger-events")
    strongest = larger.agg(F.max("mag")).first()[0]
    left = complete
    tops = [] if strongest is None else [strongest, *(m for m in MAGNITUDES if m < strongest)]
    for top, below in zip(tops, [*tops[1:], float("-inf")]):
        left = _without_aftershocks_of(larger.where((F.col("mag") <= top) & (F.col("mag") > below)), top, left)
    found = complete.join(left, "_row", "left_anti").select("_row", F.lit(True).alias("_found"))
    return rows.join(found, "_row", "left").select(
        *events.columns, F.coalesce("_found", F.lit(False)).alias("aftershock"))


def _without_aftershocks_of(larger: DataFrame, strongest: float, events: DataFrame) -> DataFrame:
    """Those of ``events`` that are no aftershock of an event in ``larger``, of which none is above ``strongest``."""
    mag = F.lit(float(strongest))
    sizes = {"x": 2 * reach_km(mag), "y": 2 * reach_km(mag), "z": 2 * reach_km(mag), "t": 2 * DAY_MICROS * reach_days(mag)}
    cells = larger.withColumns({"km": reach_km(F.col("mag")), "micros": DAY_MICROS * reach_days(F.col("mag"))})
    for axis in "xyz":
        cells = cells.withColumn(f"cell_{axis}", F.explode(_cells(axis, -F.col("km"), F.col("km"), sizes[axis])))
    big = cells.withColumn("cell_t", F.explode(_cells("t", F.lit(0), F.col("micros"), sizes["t"]))).alias("big")
    small = events.withColumns({f"cell_{axis}": F.floor(F.col(axis) / size) for axis, size in sizes.items()}).alias("small")
    value = lambda side, name: F.col(f"{side}.{name}")
    line = F.sqrt(sum((F.pow(value("small", a) - value("big", a), 2) for a in "xyz"), F.lit(0.0)))
    along_ground = 2 * EARTH_KM * F.asin(F.least(line / (2 * EARTH_KM), F.lit(1.0)))
    after = value("small", "t") - value("big", "t")
    match = ((value("small", "id") != value("big", "id")) & (value("big", "mag") > value("small", "mag")) & (after > 0)
             & (after <= value("big", "micros")) & (along_ground <= value("big", "km")))
    for axis in sizes:
        match &= value("small", f"cell_{axis}") == value("big", f"cell_{axis}")
    return small.join(big, match, "left_anti").select(events.columns)
