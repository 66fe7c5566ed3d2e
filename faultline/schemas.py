"""Column layouts of the feed, the flat load schema and the model tables.

The event schema is one configuration of the generic operators: they take
key, time and payload column names as parameters, and these lists supply them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 26 members of a feature's ``properties`` object, in the feed's order,
# with the Spark type each is loaded as.
PROPERTY_FIELDS: list[tuple[str, T.DataType]] = [
    ("mag", T.DoubleType()),
    ("place", T.StringType()),
    ("time", T.LongType()),
    ("updated", T.LongType()),
    ("tz", T.StringType()),
    ("url", T.StringType()),
    ("detail", T.StringType()),
    ("felt", T.LongType()),
    ("cdi", T.DoubleType()),
    ("mmi", T.DoubleType()),
    ("alert", T.StringType()),
    ("status", T.StringType()),
    ("tsunami", T.LongType()),
    ("sig", T.LongType()),
    ("net", T.StringType()),
    ("code", T.StringType()),
    ("ids", T.StringType()),
    ("sources", T.StringType()),
    ("types", T.StringType()),
    ("nst", T.LongType()),
    ("dmin", T.DoubleType()),
    ("rms", T.DoubleType()),
    ("gap", T.DoubleType()),
    ("magType", T.StringType()),
    ("type", T.StringType()),
    ("title", T.StringType()),
]

# The flat load schema: 32 columns in table order.
FLAT_FIELDS: list[tuple[str, T.DataType]] = (
    [("id", T.StringType()), ("type", T.StringType())]
    + [(f"properties_{name}", dtype) for name, dtype in PROPERTY_FIELDS]
    + [
        ("geometry_type", T.StringType()),
        ("geometry_longitude", T.DoubleType()),
        ("geometry_latitude", T.DoubleType()),
        ("geometry_altitude", T.DoubleType()),
    ]
)
FLAT_COLUMNS = [name for name, _ in FLAT_FIELDS]
FLAT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in FLAT_FIELDS])

KEY = "id"
EVENT_TIME = "properties_time"
REVISION_TIME = "properties_updated"

# Everything but the key: the columns whose change makes a new version.
PAYLOAD_COLUMNS = [c for c in FLAT_COLUMNS if c != KEY]

# Audit columns appended by the version history.
AUDIT_FIELDS: list[tuple[str, T.DataType]] = [
    ("is_valid", T.BooleanType()),
    ("valid_from", T.TimestampType()),
    ("valid_to", T.TimestampType()),
    ("hash_value", T.LongType()),
]
AUDIT_COLUMNS = [name for name, _ in AUDIT_FIELDS]
HISTORY_FIELDS = FLAT_FIELDS + AUDIT_FIELDS
HISTORY_COLUMNS = FLAT_COLUMNS + AUDIT_COLUMNS
HISTORY_SCHEMA = T.StructType([T.StructField(n, t) for n, t in HISTORY_FIELDS])

# Staging: the history with both epoch times as timestamps and magType renamed.
STAGING_RENAMES = {"properties_magType": "properties_mag_type"}
STAGING_FIELDS: list[tuple[str, T.DataType]] = [
    (STAGING_RENAMES.get(n, n),
     T.TimestampType() if n in (EVENT_TIME, REVISION_TIME) else t)
    for n, t in HISTORY_FIELDS
]
STAGING_COLUMNS = [n for n, _ in STAGING_FIELDS]
CURRENT_COLUMNS = [n for n in STAGING_COLUMNS if n not in AUDIT_COLUMNS]
CURRENT_FIELDS = [(n, t) for n, t in STAGING_FIELDS if n not in AUDIT_COLUMNS]

MART_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.StringType()),
    ("time", T.TimestampType()),
    ("year", T.LongType()),
    ("month", T.LongType()),
    ("day_of_week", T.LongType()),
    ("updated", T.TimestampType()),
    ("type", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("altitude", T.DoubleType()),
    ("mag", T.DoubleType()),
    ("mag_type", T.StringType()),
    ("place", T.StringType()),
    ("place_orig", T.StringType()),
]
MART_COLUMNS = [n for n, _ in MART_FIELDS]

# Raw JSON shape of one feature.  Every scalar leaf is read as its JSON text so
# that a wrong-typed value (a magnitude sent as a string, a time sent as a
# float) can be converted leniently afterwards instead of failing the record.
RAW_FEATURE_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("properties", T.StructType(
        [T.StructField(name, T.StringType()) for name, _ in PROPERTY_FIELDS])),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.StringType())),
    ])),
])

# Typed nested shape a scan produces.
FEATURE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("properties", T.StructType(
        [T.StructField(name, dtype) for name, dtype in PROPERTY_FIELDS])),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ])),
])


def string_columns(fields: list[tuple[str, T.DataType]]) -> list[str]:
    return [n for n, t in fields if isinstance(t, T.StringType)]
