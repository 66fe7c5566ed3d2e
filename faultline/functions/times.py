"""Epoch conversions, calendar parts and strict date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_millis(ms: Column) -> Column:
    """Milliseconds since 1970-01-01 UTC as a timestamp, exact to the
    millisecond; negative values are before 1970."""
    return F.timestamp_millis(ms)


def calendar_parts(ts: Column) -> dict[str, Column]:
    """UTC year, month and day of week (Sunday = 1) as longs.

    Depends on the session time zone being UTC (see ``faultline.session``)."""
    return {
        "year": F.year(ts).cast("long"),
        "month": F.month(ts).cast("long"),
        "day_of_week": F.dayofweek(ts).cast("long"),
    }


def month_start(ts: Column) -> Column:
    """First day of the UTC month of a timestamp, as a date."""
    return F.trunc(F.to_date(ts), "month")


def strict_date(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` strictly: four ASCII digits, '-', two, '-', two,
    nothing else, naming a real calendar date; otherwise null."""
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (F.length(text) == 10)
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    # The parser is lenient about some out-of-range days on some versions;
    # a real date prints back to the same text.
    return F.when(shaped & (F.date_format(parsed, "yyyy-MM-dd") == text), parsed)
