"""UTC calendar parts of a timestamp, independent of the session time zone.

Spark's date functions follow ``spark.sql.session.timeZone``; billing days,
hours and months are UTC by definition, so these helpers work on the
timestamp's microseconds since the epoch instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column) -> Column:
    """The UTC hour of day, 0 to 23."""
    hours = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)).cast("long")
    return F.pmod(hours, F.lit(24)).cast("int")


def utc_hour_start(ts: Column) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_month(ts: Column) -> Column:
    """The UTC calendar month as 'YYYY-MM'."""
    return F.date_format(utc_date(ts), "yyyy-MM")
