"""Calendar attributes of a UTC timestamp.

All expressions assume the session time zone is UTC (see
``pitchyard.session.use_utc``); another zone shifts every attribute.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def datetime_key(ts: Column) -> Column:
    """14-digit ``yyyyMMddHHmmss`` key of a timestamp, as a 64-bit integer.

    Fractions of a second are dropped, so two instants within one second
    share a key.
    """
    return F.date_format(ts, "yyyyMMddHHmmss").cast("long")


def week_sunday_start(ts: Column) -> Column:
    """Week of the year with weeks starting on Sunday, 0 to 53.

    Days before the year's first Sunday are week 0.  This is not the ISO week
    that ``F.weekofyear`` returns.
    """
    return F.floor((F.dayofyear(ts) + F.lit(7) - F.dayofweek(ts)) / F.lit(7)).cast("long")


def calendar_columns(ts: Column) -> list[Column]:
    """The calendar dimension's columns derived from one timestamp.

    Returns, in order: datetime_id, utc_timestamp, utc_date, utc_time
    (``HH:mm:ss``), year, quarter, month, day, week (Sunday-start), weekday
    (1 = Sunday), weekday_name (full English name), hours, minutes, seconds.
    """
    return [
        datetime_key(ts).alias("datetime_id"),
        ts.alias("utc_timestamp"),
        F.to_date(ts).alias("utc_date"),
        F.date_format(ts, "HH:mm:ss").alias("utc_time"),
        F.year(ts).cast("long").alias("year"),
        F.quarter(ts).cast("long").alias("quarter"),
        F.month(ts).cast("long").alias("month"),
        F.dayofmonth(ts).cast("long").alias("day"),
        week_sunday_start(ts).alias("week"),
        F.dayofweek(ts).cast("long").alias("weekday"),
        F.date_format(ts, "EEEE").alias("weekday_name"),
        F.hour(ts).cast("long").alias("hours"),
        F.minute(ts).cast("long").alias("minutes"),
        F.second(ts).cast("long").alias("seconds"),
    ]


CALENDAR_COLUMNS = [
    "datetime_id",
    "utc_timestamp",
    "utc_date",
    "utc_time",
    "year",
    "quarter",
    "month",
    "day",
    "week",
    "weekday",
    "weekday_name",
    "hours",
    "minutes",
    "seconds",
]
