"""UTC calendar fields of epoch-millisecond times.

Event times are epoch milliseconds. They are turned into a zone-less wall-clock timestamp by
adding them to the zone-less epoch, so every field below is UTC whatever the session time zone
is (``timestamp_millis`` would follow the session zone instead). All of these are built-in
expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a TIMESTAMP_NTZ holding the UTC wall-clock time; NULL stays NULL."""
    return F.timestamp_add("MILLISECOND", _col(ms), _epoch())


def calendar_hour(t: Column) -> Column:
    """Hour of day, 0-23."""
    return F.hour(t)


def calendar_day(t: Column) -> Column:
    """Day of month, 1-31."""
    return F.dayofmonth(t)


def calendar_week(t: Column) -> Column:
    """ISO-8601 week number, 1-53 (weeks start on Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(t)


def calendar_month(t: Column) -> Column:
    """Month, 1-12."""
    return F.month(t)


def calendar_year(t: Column) -> Column:
    """Calendar year (not the ISO week year: 2018-12-31 is week 1 of year 2018)."""
    return F.year(t)


def calendar_weekday(t: Column) -> Column:
    """Day of week with Monday = 0 to Sunday = 6 (``dayofweek`` would give Sunday = 1)."""
    return F.weekday(t)


def utc_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond time."""
    return F.to_date(epoch_ms_to_timestamp(ms))


def week_start(ms: Column | str) -> Column:
    """The Monday (UTC) of the week holding an epoch-millisecond time."""
    d = utc_date(ms)
    return F.date_sub(d, F.weekday(d))


def calendar_columns(ms: Column | str) -> list[Column]:
    """``start_time`` and the six calendar fields of the staged events and the time table."""
    t = epoch_ms_to_timestamp(ms)
    return [
        _col(ms).cast("bigint").alias("start_time"),
        calendar_hour(t).alias("hour"),
        calendar_day(t).alias("day"),
        calendar_week(t).alias("week"),
        calendar_month(t).alias("month"),
        calendar_year(t).alias("year"),
        calendar_weekday(t).alias("weekday"),
    ]
