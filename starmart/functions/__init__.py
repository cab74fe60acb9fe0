"""Column expressions shared by the operators."""

from starmart.functions.calendar import (
    calendar_columns,
    calendar_day,
    calendar_hour,
    calendar_month,
    calendar_week,
    calendar_weekday,
    calendar_year,
    epoch_ms_to_timestamp,
    utc_date,
    week_start,
)

__all__ = [
    "calendar_columns",
    "calendar_day",
    "calendar_hour",
    "calendar_month",
    "calendar_week",
    "calendar_weekday",
    "calendar_year",
    "epoch_ms_to_timestamp",
    "utc_date",
    "week_start",
]
