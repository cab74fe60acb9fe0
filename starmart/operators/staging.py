"""Event staging: keep song plays and add the start time and UTC calendar fields.

One shuffle-free projection: the page filter is pushed to the scan, and the calendar fields are
built-in expressions over one shared timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import calendar_columns
from starmart.schemas import EVENT_COLUMNS

PLAY_PAGE = "NextSong"


def filter_song_plays(log: DataFrame) -> DataFrame:
    return log.where(F.col("page") == F.lit(PLAY_PAGE))


def stage_events(log: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The staged events table: the 18 raw fields of each play, then the 7 derived columns.

    ``extra`` names further input columns (such as ``log_file``) to keep after those 25.
    """
    plays = filter_song_plays(log)
    return plays.select(*EVENT_COLUMNS, *calendar_columns("ts"), *(extra or []))
