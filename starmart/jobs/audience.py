"""Jobs about who listens. The ``*_SQL`` constants state the same results in plain SQL over the input tables (DuckDB dialect)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.common import log_lines, play_log, read_table, song_catalog
from starmart.jobs.listening import BUILD_USER_HISTORY_SQL
from starmart.operators import audience
from starmart.operators.listening import user_history
from starmart.operators.reports import latest_user_level
from starmart.plans.ingest import user_versions
from starmart.sources import tables as tbl
from starmart.sources.events import parse_log_lines

_FACT = """
SELECT make_timestamp(p.ts * 1000) AS t, p.userId, p.level, p.gender FROM play_log p JOIN song_catalog s ON p.song = s.title
WHERE p.page = 'NextSong' AND s.song_id IS NOT NULL AND p.ts IS NOT NULL
"""

PLAYS_BY_EVERY_COMBINATION_SQL = f"""
SELECT weekday, level, gender, grouping(weekday) = 0 AS by_weekday, grouping(level) = 0 AS by_level, grouping(gender) = 0 AS by_gender,
       count(*)::BIGINT AS plays, count(DISTINCT userId)::BIGINT AS listeners
FROM (SELECT (isodow(t) - 1)::INT AS weekday, level, gender, userId FROM ({_FACT})) GROUP BY CUBE (weekday, level, gender)
"""

RESTATE_PLAYS_SQL = f"""
WITH h AS ({BUILD_USER_HISTORY_SQL}), f AS ({_FACT}), both_ways AS (
  SELECT t, h.gender, h.level, 1 AS was, 0 AS now FROM f LEFT JOIN h
    ON f.userId = h.user_id AND h.valid_from <= f.t::TIMESTAMPTZ AND (h.valid_to IS NULL OR f.t::TIMESTAMPTZ < h.valid_to)
  UNION ALL SELECT t, h.gender, h.level, 0, 1 FROM f LEFT JOIN h ON f.userId = h.user_id AND h.is_current
)
SELECT year(t)::INT AS year, month(t)::INT AS month, gender, level, sum(was)::BIGINT AS plays_then, sum(now)::BIGINT AS plays_now
FROM both_ways GROUP BY ALL
"""


def plays_by_every_combination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and listeners for every combination of weekday, level and gender, with all subtotals."""
    return audience.plays_by_every_combination(play_log(spark, tables_dir), song_catalog(spark, tables_dir))


def restate_plays_by_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly plays by what listeners were when playing, beside the same report by what they are now."""
    log = play_log(spark, tables_dir)
    history = user_history(user_versions(read_table(spark, tables_dir, "user_snapshot"), log))
    return audience.restate_plays(log, song_catalog(spark, tables_dir), history)


def draw_listener_panel(spark: SparkSession, tables_dir: str, size: int = 100, seed: int = 0) -> DataFrame:
    """A survey panel of free and of paid listeners; frequent listeners are likelier to be drawn."""
    log = play_log(spark, tables_dir)
    timed = log.where((F.col("page") == "NextSong") & F.col("ts").isNotNull() & (F.col("userId") != ""))
    plays = timed.select("userId", "log_file", "line_no").distinct().groupBy(F.col("userId").alias("user_id")).agg(F.count("*").alias("plays"))
    return audience.draw_panel(latest_user_level(log).select("user_id", "level").join(plays, "user_id"), size, seed)


def rolling_active_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listeners active, won, kept and lost over the last week and four weeks, for every day, from stored daily summaries.

    The summaries of newly arrived lines are added to those stored for the activity log, which is not read again.
    """
    name = "audience_tables.daily_listeners"
    first = tbl.write_version(audience.daily_summaries(play_log(spark, tables_dir)), name)
    tbl.publish(spark, [first])
    more = tbl.write_version(audience.daily_summaries(parse_log_lines(log_lines(spark, tables_dir))), name, change="add")
    tbl.publish(spark, [more])
    return audience.rolling_listeners(tbl.read_folders(spark, [first["folder"], more["folder"]], first["columns"]))
