"""Session and sequence jobs over the activity log, with plain-SQL statements of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.common import play_log
from starmart.operators import sessions
from starmart.operators.quality import dedupe_play_log

SESSION_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT * FROM play_log WHERE ts IS NOT NULL)
SELECT sessionId AS session_id, userId AS user_id, min(ts) AS started, max(ts) AS ended, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE page = 'NextSong')::BIGINT AS plays,
       count(DISTINCT song) FILTER (WHERE page = 'NextSong')::BIGINT AS distinct_songs,
       sum(length) FILTER (WHERE page = 'NextSong') AS seconds
FROM e GROUP BY 1, 2
"""

SESSIONIZE_BY_INACTIVITY_SQL = """
WITH u AS (SELECT userId, ts, page FROM (SELECT DISTINCT * FROM play_log)
           WHERE userId IS NOT NULL AND userId <> '' AND ts IS NOT NULL),
g AS (SELECT *, lag(ts) OVER (PARTITION BY userId ORDER BY ts) AS prev FROM u),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 1800000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY userId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT userId AS user_id, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE page = 'NextSong')::BIGINT AS plays
FROM s GROUP BY userId, sid
"""

PAGE_TRANSITIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM play_log WHERE ts IS NOT NULL),
n AS (SELECT page AS from_page,
             lead(page) OVER w AS to_page, lead(line_no) OVER w AS has_next
      FROM e WINDOW w AS (PARTITION BY sessionId ORDER BY ts, itemInSession, page NULLS FIRST, log_file, line_no))
SELECT from_page, to_page, count(*)::BIGINT AS transitions FROM n WHERE has_next IS NOT NULL GROUP BY 1, 2
"""

SONG_FEEDBACK_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM play_log WHERE ts IS NOT NULL),
f AS (SELECT * FROM e WHERE page IN ('Thumbs Up', 'Thumbs Down', 'Add to Playlist')),
a AS (
  SELECT f.page,
    (SELECT p.song FROM e p WHERE p.sessionId = f.sessionId AND p.page = 'NextSong' AND p.ts <= f.ts
     ORDER BY p.ts DESC, p.itemInSession DESC LIMIT 1) AS song,
    EXISTS (SELECT 1 FROM e p WHERE p.sessionId = f.sessionId AND p.page = 'NextSong' AND p.ts <= f.ts) AS has_play
  FROM f)
SELECT song, count(*) FILTER (WHERE page = 'Thumbs Up')::BIGINT AS thumbs_up,
       count(*) FILTER (WHERE page = 'Thumbs Down')::BIGINT AS thumbs_down,
       count(*) FILTER (WHERE page = 'Add to Playlist')::BIGINT AS playlist_adds
FROM a WHERE has_play GROUP BY song
"""

LEVEL_TRANSITIONS_SQL = """
WITH r AS (SELECT DISTINCT userId, ts, level FROM play_log
           WHERE userId IS NOT NULL AND userId <> '' AND ts IS NOT NULL AND level IN ('free', 'paid')),
l AS (SELECT *, lag(level) OVER (PARTITION BY userId ORDER BY ts, level) AS prev FROM r)
SELECT userId AS user_id, ts AS changed_at, prev AS from_level, level AS to_level FROM l WHERE prev IS NOT NULL AND prev <> level
"""


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_summary(play_log(spark, tables_dir))


def sessionize_by_inactivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.sessionize_by_inactivity(dedupe_play_log(play_log(spark, tables_dir)))


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.page_transitions(play_log(spark, tables_dir))


def song_feedback_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.song_feedback_counts(play_log(spark, tables_dir))


def level_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.level_transitions(play_log(spark, tables_dir))
