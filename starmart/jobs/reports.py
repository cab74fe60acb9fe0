"""Report and data-quality jobs over the activity log and the song catalog.

The ``*_SQL`` constants state each result in plain SQL over the input tables (DuckDB dialect);
the tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.common import play_log, song_catalog
from starmart.jobs.star import SONGPLAY_ROWS_SQL, SONGS_DIM_SQL, ARTISTS_DIM_SQL
from starmart.operators import quality, reports
from starmart.sources import tables as tbl

_T = "make_timestamp(ts * 1000)"
_DAY = f"CAST({_T} AS DATE)"
_LISTENER = "CASE WHEN userId <> '' THEN userId END"

TOP_SONGS_SQL = f"""
WITH f AS ({SONGPLAY_ROWS_SQL}),
agg AS (SELECT song_id, count(*)::BIGINT AS plays, count(DISTINCT user_id)::BIGINT AS listeners FROM f GROUP BY song_id),
top AS (SELECT *, row_number() OVER (ORDER BY plays DESC, song_id ASC) AS rank FROM agg)
SELECT rank::INT AS rank, top.song_id, (SELECT min(title) FROM song_catalog c WHERE c.song_id = top.song_id) AS title, plays, listeners
FROM top WHERE rank <= 20
"""

TOP_ARTISTS_SQL = f"""
WITH f AS ({SONGPLAY_ROWS_SQL}),
agg AS (SELECT artist_id, count(*)::BIGINT AS plays, count(DISTINCT user_id)::BIGINT AS listeners,
               count(DISTINCT song_id)::BIGINT AS songs FROM f WHERE artist_id IS NOT NULL GROUP BY artist_id),
top AS (SELECT *, row_number() OVER (ORDER BY plays DESC, artist_id ASC) AS rank FROM agg)
SELECT rank::INT AS rank, artist_id, plays, listeners, songs FROM top WHERE rank <= 20
"""

PLAYS_BY_LOCATION_SQL = f"""
SELECT location, count(*)::BIGINT AS plays, count(DISTINCT {_LISTENER})::BIGINT AS listeners,
       count(*) FILTER (WHERE level = 'paid')::BIGINT AS paid_plays
FROM play_log WHERE page = 'NextSong' GROUP BY location
"""

PLAYS_BY_USER_AGENT_SQL = f"""
SELECT userAgent AS user_agent, count(*)::BIGINT AS plays, count(DISTINCT {_LISTENER})::BIGINT AS listeners
FROM play_log WHERE page = 'NextSong' GROUP BY userAgent
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_DAY} AS day, count(*)::BIGINT AS plays, count(DISTINCT {_LISTENER})::BIGINT AS active_users,
       count(DISTINCT CASE WHEN level = 'paid' THEN {_LISTENER} END)::BIGINT AS paid_users
FROM play_log WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1
"""

HOURLY_PLAY_VOLUME_SQL = f"""
SELECT (isodow({_T}) - 1)::INT AS weekday, hour({_T})::INT AS hour, count(*)::BIGINT AS plays, sum(length) AS listening_seconds
FROM play_log WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1, 2
"""

_LISTENER_PLAYS = "FROM play_log WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> '' AND ts IS NOT NULL"

USER_DAILY_LISTENING_SQL = f"""
SELECT userId AS user_id, {_DAY} AS day, count(*)::BIGINT AS plays, sum(length) AS seconds,
       count(DISTINCT song)::BIGINT AS distinct_songs
{_LISTENER_PLAYS} GROUP BY 1, 2
"""

NEW_VS_RETURNING_USERS_SQL = f"""
WITH d AS (SELECT DISTINCT userId, {_DAY} AS day {_LISTENER_PLAYS}),
f AS (SELECT userId, min(day) AS first_day FROM d GROUP BY userId)
SELECT day, count(*) FILTER (WHERE day = first_day)::BIGINT AS new_users,
       count(*) FILTER (WHERE day <> first_day)::BIGINT AS returning_users
FROM d JOIN f USING (userId) GROUP BY day
"""

WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH w AS (SELECT DISTINCT userId, CAST({_DAY} - (isodow({_T}) - 1) * INTERVAL 1 DAY AS DATE) AS week {_LISTENER_PLAYS}),
c AS (SELECT userId, min(week) AS cohort FROM w GROUP BY userId),
s AS (SELECT cohort, count(*)::BIGINT AS cohort_size FROM c GROUP BY cohort)
SELECT c.cohort, ((w.week - c.cohort) // 7)::INT AS weeks_after, s.cohort_size, count(*)::BIGINT AS active_users
FROM w JOIN c USING (userId) JOIN s USING (cohort) GROUP BY 1, 2, 3
"""

CHURNED_USERS_SQL = """
WITH c AS (
  SELECT userId, min(ts) AS cancelled_at FROM play_log
  WHERE page = 'Cancellation Confirmation' AND userId IS NOT NULL AND userId <> '' AND ts IS NOT NULL GROUP BY userId
)
SELECT c.userId AS user_id, c.cancelled_at,
  (SELECT count(*) FROM play_log p WHERE p.userId = c.userId AND p.page = 'NextSong' AND p.ts < c.cancelled_at)::BIGINT AS plays_before,
  (SELECT p.level FROM play_log p WHERE p.userId = c.userId AND p.ts < c.cancelled_at
   ORDER BY p.ts DESC, (p.level = 'paid') DESC LIMIT 1) AS last_level
FROM c
"""

AD_EXPOSURE_SQL = f"""
SELECT {_DAY} AS day, count(*) FILTER (WHERE page = 'Roll Advert')::BIGINT AS adverts,
       count(*) FILTER (WHERE page = 'NextSong')::BIGINT AS plays,
       count(DISTINCT CASE WHEN page = 'Roll Advert' THEN userId END)::BIGINT AS users_with_ads
FROM play_log WHERE level = 'free' AND userId IS NOT NULL AND userId <> '' AND ts IS NOT NULL GROUP BY 1
"""

UPGRADE_FUNNEL_SQL = """
WITH s AS (
  SELECT sessionId,
    min(ts) FILTER (WHERE page = 'Upgrade') AS up, max(ts) FILTER (WHERE page = 'Submit Upgrade') AS up_sub,
    min(ts) FILTER (WHERE page = 'Downgrade') AS down, max(ts) FILTER (WHERE page = 'Submit Downgrade') AS down_sub
  FROM play_log WHERE ts IS NOT NULL GROUP BY sessionId
)
SELECT 'upgrade' AS funnel, count(up)::BIGINT AS sessions_visited, count(*) FILTER (WHERE up_sub >= up)::BIGINT AS sessions_submitted FROM s
UNION ALL
SELECT 'downgrade', count(down)::BIGINT, count(*) FILTER (WHERE down_sub >= down)::BIGINT FROM s
"""

SONG_DECADE_PROFILE_SQL = f"""
WITH d AS (SELECT DISTINCT song_id, CASE WHEN year <> 0 THEN (year - year % 10)::INT END AS decade FROM ({SONGS_DIM_SQL})),
f AS (SELECT song_id, count(*) AS n FROM ({SONGPLAY_ROWS_SQL}) GROUP BY song_id)
SELECT decade, count(DISTINCT d.song_id)::BIGINT AS songs, coalesce(sum(f.n), 0)::BIGINT AS plays
FROM d LEFT JOIN f USING (song_id) GROUP BY decade
"""

ARTIST_GEO_GRID_SQL = f"""
WITH a AS (SELECT DISTINCT artist_id, (floor(latitude / 10) * 10)::INT AS lat_cell, (floor(longitude / 10) * 10)::INT AS lon_cell
           FROM ({ARTISTS_DIM_SQL}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
f AS (SELECT artist_id, count(*) AS n FROM ({SONGPLAY_ROWS_SQL}) WHERE artist_id IS NOT NULL GROUP BY artist_id)
SELECT lat_cell, lon_cell, count(DISTINCT a.artist_id)::BIGINT AS artists, coalesce(sum(f.n), 0)::BIGINT AS plays
FROM a LEFT JOIN f USING (artist_id) GROUP BY 1, 2
"""

LATE_EVENT_REPORT_SQL = f"""
SELECT (CAST(regexp_extract(log_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) - {_DAY})::INT AS lag_days,
       count(*)::BIGINT AS events, count(DISTINCT log_file)::BIGINT AS files
FROM play_log WHERE ts IS NOT NULL GROUP BY 1
"""

UNMATCHED_PLAYS_SQL = """
SELECT song, count(*)::BIGINT AS plays, count(DISTINCT userId)::BIGINT AS listeners
FROM play_log p WHERE page = 'NextSong' AND song IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM song_catalog s WHERE s.song_id IS NOT NULL AND s.title = p.song)
GROUP BY song
"""

TITLE_FANOUT_SQL = """
WITH p AS (SELECT song AS title, count(*)::BIGINT AS plays FROM play_log WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY 1),
s AS (SELECT title, count(*)::BIGINT AS songs, count(DISTINCT song_id)::BIGINT AS distinct_song_ids
      FROM song_catalog WHERE song_id IS NOT NULL AND title IS NOT NULL GROUP BY title)
SELECT title, plays, songs, distinct_song_ids, (plays * songs)::BIGINT AS pairs FROM p JOIN s USING (title)
"""

ARTIST_ATTRIBUTE_CONFLICTS_SQL = """
WITH v AS (SELECT artist_id, count(*)::BIGINT AS variants FROM
             (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
              FROM song_catalog WHERE artist_id IS NOT NULL) GROUP BY artist_id HAVING count(*) >= 2),
s AS (SELECT artist_id, count(DISTINCT song_id)::BIGINT AS songs FROM song_catalog WHERE artist_id IS NOT NULL GROUP BY artist_id)
SELECT artist_id, variants, songs FROM v JOIN s USING (artist_id)
"""

LENGTH_DURATION_MISMATCH_SQL = """
SELECT s.song_id, count(*)::BIGINT AS mismatched, max(abs(p.length - s.duration)) AS max_abs_diff
FROM play_log p JOIN song_catalog s ON p.song = s.title
WHERE p.page = 'NextSong' AND s.song_id IS NOT NULL AND p.length IS NOT NULL AND s.duration IS NOT NULL
  AND abs(p.length - s.duration) > 1.0
GROUP BY s.song_id
"""

DUPLICATE_EVENT_REPORT_SQL = """
SELECT log_file, line_no, count(*)::BIGINT AS copies FROM play_log GROUP BY 1, 2 HAVING count(*) >= 2
"""

DEDUPE_PLAY_LOG_SQL = "SELECT DISTINCT * FROM play_log"

VALIDATE_EVENTS_SQL = """
SELECT log_file, line_no, 'null_ts' AS reason FROM play_log WHERE ts IS NULL
UNION ALL SELECT log_file, line_no, 'null_page' FROM play_log WHERE page IS NULL
UNION ALL SELECT log_file, line_no, 'page_variant' FROM play_log WHERE page <> 'NextSong' AND lower(trim(page)) = 'nextsong'
UNION ALL SELECT log_file, line_no, 'null_user' FROM play_log WHERE userId IS NULL
UNION ALL SELECT log_file, line_no, 'play_without_song' FROM play_log WHERE page = 'NextSong' AND song IS NULL
"""

LATEST_USER_LEVEL_SQL = """
SELECT user_id, first_name, last_name, gender, level FROM (
  SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
         row_number() OVER (PARTITION BY userId ORDER BY ts DESC, (level = 'paid') DESC,
                            firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST) AS rn
  FROM play_log WHERE page = 'NextSong' AND userId IS NOT NULL AND ts IS NOT NULL
) WHERE rn = 1
"""

LISTENING_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT userId AS user_id, {_DAY} AS day {_LISTENER_PLAYS}),
g AS (SELECT user_id, day, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INT AS grp FROM d),
r AS (SELECT user_id, count(*) AS len, min(day) AS start FROM g GROUP BY user_id, grp),
b AS (SELECT user_id, len, start, row_number() OVER (PARTITION BY user_id ORDER BY len DESC, start ASC) AS rn FROM r)
SELECT user_id, len::INT AS longest_streak, start AS streak_start,
       (SELECT count(*) FROM d WHERE d.user_id = b.user_id)::INT AS active_days
FROM b WHERE rn = 1
"""


def top_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_songs(play_log(spark, tables_dir), song_catalog(spark, tables_dir))


def top_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_artists(play_log(spark, tables_dir), song_catalog(spark, tables_dir))


def plays_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.plays_by_location(play_log(spark, tables_dir))


def plays_by_user_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.plays_by_user_agent(play_log(spark, tables_dir))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_active_users(play_log(spark, tables_dir))


def hourly_play_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_play_volume(play_log(spark, tables_dir))


def user_daily_listening(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.user_daily_listening(play_log(spark, tables_dir))


def new_vs_returning_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.new_vs_returning_users(play_log(spark, tables_dir))


def weekly_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekly_retention_cohorts(play_log(spark, tables_dir))


def churned_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.churned_users(play_log(spark, tables_dir))


def ad_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ad_exposure(play_log(spark, tables_dir))


def upgrade_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.upgrade_funnel(play_log(spark, tables_dir))


def song_decade_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.song_decade_profile(play_log(spark, tables_dir), song_catalog(spark, tables_dir))


def artist_geo_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.artist_geo_grid(play_log(spark, tables_dir), song_catalog(spark, tables_dir))


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_event_report(play_log(spark, tables_dir))


def unmatched_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unmatched_plays(play_log(spark, tables_dir), song_catalog(spark, tables_dir))


def title_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.title_fanout(play_log(spark, tables_dir), song_catalog(spark, tables_dir))


def artist_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.artist_attribute_conflicts(song_catalog(spark, tables_dir))


def length_duration_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.length_duration_mismatch(play_log(spark, tables_dir), song_catalog(spark, tables_dir))


def latest_user_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latest_user_level(play_log(spark, tables_dir))


def listening_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.listening_streaks(play_log(spark, tables_dir))


def duplicate_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_event_report(play_log(spark, tables_dir))


def dedupe_play_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dedupe_play_log(play_log(spark, tables_dir))


def validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes valid rows and quarantined reasons to two staging tables; returns the reasons."""
    valid, bad = quality.validate_events(play_log(spark, tables_dir))
    tbl.create_namespaces(spark, ["staging_tables"])
    tbl.overwrite_table(valid, "staging_tables.valid_events")
    tbl.overwrite_table(bad, "staging_tables.quarantined_events")
    return spark.table("staging_tables.quarantined_events")
