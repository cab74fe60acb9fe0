"""Listening jobs over the activity log and the catalog, with plain-SQL statements of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.common import play_log, read_table, song_catalog
from starmart.jobs.reports import TOP_ARTISTS_SQL
from starmart.jobs.star import SONGPLAY_ROWS_SQL
from starmart.operators import listening
from starmart.plans.ingest import user_versions
from starmart.sources import tables as tbl

_PLAYS_WITH_NEXT_SQL = """
SELECT *, min(ts) OVER (PARTITION BY sessionId ORDER BY ts RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_ts
FROM (SELECT DISTINCT * FROM play_log WHERE page = 'NextSong' AND ts IS NOT NULL)
"""

SONG_SKIP_RATES_SQL = f"""
SELECT song, count(*)::BIGINT AS plays, count(*) FILTER (WHERE (next_ts - ts) / 1000.0::DOUBLE < length)::BIGINT AS skipped,
       count(*) FILTER (WHERE (next_ts - ts) / 1000.0::DOUBLE < length) / count(*)::DOUBLE AS skip_rate
FROM ({_PLAYS_WITH_NEXT_SQL}) WHERE song IS NOT NULL AND length IS NOT NULL AND next_ts IS NOT NULL GROUP BY song
"""

PEAK_CONCURRENT_PLAYS_SQL = f"""
WITH p AS MATERIALIZED (SELECT row_number() OVER () AS id, ts, length, next_ts FROM ({_PLAYS_WITH_NEXT_SQL}) WHERE length IS NOT NULL),
t AS (SELECT DISTINCT ts AS moment FROM p UNION SELECT DISTINCT ts // 86400000 * 86400000 FROM p),
n AS (SELECT moment, count(p.ts) AS plays FROM t LEFT JOIN p
      ON moment >= p.ts AND moment <= p.ts + length * 1000 + 1 AND (moment - p.ts) / 1000.0::DOUBLE < length AND (next_ts IS NULL OR next_ts > moment)
      GROUP BY moment),
r AS (SELECT *, row_number() OVER (PARTITION BY moment // 86400000 ORDER BY plays DESC, moment) AS rn FROM n)
SELECT make_timestamp(moment * 1000)::DATE AS day, plays::BIGINT AS peak_plays, moment AS peak_at FROM r WHERE rn = 1
"""

SESSION_LENGTH_DISTRIBUTION_SQL = """
WITH e AS (SELECT DISTINCT * FROM play_log WHERE ts IS NOT NULL AND sessionId IS NOT NULL),
s AS (SELECT sessionId, last(level ORDER BY ts, level NULLS FIRST) AS level, max(ts) - min(ts) AS duration_ms,
             count(*) FILTER (WHERE page = 'NextSong') AS plays FROM e GROUP BY sessionId),
r AS (SELECT *, row_number() OVER (PARTITION BY level ORDER BY duration_ms) AS by_duration,
             row_number() OVER (PARTITION BY level ORDER BY plays) AS by_plays, count(*) OVER (PARTITION BY level) AS sessions FROM s)
SELECT level, pct::INT AS pct, sessions::BIGINT AS sessions, min(duration_ms) FILTER (WHERE 100 * by_duration >= pct * sessions)::BIGINT AS duration_ms,
       min(plays) FILTER (WHERE 100 * by_plays >= pct * sessions)::BIGINT AS plays
FROM r, (SELECT unnest([25, 50, 75, 90, 99]) AS pct) GROUP BY level, pct, sessions
"""

CATALOG_COVERAGE_SQL = f"""
WITH f AS (SELECT *, make_timestamp(start_time * 1000) AS t FROM ({SONGPLAY_ROWS_SQL})),
c AS (SELECT count(DISTINCT song_id) AS songs, count(DISTINCT artist_id) AS artists FROM song_catalog),
m AS (SELECT year(t)::INT AS year, month(t)::INT AS month, count(DISTINCT song_id) AS sp, count(DISTINCT artist_id) AS ap FROM f GROUP BY 1, 2)
SELECT year, month, songs::BIGINT AS songs, sp::BIGINT AS songs_played, sp / songs::DOUBLE AS song_share, artists::BIGINT AS artists,
       ap::BIGINT AS artists_played, ap / nullif(artists, 0)::DOUBLE AS artist_share
FROM m, c
"""

ARTIST_LISTENER_OVERLAP_SQL = f"""
WITH l AS (SELECT DISTINCT artist_id, user_id FROM ({SONGPLAY_ROWS_SQL}) WHERE artist_id IS NOT NULL AND user_id <> ''),
n AS (SELECT artist_id, count(*)::BIGINT AS n FROM l GROUP BY artist_id),
p AS (SELECT t.rank AS top_rank, a.artist_id AS top_artist_id, b.artist_id, count(*)::BIGINT AS shared_listeners
      FROM ({TOP_ARTISTS_SQL}) t JOIN l a USING (artist_id) JOIN l b ON a.user_id = b.user_id AND a.artist_id <> b.artist_id GROUP BY 1, 2, 3)
SELECT top_rank, top_artist_id, p.artist_id, shared_listeners, x.n AS top_listeners, y.n AS artist_listeners
FROM p JOIN n x ON x.artist_id = top_artist_id JOIN n y ON y.artist_id = p.artist_id
"""

BUILD_USER_HISTORY_SQL = """
WITH v AS (
  SELECT user_id, updated_at::TIMESTAMPTZ AS since, {'l': level, 'f': first_name, 'n': last_name, 'g': gender} AS a FROM user_snapshot
  UNION ALL
  SELECT userId, make_timestamp(ts * 1000)::TIMESTAMPTZ, {'l': level, 'f': firstName, 'n': lastName, 'g': gender}
  FROM play_log WHERE page = 'NextSong' AND userId IS NOT NULL AND ts IS NOT NULL),
o AS (SELECT user_id, since, a FROM v QUALIFY row_number() OVER (
        PARTITION BY user_id, since ORDER BY a.l DESC NULLS LAST, a.f DESC NULLS LAST, a.n DESC NULLS LAST, a.g DESC NULLS LAST) = 1),
s AS (SELECT * FROM o QUALIFY a IS DISTINCT FROM lag(a) OVER (PARTITION BY user_id ORDER BY since)),
p AS (SELECT *, lead(since) OVER (PARTITION BY user_id ORDER BY since) AS until FROM s)
SELECT user_id, a.f AS first_name, a.n AS last_name, a.g AS gender, a.l AS level, since AS valid_from, until AS valid_to, until IS NULL AS is_current FROM p
"""


def song_skip_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.song_skip_rates(play_log(spark, tables_dir))


def peak_concurrent_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.peak_concurrent_plays(play_log(spark, tables_dir))


def session_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.session_length_distribution(play_log(spark, tables_dir))


def catalog_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Played share of the catalog per month; songs never played are stored in ``dimension_tables.unplayed_songs``."""
    songs = song_catalog(spark, tables_dir)
    played = listening.monthly_songs(play_log(spark, tables_dir), songs)
    tbl.create_namespaces(spark, ["dimension_tables"])
    tbl.overwrite_table(listening.unplayed_songs(played, songs), "dimension_tables.unplayed_songs")
    return listening.catalog_coverage(played, songs)


def artist_listener_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.artist_listener_overlap(play_log(spark, tables_dir), song_catalog(spark, tables_dir))


def attribute_plays_to_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.attribute_plays_to_songs(play_log(spark, tables_dir), song_catalog(spark, tables_dir))


def artist_payout_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.artist_payout_shares(play_log(spark, tables_dir), song_catalog(spark, tables_dir))


def build_user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every listener's past attributes with their periods as ``dimension_tables.user_history``."""
    versions = user_versions(read_table(spark, tables_dir, "user_snapshot"), play_log(spark, tables_dir))
    tbl.create_namespaces(spark, ["dimension_tables"])
    return tbl.overwrite_table(tbl.sorted_by(listening.user_history(versions), ["user_id", "valid_from"]), "dimension_tables.user_history")
