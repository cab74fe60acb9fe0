"""Jobs that stage the sources and build, check and preview the star schema.

The ``*_SQL`` constants state the same results in plain SQL over the input tables (DuckDB
dialect); the tests compare each job with its statement.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.common import log_lines, play_log, read_table, song_catalog, song_catalog_with_path, song_files
from starmart.functions.calendar import epoch_ms_to_timestamp
from starmart.operators import checks, dependencies, star
from starmart.operators.joins import join_on
from starmart.operators.reports import churned_users
from starmart.operators.staging import stage_events as _stage_events
from starmart.plans.star_schema import OUTPUTS, PK_COLUMNS, StarWarehouse, append_star_schema as _append, build_star_schema as _build, store_star_schema
from starmart.plans.erasure import erase_rows
from starmart.schemas import ARTISTS, EVENT_COLUMNS, SONG_COLUMNS, SONGPLAYS, SONGS, STAGED_EVENTS, STAGED_SONGS, TIME, USERS, TableSpec
from starmart.sources import tables as tbl
from starmart.sources.events import parse_log_lines as _parse_lines
from starmart.sources.songs import song_records, split_bodies, typed_records

WAREHOUSE = StarWarehouse()

# UTC wall-clock time of the epoch-millisecond column ts, and its calendar fields.
_T = "make_timestamp(ts * 1000)"
CALENDAR_SQL_COLUMNS = (
    f"ts AS start_time, hour({_T})::INT AS hour, day({_T})::INT AS day, week({_T})::INT AS week, "
    f"month({_T})::INT AS month, year({_T})::INT AS year, (isodow({_T}) - 1)::INT AS weekday"
)
EVENT_SQL_COLUMNS = (
    "artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page, "
    "registration, sessionId, song, status, ts, userAgent, userId"
)

STAGED_EVENTS_SQL = f"SELECT {EVENT_SQL_COLUMNS}, {CALENDAR_SQL_COLUMNS} FROM play_log WHERE page = 'NextSong'"

SONGPLAY_ROWS_SQL = """
SELECT p.ts AS start_time, p.userId AS user_id, p.level, s.song_id, s.artist_id, p.sessionId AS session_id,
       p.location, p.userAgent AS user_agent
FROM play_log p JOIN song_catalog s ON p.song = s.title
WHERE p.page = 'NextSong' AND s.song_id IS NOT NULL AND p.ts IS NOT NULL
"""

USERS_DIM_SQL = """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM play_log WHERE page = 'NextSong' AND userId IS NOT NULL
"""

SONGS_DIM_SQL = """
SELECT DISTINCT song_id, title, artist_id, year::INT AS year, duration::DOUBLE AS duration
FROM song_catalog WHERE song_id IS NOT NULL
"""

ARTISTS_DIM_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude::DOUBLE AS latitude, artist_longitude::DOUBLE AS longitude
FROM song_catalog WHERE artist_id IS NOT NULL
"""

TIME_DIM_SQL = f"""
SELECT {CALENDAR_SQL_COLUMNS}
FROM (SELECT DISTINCT ts FROM play_log WHERE page = 'NextSong' AND ts IS NOT NULL)
"""

STAR_SCHEMA_COUNTS_SQL = f"""
SELECT 'songplays' AS table_name, count(*)::BIGINT AS row_count FROM ({SONGPLAY_ROWS_SQL})
UNION ALL SELECT 'users', count(*)::BIGINT FROM ({USERS_DIM_SQL})
UNION ALL SELECT 'songs', count(*)::BIGINT FROM ({SONGS_DIM_SQL})
UNION ALL SELECT 'artists', count(*)::BIGINT FROM ({ARTISTS_DIM_SQL})
UNION ALL SELECT 'time', count(*)::BIGINT FROM ({TIME_DIM_SQL})
"""

PLAYS_BY_WEEKDAY_LEVEL_SQL = f"""
SELECT (isodow(make_timestamp(start_time * 1000)) - 1)::INT AS weekday, level,
       count(*)::BIGINT AS plays, count(DISTINCT user_id)::BIGINT AS listeners
FROM ({SONGPLAY_ROWS_SQL}) GROUP BY 1, 2
"""

CHECK_NOT_NULL_SQL = """
WITH pairs AS (
  SELECT p.ts FROM play_log p JOIN song_catalog s ON p.song = s.title
  WHERE p.page = 'NextSong' AND s.song_id IS NOT NULL
)
SELECT 'songplays' AS table_name, 'songplay_id' AS column_name, 0::BIGINT AS null_rows
UNION ALL SELECT 'songplays', 'start_time', count(*) FILTER (WHERE ts IS NULL)::BIGINT FROM pairs
UNION ALL SELECT 'users', 'user_id', 0::BIGINT
UNION ALL SELECT 'songs', 'song_id', 0::BIGINT
UNION ALL SELECT 'artists', 'artist_id', 0::BIGINT
UNION ALL SELECT 'time', 'start_time', 0::BIGINT
"""

CHECK_PRIMARY_KEY_SQL = f"""
SELECT 'users' AS table_name, user_id AS key_value, count(*)::BIGINT AS rows FROM ({USERS_DIM_SQL}) GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'songs', song_id, count(*)::BIGINT FROM ({SONGS_DIM_SQL}) GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'artists', artist_id, count(*)::BIGINT FROM ({ARTISTS_DIM_SQL}) GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'time', start_time::VARCHAR, count(*)::BIGINT FROM ({TIME_DIM_SQL}) GROUP BY 2 HAVING count(*) > 1
"""

CHECK_ROW_COUNTS_SQL = f"""
WITH c AS (
  SELECT 'staged_events' AS table_name, (SELECT count(*) FROM play_log WHERE page = 'NextSong')::BIGINT AS row_count,
         (SELECT count(*) FROM play_log WHERE page = 'NextSong')::BIGINT AS expected
  UNION ALL SELECT 'staged_songs', (SELECT count(*) FROM song_catalog)::BIGINT, (SELECT count(*) FROM song_catalog)::BIGINT
  UNION ALL SELECT 'songplays', (SELECT count(*) FROM ({SONGPLAY_ROWS_SQL}))::BIGINT,
         (SELECT coalesce(sum(p.n * s.n), 0) FROM
            (SELECT song, count(*) AS n FROM play_log WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY song) p
            JOIN (SELECT title, count(*) AS n FROM song_catalog WHERE song_id IS NOT NULL GROUP BY title) s ON p.song = s.title)::BIGINT
  UNION ALL SELECT 'users', (SELECT count(*) FROM ({USERS_DIM_SQL}))::BIGINT, NULL::BIGINT
  UNION ALL SELECT 'songs', (SELECT count(*) FROM ({SONGS_DIM_SQL}))::BIGINT, NULL::BIGINT
  UNION ALL SELECT 'artists', (SELECT count(*) FROM ({ARTISTS_DIM_SQL}))::BIGINT, NULL::BIGINT
  UNION ALL SELECT 'time', (SELECT count(*) FROM ({TIME_DIM_SQL}))::BIGINT, NULL::BIGINT
)
SELECT table_name, row_count, expected,
       CASE WHEN expected IS NULL THEN row_count > 0 ELSE row_count = expected END AS passed
FROM c
"""


def stage_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged events: plays of the activity log with start time and UTC calendar fields.

    Writes the staged events table and returns it read back.
    """
    return _write_and_read(spark, _stage_events(play_log(spark, tables_dir)), STAGED_EVENTS)


def load_song_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged songs parsed from every delivered song file, invalid UTF-8 repaired.

    Bodies are parsed once, into a table of records with their file path, which is returned. The staged songs table gets their ten
    catalog fields, and what no JSON value could be read from goes to a quarantine with its path. All three change at once.
    """
    read = lambda version: tbl.read_version(spark, version)
    staging = f"{WAREHOUSE.prefix}{STAGED_SONGS.namespace}"
    parsed = read(tbl.write_version(split_bodies(song_files(spark, tables_dir).select("path", "body")), f"{staging}.song_file_texts"))
    records = tbl.write_version(typed_records(parsed.drop("unread")), f"{staging}.song_file_records")
    unread = tbl.write_version(parsed.where("unread != ''").select("path", "unread"), f"{staging}.unread_song_text")
    tbl.publish(spark, [records, unread, tbl.write_spec_version(read(records), STAGED_SONGS, WAREHOUSE.name(STAGED_SONGS))])
    return read(records)


def _write_and_read(spark: SparkSession, df: DataFrame, spec) -> DataFrame:
    tbl.create_namespaces(spark, WAREHOUSE.namespaces())
    return tbl.write_spec(df, spec, WAREHOUSE.name(spec))


def build_songplays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The songplays fact, written bucketed by user and sorted by time.

    Matched plays whose time is NULL are left out; they are reported by ``check_not_null``.
    """
    log, songs = play_log(spark, tables_dir), song_catalog(spark, tables_dir)
    fact = star.build_songplays(log, songs)
    stored = _write_and_read(spark, fact, SONGPLAYS)
    dropped = star.null_time_pairs(log, songs).drop("start_time")
    tbl.overwrite_table(dropped, f"{WAREHOUSE.prefix}staging_tables.songplays_null_time")
    return stored


def strict_match_songplays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact built with the stricter match on title, artist name and length."""
    return star.build_songplays(
        play_log(spark, tables_dir), song_catalog(spark, tables_dir), match=star.STRICT_MATCH
    )


def build_users_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _write_and_read(spark, star.dim_users(play_log(spark, tables_dir)), USERS)


def build_songs_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _write_and_read(spark, star.dim_songs(song_catalog(spark, tables_dir)), SONGS)


def build_artists_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _write_and_read(spark, star.dim_artists(song_catalog(spark, tables_dir)), ARTISTS)


def build_time_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _write_and_read(spark, star.dim_time(play_log(spark, tables_dir)), TIME)


def build_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end overwrite load; returns the stored row count of each of the five tables."""
    counts, _repeats = _build(spark, play_log(spark, tables_dir), song_catalog(spark, tables_dir), WAREHOUSE)
    return counts


def reset_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the star schema, then replace every table by an empty typed one; returns the rows before and after."""
    _, before, _ = store_star_schema(spark, play_log(spark, tables_dir), song_catalog(spark, tables_dir), WAREHOUSE)
    after = tbl.reset_star_schema(spark, prefix=WAREHOUSE.prefix)
    rows = [(WAREHOUSE.name(s), len(df.columns), before[s], df.count()) for s, df in after.items()]
    return spark.createDataFrame(rows, "table_name string, column_count int, rows_before bigint, rows_after bigint")


def reload_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the star schema, load it again with newly delivered files, and count the rows added and removed per table.

    The songs of the second load are the newest version of each delivered
    file, and the catalog rows of all other files. Surrogate keys are not compared.
    """
    log, catalog = play_log(spark, tables_dir), song_catalog_with_path(spark, tables_dir)
    before, _, _ = store_star_schema(spark, log, catalog.select(*SONG_COLUMNS), WAREHOUSE)  # each load has its own files
    files = song_files(spark, tables_dir)
    newest = files.groupBy("path").agg(F.max_by("body", "modified").alias("body"))
    others = catalog.join(files.select(F.col("path").alias("source_path")), "source_path", "left_anti")
    songs = song_records(newest).select(*SONG_COLUMNS).unionByName(others.select(*SONG_COLUMNS))
    events = log.select(*EVENT_COLUMNS).unionByName(_parse_lines(log_lines(spark, tables_dir)).select(*EVENT_COLUMNS))
    after, _, _ = store_star_schema(spark, events, songs, WAREHOUSE)

    def compared(spec: TableSpec) -> DataFrame:
        columns = [c for c in spec.columns if c != "songplay_id"]
        side = lambda df, name: df.select(*columns, F.lit(int(name == "old")).alias("old"), F.lit(int(name == "new")).alias("new"))
        both = side(before[spec], "old").unionByName(side(after[spec], "new")).repartition(*columns)  # few rows of one file are equal
        copies = both.groupBy(*columns).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
        total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
        more = F.greatest(F.col("new") - F.col("old"), F.lit(0))
        less = F.greatest(F.col("old") - F.col("new"), F.lit(0))
        return copies.agg(total(F.col("old")).alias("rows_before"), total(F.col("new")).alias("rows_after"), total(more).alias("added"), total(less).alias("removed")).select(F.lit(spec.name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, map(compared, OUTPUTS))


def plays_by_weekday_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and distinct listeners per UTC weekday and subscription level over the fact.

    The fact rows are never materialised: each play carries the number of catalog songs that
    share its title (a many-to-one join on the aggregated catalog), plays are pre-aggregated per
    (weekday, level, user), and the multiplicities are summed.
    """
    plays = play_log(spark, tables_dir).where((F.col("page") == "NextSong") & F.col("ts").isNotNull())
    titles = (
        song_catalog(spark, tables_dir)
        .where(F.col("song_id").isNotNull() & F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("songs"))
    )
    per_user = plays.groupBy(
        F.weekday(epoch_ms_to_timestamp("ts")).alias("weekday"), "level", F.col("userId").alias("user_id"), F.col("song")
    ).agg(F.count(F.lit(1)).alias("n"))
    matched = join_on(per_user, titles, ["song"], ["title"])
    return matched.groupBy("weekday", "level").agg(
        F.sum(F.col("n") * F.col("songs")).cast("bigint").alias("plays"),
        F.countDistinct("user_id").cast("bigint").alias("listeners"),
    )


def _dims(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    log, songs = play_log(spark, tables_dir), song_catalog(spark, tables_dir)
    return {
        "users": star.dim_users(log),
        "songs": star.dim_songs(songs),
        "artists": star.dim_artists(songs),
        "time": star.dim_time(log),
    }


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts in the declared NOT NULL columns, with NULL-time plays kept in the fact."""
    log, songs = play_log(spark, tables_dir), song_catalog(spark, tables_dir)
    fact = star.number_rows(star.songplay_rows(log, songs, keep_null_time=True))
    tables = {"songplays": fact, **_dims(spark, tables_dir)}
    return checks.check_not_null(tables, {s.name: list(s.required) for s in OUTPUTS})


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension keys held by two or more rows."""
    return checks.check_primary_key(_dims(spark, tables_dir), PK_COLUMNS)


def explain_repeated_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns determine which in the dimensions; ``dimension_tables.repeated_keys`` gets the columns in which rows of one key differ."""
    dims = _dims(spark, tables_dir)
    repeated = [dependencies.repeated_key_columns(dims[n], key).select(F.lit(n).alias("table_name"), "*") for n, key in PK_COLUMNS.items()]
    tbl.create_namespaces(spark, ["dimension_tables"])
    tbl.overwrite_table(reduce(DataFrame.unionByName, repeated), "dimension_tables.repeated_keys")
    return dependencies.explain_columns(spark, dims)


def check_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the staged and output tables against their expected relations."""
    log, songs = play_log(spark, tables_dir), song_catalog(spark, tables_dir)
    staged = _stage_events(log)
    fact = star.songplay_rows(log, songs)
    plays_per_title = log.where((F.col("page") == "NextSong") & F.col("ts").isNotNull()).groupBy("song").agg(F.count(F.lit(1)).alias("p"))
    songs_per_title = songs.where(F.col("song_id").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("s"))
    expected_pairs = plays_per_title.join(songs_per_title, plays_per_title.song == songs_per_title.title).agg(
        F.coalesce(F.sum(F.col("p") * F.col("s")), F.lit(0)).alias("e")
    )
    actual = {"staged_events": staged, "staged_songs": songs, "songplays": fact, **_dims(spark, tables_dir)}
    expected = {
        "staged_events": log.where(F.col("page") == "NextSong").agg(F.count(F.lit(1))),
        "staged_songs": songs.agg(F.count(F.lit(1))),
        "songplays": expected_pairs,
    }
    return checks.check_row_counts(spark, actual, expected)


def preview_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five sample rows of each dimension, in ascending order of all columns."""
    dims = _dims(spark, tables_dir)
    specs = {"users": USERS, "songs": SONGS, "artists": ARTISTS, "time": TIME}
    parts = [checks.preview(tbl.conform(dims[n], specs[n]), 5, n) for n in ("users", "songs", "artists", "time")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def append_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the star schema from the activity log, then append the newly arrived log lines; returns the fact rows added.

    Works in namespaces of its own, so that it can run beside other loads.
    """
    wh, songs = StarWarehouse("appended_"), song_catalog(spark, tables_dir)
    _build(spark, play_log(spark, tables_dir), songs, wh)
    return _append(spark, _parse_lines(log_lines(spark, tables_dir)), songs, wh)


def extend_songplays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append newly arrived plays to the stored fact, which gains the column ab_variant that only newer log files carry.

    Returns the whole fact afterwards. Works in namespaces of its own, so that it can run beside other loads.
    """
    wh, songs = StarWarehouse("extended_"), song_catalog(spark, tables_dir)
    store_star_schema(spark, play_log(spark, tables_dir), songs, wh)
    new = _parse_lines(log_lines(spark, tables_dir), texts={"ab_variant": "abVariant"})
    _append(spark, new, songs, wh, extra={"ab_variant": F.col("ab_variant")})
    fact = tbl.stored_tables(spark, [wh.name(SONGPLAYS)])[wh.name(SONGPLAYS)]
    return tbl.read_folders(spark, fact["folders"], fact["columns"])


def erase_cancelled_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase the listeners who cancelled from all stored tables with personal data; returns the rows before, erased and after.

    Works in namespaces of its own, so that it can run beside other loads.
    """
    wh = StarWarehouse("erasure_")
    store_star_schema(spark, play_log(spark, tables_dir), song_catalog(spark, tables_dir), wh)
    snapshot = f"{wh.prefix}{USERS.namespace}.user_snapshot"
    tbl.overwrite_table(read_table(spark, tables_dir, "user_snapshot"), snapshot)
    called = {wh.name(STAGED_EVENTS): "staged_events", wh.name(SONGPLAYS): "songplays", wh.name(USERS): "users", snapshot: "user_snapshot"}
    keys = {name: "userId" if name == wh.name(STAGED_EVENTS) else "user_id" for name in called}
    cancelled = churned_users(play_log(spark, tables_dir)).select("user_id")
    report, _ = erase_rows(spark, keys, cancelled)
    names = F.create_map(*[F.lit(x) for pair in called.items() for x in pair])
    return report.withColumn("table_name", names[F.col("table_name")])
