"""Edge cases of staging, matching, dimensions and keys, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions.calendar import calendar_columns, epoch_ms_to_timestamp
from starmart.operators import outlook, star
from starmart.operators.joins import join_on
from starmart.operators.staging import stage_events
from starmart.schemas import EVENT_COLUMNS, EVENT_SCHEMA, LOG_LINE_SCHEMA, SONG_SCHEMA
from starmart.sources.events import earliest_delivery

# (ts, hour, day, week, month, year, weekday) worked out with Python's datetime in UTC.
CALENDAR_CASES = [
    (0, 0, 1, 1, 1, 1970, 3),
    (-1, 23, 31, 1, 12, 1969, 2),
    (1541105830796, 20, 1, 44, 11, 2018, 3),
    (1541375999999, 23, 4, 44, 11, 2018, 6),
    (1541376000000, 0, 5, 45, 11, 2018, 0),
    (1546214400000, 0, 31, 1, 12, 2018, 0),
    (1609459200000, 0, 1, 53, 1, 2021, 4),
    (1709164800000, 0, 29, 9, 2, 2024, 3),
    (1710054000000, 7, 10, 10, 3, 2024, 6),
    (1798675200000, 0, 31, 53, 12, 2026, 3),
]


def test_calendar_fields_are_utc(spark):
    df = spark.createDataFrame([(c[0],) for c in CALENDAR_CASES] + [(None,)], "ts bigint")
    got = sorted((tuple(r) for r in df.select(*calendar_columns("ts")).collect()), key=lambda r: (r[0] is None, r[0] or 0))
    want = sorted(CALENDAR_CASES, key=lambda r: r[0]) + [(None,) * 7]
    assert got == want


def test_calendar_matches_python_datetime(spark):
    stamps = list(range(-86_400_000 * 3, 86_400_000 * 3, 3_599_999)) + [1_798_761_599_999, 1_767_225_600_000]
    df = spark.createDataFrame([(t,) for t in stamps], "ts bigint").select(*calendar_columns("ts"))
    for r in df.collect():
        d = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r.start_time)
        assert (r.hour, r.day, r.week, r.month, r.year, r.weekday) == (d.hour, d.day, d.isocalendar()[1], d.month, d.year, d.weekday())


def test_epoch_timestamp_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        out = []
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            out.append(spark.range(1).select(F.hour(epoch_ms_to_timestamp(F.lit(1541105830796)))).first()[0])
        assert out == [20, 20, 20]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def _event(page, song, ts=1_700_000_000_000, user="7", level="free", artist="A", length=200.0):
    row = dict.fromkeys(EVENT_COLUMNS)
    row.update(page=page, song=song, ts=ts, userId=user, level=level, artist=artist, length=length, auth="Logged In",
               itemInSession=0, method="PUT", sessionId=1, status=200)
    return tuple(row[c] for c in EVENT_COLUMNS)


def _songs(spark, rows):
    full = []
    for r in rows:
        d = dict.fromkeys([f.name for f in SONG_SCHEMA.fields])
        d.update(r)
        full.append(tuple(d[f.name] for f in SONG_SCHEMA.fields))
    return spark.createDataFrame(full, SONG_SCHEMA)


def test_only_exact_next_song_pages_are_plays(spark):
    log = spark.createDataFrame(
        [_event("NextSong", "x"), _event("nextsong", "x"), _event("NextSong ", "x"), _event(None, "x"), _event("Home", None)], EVENT_SCHEMA
    )
    staged = stage_events(log)
    assert staged.count() == 1
    assert staged.columns == EVENT_COLUMNS + ["start_time", "hour", "day", "week", "month", "year", "weekday"]


def test_fact_pairs_multiply_and_drop(spark):
    # Made-up catalog: one shared title, one repeated record, one record without an id.
    songs = _songs(spark, [
        {"song_id": "S1", "title": "T", "artist_id": "A1"},
        {"song_id": "S2", "title": "T", "artist_id": "A2"},
        {"song_id": "S3", "title": "U", "artist_id": "A3"},
        {"song_id": "S3", "title": "U", "artist_id": "A3"},
        {"song_id": None, "title": "V", "artist_id": "A4"},
    ])
    log = spark.createDataFrame([
        _event("NextSong", "T", user=None), _event("NextSong", "U", user=""), _event("NextSong", "V"),
        _event("NextSong", "W"), _event("NextSong", None), _event("NextSong", "T", ts=None), _event("NextSong", "t"),
    ], EVENT_SCHEMA)
    fact = star.build_songplays(log, songs)
    rows = fact.collect()
    assert len(rows) == 4
    assert sorted(r.song_id for r in rows) == ["S1", "S2", "S3", "S3"]
    assert len({r.songplay_id for r in rows}) == 4 and min(r.songplay_id for r in rows) >= 0
    assert {r.user_id for r in rows} == {None, ""}
    assert star.null_time_pairs(log, songs).count() == 2
    assert star.dim_songs(songs).count() == 3
    assert star.dim_artists(songs).count() == 4
    users = star.dim_users(log).collect()
    assert {u.user_id for u in users} == {"", "7"}


def test_strict_match_needs_artist_and_length(spark):
    songs = _songs(spark, [{"song_id": "S1", "title": "T", "artist_id": "A1", "artist_name": "Ann", "duration": 200.0}])
    log = spark.createDataFrame([
        _event("NextSong", "T", artist="Ann", length=200.0), _event("NextSong", "T", artist="Bob", length=200.0),
        _event("NextSong", "T", artist="Ann", length=201.0), _event("NextSong", "T", artist=None, length=200.0),
    ], EVENT_SCHEMA)
    assert star.songplay_rows(log, songs, star.STRICT_MATCH).count() == 1
    assert star.songplay_rows(log, songs).count() == 4


def test_fact_ids_are_unique_and_rows_do_not_depend_on_partitioning(spark, sf0001):
    from starmart.jobs.common import play_log, song_catalog

    log, songs = play_log(spark, sf0001), song_catalog(spark, sf0001)
    a = star.build_songplays(log.repartition(1), songs).collect()
    b = star.build_songplays(log.repartition(7, "sessionId"), songs.repartition(3), start=50).collect()
    rows = lambda found: sorted(str(tuple(r)[1:]) for r in found)
    assert rows(a) == rows(b)
    assert len({r.songplay_id for r in b}) == len(b) and min(r.songplay_id for r in b) >= 50


def test_join_on_one_very_common_key(spark):
    # Made-up skew: one key holds most left rows.
    left = spark.createDataFrame([("hot" if i % 3 else f"k{i % 17}", i) for i in range(3000)] + [(None, -1)], "k string, v int")
    right = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("k1", "c"), (None, "d")], "rk string, r string")
    assert join_on(left, right, ["k"], ["rk"]).count() == 2 * 2000 + sum(1 for i in range(3000) if i % 3 == 0 and i % 17 == 1)


def test_dimension_builders_keep_text_exactly(spark):
    log = spark.createDataFrame([_event("NextSong", "x", user="39", level="free"), _event("NextSong", "x", user="39", level="paid")], EVENT_SCHEMA)
    assert star.dim_users(log).count() == 2


@pytest.mark.parametrize("n", [1, 4])
def test_time_dim_one_row_per_millisecond(spark, n):
    log = spark.createDataFrame([_event("NextSong", "x", ts=5)] * n + [_event("NextSong", "x", ts=None)], EVENT_SCHEMA)
    assert star.dim_time(log).collect() == [(5, 0, 1, 1, 1, 1970, 3)]


@pytest.mark.parametrize("once", [lambda log: outlook.known_events(log)[0]])
def test_events_are_dealt_out_before_copies_are_dropped(spark, capsys, once):
    row = {"userId": "7", "ts": 5, "page": "NextSong", "level": "free", "log_file": "a.json"}  # made up for this test
    schema = EVENT_SCHEMA.simpleString()[len("struct<") : -1].replace(":", " ").replace(",", ", ") + ", log_file string, line_no int"
    log = spark.createDataFrame([row | {"line_no": n} for n in (1, 1, 2)], schema)
    assert sorted(r.line_no for r in once(log).collect()) == [1, 2]
    once(log).explain()
    above, _, below = capsys.readouterr().out.partition("Exchange")
    assert "Aggregate" in above and "Aggregate" not in below


def test_lines_are_dealt_out_before_the_earliest_is_taken(spark, capsys):
    earliest_delivery(spark.createDataFrame([], LOG_LINE_SCHEMA)).explain()
    above, _, below = capsys.readouterr().out.partition("Exchange")
    assert "Aggregate" in above and "Aggregate" not in below
