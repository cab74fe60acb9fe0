"""Table lifecycle: repeatable overwrite, append, rejection, merges, resumable ingest, export."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from starmart.jobs.common import log_lines, play_log, read_table, song_catalog
from starmart.operators import star
from starmart.plans import ingest
from starmart.plans.star_schema import StarWarehouse, append_star_schema, build_star_schema
from starmart.schemas import TIME
from starmart.sources import events as ev
from starmart.sources import tables as tbl
from tests.helpers import rows_of


def _wh():
    return StarWarehouse(prefix=f"t{uuid.uuid4().hex[:8]}_")


def _snapshot(spark, wh):
    return {s: rows_of(spark.table(f"{wh.prefix}{n}")) for s, n in [
        ("songplays", "fact_tables.songplays"), ("users", "dimension_tables.users"), ("songs", "dimension_tables.songs"),
        ("artists", "dimension_tables.artists"), ("time", "dimension_tables.time")]}


def test_overwrite_is_repeatable_and_layout_declared(spark, sf0001):
    wh = _wh()
    log, songs = play_log(spark, sf0001), song_catalog(spark, sf0001)
    c1, _ = build_star_schema(spark, log, songs, wh)
    first = _snapshot(spark, wh)
    c2, repeats = build_star_schema(spark, log, songs, wh)
    assert rows_of(c1) == rows_of(c2)
    assert _snapshot(spark, wh) == first
    assert set(repeats.columns) == {"table_name", "key_value", "rows"}
    assert repeats.where("rows < 2").count() == 0
    desc = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {wh.prefix}fact_tables.songplays").collect()}
    assert "user_id" in desc.get("Bucket Columns", "") and "start_time" in desc.get("Sort Columns", "")
    assert spark.catalog.tableExists(f"{wh.prefix}staging_tables.staging_events_table")


def test_append_continues_ids(spark, sf0001):
    wh = _wh()
    log, songs = play_log(spark, sf0001), song_catalog(spark, sf0001)
    build_star_schema(spark, log, songs, wh)
    old = spark.table(f"{wh.prefix}fact_tables.songplays").collect()
    users_before = spark.table(f"{wh.prefix}dimension_tables.users").count()
    new = ev.parse_log_lines(log_lines(spark, sf0001))
    added = append_star_schema(spark, new, songs, wh).collect()
    assert len(added) == star.songplay_rows(new, songs).count()
    assert min(r.songplay_id for r in added) > max(r.songplay_id for r in old)
    after = spark.table(f"{wh.prefix}fact_tables.songplays").collect()
    assert len(after) == len(old) + len(added)
    assert spark.table(f"{wh.prefix}dimension_tables.users").count() == users_before + star.dim_users(new).count()


def test_resume_is_exactly_once(spark, sf0001):
    lines, ledger = log_lines(spark, sf0001), read_table(spark, sf0001, "ingest_ledger")
    name = f"staging_tables.t{uuid.uuid4().hex[:8]}"
    committed = {r.log_file for r in ledger.where("status = 'committed'").collect()}
    expected = rows_of(ev.parse_log_lines(lines.where(~F.col("log_file").isin(list(committed)))).drop("arrived_at"))
    assert rows_of(ingest.resume_ingest(spark, lines, ledger, name)) == expected
    stored = spark.table(f"{name}_events").count()
    assert rows_of(ingest.resume_ingest(spark, lines, ledger, name)) == expected
    assert spark.table(f"{name}_events").count() == stored == len(expected)


def test_resume_after_a_stop(spark, sf0001, monkeypatch):
    lines, ledger = log_lines(spark, sf0001), read_table(spark, sf0001, "ingest_ledger")
    name = f"staging_tables.t{uuid.uuid4().hex[:8]}"
    publish, calls = tbl.publish, []

    def stops(session, versions):
        calls.append(1)
        if len(calls) == 3:  # rows are written, but not published
            raise InterruptedError
        publish(session, versions)

    monkeypatch.setattr(tbl, "publish", stops)
    with pytest.raises(InterruptedError):
        ingest.resume_ingest(spark, lines, ledger, name)
    rows = ingest.resume_ingest(spark, lines, ledger, name)
    assert rows.count() == rows.select("log_file", "line_no").distinct().count() > 0
    statuses = {(r.log_file, r.status): r["count"] for r in spark.table(f"{name}_ledger").groupBy("log_file", "status").count().collect()}
    assert {n for (_, status), n in statuses.items() if status == "started"} == {2}
    assert {n for (_, status), n in statuses.items() if status == "committed"} == {1}


def test_time_merge_in_place(spark, sf0001):
    name = f"t{uuid.uuid4().hex[:8]}_time"
    tbl.write_spec(star.dim_time(play_log(spark, sf0001)), TIME, name)
    new = ev.parse_log_lines(log_lines(spark, sf0001))
    a = ingest.merge_time_dim(spark, name, new).count()
    b = ingest.merge_time_dim(spark, name, new).count()
    assert a == b == spark.table(name).select("start_time").distinct().count()


def test_export_replaces_only_written_months(spark, sf0001, tmp_path):
    fact = star.build_songplays(play_log(spark, sf0001), song_catalog(spark, sf0001))
    path = str(tmp_path / "export")
    full = {(r.year, r.month): r.rows for r in ingest.export_by_month(fact, path).collect()}
    t = F.timestamp_add("MILLISECOND", F.col("start_time"), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    one = fact.where(F.month(t) == 10).limit(5)
    again = {(r.year, r.month): r.rows for r in ingest.export_by_month(one, path).collect()}
    assert again[(2026, 10)] == 5
    assert {k: v for k, v in again.items() if k != (2026, 10)} == {k: v for k, v in full.items() if k != (2026, 10)}


def test_load_from_file_trees(spark, tmp_path):
    import json as _json

    # Made-up log and song files in nested folders.
    logs = tmp_path / "log_data" / "2026" / "11"
    logs.mkdir(parents=True)
    events = [
        {"page": "NextSong", "song": "Tune", "ts": 1_790_000_000_000, "userId": 5, "level": "free", "sessionId": 1},
        {"page": "NextSong", "song": "Tune", "ts": 1_790_000_100_000, "userId": "6", "level": "paid", "sessionId": 2},
        {"page": "Home", "ts": 1_790_000_200_000, "userId": "6", "level": "paid", "sessionId": 2},
    ]
    (logs / "2026-11-01-events.json").write_text("\n".join(_json.dumps(e) for e in events) + "\n")
    songs = tmp_path / "song_data" / "A" / "B"
    songs.mkdir(parents=True)
    (songs / "TR1.json").write_text('{"song_id": "S1", "title": "Tune", "artist_id": "A1", "year": 0, "duration": 1.0}')
    wh = _wh()
    from starmart.plans.star_schema import load_star_schema

    counts = {r.table_name: r.row_count for r in load_star_schema(spark, str(tmp_path / "log_data"), str(tmp_path / "song_data"), wh=wh).collect()}
    assert counts == {"songplays": 2, "users": 2, "songs": 1, "artists": 1, "time": 2}
    added = load_star_schema(spark, str(tmp_path / "log_data"), str(tmp_path / "song_data"), mode="append", wh=wh).collect()
    assert sorted(r.songplay_id for r in added) == [2, 3]


def test_star_report_matches_weekday_report(spark, sf001):
    from starmart.jobs import star as star_jobs
    from starmart.operators.reports import RepeatedKey, star_report

    log, songs = play_log(spark, sf001), song_catalog(spark, sf001)
    fact = star.build_songplays(log, songs)
    time_dim = star.dim_time(log).select("start_time", "weekday")
    got = star_report(fact, {"time": (time_dim, "start_time")}, ["weekday", "level"])
    assert rows_of(got) == rows_of(star_jobs.plays_by_weekday_level(spark, sf001))
    with pytest.raises(RepeatedKey):
        star_report(fact, {"users": (star.dim_users(log), "user_id")}, ["gender"])


def test_reset_leaves_empty_tables_and_older_files(spark, sf0001):
    prefix = f"t{uuid.uuid4().hex[:8]}_"
    wh = StarWarehouse(prefix=prefix)
    build_star_schema(spark, play_log(spark, sf0001), song_catalog(spark, sf0001), wh)
    earlier = spark.table(wh.name(TIME))
    rows = earlier.count()
    tbl.drop_namespaces(spark, wh.namespaces())
    tbl.reset_star_schema(spark, prefix=prefix)
    assert spark.table(wh.name(TIME)).count() == 0 and spark.table(wh.name(TIME)).columns == TIME.columns
    assert earlier.count() == rows > 0
