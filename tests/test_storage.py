"""Stored tables: loads beside each other, drops that last, added columns, erased rows, and files without a schema."""

from __future__ import annotations

import json
import uuid
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starmart.jobs import audience, ingest, star
from starmart.jobs.common import log_lines, play_log, read_table, song_catalog, song_files
from starmart.operators.audience import draw_panel
from starmart.operators.star import build_songplays
from starmart.plans.erasure import erase_rows
from starmart.plans.star_schema import StarWarehouse, append_star_schema, store_star_schema
from starmart.schemas import EVENT_SCHEMA, SONG_SCHEMA, SONGPLAYS, TIME
from starmart.sources import tables as tbl
from starmart.sources.events import parse_log_lines
from tests.helpers import rows_of


def name_() -> str:
    return f"storage_{uuid.uuid4().hex[:8]}.things"


def test_loads_at_once_keep_all_rows(spark):
    name = name_()
    tbl.overwrite_table(spark.range(10), name)
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda i: tbl.append_table(spark.range(100 * i, 100 * i + 10), name) if i % 2 else tbl.overwrite_table(spark.range(i), f"{name}_{i}"), range(1, 13)))
    assert tbl.open_tables(spark, [name]) == [name]
    assert sorted(r.id for r in spark.table(name).collect()) == sorted([*range(10), *(100 * i + j for i in range(1, 13, 2) for j in range(10))])
    assert [spark.table(f"{name}_{i}").count() for i in range(2, 13, 2)] == [2, 4, 6, 8, 10, 12]


def test_bucketed_writes_spread_a_large_part(spark):
    plays = spark.range(0, 300_000, 1, 1).selectExpr("id AS songplay_id", "id AS start_time", "string(xxhash64(id)) AS user_id", "'free' AS level", "string(xxhash64(id, 1)) AS song_id", "'A' AS artist_id", "1 AS session_id", "'' AS location", "'' AS user_agent")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        version = tbl.write_spec_version(plays, SONGPLAYS, name_())
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    stored = tbl.read_version(spark, version)
    assert stored.count() == 300_000
    assert len({Path(f).name.split("-")[1] for f in stored.inputFiles()}) > 1  # tasks that wrote


def test_plays_are_not_sorted_on_their_way_to_the_fact(spark):
    log = spark.createDataFrame([("NextSong", "A", 5, "1", "free", 1, "x", "y")] * 3, "page string, song string, ts bigint, userId string, level string, sessionId int, location string, userAgent string")
    songs = spark.createDataFrame([("A", "S1", "R1"), ("A", "S2", "R1"), (None, "S3", "R2")], "title string, song_id string, artist_id string")
    fact = tbl.evened_out(build_songplays(log, songs), "user_id", "start_time")
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan and "RoundRobin" not in plan  # the last sorts rows before it deals them out
    assert Counter(r["song_id"] for r in fact.collect()) == {"S1": 3, "S2": 3}


def test_arrived_lines_are_parsed_once_for_all_tables(spark):
    wh, songs = StarWarehouse("once_"), spark.createDataFrame([("A", "S1", "R1")], "title string, song_id string, artist_id string")
    catalog = songs.select(*[F.col(f.name) if f.name in songs.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SONG_SCHEMA.fields])
    events = lambda *times: spark.createDataFrame([{"page": "NextSong", "song": "A", "ts": t, "userId": "1", "level": "free"} for t in times], EVENT_SCHEMA)
    store_star_schema(spark, events(1, 2), catalog, wh)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    added = append_star_schema(spark, events(3, 4, 5).mapInPandas(counted, EVENT_SCHEMA), catalog, wh)
    assert added.count() == 3 and spark.table(wh.name(SONGPLAYS)).count() == 5 and spark.table(wh.name(TIME)).count() == 5
    assert read.value == 3
    assert not [p for p in Path(tbl.warehouse_dir(spark).removeprefix("file:")).glob("*.arrived_plays/*") if "once_" in str(p)]


def test_dropped_tables_stay_away(spark):
    name = name_()
    namespace = name.partition(".")[0]
    tbl.overwrite_table(spark.range(3), name)
    tbl.drop_namespaces(spark, [namespace])
    assert tbl.open_tables(spark, [name]) == [] and not tbl.table_exists(spark, name)
    tbl.overwrite_table(spark.range(4), name)
    assert spark.table(name).count() == 4


def test_erasing_writes_only_folders_with_such_rows(spark):
    name = name_()
    tbl.overwrite_table(spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("", 4)], "who string, n int"), name)
    tbl.append_table(spark.createDataFrame([(5, "c")], "n int, who string"), name)
    before = tbl.stored_tables(spark, [name])[name]["folders"]
    gone = spark.createDataFrame([("b",), ("b",), ("x",)], "id string")
    report, left = erase_rows(spark, {name: "who"}, gone)
    assert [tuple(r) for r in report.collect()] == [(name, 5, 1, 4)] and left == []
    assert sorted(r.n for r in spark.table(name).collect()) == [1, 3, 4, 5]
    after = tbl.stored_tables(spark, [name])[name]["folders"]
    assert before[1] in after and before[0] not in after and not Path(before[0].removeprefix("file:")).exists()
    assert [tuple(r) for r in erase_rows(spark, {name: "who"}, gone)[0].collect()] == [(name, 4, 0, 4)]


def test_erased_listeners_are_nowhere(spark, sf0001):
    report = {r.table_name: r for r in star.erase_cancelled_listeners(spark, sf0001).collect()}
    assert set(report) == {"staged_events", "songplays", "users", "user_snapshot"}
    assert all(r.rows_before == r.rows_erased + r.rows_after for r in report.values()) and report["staged_events"].rows_erased > 0
    gone = {r.userId for r in play_log(spark, sf0001).where("page = 'Cancellation Confirmation' AND ts IS NOT NULL").collect()} - {None, ""}
    for table, key in (("staging_tables.staging_events_table", "userId"), ("fact_tables.songplays", "user_id"), ("dimension_tables.users", "user_id"), ("dimension_tables.user_snapshot", "user_id")):
        every = spark.read.option("recursiveFileLookup", "true").parquet(f"{tbl.warehouse_dir(spark)}/erasure_{table}")
        assert every.where(F.col(key).isin(list(gone))).count() == 0 < every.count()


def test_extended_fact(spark, sf0001):
    got = star.extend_songplays(spark, sf0001)
    log, songs, lines = play_log(spark, sf0001), song_catalog(spark, sf0001), log_lines(spark, sf0001)
    old = star.star.songplay_rows(log, songs).withColumn("ab_variant", F.lit(None).cast("string"))
    new = star.star.songplay_rows(parse_log_lines(lines, {"ab_variant": "abVariant"}), songs, extra=["ab_variant"])
    assert rows_of(got.drop("songplay_id")) == rows_of(old.unionByName(new))
    assert got.where("ab_variant IS NOT NULL").count() > 0 and got.select("songplay_id").distinct().count() == got.count()


def test_json_strings_only(spark):
    # Made-up lines: the key holds text, a number, null or nothing.
    rows = [("f", i, 1, json.dumps({"page": "Home"} | extra)) for i, extra in enumerate([{"v": "A"}, {"v": 3}, {"v": None}, {}, {"V": "B"}])]
    lines = spark.createDataFrame(rows, "log_file string, line_no int, n int, line string").withColumn("arrived_at", F.timestamp_seconds("n")).drop("n")
    assert {r.line_no: r.v for r in parse_log_lines(lines, {"v": "v"}).collect()} == {0: "A", 1: None, 2: None, 3: None, 4: None}


def test_unreadable_song_text_is_kept(spark, tmp_path):
    # Made-up bodies: one breaks off in its second record.
    bodies = [("a", '{"title": "x"}\n{"title": '), ("b", '{"title": "y"}')]
    spark.createDataFrame(bodies, "path string, body string").select("path", F.current_timestamp().alias("modified"), F.col("body").cast("binary").alias("body")).write.parquet(f"{tmp_path}/song_files.parquet")
    assert {(r.path, r.title) for r in star.load_song_catalog(spark, str(tmp_path)).collect()} == {("a", "x"), ("b", "y")}
    assert [tuple(r) for r in spark.table("staging_tables.unread_song_text").collect()] == [("a", '{"title": ')]


def test_panel_is_fair_and_repeatable(spark):
    people = spark.createDataFrame([(f"u{i}", "free", i + 1) for i in range(5)] + [("p", "paid", 9)], "user_id string, level string, plays long")
    first = Counter()
    for seed in range(60):
        panel = draw_panel(people, 3, seed)
        rows = panel.collect()
        assert sorted(r.draw for r in rows if r.level == "free") == [1, 2, 3] and len({r.user_id for r in rows}) == 4
        first.update(r.user_id for r in rows if r.level == "free" and r.draw == 1)
    assert rows_of(draw_panel(people.repartition(3), 3, 7)) == rows_of(draw_panel(people, 3, 7))
    for i in range(5):
        p = (i + 1) / 15
        assert abs(first[f"u{i}"] - 60 * p) <= 4 * (60 * p * (1 - p)) ** 0.5


def test_rolling_listeners_are_near_exact_counts(spark, sf001):
    plays = play_log(spark, sf001).select("page", "ts", "userId").unionByName(parse_log_lines(log_lines(spark, sf001)).select("page", "ts", "userId"))
    days = defaultdict(set)
    for r in plays.where("page = 'NextSong' AND ts IS NOT NULL AND userId != ''").select((F.col("ts") / 86_400_000).cast("long").alias("d"), "userId").distinct().collect():
        days[r.d].add(r.userId)
    found = audience.rolling_active_listeners(spark, sf001).withColumn("d", F.unix_date("day")).collect()
    assert len(found) == 2 * len(days)
    for r in found:
        window = lambda last: set().union(*(days.get(last - i, set()) for i in range(r.days)))
        now, before = window(r.d), window(r.d - r.days)
        for got, exact in ((r.active_est, now), (r.won_est, now - before), (r.kept_est, now & before), (r.lost_est, before - now)):
            assert abs(got - len(exact)) <= 0.05 * len(now | before)


@pytest.mark.parametrize("job", [star.reset_star_schema, star.reload_star_schema, star.append_star_schema, ingest.resume_log_ingest, ingest.union_event_sources, star.preview_outputs])
def test_jobs_can_run_again(spark, sf0001, job):
    once = job(spark, sf0001).drop("songplay_id")
    assert once.count() > 0 and rows_of(once) == rows_of(job(spark, sf0001).drop("songplay_id"))
