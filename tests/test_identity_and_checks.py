"""Column dependencies, duplicate songs, payout shares, key sets of raw records, checked file loads and weekly outlooks."""

from __future__ import annotations

import datetime as dt
import json
import random
import uuid
from collections import defaultdict
from itertools import combinations

import pytest
from starmart.jobs import listening as listening_jobs
from starmart.jobs.common import play_log
from starmart.operators.dependencies import merge_rows, minimal_determinants, repeated_key_columns
from starmart.operators.outlook import WEEK_MS, churn_prediction, upgrade_propensity
from starmart.plans.ingest import load_checked_files
from starmart.session import shared_dir


def plain_determinants(rows: list[tuple], columns: list[str]) -> dict[str, list[tuple[str, ...]]]:
    found = {c: [] for c in columns}
    for size in range(len(columns)):
        for places in combinations(range(len(columns)), size):
            names = tuple(columns[i] for i in places)
            for j, c in enumerate(columns):
                if j in places or any(set(s) <= set(names) for s in found[c]):
                    continue
                seen = defaultdict(set)
                for r in rows:
                    seen[tuple(r[i] for i in places)].add(r[j])
                if all(len(v) == 1 for v in seen.values()):
                    found[c].append(names)
    return found


@pytest.mark.parametrize("seed", range(4))
def test_determinants_equal_a_plain_search(spark, seed):
    rng, columns = random.Random(seed), ["a", "b", "c", "d"]
    rows = [(x := rng.choice([None, "p", "q"]), rng.choice([None, 1, 2]), f"{x}!" if seed % 2 else rng.choice("uv"), None if seed == 2 else rng.random() < 0.5) for _ in range(4 + 3 * seed)]
    table = spark.createDataFrame(rows, "a string, b int, c string, d boolean")
    assert minimal_determinants(table) == plain_determinants(rows, columns)


def test_determinants_of_an_empty_table(spark):
    assert minimal_determinants(spark.createDataFrame([], "a int, b int")) == {"a": [()], "b": [()]}


def test_columns_in_which_rows_of_a_key_differ(spark):
    table = spark.createDataFrame([("1", "x", None), ("1", "x", 5), ("2", "y", 1), (None, "a", 1), (None, "b", 2)], "id string, name string, n int")
    rows = {tuple(r) for r in repeated_key_columns(table, "id").collect()}
    assert rows == {("1", 2, "n"), (None, 2, "name,n")}


def test_payout_shares_equal_a_plain_count(spark, odd):
    artist_of = {(r.log_file, r.line_no, r.matched_on): r.artist_id for r in listening_jobs.attribute_plays_to_songs(spark, odd).collect()}
    by_line = {k[:2]: v for k, v in artist_of.items()}
    paid = play_log(spark, odd).where("page = 'NextSong' AND level = 'paid' AND ts IS NOT NULL AND userId <> ''")
    heard = defaultdict(lambda: defaultdict(lambda: defaultdict(int)))
    for r in paid.select("log_file", "line_no", "ts", "userId").distinct().collect():
        if artist := by_line[r.log_file, r.line_no]:
            at = dt.datetime.fromtimestamp(r.ts / 1000, dt.timezone.utc)
            heard[at.year, at.month][r.userId][artist] += 1
    want = {}
    for month, users in heard.items():
        pool = sum(n for own in users.values() for n in own.values())
        for artist in {a for own in users.values() for a in own}:
            plays = sum(own.get(artist, 0) for own in users.values())
            share = sum(own.get(artist, 0) / sum(own.values()) for own in users.values()) / len(users)
            want[*month, artist] = (plays, pytest.approx(plays / pool), pytest.approx(share))
    got = {(r.year, r.month, r.artist_id): (r.plays, r.pooled_share, r.listener_share) for r in listening_jobs.artist_payout_shares(spark, odd).collect()}
    assert got == want and want


def event(**fields) -> str:
    return json.dumps({"page": "NextSong", "ts": 1_541_000_000_000, "userId": "7", "level": "free", "song": "Made up"} | fields)


LINES = "log_file string, line_no int, arrived_at timestamp, line string"


def test_files_load_whole_or_not_at_all_and_once(spark):
    """The bad lines are made up for the test."""
    now = dt.datetime(2018, 11, 1)
    good = [("good", i, now, event(sessionId=i)) for i in range(199)] + [("good", 199, now, "{broken")]  # exactly 0.5 %
    bad = [("bad", i, now, event(sessionId=i)) for i in range(100)] + [("bad", 100, now, event(ts=None)), ("bad", 101, now, "")]
    lines, name = spark.createDataFrame(good + bad + [("blank", 0, now, "  ")], LINES), f"staging_tables.checked_{uuid.uuid4().hex}"
    want = {("good", 200, 0, 1, 199, 0, True), ("bad", 102, 1, 0, 101, 1, False), ("blank", 1, 1, 0, 0, 0, True)}
    for _ in range(2):
        assert {tuple(r) for r in load_checked_files(spark, lines, name).collect()} == want
        assert spark.table(f"{name}_events").count() == 199
    more = spark.createDataFrame([("next", 0, now, event())], LINES).unionByName(lines)
    load_checked_files(spark, more, name)
    assert spark.table(f"{name}_events").count() == 200


def test_weekly_outlook_beats_a_constant(spark):
    """Made-up listeners: those who visit 'Downgrade' cancel in the next week, and those who visit 'Upgrade' pay in the next one."""
    shared_dir(spark)
    start, rows = 1_541_000_000_000, []

    def add(user: str, week: float, page: str, level: str = "free"):
        rows.append(("made-up", len(rows), user, 1, int(start + week * WEEK_MS), page, level))

    for i in range(120):
        leaves, upgrades, level = i % 3 == 0, i % 3 == 1, "free"
        turn = 1 + i % 4
        for week in range(6):
            if leaves and week == turn + 1:
                add(str(i), week + 0.3, "Cancellation Confirmation")
                break
            level = "paid" if upgrades and week > turn else "free"
            add(str(i), week + 0.2, "NextSong", level)
            if week == turn and (leaves or upgrades):
                add(str(i), week + 0.5, "Downgrade" if leaves else "Upgrade", level)
    add("last", 6, "NextSong")
    log = spark.createDataFrame(rows, "log_file string, line_no int, userId string, sessionId int, ts long, page string, level string")
    for scores, label, score in ((churn_prediction(log), "cancelled", "churn_probability"), (upgrade_propensity(log), "upgraded", "upgrade_probability")):
        found = scores.where("split = 'test'").select(label, score).collect()
        yes, no = [r[1] for r in found if r[0] == 1], [r[1] for r in found if r[0] == 0]
        auc = sum((y > n) + (y == n) / 2 for y in yes for n in no) / (len(yes) * len(no))
        assert auc > 0.8
        assert {r[0] for r in scores.where("split = 'score'").select(label).collect()} == {None}


def test_determinants_of_a_table_with_a_unique_key_merge_the_other_rows(spark):
    rows = [(i, i % 3, i % 2, None if i % 3 else i % 2) for i in range(30)]
    columns = ["id", "a", "b", "c"]
    assert minimal_determinants(spark.createDataFrame(rows, "id int, a int, b int, c int")) == plain_determinants(rows, columns)
    merged = merge_rows(spark.createDataFrame(rows, "id int, a int, b int, c int"), ["a", "b"], set())
    assert {tuple(r) for r in merged.select("a", "b", "_several_id", "_several_c").collect()} == {(a, b, True, False) for a in range(3) for b in range(2)}
    again = merge_rows(merged, ["a"], {"id", "c"})
    assert {tuple(r) for r in again.select("a", "_several_id", "_several_b", "_several_c").collect()} == {(0, True, True, True), (1, True, True, False), (2, True, True, False)}
