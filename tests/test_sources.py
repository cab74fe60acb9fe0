"""Raw-line parsing, song-file decoding and file manifests, against plain-Python readings."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

from starmart.functions.json import _plain_object
from starmart.jobs.common import log_lines, song_catalog
from starmart.operators import star
from starmart.schemas import EVENT_FIELDS, EVENT_SCHEMA
from starmart.sources import events as ev

T0 = dt.datetime(2026, 11, 20, 4, 0, 0)
INT_FIELDS = {"itemInSession", "sessionId", "status"}
DOUBLE_FIELDS = {"length", "registration"}


def _lines(spark, texts):
    rows = [("f.json", i + 1, T0, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "log_file string, line_no int, arrived_at timestamp, line string")


def test_line_rules(spark):
    # Made-up log lines covering each parsing rule.
    texts = [
        '{"userId": 39, "ts": 5, "page": "NextSong"}',
        '{"userId": "39", "song": "caf\\u00e9", "abVariant": "b"}',
        '{"ts": 5',
        '{"ts": 5} {"ts": 6}',
        "   ",
        "",
        '{"sessionId": "12"}',
        '{"sessionId": 1.5}',
        '{"length": 200}',
        '{"ts": 1.7e12}',
        '[1, 2]',
        '{"Song": "x"}',
        '{"status": 3000000000}',
        '{"song": 7}',
    ]
    lines = _lines(spark, texts)
    good = {r.line_no: r for r in ev.parse_log_lines(lines).collect()}
    assert sorted(good) == [1, 2, 9, 12]
    assert good[1].userId == "39" and good[1].ts == 5
    assert good[2].userId == "39" and good[2].song == "café"
    assert good[9].length == 200.0
    assert good[12].song is None
    bad = sorted(r.line_no for r in ev.quarantine_log_lines(lines).collect())
    assert bad == [3, 4, 7, 8, 10, 11, 13, 14]


def test_earliest_delivery_wins(spark):
    rows = [("f", 1, T0 + dt.timedelta(days=1), '{"ts": 2}'), ("f", 1, T0, '{"ts": 2}'), ("f", 2, T0, '{"ts": 3}')]
    lines = spark.createDataFrame(rows, "log_file string, line_no int, arrived_at timestamp, line string")
    got = sorted((r.line_no, r.arrived_at) for r in ev.parse_log_lines(lines).collect())
    assert got == [(1, T0), (2, T0)]


class _Dup(Exception):
    pass


def _no_dups(pairs):
    d = {}
    for k, v in pairs:
        if k in d:
            raise _Dup()
        d[k] = v
    return d


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer" if -(2**63) <= v < 2**63 else "number"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    return "object" if isinstance(v, dict) else "array"


def _python_parse(line):
    if line is None or line.strip() == "":
        return "blank", None
    try:
        o = json.loads(line, object_pairs_hook=_no_dups)
    except (ValueError, _Dup):
        return "bad", None
    if not isinstance(o, dict):
        return "bad", None
    for name, _ in EVENT_FIELDS:
        v = o.get(name)
        k = _kind(v)
        if name in INT_FIELDS:
            ok = k == "null" or (k == "integer" and -(2**31) <= v < 2**31)
        elif name == "ts":
            ok = k in ("null", "integer")
        elif name in DOUBLE_FIELDS:
            ok = k in ("null", "integer", "number")
        elif name == "userId":
            ok = k in ("null", "string", "integer")
        else:
            ok = k in ("null", "string")
        if not ok:
            return "bad", None
    return "ok", o


def test_event_log_tree(spark, tmp_path):
    # Made-up log files: userId written as a number in one file and as text in the other.
    (tmp_path / "2026" / "11").mkdir(parents=True)
    (tmp_path / "2026" / "11" / "a.json").write_text('{"userId": 39, "page": "NextSong", "ts": 1}\n')
    (tmp_path / "2026" / "b.json").write_text('{"userId": "40", "page": "Home", "ts": 2}\n')
    rows = ev.scan_event_logs(spark, str(tmp_path)).collect()
    assert sorted(r.userId for r in rows) == ["39", "40"]


def test_parsed_lines_are_not_broadcast(spark, sf001, capsys):
    star.songplay_rows(ev.parse_log_lines(log_lines(spark, sf001)), song_catalog(spark, sf001)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_plain_objects_are_checked_by_their_schema(spark):
    plain = re.compile(_plain_object(EVENT_SCHEMA, ("userId",)))
    schemas = {
        "OBJECT<abVariant: STRING, length: DECIMAL(8,5), status: BIGINT, ts: BIGINT, userId: BIGINT>": True,
        "OBJECT<artist: VOID, ts: VOID>": True,
        "OBJECT<ts: STRING>": False,
        "OBJECT<ts: DECIMAL(1,0)>": False,
        "OBJECT<artist: BIGINT, ts: BIGINT>": False,
        "OBJECT<more: OBJECT<artist: STRING>>": False,
    }
    assert {s: bool(plain.search(s)) for s in schemas} == schemas
