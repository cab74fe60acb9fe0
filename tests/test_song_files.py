"""Song-file jobs against a plain-Python decoding of every delivered body."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from starmart.jobs import ingest, star

FIELDS = ["artist_id", "artist_latitude", "artist_location", "artist_longitude", "artist_name", "duration", "num_songs", "song_id", "title", "year"]
DOUBLES = {"artist_latitude", "artist_longitude", "duration"}
INTS = {"num_songs", "year"}


def _objects(text):
    dec, i, out = json.JSONDecoder(), 0, []
    while True:
        while i < len(text) and text[i].isspace():
            i += 1
        if i >= len(text):
            return out
        try:
            o, i = dec.raw_decode(text, i)
        except ValueError:
            return out
        out.append(o)


def _record(o):
    row = []
    for f in FIELDS:
        v = o.get(f) if isinstance(o, dict) else None
        if v is not None and f in DOUBLES:
            v = float(v)
        if v is not None and f in INTS:
            v = int(v)
        row.append(v)
    return tuple(row)


@pytest.fixture(scope="module")
def files(sf001):
    return pq.read_table(f"{sf001}/song_files.parquet").to_pylist()


def _key(r):
    return tuple((x is None, x if x is not None else 0) for x in r)


def test_load_song_catalog(spark, sf001, files):
    want = sorted((_record(o) + (f["path"],) for f in files for o in _objects(f["body"].decode("utf-8", "replace"))), key=_key)
    got = sorted((tuple(r) for r in star.load_song_catalog(spark, sf001).collect()), key=_key)
    assert got == want


def test_count_invalid_utf8(spark, sf001, files):
    want = {}
    for f in files:
        b = f["body"]
        try:
            b.decode("utf-8")
        except UnicodeDecodeError:
            text = b.decode("utf-8", "replace")
            want[(f["path"], f["modified"].timestamp())] = (text.count("�") - b.count(b"\xef\xbf\xbd"), text)
    got = {(r.path, r.modified.timestamp()): (r.bad_sequences, r.repaired) for r in ingest.count_invalid_utf8(spark, sf001).collect()}
    assert got == want and want


def test_merge_song_files(spark, sf001, files):
    cat = pq.read_table(f"{sf001}/song_catalog.parquet").to_pylist()
    versions = {}

    def offer(rec, path, at):
        sid = rec[FIELDS.index("song_id")]
        if sid is None:
            return
        d = dict(zip(FIELDS, rec))
        order = (at is not None, at or 0) + tuple((d[c] is not None, d[c] if d[c] is not None else 0) for c in ("title", "artist_id", "duration", "year"))
        rest = tuple((x is not None, x if x is not None else 0) for x in (d["artist_name"], d["artist_location"], d["artist_latitude"], d["artist_longitude"], d["num_songs"], path))
        cand = (order + rest, d, path)
        if sid not in versions or cand[0] > versions[sid][0]:
            versions[sid] = cand

    for r in cat:
        offer(tuple(r[c] for c in FIELDS), r["source_path"], None)
    for f in files:
        for o in _objects(f["body"].decode("utf-8", "replace")):
            offer(_record(o), f["path"], f["modified"].timestamp())
    cols = ["song_id", "title", "artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude", "duration", "num_songs", "year"]
    want = sorted((tuple(d[c] for c in cols) + (p,) for _, d, p in versions.values()), key=_key)
    got = sorted((tuple(r) for r in ingest.merge_song_files_into_catalog(spark, sf001).collect()), key=_key)
    assert got == want
