"""Approximate, graph, similarity and model jobs against brute-force answers on real tables."""

from __future__ import annotations

import itertools
import math
import unicodedata

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from starmart.operators import outlook

DAY_MS = 86_400_000


@pytest.fixture(scope="module")
def tables(sf001):
    log = pq.read_table(f"{sf001}/play_log.parquet").to_pandas()
    cat = pq.read_table(f"{sf001}/song_catalog.parquet").to_pandas()
    return log, cat


def _plays(log):
    return log[log["page"] == "NextSong"]


def _listener_plays(log):
    p = _plays(log)
    return p[p["userId"].notna() & (p["userId"] != "") & p["ts"].notna()]


def _fact(log, cat):
    p = _plays(log)
    p = p[p["ts"].notna()]
    c = cat[cat["song_id"].notna()]
    return p.merge(c[["title", "song_id", "artist_id"]], left_on="song", right_on="title")


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_outlook_after_an_observed_load(spark):
    spark.range(3).observe(seen := Observation(), F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    numbers = {name: F.col("id") % (i + 2) * 1.0 for i, name in enumerate(outlook.FEATURES)}
    looks = spark.range(60).select(F.col("id").cast("string").alias("user_id"), (F.col("id") % 3).alias("look"), (F.col("id") % 2 * 1.0).alias("left"), *[c.alias(n) for n, c in numbers.items()])
    found = outlook.scored(looks, 2, "left", "chance").collect()
    assert len(found) == 60 and all(0 < r.chance < 1 for r in found)


def test_upgrades_after_an_observed_load(spark):
    spark.range(3).observe(seen := Observation(), F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    # A made-up log: all play daily, and every other listener has paid since the fifth week.
    log = spark.range(60 * 40).selectExpr("'a' AS log_file", "int(id) AS line_no", "string(id % 60) AS userId", "1 AS sessionId", "id div 60 * 86400000L AS ts", "'NextSong' AS page", "IF(id % 2 = 0 AND id div 60 > 32, 'paid', 'free') AS level")
    found = outlook.upgrade_propensity(log).collect()
    assert {r.upgraded for r in found} == {0, 1, None} and all(0 < r.upgrade_probability < 1 for r in found)
