"""Listening jobs match their plain-SQL statements, and plays get the song that a plain search picks."""

from __future__ import annotations

import pytest
from starmart.jobs import listening
from starmart.operators import listening as operators
from tests.conftest import duck
from tests.helpers import assert_same, rows_of, sql_rows

JOBS = [
    "song_skip_rates", "peak_concurrent_plays", "session_length_distribution", "catalog_coverage", "artist_listener_overlap", "build_user_history",
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    assert_same(rows_of(getattr(listening, name)(spark, folder)), sql_rows(duck(folder), getattr(listening, name.upper() + "_SQL")))


def test_peak_counts_plays_across_midnight(spark):
    """Made-up plays: one runs into the next day, one is cut short, one has no length."""
    day = 86_400_000
    rows = [("f", 1, 1, day - 1000, "NextSong", "a", 5.0), ("f", 2, 2, day + 500, "NextSong", "b", 0.25), ("f", 3, 1, day + 600, "NextSong", "c", None)]
    log = spark.createDataFrame(rows, "log_file string, line_no int, sessionId int, ts long, page string, song string, length double")
    found = sorted((str(r.day), r.peak_plays, r.peak_at) for r in operators.peak_concurrent_plays(log).collect())
    assert found == [("1970-01-01", 1, day - 1000), ("1970-01-02", 2, day + 500)]
