"""A warehouse outlives the session that wrote it: loads run again from a new one."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
SESSION = """
import sys
from pyspark.sql import SparkSession
from starmart.jobs import ingest, reports, star
from starmart.sources import tables as tbl

tables, folder, first = sys.argv[1], sys.argv[2], sys.argv[3] == "1"
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
         .config("spark.sql.warehouse.dir", folder + "/warehouse").config("spark.checkpoint.dir", folder + "/checkpoints").getOrCreate())
users = "dimension_tables.users"
assert tbl.open_tables(spark, [users]) == ([] if first else [users])
if not first:
    print("STORED", spark.table(users).count())
for job in (star.stage_events, star.load_song_catalog, star.build_songplays, star.build_users_dim, star.build_songs_dim, star.build_artists_dim,
            star.build_time_dim, star.build_star_schema, ingest.upsert_users_dim, star.append_star_schema, ingest.parse_log_lines,
            ingest.quarantine_log_lines, ingest.merge_song_files_into_catalog, ingest.merge_time_dim, reports.validate_events):
    print("ROWS", job.__name__, job(spark, tables).count())
print("STORED", spark.table(users).count())
"""


@pytest.mark.parametrize("tables", ["sf0.001"])
def test_writing_jobs_run_again_from_a_second_session(tmp_path, tables):
    path = os.pathsep.join(filter(None, [str(ROOT), os.environ.get("PYTHONPATH")]))
    args = [sys.executable, "-c", SESSION, str(Path(os.environ["TEST_DATA_DIR"]) / tables), str(tmp_path)]
    runs = [subprocess.run([*args, first], cwd=tmp_path, env=os.environ | {"PYTHONPATH": path}, capture_output=True, text=True) for first in "10"]
    assert all(r.returncode == 0 for r in runs), runs[-1].stderr[-3000:] + runs[0].stderr[-3000:]
    rows = [[x for x in r.stdout.splitlines() if x.startswith("ROWS")] for r in runs]
    assert rows[0] == rows[1] and len(rows[0]) == 15
    stored = [x for r in runs for x in r.stdout.splitlines() if x.startswith("STORED")]
    assert stored[0] == stored[1]
