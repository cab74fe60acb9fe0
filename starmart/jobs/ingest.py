"""Ingest jobs: raw log lines, song files, schema exploration, merges and resumable loads."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.utf8 import invalid_utf8_sequences, repair_invalid_utf8
from starmart.jobs.common import log_lines, play_log, read_table, song_catalog, song_catalog_with_path, song_files
from starmart.jobs.star import SONGPLAY_ROWS_SQL, WAREHOUSE
from starmart.operators import star
from starmart.operators.recordings import duplicate_songs
from starmart.plans import ingest
from starmart.plans.star_schema import StarWarehouse
from starmart.schemas import EVENT_COLUMNS, SONG_COLUMNS, TIME, USERS
from starmart.session import run_dir
from starmart.sources import events as ev
from starmart.sources import files
from starmart.sources import tables as tbl
from starmart.sources.songs import song_records, split_bodies

LIST_SOURCE_FILES_SQL = """
SELECT path, modified, octet_length(body)::BIGINT AS size_bytes FROM song_files WHERE octet_length(body) > 0
"""

UPSERT_USERS_DIM_SQL = """
WITH v AS (
  SELECT user_id, first_name, last_name, gender, level, updated_at FROM user_snapshot
  UNION ALL
  SELECT userId, firstName, lastName, gender, level, make_timestamp(ts * 1000)::TIMESTAMPTZ
  FROM play_log WHERE page = 'NextSong' AND userId IS NOT NULL AND ts IS NOT NULL
)
SELECT user_id, first_name, last_name, gender, level, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, (level = 'paid') DESC,
         first_name DESC NULLS LAST, last_name DESC NULLS LAST, gender DESC NULLS LAST) AS rn FROM v
) WHERE rn = 1
"""

EXPORT_FACT_BY_MONTH_SQL = f"""
SELECT year(make_timestamp(start_time * 1000))::INT AS year, month(make_timestamp(start_time * 1000))::INT AS month,
       count(*)::BIGINT AS rows
FROM ({SONGPLAY_ROWS_SQL}) GROUP BY 1, 2
"""


def parse_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events of the raw lines (earliest delivery of each line); bad lines are quarantined."""
    lines = log_lines(spark, tables_dir)
    tbl.create_namespaces(spark, ["staging_tables"])
    tbl.overwrite_table(ev.quarantine_log_lines(lines), "staging_tables.quarantined_log_lines")
    return ev.parse_log_lines(lines)


def quarantine_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery of a raw line that is not one well-typed event object, stored as a table."""
    tbl.create_namespaces(spark, ["staging_tables"])
    return tbl.overwrite_table(ev.quarantine_log_lines(log_lines(spark, tables_dir)), "staging_tables.quarantined_log_lines")


def union_event_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Historical log rows and newly parsed lines in one relation, matched by column name."""
    old = play_log(spark, tables_dir)
    new = ev.parse_log_lines(log_lines(spark, tables_dir))
    return old.unionByName(new, allowMissingColumns=True).select(*EVENT_COLUMNS, "log_file", "line_no", "arrived_at")


def profile_json_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.profile_json_keys(log_lines(spark, tables_dir))


def trace_log_schema_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.trace_schema_versions(log_lines(spark, tables_dir))


def infer_log_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.infer_json_types(log_lines(spark, tables_dir))


def count_invalid_utf8(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song files whose bytes are not valid UTF-8, with the number of bad sequences and the repaired text."""
    f = song_files(spark, tables_dir)
    bad = f.where(~F.is_valid_utf8(F.col("body").cast("string")))
    return bad.select(
        "path", "modified", invalid_utf8_sequences(F.col("body")).alias("bad_sequences"), repair_invalid_utf8(F.col("body")).alias("repaired")
    )


def list_source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.file_manifest(song_files(spark, tables_dir))


def merged_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog with delivered song files merged in by song_id."""
    catalog = song_catalog_with_path(spark, tables_dir).select(*SONG_COLUMNS, F.col("source_path").alias("path"))
    return ingest.merge_song_versions(catalog, song_records(song_files(spark, tables_dir)))


def merge_song_files_into_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert delivered song files into the catalog by song_id and rewrite the catalog table."""
    merged = merged_catalog(spark, tables_dir)
    tbl.create_namespaces(spark, ["staging_tables"])
    return tbl.overwrite_table(tbl.sorted_by(merged, ["song_id"]), "staging_tables.song_catalog")


def find_duplicate_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs of the merged catalog that are one recording under several ids."""
    return duplicate_songs(merged_catalog(spark, tables_dir))


def upsert_users_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the saved users dimension with listeners' plays; replaces the stored users table."""
    merged = ingest.merge_user_versions(read_table(spark, tables_dir, "user_snapshot"), play_log(spark, tables_dir))
    tbl.create_namespaces(spark, WAREHOUSE.namespaces())
    return tbl.overwrite_table(tbl.sorted_by(merged, ["user_id"]), WAREHOUSE.name(USERS))


def merge_time_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the time table from the log, then add the times of newly parsed plays; in a namespace of its own."""
    name = StarWarehouse("merged_").name(TIME)
    tbl.write_spec(star.dim_time(play_log(spark, tables_dir)), TIME, name)
    new = ev.parse_log_lines(log_lines(spark, tables_dir))
    return ingest.merge_time_dim(spark, name, new)


def resume_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume the interrupted load recorded in the given ledger; returns the stored rows of all files that it had not committed.

    Ledger and rows stay in the warehouse, one pair of tables for each tables folder, so a second run adds nothing.
    """
    name = f"staging_tables.ingest_{hashlib.sha256(tables_dir.encode()).hexdigest()[:16]}"
    return ingest.resume_ingest(spark, log_lines(spark, tables_dir), read_table(spark, tables_dir, "ingest_ledger"), name)


def load_checked_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the plays of each newly arrived log file to the staged events, if few enough of its lines are bad; returns the checks per file.

    Each tables folder has a pair of stored tables, so a second run adds nothing.
    """
    name = f"staging_tables.checked_{hashlib.sha256(tables_dir.encode()).hexdigest()[:16]}"
    return ingest.load_checked_files(spark, log_lines(spark, tables_dir), name)


def explore_song_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, columns and types of the frame that all raw song files make when read without a declared schema."""
    texts = split_bodies(song_files(spark, tables_dir).select("body")).select(F.explode("texts").alias("line"))
    return files.describe_json_frame(texts)


def export_fact_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fact partitioned by year and month; returns the rows per partition read back."""
    fact = star.build_songplays(play_log(spark, tables_dir), song_catalog(spark, tables_dir))
    return ingest.export_by_month(fact, f"{run_dir(spark, 'export_fact_by_month')}/songplays")
