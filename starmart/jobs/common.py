"""Reading the input tables of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import SONG_COLUMNS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def play_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity-log rows: the 18 event fields plus log_file and line_no."""
    return read_table(spark, tables_dir, "play_log")


def song_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged songs: the ten catalog fields of every catalog row (repeats kept)."""
    return read_table(spark, tables_dir, "song_catalog").select(*SONG_COLUMNS)


def song_catalog_with_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "song_catalog")


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines")


def song_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "song_files")
