"""Incremental loads: merges into stored tables and an exactly-once, resumable line ingest.

* :func:`merge_song_versions` - upsert song records by ``song_id``, the newest version winning.
* :func:`merge_user_versions` - keep each user's latest attributes and level.
* :func:`merge_time_dim` - add new play times to a stored time table without repeats.
* :func:`resume_ingest` - load raw log files not yet committed in a ledger, exactly once.
* :func:`load_checked_files` - load new log files that pass their checks, each whole or not at all.
* :func:`export_by_month` - write the fact partitioned by year and month, replacing only the
  partitions present in the new data.

All "latest version" choices are ``max_by`` aggregations (partial aggregation per key, no sort of
a key's versions), so a key with very many versions stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.calendar import epoch_ms_to_timestamp
from starmart.operators.staging import stage_events
from starmart.operators.star import dim_time
from starmart.schemas import EVENT_COLUMNS, EVENT_SCHEMA, SONG_COLUMNS
from starmart.session import shared_dir
from starmart.sources.events import classify_log_lines, earliest_delivery, parse_log_lines
from starmart.sources import tables as tbl

MERGED_SONG_COLUMNS = [
    "song_id", "title", "artist_id", "artist_name", "artist_location", "artist_latitude",
    "artist_longitude", "duration", "num_songs", "year", "path",
]


def merge_song_versions(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """One row per ``song_id`` with the fields of its newest version.

    ``catalog`` rows (ten fields plus ``path``) count as older than any file; ``records`` are
    parsed song files with ``path`` and ``modified``. Equally new versions are ordered by
    (title, artist_id, duration, year) then the remaining fields, NULL lowest, greatest wins.
    """
    old = catalog.where(F.col("song_id").isNotNull()).select(*SONG_COLUMNS, "path", F.lit(None).cast("timestamp").alias("_at"))
    new = records.where(F.col("song_id").isNotNull()).select(*SONG_COLUMNS, "path", F.col("modified").cast("timestamp").alias("_at"))
    versions = old.unionByName(new)
    rest = [c for c in MERGED_SONG_COLUMNS if c not in ("song_id", "title", "artist_id", "duration", "year")]
    order = F.struct("_at", "title", "artist_id", "duration", "year", *rest)
    picked = versions.groupBy("song_id").agg(F.max_by(F.struct(*MERGED_SONG_COLUMNS[1:]), order).alias("v"))
    return picked.select("song_id", *[F.col(f"v.{c}").alias(c) for c in MERGED_SONG_COLUMNS[1:]])


def user_versions(snapshot: DataFrame, log: DataFrame) -> DataFrame:
    """What was known of each user and when: the saved rows at ``updated_at``, and every play with a user id and a time at its ``ts``."""
    saved = snapshot.select("user_id", "first_name", "last_name", "gender", "level", F.col("updated_at").cast("timestamp"))
    plays = log.where((F.col("page") == "NextSong") & F.col("userId").isNotNull() & F.col("ts").isNotNull()).select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        F.timestamp_millis("ts").alias("updated_at"),
    )
    return saved.unionByName(plays)


def merge_user_versions(snapshot: DataFrame, log: DataFrame) -> DataFrame:
    """One row per user id with the attributes of its latest version. Ties: 'paid' first, then greatest names and gender."""
    order = F.struct("updated_at", (F.col("level") == "paid").alias("paid"), "first_name", "last_name", "gender")
    latest = F.max_by(F.struct("first_name", "last_name", "gender", "level", "updated_at"), order)
    picked = user_versions(snapshot, log).groupBy("user_id").agg(latest.alias("r"))
    return picked.select("user_id", "r.first_name", "r.last_name", "r.gender", "r.level", "r.updated_at")


def merge_time_dim(spark: SparkSession, table: str, new_plays: DataFrame) -> DataFrame:
    """Insert the calendar rows of new play times missing from the stored time table."""
    current = spark.table(table)
    fresh = dim_time(new_plays)
    missing = fresh.join(current.select("start_time"), "start_time", "left_anti")
    tbl.append_table(missing, table)
    return spark.table(table)


LEDGER_COLUMNS = ["batch_id", "log_file", "status", "recorded_at", "line_count"]


def resume_ingest(spark: SparkSession, lines: DataFrame, ledger: DataFrame, name: str) -> DataFrame:
    """Parse and store every log file of ``lines`` not yet committed, exactly once.

    ``ledger`` records the files of earlier loads. The run's own ledger and rows are the stored tables ``<name>_ledger`` and
    ``<name>_events``. 'started' entries are published first; rows and 'committed' entries then at once, so a stop before that
    loses nothing (the next run takes the files again) and one after it repeats nothing. Returns the stored rows of all files that
    ``ledger`` has not as committed, whichever run stored them.
    """
    ledger_name, rows_name = f"{name}_ledger", f"{name}_events"
    tbl.create_namespaces(spark, [name.partition(".")[0]])
    if not tbl.open_tables(spark, [ledger_name]):
        columns = T.StructType([*EVENT_SCHEMA.fields, T.StructField("log_file", T.StringType()), T.StructField("line_no", T.IntegerType())])
        events = spark.createDataFrame([], columns)
        tbl.publish(spark, [tbl.write_version(ledger.select(*LEDGER_COLUMNS).limit(0), ledger_name), tbl.write_version(events, rows_name)])
    committed = lambda entries: entries.where("status = 'committed'").select("log_file")
    own = spark.table(ledger_name)
    known = ledger.select(*LEDGER_COLUMNS).unionByName(own)
    batch = known.agg(F.coalesce(F.max("batch_id"), F.lit(0)) + 1).first()[0]
    pending = lines.select("log_file").distinct().join(committed(known), "log_file", "left_anti")
    entry = lambda status, count: [F.lit(batch).cast("long").alias("batch_id"), "log_file", F.lit(status).alias("status"), F.current_timestamp().alias("recorded_at"), count.cast("long").alias("line_count")]
    started = tbl.write_addition(pending.select(*entry("started", F.lit(None))), ledger_name)
    tbl.publish(spark, [started])
    todo = tbl.read_version(spark, started).select("log_file")
    if not todo.isEmpty():
        batch_lines = lines.join(todo, "log_file", "left_semi")
        rows = tbl.write_addition(parse_log_lines(batch_lines).select(*EVENT_COLUMNS, "log_file", "line_no"), rows_name)
        read = batch_lines.groupBy("log_file").agg(F.count_distinct("line_no").alias("n"))
        tbl.publish(spark, [rows, tbl.write_addition(read.select(*entry("committed", F.col("n"))), ledger_name)])
    return spark.table(rows_name).join(committed(ledger).distinct(), "log_file", "left_anti").select(*EVENT_COLUMNS, "log_file", "line_no")


def load_checked_files(spark: SparkSession, lines: DataFrame, name: str, bad_per_mille: int = 5) -> DataFrame:
    """Add the plays of new log files to the stored table ``<name>_events``, each file whole or not at all; returns the checks per file.

    A file is loaded if its bad lines and its plays without a time are at most ``bad_per_mille`` thousandths of its lines that
    aren't blank. ``<name>_files`` holds the checks of loaded files and is published together with their rows, so a repeated run
    or a later delivery of the same files adds nothing. Each line counts once, from its earliest delivery.
    """
    shared_dir(spark)
    events_name, files_name = f"{name}_events", f"{name}_files"
    read = classify_log_lines(earliest_delivery(lines.select("log_file", "line_no", "arrived_at", "line"))).checkpoint()
    play = (F.col("line_status") == "ok") & (F.col("page") == "NextSong")
    count = lambda which: F.count_if(F.coalesce(which, F.lit(False)))
    counts = read.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"), count(F.col("line_status") == "blank").alias("blank_lines"),
        count(F.col("line_status") == "bad").alias("bad_lines"), count(play).alias("plays"), count(play & F.col("ts").isNull()).alias("untimed_plays"),
    )
    few_bad = 1000 * (F.col("bad_lines") + F.col("untimed_plays")) <= bad_per_mille * (F.col("lines") - F.col("blank_lines"))
    report = counts.withColumn("loaded", few_bad).checkpoint()

    plays = stage_events(read.where(play))
    tbl.create_namespaces(spark, [name.partition(".")[0]])
    if not tbl.open_tables(spark, [files_name]):
        tbl.publish(spark, [tbl.write_version(report.limit(0), files_name), tbl.write_version(plays.limit(0), events_name)])
    new = report.where("loaded").join(spark.table(files_name).select("log_file"), "log_file", "left_anti").checkpoint()
    if not new.isEmpty():
        rows = stage_events(read.where(play).join(new.select("log_file"), "log_file", "left_semi"))
        tbl.publish(spark, [tbl.write_addition(rows, events_name), tbl.write_addition(new, files_name)])
    return report


def export_by_month(fact: DataFrame, path: str) -> DataFrame:
    """Write fact rows under ``path`` partitioned by UTC year and month of ``start_time``.

    Dynamic partition overwrite replaces only the (year, month) folders present in ``fact``.
    Returns year, month, rows read back from the folder.
    """
    t = epoch_ms_to_timestamp("start_time")
    out = tbl.evened_out(fact, "user_id", "start_time").withColumn("year", F.year(t)).withColumn("month", F.month(t))
    # Rows are not dealt out by month: each task sorts and writes its rows of every month it holds, so one
    # busy month does not become one task.
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(path)
    )
    back = fact.sparkSession.read.parquet(path)
    return back.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )


