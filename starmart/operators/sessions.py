"""Sessions, page flows and per-listener sequences.

Per-line analyses first keep one row per (log_file, line_no), so a file delivered twice does not
double its events. Ordered work uses :func:`starmart.operators.ordered.previous_value`, which
bounds a task's share of any single listener or session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.ordered import previous_value
from starmart.operators.quality import dedupe_play_log
from starmart.operators.staging import PLAY_PAGE

SESSION_GAP_MS = 1_800_000
FEEDBACK_PAGES = ("Thumbs Up", "Thumbs Down", "Add to Playlist")


def session_summary(log: DataFrame) -> DataFrame:
    """Per (sessionId, userId): first and last time, events, plays, distinct songs, seconds played."""
    e = dedupe_play_log(log).where(F.col("ts").isNotNull())
    play = F.col("page") == F.lit(PLAY_PAGE)
    return e.groupBy(F.col("sessionId").alias("session_id"), F.col("userId").alias("user_id")).agg(
        F.min("ts").alias("started"),
        F.max("ts").alias("ended"),
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_if(play).cast("bigint").alias("plays"),
        F.countDistinct(F.when(play, F.col("song"))).cast("bigint").alias("distinct_songs"),
        F.sum(F.when(play, F.col("length"))).alias("seconds"),
    )


def sessionize_by_inactivity(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions rebuilt from event times: a new one after more than ``gap_ms`` of silence.

    ``events`` are one row per event with ``userId``, ``ts`` and ``page``. Events are first
    reduced to one row per (user, ts) with their counts, which also makes the order total.
    """
    e = events.where(F.col("userId").isNotNull() & (F.col("userId") != "") & F.col("ts").isNotNull())
    per_ts = e.groupBy("userId", "ts").agg(
        F.count(F.lit(1)).alias("_events"), F.count_if(F.col("page") == F.lit(PLAY_PAGE)).alias("_plays")
    )
    with_prev = previous_value(per_ts, ["userId"], ["ts"], F.col("ts"), "_prev")
    starts = with_prev.withColumn(
        "_start", F.when(F.col("_prev").isNull() | ((F.col("ts") - F.col("_prev")) > F.lit(gap_ms)), F.col("ts"))
    )
    labelled = previous_value(starts, ["userId"], ["ts"], F.col("_start"), "_open")
    labelled = labelled.withColumn("session_start", F.coalesce("_start", "_open"))
    return labelled.groupBy(F.col("userId").alias("user_id"), "session_start").agg(
        F.max("ts").alias("session_end"),
        F.sum("_events").cast("bigint").alias("events"),
        F.sum("_plays").cast("bigint").alias("plays"),
    )


TRANSITION_ORDER = ["ts", "itemInSession", "page", "log_file", "line_no"]


def page_transitions(log: DataFrame) -> DataFrame:
    """Counts of (page, next page) within each session, ordered by time then item number."""
    e = dedupe_play_log(log).where(F.col("ts").isNotNull())
    nxt = previous_value(e, ["sessionId"], TRANSITION_ORDER, F.struct(F.col("page").alias("p")), "_next", reverse=True)
    return (
        nxt.where(F.col("_next").isNotNull())
        .groupBy(F.col("page").alias("from_page"), F.col("_next.p").alias("to_page"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("transitions"))
    )


def song_feedback_counts(log: DataFrame) -> DataFrame:
    """Thumbs and playlist events attributed to the latest play at or before them in the session."""
    e = dedupe_play_log(log).where(F.col("ts").isNotNull() & F.col("page").isin(PLAY_PAGE, *FEEDBACK_PAGES))
    e = e.withColumn("_kind", F.when(F.col("page") == F.lit(PLAY_PAGE), F.lit(0)).otherwise(F.lit(1)))
    order = ["ts", "_kind", "itemInSession", "log_file", "line_no"]
    value = F.when(F.col("_kind") == 0, F.struct(F.col("song").alias("s")))
    attributed = previous_value(e, ["sessionId"], order, value, "_play").where((F.col("_kind") == 1) & F.col("_play").isNotNull())
    return attributed.groupBy(F.col("_play.s").alias("song")).agg(
        F.count_if(F.col("page") == "Thumbs Up").cast("bigint").alias("thumbs_up"),
        F.count_if(F.col("page") == "Thumbs Down").cast("bigint").alias("thumbs_down"),
        F.count_if(F.col("page") == "Add to Playlist").cast("bigint").alias("playlist_adds"),
    )


def level_transitions(log: DataFrame) -> DataFrame:
    """Each change of a listener's level between consecutive events ('free' before 'paid' on ties)."""
    r = (
        log.where(F.col("userId").isNotNull() & (F.col("userId") != "") & F.col("ts").isNotNull() & F.col("level").isin("free", "paid"))
        .select("userId", "ts", "level")
        .distinct()
    )
    with_prev = previous_value(r, ["userId"], ["ts", "level"], F.col("level"), "_prev")
    return with_prev.where(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("level"))).select(
        F.col("userId").alias("user_id"), F.col("ts").alias("changed_at"), F.col("_prev").alias("from_level"), F.col("level").alias("to_level")
    )
