"""Catalog songs that are one recording under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.listening import normalized


def duplicate_songs(songs: DataFrame, tolerance_s: float = 2.0) -> DataFrame:
    """song_id, recording_id, songs: the songs whose recording has two or more of them.

    ``songs`` has one row per ``song_id``. Two songs are linked if title and artist name agree when normalised and their durations
    differ by at most ``tolerance_s``; links carry on from song to song. ``recording_id`` is the least id of a recording. NULL, and
    a duration that is no finite number, agree with nothing.

    Along one title and artist, linked songs are runs of durations without a wider gap. Songs within one slot of the tolerance's
    width are always linked, so gaps are searched between slots, of which a title has few however many songs share it.
    """
    tolerance = round(tolerance_s * 1_000_000)
    timed = songs.where("song_id IS NOT NULL AND abs(duration) < 1e12").select("song_id", "title", "artist_name", F.round(F.col("duration") * 1_000_000).cast("long").alias("at"))
    named = normalized(normalized(timed, "title", "_title"), "artist_name", "_name").where("_title IS NOT NULL AND _name IS NOT NULL")
    placed = named.select("song_id", "_title", "_name", "at", F.floor(F.col("at") / F.lit(tolerance + 1)).alias("slot"))

    recording = ["_title", "_name"]
    slots = placed.groupBy(*recording, "slot").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.min("song_id").alias("least"), F.count(F.lit(1)).alias("n"))
    along = Window.partitionBy(*recording).orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(along) > tolerance, F.lit(True)).cast("int")
    runs = slots.withColumn("starts", starts).withColumn("run", F.sum("starts").over(along))
    whole = Window.partitionBy(*recording, "run")
    runs = runs.select(*recording, "slot", F.min("least").over(whole).alias("recording_id"), F.sum("n").over(whole).alias("songs"))
    return placed.join(runs.where("songs > 1"), [*recording, "slot"]).select("song_id", "recording_id", "songs")
