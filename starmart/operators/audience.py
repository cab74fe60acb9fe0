"""Who listens: reports by attributes at play time, subtotals, a fair panel, and rolling activity from stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import epoch_ms_to_timestamp, utc_date
from starmart.operators.joins import join_on

# Relative error of a summary's estimates is about 1 / sqrt(2^SKETCH_BITS), and its size at most 8 * 2^SKETCH_BITS bytes.
SKETCH_BITS = 13


def plays_with_songs(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Timed plays that match catalog songs by title, with ``songs``, the number of fact rows that each gives."""
    titles = songs.where("song_id IS NOT NULL AND title IS NOT NULL").groupBy("title").agg(F.count("*").alias("songs"))
    plays = log.where((F.col("page") == "NextSong") & F.col("ts").isNotNull())
    return join_on(plays.select("song", "ts", "userId", "level", "gender"), titles, ["song"], ["title"])


def plays_by_every_combination(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays and listeners by every subset of weekday, level and gender.

    ``by_*`` tell which columns a row is broken down by, so a NULL value differs from a total. Plays are summed per listener first,
    so a very common title or a busy listener is one row per combination when totals are taken.
    """
    keys = ["weekday", "level", "gender"]
    per_user = plays_with_songs(log, songs).groupBy(F.weekday(epoch_ms_to_timestamp("ts")).alias("weekday"), "level", "gender", "userId").agg(F.sum("songs").alias("n"))
    totals = per_user.cube(*keys).agg(
        *[(F.grouping(k) == 0).alias(f"by_{k}") for k in keys], F.sum("n").cast("long").alias("plays"), F.count_distinct("userId").alias("listeners")
    )
    return totals.where("plays IS NOT NULL")  # the grand total of no rows


def restate_plays(log: DataFrame, songs: DataFrame, history: DataFrame) -> DataFrame:
    """Fact rows per month by the gender and level that listeners had when playing, and by those that they have now.

    ``history`` has a row for each period of a listener's attributes. Plays join the few periods of their listener, and adaptive
    execution splits the plays of a busy one over many tasks.
    """
    periods = history.select("user_id", F.unix_micros("valid_from").alias("_from"), F.unix_micros("valid_to").alias("_to"), F.struct("gender", "level").alias("is"), "is_current")
    t = epoch_ms_to_timestamp("ts")
    plays = plays_with_songs(log, songs).select(F.year(t).alias("year"), F.month(t).alias("month"), (F.col("ts") * 1000).alias("_at"), "userId", "songs")
    holds = (F.col("userId") == F.col("user_id")) & (F.col("_from") <= F.col("_at")) & (F.col("_to").isNull() | (F.col("_at") < F.col("_to")))
    then = plays.join(periods, holds, "left").groupBy("year", "month", "is.gender", "is.level").agg(F.sum("songs").alias("plays_then"), F.lit(0).cast("long").alias("plays_now"))
    monthly = plays.groupBy("year", "month", "userId").agg(F.sum("songs").alias("songs"))
    current = periods.where("is_current").select("user_id", "is")
    now = monthly.join(current, F.col("userId") == F.col("user_id"), "left").groupBy("year", "month", "is.gender", "is.level").agg(F.lit(0).cast("long").alias("plays_then"), F.sum("songs").alias("plays_now"))
    keys = ["year", "month", "gender", "level"]
    return then.unionByName(now).groupBy(*keys).agg(F.sum("plays_then").alias("plays_then"), F.sum("plays_now").alias("plays_now"))


def draw_panel(listeners: DataFrame, size: int = 100, seed: int = 0) -> DataFrame:
    """Draw ``size`` listeners of each ``level`` without putting any back, each time by their share of the remaining ``plays``.

    Every listener waits for a random time that is exponential with the rate ``plays``; the order of these times is that of such
    draws. Times come from a hash of seed and id, so the same listeners give the same panel in any order. Takes user_id, level and
    plays (positive), and adds ``draw`` from 1.
    """
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "user_id"), 11) + F.lit(0.5)) / F.lit(2.0**53)
    waiting = listeners.withColumn("_time", -F.log(chance) / F.col("plays"))
    place = F.row_number().over(Window.partitionBy("level").orderBy("_time", "user_id"))
    return waiting.withColumn("draw", place).where(F.col("draw") <= size).select("user_id", "level", "plays", "draw")


def daily_summaries(plays: DataFrame) -> DataFrame:
    """``day`` and ``listeners``, a sketch of who played then; of fixed size however many they are."""
    real = plays.where((F.col("page") == "NextSong") & F.col("ts").isNotNull() & (F.col("userId") != ""))
    return real.groupBy(utc_date("ts").alias("day")).agg(F.theta_sketch_agg("userId", F.lit(SKETCH_BITS)).alias("listeners"))


def rolling_listeners(summaries: DataFrame, lengths: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Estimates for every day and window length of the listeners active in the window, and of those won, kept and lost since the window
    before. ``summaries`` may have several rows for a day, from several loads."""
    daily = summaries.groupBy("day").agg(F.theta_union_agg("listeners", F.lit(SKETCH_BITS)).alias("listeners"))
    spread = daily.select(F.col("day").alias("_day"), "listeners", F.explode(F.array(*map(F.lit, lengths))).alias("days"))
    spread = spread.select("days", "listeners", F.posexplode(F.sequence(F.lit(0), 2 * F.col("days") - 1)).alias("_i", "_ago"), "_day")
    spread = spread.select(F.date_add("_day", F.col("_ago").cast("int")).alias("day"), "days", "listeners", (F.col("_ago") < F.col("days")).alias("_in"))
    union = lambda of: F.theta_union_agg(F.when(of, F.col("listeners")), F.lit(SKETCH_BITS))
    windows = spread.join(daily.select("day"), "day").groupBy("day", "days").agg(union(F.col("_in")).alias("now"), union(~F.col("_in")).alias("before"))
    count = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")
    return windows.select(
        "day", "days", count(F.col("now")).alias("active_est"), count(F.theta_difference("now", "before")).alias("won_est"),
        count(F.theta_intersection("now", "before")).alias("kept_est"), count(F.theta_difference("before", "now")).alias("lost_est"),
    )
