"""How songs are listened to: skips, plays at the same time, session lengths, coverage of the catalog and shared listeners.

Every analysis counts a file line once, however often its file was delivered. Totals that run over all plays are taken in two
steps, first within short ranges and then over one row per range, so that no task orders the whole log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import calendar_month, calendar_year, epoch_ms_to_timestamp, utc_date
from starmart.functions.text import normalize_title
from starmart.operators.ordered import HOUR_MS, previous_value
from starmart.operators.reports import catalog_titles, fact_per, plays_of, top_artists

DAY_MS = 86_400_000
PERCENTS = (25, 50, 75, 90, 99)


def plays_with_next(log: DataFrame) -> DataFrame:
    """Each play's line, ``sessionId``, ``ts``, ``song`` and ``length``, and ``next_ts``: when a later play of its session starts."""
    plays = plays_of(log, True).select("log_file", "line_no", "sessionId", "ts", "song", "length").distinct()
    starts = plays.where("sessionId IS NOT NULL").select("sessionId", "ts").distinct()
    return plays.join(previous_value(starts, ["sessionId"], ["ts"], F.col("ts"), "next_ts", reverse=True), ["sessionId", "ts"], "left")


def song_skip_rates(log: DataFrame) -> DataFrame:
    """Per song: plays followed by another in their session, and how many of them it cut short."""
    judged = plays_with_next(log).where("song IS NOT NULL AND length IS NOT NULL AND next_ts IS NOT NULL")
    rates = judged.groupBy("song").agg(F.count("*").alias("plays"), F.count_if(F.expr("(next_ts - ts) / 1000D < length")).alias("skipped"))
    return rates.withColumn("skip_rate", F.col("skipped") / F.col("plays"))


def peak_concurrent_plays(log: DataFrame) -> DataFrame:
    """Per UTC day: the most songs playing at one millisecond, and the first millisecond with so many.

    A play ends with its length or with the next play of its session. Starts and ends are summed per millisecond, then within
    each hour, and the hours' totals are carried forward.
    """
    plays = plays_with_next(log).where("length IS NOT NULL")
    # The first whole millisecond that is no longer within the length; rounding may put the product one off.
    near = F.ceil(F.col("length") * 1000)
    over = F.when((near - 1) / F.lit(1000.0) >= F.col("length"), near - 1).when(near / F.lit(1000.0) < F.col("length"), near + 1).otherwise(near)
    spans = plays.select("ts", F.least(F.col("ts") + over, "next_ts").alias("end"))
    midnight = F.floor(F.col("ts") / DAY_MS) * DAY_MS
    change = lambda at, by: F.struct(at.cast("long").alias("at"), F.lit(by).alias("by"))
    runs = F.col("end") > F.col("ts")
    changes = spans.select(F.explode(F.array(change(midnight, 0), change(F.col("ts"), F.when(runs, 1).otherwise(0)), change(F.greatest("ts", "end"), F.when(runs, -1).otherwise(0)))).alias("x"))
    per_ms = changes.groupBy("x.at").agg(F.sum("x.by").alias("by")).withColumn("hour", F.floor(F.col("at") / HOUR_MS))
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = per_ms.groupBy("hour").agg(F.sum("by").alias("by")).select("hour", F.coalesce(F.sum("by").over(before), F.lit(0)).alias("carried"))
    so_far = F.sum("by").over(Window.partitionBy("hour").orderBy("at"))
    running = per_ms.withColumn("so_far", so_far).join(hours, "hour").select("at", (F.col("so_far") + F.col("carried")).alias("playing"))
    peaks = running.groupBy(utc_date("at").alias("day")).agg(F.max(F.struct("playing", (-F.col("at")).alias("before"))).alias("peak"))
    days = spans.select(utc_date("ts").alias("day")).distinct()
    return peaks.join(days, "day", "left_semi").select("day", F.col("peak.playing").alias("peak_plays"), (-F.col("peak.before")).alias("peak_at"))


def exact_percentiles(values: DataFrame, key: str, value: str, percents: Sequence[int], width: int) -> DataFrame:
    """``key``, ``pct`` and ``value``: the least value that at least ``pct`` percent of the key's rows do not exceed.

    Rows are counted per range of ``width`` values; only the ranges that hold a wanted value are then ordered.
    """
    counts = values.groupBy(key, value).agg(F.count("*").alias("n")).withColumn("range", F.floor(F.col(value) / width))
    ranges = counts.groupBy(key, "range").agg(F.sum("n").alias("n"))
    per_key = Window.partitionBy(key)
    upto = ranges.select(key, "range", "n", F.sum("n").over(per_key.orderBy("range")).alias("upto"), F.sum("n").over(per_key).alias("total"))
    wanted = upto.withColumn("pct", F.explode(F.array(*[F.lit(p) for p in percents]))).withColumn("before", F.col("upto") - F.col("n"))
    wanted = wanted.where("100 * before < pct * total AND 100 * upto >= pct * total").select(F.col(key).alias("_key"), F.col("range").alias("_range"), "pct", "before", "total")
    inside = counts.join(wanted, F.col(key).eqNullSafe(F.col("_key")) & (F.col("range") == F.col("_range")))
    reached = inside.withColumn("upto", F.col("before") + F.sum("n").over(Window.partitionBy(key, "pct").orderBy(value)))
    return reached.where("100 * upto >= pct * total").groupBy(key, "pct").agg(F.min(value).alias(value), F.first("total").alias("sessions"))


def session_length_distribution(log: DataFrame) -> DataFrame:
    """Per subscription level: quantiles of how long sessions last and how many plays they hold.

    A session has the level of its latest event. Events without a session number belong to none.
    """
    events = log.where("ts IS NOT NULL AND sessionId IS NOT NULL").select("log_file", "line_no", "sessionId", "ts", "level", "page").distinct()
    sessions = events.groupBy("sessionId").agg(
        F.max(F.struct("ts", "level"))["level"].alias("level"), (F.max("ts") - F.min("ts")).alias("duration_ms"), F.count_if(F.col("page") == "NextSong").alias("plays")
    )
    lasting = exact_percentiles(sessions, "level", "duration_ms", PERCENTS, 60_000)
    holding = exact_percentiles(sessions, "level", "plays", PERCENTS, 1000).select(F.col("level").alias("_level"), F.col("pct").alias("_pct"), "plays")
    both = lasting.join(holding, F.col("level").eqNullSafe(F.col("_level")) & (F.col("pct") == F.col("_pct")))
    return both.select("level", "pct", "sessions", "duration_ms", "plays")


def monthly_songs(log: DataFrame, songs: DataFrame) -> DataFrame:
    """The songs and artists played in each UTC month, each combination once."""
    at = epoch_ms_to_timestamp("ts")
    dated = log.select("page", "song", "ts", calendar_year(at).alias("play_year"), calendar_month(at).alias("play_month"))
    return fact_per(dated, songs, ["play_year", "play_month"], ["song_id", "artist_id"]).drop("n")


def catalog_coverage(played: DataFrame, songs: DataFrame) -> DataFrame:
    """Per month of :func:`monthly_songs`: how many of all catalog songs and artists were played at all."""
    sizes = songs.agg(F.countDistinct("song_id").alias("songs"), F.countDistinct("artist_id").alias("artists"))
    months = played.groupBy(F.col("play_year").alias("year"), F.col("play_month").alias("month")).agg(
        F.countDistinct("song_id").alias("songs_played"), F.countDistinct("artist_id").alias("artists_played")
    )
    share = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))
    return months.crossJoin(sizes).select(
        "year", "month", "songs", "songs_played", share("songs_played", "songs").alias("song_share"),
        "artists", "artists_played", share("artists_played", "artists").alias("artist_share"),
    )


def unplayed_songs(played: DataFrame, songs: DataFrame) -> DataFrame:
    """Ids and titles of the catalog songs that no month played."""
    return songs.where("song_id IS NOT NULL").select("song_id", "title", "artist_id").distinct().join(played, "song_id", "left_anti")


def artist_listener_overlap(log: DataFrame, songs: DataFrame) -> DataFrame:
    """How many listeners each of the most played artists shares with every other artist."""
    heard = fact_per(log, songs, ["userId"], ["artist_id"]).where("artist_id IS NOT NULL AND userId <> ''").select("userId", "artist_id")
    top = top_artists(log, songs).select(F.col("rank").alias("top_rank"), F.col("artist_id").alias("top_artist_id"))
    sizes = heard.groupBy("artist_id").agg(F.count("*").alias("artist_listeners"))
    fans = heard.withColumnRenamed("artist_id", "top_artist_id").join(top, "top_artist_id")
    shared = fans.join(heard, "userId").where("artist_id <> top_artist_id").groupBy("top_rank", "top_artist_id", "artist_id").agg(F.count("*").alias("shared_listeners"))
    top_sizes = sizes.select(F.col("artist_id").alias("top_artist_id"), F.col("artist_listeners").alias("top_listeners"))
    return shared.join(top_sizes, "top_artist_id").join(sizes, "artist_id").select(
        "top_rank", "top_artist_id", "artist_id", "shared_listeners", "top_listeners", "artist_listeners"
    )


def normalized(df: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out``, the normalised ``column``; each distinct text is normalised once."""
    texts = df.select(F.col(column).alias("_raw")).where("_raw IS NOT NULL").distinct().select("_raw", normalize_title("_raw").alias(out))
    return df.join(texts, df[column] == texts["_raw"], "left").drop("_raw")


def attribute_plays_to_songs(log: DataFrame, songs: DataFrame, kept: tuple[str, ...] = ()) -> DataFrame:
    """Each play with the one catalog song that fits it best: by title, then artist, then the nearest length, then the least ids.

    Plays that agree in title, artist and length are decided together. ``kept`` names further columns of the log to return.
    """
    plays = plays_of(log).select("log_file", "line_no", "song", "artist", "length", *kept).distinct()
    asked: list[Column] = [F.col(c) for c in ("song", "artist", "length")]
    kinds = normalized(normalized(plays.select(*asked).distinct(), "song", "_title"), "artist", "_artist")
    catalog = catalog_titles(songs, "song_id", "artist_id", "artist_name", "duration").distinct()
    catalog = normalized(normalized(catalog, "title", "_title"), "artist_name", "_name")
    same_artist = F.coalesce(F.col("_artist") == F.col("_name"), F.lit(False))
    distance = F.when(F.col("length").isNotNull(), F.coalesce(F.abs(F.col("length") - F.col("duration")), F.lit(float("inf"))))
    order = F.struct(~same_artist, distance, "song_id", F.col("artist_id").isNull(), "artist_id")
    choice = F.struct("song_id", "artist_id", F.when(same_artist, "artist").otherwise("title").alias("matched_on"))
    best = kinds.join(catalog, "_title").groupBy(*asked).agg(F.min_by(choice, order).alias("best"))
    best = best.select(*[c.alias(f"_{i}") for i, c in enumerate(asked)], "best")
    same = F.col("song").eqNullSafe(F.col("_0")) & F.col("artist").eqNullSafe(F.col("_1")) & F.col("length").eqNullSafe(F.col("_2"))
    return plays.join(best, same, "left").select(
        "log_file", "line_no", "best.song_id", "best.artist_id", F.coalesce("best.matched_on", F.lit("none")).alias("matched_on"), *kept
    )


def artist_payout_shares(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Each artist's share of the paid plays of a UTC month: of all plays pooled, and of each listener's plays, averaged over listeners.

    Every play counts for one artist. In ``listener_share`` each listener weighs the same, however much they play.
    """
    paid = attribute_plays_to_songs(log.where("level = 'paid' AND ts IS NOT NULL AND userId <> ''"), songs, ("ts", "userId")).where("artist_id IS NOT NULL")
    month, at = ["year", "month"], epoch_ms_to_timestamp("ts")
    heard = paid.groupBy(calendar_year(at).alias("year"), calendar_month(at).alias("month"), "userId", "artist_id").agg(F.count(F.lit(1)).alias("n"))
    listeners = heard.groupBy(*month, "userId").agg(F.sum("n").alias("own"))
    months = listeners.groupBy(*month).agg(F.sum("own").alias("pool"), F.count(F.lit(1)).alias("listeners"))
    artists = heard.join(listeners, [*month, "userId"]).groupBy(*month, "artist_id").agg(F.sum("n").alias("plays"), F.sum(F.col("n") / F.col("own")).alias("shares"))
    return artists.join(months, month).select(
        *month, "artist_id", "plays", (F.col("plays") / F.col("pool")).alias("pooled_share"), (F.col("shares") / F.col("listeners")).alias("listener_share")
    )


def user_history(versions: DataFrame) -> DataFrame:
    """Periods in which a user's name, gender and level stayed the same.

    ``versions`` holds ``user_id``, the four attributes and the time ``updated_at`` at which they held. Of several versions at one
    time the greatest counts.
    """
    kept = ["level", "first_name", "last_name", "gender"]
    at_once = versions.groupBy("user_id", F.unix_micros("updated_at").alias("at")).agg(F.max(F.struct(*kept)).alias("is"))
    day = F.floor(F.col("at") / F.lit(1000 * DAY_MS))
    known = previous_value(at_once, ["user_id"], ["at"], F.col("is"), "was", chunk=day)
    starts = known.where(~F.col("is").eqNullSafe(F.col("was"))).select("user_id", "at", "is")
    periods = previous_value(starts, ["user_id"], ["at"], F.col("at"), "until", chunk=day, reverse=True)
    return periods.select(
        "user_id", "is.first_name", "is.last_name", "is.gender", "is.level",
        F.timestamp_micros("at").alias("valid_from"), F.timestamp_micros("until").alias("valid_to"), F.col("until").isNull().alias("is_current"),
    )
