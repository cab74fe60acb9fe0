"""Reports over the activity log and the star schema.

Aggregates over fact rows avoid materialising the (play, song) pairs where they can: plays are
first reduced to the grain the report needs (per title, per title and user, ...), joined to the
catalog reduced the same way, and the multiplicities are multiplied out. A title that holds a
large share of all plays then contributes one pre-aggregated row per (title, user) instead of one
row per play, and every aggregation has a map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import epoch_ms_to_timestamp, utc_date, week_start
from starmart.operators.joins import join_on
from starmart.operators.staging import PLAY_PAGE

def _count() -> Column:
    return F.count(F.lit(1)).cast("bigint")


def listener(col: str = "userId") -> Column:
    """The user id when it is a real listener (non-NULL, non-empty), else NULL."""
    return F.when(F.col(col) != F.lit(""), F.col(col))


def plays_of(log: DataFrame, with_time: bool = False) -> DataFrame:
    plays = log.where(F.col("page") == F.lit(PLAY_PAGE))
    return plays.where(F.col("ts").isNotNull()) if with_time else plays


def catalog_titles(songs: DataFrame, *cols: str) -> DataFrame:
    """Catalog rows that enter the fact (non-NULL song_id), reduced to ``title`` and ``cols``."""
    return songs.where(F.col("song_id").isNotNull() & F.col("title").isNotNull()).select("title", *cols)


def fact_per(log: DataFrame, songs: DataFrame, play_keys: list[str], song_keys: list[str]) -> DataFrame:
    """Fact rows pre-aggregated to (play_keys, song_keys) with their count ``n``.

    Plays (page 'NextSong', non-NULL ts) are counted per (song, play_keys), catalog rows per
    (title, song_keys); the join multiplies the two counts, which equals the number of fact
    rows at that grain.
    """
    p = plays_of(log, True).groupBy("song", *play_keys).agg(_count().alias("_np"))
    s = catalog_titles(songs, *song_keys).groupBy("title", *song_keys).agg(_count().alias("_ns"))
    j = join_on(p, s.withColumnRenamed("title", "_title"), ["song"], ["_title"])
    return j.groupBy(*play_keys, *song_keys).agg(F.sum(F.col("_np") * F.col("_ns")).cast("bigint").alias("n"))


def top_songs(log: DataFrame, songs: DataFrame, k: int = 20) -> DataFrame:
    per = fact_per(log, songs, ["userId"], ["song_id"])
    agg = per.groupBy("song_id").agg(F.sum("n").cast("bigint").alias("plays"), F.countDistinct("userId").cast("bigint").alias("listeners"))
    top = agg.orderBy(F.desc("plays"), F.asc("song_id")).limit(k)
    titles = songs.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(F.min("title").alias("title"))
    ranked = top.join(titles, "song_id", "left")
    w = Window.orderBy(F.desc("plays"), F.asc("song_id"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "song_id", "title", "plays", "listeners")


def top_artists(log: DataFrame, songs: DataFrame, k: int = 20) -> DataFrame:
    per = fact_per(log, songs, ["userId"], ["artist_id", "song_id"]).where(F.col("artist_id").isNotNull())
    agg = per.groupBy("artist_id").agg(
        F.sum("n").cast("bigint").alias("plays"),
        F.countDistinct("userId").cast("bigint").alias("listeners"),
        F.countDistinct("song_id").cast("bigint").alias("songs"),
    )
    top = agg.orderBy(F.desc("plays"), F.asc("artist_id")).limit(k)
    w = Window.orderBy(F.desc("plays"), F.asc("artist_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "artist_id", "plays", "listeners", "songs")


def plays_by_location(log: DataFrame) -> DataFrame:
    return plays_of(log).groupBy("location").agg(
        _count().alias("plays"),
        F.countDistinct(listener()).cast("bigint").alias("listeners"),
        F.count_if(F.col("level") == "paid").cast("bigint").alias("paid_plays"),
    )


def plays_by_user_agent(log: DataFrame) -> DataFrame:
    return plays_of(log).groupBy(F.col("userAgent").alias("user_agent")).agg(
        _count().alias("plays"), F.countDistinct(listener()).cast("bigint").alias("listeners")
    )


def daily_active_users(log: DataFrame) -> DataFrame:
    p = plays_of(log, True)
    return p.groupBy(utc_date("ts").alias("day")).agg(
        _count().alias("plays"),
        F.countDistinct(listener()).cast("bigint").alias("active_users"),
        F.countDistinct(F.when(F.col("level") == "paid", listener())).cast("bigint").alias("paid_users"),
    )


def hourly_play_volume(log: DataFrame) -> DataFrame:
    t = epoch_ms_to_timestamp("ts")
    return plays_of(log, True).groupBy(F.weekday(t).alias("weekday"), F.hour(t).alias("hour")).agg(
        _count().alias("plays"), F.sum("length").alias("listening_seconds")
    )


def listener_plays(log: DataFrame) -> DataFrame:
    """Plays with a real listener and a time."""
    return plays_of(log, True).where(listener().isNotNull())


def user_daily_listening(log: DataFrame) -> DataFrame:
    return listener_plays(log).groupBy(F.col("userId").alias("user_id"), utc_date("ts").alias("day")).agg(
        _count().alias("plays"), F.sum("length").alias("seconds"), F.countDistinct("song").cast("bigint").alias("distinct_songs")
    )


def new_vs_returning_users(log: DataFrame) -> DataFrame:
    days = listener_plays(log).select("userId", utc_date("ts").alias("day")).distinct()
    first = days.groupBy("userId").agg(F.min("day").alias("first_day"))
    j = days.join(first, "userId")
    return j.groupBy("day").agg(
        F.count_if(F.col("day") == F.col("first_day")).cast("bigint").alias("new_users"),
        F.count_if(F.col("day") != F.col("first_day")).cast("bigint").alias("returning_users"),
    )


def weekly_retention_cohorts(log: DataFrame) -> DataFrame:
    weeks = listener_plays(log).select("userId", week_start("ts").alias("week")).distinct()
    cohorts = weeks.groupBy("userId").agg(F.min("week").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(_count().alias("cohort_size"))
    active = weeks.join(cohorts, "userId").groupBy(
        "cohort", (F.datediff("week", "cohort") / 7).cast("int").alias("weeks_after")
    ).agg(_count().alias("active_users"))
    return active.join(sizes, "cohort").select("cohort", "weeks_after", "cohort_size", "active_users")


def churned_users(log: DataFrame) -> DataFrame:
    cancels = (
        log.where((F.col("page") == "Cancellation Confirmation") & listener().isNotNull() & F.col("ts").isNotNull())
        .groupBy("userId")
        .agg(F.min("ts").alias("cancelled_at"))
    )
    rows = log.where(listener().isNotNull() & F.col("ts").isNotNull()).select("userId", "ts", "page", "level")
    j = join_on(rows, cancels.withColumnRenamed("userId", "_uid"), ["userId"], ["_uid"])
    before = F.col("ts") < F.col("cancelled_at")
    agg = j.groupBy("userId", "cancelled_at").agg(
        F.count_if(before & (F.col("page") == PLAY_PAGE)).cast("bigint").alias("plays_before"),
        F.max_by(F.col("level"), F.when(before, F.struct(F.col("ts"), (F.col("level") == "paid").alias("p")))).alias("last_level"),
    )
    out = cancels.join(agg, ["userId", "cancelled_at"], "left")
    return out.select(
        F.col("userId").alias("user_id"), "cancelled_at", F.coalesce("plays_before", F.lit(0)).cast("bigint").alias("plays_before"), "last_level"
    )


def ad_exposure(log: DataFrame) -> DataFrame:
    rows = log.where((F.col("level") == "free") & listener().isNotNull() & F.col("ts").isNotNull())
    advert = F.col("page") == "Roll Advert"
    return rows.groupBy(utc_date("ts").alias("day")).agg(
        F.count_if(advert).cast("bigint").alias("adverts"),
        F.count_if(F.col("page") == PLAY_PAGE).cast("bigint").alias("plays"),
        F.countDistinct(F.when(advert, F.col("userId"))).cast("bigint").alias("users_with_ads"),
    )


def upgrade_funnel(log: DataFrame) -> DataFrame:
    rows = log.where(F.col("ts").isNotNull())
    per_session = rows.groupBy("sessionId").agg(
        F.min(F.when(F.col("page") == "Upgrade", F.col("ts"))).alias("up"),
        F.max(F.when(F.col("page") == "Submit Upgrade", F.col("ts"))).alias("up_sub"),
        F.min(F.when(F.col("page") == "Downgrade", F.col("ts"))).alias("down"),
        F.max(F.when(F.col("page") == "Submit Downgrade", F.col("ts"))).alias("down_sub"),
    )
    totals = per_session.agg(
        F.count("up").cast("bigint").alias("uv"),
        F.count_if(F.col("up_sub") >= F.col("up")).cast("bigint").alias("us"),
        F.count("down").cast("bigint").alias("dv"),
        F.count_if(F.col("down_sub") >= F.col("down")).cast("bigint").alias("ds"),
    )
    return totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("upgrade").alias("funnel"), F.col("uv").alias("sessions_visited"), F.col("us").alias("sessions_submitted")),
                F.struct(F.lit("downgrade").alias("funnel"), F.col("dv").alias("sessions_visited"), F.col("ds").alias("sessions_submitted")),
            )
        ).alias("f")
    ).select("f.*")


def _fact_per_song(log: DataFrame, songs: DataFrame, key: str) -> DataFrame:
    """Fact rows per ``key`` (song_id or artist_id) of the catalog rows that enter the fact."""
    return fact_per(log, songs, [], [key]).where(F.col(key).isNotNull()).withColumnRenamed("n", "fact_rows")


def song_decade_profile(log: DataFrame, songs: DataFrame) -> DataFrame:
    from starmart.operators.star import dim_songs

    dims = dim_songs(songs)
    decade = F.when((F.col("year") != 0) & F.col("year").isNotNull(), F.col("year") - F.col("year") % 10)
    song_decades = dims.select("song_id", decade.cast("int").alias("decade")).distinct()
    per_song = _fact_per_song(log, songs, "song_id")
    j = song_decades.join(per_song, "song_id", "left")
    return j.groupBy("decade").agg(
        F.countDistinct("song_id").cast("bigint").alias("songs"), F.coalesce(F.sum("fact_rows"), F.lit(0)).cast("bigint").alias("plays")
    )


def artist_geo_grid(log: DataFrame, songs: DataFrame) -> DataFrame:
    from starmart.operators.star import dim_artists

    arts = dim_artists(songs).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    cells = arts.select(
        "artist_id",
        (F.floor(F.col("latitude") / 10) * 10).cast("int").alias("lat_cell"),
        (F.floor(F.col("longitude") / 10) * 10).cast("int").alias("lon_cell"),
    ).distinct()
    per_artist = _fact_per_song(log, songs, "artist_id")
    j = cells.join(per_artist, "artist_id", "left")
    return j.groupBy("lat_cell", "lon_cell").agg(
        F.countDistinct("artist_id").cast("bigint").alias("artists"), F.coalesce(F.sum("fact_rows"), F.lit(0)).cast("bigint").alias("plays")
    )


def late_event_report(log: DataFrame) -> DataFrame:
    file_date = F.to_date(F.regexp_extract("log_file", r"(\d{4}-\d{2}-\d{2})", 1))
    rows = log.where(F.col("ts").isNotNull()).select("log_file", F.datediff(file_date, utc_date("ts")).alias("lag_days"))
    return rows.groupBy("lag_days").agg(_count().alias("events"), F.countDistinct("log_file").cast("bigint").alias("files"))


def unmatched_plays(log: DataFrame, songs: DataFrame) -> DataFrame:
    p = plays_of(log).where(F.col("song").isNotNull()).groupBy("song", "userId").agg(_count().alias("n"))
    titles = catalog_titles(songs).distinct()
    un = p.join(titles, p.song == titles.title, "left_anti")
    return un.groupBy("song").agg(F.sum("n").cast("bigint").alias("plays"), F.countDistinct("userId").cast("bigint").alias("listeners"))


def title_fanout(log: DataFrame, songs: DataFrame) -> DataFrame:
    p = plays_of(log).where(F.col("song").isNotNull()).groupBy(F.col("song").alias("title")).agg(_count().alias("plays"))
    s = catalog_titles(songs, "song_id").groupBy("title").agg(
        _count().alias("songs"), F.countDistinct("song_id").cast("bigint").alias("distinct_song_ids")
    )
    return p.join(s, "title").select("title", "plays", "songs", "distinct_song_ids", (F.col("plays") * F.col("songs")).cast("bigint").alias("pairs"))


def artist_attribute_conflicts(songs: DataFrame) -> DataFrame:
    rows = songs.where(F.col("artist_id").isNotNull())
    variants = rows.select("artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude").distinct()
    v = variants.groupBy("artist_id").agg(_count().alias("variants")).where(F.col("variants") >= 2)
    s = rows.groupBy("artist_id").agg(F.countDistinct("song_id").cast("bigint").alias("songs"))
    return v.join(s, "artist_id")


def length_duration_mismatch(log: DataFrame, songs: DataFrame, tolerance: float = 1.0) -> DataFrame:
    p = plays_of(log).where(F.col("length").isNotNull()).groupBy("song", "length").agg(_count().alias("_np"))
    s = catalog_titles(songs, "song_id", "duration").where(F.col("duration").isNotNull()).groupBy("title", "song_id", "duration").agg(_count().alias("_ns"))
    j = join_on(p, s.withColumnRenamed("title", "_title"), ["song"], ["_title"])
    diff = F.abs(F.col("length") - F.col("duration"))
    bad = j.where(diff > F.lit(tolerance))
    return bad.groupBy("song_id").agg(F.sum(F.col("_np") * F.col("_ns")).cast("bigint").alias("mismatched"), F.max(diff).alias("max_abs_diff"))


def latest_user_level(log: DataFrame) -> DataFrame:
    rows = plays_of(log, True).where(F.col("userId").isNotNull())
    order = F.struct(F.col("ts"), (F.col("level") == "paid").alias("paid"), "firstName", "lastName", "gender")
    picked = rows.groupBy("userId").agg(F.max_by(F.struct("firstName", "lastName", "gender", "level"), order).alias("r"))
    return picked.select(
        F.col("userId").alias("user_id"),
        F.col("r.firstName").alias("first_name"),
        F.col("r.lastName").alias("last_name"),
        F.col("r.gender").alias("gender"),
        F.col("r.level").alias("level"),
    )


def listening_streaks(log: DataFrame) -> DataFrame:
    """Longest run of consecutive active UTC days per listener.

    The window runs over one listener's distinct active days, so its size is bounded by the
    number of days the data spans, not by how many plays the listener has.
    """
    days = listener_plays(log).select(F.col("userId").alias("user_id"), utc_date("ts").alias("day")).distinct()
    w = Window.partitionBy("user_id").orderBy("day")
    runs = days.withColumn("grp", F.date_sub(F.col("day"), F.row_number().over(w).cast("int")))
    per_run = runs.groupBy("user_id", "grp").agg(_count().alias("len"), F.min("day").alias("start"))
    key = F.struct(F.col("len"), (-F.unix_date("start")).alias("early"))
    return per_run.groupBy("user_id").agg(
        F.max("len").cast("int").alias("longest_streak"),
        F.max_by("start", key).alias("streak_start"),
        F.sum("len").cast("int").alias("active_days"),
    )


class RepeatedKey(ValueError):
    """A dimension used in a report has a key on more than one row."""


def star_report(fact: DataFrame, dims: dict[str, tuple[DataFrame, str]], by: list[str]) -> DataFrame:
    """Plays and distinct listeners of the fact grouped by dimension attributes.

    ``dims`` maps a name to (dimension frame, key column shared with the fact). A dimension whose
    key repeats would multiply fact rows, so it is rejected before the join.
    """
    out = fact
    for name, (dim, key) in dims.items():
        repeated = dim.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).limit(1).count()
        if repeated:
            raise RepeatedKey(f"{name}.{key} repeats; join it after choosing one row per key")
        out = out.join(dim, key, "inner")
    return out.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("plays"), F.countDistinct("user_id").cast("bigint").alias("listeners"))
