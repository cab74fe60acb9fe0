"""The star schema: the songplays fact, the four dimensions and the fact's surrogate key.

Semantics kept on purpose:

* Plays match catalog songs on the exact title alone (optionally also artist name and length).
  Shared titles and repeated catalog rows multiply fact rows; unmatched plays give none.
* Dimensions are ``DISTINCT`` over the whole row, so a user seen at two levels has two rows; the
  declared key is reported by the checks, not enforced by dropping rows.
* ``''`` is a valid user id; only NULL ids are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import calendar_columns
from starmart.operators.joins import join_on
from starmart.operators.staging import filter_song_plays
from starmart.schemas import SONGPLAYS

FACT_COLUMNS = [f.name for f in SONGPLAYS.schema.fields]
FACT_ORDER = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]

# Play field -> catalog field used by the two match rules.
TITLE_MATCH = (("song", "title"),)
STRICT_MATCH = (("song", "title"), ("artist", "artist_name"), ("length", "duration"))


def catalog_songs(songs: DataFrame, columns: Sequence[str] = ("title", "song_id", "artist_id")) -> DataFrame:
    """Catalog rows that can enter the fact: non-NULL ``song_id``; repeats kept."""
    return songs.where(F.col("song_id").isNotNull()).select(*columns)


def play_song_pairs(
    plays: DataFrame,
    songs: DataFrame,
    match: Sequence[tuple[str, str]] = TITLE_MATCH,
    play_columns: Sequence[str] | None = None,
    song_columns: Sequence[str] = ("song_id", "artist_id"),
) -> DataFrame:
    """One row per (play, catalog song) pair agreeing on every ``match`` field.

    ``plays`` are staged events or raw log rows that are already plays; ``songs`` is the staged
    catalog. NULL on either side of a match field never matches. The song-side columns are
    renamed ``_m_<field>`` for the join and dropped afterwards. Each task looks its plays up among
    its share of the songs: sorting them instead would gather all plays of a very common title first.
    """
    if play_columns is None:
        play_columns = plays.columns
    play_keys = [p for p, _ in match]
    need = list(dict.fromkeys(list(play_columns) + play_keys))
    left = plays.select(*need)
    right_cols = list(dict.fromkeys([s for _, s in match] + list(song_columns)))
    right = catalog_songs(songs, right_cols).select(
        *[F.col(s).alias(f"_m_{s}") for _, s in match],
        *[F.col(c) for c in song_columns],
    ).hint("shuffle_hash")
    joined = join_on(left, right, play_keys, [f"_m_{s}" for _, s in match], "inner")
    return joined.select(*play_columns, *song_columns)


def fact_rows(pairs: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Project play/song pairs to the fact columns (without the surrogate key) and any ``extra`` ones."""
    return pairs.select(
        F.col("ts").cast("bigint").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        *extra,
    )


def songplay_rows(
    events: DataFrame,
    songs: DataFrame,
    match: Sequence[tuple[str, str]] = TITLE_MATCH,
    keep_null_time: bool = False,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Fact rows (no key) from raw or staged events and the staged catalog.

    Pairs whose play has a NULL ``ts`` are left out unless ``keep_null_time`` (used by the
    NOT NULL check, which must see them). ``extra`` columns of the events are carried along.
    """
    plays = filter_song_plays(events)
    if not keep_null_time:
        plays = plays.where(F.col("ts").isNotNull())
    cols = ["ts", "userId", "level", "sessionId", "location", "userAgent", *extra]
    pairs = play_song_pairs(plays, songs, match, play_columns=cols)
    return fact_rows(pairs, extra)


def null_time_pairs(events: DataFrame, songs: DataFrame, match: Sequence[tuple[str, str]] = TITLE_MATCH) -> DataFrame:
    """Matched plays that the fact drops because their ``ts`` is NULL (for reporting)."""
    plays = filter_song_plays(events).where(F.col("ts").isNull())
    return fact_rows(play_song_pairs(plays, songs, match, play_columns=["ts", "userId", "level", "sessionId", "location", "userAgent"]))


def add_surrogate_key(
    df: DataFrame,
    name: str = "songplay_id",
    order: Sequence[str] = FACT_ORDER,
    buckets: int = 256,
    start: int = 0,
) -> DataFrame:
    """Give each row a unique, dense, reproducible BIGINT id.

    Rows are spread over ``buckets`` groups by a hash of the ``order`` columns; each group's row
    count gives it an offset (a running sum over at most ``buckets`` rows, broadcast), and rows
    are numbered inside their group in ``order``. The work is spread evenly over ``buckets``
    tasks, no single task numbers all rows, and the ids do not depend on input partitioning:
    rows that tie in ``order`` are identical, so any order among them gives the same table.

    ``start`` is the first id; appends pass one more than the stored maximum.
    """
    h = F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(buckets)).cast("int")
    tagged = df.withColumn("_bucket", h)
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, ["_before"])
    offsets = offsets.withColumn("_base", F.lit(start).cast("bigint"))
    w = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    numbered = tagged.join(F.broadcast(offsets), "_bucket").withColumn(
        name, (F.col("_base") + F.col("_before") + F.row_number().over(w) - 1).cast("bigint")
    )
    return numbered.drop("_bucket", "_before", "_base")


def number_rows(df: DataFrame, start: int = 0, name: str = "songplay_id") -> DataFrame:
    """Give each row a unique id from ``start`` on, with gaps, as it is written: no row moves for it."""
    return df.withColumn(name, F.monotonically_increasing_id() + F.lit(start).cast("bigint"))


def build_songplays(events: DataFrame, songs: DataFrame, match: Sequence[tuple[str, str]] = TITLE_MATCH, start: int = 0) -> DataFrame:
    """The songplays fact with its surrogate key, columns in table order."""
    return number_rows(songplay_rows(events, songs, match), start).select(*FACT_COLUMNS)


def dim_users(events: DataFrame) -> DataFrame:
    """Distinct (user_id, first_name, last_name, gender, level) of plays with a non-NULL id."""
    return (
        filter_song_plays(events)
        .where(F.col("userId").isNotNull())
        .select(
            F.col("userId").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )


def dim_songs(songs: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) of catalog rows with an id."""
    return (
        songs.where(F.col("song_id").isNotNull())
        .select("song_id", "title", "artist_id", F.col("year").cast("int").alias("year"), F.col("duration").cast("double").alias("duration"))
        .distinct()
    )


def dim_artists(songs: DataFrame) -> DataFrame:
    """Distinct (artist_id, name, location, latitude, longitude) of catalog rows with an artist id."""
    return (
        songs.where(F.col("artist_id").isNotNull())
        .select(
            "artist_id",
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            F.col("artist_latitude").cast("double").alias("latitude"),
            F.col("artist_longitude").cast("double").alias("longitude"),
        )
        .distinct()
    )


def dim_time(events: DataFrame) -> DataFrame:
    """One row per distinct non-NULL play time with its UTC calendar fields.

    Times are de-duplicated first, so the calendar is computed once per distinct millisecond.
    """
    times = filter_song_plays(events).where(F.col("ts").isNotNull()).select("ts").distinct()
    return times.select(*calendar_columns("ts"))
