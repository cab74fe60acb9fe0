"""Declared schemas of the inputs and of the star-schema tables.

Types follow the warehouse DDL the loads were designed for: free text and all natural keys are
strings, epoch milliseconds are BIGINT, session fields and calendar parts are INT, and the
unconstrained numeric columns (length, registration, coordinates, duration) are DOUBLE so that
fractions such as a latitude of 35.54968 survive.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 18 fields of one activity-log record, in the order the log files use.
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("artist", T.StringType()),
    ("auth", T.StringType()),
    ("firstName", T.StringType()),
    ("gender", T.StringType()),
    ("itemInSession", T.IntegerType()),
    ("lastName", T.StringType()),
    ("length", T.DoubleType()),
    ("level", T.StringType()),
    ("location", T.StringType()),
    ("method", T.StringType()),
    ("page", T.StringType()),
    ("registration", T.DoubleType()),
    ("sessionId", T.IntegerType()),
    ("song", T.StringType()),
    ("status", T.IntegerType()),
    ("ts", T.LongType()),
    ("userAgent", T.StringType()),
    ("userId", T.StringType()),
]
EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])
EVENT_COLUMNS = [n for n, _ in EVENT_FIELDS]

# The seven columns the staging step adds to each play.
CALENDAR_FIELDS: list[tuple[str, T.DataType]] = [
    ("start_time", T.LongType()),
    ("hour", T.IntegerType()),
    ("day", T.IntegerType()),
    ("week", T.IntegerType()),
    ("month", T.IntegerType()),
    ("year", T.IntegerType()),
    ("weekday", T.IntegerType()),
]
STAGED_EVENT_SCHEMA = T.StructType(
    list(EVENT_SCHEMA.fields) + [T.StructField(n, t, True) for n, t in CALENDAR_FIELDS]
)
STAGED_EVENT_COLUMNS = [f.name for f in STAGED_EVENT_SCHEMA.fields]

# The ten fields of one song metadata record.
SONG_FIELDS: list[tuple[str, T.DataType]] = [
    ("artist_id", T.StringType()),
    ("artist_latitude", T.DoubleType()),
    ("artist_location", T.StringType()),
    ("artist_longitude", T.DoubleType()),
    ("artist_name", T.StringType()),
    ("duration", T.DoubleType()),
    ("num_songs", T.IntegerType()),
    ("song_id", T.StringType()),
    ("title", T.StringType()),
    ("year", T.IntegerType()),
]
SONG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SONG_FIELDS])
SONG_COLUMNS = [n for n, _ in SONG_FIELDS]

LOG_LINE_SCHEMA = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A star-schema table: its columns, declared key, NOT NULL columns and storage layout."""

    name: str
    namespace: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    buckets: int = 0
    extra: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def qualified(self, prefix: str = "") -> str:
        return f"{prefix}{self.namespace}.{self.name}"


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SONGPLAYS = TableSpec(
    name="songplays",
    namespace="fact_tables",
    schema=_struct(
        ("songplay_id", T.LongType()),
        ("start_time", T.LongType()),
        ("user_id", T.StringType()),
        ("level", T.StringType()),
        ("song_id", T.StringType()),
        ("artist_id", T.StringType()),
        ("session_id", T.IntegerType()),
        ("location", T.StringType()),
        ("user_agent", T.StringType()),
    ),
    key=("songplay_id",),
    required=("songplay_id", "start_time"),
    sort_by=("start_time",),
    bucket_by=("user_id",),
    buckets=16,
)
USERS = TableSpec(
    name="users",
    namespace="dimension_tables",
    schema=_struct(
        ("user_id", T.StringType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("gender", T.StringType()),
        ("level", T.StringType()),
    ),
    key=("user_id",),
    required=("user_id",),
    sort_by=("user_id",),
)
SONGS = TableSpec(
    name="songs",
    namespace="dimension_tables",
    schema=_struct(
        ("song_id", T.StringType()),
        ("title", T.StringType()),
        ("artist_id", T.StringType()),
        ("year", T.IntegerType()),
        ("duration", T.DoubleType()),
    ),
    key=("song_id",),
    required=("song_id",),
    sort_by=("song_id",),
)
ARTISTS = TableSpec(
    name="artists",
    namespace="dimension_tables",
    schema=_struct(
        ("artist_id", T.StringType()),
        ("name", T.StringType()),
        ("location", T.StringType()),
        ("latitude", T.DoubleType()),
        ("longitude", T.DoubleType()),
    ),
    key=("artist_id",),
    required=("artist_id",),
    sort_by=("artist_id",),
)
TIME = TableSpec(
    name="time",
    namespace="dimension_tables",
    schema=_struct(*CALENDAR_FIELDS),
    key=("start_time",),
    required=("start_time",),
    sort_by=("start_time",),
)
STAGED_EVENTS = TableSpec(
    name="staging_events_table",
    namespace="staging_tables",
    schema=STAGED_EVENT_SCHEMA,
    key=(),
)
STAGED_SONGS = TableSpec(
    name="staging_songs_table",
    namespace="staging_tables",
    schema=SONG_SCHEMA,
    key=(),
)

STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = (STAGED_EVENTS, STAGED_SONGS) + STAR_TABLES
NAMESPACES = ("fact_tables", "dimension_tables", "staging_tables")
