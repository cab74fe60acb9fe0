"""Load, append and export the star schema.

:func:`build_star_schema` stages both sources, derives the fact and the four dimensions from what was staged, counts rows and
NULLs while writing, and only then publishes all seven tables at once: a run that fails a check or stops before that leaves
the previous load in place.

:func:`append_star_schema` adds a batch of new plays: fact ids continue above the stored maximum, and ``users`` and ``time`` receive
the batch's distinct rows. All three change at once, so a stopped append can be repeated.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.operators import checks, star
from starmart.operators.staging import filter_song_plays, stage_events
from starmart.schemas import (
    ARTISTS,
    EVENT_COLUMNS,
    SONG_COLUMNS,
    SONGPLAYS,
    SONGS,
    STAGED_EVENTS,
    STAGED_SONGS,
    TIME,
    USERS,
    TableSpec,
)
from starmart.sources import tables as tbl


@dataclass(frozen=True)
class StarWarehouse:
    """Where the star schema lives: namespaces get ``prefix`` in front of their names."""

    prefix: str = ""

    def name(self, spec: TableSpec) -> str:
        return f"{self.prefix}{spec.namespace}.{spec.name}"

    def namespaces(self) -> list[str]:
        return sorted({f"{self.prefix}{s.namespace}" for s in (SONGPLAYS, USERS, STAGED_EVENTS)})


OUTPUTS = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
PK_COLUMNS = {"users": "user_id", "songs": "song_id", "artists": "artist_id", "time": "start_time"}


def derive_outputs(staged_events: DataFrame, staged_songs: DataFrame) -> dict[TableSpec, DataFrame]:
    """The five star tables computed from the staged events and songs."""
    return {
        SONGPLAYS: star.build_songplays(staged_events, staged_songs),
        USERS: star.dim_users(staged_events),
        SONGS: star.dim_songs(staged_songs),
        ARTISTS: star.dim_artists(staged_songs),
        TIME: star.dim_time(staged_events),
    }


# What the sources must hold for every row to reach the star tables.
SOURCE_KEYS = {STAGED_EVENTS: ("ts", "userId"), STAGED_SONGS: ("song_id", "artist_id")}


def store_star_schema(spark: SparkSession, log: DataFrame, songs: DataFrame, wh: StarWarehouse = StarWarehouse(), reject_nulls: bool = False) -> tuple[dict[TableSpec, DataFrame], dict[TableSpec, int], DataFrame]:
    """Replace the star schema with one built from ``log`` and ``songs``.

    Returns the seven tables as written, their row counts, and the repeated dimension keys. Rows whose key is NULL in a source stay
    out of the tables that need it. With ``reject_nulls`` they fail the load instead: it raises
    :class:`~starmart.operators.checks.CheckFailed`, and no table changes.
    """
    tbl.create_namespaces(spark, wh.namespaces())
    counted, versions = {}, {}

    def write(spec: TableSpec, df: DataFrame) -> DataFrame:
        counted[spec] = Observation()
        versions[spec] = tbl.write_spec_version(df, replace(spec, required=SOURCE_KEYS.get(spec, spec.required)), wh.name(spec), counted[spec])
        return tbl.read_version(spark, versions[spec])

    staged = {STAGED_EVENTS: write(STAGED_EVENTS, stage_events(log)), STAGED_SONGS: write(STAGED_SONGS, songs.select(*SONG_COLUMNS))}
    nulls = {f"{s.name}.{c}": counted[s].get[c] for s, keys in SOURCE_KEYS.items() for c in keys}
    if reject_nulls and any(nulls.values()):
        raise checks.CheckFailed("NULLs in key columns: " + ", ".join(f"{c}={n}" for c, n in nulls.items() if n))
    outputs = {spec: write(spec, df) for spec, df in derive_outputs(*staged.values()).items()}
    if missing := [f"{s.name}.{c}" for s in outputs for c in s.required if counted[s].get[c]]:
        raise checks.CheckFailed("NULLs in required columns: " + ", ".join(missing))
    keys = {s.name: df for s, df in outputs.items() if s.name in PK_COLUMNS}
    repeats = tbl.write_version(checks.check_primary_key(keys, PK_COLUMNS), f"{wh.prefix}{STAGED_EVENTS.namespace}.dimension_key_repeats")
    tbl.publish(spark, [*versions.values(), repeats])
    return staged | outputs, {s: counted[s].get["rows"] for s in versions}, tbl.read_version(spark, repeats)


def build_star_schema(
    spark: SparkSession,
    log: DataFrame,
    songs: DataFrame,
    wh: StarWarehouse = StarWarehouse(),
    reject_nulls: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """:func:`store_star_schema`, returning the row counts of the five star tables and the repeated dimension keys."""
    _, counts, repeats = store_star_schema(spark, log, songs, wh, reject_nulls)
    return spark.createDataFrame([(s.name, counts[s]) for s in OUTPUTS], "table_name string, row_count bigint"), repeats


def append_star_schema(
    spark: SparkSession,
    new_log: DataFrame,
    songs: DataFrame,
    wh: StarWarehouse = StarWarehouse(),
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Append new plays to an existing star schema; returns the fact rows added.

    Fact ids start one above the stored maximum. ``users`` and ``time`` get the batch's distinct rows (rows equal to stored ones
    remain repeated, as a plain insert would leave them); ``songs`` and ``artists`` are unchanged. ``extra`` names further columns
    of the fact, computed from the columns of ``new_log``; the stored table gains those that it lacks, with NULL in its old rows.
    """
    fact, extra = wh.name(SONGPLAYS), extra or {}
    tbl.open_tables(spark, [wh.name(s) for s in OUTPUTS])
    columns = spark.table(fact).schema
    start = spark.table(fact).agg(F.coalesce(F.max("songplay_id") + 1, F.lit(0))).first()[0]
    plays = filter_song_plays(new_log).select(*EVENT_COLUMNS, *[c.alias(n) for n, c in extra.items()])
    arrived = tbl.write_version(plays, f"{wh.prefix}{STAGED_EVENTS.namespace}.arrived_plays")  # raw lines are parsed once for all three
    plays = tbl.read_version(spark, arrived)
    added = star.number_rows(star.songplay_rows(plays, songs, extra=list(extra)), start)
    for field in added.schema.fields:
        columns = columns if field.name in columns.names else columns.add(field)
    versions = [
        tbl.write_addition(added, fact, columns),
        tbl.write_addition(star.dim_users(plays), wh.name(USERS)),
        tbl.write_addition(star.dim_time(plays), wh.name(TIME)),
    ]
    tbl.publish(spark, versions)
    tbl.remove_written(spark, arrived["folder"])
    return tbl.read_version(spark, versions[0])


def load_star_schema(spark: SparkSession, log_path: str, song_path: str, mode: str = "overwrite", wh: StarWarehouse = StarWarehouse()) -> DataFrame:
    """Load from a tree of JSON-lines logs and a tree of song files.

    ``mode`` 'overwrite' replaces the star schema (and returns the stored row counts);
    'append' adds the plays of ``log_path`` to the stored one (and returns the added fact rows).
    """
    from starmart.sources.events import scan_event_logs
    from starmart.sources.songs import load_song_catalog

    log = scan_event_logs(spark, log_path)
    songs = load_song_catalog(spark, song_path).select(*SONG_COLUMNS)
    if mode == "overwrite":
        return build_star_schema(spark, log, songs, wh)[0]
    if mode == "append":
        return append_star_schema(spark, log, songs, wh)
    raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
