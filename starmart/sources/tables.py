"""Catalog namespaces, table lifecycle and the layout-aware writers.

The fact table is stored bucketed by ``user_id`` and sorted by ``start_time`` within each bucket,
so per-user work on it needs no exchange and time filters can skip row groups; each dimension is
range-partitioned and sorted by its key. Parquet tables cannot declare primary keys or enforce
NOT NULL, which is why :mod:`starmart.operators.checks` exists.

A stored table is a list of folders, each written once. A load writes new folders and then publishes them with one small
file of its own, which says for each table whether its folder replaces what was there or adds to it, or that the table is gone. So
a stopped load leaves the earlier tables as they were, all tables of a load change at once, loads can run beside each other, and
:func:`open_tables` finds the tables again in a later session.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable
from threading import RLock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schemas import ALL_TABLES, NAMESPACES, TableSpec

# Threads of one session share its catalog, where a table is replaced in two steps.
CATALOG = RLock()
CHANGE = "version bigint, place int, change string, name string, folder string, columns string, layout string"


def _q(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def create_namespaces(spark: SparkSession, names: Iterable[str] = NAMESPACES) -> None:
    """Create missing namespaces, each with a new folder: dropping one deletes its folder, which must hold nothing older."""
    for n in names:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_q(n)} LOCATION '{warehouse_dir(spark)}/namespaces/{uuid.uuid4().hex}'")


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/versions"


def changes(spark: SparkSession) -> DataFrame | None:
    """All that was ever published, or None."""
    try:
        return spark.read.schema(CHANGE).json(f"{warehouse_dir(spark)}/current/*/part-*")
    except AnalysisException:
        return None


def stored_tables(spark: SparkSession, names: Iterable[str]) -> dict[str, dict]:
    """Folders, columns and layout of the tables of these names, or of these namespaces, that stand at present."""
    published, wanted = changes(spark), list(names)
    if published is None:
        return {}
    asked = F.col("name").isin(wanted) | F.substring_index("name", ".", 1).isin(wanted)
    found: dict[str, dict] = {}
    for row in sorted(published.where(asked).collect(), key=lambda r: (r["version"], r["place"])):  # a row for each load of a table
        folders = found[row["name"]]["folders"] if row["change"] == "add" and row["name"] in found else []
        found[row["name"]] = {"folders": folders + [row["folder"]] * bool(row["folder"]), "columns": row["columns"], "layout": row["layout"]}
        if row["change"] == "drop":
            del found[row["name"]]
    return found


def read_folders(spark: SparkSession, folders: list[str], columns: str) -> DataFrame:
    """The rows of some folders of a table; columns that were added later are NULL in older ones."""
    return spark.read.schema(columns).parquet(*folders)


def columns_of(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


# Folders that this process wrote; no others are ever removed.
WRITTEN: set[str] = set()


def remove_written(spark: SparkSession, folder: str) -> bool:
    """Delete a folder that this process wrote. Returns whether it was one."""
    if folder not in WRITTEN:
        return False
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    WRITTEN.discard(folder)
    return True


def write_version(df: DataFrame, name: str, bucket_by: Iterable[str] = (), sort_by: Iterable[str] = (), buckets: int = 0, change: str = "replace") -> dict[str, str]:
    """Write ``df`` to a new folder for table ``name``; readers see it once it is published. ``change`` is "replace" or "add"."""
    spark, version = df.sparkSession, uuid.uuid4().hex
    folder, layout = f"{warehouse_dir(spark)}/{name}/{version}", ""
    if buckets:
        keys, order = list(bucket_by), list(sort_by)
        unpublished = f"{name.replace('.', '_')}_{version}"
        df.write.format("parquet").bucketBy(buckets, *keys).sortBy(*order).option("path", folder).saveAsTable(unpublished)
        spark.sql(f"DROP TABLE {_q(unpublished)}")  # its files stay
        layout = f"CLUSTERED BY ({', '.join(keys)}) SORTED BY ({', '.join(order)}) INTO {buckets} BUCKETS"
    else:
        df.write.parquet(folder)
    WRITTEN.add(folder)
    return {"change": change, "name": name, "folder": folder, "columns": columns_of(df.schema), "layout": layout}


def read_version(spark: SparkSession, version: dict[str, str]) -> DataFrame:
    """What was written, whatever other loads do to the table."""
    return read_folders(spark, [version["folder"]], version["columns"])


def publish(spark: SparkSession, versions: Iterable[dict[str, str]]) -> None:
    """Make written folders part of their tables, all at once."""
    rows = [{"version": time.time_ns(), "place": i, **v} for i, v in enumerate(versions)]
    spark.createDataFrame(rows, CHANGE).coalesce(1).write.json(f"{warehouse_dir(spark)}/current/{uuid.uuid4().hex}")
    names = {row["name"] for row in rows}
    register(spark, names, stored_tables(spark, names))


def register(spark: SparkSession, names: Iterable[str], tables: dict[str, dict]) -> None:
    """Enter tables as they stand into the session's catalog, and take out those that are gone; no files are touched."""
    with CATALOG:
        for name in names:
            if name in tables:
                table = tables[name]
                create_namespaces(spark, [name.rpartition(".")[0]] if "." in name else [])
                folders = [f.rpartition("/")[2] for f in table["folders"]]
                place = f"{warehouse_dir(spark)}/{name}/" + (folders[0] if len(folders) == 1 else f"{{{','.join(folders)}}}")
                spark.sql(f"DROP TABLE IF EXISTS {_q(name)}")
                spark.sql(f"CREATE TABLE {_q(name)} ({table['columns']}) USING parquet {table['layout']} LOCATION '{place}'")
            elif spark.catalog.databaseExists(name.rpartition(".")[0] or "default"):
                spark.sql(f"DROP TABLE IF EXISTS {_q(name)}")


def open_tables(spark: SparkSession, names: Iterable[str]) -> list[str]:
    """Enter the stored tables among ``names`` into the catalog, as all loads so far have left them; returns those found."""
    tables = stored_tables(spark, names)
    register(spark, tables, tables)
    return list(tables)


def dropped(name: str) -> dict[str, str]:
    """The change that takes a table away. Its files stay, unused."""
    return {"change": "drop", "name": name, "folder": "", "columns": "", "layout": ""}


def drop_tables(spark: SparkSession, names: Iterable[str]) -> None:
    publish(spark, [dropped(n) for n in names])


def drop_namespaces(spark: SparkSession, names: Iterable[str] = NAMESPACES) -> None:
    """Drop namespaces with every table in them, also those that this session has not opened."""
    names = list(names)
    if gone := stored_tables(spark, names):
        drop_tables(spark, gone)
    with CATALOG:
        for n in names:
            spark.sql(f"DROP SCHEMA IF EXISTS {_q(n)} CASCADE")


def reset_star_schema(spark: SparkSession, specs: Iterable[TableSpec] = ALL_TABLES, prefix: str = "") -> dict[TableSpec, DataFrame]:
    """Drop the namespaces of the star schema with every table in them, and create its tables again, empty and typed."""
    specs = list(specs)
    namespaces = sorted({prefix + s.namespace for s in specs})
    drop_namespaces(spark, namespaces)
    create_namespaces(spark, namespaces)
    empty = {s: write_version(spark.createDataFrame([], s.schema), s.qualified(prefix), s.bucket_by, s.sort_by, s.buckets if s.bucket_by else 0) for s in specs}
    publish(spark, empty.values())
    return {s: read_version(spark, v) for s, v in empty.items()}


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the spec's columns in table order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def overwrite_table(df: DataFrame, name: str) -> DataFrame:
    """Replace a table; returns the rows as stored."""
    version = write_version(df, name)
    publish(df.sparkSession, [version])
    return read_version(df.sparkSession, version)


def evened_out(df: DataFrame, *columns: str) -> DataFrame:
    """The same rows in partitions of moderate size: a bucketed write sorts each, and a part of a well-packed file can be large.

    Rows are dealt out by the values of ``columns``. Dealt out in turn, they would be sorted first, wherever they come from.
    """
    return df.hint("rebalance", *columns)


def write_like(df: DataFrame, name: str, table: dict, change: str) -> dict[str, str]:
    """Write a new version in the layout of a stored table."""
    if not table["layout"]:
        return write_version(df, name, change=change)
    keys, order = ([c.strip() for c in part.partition(")")[0].split(",")] for part in table["layout"].split("(")[1:])
    return write_version(evened_out(df, *keys, *order), name, keys, order, int(table["layout"].split()[-2]), change)


def write_addition(df: DataFrame, name: str, columns: T.StructType | None = None) -> dict[str, str]:
    """Write rows for a stored table, matched by column name; they are part of it once published.

    Columns that ``df`` lacks are NULL. The table's columns stay as they are, or become ``columns``; rows stored so far have NULL
    in those that are new, and their files are not touched.
    """
    table = stored_tables(df.sparkSession, [name])[name]
    target = columns or T.StructType.fromDDL(table["columns"])
    rows = df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in target.fields])
    return write_like(rows, name, table, "add")


def append_table(df: DataFrame, name: str) -> None:
    """Add rows to a stored table by column name; columns that ``df`` lacks become NULL."""
    publish(df.sparkSession, [write_addition(df, name)])


def sorted_by(df: DataFrame, key: list[str]) -> DataFrame:
    """Range-partitioned and sorted by ``key``, for narrow minimum and maximum statistics per file."""
    return df.repartitionByRange(*[F.col(k).asc_nulls_first() for k in key]).sortWithinPartitions(*key)


def write_spec_version(df: DataFrame, spec: TableSpec, name: str, observed: Observation | None = None) -> dict[str, str]:
    """Write a new version of the table that a spec describes, in the spec's layout.

    ``observed`` receives the number of rows as ``rows``, and of NULLs in each required column, counted as they are written. No
    repartition by the bucket key precedes a bucketed write: each task writes its share of every bucket, so one very large user
    cannot concentrate the write in a single task.
    """
    df = conform(df, spec)
    df = evened_out(df, *spec.bucket_by, *spec.sort_by) if spec.bucket_by else sorted_by(df, list(spec.sort_by)) if spec.sort_by else df
    if observed is not None:
        df = df.observe(observed, F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in spec.required])
    return write_version(df, name, spec.bucket_by, spec.sort_by, spec.buckets if spec.bucket_by else 0)


def write_spec(df: DataFrame, spec: TableSpec, name: str | None = None) -> DataFrame:
    """Replace the table that a spec describes; returns the rows as stored."""
    version = write_spec_version(df, spec, name or spec.qualified())
    publish(df.sparkSession, [version])
    return read_version(df.sparkSession, version)
