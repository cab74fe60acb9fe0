"""Erase the rows of some people from stored tables, and from what earlier loads left behind.

Only the folders of a table that hold such rows are written again; the others stay as they are. All tables change at once. Then the
replaced folders are deleted, as far as this run wrote them. Folders of earlier runs are never deleted here: they are returned,
for whoever keeps the warehouse to remove.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources import tables as tbl


def erase_rows(spark: SparkSession, keys: Mapping[str, str], ids: DataFrame) -> tuple[DataFrame, list[str]]:
    """Remove every row whose key is among ``ids`` (one column), from each table in ``keys`` (table name to key column).

    Keys compare exactly; rows with a NULL key stay. Returns table_name, rows_before, rows_erased and rows_after, and the folders
    of earlier runs that may still hold erased rows.
    """
    tables, changes, report = tbl.stored_tables(spark, keys), [], []
    for name, key in keys.items():
        table = tables[name]
        gone = ids.select(F.col(ids.columns[0]).alias(key)).distinct()
        rows = tbl.read_folders(spark, table["folders"], table["columns"])
        folder = F.element_at(F.split("_metadata.file_path", "/"), -2)
        hit = dict(rows.select(key, folder.alias("folder")).join(gone, key, "left_semi").groupBy("folder").count().collect())  # a row for each load
        before = rows.count()
        if hit:
            touched = [f for f in table["folders"] if f.rpartition("/")[2] in hit]
            left = tbl.read_folders(spark, touched, table["columns"]).join(gone, key, "left_anti")
            new = tbl.write_like(left.select(*rows.columns), name, table, "replace")
            kept = [new | {"change": "add", "folder": f} for f in table["folders"] if f not in touched]
            changes += [new, *kept]
            after = sum(tbl.read_version(spark, v).count() for v in (new, *kept))
        report.append((name, before, sum(hit.values()), after if hit else before))
    if changes:
        tbl.publish(spark, changes)
    current = {f for t in tbl.stored_tables(spark, keys).values() for f in t["folders"]}
    old = tbl.changes(spark).where(F.col("name").isin(list(keys)) & (F.col("folder") != "")).select("folder").distinct().collect()
    replaced = [r["folder"] for r in old if r["folder"] not in current]
    left_behind = [f for f in replaced if not tbl.remove_written(spark, f)]
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint"), left_behind
