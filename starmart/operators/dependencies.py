"""Which columns of a table determine which, and where rows of one key differ.

A set of columns determines another column if any two rows that agree in the whole set also agree in it. NULL equals NULL. Sets are
tried from small to large in one aggregation for each size, and only as long as no smaller set has settled a column, so what reaches
the driver is bounded by the number of columns and never by rows.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import shared_dir

# Marks a column of merged rows that had several values.
SEVERAL = "_several_"


def differing(columns: Sequence[str], merged: Collection[str] = ()) -> Column:
    """Aggregate: the names of the columns in which rows of a group differ, in the given order.

    For columns in ``merged`` the rows are those of :func:`merge_rows`, which may stand for several values.
    """

    def name_if_differs(column: str) -> Column:
        value = F.col(column)
        agree = F.min(value).eqNullSafe(F.max(value)) & ((F.count(value) == 0) | (F.count(value) == F.count(F.lit(1))))
        return F.when(~agree | F.bool_or(SEVERAL + column) if column in merged else ~agree, F.lit(column))

    return F.array_compact(F.array(*[name_if_differs(c) for c in columns]))


def merge_rows(table: DataFrame, keys: Sequence[str], merged: Collection[str]) -> DataFrame:
    """One row for each combination of ``keys``, with one value of each other column and a mark on it if there are several."""
    others = [c for c in table.columns if c not in keys and not c.startswith(SEVERAL)]
    differ = differing(others, merged)
    marks = [F.array_contains("_differ", c).alias(SEVERAL + c) for c in others]
    return table.groupBy(*keys).agg(*[F.min(c).alias(c) for c in others], differ.alias("_differ")).select(*keys, *others, *marks)


def undetermined(table: DataFrame, sets: Sequence[tuple[str, ...]], merged: Collection[str] = ()) -> dict[tuple[str, ...], set[str]]:
    """For each set of columns the other columns that it doesn't determine."""
    columns = [c for c in table.columns if not c.startswith(SEVERAL)]
    bit = {c: 1 << (len(columns) - 1 - i) for i, c in enumerate(columns)}
    by_number = {sum(bit[c] for c in columns if c not in s): s for s in sets}
    groups = table.groupingSets([list(s) for s in sets], *columns).agg(F.grouping_id().alias("_set"), differing(columns, merged).alias("_differ"))
    found: dict[tuple[str, ...], set[str]] = {s: set() for s in sets}
    for row in groups.select("_set", F.explode("_differ").alias("_column")).distinct().collect():
        found[by_number[row["_set"]]].add(row["_column"])
    return found


def minimal_determinants(table: DataFrame) -> dict[str, list[tuple[str, ...]]]:
    """For each column the sets of other columns that determine it, without those that have a smaller one within.

    The empty set determines a column with one value throughout. In an empty table it determines all. Once no set to try has a
    certain column, as happens to unique keys, rows that differ only there are merged, which often leaves few.
    """
    columns, merged = table.columns, set()
    found: dict[str, list[tuple[str, ...]]] = {c: [] for c in columns}
    for size in range(len(columns)):
        open_columns = {
            s: [c for c in columns if c not in s and not any(set(smaller) <= set(s) for smaller in found[c])] for s in combinations(columns, size)
        }
        sets = [s for s, left in open_columns.items() if left]
        if not sets:
            break
        keys = [c for c in columns if any(c in s for s in sets)]
        if keys and len(keys) + len(merged) < len(columns):
            table = merge_rows(table, keys, merged).checkpoint()
            merged = set(columns) - set(keys)
        for s, not_determined in undetermined(table, sets, merged).items():
            for c in open_columns[s]:
                if c not in not_determined:
                    found[c].append(s)
    return found


def explain_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, column_name, determined_by: each minimal set as its column names in table order, joined by commas."""
    shared_dir(spark)
    rows = [
        (name, column, ",".join(s))
        for name, table in tables.items()
        for column, sets in minimal_determinants(table.checkpoint()).items()
        for s in sets
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, determined_by string")


def repeated_key_columns(table: DataFrame, key: str) -> DataFrame:
    """key_value, rows, differs_in: for each key on two or more rows, the columns in which these differ."""
    others = [c for c in table.columns if c != key]
    keys = table.groupBy(F.col(key).cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("rows"), F.concat_ws(",", differing(others)).alias("differs_in"))
    return keys.where("rows > 1")
