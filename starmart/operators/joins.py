"""Equality joins between relations whose key columns have different names.

One title can hold a tenth of all plays. Spark broadcasts a side that its own size estimate shows to be small; otherwise
adaptive execution splits the partitions of such keys over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame


def join_on(left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join where ``left_keys`` equal ``right_keys`` pairwise; NULL never matches."""
    return left.join(right, reduce(Column.__and__, (left[a] == right[b] for a, b in zip(left_keys, right_keys))), how)
