"""Joins of a large table with a smaller one on a key that may be skewed.

One dialog can hold a large share of all phrases (a monitoring thread that is
never closed, say). A shuffle join on the dialog id sends all of that
dialog's rows to one task. ``skew_join`` avoids this:

1. when the small side is provably small (a row-count check), it is
   broadcast and the large side is never shuffled;
2. otherwise it is a shuffle join, whose heavy partitions Spark's adaptive
   execution splits (``spark.sql.adaptive.skewJoin.enabled``, on by default).

The result is the same multiset of rows as the plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.runtime import BROADCAST_MAX_ROWS, is_small

# A group with more rows than this is sorted across several tasks.
HOT_KEY_ROWS = 5_000_000

_SUPPORTED = ("inner", "left", "left_outer", "left_semi", "left_anti")


def heavy_keys(big: DataFrame, key: str | list[str], hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Keys of ``big`` with more than ``hot_rows`` rows (one row per key)."""
    keys = [key] if isinstance(key, str) else list(key)
    return big.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_rows).select(*keys)


def skew_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
              max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``big.join(small, key, how)`` that keeps a heavy key off a single task.

    ``how`` is one that preserves or filters the large (left) side: inner,
    left outer, left semi or left anti. The small side may hold several rows
    per key.
    """
    if how not in _SUPPORTED:
        raise ValueError(f"how must be one of {_SUPPORTED}, not {how!r}")
    if is_small(small, max_broadcast_rows):
        return big.join(F.broadcast(small), key, how)
    return big.join(small, key, how)
