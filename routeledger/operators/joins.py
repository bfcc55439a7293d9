"""Helpers for joins on skewed keys.

Spark broadcasts a side that is small enough. Otherwise, adaptive query execution (AQE) splits
skewed partitions across tasks, but only if both sides read directly from a shuffle and no
downstream operator depends on the join's output partitioning.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeledger.functions import computed_once, total

# Sorting this many trips for a join and again for a partitioned write uses about 300 MB of memory.
TASK_ROWS = 400_000


def reset_partitioning(rows: DataFrame, key: str) -> DataFrame:
    """Hide the existing partitioning on `key` from the planner, without changing the data."""
    return rows.withColumn(key, computed_once(F.col(key)))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup just aggregated by the join keys, without blocking AQE skew handling.

    This costs one extra shuffle of the lookup when neither side is broadcast.
    """
    return rows.join(reset_partitioning(lookup, join_keys[0]), list(join_keys), how)


def estimate_sort_partitions(key_counts: DataFrame) -> int | None:
    """Estimate the number of hash partitions needed to sort in memory, given each key's `count`.

    AQE sizes partitions by compressed bytes, so with narrow, repetitive rows a task gets more than
    it can sort without spilling. Returns None to defer to AQE anyway when there are few rows, or
    when a skewed key exceeds `TASK_ROWS` and needs splitting.
    """
    total_rows, max_key_rows = key_counts.agg(
        total("count"), F.zeroifnull(F.max("count"))
    ).first()
    num_partitions = math.ceil(total_rows / TASK_ROWS)
    parallelism = key_counts.sparkSession.sparkContext.defaultParallelism
    return (
        num_partitions
        if num_partitions > parallelism and max_key_rows <= TASK_ROWS
        else None
    )
