"""Attach data from the next document to each document without sorting the text column.

Ordering is computed on the keys alone, using range partitions whose count scales with the corpus.
Texts are then joined to the successor mapping with regular joins, which reuse one shuffle and can
be split by adaptive query execution.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeledger.operators.joins import reset_partitioning
from routeledger.session import materialize

KEYS_PER_RANGE = 100_000


def find_successors(
    keys: DataFrame, key: str, keys_per_range: int = KEYS_PER_RANGE
) -> DataFrame:
    """Return the distinct rows of a narrow table with their `count` and next key (`successor`).

    The last key wraps around to the first. Each range partition is sorted independently, and only
    the minimum key of each range is moved to a single partition.
    """
    distinct_keys = materialize(keys.groupBy(*keys.columns).count(), "distinct-keys")
    n_ranges = distinct_keys.count() // keys_per_range + 1
    partitioned = distinct_keys.repartitionByRange(n_ranges, key).withColumn(
        "range", F.spark_partition_id()
    )
    ranged_keys = materialize(partitioned, "key-ranges")

    # The unpartitioned window only sees one row per range.
    min_keys = ranged_keys.groupBy("range").agg(F.min(key).alias(key))
    range_window = Window.orderBy("range")
    next_range_key = F.coalesce(
        F.lead(key).over(range_window), F.first(key).over(range_window)
    )
    with_next_key = ranged_keys.withColumn(
        "inside", F.lead(key).over(Window.partitionBy("range").orderBy(key))
    )
    joined = with_next_key.join(
        min_keys.select("range", next_range_key.alias("beyond")), "range"
    )
    return joined.select(
        *distinct_keys.columns, F.coalesce("inside", "beyond").alias("successor")
    )


def with_next_document(
    docs: DataFrame,
    request: Column,
    build_columns: Callable[[Column], Mapping[str, Column]],
    keys_per_range: int = KEYS_PER_RANGE,
) -> DataFrame:
    """Add the columns that `build_columns` derives from the next `document`, given `request`.

    `request` must be a small value, such as a character count, that is the same for all rows with
    the same `document` key. Those rows are treated as one document and get the same values.
    """
    requests = docs.select("document", request.alias("request"))
    successors = materialize(
        find_successors(requests, "document", keys_per_range), "successors"
    )
    successor_requests = successors.selectExpr(
        "successor AS document", "document AS asker", "request"
    )
    output_columns = (
        column.alias(name) for name, column in build_columns(F.col("request")).items()
    )
    joined = docs.hint("merge").join(successor_requests, "document")
    next_values = joined.select(F.col("asker").alias("document"), *output_columns)
    if not successors.filter("count > 1").isEmpty():
        next_values = reset_partitioning(
            next_values.dropDuplicates(["document"]), "document"
        )
    return docs.hint("merge").join(next_values, "document")
