"""State for stream-stream joins on an ID, buffered on shared storage with no expiry.

Rows are stored in hash buckets. IDs mostly arrive in order, so each block of consecutive IDs shares
a bucket and a batch touches few buckets. A late-arriving ID adds one bucket to its batch's read,
and reads within a bucket are limited to the batch's ID range for that bucket.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeledger.plans.journal import BatchFolders
from routeledger.plans.warehouse import Warehouse
from routeledger.schemas import Schema

# Both values determine bucket assignment, so they must not change for an existing store.
NUM_BUCKETS = 256
RUN_BITS = 14


class IdRange(NamedTuple):
    bucket: int
    low: int
    high: int


class StreamJoinBuffer:
    """Buffer for one side of a stream-stream join. The join key `key` must not be null."""

    def __init__(self, warehouse: Warehouse, name: str, schema: Schema, key: str):
        self._folders = BatchFolders(warehouse, name, schema, "bucket", sort_by=key)
        self._columns = list(schema)
        self._key = key

    def record(self, batch_df: DataFrame, batch_id: int) -> list[IdRange]:
        """Write a batch, overwriting any earlier attempt, and return its key range per bucket."""
        key_block = F.shiftright(self._key, RUN_BITS)
        bucketed_df = batch_df.withColumn(
            "bucket", F.pmod(F.xxhash64(key_block), NUM_BUCKETS)
        )
        self._folders.write(bucketed_df, batch_id)
        ranges = bucketed_df.groupBy("bucket").agg(F.min(self._key), F.max(self._key))
        return [IdRange(*row) for row in ranges.collect()]

    def within(self, ranges: Sequence[IdRange]) -> DataFrame:
        """Read buffered rows in `ranges` with their `batch` ID, without listing other buckets."""
        predicates = (
            f"{self._key} >= {low} AND {self._key} <= {high}" for _, low, high in ranges
        )
        buffered_df = self._folders.read({id_range.bucket for id_range in ranges})
        filtered_df = buffered_df.filter(" OR ".join(["false", *predicates]))
        return filtered_df.select(*self._columns, F.col("batch_id").alias("batch"))
