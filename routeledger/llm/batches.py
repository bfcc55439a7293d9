"""Helpers for running Python UDFs over text in size-limited Arrow batches."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. Spark's default suits short rows."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def shared[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a value along with its code, and return a function that tasks call to load it."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(broadcast.value)


def batched_udf(
    func_factory: Callable[[], Callable], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies a Python function to each row of a batch.

    `func_factory` runs once per task, so it can initialize expensive or unpicklable objects.
    """
    limit_batch_bytes(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            arguments = (column.to_pylist() for column in batch.flatten())
            yield pa.array(list(map(func, *arguments)), arrow_type)

    return lambda *columns: apply(F.struct(*columns))
