"""Spark session setup, shared scratch storage, and size-based execution planning."""

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger.schemas import Schema, to_ddl

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_MAX_CONCURRENT_ACTIONS = 8
_MAX_PARTITIONS = 2**31 - 1
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "128"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also accept other sessions."""
    builder = SparkSession.builder.appName("routeledger")
    builder = builder.config(map={**SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def scratch_dir(spark: SparkSession, label: str) -> str:
    """An unused folder name under `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="routeledger-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/routeledger-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to shared scratch storage and read them back.

    The result survives executor loss, truncates lineage, and gives the planner an accurate size.
    """
    path = scratch_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_literal_table(
    spark: SparkSession, rows: Iterable[tuple], schema: Schema
) -> DataFrame:
    """Build a small DataFrame from literals embedded in the plan, avoiding Python workers."""
    rows_json = json.dumps([dict(zip(schema, row)) for row in rows])
    parsed = F.from_json(F.lit(rows_json), f"array<struct<{to_ddl(schema)}>>")
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently. Wait for all before raising the first failure."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _estimated_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _size_setting(spark: SparkSession, key: str) -> int:
    """Parse a size setting such as `10MB` or `-1` into bytes."""
    size = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def fits_broadcast(*tables: DataFrame, growth: int = 2) -> bool:
    """Check whether lookups built from these tables fit within the session's broadcast threshold.

    Each lookup is estimated at `growth` times its table's size. The default allows for a few
    extra columns.
    """
    threshold = _size_setting(
        tables[0].sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    return all(growth * _estimated_bytes(table) <= threshold for table in tables)


def fits_one_task(rows: DataFrame) -> bool:
    """Check whether the estimated size fits in a single input split."""
    max_split_bytes = _size_setting(
        rows.sparkSession, "spark.sql.files.maxPartitionBytes"
    )
    return _estimated_bytes(rows) <= max_split_bytes


def _underutilizes_cores(rows: DataFrame) -> bool:
    """Check whether the input is so small that Spark would use fewer than half of the cores."""
    spark = rows.sparkSession
    min_split_bytes = _size_setting(spark, "spark.sql.files.openCostInBytes")
    threshold_bytes = min_split_bytes * spark.sparkContext.defaultParallelism / 2
    return _estimated_bytes(rows) < threshold_bytes and fits_one_task(rows)


def repartition_by_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key into one partition per core. Use only for data known to be small."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small inputs to parallelize costly per-row work. Large inputs are unchanged."""
    return repartition_by_cores(rows, *keys) if _underutilizes_cores(rows) else rows


def coalesce_small_partitions(rows: DataFrame, target_bytes: int) -> DataFrame:
    """Coalesce partitions to an average size of about `target_bytes`, without a shuffle."""
    return rows.coalesce(
        min(max(_estimated_bytes(rows) // target_bytes, 1), _MAX_PARTITIONS)
    )


def cluster_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Shuffle by key before a partitioned write, rebalancing large inputs to split skewed keys."""
    return (
        repartition_by_cores(rows, *keys)
        if _underutilizes_cores(rows)
        else rows.hint("rebalance", *keys)
    )


def _with_settings(rows: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind `rows` to an isolated session so that the settings do not affect other actions."""
    spark = rows.sparkSession
    view = f"routeledger_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if isolated_session.conf.get(key, None) != value:
            isolated_session.conf.set(key, value)
    rows.createGlobalTempView(view)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def write_unshuffled(rows: DataFrame, path: str, *keys: str) -> None:
    """Write a large input as partitioned Parquet without a shuffle, at the cost of more files.

    Each task keeps a writer open for each of its first 128 keys and sorts only the remaining rows.
    Small inputs are repartitioned by key instead.
    """
    is_small = _underutilizes_cores(rows)
    rows = (
        repartition_by_cores(rows, *keys)
        if is_small
        else _with_settings(rows, _CONCURRENT_WRITER_SETTINGS)
    )
    rows.write.partitionBy(*keys).parquet(path)
