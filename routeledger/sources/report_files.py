"""Read and write reports as sorted, semicolon-delimited CSV files for use in spreadsheets."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeledger.functions import ColumnOrName
from routeledger.session import run_concurrently, repartition_if_small
from routeledger.sources.folders import Folder
from routeledger.sources.store import partition_value

LINE_NUMBER = "№"

_REPORT_MARKER = "_ROUTELEDGER"
_CSV_OPTIONS = {
    "header": True,
    "sep": ";",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _partition_files(
    folder: Folder, columns: Sequence[str]
) -> dict[tuple[str, ...], str]:
    """Map each partition to one of its file names, which identifies the write that produced it."""
    if not columns:
        return {(): name for name in folder.names("part-")[:1]}
    return {
        (name, *subpartition): file_name
        for name in folder.names(f"{columns[0]}=")
        for subpartition, file_name in _partition_files(
            folder / name, columns[1:]
        ).items()
    }


def _write_in_place(
    lines_df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    overwrite_partitions: Iterable[str],
    options: dict,
) -> list[str]:
    """Overwrite partitions in place. Users open reports directly, so their paths must be stable.

    Spark stages the new files and commits them only after every task succeeds. An interrupted
    commit leaves each partition old, new or missing; rerunning the write repairs it.
    """
    folder = Folder.at(lines_df.sparkSession, path)

    def build_writer(df: DataFrame):
        return df.write.format("csv").mode("overwrite").options(**options)

    def truncate_partition(partition: tuple[str, ...]) -> None:
        build_writer(lines_df.drop(*partition_by).filter("false")).save(
            "/".join([path, *partition])
        )

    if not folder.is_marked(_REPORT_MARKER) and any(
        folder.names(f"{partition_by[0]}=")
    ):
        raise FileExistsError(f"{path} holds files that this library did not write")
    folder.mark(_REPORT_MARKER)
    files_before = _partition_files(folder, partition_by)
    build_writer(lines_df).option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    ).save(path)
    files_after = _partition_files(folder, partition_by)

    unchanged = {
        partition for partition, _ in files_before.items() & files_after.items()
    }
    written = {
        partition_value(partition[0]) for partition in files_after.keys() - unchanged
    }
    replaced = written | set(overwrite_partitions)
    stale = (
        partition
        for partition in unchanged
        if partition_value(partition[0]) in replaced
    )
    run_concurrently(
        lines_df.sparkSession,
        *(partial(truncate_partition, partition) for partition in stale),
    )
    return sorted(written)


def export_report(
    report_df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    headers: Mapping[str, str],
    overwrite_partitions: Iterable[str] = (),
    lines_per_file: int | None = None,
) -> list[str]:
    """Write one sorted CSV file with line numbers per partition.

    Overwrites the top-level partitions present in the report and returns their values. Those in
    `overwrite_partitions` are overwritten too. Raises FileExistsError if `path` holds partitions
    that this library did not write.

    `headers` maps the output columns to their CSV headers. Each partition is a single file
    regardless of size, unless `lines_per_file` sets a limit.
    """
    line_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    numbered_df = repartition_if_small(report_df, *partition_by).withColumn(
        "_line", line_number
    )
    output_df = numbered_df.sortWithinPartitions(*partition_by, "_line").selectExpr(
        *partition_by,
        f"_line AS `{LINE_NUMBER}`",
        *(f"CAST({name} AS string) AS `{header}`" for name, header in headers.items()),
    )
    options = {**_CSV_OPTIONS, "maxRecordsPerFile": lines_per_file or 0}
    return _write_in_place(output_df, path, partition_by, overwrite_partitions, options)


def read_report(
    spark: SparkSession, path: str, partition: str | None = None
) -> DataFrame:
    """Read an exported report as string columns named by its headers, plus its partition columns.

    If headers vary by partition, select one with `partition`, such as `report_month=2025-04`.
    """
    # Use a null sentinel that matches no field, so quoted empty strings stay distinct from nulls.
    reader = spark.read.options(
        **_CSV_OPTIONS, basePath=path, multiLine=True, nullValue=uuid4().hex
    )
    return reader.csv(f"{path}/{partition}" if partition else path)
