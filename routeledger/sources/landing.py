"""Readers for exports and workbooks in landing directories rather than the inbox table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger.sources.workbooks import Layout, data_rows, read_sheet_rows

# Daily exports land at `<report day>/<export time>/<file name>`, for example
# `2025-07-01/20250702T061952/north.csv`. The export time may include fractional seconds.
_EXPORT_PATH_PATTERN = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{8}T[0-9.]+)/[^/]+\z"
EXPORT_TIME_FORMAT = "yyyyMMdd'T'HHmmss[.SSSSSS]"


def read_landed_files(spark: SparkSession, path: str, file_kind: str) -> DataFrame:
    """Read the files under a directory or glob into the inbox table schema.

    If a path does not match the export layout, `report_day` is null and `exported_at` falls back
    to the file's modification time.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    export_time = F.try_to_timestamp(
        F.regexp_extract("path", _EXPORT_PATH_PATTERN, 2), F.lit(EXPORT_TIME_FORMAT)
    )
    # Key export files by relative path so that `file_id` is stable across landing directories.
    file_key = F.coalesce(F.regexp_substr("path", F.lit(_EXPORT_PATH_PATTERN)), "path")
    return files_df.select(
        F.xxhash64(file_key).alias("file_id"),
        F.col("path").alias("file_path"),
        F.lit(file_kind).alias("file_kind"),
        F.regexp_extract("path", _EXPORT_PATH_PATTERN, 1)
        .try_cast("date")
        .alias("report_day"),
        F.coalesce(export_time, "modificationTime")
        .cast("timestamp_ntz")
        .alias("exported_at"),
        F.col("content").alias("body"),
    )


def read_workbooks(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read the layout's columns as strings from one sheet per workbook under a directory or glob.

    `src_file` and `src_order` identify the source row. Workbooks that do not match the layout
    produce no rows.
    """
    sheet_df = read_sheet_rows(
        read_landed_files(spark, path, "workbook"), {"workbook": layout}
    )
    return data_rows(sheet_df).select(
        F.col("file_path").alias("src_file"),
        F.col("sheet_row").alias("src_order"),
        *(layout.text(name).alias(name) for name in layout.columns),
    )
