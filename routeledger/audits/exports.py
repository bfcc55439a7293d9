"""Audits of daily export deliveries and of changes between export revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger.sources.dataset import Dataset
from routeledger.sources.exports import (
    TRIP_FIELDS,
    export_files,
    export_lines,
    filter_files_by_exports,
    recent_exports,
)

_DELIVERY_COUNTS = {
    "files": "line_no = 1",
    "rejected_files": "line_no = 1 AND cause IS NOT NULL",
    "accepted_lines": "line_no > 1 AND cause IS NULL",
    "rejected_lines": "line_no > 1 AND cause IS NOT NULL",
}


def export_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery status, delay, and export, file and line counts for each calendar day."""
    files = export_files(Dataset(spark, data_dir)["inbox_files"])
    date_range = files.agg(
        F.min("report_day").alias("first"), F.max("report_day").alias("last")
    )
    calendar = date_range.select(
        F.explode(F.sequence("first", "last")).alias("report_day")
    )
    arrivals = files.groupBy("report_day").agg(
        F.count_distinct("exported_at").alias("exports"),
        (F.datediff(F.min("exported_at").cast("date"), "report_day") - 1).alias(
            "days_late"
        ),
    )
    delivery_counts = (
        export_lines(filter_files_by_exports(files, recent_exports(files)))
        .groupBy("report_day")
        .agg(
            *(
                F.count_if(F.expr(predicate)).alias(name)
                for name, predicate in _DELIVERY_COUNTS.items()
            )
        )
    )
    status = (
        F.when(F.col("files") == 0, "missing")
        .when(F.col("accepted_lines") == 0, "unusable")
        .when(F.col("rejected_files") > 0, "partial")
        .otherwise("loaded")
    )
    return (
        calendar.join(arrivals, "report_day", "left")
        .join(delivery_counts, "report_day", "left")
        .fillna(0, ["exports", *_DELIVERY_COUNTS])
        .select(
            "report_day",
            status.alias("delivery"),
            "exports",
            "days_late",
            *_DELIVERY_COUNTS
        )
    )


def export_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose row count differs between a day's latest and previous exports."""
    files = export_files(Dataset(spark, data_dir)["inbox_files"])
    revised_exports = recent_exports(files, count=2).filter("exports > 1")
    return (
        export_lines(filter_files_by_exports(files, revised_exports))
        .filter(_DELIVERY_COUNTS["accepted_lines"])
        .groupBy(F.col("report_day").alias("service_date"), *TRIP_FIELDS)
        .agg(
            F.count_if(F.col("recency") == 2).alias("old_copies"),
            F.count_if(F.col("recency") == 1).alias("new_copies"),
        )
        .filter("old_copies != new_copies")
    )
