"""Data profiling steps that list distinct raw values with their parsed form and row count."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger import functions
from routeledger.sources.dataset import Dataset


def _count_rows_by_value(df: DataFrame, *columns: str | Column) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("row_count"))


def reason_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct trip reasons and their cleaned `loss_reason`, absent for completed trips."""
    reasons_df = _count_rows_by_value(Dataset(spark, data_dir)["trips"], "reason")
    return reasons_df.withColumn("loss_reason", functions.clean_reason("reason"))


def day_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct service date string with its parsed date."""
    dates_df = _count_rows_by_value(Dataset(spark, data_dir)["trips"], "service_date")
    return dates_df.withColumn("service_day", functions.parse_day("service_date"))


def tariff_route_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct tariff route with the normalized key used to join it to trips."""
    routes_df = _count_rows_by_value(Dataset(spark, data_dir)["route_tariffs"], "route")
    return routes_df.withColumn("route_key", functions.route_key("route", upper=True))


def column_label_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct allocation label with its parsed fleet column number."""
    labels_df = _count_rows_by_value(
        Dataset(spark, data_dir)["route_allocations"], "column_label"
    )
    return labels_df.withColumn("fleet_column", functions.column_number("column_label"))


def allocations_listing_duty(
    spark: SparkSession, data_dir: str, duty: str = "1"
) -> DataFrame:
    """Flag whether each allocation's duty list contains `duty`, regardless of formatting."""
    lists_duty = functions.has_duty("duties", F.lit(duty)).alias("lists_duty")
    allocations_df = Dataset(spark, data_dir)["route_allocations"]
    return allocations_df.select("src_order", "route", "alloc_date", lists_duty)


def notes_matching(
    spark: SparkSession, data_dir: str, pattern: str = "Отсутствие водителя"
) -> DataFrame:
    """Count the incident notes that do and do not match `pattern`, per department."""
    matches = functions.text_matches("reason_event", pattern).alias("note_matches")
    incidents_df = Dataset(spark, data_dir)["forecast_incidents"]
    return _count_rows_by_value(incidents_df, "responsible_department", matches)


def incident_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month key that has incidents, with its date range."""
    month_key = F.date_format("date_event", "MM_yyyy").alias("month_key")
    months_df = _count_rows_by_value(
        Dataset(spark, data_dir)["forecast_incidents"], month_key
    )
    with_bounds_df = months_df.withColumn("bounds", functions.month_bounds("month_key"))
    return with_bounds_df.select(*months_df.columns, "bounds.*")


def service_day_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct service date with the period labels used in reports."""
    service_date = functions.parse_day("service_date").alias("service_date")
    dates_df = _count_rows_by_value(Dataset(spark, data_dir)["trips"], service_date)
    labelled_df = dates_df.withColumn("labels", functions.period_labels("service_date"))
    return labelled_df.select(*dates_df.columns, "labels.*")
