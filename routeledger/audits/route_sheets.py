"""Missing and duplicate keys in the route sheets, and their impact on the plan-fact report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger import rules
from routeledger.functions import clean_reason, month_label, tidy_route
from routeledger.operators.counts import aggregate_trip_counts
from routeledger.operators.filters import having, service_trips, with_service_day
from routeledger.operators.lookups import (
    ROUTE_DAY,
    attach_capacity,
    attach_version,
    distance_versions,
    normalize_tariffs,
    tariff_summary,
    with_distance,
)
from routeledger.operators.ordering import union_levels
from routeledger.sources.dataset import Dataset


def _join_route_lookups(trips: DataFrame, data: Dataset, period: str) -> DataFrame:
    """Aggregate trip counts and join distance, capacity and `tariff_rows` without fan-out."""
    distances, capacity, tariffs = data.route_sheets
    return (
        aggregate_trip_counts(trips, [*ROUTE_DAY, "direction"])
        .transform(attach_version, distance_versions(distances))
        .transform(with_distance)
        .transform(attach_capacity, capacity)
        .join(tariff_summary(tariffs, period), "route", "left")
    )


def trip_coverage_funnel(
    spark: SparkSession, data_dir: str, period: str = rules.DEFAULT_PERIOD
) -> DataFrame:
    """Count all raw trips by plan-fact outcome: counted, duplicated, or the drop reason."""
    data = Dataset(spark, data_dir)
    trips = with_service_day(data["trips"]).withColumn("reason", clean_reason("reason"))
    outcome = (
        F.when(F.col("route").isin(*rules.EXCLUDED_TRIP_ROUTES), "excluded_route")
        .when(F.isnull("service_date"), "bad_date")
        .when(F.isnull("route"), "no_route")
        .when(F.isnull("direction"), "no_direction")
        .when(F.isnull("distance_km"), "no_distance")
        .when(F.isnull("capacity"), "no_capacity")
        .when(F.isnull("tariff_rows"), "no_tariff")
        .when(F.col("tariff_rows") > 1, "multiplied")
        .otherwise("counted")
    )
    return (
        _join_route_lookups(trips, data, period)
        .groupBy(
            month_label("service_date").alias("report_month"), outcome.alias("outcome")
        )
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.sum(F.col("trip_count") - F.col("fact_trips")).alias("lost_trips"),
            F.count_distinct("route").alias("route_count"),
        )
    )


def missing_route_data(
    spark: SparkSession, data_dir: str, period: str = rules.DEFAULT_PERIOD
) -> DataFrame:
    """Find trip routes with no distance, capacity or tariff, and suggest a spelling that matches."""
    data = Dataset(spark, data_dir)
    distances, capacity, tariffs = data.route_sheets
    lookups = {
        "distance": ("distance_km", distances),
        "capacity": ("capacity", capacity),
        "tariff": ("tariff_rows", normalize_tariffs(tariffs)),
    }
    missing_items = F.array(
        *(F.when(F.isnull(column), item) for item, (column, _) in lookups.items())
    )
    unmatched_routes = (
        _join_route_lookups(
            having(service_trips(data["trips"]), "direction"), data, period
        )
        .withColumn("missing_item", F.explode(F.array_compact(missing_items)))
        .groupBy("route", "missing_item")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.min("service_date").alias("first_date"),
            F.max("service_date").alias("last_date"),
        )
    )
    known_routes = union_levels(
        *(
            sheet.select(
                F.lit(item).alias("item"), F.col("route").alias("suggested_route")
            )
            for item, (_, sheet) in lookups.items()
        )
    ).distinct()
    matches_normalized_route = (
        (F.col("missing_item") == F.col("item"))
        & (tidy_route("route") == F.col("suggested_route"))
        & (F.col("route") != F.col("suggested_route"))
    )
    return unmatched_routes.join(known_routes, matches_normalized_route, "left").drop(
        "item"
    )


def _find_duplicate_keys(
    table_name: str,
    sheet: DataFrame,
    key_cols: Sequence[str],
    selected_order: Column | None = None,
) -> DataFrame:
    value_cols = [column for column in sheet.columns if column != "src_order"]
    return (
        having(sheet, *key_cols)
        .groupBy(F.lit(table_name).alias("table_name"), *key_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct(*value_cols)).alias("variants"),
            F.lit(selected_order).cast("bigint").alias("winning_src_order"),
        )
        .filter("row_count > 1")
    )


def reference_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate route sheet keys, their variant counts, and which row takes precedence.

    Tariffs are not deduplicated: every row joins, which fans out the route's trips.
    """
    distances, capacity, tariffs = Dataset(spark, data_dir).route_sheets
    version_key = ["route", "effective_date"]
    return union_levels(
        _find_duplicate_keys(
            "route_distances", distances, version_key, F.min("src_order")
        ),
        _find_duplicate_keys("route_capacity", capacity, ["route"], F.max("src_order")),
        _find_duplicate_keys("route_tariffs", normalize_tariffs(tariffs), ["route"]),
    )
