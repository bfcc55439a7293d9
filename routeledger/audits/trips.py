"""Data quality checks for raw trips: malformed, duplicate and late-arriving rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeledger import rules
from routeledger.functions import duty_number, parse_day, start_hour
from routeledger.operators.counts import aggregate_trip_counts
from routeledger.operators.filters import (
    project_trips,
    service_trips,
    repartition_small_trips,
    with_service_day,
)
from routeledger.operators.joins import join_lookup
from routeledger.operators.versions import without_resends
from routeledger.plans.warehouse import RAW_TRIP_SCHEMA, Warehouse
from routeledger.session import cached
from routeledger.sources.dataset import Dataset

CHECKS = (
    "bad_date",
    "bad_route",
    "bad_direction",
    "bad_duty",
    "bad_start",
    "blank_reason",
)


def check_trips(trips: DataFrame, distances: DataFrame) -> DataFrame:
    """Return the six trip columns plus a non-null failure flag for each check in CHECKS."""
    known_routes = distances.select("route", F.lit(True).alias("known")).distinct()
    directions = rules.FORWARD_DIRECTIONS + rules.REVERSE_DIRECTIONS
    flags = {
        "bad_date": parse_day("service_date").isNull(),
        "bad_route": F.isnull("known"),
        "bad_direction": F.isnull("direction") | ~F.col("direction").isin(*directions),
        "bad_duty": duty_number("duty").isNull(),
        "bad_start": F.isnotnull("planned_start")
        & start_hour("planned_start").isNull(),
        "blank_reason": F.trim("reason").eqNullSafe(""),
    }
    joined = join_lookup(project_trips(trips), known_routes, ["route"])
    return joined.withColumns(flags).drop("known")


def validate_trips(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Split raw trips into valid rows and rows that the reports would drop or misinterpret.

    Writes both sets and the failure count per check, and returns the quarantined rows.
    """
    data = Dataset(spark, data_dir)
    checked = check_trips(
        repartition_small_trips(data["trips"]), data["route_distances"]
    )
    is_invalid = F.expr(" OR ".join(CHECKS))
    snapshots = Warehouse(spark, store_dir).snapshots(
        "trip_validation",
        passed=RAW_TRIP_SCHEMA,
        quarantined={**RAW_TRIP_SCHEMA, **dict.fromkeys(CHECKS, "boolean")},
        failures={"check": "string", "failed_rows": "bigint"},
    )
    with cached(checked.filter(is_invalid)) as quarantined:
        failure_counts = quarantined.agg(
            *(F.count_if(check).alias(check) for check in CHECKS)
        )
        snapshots.write(
            passed=checked.filter(~is_invalid),
            quarantined=quarantined,
            failures=failure_counts.unpivot([], list(CHECKS), "check", "failed_rows"),
        )
    return snapshots.read("quarantined")


def deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest version of each scheduled trip. Rows with an incomplete key pass through."""
    trips = repartition_small_trips(Dataset(spark, data_dir)["trips"])
    return without_resends(with_service_day(trips))


def late_trip_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative plan and fact counts for each service date by arrival lag."""
    trips = service_trips(Dataset(spark, data_dir)["trips"])
    lag_days = F.datediff(F.col("exported_at").cast("date"), "service_date").alias(
        "lag_days"
    )
    day_window = Window.partitionBy("service_date")
    running_window = day_window.orderBy("lag_days")
    return aggregate_trip_counts(trips, ["service_date", lag_days]).select(
        "service_date",
        "lag_days",
        F.col("trip_count").alias("arrived_rows"),
        F.sum("plan_trips").over(running_window).alias("plan_trips"),
        F.sum("fact_trips").over(running_window).alias("fact_trips"),
        (
            F.sum("trip_count").over(running_window)
            / F.sum("trip_count").over(day_window)
        ).alias("known_share"),
    )
