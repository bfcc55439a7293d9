"""Drill-down queries for the trip reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger.functions import max_damage, total, work_measures
from routeledger.operators import completion
from routeledger.operators.allocations import attach_allocation
from routeledger.operators.filters import having, with_service_day
from routeledger.operators.lookups import ROUTE_DAY, attach_distance
from routeledger.operators.plan_fact import PRICE_GROUP
from routeledger.plans.inputs import allocated_trip_counts, priced_trip_counts
from routeledger.rules import DEFAULT_PERIOD
from routeledger.schemas import cast_decimals_to_double
from routeledger.sources.dataset import Dataset

_DEPARTURE_KEY = ("route", "service_date", "direction", "planned_start", "duty")


def trip_distances_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw trip with its route distance and distance version as of the service date."""
    data = Dataset(spark, data_dir)
    trips = attach_distance(with_service_day(data["trips"]), data["route_distances"])
    version_columns = ["effective_date", "version_src_order"]
    return cast_decimals_to_double(
        trips.select(*_DEPARTURE_KEY, *version_columns, "distance_km")
    )


def match_trip_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated trip with its fleet column, site and whether its duty matched exactly."""
    data = Dataset(spark, data_dir)
    dated_trips = having(with_service_day(data["trips"]), "service_date")
    return attach_allocation(dated_trips, data["route_allocations"]).select(
        *_DEPARTURE_KEY, "match_kind", "allocation_src_order", "fleet_column", "site"
    )


def plan_fact_full_loss(
    spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Compare planned and actual service per route and day, including service lost entirely.

    `hidden_damage` is the part of the penalty that the daily report excludes, because it comes
    from price groups with no completed trips.
    """
    groups = having(priced_trip_counts(Dataset(spark, data_dir), period), *PRICE_GROUP)
    measures = work_measures("plan_trips", "fact_trips")
    lost_trips = measures["delta_trips"]
    lost_cost = measures["delta_cost"]
    is_full_loss = F.col("fact_trips") == 0
    hidden_damage = max_damage(
        total(lost_trips, is_full_loss), total(lost_cost, is_full_loss)
    )
    route_days = groups.groupBy(*ROUTE_DAY).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items()),
        max_damage(F.sum(lost_trips), F.sum(lost_cost)).alias("max_damage"),
        hidden_damage.alias("hidden_damage"),
    )
    return cast_decimals_to_double(route_days)


def completion_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up plan, fact and completion from route-day to fleet-column-month, in long format."""
    route_days = completion.route_day_completion(
        allocated_trip_counts(Dataset(spark, data_dir))
    )
    return completion.completion_subtotals(route_days)
