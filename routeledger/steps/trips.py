"""Steps that filter and enrich raw trips to produce prepared trips."""

from pyspark.sql import DataFrame, SparkSession

from routeledger import rules
from routeledger.functions import directional_km
from routeledger.operators import allocations, filters, lookups
from routeledger.operators.counts import aggregate_trip_counts
from routeledger.operators.ordering import first_per_key
from routeledger.schemas import TRIP_COLUMNS, cast_decimals_to_double
from routeledger.sources.dataset import Dataset


def _get_service_trips(dataset: Dataset) -> DataFrame:
    return filters.service_trips(
        filters.project_trips(dataset["trips"]), keep_null_route=True
    )


def trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the six raw trip columns that the reports use."""
    return filters.project_trips(Dataset(spark, data_dir)["trips"])


def trips_on_reported_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out raw trips on excluded routes, keeping trips with a null route."""
    trips_df = trip_columns(spark, data_dir)
    return filters.exclude_routes(trips_df, rules.EXCLUDED_TRIP_ROUTES, keep_null=True)


def trips_that_ran(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed trips that have a service date and are not on an excluded route."""
    return filters.completed_trips(_get_service_trips(Dataset(spark, data_dir))).drop(
        "reason"
    )


def trips_with_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich service trips with the route distance effective on their service date."""
    dataset = Dataset(spark, data_dir)
    trips_df = lookups.attach_distance(
        _get_service_trips(dataset), dataset["route_distances"]
    )
    return cast_decimals_to_double(trips_df.select(*TRIP_COLUMNS, "distance_km"))


def lengths_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective forward, reverse and selected distance per route, day and direction."""
    dataset = Dataset(spark, data_dir)
    group_keys = [*lookups.ROUTE_DAY, "direction"]
    versions_df = lookups.distance_versions(dataset["route_distances"])
    counts_df = lookups.attach_version(
        aggregate_trip_counts(_get_service_trips(dataset), group_keys), versions_df
    )
    distance = directional_km("direction", "km_forward", "km_reverse").alias(
        "distance_km"
    )
    return cast_decimals_to_double(
        counts_df.select(
            *group_keys, "trip_count", "km_forward", "km_reverse", distance
        )
    )


def trips_with_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich service trips with their route's passenger capacity."""
    dataset = Dataset(spark, data_dir)
    capacity_df = dataset["route_capacity"]
    trips_df = lookups.apply_route_day_lookups(
        _get_service_trips(dataset),
        lambda df: lookups.attach_capacity(df, capacity_df),
        [capacity_df],
    )
    return trips_df.selectExpr(*TRIP_COLUMNS, "CAST(capacity AS int) AS capacity")


def trips_with_tariff(
    spark: SparkSession, data_dir: str, period: str = rules.DEFAULT_PERIOD
) -> DataFrame:
    """Join service trips to their route's tariffs, repeating a trip for each matching tariff."""
    dataset = Dataset(spark, data_dir)
    tariffs_df = dataset["route_tariffs"]
    trips_df = lookups.apply_route_day_lookups(
        _get_service_trips(dataset),
        lambda df: lookups.attach_tariff(df, tariffs_df, period),
        [tariffs_df],
    )
    return cast_decimals_to_double(trips_df.select(*TRIP_COLUMNS, "tariff"))


def trips_with_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich service trips with their fleet column and site."""
    dataset = Dataset(spark, data_dir)
    trips_df = allocations.attach_allocation(
        _get_service_trips(dataset), dataset["route_allocations"]
    )
    return trips_df.select(*TRIP_COLUMNS, "fleet_column", "site")


def trips_at_reported_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allocated trips that are included in site-level reports."""
    return filters.filter_by_sites(trips_with_allocation(spark, data_dir))


def fallback_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first allocation per route and day, used as the fallback for unlisted duties."""
    allocations_df = allocations.normalize_allocations(
        Dataset(spark, data_dir)["route_allocations"]
    )
    return first_per_key(
        allocations_df.drop("duties"), lookups.ROUTE_DAY, ["src_order"]
    )
