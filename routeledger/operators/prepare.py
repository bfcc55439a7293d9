"""Filter and enrich raw trips to build the base dataset for all trip reports."""

from pyspark.sql import DataFrame

from routeledger import rules
from routeledger.operators.allocations import allocate_by_block, attach_allocation
from routeledger.operators.filters import project_trips, service_trips
from routeledger.operators.lookups import (
    attach_route_terms,
    apply_route_day_lookups,
    with_distance,
)
from routeledger.periods import Pricing
from routeledger.schemas import TRIP_COLUMNS
from routeledger.session import fits_broadcast

PREPARED_COLUMNS = (
    *TRIP_COLUMNS,
    "distance_km",
    "capacity",
    "tariff",
    "fleet_column",
    "site",
)


def enrich_trips(
    trips: DataFrame,
    distances: DataFrame,
    capacity: DataFrame,
    tariffs: DataFrame,
    allocations: DataFrame | None = None,
    period: Pricing = rules.DEFAULT_PERIOD,
) -> DataFrame:
    """Add distance, capacity and tariff, plus fleet column and site if `allocations` is given.

    Requires only `route`, `service_date`, `direction` and, for allocations, `duty`, so the input
    may be pre-aggregated: jobs that need totals aggregate first and enrich afterwards. Regardless
    of lookup size, the input is shuffled at most once, before the lookup columns are added.
    """
    lookup_tables = [distances, capacity, tariffs]

    def join_lookups(df: DataFrame) -> DataFrame:
        return attach_route_terms(df, *lookup_tables, period)

    if allocations is None:
        return with_distance(
            apply_route_day_lookups(trips, join_lookups, lookup_tables)
        )
    if fits_broadcast(*lookup_tables):
        return with_distance(join_lookups(attach_allocation(trips, allocations)))
    return with_distance(allocate_by_block(trips, allocations, join_lookups))


def prepare_trips(
    trips: DataFrame,
    distances: DataFrame,
    capacity: DataFrame,
    tariffs: DataFrame,
    allocations: DataFrame,
    period: Pricing = rules.DEFAULT_PERIOD,
) -> DataFrame:
    """Filter raw trips to service trips and enrich them. Unmatched lookups produce nulls.

    `period` selects the tariff column for all trips; None uses the period covering each trip's date.
    """
    filtered_trips = service_trips(project_trips(trips), keep_null_route=True)
    enriched_trips = enrich_trips(
        filtered_trips, distances, capacity, tariffs, allocations, period
    )
    return enriched_trips.select(*PREPARED_COLUMNS, "tariff_period")
