"""Derived input datasets shared across jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from routeledger import rules
from routeledger.operators.counts import aggregate_trip_counts
from routeledger.operators.filters import (
    having,
    lost_service_trips,
    project_trips,
    service_trips,
)
from routeledger.operators.incidents import (
    ACTS,
    FORECASTS,
    IncidentLog,
    attribute_incidents,
    join_prices,
)
from routeledger.operators.lookups import ROUTE_DAY, attach_route_terms, with_distance
from routeledger.operators.prepare import enrich_trips
from routeledger.periods import Month
from routeledger.sources.dataset import ROUTE_SHEETS, Dataset

TRIP_LOOKUPS = (*ROUTE_SHEETS, "route_allocations")
TRIP_TABLES = ("trips", *TRIP_LOOKUPS)
INCIDENT_TABLES = (
    "forecast_incidents",
    "forecast_prices",
    "confirmed_acts",
    "act_prices",
    "column_sites",
    "event_codes",
)


def priced_trip_counts(data: Dataset, period: str = rules.DEFAULT_PERIOD) -> DataFrame:
    """Count trips by route, day and direction, then add distance, capacity and tariff.

    Aggregating before the lookup joins avoids skew from busy routes.
    """
    counts = aggregate_trip_counts(
        service_trips(data["trips"]), [*ROUTE_DAY, "direction"]
    )
    return with_distance(attach_route_terms(counts, *data.route_sheets, period))


def allocated_trip_counts(
    data: Dataset, period: str = rules.DEFAULT_PERIOD
) -> DataFrame:
    """Like `priced_trip_counts`, but also group by duty and add the fleet column and site."""
    data.check(*TRIP_TABLES)
    counts = aggregate_trip_counts(
        service_trips(data["trips"]), [*ROUTE_DAY, "direction", "duty"]
    )
    return enrich_trips(counts, *data.route_sheets, data["route_allocations"], period)


def lost_planned_trips(data: Dataset) -> DataFrame:
    """Return planned service trips that did not run, including those with a null route."""
    planned_trips = having(project_trips(data["trips"]), "planned_start")
    return lost_service_trips(planned_trips, keep_null_route=True)


def union_incident_logs(build_df: Callable[[IncidentLog], DataFrame]) -> DataFrame:
    """Apply `build_df` to the forecast and act logs and union the results by column name."""
    return build_df(FORECASTS).unionByName(build_df(ACTS))


def priced_incidents(data: Dataset, months: Sequence[Month] | None = None) -> DataFrame:
    """Join the active entries of both logs to their prices, with one row per matching price row."""
    return union_incident_logs(
        lambda log: join_prices(data[log.table], data[log.price_table], log, months)
    )


def attributed_incidents(
    data: Dataset, months: Sequence[Month] | None = None
) -> DataFrame:
    """Enrich `priced_incidents` with site, damage, department and category."""
    data.check(*INCIDENT_TABLES)
    return attribute_incidents(
        priced_incidents(data, months), data["column_sites"], data["event_codes"]
    )
