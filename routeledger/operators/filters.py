"""Filters and projections that select the input rows for reports."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeledger import rules
from routeledger.functions import clean_reason, computed_once, parse_day
from routeledger.periods import Month
from routeledger.schemas import TRIP_COLUMNS, conform_to_schema
from routeledger.session import repartition_if_small


def project_trips(raw_trips: DataFrame) -> DataFrame:
    """Select the six trip columns used by reports. Route and duty are strings even if numeric."""
    column_types = dict(raw_trips.dtypes) | {"route": "string", "duty": "string"}
    return conform_to_schema(
        raw_trips, {name: column_types[name] for name in TRIP_COLUMNS}
    )


def repartition_small_trips(trips: DataFrame) -> DataFrame:
    """Apply `repartition_if_small` to trips.

    Including duty in the key co-locates similar rows while still splitting a skewed route.
    """
    return repartition_if_small(trips, "route", "service_date", "duty")


def route_filter(excluded_routes: Sequence[str], keep_null: bool) -> Column:
    """Build the `exclude_routes` predicate in a form that supports pushdown."""
    route = F.col("route")
    is_included = ~route.isin(*excluded_routes)
    return (
        route.isNull() | is_included if keep_null else route.isNotNull() & is_included
    )


def exclude_routes(
    rows: DataFrame, routes: Sequence[str], keep_null: bool
) -> DataFrame:
    """Drop the listed routes, and rows with a null route unless `keep_null` is set."""
    return rows.filter(route_filter(routes, keep_null))


def exclude_status(rows: DataFrame, column: str, status: str) -> DataFrame:
    """Drop rows that have exactly this status. Rows with a null status are kept."""
    return rows.filter(~F.col(column).eqNullSafe(status))


def filter_by_months(
    rows: DataFrame, date_column: str, months: Sequence[Month] | None
) -> DataFrame:
    """Keep the given calendar months, or all rows if None. The date predicates are pushed down."""
    if months is None:
        return rows
    day = F.col(date_column)
    predicates = (
        day.between(str(month.first_day), str(month.last_day)) for month in months
    )
    return rows.filter(reduce(or_, predicates, F.lit(False)))


def filter_by_days(rows: DataFrame, date_column: str, days: Sequence[str]) -> DataFrame:
    """Keep rows on the given ISO dates.

    Pushed-down filters use the legacy hybrid Julian-Gregorian calendar, which skips ten days of
    October 1582. Dates that early are therefore compared as strings.
    """
    day = F.col(date_column)
    return rows.filter(
        (day if min(days, default="") > "1583" else day.cast("string")).isin(*days)
    )


def collect_distinct_days(rows: DataFrame, date_column: str) -> list[str]:
    """Return a column's distinct dates as sorted ISO strings.

    Dates have bounded cardinality, so they are safe to collect to the driver.
    """
    days = having(rows, date_column).select(date_column).distinct()
    return sorted(
        day for (day,) in days.select(F.col(date_column).cast("string")).collect()
    )


def filter_by_sites(rows: DataFrame, sites: Sequence[str] = rules.SITES) -> DataFrame:
    """Keep rows for sites that are reported individually."""
    return rows.filter(F.col("site").isin(*sites))


def explode_scopes(rows: DataFrame, sites: Sequence[str] = rules.SITES) -> DataFrame:
    """Emit each row with the company `scope`, and again with its site's if that site is reported."""
    site = F.col("site")
    company = F.lit(rules.COMPANY)
    scopes = F.when(site.isin(*sites), F.array(company, site)).otherwise(
        F.array(company)
    )
    return rows.withColumn("scope", F.explode(scopes))


def having(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all given columns are non-null. Unlike `dropna`, this supports pushdown."""
    return rows.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def with_service_day(trips: DataFrame) -> DataFrame:
    """Parse `service_date` as a date if needed. Invalid dates become null."""
    if dict(trips.dtypes)["service_date"] == "date":
        return trips
    return trips.withColumn("service_date", computed_once(parse_day("service_date")))


def filter_trips_by_months(
    trips: DataFrame, months: Sequence[Month] | None
) -> DataFrame:
    """Keep raw trips in the given months, or all trips if None.

    Date ranges cannot be pushed down on a string column, but a month-and-year suffix filter can.
    """
    if months and dict(trips.dtypes)["service_date"] == "string":
        suffixes = (
            f"{month.first_day.month}.{month.first_day.year:04d}" for month in months
        )
        trips = trips.filter(reduce(or_, map(F.col("service_date").endswith, suffixes)))
    return filter_by_months(with_service_day(trips), "service_date", months)


def service_trips(trips: DataFrame, keep_null_route: bool = False) -> DataFrame:
    """Drop excluded routes and invalid dates, and clean `reason` so only lost trips have one."""
    included_trips = exclude_routes(trips, rules.EXCLUDED_TRIP_ROUTES, keep_null_route)
    dated_trips = having(with_service_day(included_trips), "service_date")
    return dated_trips.withColumn("reason", clean_reason("reason"))


def completed_trips(trips: DataFrame) -> DataFrame:
    """Keep completed service trips, which have a null `reason`."""
    return trips.filter(F.col("reason").isNull())


def lost_service_trips(trips: DataFrame, keep_null_route: bool = False) -> DataFrame:
    """Select lost service trips from raw trips. The pushed-down `reason` filter drops most rows."""
    return having(service_trips(having(trips, "reason"), keep_null_route), "reason")
