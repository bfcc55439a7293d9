"""Look up route distance, capacity and tariff in the planners' manually maintained tables.

These tables grow with the network, so no broadcast hints are used. Spark broadcasts them
automatically while they are small, and `apply_route_day_lookups` switches strategy otherwise.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeledger.functions import directional_km, route_key
from routeledger.operators.filters import having
from routeledger.operators.joins import join_lookup
from routeledger.operators.ordering import first_per_key
from routeledger.periods import (
    Pricing,
    TariffPeriod,
    find_period_columns,
    resolve_pricing_spans,
    require_period,
)
from routeledger.schemas import TARIFF_TYPE
from routeledger.session import fits_broadcast

ROUTE_DAY = ["route", "service_date"]


def apply_route_day_lookups(
    trips: DataFrame,
    lookup_fn: Callable[[DataFrame], DataFrame],
    lookup_tables: Sequence[DataFrame],
) -> DataFrame:
    """Apply lookups that depend only on route and day, without shuffling trips by route alone.

    If the lookup tables can be broadcast, trips are not shuffled. Otherwise, a join on route would
    send the busiest route to one task, so the lookups run on the distinct route-day pairs to avoid
    skew. The results are then joined back to the trips on route and day.
    """
    if fits_broadcast(*lookup_tables):
        return lookup_fn(trips)
    route_days = trips.select(*ROUTE_DAY).distinct()
    return join_lookup(trips, lookup_fn(route_days), ROUTE_DAY)


def distance_versions(distances: DataFrame) -> DataFrame:
    """Return one version per route and `effective_date`, valid until `next_date` (exclusive).

    Deduplication keeps the first row in source order. Rows with a null date are ignored.
    """
    keys = ["route", "effective_date"]
    versions = first_per_key(having(distances, *keys), keys, ["src_order"])
    route_window = Window.partitionBy("route").orderBy("effective_date")
    return versions.select(
        *keys,
        F.lead("effective_date").over(route_window).alias("next_date"),
        F.col("src_order").alias("version_src_order"),
        "km_forward",
        "km_reverse",
    )


def attach_version(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Left-join the route version in effect on `service_date`. Unmatched rows get nulls."""
    join_condition = F.expr(
        "route = _route AND service_date >= effective_date"
        " AND (next_date IS NULL OR service_date < next_date)"
    )
    keyed_versions = versions.withColumnRenamed("route", "_route")
    return rows.join(keyed_versions, join_condition, "left").drop("_route", "next_date")


def with_distance(rows: DataFrame) -> DataFrame:
    """Replace `km_forward` and `km_reverse` with `distance_km` for the row's direction."""
    distance_km = directional_km("direction", "km_forward", "km_reverse")
    return rows.withColumn("distance_km", distance_km).drop("km_forward", "km_reverse")


def attach_distance(trips: DataFrame, distances: DataFrame) -> DataFrame:
    """Add `distance_km` as of each trip's service date, along with its source version.

    Trips are never dropped or duplicated. A null distance in the matched version stays null, with
    no fallback to an older version.
    """
    versions = distance_versions(distances)
    return with_distance(
        apply_route_day_lookups(
            trips, lambda rows: attach_version(rows, versions), [distances]
        )
    )


def current_capacity(capacity: DataFrame) -> DataFrame:
    """Return each route's last capacity in source order, even if it is null."""
    latest_capacity = F.max_by("capacity", "src_order").alias("capacity")
    return having(capacity, "route").groupBy("route").agg(latest_capacity)


def attach_capacity(trips: DataFrame, capacity: DataFrame) -> DataFrame:
    """Add the route's passenger `capacity`, or null if unmatched."""
    return trips.join(current_capacity(capacity), "route", "left")


def normalize_tariffs(tariffs: DataFrame) -> DataFrame:
    """Prepare tariffs for joining to trips: upper-case routes and normalize period column names."""
    period_columns = find_period_columns(tariffs.columns)
    return having(tariffs, "route").select(
        route_key("route", upper=True).alias("route"),
        *(
            F.col(f"`{column}`").alias(period.name)
            for period, column in period_columns.items()
        ),
    )


def tariff_summary(tariffs: DataFrame, period: str) -> DataFrame:
    """Return the `tariff_rows` count and maximum `tariff` for each route priced in the period."""
    period_column = require_period(period, tariffs.columns).name
    return (
        having(normalize_tariffs(tariffs), period_column)
        .groupBy("route")
        .agg(F.count("*").alias("tariff_rows"), F.max(period_column).alias("tariff"))
    )


def unpivot_tariffs(periods: Sequence[TariffPeriod]) -> Column:
    """Unpivot a `normalize_tariffs` row to `tariff_period`, `valid_from`, `valid_to` and `tariff`."""
    period_structs = [
        F.struct(
            F.lit(period.name),
            F.lit(period.first_day),
            F.lit(period.last_day),
            period.name,
        ).cast(
            f"struct<tariff_period:string, valid_from:date, valid_to:date, tariff:{TARIFF_TYPE}>"
        )
        for period in periods
    ]
    return F.inline(F.array(*period_structs))


def attach_tariff(trips: DataFrame, tariffs: DataFrame, period: Pricing) -> DataFrame:
    """Add `tariff` and `tariff_period` from the period that applies to the trip's service date.

    Only the tariff routes are upper-cased, so a trip on `2а` has no match. Duplicate routes
    in the tariff table duplicate their trips; `reference_conflicts` reports such routes.
    """
    spans = resolve_pricing_spans(period, tariffs.columns)
    period_name = F.lit(None).cast("string")
    tariff = F.lit(None).cast(TARIFF_TYPE)
    for tariff_period, first_day, last_day in reversed(spans):
        in_span = F.col("service_date").between(str(first_day), str(last_day))
        condition = F.lit(True) if isinstance(period, str) else in_span
        period_name = F.when(condition, tariff_period.name).otherwise(period_name)
        tariff = F.when(condition, F.col(tariff_period.name)).otherwise(tariff)
    period_columns = dict.fromkeys(tariff_period.name for tariff_period, _, _ in spans)
    joined = trips.join(
        normalize_tariffs(tariffs).select("route", *period_columns), "route", "left"
    )
    return joined.withColumns({"tariff": tariff, "tariff_period": period_name}).drop(
        *period_columns
    )


def attach_route_terms(
    rows: DataFrame,
    distances: DataFrame,
    capacity: DataFrame,
    tariffs: DataFrame,
    period: Pricing,
) -> DataFrame:
    """Add the distance version, capacity and tariff. The three joins share one shuffle."""
    with_version = attach_version(rows, distance_versions(distances))
    return attach_tariff(attach_capacity(with_version, capacity), tariffs, period)
