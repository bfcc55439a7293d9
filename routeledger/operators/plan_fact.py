"""Planned vs. actual trips, kilometres and revenue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeledger import rules
from routeledger.functions import max_damage, month_label, times, total, work_measures
from routeledger.operators.counts import (
    plan_fact_counts,
    scoped_plan_fact_counts,
    aggregate_trip_counts,
)
from routeledger.operators.filters import having

# Grouping key for trips that share a price. The daily report nets actual against plan per group.
PRICE_GROUP = (
    "route",
    "direction",
    "distance_km",
    "tariff",
    "capacity",
    "service_date",
)

MEASURES = (
    "plan_trips",
    "fact_trips",
    "delta_trips",
    "plan_km",
    "fact_km",
    "delta_km",
    "plan_cost",
    "fact_cost",
    "delta_cost",
    "max_damage",
)


def _price_group_keys(by: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([*by, *PRICE_GROUP]))


def _aggregate_by_day(
    group_counts: DataFrame, fact_trips: Column, by: Sequence[str]
) -> DataFrame:
    measures = work_measures("plan_trips", fact_trips)
    daily_totals = group_counts.groupBy(*by, "service_date").agg(
        *(total(measure).alias(name) for name, measure in measures.items())
    )
    return daily_totals.withColumn(
        "max_damage", max_damage("delta_trips", "delta_cost")
    )


def daily_plan_fact(
    prepared_trips: DataFrame, count_lost_groups: bool = False, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the ten plan-fact measures by day and the `by` columns.

    Trips with a null distance, tariff or capacity cannot be priced and are excluded. By the
    operator's convention, a price group with no completed trips counts towards the plan but not
    the loss, so a delta can be less than plan minus fact. Set `count_lost_groups` to include
    those losses.
    """
    group_counts = plan_fact_counts(prepared_trips, _price_group_keys(by))
    fact_trips = (
        F.zeroifnull("fact_trips") if count_lost_groups else F.col("fact_trips")
    )
    return _aggregate_by_day(group_counts, fact_trips, by)


def plan_fact_by_scope(
    prepared_trips: DataFrame,
    sites: Sequence[str] = rules.SITES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `daily_plan_fact` for the company (including unallocated trips) and for each site.

    Price groups are formed within each scope. A group may have completed trips at one site and
    none at another, so the site totals need not add up to the company total.
    """
    scopes = {site: F.col("site") == site for site in sites} | {
        rules.COMPANY: F.lit(True)
    }
    group_counts = scoped_plan_fact_counts(
        prepared_trips, _price_group_keys(by), scopes
    )
    return _aggregate_by_day(group_counts, F.col("fact_trips"), ["scope", *by])


def route_mileage(prepared_trips: DataFrame) -> DataFrame:
    """Aggregate planned and actual trips and kilometres by month and route.

    Finance treats every exported trip as planned, even if it has no planned start.
    """
    valid_trips = having(prepared_trips, "route", "direction", "distance_km")
    month = F.trunc("service_date", "month").alias("month")
    counts_by_distance = aggregate_trip_counts(
        valid_trips, [month, "route", "distance_km"]
    )
    return counts_by_distance.groupBy(
        month_label("month").alias("report_month"), "route"
    ).agg(
        F.sum("trip_count").alias("plan_trips"),
        F.sum("fact_trips").alias("fact_trips"),
        F.sum(times("trip_count", "distance_km")).alias("plan_km"),
        F.sum(times("fact_trips", "distance_km")).alias("fact_km"),
    )
