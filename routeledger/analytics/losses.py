"""Causes, timing and cost of lost trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger.functions import (
    iso_weekday,
    loss_cause,
    month_label,
    ratio,
    start_hour,
    total,
    trip_cost,
)
from routeledger.operators.filters import (
    having,
    lost_service_trips,
    repartition_small_trips,
    explode_scopes,
)
from routeledger.operators.ordering import running_sums
from routeledger.operators.prepare import enrich_trips, prepare_trips
from routeledger.plans.inputs import lost_planned_trips
from routeledger.rules import DEFAULT_PERIOD
from routeledger.sources.dataset import Dataset

_QUANTILES = {"p50_cost": 0.5, "p90_cost": 0.9, "p99_cost": 0.99}


def loss_reason_pareto(
    spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Rank each month's loss causes by lost revenue, with cumulative shares.

    Causes are free text with unbounded cardinality, so ranking is parallelized across ranges.
    """
    dataset = Dataset(spark, data_dir)
    cause_totals = (
        enrich_trips(lost_planned_trips(dataset), *dataset.route_sheets, period=period)
        .groupBy(
            month_label("service_date").alias("report_month"),
            loss_cause("reason").alias("cause"),
        )
        .agg(F.count("*").alias("lost_trips"), total(trip_cost()).alias("lost_cost"))
    )
    ranked = running_sums(
        cause_totals,
        ["report_month"],
        [F.desc("lost_cost"), "cause"],
        {"rank": F.lit(1), "cost": F.col("lost_cost")},
    )
    return ranked.select(
        "report_month",
        "cause",
        "lost_trips",
        F.col("lost_cost").cast("double"),
        F.col("rank").cast("int").alias("cause_rank"),
        ratio("lost_cost", "cost_total").alias("cost_share"),
        ratio("cost", "cost_total").alias("cumulative_share"),
    )


def loss_by_weekday_and_hour(
    spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Build a cube of lost trips by site, weekday and hour. A null dimension marks a subtotal."""
    dataset = Dataset(spark, data_dir)
    planned = repartition_small_trips(having(dataset["trips"], "planned_start"))
    trips = prepare_trips(
        planned, *dataset.route_sheets, dataset["route_allocations"], period
    )
    dimensions = ["site", "iso_weekday", "start_hour"]
    hourly_totals = trips.groupBy(
        "site",
        iso_weekday("service_date").alias("iso_weekday"),
        start_hour("planned_start").alias("start_hour"),
    ).agg(
        F.count("*").alias("planned"),
        F.count("reason").alias("lost"),
        total(trip_cost(), F.isnotnull("reason")).alias("cost"),
    )
    return (
        having(hourly_totals, "site", "start_hour")
        .cube(*dimensions)
        .agg(
            F.sum("planned").alias("plan_trips"),
            F.sum("lost").alias("lost_trips"),
            (F.sum("lost") / F.sum("planned")).alias("loss_rate"),
            F.sum("cost").cast("double").alias("lost_cost"),
        )
    )


def lost_trip_cost_quantiles(
    spark: SparkSession,
    data_dir: str,
    period: str = DEFAULT_PERIOD,
    accuracy: int = 10_000,
) -> DataFrame:
    """Return the approximate p50, p90 and p99 cost of a lost trip per scope and month.

    Quantiles are computed from mergeable summaries, with a rank error of at most 1/`accuracy`.
    """
    dataset = Dataset(spark, data_dir)
    lost_trips = enrich_trips(
        lost_planned_trips(dataset),
        *dataset.route_sheets,
        dataset["route_allocations"],
        period,
    )
    costs = having(lost_trips, "distance_km", "tariff", "capacity").select(
        "site",
        month_label("service_date").alias("report_month"),
        trip_cost().cast("double").alias("cost"),
    )
    quantiles = F.percentile_approx("cost", list(_QUANTILES.values()), accuracy)
    return (
        explode_scopes(costs)
        .groupBy("scope", "report_month")
        .agg(
            F.count("*").alias("lost_trips"),
            F.min("cost").alias("lowest_cost"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max("cost").alias("highest_cost"),
        )
    )


def frequent_loss_causes(
    spark: SparkSession, data_dir: str, one_in_n: int = 1000
) -> DataFrame:
    """Return the (route, cause) pairs that account for at least 1/`one_in_n` of all lost trips.

    Lost trips are filtered at the scan and partially aggregated before the shuffle, so exact
    counts are cheaper here than the second pass needed to verify a sketch's candidates.
    """
    pair_counts = (
        lost_service_trips(Dataset(spark, data_dir)["trips"])
        .groupBy("route", loss_cause("reason").alias("cause"))
        .agg(F.count("*").alias("estimated_trips"))
    )
    total_lost = pair_counts.agg(F.sum("estimated_trips")).scalar()
    return pair_counts.withColumn("total_lost", total_lost).filter(
        F.col("estimated_trips") * one_in_n >= F.col("total_lost")
    )
