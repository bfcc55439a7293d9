"""Fleet column performance comparisons and duty assignment tracking."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeledger.functions import ratio, times, total, trip_cost
from routeledger.operators.allocations import (
    DUTY_DAY,
    attach_allocation,
    explode_duties,
)
from routeledger.operators.completion import COMPLETION_KEY
from routeledger.operators.counts import aggregate_trip_counts
from routeledger.operators.filters import (
    completed_trips,
    having,
    service_trips,
    explode_scopes,
)
from routeledger.operators.incidents import ACTS, FORECASTS
from routeledger.operators.lookups import ROUTE_DAY
from routeledger.operators.ordering import first_per_key, number_runs
from routeledger.plans.inputs import allocated_trip_counts, attributed_incidents
from routeledger.plans.warehouse import with_month
from routeledger.rules import DEFAULT_PERIOD
from routeledger.schemas import cast_decimals_to_double
from routeledger.sources.dataset import Dataset

_FLEET_MONTH_KEYS = ["report_month", "fleet_column"]


def fleet_column_scorecard(
    spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Return monthly trip totals, lost revenue and damage-per-km rank for each fleet column."""
    dataset = Dataset(spark, data_dir)
    trip_totals = (
        with_month(having(allocated_trip_counts(dataset, period), "fleet_column"))
        .groupBy(*_FLEET_MONTH_KEYS)
        .agg(
            F.sum("plan_trips").alias("plan_trips"),
            F.sum("fact_trips").alias("fact_trips"),
            F.sum(times("fact_trips", "distance_km")).alias("fact_km"),
            F.sum(times("lost_trips", trip_cost())).alias("lost_cost"),
        )
    )
    incidents = attributed_incidents(dataset).withColumnRenamed(
        "column_num", "fleet_column"
    )
    damage_totals = (
        with_month(having(incidents, "fleet_column"), "date_event")
        .groupBy(*_FLEET_MONTH_KEYS)
        .agg(
            total("damage", F.col("kind") == FORECASTS.kind).alias("forecast_damage"),
            total("damage", F.col("kind") == ACTS.kind).alias("confirmed_damage"),
        )
    )
    rank_window = Window.partitionBy("report_month").orderBy(
        F.desc_nulls_last("damage_per_km")
    )
    return (
        cast_decimals_to_double(
            trip_totals.join(damage_totals, _FLEET_MONTH_KEYS, "full")
        )
        .fillna(0)
        .withColumn("damage_per_km", ratio("confirmed_damage", "fact_km"))
        .withColumn(
            "damage_rank",
            F.when(F.isnotnull("damage_per_km"), F.rank().over(rank_window)),
        )
    )


def worst_routes_per_column(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` routes with the largest trip shortfall per fleet column and month."""
    allocated = having(allocated_trip_counts(Dataset(spark, data_dir)), *COMPLETION_KEY)
    shortfalls = (
        aggregate_trip_counts(with_month(allocated), [*_FLEET_MONTH_KEYS, "route"])
        .withColumn("shortfall", F.col("plan_trips") - F.col("fact_trips"))
        .filter("shortfall > 0")
    )
    # Join the totals instead of computing them over the window, so each task can apply the
    # top-N limit before the shuffle.
    totals = shortfalls.groupBy(*_FLEET_MONTH_KEYS).agg(
        F.sum("shortfall").alias("column_shortfall")
    )
    rank_window = Window.partitionBy(*_FLEET_MONTH_KEYS).orderBy(
        F.desc("shortfall"), "plan_trips", "route"
    )
    return (
        shortfalls.withColumn("route_rank", F.row_number().over(rank_window))
        .filter(F.col("route_rank") <= top_n)
        .join(totals, _FLEET_MONTH_KEYS)
        .select(
            *_FLEET_MONTH_KEYS,
            "route_rank",
            "route",
            "plan_trips",
            "fact_trips",
            "shortfall",
            ratio("shortfall", "column_shortfall").alias("shortfall_share"),
        )
    )


def duty_assignment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each duty's daily allocations into date ranges with the same fleet column."""
    duty_keys = ["route", "duty_number"]
    allocations = explode_duties(Dataset(spark, data_dir)["route_allocations"])
    daily_allocations = first_per_key(allocations, DUTY_DAY, ["src_order"])
    periods = (
        number_runs(daily_allocations, duty_keys, "service_date", "fleet_column")
        .groupBy(*duty_keys, "run_no", "fleet_column")
        .agg(
            F.min("service_date").alias("first_date"),
            F.max("service_date").alias("last_date"),
            F.count("*").cast("int").alias("listed_days"),
        )
    )
    previous = F.lag("fleet_column").over(
        Window.partitionBy(*duty_keys).orderBy("first_date")
    )
    return periods.select(
        *duty_keys,
        "first_date",
        "last_date",
        "listed_days",
        "fleet_column",
        previous.alias("previous_column"),
    )


def approx_active_duties(
    spark: SparkSession, data_dir: str, precision: int = 15
) -> DataFrame:
    """Estimate weekly and monthly distinct counts of active routes and duties per scope.

    HyperLogLog sketches are built once per (site, week, month), then merged into weekly, monthly
    and company-wide counts. With 2^15 registers the standard error is about 0.6%.
    """
    dataset = Dataset(spark, data_dir)
    completed = completed_trips(service_trips(having(dataset["trips"], "duty")))
    duties = attach_allocation(
        aggregate_trip_counts(completed, [*ROUTE_DAY, "duty"]),
        dataset["route_allocations"],
    )
    grains = ["week", "month"]
    grouped = duties.groupBy(
        "site", *(F.trunc("service_date", grain).alias(grain) for grain in grains)
    )
    sketches = grouped.agg(
        F.sum("fact_trips").alias("trips"),
        F.hll_sketch_agg(F.xxhash64("route"), precision).alias("routes"),
        F.hll_sketch_agg(F.xxhash64("route", "duty"), precision).alias("duties"),
    )
    return (
        explode_scopes(sketches)
        .unpivot(
            ["scope", "trips", "routes", "duties"],
            grains,
            "period_kind",
            "period_start",
        )
        .groupBy("scope", "period_kind", "period_start")
        .agg(
            F.sum("trips").alias("run_trips"),
            F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("active_routes"),
            F.hll_sketch_estimate(F.hll_union_agg("duties")).alias("active_duties"),
        )
    )
