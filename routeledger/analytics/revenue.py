"""Month-to-date revenue and revenue driver analysis."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeledger.functions import (
    directional_km,
    month_label,
    ratio,
    times,
    total,
    trip_cost,
)
from routeledger.operators.counts import aggregate_trip_counts
from routeledger.operators.filters import completed_trips, having, service_trips
from routeledger.operators.lookups import (
    ROUTE_DAY,
    attach_capacity,
    attach_tariff,
    attach_version,
    distance_versions,
    unpivot_tariffs,
    normalize_tariffs,
    with_distance,
)
from routeledger.operators.plan_fact import PRICE_GROUP, plan_fact_by_scope
from routeledger.periods import find_period_columns
from routeledger.plans.inputs import allocated_trip_counts, priced_trip_counts
from routeledger.rules import DEFAULT_PERIOD
from routeledger.schemas import cast_decimals_to_double
from routeledger.sources.dataset import Dataset

_CUMULATIVE_COLUMNS = (
    "plan_trips",
    "fact_trips",
    "plan_cost",
    "fact_cost",
    "max_damage",
)


def _first_of_month() -> Column:
    return F.trunc("service_date", "month").alias("month")


def month_to_date_plan_fact(
    spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Return month-to-date totals per scope, with the prior month's penalty as of the same day."""
    daily = plan_fact_by_scope(allocated_trip_counts(Dataset(spark, data_dir), period))
    # Spacing months 100 apart lets fixed range frames cover the current and prior month to date.
    day_index = (F.year("service_date") * 12 + F.month("service_date")) * 100 + F.day(
        "service_date"
    )
    window = Window.partitionBy("scope").orderBy(day_index)
    mtd_window = window.rangeBetween(-30, 0)
    prior_mtd_window = window.rangeBetween(-130, -100)
    mtd_totals = daily.select(
        "scope",
        "service_date",
        *(
            F.sum(name).over(mtd_window).alias(f"mtd_{name}")
            for name in _CUMULATIVE_COLUMNS
        ),
    )
    return cast_decimals_to_double(
        mtd_totals.withColumns(
            {
                "mtd_completion": ratio("mtd_fact_trips", "mtd_plan_trips"),
                "prior_mtd_max_damage": F.last("mtd_max_damage").over(prior_mtd_window),
            }
        )
    )


def revenue_by_tariff_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's work priced under every tariff period, to show what the choice is worth.

    Work is summed to place-kilometres per route and month before it meets the periods.
    """
    dataset = Dataset(spark, data_dir)
    distances, capacity, tariffs = dataset.route_sheets
    enriched_counts = (
        aggregate_trip_counts(
            service_trips(dataset["trips"]), [*ROUTE_DAY, "direction"]
        )
        .transform(attach_version, distance_versions(distances))
        .transform(with_distance)
        .transform(attach_capacity, capacity)
        .transform(having, "distance_km", "capacity")
    )
    place_km = F.col("distance_km") * F.col("capacity")
    monthly_totals = enriched_counts.groupBy("route", _first_of_month()).agg(
        F.sum("trip_count").alias("trip_count"),
        F.sum(times("plan_trips", place_km)).cast("decimal(28,3)").alias("plan_work"),
        F.sum(times("fact_trips", place_km)).cast("decimal(28,3)").alias("fact_work"),
    )
    tariff = F.col("tariff")
    priced = (
        monthly_totals.join(normalize_tariffs(tariffs), "route", "left")
        .select(
            *monthly_totals.columns,
            unpivot_tariffs(list(find_period_columns(tariffs.columns))),
        )
        .groupBy(
            month_label("month").alias("report_month"),
            "tariff_period",
            F.expr("month BETWEEN valid_from AND valid_to").alias("in_force"),
        )
        .agg(
            total("trip_count", tariff.isNotNull()).alias("priced_rows"),
            total("trip_count", tariff.isNull()).alias("unpriced_rows"),
            total(F.col("plan_work") * tariff).alias("plan_cost"),
            total(F.col("fact_work") * tariff).alias("fact_cost"),
        )
    )
    return cast_decimals_to_double(priced)


def route_revenue_bridge(
    spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Decompose each route's month-over-month revenue change into three effects.

    `schedule_effect` comes from the change in planned trips, `completion_effect` from the change
    in completion rate, and `value_effect` from the change in revenue per trip.
    """
    price_groups = having(
        priced_trip_counts(Dataset(spark, data_dir), period), *PRICE_GROUP
    )
    # Spark reduces the widest decimal products to scale 6 and revenue has scale 7, so store it in
    # tenths. This keeps the differences below exact, so a zero effect evaluates to exactly zero.
    revenue = F.sum(times("fact_trips", trip_cost()))
    metrics = F.struct(
        F.sum("plan_trips").cast("decimal(18,0)").alias("plan"),
        F.sum("fact_trips").cast("decimal(18,0)").alias("fact"),
        revenue.cast("double").alias("revenue"),
        (revenue * 10).cast("decimal(38,6)").alias("tenths"),
    )
    monthly_totals = price_groups.groupBy("route", _first_of_month()).agg(
        metrics.alias("now")
    )
    window = Window.partitionBy("route").orderBy("month")
    month_pairs = (
        monthly_totals.filter("now.plan > 0 AND now.fact > 0")
        .withColumns(
            {"was": F.lag("now").over(window), "was_month": F.lag("month").over(window)}
        )
        .filter("add_months(was_month, 1) = month")
    )
    prior_revenue = F.col("was.revenue")
    schedule_factor = ratio(F.expr("now.plan - was.plan"), "was.plan")
    completion_factor = ratio(
        F.expr("now.fact * was.plan - now.plan * was.fact"),
        F.expr("was.plan * was.fact"),
    )
    value_effect = ratio(
        F.expr("now.tenths * was.fact - was.tenths * now.fact"), F.expr("was.fact * 10")
    )
    return month_pairs.select(
        "route",
        month_label("month").alias("report_month"),
        prior_revenue.alias("prior_revenue"),
        "now.revenue",
        (schedule_factor * prior_revenue + 0.0).alias("schedule_effect"),
        (completion_factor * prior_revenue + 0.0).alias("completion_effect"),
        value_effect.alias("value_effect"),
    )


def distance_revision_impact(
    spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Return the change in completed-trip kilometres and revenue per route distance revision."""
    dataset = Dataset(spark, data_dir)
    distances, capacity, tariffs = dataset.route_sheets
    window = Window.partitionBy("route").orderBy("effective_date")
    previous = F.lag(F.struct("effective_date", "km_forward", "km_reverse")).over(
        window
    )
    previous_km = directional_km(
        "direction", "previous.km_forward", "previous.km_reverse"
    )
    enriched_counts = (
        aggregate_trip_counts(
            completed_trips(service_trips(dataset["trips"])), [*ROUTE_DAY, "direction"]
        )
        .transform(
            attach_version,
            distance_versions(distances).withColumn("previous", previous),
        )
        .transform(with_distance)
        .transform(attach_capacity, capacity)
        .transform(attach_tariff, tariffs, period)
        .withColumn("extra_km", F.col("distance_km") - previous_km)
    )
    impact = (
        having(enriched_counts, "extra_km", "tariff", "capacity")
        .groupBy(
            "route",
            "effective_date",
            F.col("previous.effective_date").alias("previous_date"),
        )
        .agg(
            F.sum("fact_trips").alias("run_trips"),
            F.sum(times("fact_trips", "extra_km")).alias("km_change"),
            F.sum(times("fact_trips", trip_cost("extra_km"))).alias("revenue_change"),
        )
    )
    return cast_decimals_to_double(impact)
