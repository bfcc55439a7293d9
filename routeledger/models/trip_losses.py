"""Predict lost trips and cluster routes by the time of day of their losses."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeledger.functions import computed_once, iso_weekday, ratio, start_hour
from routeledger.operators.counts import aggregate_trip_counts
from routeledger.operators.filters import (
    filter_by_sites,
    having,
    filter_by_months,
    lost_service_trips,
    service_trips,
)
from routeledger.periods import Month
from routeledger.plans.inputs import allocated_trip_counts
from routeledger.rules import DEFAULT_CUTOFF
from routeledger.session import materialize
from routeledger.sources.dataset import Dataset

# Day parts used for reserve planning, as inclusive hour ranges.
DAY_PARTS = {
    "morning": (0, 9),
    "midday": (10, 14),
    "evening": (15, 19),
    "late": (20, 23),
}

# Smoothing strength: at this many expected losses, a group's own rate and the prior weigh equally.
PRIOR_LOSSES = 5


def _with_start_hour(trips: DataFrame) -> DataFrame:
    trips_with_hour = trips.withColumn(
        "start_hour", computed_once(start_hour("planned_start"))
    )
    return having(trips_with_hour, "start_hour")


def _day_part() -> Column:
    hour = F.col("start_hour")
    return F.coalesce(
        *(F.when(hour.between(*hours), part) for part, hours in DAY_PARTS.items())
    )


def _adjust_rate(cells: DataFrame, *keys: str | Column) -> DataFrame:
    """Scale `rate` by each group's smoothed ratio of observed to expected historical losses."""
    window = Window.partitionBy(*keys)
    observed = F.sum("past_lost").over(window) + PRIOR_LOSSES
    expected = F.sum(F.col("past_plan") * F.col("rate")).over(window) + PRIOR_LOSSES
    return cells.withColumn("rate", F.col("rate") * observed / expected)


def trip_loss_risk(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the trip loss probability for each route, date and hour on or after `cutoff`.

    The overall loss rate before the cutoff is adjusted in turn by hour, weekday, route, and day
    part within the route. Each estimate is shrunk towards the previous one, so a route without
    history falls back to the rate for its hour and weekday.
    """
    trips = _with_start_hour(service_trips(Dataset(spark, data_dir)["trips"]))
    service_date = F.col("service_date")
    time_keys = ["weekday", "start_hour"]
    weekday = iso_weekday(service_date).alias("weekday")
    prediction_date = F.when(service_date >= cutoff, service_date).alias("service_date")
    counts = aggregate_trip_counts(
        trips, ["route", prediction_date, weekday, "start_hour"]
    )
    cells = materialize(
        counts.drop("trip_count", "fact_trips"), "risk-cells"
    ).selectExpr(
        "*",
        "if(service_date IS NULL, plan_trips, 0) AS past_plan",
        "if(service_date IS NULL, lost_trips, 0) AS past_lost",
    )

    base_rate = cells.selectExpr(
        "(sum(past_lost) + 0.5D) / (sum(past_plan) + 1)"
    ).scalar()
    hour_of_week_rates = (
        cells.groupBy(*time_keys)
        .agg(
            F.sum("past_plan").alias("past_plan"), F.sum("past_lost").alias("past_lost")
        )
        .withColumn("rate", base_rate)
        .transform(_adjust_rate, "start_hour")
        .transform(_adjust_rate, "weekday")
        .select(*time_keys, "rate")
    )
    route_rates = (
        cells.join(F.broadcast(hour_of_week_rates), time_keys)
        .transform(_adjust_rate, "route")
        .transform(_adjust_rate, "route", _day_part())
    )
    return having(route_rates, "service_date").selectExpr(
        "route",
        "service_date",
        "start_hour",
        "plan_trips",
        "lost_trips",
        "greatest(least(round(rate, 6), 0.99D), 1e-6) AS loss_probability",
    )


def forecast_site_losses(
    spark: SparkSession, data_dir: str, month: str = "06_2025"
) -> DataFrame:
    """Forecast daily lost trips per site for `month` from planned trips and earlier loss rates.

    The forecast is planned trips times the median daily loss rate, which is robust to outliers.
    It uses the site's median for the day type (weekday or weekend), falling back to the site's
    median over all days and then to the company-wide median for the day type.
    """
    target_month = Month.parse(month)
    planned = filter_by_sites(allocated_trip_counts(Dataset(spark, data_dir))).filter(
        "plan_trips > 0"
    )
    daily_counts = aggregate_trip_counts(planned, ["site", "service_date"])
    past_rate = F.when(
        F.col("service_date") < target_month.first_day,
        ratio("lost_trips", "plan_trips"),
    )
    is_weekend = iso_weekday("service_date") > 5
    fallback_keys = (["site", is_weekend], ["site"], [is_weekend])
    rate = F.coalesce(
        *(F.median(past_rate).over(Window.partitionBy(*keys)) for keys in fallback_keys)
    )
    forecast = daily_counts.withColumn(
        "forecast_lost", F.col("plan_trips") * F.zeroifnull(rate)
    )
    return filter_by_months(forecast, "service_date", [target_month]).select(
        "site", "service_date", "plan_trips", "lost_trips", "forecast_lost"
    )


def route_loss_clusters(
    spark: SparkSession, data_dir: str, n_clusters: int = 4, min_lost_trips: int = 10
) -> DataFrame:
    """Cluster routes with k-means on the distribution of their lost trips across day parts.

    Cluster ids are ordered by the time of day of the losses, earliest first.
    """
    lost_trips = _with_start_hour(lost_service_trips(Dataset(spark, data_dir)["trips"]))
    shares = {
        f"{part}_share": F.count_if(F.col("start_hour").between(*hours)) / F.count("*")
        for part, hours in DAY_PARTS.items()
    }
    routes = lost_trips.groupBy("route").agg(
        F.count("*").alias("lost_trips"),
        *(share.alias(name) for name, share in shares.items()),
    )
    profiles = materialize(
        routes.filter(F.col("lost_trips") >= min_lost_trips), "loss-profiles"
    )
    n_clusters = min(n_clusters, profiles.select(*shares).distinct().count())
    if n_clusters < 2:
        return profiles.withColumn("cluster_id", F.lit(0))

    features = VectorAssembler(inputCols=list(shares), outputCol="features").transform(
        profiles
    )
    # One initialisation step per cluster ensures enough centres even with very few profiles.
    model = KMeans(k=n_clusters, initSteps=n_clusters, seed=1).fit(features)
    mean_day_parts = [centre @ range(len(shares)) for centre in model.clusterCenters()]
    cluster_order = sorted(range(len(mean_day_parts)), key=mean_day_parts.__getitem__)
    cluster_id = F.array_position(F.lit(cluster_order), F.col("prediction")) - 1
    clustered = model.transform(features)
    return clustered.select(
        *profiles.columns, cluster_id.cast("int").alias("cluster_id")
    )
