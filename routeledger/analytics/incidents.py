"""Forecast-to-confirmed damage development and price imputation for incidents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger.functions import ratio, total
from routeledger.operators.filters import having
from routeledger.operators.incidents import ACTS, FORECASTS, price_summary
from routeledger.operators.ordering import exact_medians
from routeledger.plans.inputs import attributed_incidents
from routeledger.plans.warehouse import with_month
from routeledger.schemas import cast_decimals_to_double
from routeledger.sources.dataset import Dataset


def confirmed_damage_development(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = (7, 14, 30, 60)
) -> DataFrame:
    """Compare monthly forecast damage with damage confirmed by acts within each horizon (days)."""
    incidents = with_month(attributed_incidents(Dataset(spark, data_dir)), "date_event")
    lag = F.datediff(F.col("recorded_at").cast("date"), "date_event")
    totals_by_lag = incidents.groupBy(
        "report_month",
        "category",
        "kind",
        F.when(F.col("kind") == ACTS.kind, lag).alias("act_lag"),
    ).agg(F.count_distinct("id").alias("entries"), F.sum("damage").alias("damage"))

    within_horizon = F.col("act_lag") <= F.col("horizon_days")
    development = (
        totals_by_lag.withColumn("horizon_days", F.explode(F.lit(list(horizons))))
        .groupBy("report_month", "category", "horizon_days")
        .agg(
            total("damage", F.col("kind") == FORECASTS.kind).alias("forecast_damage"),
            total("entries", within_horizon).alias("confirmed_count"),
            total("damage", within_horizon).alias("confirmed_damage"),
        )
    )
    return cast_decimals_to_double(development).withColumn(
        "confirmed_ratio", ratio("confirmed_damage", "forecast_damage")
    )


def estimate_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a trip price for each unpriced forecast incident.

    Uses the exact median price of incidents on the same route, falling back to the fleet column
    median and then the global median.
    """
    dataset = Dataset(spark, data_dir)
    prices = price_summary(dataset["forecast_prices"], FORECASTS)
    incidents = dataset["forecast_incidents"].join(prices, "id", "left")

    known_prices = having(incidents, "highest_price").selectExpr(
        "highest_price",
        "stack(3, 'route', route, 'column', column_num, 'all', '') AS (basis, name)",
    )
    medians = exact_medians(
        having(known_prices, "name"), ["basis", "name"], "highest_price"
    )
    estimates = medians.select(
        "name", F.struct("median", "basis", "value_count").alias("estimate")
    )

    def get_estimates(basis: str, join_key: str) -> DataFrame:
        return estimates.filter(F.col("estimate.basis") == basis).toDF(
            join_key, f"by_{basis}"
        )

    estimate = F.coalesce(
        "by_route", "by_column", get_estimates("all", "name").drop("name").scalar()
    )
    return (
        incidents.filter("highest_price IS NULL")
        .join(get_estimates("route", "route"), "route", "left")
        .join(get_estimates("column", "column_num"), "column_num", "left")
        .withColumn("estimate", estimate)
        .selectExpr(
            "id",
            "route",
            "column_num",
            "CAST(estimate.median AS double) AS estimated_price",
            "coalesce(estimate.basis, 'all') AS basis",
            "coalesce(estimate.value_count, 0) AS basis_incidents",
        )
    )
