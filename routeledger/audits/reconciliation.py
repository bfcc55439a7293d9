"""Reconciliation of company and site totals, trips and incidents, and forecasts and acts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger import rules
from routeledger.functions import total
from routeledger.operators.filters import exclude_routes, lost_service_trips
from routeledger.operators.incidents import (
    ACTS,
    FORECASTS,
    IncidentLog,
    price_summary,
    active_entries,
)
from routeledger.operators.lookups import ROUTE_DAY
from routeledger.operators.ordering import running_sums
from routeledger.operators.plan_fact import plan_fact_by_scope
from routeledger.plans.inputs import allocated_trip_counts, union_incident_logs
from routeledger.schemas import cast_decimals_to_double
from routeledger.sources.dataset import Dataset

_REST = "REST"


def site_company_reconciliation(
    spark: SparkSession, data_dir: str, period: str = rules.DEFAULT_PERIOD
) -> DataFrame:
    """Reconcile the sites' daily maximum penalties with the company total.

    `rest_damage` covers trips outside the reported sites. `split_damage` covers price groups
    that were excluded from one scope because all their trips there were lost, but ran in another.
    """
    counts = allocated_trip_counts(Dataset(spark, data_dir), period)
    site = F.when(F.col("site").isin(*rules.SITES), F.col("site")).otherwise(_REST)
    daily = plan_fact_by_scope(counts.withColumn("site", site), [*rules.SITES, _REST])

    scope = F.col("scope")
    damage = F.col("max_damage")
    is_company = scope == rules.COMPANY
    is_rest = scope == _REST
    daily_totals = daily.groupBy("service_date").agg(
        total(damage, is_company).alias("company_damage"),
        total(damage, ~is_company & ~is_rest).alias("sites_damage"),
        total(damage, is_rest).alias("rest_damage"),
        total(F.when(is_company, damage).otherwise(-damage)).alias("split_damage"),
        total("plan_trips", is_rest).alias("rest_plan_trips"),
    )
    return cast_decimals_to_double(daily_totals)


def lost_trips_vs_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lost trip counts from monitoring with logged incident counts per route and day."""
    data = Dataset(spark, data_dir)
    trips = exclude_routes(
        data["trips"], rules.EXCLUDED_INCIDENT_ROUTES, keep_null=False
    )
    lost_trips = lost_service_trips(trips).selectExpr(*ROUTE_DAY, "true AS is_trip")
    incidents = active_entries(data["forecast_incidents"], FORECASTS)
    counts = (
        lost_trips.union(incidents.selectExpr("route", "date_event", "false"))
        .groupBy(*ROUTE_DAY)
        .agg(
            F.count_if("is_trip").alias("lost_trips"),
            F.count_if(~F.col("is_trip")).alias("incident_count"),
        )
    )
    finding = (
        F.when(F.col("lost_trips") == F.col("incident_count"), "agree")
        .when(F.col("incident_count") == 0, "not_logged")
        .when(F.col("lost_trips") == 0, "no_lost_trip")
        .otherwise("counts_differ")
    )
    return counts.withColumn("finding", finding)


def match_acts_to_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match acts one-to-one with forecast incidents.

    Acts have no foreign key to incidents, so the match key is date, fleet column and trip price.
    Entries of each kind are ranked by id within a key and paired by rank, which avoids pairwise
    comparisons.
    """
    data = Dataset(spark, data_dir)
    match_key = ["date_event", "column_num", "trip_price"]

    def get_priced_entries(log: IncidentLog) -> DataFrame:
        prices = price_summary(data[log.price_table], log)
        priced = active_entries(data[log.table], log).join(prices, "id")
        return priced.withColumnRenamed("highest_price", "trip_price").select(
            *match_key, "kind", "id"
        )

    ranked = running_sums(
        union_incident_logs(get_priced_entries),
        [*match_key, "kind"],
        ["id"],
        {"turn": F.lit(1)},
    )
    kind, entry_id = F.col("kind"), F.col("id")
    null_key_discriminator = F.when(
        F.isnull("column_num") | F.isnull("trip_price"), kind
    )
    pairs = ranked.groupBy(*match_key, "turn", null_key_discriminator).agg(
        F.max(F.when(kind == FORECASTS.kind, entry_id)).alias("forecast_id"),
        F.max(F.when(kind == ACTS.kind, entry_id)).alias("act_id"),
    )
    match_kind = (
        F.when(F.isnull("act_id"), "forecast_only")
        .when(F.isnull("forecast_id"), "act_only")
        .otherwise("matched")
    )
    return cast_decimals_to_double(
        pairs.select(
            "forecast_id", "act_id", match_kind.alias("match_kind"), *match_key
        )
    )
