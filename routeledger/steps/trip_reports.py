"""Steps that build the plan-fact, completion and mileage reports from prepared trips."""

from pyspark.sql import DataFrame, SparkSession

from routeledger.functions import completion_pct, max_damage, work_measures
from routeledger.operators import completion, counts, plan_fact
from routeledger.operators.filters import service_trips
from routeledger.operators.lookups import ROUTE_DAY
from routeledger.operators.ordering import order_report, union_levels
from routeledger.plans.inputs import allocated_trip_counts, priced_trip_counts
from routeledger.plans.publishing import Publisher
from routeledger.plans.warehouse import Warehouse, with_month
from routeledger.schemas import cast_decimals_to_double
from routeledger.session import materialize
from routeledger.sources.dataset import Dataset


def planned_per_route_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips with a planned start per route and day."""
    return counts.planned_counts(
        service_trips(Dataset(spark, data_dir)["trips"]), ROUTE_DAY
    )


def completed_per_route_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed trips per route and day, omitting groups that have none."""
    return counts.completed_counts(
        service_trips(Dataset(spark, data_dir)["trips"]), ROUTE_DAY
    )


def plan_fact_per_route_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count planned and completed trips per route and day. `fact_trips` is null if none ran."""
    return counts.plan_fact_counts(
        service_trips(Dataset(spark, data_dir)["trips"]), ROUTE_DAY
    )


def _build_price_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    groups_df = counts.plan_fact_counts(
        priced_trip_counts(Dataset(spark, data_dir)), plan_fact.PRICE_GROUP
    )
    return groups_df.withColumns(work_measures("plan_trips", "fact_trips"))


def price_group_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips, kilometres and cost per price group, before the daily company rollup."""
    return cast_decimals_to_double(_build_price_groups(spark, data_dir))


def price_group_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price group's contribution to the daily maximum penalty; null if no trips ran."""
    penalty = max_damage("delta_trips", "delta_cost").alias("max_damage")
    groups_df = _build_price_groups(spark, data_dir)
    return cast_decimals_to_double(
        groups_df.select(*plan_fact.PRICE_GROUP, "delta_trips", "delta_cost", penalty)
    )


def company_plan_fact(
    spark: SparkSession, data_dir: str, count_lost_groups: bool = False
) -> DataFrame:
    """Return the ten daily company measures, optionally counting price groups with no trips run."""
    priced_df = priced_trip_counts(Dataset(spark, data_dir))
    return cast_decimals_to_double(
        plan_fact.daily_plan_fact(priced_df, count_lost_groups)
    )


def mileage_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mileage report without writing it."""
    return cast_decimals_to_double(
        plan_fact.route_mileage(priced_trip_counts(Dataset(spark, data_dir)))
    )


def _write_route_mileage(dataset: Dataset, warehouse: Warehouse) -> list[str]:
    return warehouse.route_mileage.replace(
        plan_fact.route_mileage(priced_trip_counts(dataset))
    )


def stored_mileage(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute mileage from the input tables, write it partitioned by month and read it back."""
    warehouse = Warehouse(spark, store_dir)
    months = _write_route_mileage(Dataset(spark, data_dir), warehouse)
    return cast_decimals_to_double(warehouse.route_mileage.read(months))


def mileage_file_lines(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute mileage from the input tables, publish it as text files and return their lines."""
    warehouse = Warehouse(spark, store_dir)
    months = _write_route_mileage(Dataset(spark, data_dir), warehouse)
    publisher = Publisher(warehouse)
    publisher.mileage(warehouse.route_mileage.read(months), months)
    return publisher.read_back("route_mileage_report", ["route"], "fact_km")


def completion_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's all-time completion rate, including unallocated trips."""
    routes_df = counts.aggregate_trip_counts(
        service_trips(Dataset(spark, data_dir)["trips"]), ["route"]
    )
    completion_rate = completion_pct().alias("completion_pct")
    return routes_df.select("route", "plan_trips", "fact_trips", completion_rate)


def completion_per_route_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completion reports' base counts per route, fleet column, site and day."""
    return completion.route_day_completion(
        allocated_trip_counts(Dataset(spark, data_dir))
    )


def completion_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site summary without writing it."""
    return completion.site_summary(completion_per_route_day(spark, data_dir))


def completion_per_site_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site summary in report order: each site's fleet columns, then its total."""
    summary_df = completion_per_site(spark, data_dir)
    return order_report(summary_df, ["report_month", "site", "fleet_column"])


def completion_by_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completion matrix without writing it."""
    subtotals_df = completion.completion_subtotals(
        completion_per_route_day(spark, data_dir)
    )
    return completion.completion_matrix(subtotals_df)


def routes_and_column_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matrix's monthly route counts, plus fleet column subtotals with a null route."""
    subtotal_keys = ["report_month", "fleet_column"]
    route_days_df = with_month(completion_per_route_day(spark, data_dir))
    monthly_df = route_days_df.groupBy(*subtotal_keys, "route").agg(
        *completion.completion_aggregates()
    )
    routes_df = materialize(monthly_df, "route-months")
    return union_levels(
        routes_df,
        routes_df.groupBy(*subtotal_keys).agg(*completion.completion_aggregates()),
    )
