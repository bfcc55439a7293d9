"""Consistency checks of allocations against trips and the fleet column to site mapping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger import rules
from routeledger.functions import column_number, duty_number, month_label
from routeledger.operators.allocations import (
    DUTY_DAY,
    normalize_allocations,
    explode_duties,
)
from routeledger.operators.filters import exclude_routes, having, service_trips
from routeledger.operators.joins import join_lookup
from routeledger.operators.lookups import ROUTE_DAY
from routeledger.operators.ordering import union_levels
from routeledger.sources.dataset import Dataset


def duty_roster_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duties that are allocated to several fleet columns, have no trips or are unallocated."""
    data = Dataset(spark, data_dir)
    allocations = exclude_routes(
        data["route_allocations"], rules.EXCLUDED_TRIP_ROUTES, keep_null=False
    )
    trip_duties = service_trips(data["trips"]).select(
        *ROUTE_DAY, duty_number("duty").alias("duty_number")
    )
    duty_records = union_levels(
        having(trip_duties, "duty_number"), explode_duties(allocations)
    )
    duties = duty_records.groupBy(*DUTY_DAY).agg(
        F.count_if(F.isnull("src_order")).alias("trip_count"),
        F.count_distinct("fleet_column").alias("column_count"),
        F.bool_or(F.isnotnull("src_order")).alias("listed"),
    )
    has_valid_duty = F.exists("duties", lambda duty: duty_number(duty).isNotNull())
    rosters = (
        normalize_allocations(allocations)
        .groupBy(*ROUTE_DAY)
        .agg(F.count_if(has_valid_duty).alias("rows_with_duties"))
    )
    finding = (
        F.when(F.col("column_count") > 1, "contested")
        .when(F.col("trip_count") == 0, "idle")
        .when(F.isnull("rows_with_duties"), "no_allocation")
        .when(F.col("rows_with_duties") > 0, "unlisted")
    )
    flagged_duties = duties.filter("column_count > 1 OR trip_count = 0 OR NOT listed")
    findings = join_lookup(flagged_duties, rosters, ROUTE_DAY).select(
        *DUTY_DAY, finding.alias("finding"), "trip_count", "column_count"
    )
    return having(findings, "finding")


def allocation_site_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fleet columns whose trips and incidents are attributed to different sites.

    A mismatch overstates one site's damage share and understates the other's.
    """
    data = Dataset(spark, data_dir)
    allocations = data["route_allocations"].select(
        month_label("alloc_date").alias("report_month"),
        column_number("column_label").alias("fleet_column"),
        F.col("site").alias("allocated_site"),
        "route",
    )
    site_mapping = data["column_sites"].selectExpr(
        "column_num AS fleet_column", "site AS mapped_site"
    )
    return (
        allocations.join(site_mapping, "fleet_column", "left")
        .filter("(allocated_site = mapped_site) IS NOT TRUE")
        .groupBy("report_month", "fleet_column", "allocated_site", "mapped_site")
        .agg(
            F.count("*").alias("allocation_rows"),
            F.count_distinct("route").alias("route_count"),
        )
    )
