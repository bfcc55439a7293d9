"""Audits of incidents and acts that the damage report drops, duplicates or misprices."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger import rules
from routeledger.functions import month_label, total, trip_cost
from routeledger.operators.filters import having
from routeledger.operators.incidents import (
    FORECASTS,
    IncidentLog,
    attach_site,
    fill_department,
    price_summary,
    responsibility_category,
    rule_conditions,
)
from routeledger.operators.lookups import (
    attach_capacity,
    attach_version,
    distance_versions,
    apply_route_day_lookups,
    tariff_summary,
)
from routeledger.plans.inputs import attributed_incidents, union_incident_logs
from routeledger.schemas import cast_decimals_to_double
from routeledger.sources.dataset import Dataset

# Billing stores prices to the kopeck, so a price within this tolerance matches the computed cost.
PRICE_TOLERANCE = Decimal("0.01")


def incident_coverage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all incidents and acts by outcome: reported, or the first rule that excludes them."""
    data = Dataset(spark, data_dir)

    def tag_drop_reason(log: IncidentLog) -> DataFrame:
        drop_reason = (
            F.when(F.isnull("date_event"), "undated")
            .when(~log.on_reported_route(), "excluded_route")
            .when(log.cancelled(), "cancelled")
            .when(F.isnull("price_rows"), "unpriced")
        )
        return (
            data[log.table]
            .join(price_summary(data[log.price_table], log), "id", "left")
            .withColumns({"kind": F.lit(log.kind), "dropped_as": drop_reason})
            .drop("route", log.status_column)
        )

    entries = attach_site(union_incident_logs(tag_drop_reason), data["column_sites"])
    outcome = (
        F.when(F.isnotnull("dropped_as"), F.col("dropped_as"))
        .when(F.isnull("site"), "no_site")
        .when(responsibility_category() == rules.UNKNOWN_CATEGORY, "unknown_category")
        .otherwise("reported")
    )
    funnel = (
        fill_department(entries, data["event_codes"])
        .groupBy(
            "kind",
            month_label("date_event").alias("report_month"),
            outcome.alias("outcome"),
        )
        .agg(
            F.count("*").alias("incident_count"),
            total("potential_damage").alias("entered_damage"),
        )
    )
    return cast_decimals_to_double(funnel)


def responsibility_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each responsibility rule's monthly outcomes for the entries of its departments.

    `stood_aside` flags entries whose note prevented the rule from applying, and `category` is
    their final category. Use this to assess the impact of a rule change before making it.
    """
    rule_results = [
        F.struct(F.lit(rule_no), *rule_conditions(rule)).cast(
            "struct<rule_no:int, named:boolean, stood_aside:boolean>"
        )
        for rule_no, rule in enumerate(rules.RESPONSIBILITY_RULES, start=1)
    ]
    month = month_label("date_event").alias("report_month")
    hits = (
        attributed_incidents(Dataset(spark, data_dir))
        .select("*", F.inline(F.array(*rule_results)))
        .filter("named")
        .groupBy("kind", month, "rule_no", "stood_aside", "category")
        .agg(
            F.count_distinct("id").alias("incident_count"),
            total("damage").alias("total_damage"),
        )
    )
    return cast_decimals_to_double(hits)


def price_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries with missing or multiple prices, and orphan prices with no matching entry."""
    data = Dataset(spark, data_dir)

    def join_prices(log: IncidentLog) -> DataFrame:
        entries = data[log.table].select("id", F.lit(True).alias("logged"))
        prices = price_summary(data[log.price_table], log)
        return entries.join(prices, "id", "full").withColumn("kind", F.lit(log.kind))

    finding = (
        F.when(F.isnull("logged"), "orphan_price")
        .when(F.isnull("price_rows"), "unpriced")
        .when(F.col("lowest_price") != F.col("highest_price"), "conflicting")
        .when(F.col("price_rows") > 1, "repeated")
        .when(F.isnull("highest_price"), "null_price")
    )
    findings = union_incident_logs(join_prices).select(
        "kind",
        "id",
        finding.alias("finding"),
        F.zeroifnull("price_rows").alias("price_rows"),
        "lowest_price",
        "highest_price",
    )
    return cast_decimals_to_double(having(findings, "finding"))


def incident_price_check(
    spark: SparkSession, data_dir: str, period: str = rules.DEFAULT_PERIOD
) -> DataFrame:
    """Compare each incident's billed price with distance * tariff * capacity.

    Incidents have no direction, so the price may match either the forward or the reverse cost.
    """
    data = Dataset(spark, data_dir)
    distances, capacity, tariffs = sheets = data.route_sheets
    prices = price_summary(data["forecast_prices"], FORECASTS)
    incidents = (
        having(data["forecast_incidents"], "route", "date_event")
        .join(having(prices, "highest_price"), "id")
        .selectExpr(
            "id", "route", "date_event AS service_date", "highest_price AS flight_price"
        )
    )

    def join_cost_lookups(df: DataFrame) -> DataFrame:
        df = attach_capacity(attach_version(df, distance_versions(distances)), capacity)
        return df.join(tariff_summary(tariffs, period), "route", "left")

    forward = trip_cost("km_forward")
    reverse = trip_cost("km_reverse")
    price = F.col("flight_price")
    match_status = (
        F.when(
            F.least(F.abs(price - forward), F.abs(price - reverse)) <= PRICE_TOLERANCE,
            "agrees",
        )
        .when(forward.isNull() | reverse.isNull(), "unknown")
        .otherwise("differs")
    )
    comparison = apply_route_day_lookups(incidents, join_cost_lookups, sheets).select(
        "id",
        "route",
        F.col("service_date").alias("date_event"),
        "flight_price",
        forward.alias("forward_cost"),
        reverse.alias("reverse_cost"),
        match_status.alias("verdict"),
    )
    return cast_decimals_to_double(comparison)
