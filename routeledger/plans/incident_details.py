"""Detail views of the damage report. `months` takes keys such as `04_2025`; None means all."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger.functions import total
from routeledger.operators.damage import damage_by_site
from routeledger.operators.incidents import unclassified_entries
from routeledger.periods import Months, parse_months
from routeledger.plans.inputs import attributed_incidents, priced_incidents
from routeledger.plans.warehouse import with_month
from routeledger.schemas import cast_decimals_to_double
from routeledger.sources.dataset import Dataset


def extract_priced_incidents(
    spark: SparkSession, data_dir: str, months: Months = None
) -> DataFrame:
    """Return forecast incidents and acts with trip prices, omitting excluded and cancelled entries."""
    incidents = priced_incidents(Dataset(spark, data_dir), parse_months(months))
    extract = with_month(incidents, "date_event").select(
        "kind",
        "id",
        "report_month",
        "date_event",
        "route",
        "column_num",
        "event",
        "reason_event",
        "responsible_department",
        "potential_damage",
        "flight_price",
    )
    return cast_decimals_to_double(extract)


def attribute_incidents(
    spark: SparkSession, data_dir: str, months: Months = None
) -> DataFrame:
    """Return every priced incident and act with its site, damage, department and category."""
    incidents = attributed_incidents(Dataset(spark, data_dir), parse_months(months))
    id_columns = ["kind", "id", "date_event", "column_num"]
    attribution_columns = ["site", "damage", "imputed", "department", "category"]
    return cast_decimals_to_double(incidents.select(*id_columns, *attribution_columns))


def unclassified_incidents(
    spark: SparkSession, data_dir: str, months: Months = None
) -> DataFrame:
    """Return incidents and acts that match no classification rule, so their damage is unreported."""
    unclassified = unclassified_entries(
        attributed_incidents(Dataset(spark, data_dir), parse_months(months))
    )
    group_keys = [
        "kind",
        "id",
        "date_event",
        "site",
        "department",
        "event",
        "reason_event",
    ]
    totals = unclassified.groupBy(*group_keys, "miss_kind").agg(
        total("damage").alias("damage")
    )
    return cast_decimals_to_double(totals.select(*group_keys, "damage", "miss_kind"))


def damage_by_category(
    spark: SparkSession, data_dir: str, months: Months = None
) -> DataFrame:
    """Aggregate incident counts and damage by day and category, at site and company level."""
    site_totals = damage_by_site(
        attributed_incidents(Dataset(spark, data_dir), parse_months(months))
    )
    group_keys = ["kind", "date_event", "category"]
    rollup = site_totals.groupingSets(
        [[*group_keys, "site"], group_keys], *group_keys, "site"
    ).agg(
        F.when(F.grouping("site") == 0, "site").otherwise("company").alias("row_level"),
        F.sum("incident_count").alias("incident_count"),
        F.sum("total_damage").cast("double").alias("total_damage"),
    )
    return rollup.select(
        "kind",
        "row_level",
        "site",
        "date_event",
        "category",
        "incident_count",
        "total_damage",
    )
