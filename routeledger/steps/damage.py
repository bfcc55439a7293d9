"""Steps that build the damage report from incidents and acts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger.functions import damage_share
from routeledger.operators import damage, filters, incidents
from routeledger.operators.incidents import ACTS, FORECASTS, IncidentLog
from routeledger.operators.plan_fact import plan_fact_by_scope
from routeledger.periods import Months, parse_months
from routeledger.plans.inputs import (
    allocated_trip_counts,
    attributed_incidents,
    priced_incidents,
)
from routeledger.schemas import cast_decimals_to_double
from routeledger.sources.dataset import Dataset

_ENTRY_KEY_COLUMNS = ("kind", "id", "date_event")


def incidents_of_month(
    spark: SparkSession, data_dir: str, month: str = "04_2025"
) -> DataFrame:
    """Return the forecast incidents for the given month key."""
    forecasts_df = Dataset(spark, data_dir)[FORECASTS.table]
    filtered_df = filters.filter_by_months(
        forecasts_df, "date_event", parse_months(month)
    )
    return filtered_df.select("id", "date_event", "route", "type_event", "event")


def acts_not_withdrawn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active (not cancelled) acts with their status."""
    acts_df = Dataset(spark, data_dir)[ACTS.table]
    active_df = filters.exclude_status(
        acts_df, ACTS.status_column, ACTS.cancelled_status
    )
    return active_df.select("id", "date_event", "add_info", "event")


def _get_priced_incidents(
    dataset: Dataset, log: IncidentLog, months: Months
) -> DataFrame:
    priced_df = incidents.join_prices(
        dataset[log.table], dataset[log.price_table], log, parse_months(months)
    )
    return cast_decimals_to_double(
        priced_df.select("id", "date_event", "potential_damage", "flight_price")
    )


def forecasts_with_prices(
    spark: SparkSession, data_dir: str, months: Months = None
) -> DataFrame:
    """Join active forecast incidents to their prices, returning one row per match."""
    return _get_priced_incidents(Dataset(spark, data_dir), FORECASTS, months)


def acts_with_prices(
    spark: SparkSession, data_dir: str, months: Months = None
) -> DataFrame:
    """Join active acts to their prices, returning one row per match."""
    return _get_priced_incidents(Dataset(spark, data_dir), ACTS, months)


def entry_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each priced entry's fleet column and the site it maps to."""
    dataset = Dataset(spark, data_dir)
    with_site_df = incidents.attach_site(
        priced_incidents(dataset), dataset["column_sites"]
    )
    return with_site_df.select(*_ENTRY_KEY_COLUMNS, "column_num", "site")


def entry_damages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each priced entry's damage before and after imputation."""
    dataset = Dataset(spark, data_dir)
    imputed_df = incidents.impute_damage(
        priced_incidents(dataset), dataset["event_codes"]
    )
    damage_columns = ["potential_damage", "flight_price", "imputed", "damage"]
    return cast_decimals_to_double(
        imputed_df.select(*_ENTRY_KEY_COLUMNS, *damage_columns)
    )


def entry_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each priced entry's department before and after filling it from the event code."""
    dataset = Dataset(spark, data_dir)
    filled_df = incidents.fill_department(
        priced_incidents(dataset), dataset["event_codes"]
    )
    return filled_df.select(
        *_ENTRY_KEY_COLUMNS, "event", "responsible_department", "department"
    )


def entry_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each priced entry's responsibility category and the two columns it is derived from."""
    dataset = Dataset(spark, data_dir)
    filled_df = incidents.fill_department(
        priced_incidents(dataset), dataset["event_codes"]
    )
    classified_df = incidents.classify_responsibility(filled_df)
    return classified_df.select(
        *_ENTRY_KEY_COLUMNS, "department", "reason_event", "category"
    )


def company_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate entry counts and damage by kind, day and category across all sites."""
    by_site_df = damage.damage_by_site(attributed_incidents(Dataset(spark, data_dir)))
    return cast_decimals_to_double(damage.damage_all_sites(by_site_df))


def damage_report_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the damage report's calendar spine: one row per scope, day and category."""
    return damage.calendar_spine(priced_incidents(Dataset(spark, data_dir)))


def _build_aligned_damage(dataset: Dataset) -> DataFrame:
    entries_df = attributed_incidents(dataset)
    return damage.align_damage(
        damage.calendar_spine(entries_df),
        damage.damage_by_scope(damage.damage_by_site(entries_df)),
        plan_fact_by_scope(allocated_trip_counts(dataset)),
    )


def damage_in_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the damage report in long format, with one row per scope, day and category."""
    return cast_decimals_to_double(_build_aligned_damage(Dataset(spark, data_dir)))


def damage_in_wide_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the damage report to one row per scope and day, keeping zeros on inactive days."""
    return cast_decimals_to_double(
        damage.damage_matrix(_build_aligned_damage(Dataset(spark, data_dir)))
    )


def damage_with_blank_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final damage report without writing it."""
    return damage.nullify_zero_days(damage_in_wide_form(spark, data_dir))


def penalty_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast damage across all categories as a share of each day's maximum penalty."""
    dataset = Dataset(spark, data_dir)
    forecast_df = (
        damage.damage_by_scope(damage.damage_by_site(attributed_incidents(dataset)))
        .groupBy("scope", F.col("date_event").alias("service_date"))
        .agg(F.sum("forecast_damage").alias("forecast_damage"))
    )
    plan_fact_df = plan_fact_by_scope(allocated_trip_counts(dataset))
    joined_df = plan_fact_df.join(forecast_df, ["scope", "service_date"], "left")
    share = damage_share("forecast_damage", "max_damage").alias("forecast_share")
    forecast_damage = F.zeroifnull("forecast_damage").alias("forecast_damage")
    return cast_decimals_to_double(
        joined_df.select("scope", "service_date", forecast_damage, "max_damage", share)
    )
