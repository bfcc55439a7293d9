"""Forecast and confirmed damage by day and responsibility category.

After the first aggregation, table sizes are bounded by the number of sites, days and categories.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeledger import rules
from routeledger.functions import damage_share, total
from routeledger.operators.filters import having, explode_scopes
from routeledger.operators.incidents import ACTS, FORECASTS
from routeledger.session import materialize

_CELL_KEY = ["scope", "date_event", "category"]
CATEGORY_MEASURES = (
    "forecast_count",
    "forecast_damage",
    "forecast_share",
    "confirmed_damage",
)
MATRIX_CELLS = tuple(
    f"{prefix}_{measure}"
    for prefix in rules.CATEGORIES
    for measure in CATEGORY_MEASURES
)


def _aggregate_by_site(attributed_entries: DataFrame) -> DataFrame:
    return attributed_entries.groupBy("kind", "site", "date_event", "category").agg(
        F.count_distinct("id").alias("incident_count"),
        total("damage").alias("total_damage"),
    )


def damage_by_site(attributed_entries: DataFrame) -> DataFrame:
    """Count entries and sum damage per kind, site, day and category, excluding null sites.

    An entry with multiple price rows contributes damage for each row but is counted once.
    """
    return _aggregate_by_site(having(attributed_entries, "site"))


def damage_all_sites(by_site: DataFrame) -> DataFrame:
    """Sum `damage_by_site` across all sites, including those without their own report."""
    return by_site.groupBy("kind", "date_event", "category").agg(
        F.sum("incident_count").alias("incident_count"),
        F.sum("total_damage").alias("total_damage"),
    )


def damage_by_scope(
    by_site: DataFrame, sites: Sequence[str] = rules.SITES
) -> DataFrame:
    """Aggregate forecast and confirmed measures for the company and for each reported site."""
    is_forecast = F.col("kind") == FORECASTS.kind
    is_act = F.col("kind") == ACTS.kind
    return (
        explode_scopes(by_site, sites)
        .groupBy(*_CELL_KEY)
        .agg(
            total("incident_count", is_forecast).alias("forecast_count"),
            total("total_damage", is_forecast).alias("forecast_damage"),
            total("total_damage", is_act).alias("confirmed_damage"),
        )
    )


def calendar_spine(entries: DataFrame, sites: Sequence[str] = rules.SITES) -> DataFrame:
    """Build a date spine with one row per scope, known category and day of each month with entries."""
    months = entries.select(
        F.trunc("date_event", "month").alias("first_day")
    ).distinct()
    return months.select(
        F.explode(F.lit([rules.COMPANY, *sites])).alias("scope"),
        F.explode(F.sequence("first_day", F.last_day("first_day"))).alias("date_event"),
        F.explode(F.lit(list(rules.CATEGORIES.values()))).alias("category"),
    )


def align_damage(
    spine: DataFrame, by_scope: DataFrame, daily_totals: DataFrame
) -> DataFrame:
    """Left-join damage to the spine, fill gaps with 0 and add its share of the daily penalty.

    Each scope's share is relative to its own `max_damage` in `daily_totals`. Damage in the unknown
    category is dropped because the spine does not include that category.
    """
    daily_max_damage = daily_totals.select(
        "scope", F.col("service_date").alias("date_event"), "max_damage"
    )
    return (
        spine.join(by_scope, _CELL_KEY, "left")
        .join(daily_max_damage, ["scope", "date_event"], "left")
        .select(
            *_CELL_KEY,
            F.zeroifnull("forecast_count").alias("forecast_count"),
            F.zeroifnull("forecast_damage").alias("forecast_damage"),
            damage_share("forecast_damage", "max_damage").alias("forecast_share"),
            F.zeroifnull("confirmed_damage").alias("confirmed_damage"),
        )
    )


def damage_matrix(aligned_damage: DataFrame) -> DataFrame:
    """Pivot to one row per scope and day, with four measures for each category."""
    return (
        aligned_damage.groupBy("scope", "date_event")
        .pivot("category", list(rules.CATEGORIES.values()))
        .agg(*(F.max(measure) for measure in CATEGORY_MEASURES))
        .toDF("scope", "date_event", *MATRIX_CELLS)
    )


def nullify_zero_days(matrix: DataFrame) -> DataFrame:
    """Set the measures of all-zero rows to null, so that future days appear blank."""
    all_zero = F.expr(" AND ".join(f"{column} <=> 0" for column in MATRIX_CELLS))
    return matrix.withColumn("_empty", all_zero).selectExpr(
        "scope",
        "date_event",
        *(f"if(_empty, NULL, {column}) AS {column}" for column in MATRIX_CELLS),
    )


def damage_calendar(
    attributed_entries: DataFrame,
    daily_totals: DataFrame,
    sites: Sequence[str] = rules.SITES,
) -> DataFrame:
    """Build the damage report, with one row per scope and day of each month with entries.

    The logs are read once. An entry with a null site adds no damage, but its month is included.
    """
    by_site = materialize(_aggregate_by_site(attributed_entries), "damage-by-site")
    by_scope = damage_by_scope(having(by_site, "site"), sites)
    aligned_damage = align_damage(
        calendar_spine(by_site, sites), by_scope, daily_totals
    )
    return nullify_zero_days(damage_matrix(aligned_damage))
