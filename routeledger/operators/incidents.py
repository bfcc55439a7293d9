"""Price forecast incidents and violation acts, and assign responsibility for them.

These operators are filters, projections and joins, so they work in both batch and streaming.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeledger import rules
from routeledger.functions import ColumnOrName, max_damage, text_matches, times
from routeledger.operators.filters import (
    exclude_status,
    having,
    filter_by_months,
    route_filter,
)
from routeledger.operators.joins import reset_partitioning
from routeledger.periods import Month
from routeledger.rules import ResponsibilityRule


@dataclass(frozen=True)
class IncidentLog:
    """Configuration for one of the two incident logs. Each log has its own ID sequence."""

    kind: str
    table: str
    price_table: str
    price_key: str
    status_column: str
    cancelled_status: str
    names_routes: bool

    def on_reported_route(self) -> Column:
        """Return a predicate for entries whose route is included in the damage report."""
        if not self.names_routes:
            return F.lit(True)
        return route_filter(rules.EXCLUDED_INCIDENT_ROUTES, keep_null=False)

    def cancelled(self) -> Column:
        return F.col(self.status_column).eqNullSafe(self.cancelled_status)


FORECASTS = IncidentLog(
    kind="forecast",
    table="forecast_incidents",
    price_table="forecast_prices",
    price_key="cds_id",
    status_column="type_event",
    cancelled_status=rules.NO_VIOLATION,
    names_routes=True,
)
ACTS = IncidentLog(
    kind="act",
    table="confirmed_acts",
    price_table="act_prices",
    price_key="acts_id",
    status_column="add_info",
    cancelled_status=rules.ACT_WITHDRAWN,
    names_routes=False,
)
LOGS = (FORECASTS, ACTS)


def active_entries(
    entries: DataFrame, log: IncidentLog, months: Sequence[Month] | None = None
) -> DataFrame:
    """Return dated, uncancelled entries on reported routes, in the schema shared by both logs."""
    dated_entries = filter_by_months(
        having(entries, "date_event"), "date_event", months
    )
    uncancelled_entries = exclude_status(
        dated_entries, log.status_column, log.cancelled_status
    )
    route = F.col("route") if log.names_routes else F.lit(None).cast("string")
    return (
        uncancelled_entries.filter(log.on_reported_route())
        .withColumns({"kind": F.lit(log.kind), "route": route})
        .drop(log.status_column)
    )


def join_prices(
    entries: DataFrame,
    prices: DataFrame,
    log: IncidentLog,
    months: Sequence[Month] | None = None,
) -> DataFrame:
    """Inner-join active entries to their price rows. Entries without a price row are dropped."""
    keyed_prices = prices.withColumnRenamed(log.price_key, "id")
    return reset_partitioning(
        active_entries(entries, log, months).join(keyed_prices, "id"), "id"
    )


def price_summary(prices: DataFrame, log: IncidentLog) -> DataFrame:
    """Aggregate prices per `id`. `price_rows` counts all rows, `known_prices` non-null prices."""
    return prices.groupBy(F.col(log.price_key).alias("id")).agg(
        F.count("*").alias("price_rows"),
        F.count("flight_price").alias("known_prices"),
        F.sum("flight_price").alias("price_total"),
        F.min("flight_price").alias("lowest_price"),
        F.max("flight_price").alias("highest_price"),
    )


def attach_site(entries: DataFrame, column_sites: DataFrame) -> DataFrame:
    """Add the `site` that the entry's fleet column is assigned to, or null if unmatched."""
    return entries.join(column_sites, "column_num", "left")


def impute_damage(entries: DataFrame, event_codes: DataFrame) -> DataFrame:
    """Add `damage`: the entered value, or an estimate from the trip price for unreviewed entries.

    Unreviewed (`imputed`) means a null department and a damage of exactly 0. The estimate is the
    trip price for non-penalty events, and otherwise the full penalty for one lost trip.

    Entries may be joined to individual price rows or to their `price_summary`. In the latter case,
    `damage` is the total across all of the entry's price rows.
    """
    potential_damage = F.col("potential_damage")
    if "price_total" in entries.columns:
        entered_damage = times("price_rows", potential_damage)
        price_column = "price_total"
        trip_count = "known_prices"
    else:
        entered_damage = potential_damage
        price_column = "flight_price"
        trip_count = F.lit(1)
    is_imputed = F.isnull("responsible_department") & potential_damage.eqNullSafe(0)
    damage = (
        F.when(~is_imputed, entered_damage)
        .when(F.col("non_penalty"), F.col(price_column))
        .otherwise(max_damage(trip_count, price_column))
    )
    joined = entries.join(event_codes.select("event", "non_penalty"), "event", "left")
    return joined.withColumns({"damage": damage, "imputed": is_imputed}).drop(
        "non_penalty"
    )


def fill_department(entries: DataFrame, event_codes: DataFrame) -> DataFrame:
    """Add `department`: the entered value, falling back to the event's default department."""
    joined = entries.join(event_codes.select("event", "department"), "event", "left")
    return joined.withColumn(
        "department", F.coalesce("responsible_department", "department")
    )


def _matches_department(department: ColumnOrName, pattern: str) -> Column:
    return text_matches(department, rf"^(?:{pattern})\z")


def rule_conditions(
    rule: ResponsibilityRule, department: ColumnOrName = "department"
) -> tuple[Column, Column]:
    """Return a rule's department match predicate and its `reason_event` exclusion predicate."""
    note = F.coalesce("reason_event", F.lit(""))
    is_excluded = note.contains(rule.unless_note) if rule.unless_note else F.lit(False)
    return _matches_department(department, rule.departments), is_excluded


def responsibility_category(
    department: ColumnOrName = "department",
    responsibility: Sequence[ResponsibilityRule] = rules.RESPONSIBILITY_RULES,
) -> Column:
    """Return the category of the first rule that applies to the department and `reason_event`."""
    category = F.lit(rules.UNKNOWN_CATEGORY)
    for rule in reversed(responsibility):
        department_matches, is_excluded = rule_conditions(rule, department)
        category = F.when(department_matches & ~is_excluded, rule.category).otherwise(
            category
        )
    return category


def classify_responsibility(
    entries: DataFrame,
    responsibility: Sequence[ResponsibilityRule] = rules.RESPONSIBILITY_RULES,
) -> DataFrame:
    """Add the responsibility `category` of each entry's `department`."""
    return entries.withColumn(
        "category", responsibility_category("department", responsibility)
    )


def attribute_incidents(
    priced_entries: DataFrame, column_sites: DataFrame, event_codes: DataFrame
) -> DataFrame:
    """Enrich priced entries with site, damage, department and category."""
    return (
        attach_site(priced_entries, column_sites)
        .transform(impute_damage, event_codes)
        .transform(fill_department, event_codes)
        .transform(classify_responsibility)
    )


def unclassified_entries(classified_entries: DataFrame) -> DataFrame:
    """Return entries that match no rule, with the cause in `miss_kind`.

    An operating unit's entry can only be unmatched because of a driver absence note.
    """
    miss_kind = (
        F.when(F.isnull("department"), "no_department")
        .when(
            _matches_department("department", rules.OPERATING_UNITS), "driver_absence"
        )
        .otherwise("unknown_department")
    )
    unmatched_entries = classified_entries.filter(
        F.col("category") == rules.UNKNOWN_CATEGORY
    )
    return unmatched_entries.withColumn("miss_kind", miss_kind)
