"""Daily jobs that incrementally refresh stored reports from their inputs.

Both compare each month's lineage with the current inputs, so they can run after any other job on a
store, and their cost scales with the amount of new data. The input trips are the source of truth:
a month whose trips have been removed from the input is cleared.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger.operators.plan_fact import MEASURES
from routeledger.periods import Months, parse_months
from routeledger.plans.freshness import MISSING, STALE, OutdatedMonth, FreshnessChecker
from routeledger.plans.inputs import INCIDENT_TABLES
from routeledger.plans.lineage import (
    ALL_SOURCES,
    EXPORTS,
    TRIPS,
    CurrentInputs,
    Lineage,
    read_lineages,
)
from routeledger.plans.report_run import FIGURE_STAGES, REPORT_NAMES, stage_tables
from routeledger.plans.reports import control_figures
from routeledger.plans.warehouse import Warehouse
from routeledger.plans.workbook_loads import load_workbook_trips
from routeledger.rules import DEFAULT_PERIOD
from routeledger.schemas import cast_decimals_to_double
from routeledger.session import run_concurrently, create_literal_table
from routeledger.sources.store import find_changed_partitions

_FIGURE_KEY = ["report", "report_month", "scope", "measure"]
_FIGURE_DETAIL_COLUMNS = [
    "month_state",
    "tariff_period",
    "row_count",
    "value_count",
    "total",
]


def compare_figures(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two reports by scope and day, marking rows as added, removed, restated or unchanged."""
    join_keys = ["scope", "service_date"]
    joined_df = new_df.select(*join_keys, F.struct(*MEASURES).alias("new")).join(
        old_df.select(*join_keys, F.struct(*MEASURES).alias("old")), join_keys, "full"
    )
    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(F.col("old") != F.col("new"), "restated")
        .otherwise("unchanged")
    )
    return joined_df.select(
        *join_keys,
        change_kind.alias("change_kind"),
        *(
            f"new.{name}"
            for name in ("plan_trips", "fact_trips", "fact_cost", "max_damage")
        ),
        *(
            F.col(f"old.{name}").alias(f"old_{name}")
            for name in ("fact_trips", "max_damage")
        ),
    )


def _exclude_pending_export_months(
    outdated: Sequence[OutdatedMonth],
) -> list[OutdatedMonth]:
    """Exclude months with merged exports whose changes have not been reported yet."""
    pending_months = {
        entry.month
        for entry in outdated
        if EXPORTS in entry.changed_inputs
        and (entry.state == STALE or TRIPS not in entry.changed_inputs)
    }
    return [entry for entry in outdated if entry.month not in pending_months]


def morning_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    period: str = DEFAULT_PERIOD,
    stored: Sequence[str] = (),
    against_stored: bool = False,
) -> DataFrame:
    """Load new exports, rebuild the months whose inputs changed, and return a per-day diff.

    The figures are first refreshed from the input tables, so the diff isolates the effect of the
    exports. With `against_stored`, it covers every change to the previously stored figures, and no
    month is built twice. Existing months keep their tariff period, workbook trips and stored inputs;
    `period` applies to new months. If nothing is new, no trips are read and nothing is written.
    """
    inputs = CurrentInputs.of(spark, data_dir, store_dir, stored)
    checker = FreshnessChecker(inputs, period, {TRIPS})
    figures_table = inputs.warehouse.daily_figures
    inputs.data.check("inbox_files")
    checker.create_tables()
    if not against_stored:
        checker.rebuild(_exclude_pending_export_months(checker.lags(FIGURE_STAGES)))
    old_figures = figures_table.read()
    inputs.merge_exports()
    checker.rebuild(checker.lags(FIGURE_STAGES))
    return cast_decimals_to_double(compare_figures(old_figures, figures_table.read()))


def _load_inbox(
    inputs: CurrentInputs,
    period: str,
    named_periods: Mapping[str, str] | None,
    months: Months,
) -> FreshnessChecker:
    checker = FreshnessChecker(inputs, period, ALL_SOURCES, months, named_periods)
    data, warehouse = inputs.data, inputs.warehouse
    data.check("inbox_files", *INCIDENT_TABLES)
    run_concurrently(
        data.spark, inputs.merge_exports, lambda: load_workbook_trips(data, warehouse)
    )
    return checker


def stale_reports(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    period: str = DEFAULT_PERIOD,
    named_periods: Mapping[str, str] | None = None,
    months: Months = None,
    stored: Sequence[str] = (),
) -> DataFrame:
    """List what `refresh_stale_reports` would rebuild, and why. Loads the inbox but builds nothing.

    A report month is `missing`, `stale`, or `orphaned` if its trips no longer exist.
    `changed_inputs` lists the inputs that have changed since it was built.
    """
    inputs = CurrentInputs.of(spark, data_dir, store_dir, stored)
    rows = (
        (
            REPORT_NAMES[stage],
            month,
            state,
            config.period,
            [] if state == MISSING else changed_inputs,
        )
        for stage, month, state, changed_inputs, config in (
            _load_inbox(inputs, period, named_periods, months).lags()
        )
    )
    string_fields = dict.fromkeys(
        ["report", "report_month", "state", "tariff_period"], "string"
    )
    return create_literal_table(
        spark, rows, {**string_fields, "changed_inputs": "array<string>"}
    )


def _month_states(
    spark: SparkSession,
    before: dict[str, Lineage],
    after: dict[str, Lineage],
    stale_months: set[str],
) -> DataFrame:
    def get_state(month: str) -> str:
        if month in before and month in after:
            return "stale" if month in stale_months else "current"
        return "new" if month in after else "removed"

    rows = (
        (month, get_state(month), lineage.recipe.period)
        for month, lineage in (before | after).items()
    )
    columns = ["report_month", "month_state", "tariff_period"]
    return create_literal_table(spark, rows, dict.fromkeys(columns, "string"))


def _read_stored_figures(
    warehouse: Warehouse, months: Sequence[str] | None
) -> DataFrame:
    tables = stage_tables(warehouse).items()
    figures = (
        control_figures(REPORT_NAMES[stage], table.read(months))
        for stage, table in tables
    )
    return reduce(DataFrame.union, figures)


def refresh_reports(
    inputs: CurrentInputs,
    period: str,
    named_periods: Mapping[str, str] | None = None,
    months: Months = None,
) -> DataFrame:
    """Run the `refresh_stale_reports` job on caller-supplied inputs."""
    checker = _load_inbox(inputs, period, named_periods, months)
    warehouse = inputs.warehouse
    checker.create_tables()
    outdated = checker.lags()
    prepared_table = warehouse.prepared_trips
    affected_months = sorted({entry.month for entry in outdated})
    restated_months = [
        entry.month
        for entry in outdated
        if (entry.stage, entry.state) == ("prepare", STALE)
    ]

    # Table reads are snapshots, so these DataFrames still return the old rows after the rebuild.
    old_figures = _read_stored_figures(warehouse, affected_months)
    old_trips = prepared_table.read(restated_months)
    old_lineages = read_lineages(prepared_table)
    checker.rebuild(outdated)

    stale_months = restated_months and find_changed_partitions(
        old_trips, prepared_table.read(restated_months), "report_month"
    )
    states = _month_states(
        warehouse.spark, old_lineages, read_lineages(prepared_table), set(stale_months)
    )
    selected_months = (
        None if months is None else [month.label for month in parse_months(months)]
    )
    old_totals = old_figures.select(*_FIGURE_KEY, F.col("total").alias("was"))
    old_total_col = F.when(
        F.col("report_month").isin(affected_months), F.col("was")
    ).otherwise(F.col("total"))
    return (
        _read_stored_figures(warehouse, selected_months)
        .join(old_totals, _FIGURE_KEY, "full")
        # Safe to broadcast: one row per calendar month.
        .join(F.broadcast(states), "report_month", "left")
        .fillna("removed", "month_state")
        .select(*_FIGURE_KEY, *_FIGURE_DETAIL_COLUMNS, old_total_col.alias("old_total"))
    )


def refresh_stale_reports(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    period: str = DEFAULT_PERIOD,
    named_periods: Mapping[str, str] | None = None,
    months: Months = None,
    stored: Sequence[str] = (),
) -> DataFrame:
    """Refresh all six stored reports so they cover exactly the months that have trips.

    Loads the inbox, then rebuilds each stale or missing month from its input, exported and workbook
    trips. Stored months keep their tariff period; `period` applies to new ones. `named_periods`
    maps month keys to the period effective from that month, and the first also covers earlier
    months. A period that conflicts with a stored month's is rejected before anything is written.

    Returns the control figures read back for each report, month, scope and measure, with the total
    before the run and whether the month's prepared trips are new, removed, stale or current.
    """
    inputs = CurrentInputs.of(spark, data_dir, store_dir, stored)
    return refresh_reports(inputs, period, named_periods, months)
