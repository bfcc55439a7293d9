"""Monthly report jobs, each running from raw inputs to stored tables and published files.

`months` takes month keys such as `04_2025` and defaults to all months in the data. `period` is the
tariff period. `stored` lists the inputs to read from the store (see `stored_inputs`). Each job
returns its output as read back from the store.

Downstream reports read the stored prepared trips and daily figures. They first build any missing
months and rebuild stale ones, logging a warning. A stored month keeps its tariff period, so a
restatement is never reverted, and a conflicting `period` is rejected.
"""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger.functions import total
from routeledger.operators.damage import MATRIX_CELLS
from routeledger.operators.plan_fact import MEASURES
from routeledger.operators.prepare import PREPARED_COLUMNS
from routeledger.periods import Months, parse_months, require_period
from routeledger.plans.freshness import MISSING, ORPHANED, FreshnessChecker
from routeledger.plans.lineage import WORKBOOKS, CurrentInputs
from routeledger.plans.report_run import (
    FIGURE_STAGES,
    REPORT_NAMES,
    STAGES,
    ReportRun,
    stage_tables,
)
from routeledger.plans.workbook_loads import load_workbook_trips
from routeledger.rules import COMPANY, DEFAULT_PERIOD
from routeledger.schemas import cast_decimals_to_double
from routeledger.session import run_concurrently

log = logging.getLogger(__name__)

# Columns summed into the control total of each stage's report.
_CONTROL_COLUMNS = {
    "prepare": ["distance_km"],
    "plan_fact": ["max_damage"],
    "completion": ["month_total"],
    "site_summary": ["completion_pct"],
    "mileage": ["fact_km"],
    "damage": [cell for cell in MATRIX_CELLS if cell.endswith("_damage")],
}


def _refresh_upstream_stages(
    inputs: CurrentInputs, months: Months, period: str | None, *stages: str
) -> ReportRun:
    """Return a run whose upstream `stages` are stored and up to date. Orphaned months are kept."""
    run = ReportRun(inputs, months, period or DEFAULT_PERIOD)
    if not inputs.warehouse.prepared_trips.exists():
        # Every month is missing, so skip the freshness check rather than wait for its digests.
        return run.run(*stages)
    checker = FreshnessChecker(
        inputs, period or DEFAULT_PERIOD, months=months, named=period
    )
    outdated = checker.lags(stages)
    for stage, month, state, changed_inputs, _ in outdated:
        if state != MISSING:
            action = "reported as stored" if state == ORPHANED else "rebuilt first"
            log_args = REPORT_NAMES[stage], month, state, ", ".join(changed_inputs)
            log.warning("%s of %s is %s (%s changed) and is %s", *log_args, action)
    checker.rebuild(partition for partition in outdated if partition.state != ORPHANED)
    return run


def prepare_trips(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    months: Months = None,
    period: str = DEFAULT_PERIOD,
    stored: Sequence[str] = (),
) -> DataFrame:
    """Enrich every trip with distance, capacity, tariff, fleet column and site, and store it."""
    run = ReportRun.of(spark, data_dir, store_dir, months, period, stored).run(
        "prepare"
    )
    prepared = run.stored(run.warehouse.prepared_trips).select(*PREPARED_COLUMNS)
    return cast_decimals_to_double(
        prepared.withColumn("capacity", F.col("capacity").cast("int"))
    )


def plan_fact_report(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    months: Months = None,
    period: str = DEFAULT_PERIOD,
    stored: Sequence[str] = (),
) -> DataFrame:
    """Report planned, actual and lost trips, km and revenue, and max penalty, by day and scope."""
    run = ReportRun.of(spark, data_dir, store_dir, months, period, stored)
    daily = run.run(*FIGURE_STAGES).stored(run.warehouse.daily_figures)
    return cast_decimals_to_double(daily.select("scope", "service_date", *MEASURES))


def completion_report(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    months: Months = None,
    period: str | None = None,
    stored: Sequence[str] = (),
) -> DataFrame:
    """Report daily and monthly plan completion per route and fleet column, for supervisors."""
    inputs = CurrentInputs.of(spark, data_dir, store_dir, stored)
    run = _refresh_upstream_stages(inputs, months, period, "prepare").run("completion")
    return run.stored(run.warehouse.completion_matrix)


def site_completion_summary(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    months: Months = None,
    period: str | None = None,
    stored: Sequence[str] = (),
) -> DataFrame:
    """Summarize monthly plan completion for each fleet column and each site."""
    inputs = CurrentInputs.of(spark, data_dir, store_dir, stored)
    run = _refresh_upstream_stages(inputs, months, period, "prepare").run(
        "site_summary"
    )
    return run.stored(run.warehouse.site_summary)


def route_mileage_report(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    months: Months = None,
    period: str | None = None,
    stored: Sequence[str] = (),
) -> DataFrame:
    """Report planned and actual trips and kilometres per route and month, for finance."""
    inputs = CurrentInputs.of(spark, data_dir, store_dir, stored)
    run = _refresh_upstream_stages(inputs, months, period, "prepare").run("mileage")
    return cast_decimals_to_double(run.stored(run.warehouse.route_mileage))


def damage_report(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    months: Months = None,
    period: str | None = None,
    stored: Sequence[str] = (),
) -> DataFrame:
    """Report forecast and confirmed damage by department and its share of the daily max penalty."""
    inputs = CurrentInputs.of(spark, data_dir, store_dir, stored)
    run = _refresh_upstream_stages(inputs, months, period, *FIGURE_STAGES).run("damage")
    matrix = run.stored(run.warehouse.damage_matrix)
    return cast_decimals_to_double(matrix.select("scope", "date_event", *MATRIX_CELLS))


def run_monthly_reports(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    months: Months = None,
    period: str = DEFAULT_PERIOD,
    stored: Sequence[str] = (),
) -> DataFrame:
    """Prepare the trips and build the plan-fact, completion and damage reports, in that order.

    Returns a manifest with the stored row count and a control total per report and month, which
    can be used to reconcile two runs.
    """
    stages = ["prepare", "plan_fact", "completion", "site_summary", "damage"]
    return run_stages(spark, data_dir, stages, store_dir, months, period, stored)


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[str],
    store_dir: str | None = None,
    months: Months = None,
    period: str = DEFAULT_PERIOD,
    stored: Sequence[str] = (),
) -> DataFrame:
    """Run only the given stages on the stored output of earlier runs and return their manifest.

    The stages are prepare, plan_fact, completion, site_summary, mileage and damage.
    """
    run = ReportRun.of(spark, data_dir, store_dir, months, period, stored).run(*stages)
    tables = stage_tables(run.warehouse)
    entries = (
        _manifest_entry(
            REPORT_NAMES[stage], run.stored(tables[stage]), _CONTROL_COLUMNS[stage]
        )
        for stage in stages
    )
    return reduce(DataFrame.union, entries)


def _manifest_entry(report: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """Compute a report's row count and control total per month.

    Percentages are also summed as decimals, so the total does not depend on row order.
    """
    dtypes = dict(df.dtypes)
    exact_cols = (
        F.col(c).cast("decimal(28,2)") if dtypes[c] == "double" else c for c in columns
    )
    control_total = sum(total(column).cast("decimal(28,9)") for column in exact_cols)
    return df.groupBy(F.lit(report).alias("report"), "report_month").agg(
        F.count("*").alias("row_count"),
        control_total.cast("double").alias("control_total"),
    )


def run_reports_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    months: Months = None,
    period: str = "p20250101_20250331",
    stored: Sequence[str] = (),
) -> DataFrame:
    """Build and store every report from the monthly trip workbooks, for the months they cover.

    Returns control totals: the row count, non-null count and sum for each report, month, scope
    and numeric column.
    """
    inputs = CurrentInputs.of(spark, data_dir, store_dir, stored)
    requested_months = parse_months(months)
    require_period(period, inputs.data["route_tariffs"].columns)
    load_workbook_trips(inputs.data, inputs.warehouse)
    report_months = inputs.months({WORKBOOKS})
    if requested_months is not None:
        report_months &= {month.label for month in requested_months}
    run = ReportRun(inputs, report_months, period, frozenset({WORKBOOKS})).run(*STAGES)
    tables = stage_tables(run.warehouse).items()
    totals = (
        control_figures(REPORT_NAMES[stage], run.stored(table))
        for stage, table in tables
    )
    return reduce(DataFrame.union, totals)


def control_figures(report: str, df: DataFrame) -> DataFrame:
    """Compute the row count, non-null count and sum for each month, scope and numeric column."""

    def build_stats_expr(name: str, dtype: str) -> str:
        value = f"CAST({name} AS decimal(38,15))" if dtype == "double" else name
        counts = f"count(*) AS row_count, count({name}) AS value_count"
        return f"struct('{name}' AS measure, {counts}, double(coalesce(sum({value}), 0)) AS total)"

    exprs = (
        build_stats_expr(c, dtype)
        for c, dtype in df.dtypes
        if dtype not in ("string", "date")
    )
    scope = "scope" if "scope" in df.columns else F.lit(COMPANY).alias("scope")
    stats_array = F.expr(f"array({', '.join(exprs)})").alias("measures")
    totals = df.groupBy("report_month", scope).agg(stats_array)
    return totals.selectExpr(
        f"'{report}' AS report", "report_month", "scope", "inline(measures)"
    )


def publish_report_files(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    months: Months = None,
    period: str | None = None,
    stored: Sequence[str] = (),
) -> DataFrame:
    """Publish the three trip reports as text files and return their lines as read back.

    Each line is returned with its position, its label and the report's primary metric.
    """
    inputs = CurrentInputs.of(spark, data_dir, store_dir, stored)
    run = _refresh_upstream_stages(inputs, months, period, "prepare")
    # A single task writes each file, so running the reports serially would leave most cores idle.
    stages = ("plan_fact", "completion", "mileage")
    run_concurrently(spark, *(partial(run.run, stage) for stage in stages))
    publisher = run.publisher
    return (
        publisher.read_back("plan_fact_report", ["day"], "max_damage")
        .union(
            publisher.read_back(
                "completion_report", ["fleet_column", "route"], "month_total"
            )
        )
        .union(publisher.read_back("route_mileage_report", ["route"], "fact_km"))
    )
