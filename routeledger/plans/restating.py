"""On-demand plan-fact restatements: for one month, after route revisions, or as a full backfill."""

from collections.abc import Mapping, Sequence
from itertools import batched
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from routeledger.operators.counts import aggregate_trip_counts
from routeledger.operators.filters import service_trips, filter_trips_by_months
from routeledger.operators.lookups import ROUTE_DAY
from routeledger.operators.plan_fact import MEASURES, plan_fact_by_scope
from routeledger.operators.prepare import enrich_trips
from routeledger.periods import (
    Month,
    Months,
    parse_months,
    find_period_columns,
    require_period,
)
from routeledger.plans.inputs import TRIP_TABLES
from routeledger.plans.lineage import ALL_SOURCES, CurrentInputs
from routeledger.plans.report_run import FIGURE_STAGES, ReportRun
from routeledger.plans.revisions import (
    merge_distance_versions,
    unrevised_sheets,
    upsert_route_rates,
)
from routeledger.plans.warehouse import DAILY_FIGURES_SCHEMA, Warehouse
from routeledger.plans.workbook_loads import load_workbook_trips
from routeledger.rules import DEFAULT_PERIOD
from routeledger.schemas import cast_decimals_to_double
from routeledger.session import materialize, run_concurrently

DEFAULT_PERIODS = MappingProxyType(
    {"04_2025": DEFAULT_PERIOD, "07_2025": "p20250701_20250930"}
)

_SCOPE_DAY_KEY = ["scope", "service_date"]


def _read_stored_figures(warehouse: Warehouse) -> DataFrame:
    return warehouse.daily_figures.read().select(*DAILY_FIGURES_SCHEMA)


def restate_one_month(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    month: str = "05_2025",
    period: str = DEFAULT_PERIOD,
    seed_period: str = "p20250101_20250331",
    stored: Sequence[str] = (),
) -> DataFrame:
    """Price one month again with the named tariff period, and return the whole stored report.

    The month keeps its workbook trips, and other months are not written. Only where no report has
    ever been stored, and so there is none to restate, one is first made using `seed_period`.
    """
    inputs = CurrentInputs.of(spark, data_dir, store_dir, stored)
    Month.parse(month)
    inputs.data.check(*TRIP_TABLES)
    require_period(period, inputs.data["route_tariffs"].columns)
    if not inputs.warehouse.prepared_trips.exists():
        ReportRun(inputs, period=seed_period).run("prepare")
    if not inputs.warehouse.daily_figures.exists():
        ReportRun(inputs).run("plan_fact")
    ReportRun(inputs, month, period).run(*FIGURE_STAGES)
    return cast_decimals_to_double(_read_stored_figures(inputs.warehouse))


def restate_with_route_revisions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    months: Months = None,
    periods: Mapping[str, str] = DEFAULT_PERIODS,
) -> DataFrame:
    """Restate stored figures with revised distances, capacities and tariffs; return old and new.

    `periods` maps a month key to the tariff period effective from that month; the first also
    applies to earlier months. A period defined only in a workbook is allowed. The `old_` columns
    are computed from the same trips without any of the planners' workbooks.
    """
    if not periods or not all(periods.values()):
        raise ValueError(
            "a tariff period must be named for the months that are restated"
        )
    requested_months = parse_months(months)
    inputs = CurrentInputs.of(spark, data_dir, store_dir)
    data, warehouse = inputs.data, inputs.warehouse
    data.check("inbox_files", *TRIP_TABLES)

    def merge_revisions() -> CurrentInputs:
        merge_distance_versions(spark, data_dir, warehouse.root)
        upsert_route_rates(spark, data_dir, warehouse.root)
        return inputs.using(frozenset({"routes"}))

    revised_inputs, _ = run_concurrently(spark, merge_revisions, inputs.merge_exports)
    run = ReportRun(revised_inputs, months, periods).run(*FIGURE_STAGES)
    restated = run.stored(warehouse.daily_figures).select(*_SCOPE_DAY_KEY, *MEASURES)

    known_periods = find_period_columns(revised_inputs.data["route_tariffs"].columns)
    baseline_data = data.replacing(**unrevised_sheets(data, known_periods))
    trips = service_trips(filter_trips_by_months(run.raw_trips(), requested_months))
    counts = materialize(
        aggregate_trip_counts(trips, [*ROUTE_DAY, "direction", "duty"]), "duty-counts"
    )
    priced = enrich_trips(
        counts, *baseline_data.route_sheets, data["route_allocations"], periods
    )
    old_columns = (
        f"{name} AS old_{name}" for name in ("fact_km", "fact_cost", "max_damage")
    )
    baseline = plan_fact_by_scope(priced).selectExpr(*_SCOPE_DAY_KEY, *old_columns)
    return cast_decimals_to_double(restated.join(baseline, _SCOPE_DAY_KEY, "full"))


def backfill_plan_fact(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    months_per_step: int = 6,
    stored: Sequence[str] = (),
) -> DataFrame:
    """Rebuild all plan-fact figures from every trip source, using the tariff in effect each day.

    Loads the inbox first, then processes everything ever ingested into the store in batches of
    `months_per_step` months. An interrupted backfill resumes after the last completed batch; once
    a backfill has finished, the next one starts from scratch.
    """
    inputs = CurrentInputs.of(spark, data_dir, store_dir, stored)
    data, warehouse = inputs.data, inputs.warehouse
    data.check("inbox_files", *TRIP_TABLES)
    run_concurrently(
        spark, inputs.merge_exports, lambda: load_workbook_trips(data, warehouse)
    )

    backfills = warehouse.progress("backfills")
    backfill_id = len(backfills.names("finished-")) + 1
    checkpoint = backfills / f"months-{backfill_id}"
    warehouse.daily_figures.create()
    source_months = inputs.months(ALL_SOURCES)
    pending = sorted(
        {*source_months, *warehouse.daily_figures.values()} - set(checkpoint.names())
    )
    for months in batched(pending, months_per_step):
        ReportRun(inputs, months, period=None, sources=ALL_SOURCES).run(*FIGURE_STAGES)
        for month in months:
            checkpoint.mark(month)
    backfills.mark(f"finished-{backfill_id}")
    return cast_decimals_to_double(_read_stored_figures(warehouse))
