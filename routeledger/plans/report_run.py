"""Stages of the monthly reporting pipeline."""

import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from routeledger import rules
from routeledger.functions import folder_name
from routeledger.operators import completion
from routeledger.operators.damage import damage_calendar
from routeledger.operators.filters import (
    repartition_small_trips,
    filter_trips_by_months,
)
from routeledger.operators.plan_fact import plan_fact_by_scope, route_mileage
from routeledger.operators.prepare import prepare_trips
from routeledger.periods import (
    Months,
    Pricing,
    parse_months,
    period_of_month,
    resolve_pricing_spans,
)
from routeledger.plans.inputs import INCIDENT_TABLES, TRIP_TABLES, attributed_incidents
from routeledger.plans.lineage import (
    ALL_SOURCES,
    TRIPS,
    WORKBOOKS,
    CurrentInputs,
    Lineage,
    BuildConfig,
    serialize_lineages,
    read_lineages,
)
from routeledger.plans.publishing import Publisher
from routeledger.plans.warehouse import Warehouse, with_month
from routeledger.session import cached, run_concurrently
from routeledger.sources.store import PartitionedTable

log = logging.getLogger(__name__)

# Maps each stage, in execution order, to the name of the report it produces.
REPORT_NAMES = {
    "prepare": "prepare_trips",
    "plan_fact": "plan_fact_report",
    "completion": "completion_report",
    "site_summary": "site_completion_summary",
    "mileage": "route_mileage_report",
    "damage": "damage_report",
}
STAGES = tuple(REPORT_NAMES)
FIGURE_STAGES = STAGES[:2]

_PublishFn = Callable[[DataFrame, list[str]], None]


def stage_tables(warehouse: Warehouse) -> dict[str, PartitionedTable]:
    return {
        "prepare": warehouse.prepared_trips,
        "plan_fact": warehouse.daily_figures,
        "completion": warehouse.completion_matrix,
        "site_summary": warehouse.site_summary,
        "mileage": warehouse.route_mileage,
        "damage": warehouse.damage_matrix,
    }


def _read_month_lineages(
    table: PartitionedTable, months: Sequence[str]
) -> dict[str, Lineage]:
    return {
        month: lineage
        for month, lineage in read_lineages(table).items()
        if month in months
    }


class ReportRun:
    """A single run of the reporting pipeline over a set of months.

    Stages exchange data through stored tables, so any stage can be run separately later. Each one
    fully overwrites the run's months and no others, so it is safe to rerun after an interruption.
    A report's lineage is recorded only after its text files have also been published.

    `months` takes keys such as `04_2025`; None means every month in the data. `period` is a
    `Pricing`, usually the name of a tariff period. `sources` selects the trip sources; the default
    is the input trips, plus workbook trips for months that were last built with them.
    """

    def __init__(
        self,
        inputs: CurrentInputs,
        months: Months = None,
        period: Pricing = rules.DEFAULT_PERIOD,
        sources: frozenset[str] | None = None,
    ):
        if months is None and sources:
            months = inputs.months(sources)
        self.inputs = inputs
        self.data = inputs.data
        self.warehouse = inputs.warehouse
        self.publisher = Publisher(self.warehouse)
        self._months = parse_months(months)
        self._period = period
        self._sources = sources
        self._labels = (
            None if self._months is None else [month.label for month in self._months]
        )
        self._replaced: dict[str, list[str]] = {}

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | None,
        months: Months,
        period: Pricing,
        stored: Sequence[str] = (),
    ) -> "ReportRun":
        """Create a run that reads `data_dir` and any `stored` inputs, and writes to a store."""
        return cls(CurrentInputs.of(spark, data_dir, store_dir, stored), months, period)

    def run(self, *stages: str) -> "ReportRun":
        """Validate the stages' inputs, then run the stages in order, stopping on failure."""
        self._check(stages)
        for stage in sorted(stages, key=STAGES.index):
            log.info("stage %s: started", stage)
            start_time = time.monotonic()
            getattr(self, f"_{stage}")()
            log.info(
                "stage %s: finished in %.1f s", stage, time.monotonic() - start_time
            )
        return self

    def raw_trips(self) -> DataFrame:
        """Return trips for the run's months from all their sources; may include other months."""
        input_months = self._labels if TRIPS in (self._sources or {TRIPS}) else []
        return self.inputs.trips(input_months, self._workbook_months())

    def damage_rows(self) -> DataFrame:
        """Compute the damage report for the run's months against the stored daily figures."""
        incidents = attributed_incidents(self.data, self._months)
        matrix = damage_calendar(
            incidents, self.warehouse.daily_figures.read(self._labels)
        )
        return with_month(matrix, "date_event")

    def store_damage(self, df: DataFrame) -> None:
        table = self.warehouse.damage_matrix
        months, _ = run_concurrently(
            self.data.spark,
            lambda: self._publish(table, df, self.publisher.damage),
            lambda: self.inputs.incident_digests,
        )
        self.note_damage(months)

    def note_damage(self, months: Sequence[str]) -> None:
        """Record the months' damage lineage as up to date with their figures and incidents."""
        table = self.warehouse.damage_matrix
        figure_lineages = _read_month_lineages(
            self.warehouse.daily_figures, months
        ).items()
        current = {
            month: self.inputs.with_incidents(month, lineage)
            for month, lineage in figure_lineages
        }
        recorded = read_lineages(table)
        table.annotate(
            serialize_lineages(
                {
                    m: lineage
                    for m, lineage in current.items()
                    if lineage != recorded.get(m)
                }
            )
        )

    def stored(self, table: PartitionedTable) -> DataFrame:
        """Read this run's months from a stored table."""
        return table.read(self._replaced.get(table.path, self._labels))

    def _check(self, stages: Sequence[str]) -> None:
        if unknown := set(stages) - set(STAGES):
            raise ValueError(
                f"unknown stages {sorted(unknown)}; choose from {', '.join(STAGES)}"
            )
        if "prepare" in stages:
            self.data.check(*TRIP_TABLES)
            resolve_pricing_spans(self._period, self.data["route_tariffs"].columns)
        if "damage" in stages:
            self.data.check(*INCIDENT_TABLES)

    def _workbook_months(self) -> set[str]:
        if self._sources:
            return set(self._labels if WORKBOOKS in self._sources else ())
        recorded = read_lineages(self.warehouse.prepared_trips).items()
        workbook_months = {
            month for month, lineage in recorded if WORKBOOKS in lineage.recipe.sources
        }
        if workbook_months and self._labels is None:
            return workbook_months & self.inputs.months({TRIPS})
        return workbook_months.intersection(self._labels or ())

    def _prepare(self) -> None:
        table = self.warehouse.prepared_trips
        workbook_months = self._workbook_months()
        spans = resolve_pricing_spans(self._period, self.data["route_tariffs"].columns)

        def get_build_config(month: str) -> BuildConfig:
            default_sources = (
                ALL_SOURCES if month in workbook_months else frozenset({TRIPS})
            )
            period = period_of_month(spans, month) if self._period else None
            return BuildConfig(
                period, self._sources or default_sources, self.data.origins
            )

        def build_metadata(months: list[str]) -> dict[str, dict]:
            self._replaced[table.path] = months
            return serialize_lineages(
                self.inputs.lineages(
                    {month: get_build_config(month) for month in months}
                )
            )

        def write_prepared_trips() -> None:
            trips = filter_trips_by_months(
                repartition_small_trips(self.raw_trips()), self._months
            )
            lookups = (*self.data.route_sheets, self.data["route_allocations"])
            prepared = prepare_trips(trips, *lookups, self._period)
            table.replace(with_month(prepared), self._labels, build_metadata)

        run_concurrently(
            self.data.spark, write_prepared_trips, self.inputs.ledger.digests
        )

    def _plan_fact(self) -> None:
        daily = with_month(plan_fact_by_scope(self._prepared(), by=["tariff_period"]))
        self._store(self.warehouse.daily_figures, daily, self.publisher.plan_fact)

    def _completion(self) -> None:
        with cached(completion.route_day_completion(self._prepared())) as route_days:
            days = [
                day for (day,) in route_days.select("service_date").distinct().collect()
            ]
            self._store(
                self.warehouse.completion_matrix,
                completion.completion_matrix(
                    completion.completion_subtotals(route_days)
                ),
                lambda matrix, months: self.publisher.completion(matrix, months, days),
            )

    def _site_summary(self) -> None:
        summary = completion.site_summary(
            completion.route_day_completion(self._prepared())
        )
        self._store(self.warehouse.site_summary, summary, self.publisher.site_summary)

    def _mileage(self) -> None:
        mileage = route_mileage(self._prepared())
        self._store(self.warehouse.route_mileage, mileage, self.publisher.mileage)

    def _damage(self) -> None:
        self.store_damage(self.damage_rows())

    def _prepared(self) -> DataFrame:
        return self.stored(self.warehouse.prepared_trips)

    def _store(
        self, table: PartitionedTable, df: DataFrame, publish: _PublishFn
    ) -> None:
        """Store and publish a report derived from the prepared trips, inheriting their lineage."""
        months = self._publish(table, df, publish)
        table.annotate(
            serialize_lineages(
                _read_month_lineages(self.warehouse.prepared_trips, months)
            )
        )

    def _publish(
        self, table: PartitionedTable, df: DataFrame, publish: _PublishFn
    ) -> list[str]:
        """Overwrite and publish the requested months (default: prepared months), even if empty."""
        if "scope" in df.columns:
            df = df.withColumn("scope_folder", folder_name("scope"))
        prepared_table = self.warehouse.prepared_trips
        target_months = self._replaced.get(prepared_table.path, self._labels)
        if target_months is None:
            target_months = [*prepared_table.values(), *table.units()]
        months = sorted({*target_months, *table.replace(df, target_months)})
        self._replaced[table.path] = months
        publish(table.read(months), months)
        return months
