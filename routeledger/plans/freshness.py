"""Detect outdated reports and rebuild them incrementally, in dependency order."""

import logging
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import functions as F

from routeledger.periods import (
    Months,
    Pricing,
    TariffPeriod,
    parse_months,
    period_of_month,
    resolve_pricing_spans,
    require_period,
)
from routeledger.plans.inputs import TRIP_TABLES
from routeledger.plans.lineage import (
    TRIPS,
    CurrentInputs,
    Lineage,
    BuildConfig,
    read_lineages,
)
from routeledger.plans.report_run import FIGURE_STAGES, STAGES, ReportRun, stage_tables
from routeledger.session import run_concurrently

log = logging.getLogger(__name__)

MISSING = "missing"
STALE = "stale"
ORPHANED = "orphaned"


class OutdatedMonth(NamedTuple):
    """A month of stage output that is `MISSING`, `STALE` or `ORPHANED` (no source trips remain)."""

    stage: str
    month: str
    state: str
    changed_inputs: Sequence[str]
    recipe: BuildConfig


class FreshnessChecker:
    """Compares each stored report with its current inputs, month by month.

    An existing month retains its tariff period, trip sources and stored inputs, so a rebuild never
    reverts a restatement. `sources` are added to its trip sources and also used to build new
    months; if empty, new months use the input trips. `period` is the tariff period for new months.
    `named` is an explicit pricing that overrides `period` and raises ValueError if it conflicts
    with that of an existing month.
    """

    def __init__(
        self,
        inputs: CurrentInputs,
        period: str,
        sources: Collection[str] = (),
        months: Months = None,
        named: Pricing = None,
    ):
        self._inputs = inputs
        self._tables = stage_tables(inputs.warehouse)
        self._sources = frozenset(sources)
        self._chosen = (
            None if months is None else {month.label for month in parse_months(months)}
        )
        inputs.data.check(*TRIP_TABLES)
        tariff_columns = inputs.data["route_tariffs"].columns
        require_period(period, tariff_columns)
        self._spans = resolve_pricing_spans(named or period, tariff_columns)
        if named:
            self._refuse_conflicts()

    def lags(self, stages: Sequence[str] = STAGES) -> list[OutdatedMonth]:
        """List the outdated months of each stage without reading or writing report data."""
        stored_months = {
            month for stage in stages for month in self._tables[stage].units()
        }
        configs = self._recipes(stored_months)
        current_lineages = self._inputs.lineages(configs)
        outdated_months = []
        for stage in sorted(stages, key=STAGES.index):
            table = self._tables[stage]
            stored_lineages = read_lineages(table)
            expected_lineages = (
                self._with_incidents(current_lineages, stored_lineages)
                if stage == "damage"
                else current_lineages
            )
            for month in sorted(
                expected_lineages.keys() | self._of_chosen(table.units())
            ):
                stored = stored_lineages.get(month)
                expected = expected_lineages.get(month)
                if expected is None:
                    sources = sorted(configs[month].sources)
                    outdated_months.append(
                        OutdatedMonth(stage, month, ORPHANED, sources, configs[month])
                    )
                elif stored is None:
                    outdated_months.append(
                        OutdatedMonth(
                            stage,
                            month,
                            MISSING,
                            sorted(expected.digests),
                            expected.recipe,
                        )
                    )
                elif changed_inputs := stored.differences(expected):
                    outdated_months.append(
                        OutdatedMonth(
                            stage, month, STALE, changed_inputs, expected.recipe
                        )
                    )
        return outdated_months

    def create_tables(self) -> None:
        """Create any missing report tables as empty tables so they can be read."""
        for table in self._tables.values():
            table.create()

    def rebuild(self, outdated_months: Iterable[OutdatedMonth]) -> None:
        """Rebuild outdated months: prepared trips, daily figures, then other reports concurrently."""
        self.create_tables()
        by_stage = defaultdict(list)
        for outdated in outdated_months:
            by_stage[outdated.stage].append(outdated)
        for stage in FIGURE_STAGES:
            self._rebuild_stage(stage, by_stage.pop(stage, []))
        downstream_tasks = (
            partial(self._rebuild_stage, *stage_args) for stage_args in by_stage.items()
        )
        run_concurrently(self._inputs.data.spark, *downstream_tasks)

    def _rebuild_stage(
        self, stage: str, outdated_months: Sequence[OutdatedMonth]
    ) -> None:
        """Rebuild only the given months, batching those with the same input config into one run."""
        batches = defaultdict(dict)
        for _, month, state, changed_inputs, config in outdated_months:
            log.info(
                "%s of %s is %s: %s", stage, month, state, ", ".join(changed_inputs)
            )
            sources = config.sources if stage == "prepare" else None
            stored_inputs = (
                config.stored if stage in ("prepare", "damage") else frozenset()
            )
            price_by_day = stage == "prepare" and config.period is None
            batches[sources, stored_inputs, price_by_day][month] = config.period
        for (sources, stored_inputs, price_by_day), period_by_month in batches.items():
            pricing = None if price_by_day else period_by_month
            run = ReportRun(
                self._inputs.using(stored_inputs),
                list(period_by_month),
                pricing,
                sources,
            )
            if stage == "damage":
                has_trips = F.col("report_month").isin(self._tables["prepare"].values())
                run.store_damage(run.damage_rows().filter(has_trips))
            else:
                run.run(stage)

    def _of_chosen(self, months: Iterable[str]) -> set[str]:
        return (
            set(months) if self._chosen is None else self._chosen.intersection(months)
        )

    def _refuse_conflicts(self) -> None:
        stored_lineages = read_lineages(self._tables["prepare"])
        for month in sorted(self._of_chosen(stored_lineages)):
            stored = stored_lineages[month].recipe.period
            requested = period_of_month(self._spans, month)
            if (
                requested != stored
                if stored
                else not TariffPeriod.named_by(requested).overlaps(month)
            ):
                raise ValueError(
                    f"{month} is stored under tariff period {stored or 'of each day'}, not {requested};"
                    " leave the month out, or restate it first"
                )

    def _recipes(self, stored_months: set[str]) -> dict[str, BuildConfig]:
        stored_lineages = read_lineages(self._tables["prepare"])
        origins = self._inputs.data.origins
        new_sources = self._sources or frozenset({TRIPS})

        def resolve_config(month: str) -> BuildConfig:
            if month not in stored_lineages:
                return BuildConfig(
                    period_of_month(self._spans, month), new_sources, origins
                )
            config = stored_lineages[month].recipe
            return BuildConfig(
                config.period, config.sources | self._sources, config.stored | origins
            )

        months = (
            stored_months | stored_lineages.keys() | self._inputs.months(new_sources)
        )
        return {month: resolve_config(month) for month in self._of_chosen(months)}

    def _with_incidents(
        self, current_lineages: dict[str, Lineage], stored_lineages: dict[str, Lineage]
    ) -> dict[str, Lineage]:
        """Add incidents to each month's lineage, reusing the incident source of its last build."""

        def resolve_inputs(month: str) -> CurrentInputs:
            return self._inputs.using(
                stored_lineages.get(month, current_lineages[month]).recipe.stored
            )

        return {
            month: resolve_inputs(month).with_incidents(month, lineage)
            for month, lineage in current_lineages.items()
        }
