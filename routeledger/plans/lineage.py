"""Lineage tracking for stored report months and their current inputs.

Each month of each report is stored with its lineage: the build config that a rebuild must preserve,
and a digest of the part of each input that affects that month. A month is stale when its current
input digests differ from the recorded ones. The check relies only on state in the store, regardless
of which job wrote the month or where that job stopped.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger.operators.filters import (
    project_trips,
    filter_trips_by_months,
    with_service_day,
)
from routeledger.operators.incidents import LOGS, join_prices, active_entries
from routeledger.periods import TariffPeriod, parse_months
from routeledger.plans.ledger import WHOLE_TABLE, InputLedger
from routeledger.plans.loading import (
    day_digests,
    merge_exports,
    read_merged_day_digests,
    exclude_days,
)
from routeledger.plans.stored_inputs import with_stored_inputs
from routeledger.plans.warehouse import Warehouse, month_of, with_month
from routeledger.plans.workbook_loads import read_loaded_rows, get_load_version
from routeledger.sources.dataset import Dataset
from routeledger.sources.store import PartitionedTable, row_hash

# Trip sources. A month built from the input trips also includes the merged exports.
TRIPS = "trips"
EXPORTS = "exports"
WORKBOOKS = "workbooks"
ALL_SOURCES = frozenset({TRIPS, WORKBOOKS})

_CODE_TABLES = ("column_sites", "event_codes")


@dataclass(frozen=True)
class BuildConfig:
    """A month's tariff `period` (None to resolve it per day), trip `sources` and `stored` inputs."""

    period: str | None
    sources: frozenset[str]
    stored: frozenset[str]


@dataclass(frozen=True)
class Lineage:
    recipe: BuildConfig
    digests: Mapping[str, int]

    @classmethod
    def from_note(cls, metadata: dict) -> "Lineage":
        config = BuildConfig(
            metadata["period"],
            frozenset(metadata["sources"]),
            frozenset(metadata["stored"]),
        )
        return cls(config, metadata["digests"])

    def as_note(self) -> dict:
        return {
            "period": self.recipe.period,
            "sources": sorted(self.recipe.sources),
            "stored": sorted(self.recipe.stored),
            "digests": dict(self.digests),
        }

    def differences(self, other: "Lineage") -> list[str]:
        """Return the names of the inputs that differ between two lineages."""
        names = {name for name, _ in self.digests.items() ^ other.digests.items()}
        return sorted(names) + ["tariff_period"] * (
            self.recipe.period != other.recipe.period
        )


def read_lineages(table: PartitionedTable) -> dict[str, Lineage]:
    return {
        month: Lineage.from_note(metadata) for month, metadata in table.notes().items()
    }


def serialize_lineages(lineages: Mapping[str, Lineage]) -> dict[str, dict]:
    return {month: lineage.as_note() for month, lineage in lineages.items()}


def _aggregate_by_month(
    digests_by_day: Mapping[str, int], without: Collection[str] = ()
) -> Counter:
    digests_by_month = Counter()
    for day in digests_by_day.keys() - without:
        digests_by_month[month_of(day)] += digests_by_day[day]
    return digests_by_month


def _period_applies_to_month(
    period_name: str, month: str, selected_period: str | None
) -> bool:
    return (
        period_name == selected_period
        if selected_period
        else TariffPeriod.named_by(period_name).overlaps(month)
    )


class CurrentInputs:
    """The current report inputs: an input directory plus the data already loaded into a store."""

    def __init__(self, data: Dataset, warehouse: Warehouse):
        self.data = data
        self.warehouse = warehouse
        self.ledger = InputLedger(data, warehouse)
        self._variants = {frozenset(): self}

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | None,
        stored: Sequence[str] = (),
    ) -> "CurrentInputs":
        warehouse = Warehouse(spark, store_dir)
        return cls(
            with_stored_inputs(Dataset(spark, data_dir), warehouse, stored), warehouse
        )

    def using(self, stored: frozenset[str]) -> "CurrentInputs":
        """Return a variant that also reads the named inputs from the store."""
        additional = stored - self.data.origins
        if additional not in self._variants:
            data = with_stored_inputs(self.data, self.warehouse, sorted(additional))
            self._variants[additional] = CurrentInputs(data, self.warehouse)
        return self._variants[additional]

    def merge_exports(self) -> None:
        merge_exports(self.data, self.warehouse, self.ledger)

    def months(self, sources: Collection[str]) -> set[str]:
        """Return the months in which the sources have at least one reportable trip."""
        source_digests = self._trip_digests(sources).values()
        return {
            month
            for by_month in source_digests
            for month, digest in by_month.items()
            if digest
        }

    def trips(
        self, months: Iterable[str] | None, workbook_months: Collection[str]
    ) -> DataFrame:
        """Return raw trips for `months` (None for all), plus workbook trips for `workbook_months`.

        A day merged from an export contains only the exported trips. If `workbook_months` is
        empty, the result may include rows from other months.
        """
        trips, exported_days = self.data["trips"], list(
            read_merged_day_digests(self.warehouse)
        )
        if months is not None:
            months = set(months)
            exported_days = [day for day in exported_days if month_of(day) in months]
            input_days = self.ledger.digests()[TRIPS].keys() - exported_days
            trips = self.ledger.trips_around(
                [day for day in input_days if month_of(day) in months]
            )
        trips = project_trips(trips)
        if exported_days:
            exported_trips = project_trips(self.warehouse.trips.read(exported_days))
            trips = exclude_days(with_service_day(trips), exported_days).union(
                exported_trips
            )
        if workbook_months:
            workbook_trips = project_trips(
                read_loaded_rows(self.warehouse, self.warehouse.workbook_trips)
            )
            trips = filter_trips_by_months(trips, parse_months(months))
            trips = trips.union(
                filter_trips_by_months(workbook_trips, parse_months(workbook_months))
            )
        return trips

    def lineages(self, configs: Mapping[str, BuildConfig]) -> dict[str, Lineage]:
        """Compute each month's lineage from the current inputs, omitting months without trips."""
        by_source = self._trip_digests(
            {name for config in configs.values() for name in config.sources}
        )
        lineages = {}
        for month, config in configs.items():
            sources = (
                config.sources | {EXPORTS}
                if TRIPS in config.sources
                else config.sources
            )
            if trip_digests := {
                name: by_source[name][month]
                for name in sorted(sources)
                if by_source[name][month]
            }:
                lookup_digests = self.using(config.stored)._lookup_digests(
                    month, config.period
                )
                lineages[month] = Lineage(config, trip_digests | lookup_digests)
        return lineages

    def with_incidents(self, month: str, figures_lineage: Lineage) -> Lineage:
        """Derive a month's damage report lineage from `figures_lineage` and current incidents."""
        incident_digests = self.incident_digests
        digests = {
            **figures_lineage.digests,
            **incident_digests[WHOLE_TABLE],
            **incident_digests[month],
        }
        return Lineage(
            replace(figures_lineage.recipe, stored=self.data.origins), digests
        )

    @cached_property
    def incident_digests(self) -> dict[str, dict[str, int]]:
        """Digests of the damage report inputs, keyed by month, or by `WHOLE_TABLE` if undated.

        Assigning a price to the month of its entry requires a join, so the digests are cached per
        version of these tables rather than per file. No rows are read while the files are unchanged.
        """
        log_tables = (name for log in LOGS for name in (log.table, log.price_table))
        if (version := self.data.version(*_CODE_TABLES, *log_tables)) is None:
            return self._digest_incidents()
        cache = self.warehouse.progress("incident-digests")
        return defaultdict(
            dict, cache.remembered(f"of-files-{version}", self._digest_incidents)
        )

    def _digest_incidents(self) -> dict[str, dict[str, int]]:
        tables = {name: self.data[name] for name in _CODE_TABLES}
        for log in LOGS:
            entries = self.data[log.table]
            priced = join_prices(entries, self.data[log.price_table], log)
            tables[log.table] = active_entries(entries, log).drop("recorded_at")
            tables[log.price_table] = priced.select("date_event", "id", "flight_price")

        def hash_rows(name: str, df: DataFrame) -> DataFrame:
            is_dated = "date_event" in df.columns
            source_df = with_month(df, "date_event") if is_dated else df
            month = F.col("report_month") if is_dated else F.lit(WHOLE_TABLE)
            return source_df.select(month, F.lit(name), row_hash(df.columns))

        hashes = reduce(DataFrame.union, map(hash_rows, tables, tables.values()))
        hash_sums = (
            hashes.toDF("month", "input", "hash").groupBy("month", "input").sum("hash")
        )
        digests = defaultdict(dict)
        for month, name, digest in hash_sums.collect():
            digests[month][name] = int(digest)
        return digests

    def _trip_digests(self, sources: Collection[str]) -> dict[str, Counter]:
        digests = {}
        if TRIPS in sources:
            export_digests = read_merged_day_digests(self.warehouse)
            digests[TRIPS] = _aggregate_by_month(
                self.ledger.digests()[TRIPS], without=export_digests
            )
            digests[EXPORTS] = _aggregate_by_month(export_digests)
        if WORKBOOKS in sources:
            digests[WORKBOOKS] = _aggregate_by_month(self._workbook_days())
        return digests

    def _workbook_days(self) -> dict[str, int]:
        """Return the daily digests of the loaded workbook trips, computed once per load."""
        table = self.warehouse.workbook_trips
        cache = self.warehouse.progress("workbook-digests")
        if not (load_version := get_load_version(self.warehouse, table)):
            return {}
        cache_key = f"after-load-{load_version}"
        return cache.remembered(
            cache_key, lambda: day_digests(read_loaded_rows(self.warehouse, table))
        )

    def _lookup_digests(self, month: str, period: str | None) -> dict[str, int]:
        """Return lookup digests, excluding later distances and rows for other months or periods."""
        partition_filters = {
            "route_distances": lambda day: month_of(day) <= month,
            "route_capacity": lambda _: True,
            "route_tariffs": lambda name: name != WHOLE_TABLE
            and _period_applies_to_month(name, month, period),
            "route_allocations": lambda day: month_of(day) == month,
        }
        digests = self.ledger.digests()
        return {
            name: sum(
                digest
                for partition, digest in digests[name].items()
                if affects_month(partition)
            )
            for name, affects_month in partition_filters.items()
        }
