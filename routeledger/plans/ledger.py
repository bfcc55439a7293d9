"""Store per-day digests of each input file so change detection does not rescan unchanged files.

A digest is a sum of row hashes. It is independent of row order and file layout, and daily digests
sum to the monthly digest. Files are identified by path, size and modification time.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeledger import rules
from routeledger.functions import parse_day
from routeledger.operators.filters import route_filter
from routeledger.periods import find_period_columns
from routeledger.plans.inputs import TRIP_TABLES
from routeledger.plans.warehouse import Warehouse
from routeledger.schemas import conform_to_schema
from routeledger.sources.dataset import Dataset, is_one_of
from routeledger.sources.store import NULL_PARTITION, row_hash

# Input name for trips excluded from all reports, which get separate digests.
UNCOUNTED_TRIPS = "uncounted_trips"
# The single partition value used for tables without dates.
WHOLE_TABLE = "whole"

_FILE_SCHEMA = {
    "table": "string",
    "file": "string",
    "size": "bigint",
    "modified": "bigint",
}
_LEDGER_SCHEMA = {
    **_FILE_SCHEMA,
    "input": "string",
    "part": "string",
    "digest": "decimal(38,0)",
}
_DATE_COLUMNS = {
    "trips": "service_date",
    "route_allocations": "alloc_date",
    "route_distances": "effective_date",
}


def _hash_rows(table: str, df: DataFrame) -> DataFrame:
    """Each row's `file`, `hash` and `part`: its day as written, or each of its tariff periods."""

    def build_hash_struct(partition: Column, columns: Sequence[str]) -> Column:
        return F.struct(
            partition.cast("string").alias("part"), row_hash(columns).alias("hash")
        )

    partition = (
        F.col(_DATE_COLUMNS[table]) if table in _DATE_COLUMNS else F.lit(WHOLE_TABLE)
    )
    period_columns = find_period_columns(df.columns).items()
    hash_structs = [
        build_hash_struct(F.lit(period.name), ["route", column])
        for period, column in period_columns
    ]
    hash_structs = hash_structs or [
        build_hash_struct(partition, df.drop("file").columns)
    ]
    is_counted = (
        route_filter(rules.EXCLUDED_TRIP_ROUTES, keep_null=True)
        if table == "trips"
        else True
    )
    metadata_columns = F.lit(table).alias("table"), F.lit(is_counted).alias("counts")
    return df.select(*metadata_columns, "file", F.inline(F.array(*hash_structs)))


def _compute_digests(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute a `digest` per `table`, `file`, `input` and `part`. Dates are parsed after summing."""
    row_hashes = reduce(
        DataFrame.union, (_hash_rows(name, df) for name, df in tables.items())
    )
    hash_sums = row_hashes.groupBy("table", "file", "counts", "part").agg(
        F.sum("hash").alias("hash")
    )
    is_trip = F.col("table") == "trips"
    day = parse_day("part").cast("string")
    input_name = F.when(is_trip & ~(F.col("counts") & day.isNotNull()), UNCOUNTED_TRIPS)
    partition = F.coalesce(
        F.when(is_trip, day).otherwise(F.col("part")), F.lit(NULL_PARTITION)
    )
    normalized = hash_sums.withColumns(
        {"input": F.coalesce(input_name, "table"), "part": partition}
    )
    return normalized.groupBy("table", "file", "input", "part").agg(
        F.sum("hash").alias("digest")
    )


class InputLedger:
    """Tracks the digests of a job's input tables, reading only new or modified files.

    A table that overrides one in the input directory has no files to track, so it is hashed in full.
    """

    def __init__(
        self, data: Dataset, warehouse: Warehouse, tables: Sequence[str] = TRIP_TABLES
    ):
        self._data = data
        self._filed = [name for name in tables if name not in data.stand_ins]
        self._unfiled = [name for name in tables if name in data.stand_ins]
        self._stored = warehouse.snapshots("input_files", files=_LEDGER_SCHEMA)
        self._lock = Lock()
        self._digests: dict[str, dict[str, int]] | None = None

    def digests(self) -> dict[str, dict[str, int]]:
        """For each input, the digest of each day, tariff period or `WHOLE` that has rows."""
        with self._lock:
            if self._digests is None:
                self._digests = self._survey()
        return self._digests

    def trips_around(self, days: Sequence[str]) -> DataFrame:
        """Read all input trips from the files that contain any of `days`, skipping other files."""
        if not days:
            return self._data["trips"].limit(0)
        if "trips" in self._unfiled or self.digests()["trips"].keys() <= set(days):
            return self._data["trips"]
        entries = (
            self._stored.read("files")
            .filter("table = 'trips'")
            .filter(is_one_of("part", days))
        )
        paths = [path for (path,) in entries.select("file").distinct().collect()]
        return (
            self._data.with_file("trips").filter(is_one_of("file", paths)).drop("file")
        )

    def _survey(self) -> dict[str, dict[str, int]]:
        digest_dfs = []
        if self._filed:
            self._enter_new_files()
            digest_dfs.append(
                self._stored.read("files").filter(F.col("table").isin(self._filed))
            )
        if self._unfiled:
            overrides = {
                name: self._data[name].withColumn("file", F.lit(""))
                for name in self._unfiled
            }
            digest_dfs.append(_compute_digests(overrides))
        entries = reduce(
            DataFrame.union, (df.select("input", "part", "digest") for df in digest_dfs)
        )
        digests = defaultdict(dict)
        for name, partition, digest in (
            entries.groupBy("input", "part").sum("digest").collect()
        ):
            digests[name][partition] = int(digest)
        return digests

    def _enter_new_files(self) -> None:
        """Store digests for new or modified files and remove the entries of deleted files."""
        current_files = reduce(DataFrame.union, map(self._data.files, self._filed))
        tables = {name: self._data.with_file(name) for name in self._filed}
        if not self._stored.exists():
            self._stored.write(
                files=current_files.join(
                    _compute_digests(tables), ["table", "file"], "left"
                )
            )
            return
        stored_entries = self._stored.read("files")
        new_files = current_files.join(stored_entries, list(_FILE_SCHEMA), "anti")
        tracked_files = (
            stored_entries.filter(F.col("table").isin(self._filed))
            .select(*_FILE_SCHEMA)
            .distinct()
        )
        stale_files = tracked_files.join(current_files, list(_FILE_SCHEMA), "anti")
        if changed_paths := [
            path for (path,) in new_files.union(stale_files).select("file").collect()
        ]:
            changed_data = {
                name: df.filter(is_one_of("file", changed_paths))
                for name, df in tables.items()
            }
            new_entries = conform_to_schema(
                new_files.join(
                    _compute_digests(changed_data), ["table", "file"], "left"
                ),
                _LEDGER_SCHEMA,
            )
            self._stored.write(
                files=stored_entries.join(
                    stale_files, list(_FILE_SCHEMA), "anti"
                ).union(new_entries)
            )
