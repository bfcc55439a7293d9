"""Load daily exports into stored tables.

Each export file is parsed once into a journal of lines. The tables are derived from that journal,
so they depend only on the set of files received, not on arrival order or batching.
"""

import time
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger.operators.filters import (
    collect_distinct_days,
    filter_by_days,
    project_trips,
    service_trips,
    with_service_day,
)
from routeledger.plans.journal import Journal
from routeledger.plans.ledger import UNCOUNTED_TRIPS, InputLedger
from routeledger.plans.warehouse import (
    EXPORT_REJECT_SCHEMA,
    LOADED_TRIP_SCHEMA,
    Warehouse,
    with_month,
)
from routeledger.schemas import TRIP_COLUMNS, conform_to_schema
from routeledger.session import materialize, run_concurrently, repartition_if_small
from routeledger.sources import exports
from routeledger.sources.dataset import Dataset, is_one_of
from routeledger.sources.folders import Backlog
from routeledger.sources.landing import read_landed_files
from routeledger.sources.store import NULL_PARTITION, row_hash

EXPORT_LINE_SCHEMA = {
    **EXPORT_REJECT_SCHEMA,
    **dict.fromkeys(exports.TRIP_FIELDS, "string"),
}

_EXPORT_KEY = ["report_day", "exported_at"]
_FILE_KEY = [*_EXPORT_KEY, "file_id"]


def _filter_latest_exports(df: DataFrame, candidates: DataFrame) -> DataFrame:
    # Safe to broadcast: at most one row per calendar day.
    return df.join(F.broadcast(exports.recent_exports(candidates)), _EXPORT_KEY, "semi")


def _journal_new_files(
    inbox: DataFrame,
    line_journal: Journal,
    file_journal: Journal,
    changed_days: Backlog,
) -> None:
    """Parse the files not yet in `file_journal`, unless a newer export has superseded them.

    Files are recorded after their lines, and a line is committed only if its batch ID matches.
    """
    files = exports.export_files(inbox)
    incoming_keys = files.select(*_FILE_KEY)
    parsed_keys = file_journal.read_days(
        collect_distinct_days(incoming_keys, "report_day")
    ).select(*_FILE_KEY)
    unparsed_keys = incoming_keys.join(parsed_keys, _FILE_KEY, "anti")
    new_keys = materialize(
        _filter_latest_exports(unparsed_keys, incoming_keys.union(parsed_keys)),
        "new-export-files",
    )
    if days := collect_distinct_days(new_keys, "report_day"):
        changed_days.add(days)
        new_files = repartition_if_small(
            filter_by_days(files, "report_day", days), "file_id"
        ).join(new_keys, _FILE_KEY, "semi")
        batch_id = time.time_ns()
        line_journal.write(exports.export_lines(new_files), batch_id)
        file_journal.write(new_keys, batch_id)


def load_exports(inbox: DataFrame, warehouse: Warehouse) -> None:
    """Incrementally load an inbox into `exported_trips`, keeping each day's latest export.

    An additional file from the same export is appended to its day, a newer export overwrites the
    day even if it has no valid lines, and an older one is ignored. Rejected files and lines are
    quarantined with a reason. If there are no new files, no lines are read and nothing is written.
    """
    line_journal = Journal(
        warehouse, "export_lines", EXPORT_LINE_SCHEMA, day="report_day"
    )
    file_journal = Journal(
        warehouse,
        "export_files",
        {c: EXPORT_LINE_SCHEMA[c] for c in _FILE_KEY},
        "report_day",
    )
    changed_days = warehouse.backlog("exported-days")
    _journal_new_files(inbox, line_journal, file_journal, changed_days)
    with changed_days.working_off() as days:
        if days:
            files = file_journal.read_days(days)
            latest_files = _filter_latest_exports(files, files)
            lines = line_journal.read_days(days).join(
                latest_files, [*_FILE_KEY, "batch_id"], "semi"
            )
            trips = with_month(exports.accepted_trips(lines))
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.exported_trips.replace(trips, days),
                lambda: warehouse.export_rejects.replace(
                    exports.rejected_lines(lines), days
                ),
            )
    warehouse.exported_trips.create()


def _ingest(inbox: DataFrame, warehouse: Warehouse) -> DataFrame:
    load_exports(inbox, warehouse)
    return warehouse.exported_trips.read().select(
        "file_id", "service_date", *exports.TRIP_FIELDS
    )


def ingest_daily_exports(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the inbox's daily exports into a trip table; a newer export overwrites its day."""
    return _ingest(Dataset(spark, data_dir)["inbox_files"], Warehouse(spark, store_dir))


def ingest_daily_csv(
    spark: SparkSession, landing_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load daily exports from directories named `<report day>/<time of export>`."""
    return _ingest(
        read_landed_files(spark, landing_dir, exports.FILE_KIND),
        Warehouse(spark, store_dir),
    )


def _service_day_filter(days: Iterable[str]) -> Column:
    return is_one_of(f"coalesce(string(service_date), '{NULL_PARTITION}')", days)


def exclude_days(trips: DataFrame, days: Iterable[str]) -> DataFrame:
    """Filter out trips on the given ISO dates, keeping those with a null service date."""
    return trips.filter(~_service_day_filter(days))


def day_digests(trips: DataFrame) -> dict[str, int]:
    """Return a digest of the reportable raw trips for each ISO date."""
    reportable_trips = service_trips(project_trips(trips), keep_null_route=True)
    hash_sums = reportable_trips.groupBy(F.col("service_date").cast("string")).agg(
        F.sum(row_hash(TRIP_COLUMNS))
    )
    return {day: int(digest) for day, digest in hash_sums.collect()}


def read_merged_day_digests(warehouse: Warehouse) -> dict[str, int]:
    """Return the digest of each day whose stored trips come from an export."""
    partitions = warehouse.trips.notes().items()
    return {
        day: metadata["export_digest"]
        for day, metadata in partitions
        if "export_digest" in metadata
    }


def merge_exports(data: Dataset, warehouse: Warehouse, ledger: InputLedger) -> None:
    """Load the inbox and overwrite the stored trips for days whose exports or input rows changed.

    Each day's metadata records its source: the digest of its input trips, or its export directory.
    Only days whose source has changed are read, from the files that contain them.
    """
    digests, _ = run_concurrently(
        warehouse.spark,
        ledger.digests,
        lambda: load_exports(data["inbox_files"], warehouse),
    )
    counted = digests["trips"]
    uncounted = digests[UNCOUNTED_TRIPS]
    export_dirs = warehouse.exported_trips.folders()
    current_sources = {
        d: counted.get(d, 0) + uncounted.get(d, 0) for d in counted | uncounted
    } | export_dirs
    stored_sources = {
        day: metadata["source"] for day, metadata in warehouse.trips.notes().items()
    }
    changed_days = {day for day, _ in current_sources.items() ^ stored_sources.items()}
    warehouse.trips.create()
    if not changed_days:
        return

    input_days = sorted(changed_days - export_dirs.keys())
    input_trips = with_service_day(ledger.trips_around(input_days)).filter(
        _service_day_filter(input_days)
    )
    input_trips = input_trips.selectExpr("*", "'stored' AS origin", "NULL AS file_id")
    exported_trips = warehouse.exported_trips.read(changed_days)

    metadata_by_day = {
        day: {"source": current_sources[day]}
        for day in changed_days & current_sources.keys()
    }
    export_digests = day_digests(exported_trips)
    for day in changed_days & export_dirs.keys():
        metadata_by_day[day]["export_digest"] = export_digests.get(day, 0)
    merged_trips = conform_to_schema(input_trips, LOADED_TRIP_SCHEMA).union(
        conform_to_schema(exported_trips, LOADED_TRIP_SCHEMA)
    )
    warehouse.trips.replace(
        with_month(merged_trips), changed_days, lambda _: metadata_by_day
    )


def merge_exports_into_trips(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert daily exports into the stored trips, a whole day at a time, and return the table.

    A day whose latest export has no valid lines falls back to its input trips.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, store_dir)
    data.check("inbox_files", "trips")
    merge_exports(data, warehouse, InputLedger(data, warehouse, ["trips"]))
    return warehouse.trips.read().select("service_date", *exports.TRIP_FIELDS, "origin")
