"""Streaming jobs that incrementally update trip tables and reports from exports and trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger import rules
from routeledger.functions import clean_reason
from routeledger.operators.allocations import attach_allocation
from routeledger.operators.completion import (
    COMPLETION_KEY,
    completion_aggregates,
    route_day_completion,
)
from routeledger.operators.counts import COUNTERS, aggregate_trip_counts
from routeledger.operators.filters import (
    collect_distinct_days,
    exclude_routes,
    having,
    filter_by_days,
    service_trips,
    repartition_small_trips,
    with_service_day,
)
from routeledger.operators.lookups import ROUTE_DAY
from routeledger.operators.plan_fact import MEASURES, PRICE_GROUP, plan_fact_by_scope
from routeledger.operators.prepare import prepare_trips
from routeledger.operators.versions import SCHEDULED_TRIP_KEY, latest_versions
from routeledger.periods import require_period
from routeledger.plans.journal import Journal
from routeledger.plans.loading import load_exports
from routeledger.plans.warehouse import (
    DAILY_FIGURES_SCHEMA,
    DATED_TRIP_SCHEMA,
    PREPARED_TRIP_SCHEMA,
    Warehouse,
    with_month,
)
from routeledger.schemas import cast_decimals_to_double
from routeledger.sources.dataset import Dataset
from routeledger.sources.exports import export_files
from routeledger.streaming.upkeep import make_daily_rebuild_handler, run_stream

# Number of partitions per day in the current trips table, assigned by a hash of the trip key.
DAY_PARTS = 8

SITE_PRICE_GROUP_KEYS = (*PRICE_GROUP, "site", "tariff_period")
PRICE_GROUP_COUNTS_SCHEMA = {
    **{name: PREPARED_TRIP_SCHEMA[name] for name in SITE_PRICE_GROUP_KEYS},
    **dict.fromkeys(COUNTERS, "bigint"),
}
ROUTE_COUNTS_SCHEMA = {
    **dict.fromkeys(["route", "fleet_column", "site"], "string"),
    "service_date": "date",
    **dict.fromkeys(["plan_trips", "fact_trips"], "bigint"),
}


def filter_allocations_by_trip_dates(
    trips: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Filter allocations to the trips' service dates. The filter is pushed down to the scan."""
    days = collect_distinct_days(
        with_service_day(trips.select("service_date").distinct()), "service_date"
    )
    return filter_by_days(allocations, "alloc_date", days)


def stream_daily_exports(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Ingest export files incrementally, keeping each day's latest export in the trip table.

    Each file is parsed once, as in the batch load, so replaying a batch is idempotent. Returns the
    trip table aggregated by day and route.
    """
    warehouse = Warehouse(spark, store_dir)
    trips_table = warehouse.exported_trips
    trips_table.create()

    def process_batch(files: DataFrame, _batch_id: int) -> None:
        load_exports(files, warehouse)

    export_stream = export_files(
        Dataset(spark, data_dir).stream("inbox_files", files_per_batch)
    )
    run_stream(
        export_stream.writeStream.foreachBatch(process_batch),
        warehouse,
        trips_table,
        poll_seconds,
    )

    loaded_trips = trips_table.read().withColumn("reason", clean_reason("reason"))
    export_date = F.col("exported_at").cast("date").alias("export_date")
    return aggregate_trip_counts(
        loaded_trips, ["service_date", "route", export_date]
    ).drop("lost_trips")


def stream_plan_fact(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    period: str = rules.DEFAULT_PERIOD,
) -> DataFrame:
    """Incrementally update the daily plan-fact metrics for the company and each site.

    Incoming trips are enriched once, appended to a prepared trip table and counted by price group.
    Affected days are recomputed from those counts, because a single completed trip can bring all
    of its group's earlier losses into the totals.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, store_dir)
    route_sheets = dataset.route_sheets
    allocations = dataset["route_allocations"]
    require_period(period, dataset["route_tariffs"].columns)
    report = warehouse.by_day("live_plan_fact", DAILY_FIGURES_SCHEMA)
    prepared_journal = Journal(warehouse, "live_prepared_trips", PREPARED_TRIP_SCHEMA)
    update_report = make_daily_rebuild_handler(
        Journal(warehouse, "live_price_groups", PRICE_GROUP_COUNTS_SCHEMA),
        report,
        lambda counts: plan_fact_by_scope(counts, by=["tariff_period"]),
    )

    def process_batch(trips: DataFrame, batch_id: int) -> None:
        lookups = (*route_sheets, filter_allocations_by_trip_dates(trips, allocations))
        enriched = prepared_journal.record(
            prepare_trips(repartition_small_trips(trips), *lookups, period), batch_id
        )
        update_report(
            aggregate_trip_counts(
                having(enriched, *PRICE_GROUP), SITE_PRICE_GROUP_KEYS
            ),
            batch_id,
        )

    trip_stream = dataset.stream("trips", files_per_batch)
    run_stream(
        trip_stream.writeStream.foreachBatch(process_batch),
        warehouse,
        report,
        poll_seconds,
    )
    return cast_decimals_to_double(
        report.read().select("scope", "service_date", *MEASURES)
    )


def stream_route_completion(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update completion rates by route, fleet column, site and day. Only counts are journalled."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, store_dir)
    allocations = dataset["route_allocations"]
    report = warehouse.by_day(
        "live_completion", {**ROUTE_COUNTS_SCHEMA, "completion_pct": "double"}
    )
    update_report = make_daily_rebuild_handler(
        Journal(warehouse, "live_completion_counts", ROUTE_COUNTS_SCHEMA),
        report,
        lambda counts: counts.groupBy(*COMPLETION_KEY).agg(*completion_aggregates()),
    )

    def process_batch(trips: DataFrame, batch_id: int) -> None:
        duty_counts = aggregate_trip_counts(service_trips(trips), [*ROUTE_DAY, "duty"])
        allocated = attach_allocation(
            duty_counts, filter_allocations_by_trip_dates(trips, allocations)
        )
        update_report(route_day_completion(allocated), batch_id)

    trip_stream = dataset.stream("trips", files_per_batch)
    run_stream(
        trip_stream.writeStream.foreachBatch(process_batch),
        warehouse,
        report,
        poll_seconds,
    )
    return report.read().drop("report_month")


def stream_trip_corrections(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Deduplicate resent and amended rows, keeping the latest version of each scheduled trip.

    Each day is hash-partitioned, so a late-arriving row rewrites only its own partition. Returns
    the current trips table aggregated by route and day.
    """
    warehouse = Warehouse(spark, store_dir)
    base_schema = {**DATED_TRIP_SCHEMA, "day_part": "string"}
    current_trips = warehouse.by_day(
        "current_trips", {**base_schema, "versions": "bigint"}, day="day_part"
    )
    journal = Journal(
        warehouse, "trip_versions", {**base_schema, "exported_at": "timestamp_ntz"}
    )
    partition_key = F.concat_ws(
        "_", "service_date", F.pmod(F.xxhash64(*SCHEDULED_TRIP_KEY), DAY_PARTS)
    )
    current_trips.create()

    def process_batch(trips: DataFrame, batch_id: int) -> None:
        scheduled_trips = having(
            with_service_day(repartition_small_trips(trips)), *SCHEDULED_TRIP_KEY
        )
        recorded_trips = journal.record(
            scheduled_trips.withColumn("day_part", partition_key), batch_id
        )
        if partitions := [
            part for (part,) in recorded_trips.select("day_part").distinct().collect()
        ]:
            days = sorted({part.partition("_")[0] for part in partitions})
            latest_trips = latest_versions(
                journal.read_days(days).filter(F.col("day_part").isin(*partitions))
            )
            current_trips.replace(
                with_month(latest_trips).withColumn("day_part", partition_key)
            )

    trips = Dataset(spark, data_dir).stream("trips", files_per_batch)
    trip_stream = exclude_routes(trips, rules.EXCLUDED_TRIP_ROUTES, keep_null=False)
    run_stream(
        trip_stream.writeStream.foreachBatch(process_batch),
        warehouse,
        current_trips,
        poll_seconds,
    )

    is_completed = clean_reason("reason").isNull()
    return (
        current_trips.read()
        .groupBy(*ROUTE_DAY)
        .agg(
            F.count("*").alias("scheduled_trips"),
            F.count_if(is_completed).alias("run_trips"),
            F.count_if(~is_completed).alias("lost_trips"),
            F.sum(F.col("versions") - 1).alias("superseded_rows"),
        )
    )
