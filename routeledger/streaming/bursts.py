"""Alerts for incident bursts, detected by sessionizing each route's incidents."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeledger.functions import total
from routeledger.operators.filters import having
from routeledger.operators.incidents import FORECASTS
from routeledger.plans.journal import Journal
from routeledger.plans.warehouse import DAMAGE_TOTAL_TYPE, Warehouse, with_month
from routeledger.schemas import cast_decimals_to_double
from routeledger.sources.dataset import Dataset
from routeledger.streaming.upkeep import run_stream

# Session gap: consecutive incidents recorded within this many minutes belong to the same burst.
BURST_GAP_MINUTES = 120

BURST_SCHEMA = {
    "route": "string",
    "first_recorded_at": "timestamp_ntz",
    "last_recorded_at": "timestamp_ntz",
    "incident_count": "bigint",
    "entered_damage": DAMAGE_TOTAL_TYPE,
}


def _burst_gap_interval() -> Column:
    return F.expr(f"INTERVAL {BURST_GAP_MINUTES} MINUTES")


def aggregate_partial_bursts(incidents_df: DataFrame) -> DataFrame:
    """Pre-aggregate incidents by route into time buckets too short to contain two bursts.

    This yields at most 12 rows per route and day, regardless of incident volume.
    """
    time_bucket = F.floor(
        (F.hour("recorded_at") * 60 + F.minute("recorded_at")) / BURST_GAP_MINUTES
    )
    return incidents_df.groupBy(
        "route", F.col("recorded_at").cast("date").alias("day"), time_bucket
    ).agg(
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"),
        F.count("*").alias("incident_count"),
        total("potential_damage").alias("entered_damage"),
    )


def merge_partial_bursts(partial_bursts_df: DataFrame) -> DataFrame:
    """Merge each route's partial bursts that overlap or are within the session gap."""
    route_window = Window.partitionBy("route").orderBy("first_recorded_at")
    previous_max_end = F.max("last_recorded_at").over(
        route_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_bursts_df.withColumn(
            "opens_burst",
            F.col("first_recorded_at") > previous_max_end + _burst_gap_interval(),
        )
        .withColumn("burst_no", F.count_if("opens_burst").over(route_window))
        .groupBy("route", "burst_no")
        .agg(
            F.min("first_recorded_at").alias("first_recorded_at"),
            F.max("last_recorded_at").alias("last_recorded_at"),
            F.sum("incident_count").alias("incident_count"),
            F.sum("entered_damage").alias("entered_damage"),
        )
    )


def _get_bursts_ending_in(journal: Journal, months: list[str]) -> DataFrame:
    """Return bursts ending in the journal's latest `months`, looking back to each burst's start."""
    journal_months = journal.months()
    start = journal_months.index(months[0])
    while True:
        bursts_df = with_month(
            merge_partial_bursts(journal.read_months(journal_months[start:])),
            "last_recorded_at",
        )
        bursts_df = bursts_df.filter(F.col("report_month").isin(*months))
        lookback_cutoff = (
            F.lit(journal_months[start]).cast("timestamp_ntz") + _burst_gap_interval()
        )
        if (
            start == 0
            or bursts_df.filter(F.col("first_recorded_at") <= lookback_cutoff).isEmpty()
        ):
            return bursts_df
        start -= 1


def stream_incident_bursts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    least_incidents: int = 3,
) -> DataFrame:
    """Maintain a table of bursts with at least `least_incidents` incidents.

    Late rows can extend or merge bursts. Alerts are partitioned by end month. A new row cannot
    affect a burst that ended before the preceding day, so earlier partitions are not rewritten.
    """
    warehouse = Warehouse(spark, store_dir)
    journal = Journal(
        warehouse, "burst_pieces", {**BURST_SCHEMA, "day": "date"}, day="day"
    )
    alerts = warehouse.by_month("incident_bursts", BURST_SCHEMA)
    alerts.create()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if affected_days := journal.append(
            aggregate_partial_bursts(batch_df), batch_id
        ):
            previous_day = date.fromordinal(
                max(date.fromisoformat(affected_days[0]).toordinal() - 1, 1)
            )
            months = [
                month
                for month in journal.months()
                if month >= previous_day.isoformat()[:7]
            ]
            bursts_df = _get_bursts_ending_in(journal, months)
            alerts.replace(
                bursts_df.filter(F.col("incident_count") >= least_incidents), months
            )

    incidents_df = Dataset(spark, data_dir).stream(FORECASTS.table, files_per_batch)
    valid_df = having(incidents_df, "route", "recorded_at").filter(
        ~FORECASTS.cancelled()
    )
    projected_df = valid_df.select("route", "recorded_at", "potential_damage")
    run_stream(
        projected_df.writeStream.foreachBatch(process_batch),
        warehouse,
        alerts,
        poll_seconds,
    )
    return cast_decimals_to_double(alerts.read().select(*BURST_SCHEMA))
