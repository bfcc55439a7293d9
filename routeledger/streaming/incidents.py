"""Streaming jobs that update the damage tables as incidents, prices and acts arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger.functions import total
from routeledger.operators.filters import having
from routeledger.operators.incidents import (
    ACTS,
    FORECASTS,
    IncidentLog,
    attribute_incidents,
    impute_damage,
    price_summary,
    join_prices,
    active_entries,
)
from routeledger.operators.ordering import first_per_key, union_levels
from routeledger.plans.inputs import union_incident_logs
from routeledger.plans.journal import Journal
from routeledger.plans.warehouse import DAMAGE_TOTAL_TYPE, Warehouse
from routeledger.schemas import INPUT_SCHEMAS, PRICE_TYPE, cast_decimals_to_double
from routeledger.session import materialize, run_concurrently
from routeledger.sources.dataset import Dataset
from routeledger.streaming.upkeep import run_stream
from routeledger.streaming.waiting import StreamJoinBuffer

PRICED_INCIDENT_SCHEMA = {
    "id": "bigint",
    "date_event": "date",
    "route": "string",
    "flight_price": PRICE_TYPE,
    "damage": DAMAGE_TOTAL_TYPE,
}
DAMAGE_TOTALS_SCHEMA = {
    "site": "string",
    "category": "string",
    "forecast_count": "bigint",
    "forecast_damage": DAMAGE_TOTAL_TYPE,
    "confirmed_count": "bigint",
    "confirmed_damage": DAMAGE_TOTAL_TYPE,
}


def join_new_incident_prices(
    incidents_df: DataFrame, prices_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the incident-price matches new in `batch_id`. Both inputs need a `batch` column.

    Adaptive query execution handles the skew from ids with very many prices.
    """

    def filter_by_batch(df: DataFrame, comparison: str) -> DataFrame:
        return df.filter(f"batch {comparison} {batch_id}").drop("batch")

    new_incident_matches_df = join_prices(
        filter_by_batch(incidents_df, "="), filter_by_batch(prices_df, "<="), FORECASTS
    )
    new_price_matches_df = join_prices(
        filter_by_batch(incidents_df, "<"), filter_by_batch(prices_df, "="), FORECASTS
    )
    return new_incident_matches_df.unionByName(new_price_matches_df)


def stream_priced_incidents(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Join forecast incidents to their prices, regardless of arrival order, and impute damage.

    Each side is stored in a `StreamJoinBuffer`, and a batch reads only the buckets for its ids.
    A match is written under the batch in which the later of its two rows arrived. Replays are
    idempotent because a batch overwrites its own output with the same matches.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, store_dir)
    journal = Journal(
        warehouse, "live_priced_incidents", PRICED_INCIDENT_SCHEMA, day="date_event"
    )
    join_keys = {FORECASTS.table: "id", FORECASTS.price_table: FORECASTS.price_key}
    buffers = {
        key: StreamJoinBuffer(warehouse, f"waiting_{name}", INPUT_SCHEMAS[name], key)
        for name, key in join_keys.items()
    }

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        writes = (
            partial(buffer.record, having(batch_df, key), batch_id)
            for key, buffer in buffers.items()
        )
        id_ranges = [
            id_range
            for buffer_ranges in run_concurrently(spark, *writes)
            for id_range in buffer_ranges
        ]
        matched_df = join_new_incident_prices(
            *(buffer.within(id_ranges) for buffer in buffers.values()), batch_id
        )
        journal.write(impute_damage(matched_df, dataset["event_codes"]), batch_id)

    stream_df = union_levels(
        *(dataset.stream(name, files_per_batch) for name in join_keys)
    )
    run_stream(
        stream_df.writeStream.foreachBatch(join_batch), warehouse, journal, poll_seconds
    )
    return cast_decimals_to_double(
        journal.read_months(journal.months()).select(*PRICED_INCIDENT_SCHEMA)
    )


def stream_damage_totals(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain monthly forecast and confirmed damage totals per site and category.

    Prices are aggregated per entry once at startup, so each entry is one row and no ids are kept
    in state. State holds one row per total, and acts are counted no matter how late they arrive.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, store_dir)

    def read_priced_stream(log: IncidentLog) -> DataFrame:
        active_df = active_entries(dataset.stream(log.table, files_per_batch), log)
        return active_df.join(
            materialize(price_summary(dataset[log.price_table], log), "prices"), "id"
        )

    entries_df = attribute_incidents(
        union_incident_logs(read_priced_stream),
        dataset["column_sites"],
        dataset["event_codes"],
    )
    is_forecast = F.col("kind") == FORECASTS.kind
    is_act = F.col("kind") == ACTS.kind
    group_keys = ["month", "site", "category"]
    totals_df = (
        having(entries_df, "site")
        .withColumn("month", F.trunc("date_event", "month"))
        .groupBy(*group_keys)
        .agg(
            F.count_if(is_forecast).alias("forecast_count"),
            total("damage", is_forecast).alias("forecast_damage"),
            F.count_if(is_act).alias("confirmed_count"),
            total("damage", is_act).alias("confirmed_damage"),
        )
    )

    journal = Journal(
        warehouse,
        "damage_changes",
        {"month": "date", **DAMAGE_TOTALS_SCHEMA},
        day="month",
    )
    table = warehouse.by_month("live_damage_totals", DAMAGE_TOTALS_SCHEMA)
    table.create()

    def upsert(updates_df: DataFrame, batch_id: int) -> None:
        if months := journal.append(updates_df, batch_id):
            table.replace(
                first_per_key(
                    journal.read_days(months), group_keys, [F.desc("batch_id")]
                )
            )

    writer = totals_df.writeStream.outputMode("update")
    run_stream(writer.foreachBatch(upsert), warehouse, table, poll_seconds)
    return cast_decimals_to_double(table.read())
