"""Tests for query plans at scale: growing tables are not broadcast and skewed keys are split."""

import re
from pathlib import Path

import pytest

from routeledger.catalog import JOBS
from routeledger.operators.damage import damage_calendar
from routeledger.operators.filters import filter_trips_by_months
from routeledger.operators.plan_fact import plan_fact_by_scope
from routeledger.operators.prepare import prepare_trips
from routeledger.periods import parse_months
from routeledger.plans.inputs import attributed_incidents
from routeledger.sources.dataset import Dataset
from routeledger.streaming.incidents import join_new_incident_prices
from routeledger.streaming.trips import filter_allocations_by_trip_dates
from routeledger.streaming.upkeep import run_stream
from tests.example import EXAMPLE_TABLES
from tests.support import (
    append_rows,
    assert_matches_spec,
    connect_duckdb,
    get_physical_plan,
    trip,
    write_tables,
)

# Treat every table as too large to broadcast or to process in a single task.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "4096",
    "spark.sql.files.openCostInBytes": "0",
}
# Treat a key with a few thousand rows as skewed, without forcing skew join optimization.
AGGRESSIVE_SKEW_JOIN_CONF = {
    **LARGE_DATA_CONF,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def count_skew_joins(df):
    df.toArrow()
    return len(re.findall(r"\(\d+\) SortMergeJoin\(skew=true\)", get_physical_plan(df)))


def load_prepared_trips(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    return prepare_trips(
        dataset["trips"], *dataset.route_sheets, dataset["route_allocations"]
    )


@pytest.mark.parametrize(
    "name",
    [
        "prepare_trips",
        "mileage_file_lines",
        "trip_distances_as_of",
        "incident_price_check",
        "fleet_column_scorecard",
        "damage_in_long_form",
        "estimate_missing_prices",
    ],
)
def test_large_data_plans_match_spec_without_broadcasts(
    spark, set_conf, awkward_dir, name
):
    set_conf(LARGE_DATA_CONF)
    result = JOBS[name](spark, awkward_dir)
    assert not re.search("Broadcast|Cartesian|Python|Arrow", get_physical_plan(result))
    assert_matches_spec(result, name, connect_duckdb(awkward_dir))


def test_skewed_trip_key_uses_skew_join(spark, set_conf, tmp_path):
    data_dir = write_tables(tmp_path, **EXAMPLE_TABLES)
    for _ in range(6):
        skewed_trips = [trip(reason=f"заявка {i}") for i in range(5000)]
        append_rows(
            data_dir, "trips", skewed_trips + [trip(route=str(i)) for i in range(500)]
        )
    set_conf(AGGRESSIVE_SKEW_JOIN_CONF)
    assert count_skew_joins(load_prepared_trips(spark, data_dir)) == 1


def test_skewed_incident_prices_use_skew_join(spark, set_conf, tmp_path):
    data_dir = write_tables(tmp_path, **EXAMPLE_TABLES)
    for _ in range(6):
        append_rows(data_dir, "forecast_prices", [(1, price) for price in range(5000)])
    set_conf(AGGRESSIVE_SKEW_JOIN_CONF)
    assert (
        count_skew_joins(JOBS["extract_priced_incidents"](spark, data_dir).distinct())
        == 1
    )


def test_skewed_streaming_incident_prices_use_skew_join(spark, set_conf, tmp_path):
    data_dir = write_tables(tmp_path, **EXAMPLE_TABLES)
    for _ in range(6):
        append_rows(data_dir, "forecast_prices", [(1, price) for price in range(5000)])
    set_conf(AGGRESSIVE_SKEW_JOIN_CONF)
    dataset = Dataset(spark, data_dir)
    incidents = dataset["forecast_incidents"].selectExpr("*", "0 AS batch")
    prices = dataset["forecast_prices"].selectExpr("*", "1 AS batch")
    assert count_skew_joins(join_new_incident_prices(incidents, prices, 1)) == 1


def test_batch_dates_are_pushed_down_to_allocation_scan(spark, tmp_path):
    dataset = Dataset(spark, write_tables(tmp_path, **EXAMPLE_TABLES))
    filtered_allocations = filter_allocations_by_trip_dates(
        dataset["trips"], dataset["route_allocations"]
    )
    assert "In(alloc_date, [2025-04-01,2025-04-02])" in get_physical_plan(
        filtered_allocations
    )


def test_small_lookups_are_broadcast_without_shuffling_trips(spark, sample_dir):
    plan = get_physical_plan(load_prepared_trips(spark, sample_dir))
    assert len(re.findall(r"\(\d+\) BroadcastHashJoin", plan)) == 5
    assert not re.search("SortMergeJoin|NestedLoop|vehicle_no|exported_at", plan)


def test_month_filters_are_pushed_down_to_scans(spark, sample_dir):
    trips = filter_trips_by_months(
        Dataset(spark, sample_dir)["trips"], parse_months("05_2025")
    )
    assert "StringEndsWith(service_date,5.2025)" in get_physical_plan(trips)
    incidents = JOBS["extract_priced_incidents"](spark, sample_dir, months="05_2025")
    assert (
        get_physical_plan(incidents).count("GreaterThanOrEqual(date_event,2025-05-01)")
        == 2
    )


def test_worst_routes_applies_window_group_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 5, Partial" in get_physical_plan(
        JOBS["worst_routes_per_column"](spark, sample_dir)
    )


def test_damage_report_scans_each_log_and_price_table_once(
    spark, tmp_path, record_plans
):
    recorded_plans = record_plans("routeledger.operators.damage")
    dataset = Dataset(spark, write_tables(tmp_path, **EXAMPLE_TABLES))
    daily_metrics = plan_fact_by_scope(load_prepared_trips(spark, str(tmp_path)))
    report = damage_calendar(attributed_incidents(dataset), daily_metrics)
    plans = "".join([*recorded_plans, get_physical_plan(report)])
    scanned_tables = re.findall(
        r"Location: .*/(\w+_(?:incidents|acts|prices))\.parquet", plans
    )
    assert sorted(scanned_tables) == [
        "act_prices",
        "confirmed_acts",
        "forecast_incidents",
        "forecast_prices",
    ]


def test_damage_stream_reads_prices_only_before_first_batch(
    spark, tmp_path, monkeypatch
):
    first_incident, *later_incidents = EXAMPLE_TABLES["forecast_incidents"]
    batch_dir = write_tables(tmp_path / "whole", **EXAMPLE_TABLES)
    stream_dir = write_tables(
        tmp_path / "arriving",
        **EXAMPLE_TABLES | {"forecast_incidents": [first_incident]},
    )
    append_rows(stream_dir, "forecast_incidents", later_incidents)

    def run_with_corrupt_prices(*args):
        for price_file in Path(stream_dir).glob("*_prices.parquet/*.parquet"):
            price_file.write_bytes(b"damage made up for the test")
        run_stream(*args)

    monkeypatch.setattr(
        "routeledger.streaming.incidents.run_stream", run_with_corrupt_prices
    )
    totals = JOBS["stream_damage_totals"](spark, stream_dir, files_per_batch=1)
    assert (
        assert_matches_spec(totals, "stream_damage_totals", connect_duckdb(batch_dir))
        > 0
    )
