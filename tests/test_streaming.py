"""Tests that streaming results match the batch SQL regardless of arrival order or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from routeledger import streaming
from routeledger.catalog import JOBS
from tests.awkward import generate_edge_case_tables
from tests.example import EXAMPLE_TABLES
from tests.support import (
    append_rows,
    assert_matches_spec,
    list_data_files,
    connect_duckdb,
    make_export_file,
    collect_sorted_rows,
    stopping_at,
    trip,
    write_tables,
)

# Maps each streaming job to its source tables and sink table.
STREAMS = {
    "stream_daily_exports": (["inbox_files"], "exported_trips"),
    "stream_plan_fact": (["trips"], "live_plan_fact"),
    "stream_route_completion": (["trips"], "live_completion"),
    "stream_trip_corrections": (["trips"], "current_trips"),
    "stream_priced_incidents": (
        ["forecast_incidents", "forecast_prices"],
        "live_priced_incidents",
    ),
    "stream_damage_totals": (
        ["forecast_incidents", "confirmed_acts"],
        "live_damage_totals",
    ),
    "stream_incident_bursts": (["forecast_incidents"], "incident_bursts"),
}


@pytest.fixture(scope="module")
def replays(start_cases, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_two_batches_with_replay(name):
        source_tables, sink_table = STREAMS[name]
        tables = generate_edge_case_tables()
        for table in source_tables:
            random.Random(7).shuffle(tables[table])
        first_batch = {table: tables[table][::2] for table in source_tables}
        data_dir = write_tables(root / name, **tables | first_batch)
        store_dir = f"{root}/{name}-store"
        assert_matches_spec(
            JOBS[name](spark, data_dir, store_dir), name, connect_duckdb(data_dir)
        )

        for table in source_tables:
            append_rows(data_dir, table, tables[table][1::2])
        with stopping_at(f"{store_dir}/{sink_table}", after_writing=True):
            JOBS[name](spark, data_dir, store_dir)
        return assert_matches_spec(
            JOBS[name](spark, data_dir, store_dir), name, connect_duckdb(data_dir)
        )

    return start_cases(
        "test_shuffled_and_replayed_rows_give_the_batch_result",
        run_two_batches_with_replay,
    )


@pytest.mark.parametrize("name", STREAMS)
def test_shuffled_and_replayed_rows_give_the_batch_result(replays, name):
    rows_compared = replays[(name,)].result()
    assert rows_compared > 0


def test_completed_trip_counts_earlier_losses_and_rewrites_only_its_partition(
    spark, tmp_path, store_dir
):
    trips = [trip(reason="Сход"), trip(reason="Сход"), trip(day="02.04.2025")]
    data_dir = write_tables(tmp_path / "data", **EXAMPLE_TABLES | {"trips": trips})
    unaffected_partition = f"{store_dir}/live_plan_fact", "service_date=2025-04-02"

    def run_and_collect_company_losses():
        report_df = streaming.stream_plan_fact(spark, data_dir, store_dir).filter(
            "scope = 'ALL'"
        )
        return [
            lost_trips
            for _, lost_trips in collect_sorted_rows(
                report_df, "service_date", "delta_trips"
            )
        ]

    assert run_and_collect_company_losses() == [0, 0]
    files_before = list_data_files(*unaffected_partition)
    append_rows(data_dir, "trips", [trip()])
    with stopping_at(f"{store_dir}/live_plan_fact"):
        run_and_collect_company_losses()
    assert run_and_collect_company_losses() == [2, 0]
    assert list_data_files(*unaffected_partition) == files_before


@pytest.mark.parametrize(
    "name", [name for name in STREAMS if STREAMS[name][0] == ["trips"]]
)
def test_preserves_date_in_julian_gregorian_gap(spark, tmp_path, name):
    overrides = {
        "trips": [trip(day="10.10.1582")],
        "route_distances": [(0, "10", "1500-01-01", 10, 12)],
        "route_allocations": [
            (0, "10", "1582-10-10", None, "Колонна № 1", "Витебский")
        ],
    }
    result_df = JOBS[name](spark, write_tables(tmp_path, **EXAMPLE_TABLES | overrides))
    assert set(collect_sorted_rows(result_df.selectExpr("string(service_date)"))) == {
        ("1582-10-10",)
    }


def test_late_row_rewrites_only_one_file_for_its_date(spark, tmp_path, store_dir):
    data_dir = write_tables(
        tmp_path / "data", trips=[trip(duty=str(duty)) for duty in range(60)]
    )
    streaming.stream_trip_corrections(spark, data_dir, store_dir)
    files_before = list_data_files(f"{store_dir}/current_trips")
    append_rows(
        data_dir, "trips", [trip(reason="Сход", exported_at="2025-07-09 06:00")]
    )
    current_df = streaming.stream_trip_corrections(spark, data_dir, store_dir)
    assert collect_sorted_rows(current_df, "run_trips", "lost_trips") == [(59, 1)]
    assert (
        len(list_data_files(f"{store_dir}/current_trips") - files_before)
        == 1
        < len(files_before)
    )


def test_late_prices_read_only_matching_id_buckets(spark, tmp_path, store_dir):
    late_ids = {-(2**63), 2**63 - 1}
    other_ids = range(0, 2_000_000, 100_000)
    incidents = [
        (incident_id, *EXAMPLE_TABLES["forecast_incidents"][0][1:])
        for incident_id in [*late_ids, *other_ids]
    ]
    data_dir = write_tables(tmp_path / "data", forecast_incidents=incidents)
    assert streaming.stream_priced_incidents(spark, data_dir, store_dir).isEmpty()

    state_files = Path(store_dir, "waiting_forecast_incidents").rglob("part-*")
    unrelated_files = [
        file
        for file in state_files
        if late_ids.isdisjoint(pq.read_table(file)["id"].to_pylist())
    ]
    for file in unrelated_files:
        file.write_bytes(b"damage made up for the test")
    append_rows(
        data_dir, "forecast_prices", [(incident_id, 100) for incident_id in late_ids]
    )
    priced_df = streaming.stream_priced_incidents(spark, data_dir, store_dir)
    assert len(unrelated_files) > 15 and collect_sorted_rows(
        priced_df, "id", "damage"
    ) == [(i, 1101) for i in sorted(late_ids)]


def test_export_with_same_timestamp_is_appended_and_stale_export_is_ignored(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path)
    for route, hour in [("replaced", 6), ("first", 8), ("stale", 7), ("second", 8)]:
        file = make_export_file(
            "2025-07-01", f"2025-07-02 0{hour}:00", f"1.7.2025;{route};;;;;;"
        )
        append_rows(data_dir, "inbox_files", [file])
    loaded_df = streaming.stream_daily_exports(spark, data_dir, files_per_batch=1)
    assert collect_sorted_rows(loaded_df, "route", "trip_count") == [
        ("first", 1),
        ("second", 1),
    ]


def test_skips_batch_with_no_valid_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, **EXAMPLE_TABLES | {"trips": [trip(day="н/д"), trip("557")]}
    )
    assert collect_sorted_rows(streaming.stream_plan_fact(spark, data_dir)) == []


def test_polling_stream_ingests_files_until_stopped(spark, tmp_path):
    data_dir = write_tables(tmp_path, trips=[trip(exported_at="2025-04-02 06:00")])
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(
            streaming.stream_trip_corrections, spark, data_dir, poll_seconds=1
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_rows(
                data_dir, "trips", [trip(reason="Сход", exported_at="2025-04-09 06:00")]
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_rows(
        future.result(), "run_trips", "lost_trips", "superseded_rows"
    ) == [(0, 1, 1)]


def test_late_row_merges_bursts_across_month_boundary(spark, tmp_path, store_dir):
    data_dir = write_tables(tmp_path / "data")

    def ingest_and_collect_bursts(*timestamps):
        rows = [
            (0, None, "44", None, None, None, None, None, 10, f"2025-{ts}")
            for ts in timestamps
        ]
        append_rows(data_dir, "forecast_incidents", rows)
        return collect_sorted_rows(
            streaming.stream_incident_bursts(spark, data_dir, store_dir).drop("route")
        )

    start = datetime(2025, 4, 30, 21)
    initial_end = datetime(2025, 4, 30, 23)
    timestamps = ["04-30 21:00", "04-30 23:00", "04-30 23:00", "05-01 03:00"]
    assert ingest_and_collect_bursts(*timestamps) == [(start, initial_end, 3, 30)]
    timestamps = [f"05-01 {hour:02d}:00" for hour in range(1, 24, 2) if hour != 3]
    assert ingest_and_collect_bursts(*timestamps) == [
        (start, datetime(2025, 5, 1, 23), 15, 150)
    ]
    timestamps = ["05-02 01:00", "05-02 03:00:00.000001"]
    assert ingest_and_collect_bursts(*timestamps) == [
        (start, datetime(2025, 5, 2, 1), 16, 160)
    ]
