"""Joins to allocations too large to broadcast return the same rows and shuffle trips only once."""

import re
from pathlib import Path

import pytest

from routeledger.catalog import JOBS
from routeledger.operators.prepare import prepare_trips
from routeledger.schemas import TRIP_COLUMNS
from routeledger.sources.dataset import Dataset
from tests.example import EXAMPLE_TABLES
from tests.support import (
    assert_matches_spec,
    connect_duckdb,
    get_physical_plan,
    trip,
    write_tables,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
TRIP_LEVEL_COLUMNS = {*TRIP_COLUMNS, "duty_block"}


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write a route whose duties span many blocks and have duplicate, single or no allocations."""
    duties = [
        *map(str, range(400)),
        " 64 ",
        "063",
        "999999999",
        "-1",
        "резерв",
        "",
        None,
    ]
    duty_lists = [
        None,
        duties[:200:3],
        duties[:260:2],
        duties[400:],
        *[duties[:5]] * 3000,
    ]
    allocations = [
        (
            src_order,
            "10",
            "2025-04-01",
            duty_list,
            f"Колонна № {src_order}",
            ["Горская", None][src_order % 2],
        )
        for src_order, duty_list in enumerate(duty_lists)
    ]
    trips = [
        trip(route, day, duty=duty)
        for route in ("10", "20", None)
        for day in ("01.04.2025", "02.04.2025")
        for duty in duties
    ]
    tables = EXAMPLE_TABLES | {"trips": trips * 2, "route_allocations": allocations}
    return write_tables(tmp_path_factory.mktemp("busy"), **tables)


def get_allocations_size_bytes(data_dir):
    return sum(
        file.stat().st_size
        for file in Path(data_dir).glob("route_allocations.parquet/*")
    )


def get_trip_shuffle_columns(df):
    """Return the input columns of each trip-level shuffle in the physical plan."""
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", get_physical_plan(df)
    )
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in exchange_inputs
        if "planned_start" in columns
    ]


def test_allocation_join_shuffles_trips_once(spark, set_conf, busy_dir):
    set_conf({BROADCAST_THRESHOLD_KEY: "-1"})
    allocated_df = JOBS["trips_with_allocation"](spark, busy_dir)
    assert get_trip_shuffle_columns(allocated_df) == [TRIP_LEVEL_COLUMNS]
    assert (
        assert_matches_spec(
            allocated_df, "trips_with_allocation", connect_duckdb(busy_dir)
        )
        > 0
    )


def test_allocations_that_fit_only_while_compressed_are_not_broadcast(
    spark, set_conf, busy_dir
):
    set_conf({BROADCAST_THRESHOLD_KEY: str(3 * get_allocations_size_bytes(busy_dir))})
    assert "Broadcast" not in get_physical_plan(
        JOBS["trips_with_allocation"](spark, busy_dir)
    )


@pytest.mark.parametrize("sheets_fit", [False, True])
def test_prepare_trips_shuffles_once_before_enrichment(
    spark, set_conf, busy_dir, sheets_fit
):
    set_conf(
        {
            BROADCAST_THRESHOLD_KEY: str(
                get_allocations_size_bytes(busy_dir) if sheets_fit else -1
            )
        }
    )
    dataset = Dataset(spark, busy_dir)
    prepared_df = prepare_trips(
        dataset["trips"], *dataset.route_sheets, dataset["route_allocations"]
    )
    assert get_trip_shuffle_columns(prepared_df) == [TRIP_LEVEL_COLUMNS]
    assert ("Broadcast" in get_physical_plan(prepared_df)) == sheets_fit


def test_reported_sites_filter_shuffles_trips_once(spark, set_conf, busy_dir):
    set_conf({BROADCAST_THRESHOLD_KEY: "-1"})
    reported_df = JOBS["trips_at_reported_sites"](spark, busy_dir)
    assert get_trip_shuffle_columns(reported_df) == [TRIP_LEVEL_COLUMNS]
    assert (
        assert_matches_spec(
            reported_df, "trips_at_reported_sites", connect_duckdb(busy_dir)
        )
        > 0
    )


def test_loss_by_weekday_and_hour_shuffles_trips_once(spark, set_conf, awkward_dir):
    set_conf({BROADCAST_THRESHOLD_KEY: "-1", "spark.sql.files.openCostInBytes": "0"})
    losses_df = JOBS["loss_by_weekday_and_hour"](spark, awkward_dir)
    assert get_trip_shuffle_columns(losses_df) == [TRIP_LEVEL_COLUMNS]
    assert (
        assert_matches_spec(
            losses_df, "loss_by_weekday_and_hour", connect_duckdb(awkward_dir)
        )
        > 0
    )
