"""Tests that large trip-allocation joins process a bounded number of rows per task."""

import pytest
from pyspark.sql import functions as F

from routeledger.catalog import JOBS
from routeledger.operators.filters import filter_trips_by_months
from routeledger.operators.prepare import prepare_trips
from routeledger.periods import parse_months
from routeledger.sources.dataset import Dataset
from tests.example import EXAMPLE_TABLES
from tests.support import (
    assert_matches_spec,
    connect_duckdb,
    get_physical_plan,
    trip,
    write_tables,
)

TRIPS = [
    trip(route, day, reason, duty=duty)
    for route in [None, *map(str, range(1, 50))]
    for day in ("01.04.2025", "01.05.2025")
    for reason in (None, "Сход")
    for duty in ("1", "2", "64", "резерв", None)
]


@pytest.fixture(autouse=True)
def small_tasks(set_conf, monkeypatch):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("routeledger.operators.joins.TASK_ROWS", 100)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("sized"), **EXAMPLE_TABLES | {"trips": TRIPS}
    )


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


def test_partition_count_scales_with_trip_count(spark, data_dir):
    allocated_trips = JOBS["trips_with_allocation"](spark, data_dir)
    sizes = get_partition_sizes(allocated_trips)
    assert len(sizes) == 10
    assert max(sizes) < 200
    assert (
        assert_matches_spec(
            allocated_trips, "trips_with_allocation", connect_duckdb(data_dir)
        )
        == 1000
    )


def test_skewed_duty_block_remains_splittable(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, **EXAMPLE_TABLES | {"trips": TRIPS + [trip()] * 101}
    )
    assert "REPARTITION_BY_NUM" not in "".join(
        line
        for line in get_physical_plan(
            JOBS["trips_with_allocation"](spark, data_dir)
        ).splitlines()
        if "duty_block" in line
    )


def test_single_month_reads_only_allocations_for_its_trip_dates(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    may_trips = filter_trips_by_months(dataset["trips"], parse_months("05_2025"))
    prepared = prepare_trips(
        may_trips, *dataset.route_sheets, dataset["route_allocations"]
    )
    assert get_physical_plan(prepared).count("EqualTo(alloc_date,2025-05-01)") == 2
