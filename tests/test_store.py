"""Tests for overwrite semantics and write failure handling in stored tables and report files."""

import csv
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from routeledger.schemas import SchemaError, to_ddl
from routeledger.session import scratch_dir
from routeledger.sources.dataset import Dataset
from routeledger.sources.folders import Folder
from routeledger.sources.report_files import LINE_NUMBER, export_report, read_report
from routeledger.sources.store import PartitionedTable, Snapshots, store_table
from tests.support import list_data_files, collect_sorted_rows

SCHEMA = {"month": "string", "scope": "string", "value": "string"}
INITIAL_ROWS = [("04", "a", "old"), ("04", "b", "old"), ("05", "a", "old")]


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), to_ddl(SCHEMA))


@pytest.fixture
def table(spark, store_dir, frame):
    partitioned_table = PartitionedTable(
        spark, store_dir, SCHEMA, ["month", "scope"], unit="month"
    )
    assert partitioned_table.replace(frame(*INITIAL_ROWS)) == ["04", "05"]
    return partitioned_table


def with_failing_column(df):
    return df.withColumn(
        "value", F.raise_error(F.lit("lost on purpose")).cast("string")
    )


def test_replace_overwrites_whole_partition_without_rewriting_others(
    table, frame, store_dir
):
    may_files = list_data_files(store_dir, "month=05")
    assert table.replace(frame(("04", "a", "new"))) == ["04"]
    assert collect_sorted_rows(table.read()) == [("04", "a", "new"), ("05", "a", "old")]
    assert list_data_files(store_dir, "month=05") == may_files


def test_replace_clears_covered_partition_with_no_new_rows(table, frame):
    assert table.replace(frame(), covering=["04"]) == []
    assert collect_sorted_rows(table.read()) == [("05", "a", "old")]


def test_failed_write_preserves_existing_rows(table, frame):
    with pytest.raises(Exception, match="lost on purpose"):
        table.replace(with_failing_column(frame(*INITIAL_ROWS)), covering=["04", "05"])
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS


def test_replace_preserves_unrelated_files(table, frame, store_dir):
    unrelated_file = Path(store_dir, "_note.txt")
    unrelated_file.write_text("keep")
    table.replace(frame(*INITIAL_ROWS), covering=["04", "05"])
    assert unrelated_file.read_text() == "keep"


def test_externally_written_table_is_not_overwritten(spark, store_dir, frame):
    frame(*INITIAL_ROWS).write.partitionBy("month").parquet(store_dir)
    external_table = PartitionedTable(spark, store_dir, SCHEMA, ["month"], unit="month")
    with pytest.raises(FileExistsError):
        external_table.replace(frame(("04", "a", "new")))
    stored_df = spark.read.schema(to_ddl(SCHEMA)).parquet(store_dir)
    assert collect_sorted_rows(stored_df, *SCHEMA) == INITIAL_ROWS


def test_snapshot_write_is_atomic_across_tables(spark, store_dir, frame):
    snapshots = Snapshots(spark, store_dir, {"first": SCHEMA, "second": SCHEMA})
    assert not snapshots.exists()
    snapshots.write(first=frame(*INITIAL_ROWS), second=frame(*INITIAL_ROWS))
    with pytest.raises(Exception, match="lost on purpose"):
        snapshots.write(first=frame(), second=with_failing_column(frame(*INITIAL_ROWS)))
    assert collect_sorted_rows(snapshots.read("first")) == INITIAL_ROWS

    snapshots.write(
        first=snapshots.read("first").filter("month = '05'"), second=frame()
    )
    assert collect_sorted_rows(snapshots.read("first")) == [("05", "a", "old")]
    assert collect_sorted_rows(snapshots.read("second")) == []


def test_report_text_round_trips(spark, store_dir, frame):
    values = [
        None,
        "",
        " 44 ",
        '"',
        "a;b",
        "x\r\ny",
        "\\",
        "Итог по колонне",
        "я" * 5000,
    ]
    df = frame(*(("m", "a", value) for value in values))
    export_report(df, store_dir, ["month", "scope"], ["value"], {"value": "Маршрут"})
    lines = read_report(spark, store_dir).select(
        F.col(LINE_NUMBER).cast("int"), "Маршрут"
    )
    assert collect_sorted_rows(lines) == list(
        enumerate([None, *sorted(values[1:])], start=1)
    )


def test_report_is_single_file_even_above_spreadsheet_row_limit(spark, store_dir):
    df = spark.range(1_100_000).withColumn("month", F.lit("m"))
    export_report(df, store_dir, ["month"], [F.desc("id")], {"id": "Value"})
    (file,) = Path(store_dir).rglob("*.csv")
    assert file.read_text("utf-8").endswith("\n1099999;1\n1100000;0\n")


def test_write_lists_only_its_own_directory(table, frame, monkeypatch):
    visited_paths, original_truediv, (previous_write_dir, *_) = (
        [],
        Folder.__truediv__,
        table.folders()["05"].split("/"),
    )
    monkeypatch.setattr(
        Folder,
        "__truediv__",
        lambda *args: visited_paths.append(args[1]) or original_truediv(*args),
    )
    table.replace(frame(("04", "a", "new")))
    assert visited_paths and not any(
        previous_write_dir in name or "month=05" in name for name in visited_paths
    )
    assert collect_sorted_rows(table.read()) == [("04", "a", "new"), ("05", "a", "old")]


def test_single_month_read_lists_only_that_partition(spark, store_dir):
    df = spark.range(0, 30, 1, 1).selectExpr("id AS month", "1")
    table = store_table(df, store_dir, ["month"])
    metrics = getattr(spark._jvm, "org.apache.spark.metrics.source.HiveCatalogMetrics")
    files_discovered_before = metrics.METRIC_FILES_DISCOVERED().getCount()
    assert collect_sorted_rows(table.read(["7", "absent"])) == [(7, 1)]
    assert metrics.METRIC_FILES_DISCOVERED().getCount() == files_discovered_before + 1


def test_readers_see_consistent_snapshot_during_writes(table, frame):
    def overwrite_repeatedly():
        for version in range(6):
            table.replace(
                frame(
                    *((month, scope, str(version)) for month, scope, _ in INITIAL_ROWS)
                )
            )

    initial_df = table.read()
    with ThreadPoolExecutor(max_workers=1) as pool:
        write_future = pool.submit(overwrite_repeatedly)
        while not write_future.done():
            values = collect_sorted_rows(table.read(), "value")
            assert values == values[:1] * len(INITIAL_ROWS)
    write_future.result()
    assert collect_sorted_rows(initial_df) == INITIAL_ROWS


def test_uncommitted_write_is_ignored(table, frame):
    with pytest.raises(ZeroDivisionError):
        table.replace(frame(("04", "a", "new")), notes=lambda _: 1 / 0)
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS

    table.replace(frame(), covering=["05"])
    assert sorted(Path(path).name for path in table.superseded()) == [
        "month=04",
        "month=05",
    ]
    assert not any(table.folders()["04"] in path for path in table.superseded())


def test_partition_metadata_stays_in_sync_with_data_across_many_commits(table, frame):
    for version in range(300):
        table.annotate({"04": version, "05": [version]})
    assert (
        table.notes() == {"04": 299, "05": [299]}
        and collect_sorted_rows(table.read()) == INITIAL_ROWS
    )
    table.replace(
        frame(), covering=["04", "06"], notes=lambda partitions: {"06": partitions}
    )
    assert table.notes() == {"05": [299], "06": ["04", "06"]}
    assert (table.units(), table.values()) == (["05", "06"], ["05"])


def test_externally_written_report_files_are_not_overwritten(store_dir, frame):
    frame(*INITIAL_ROWS).write.partitionBy("month").csv(store_dir)
    with pytest.raises(FileExistsError):
        export_report(
            frame(*INITIAL_ROWS), store_dir, ["month"], ["value"], {"value": "Value"}
        )


def test_lines_per_file_splits_report_and_preserves_order(spark, store_dir, frame):
    values = [f"{i:03d}" for i in range(95)]
    df = frame(*(("m", "a", value) for value in reversed(values)))
    export_report(
        df, store_dir, ["month"], ["value"], {"value": "Value"}, lines_per_file=10
    )

    paths = Path(store_dir).rglob("*.csv")
    files = [
        list(csv.reader(p.read_text("utf-8").splitlines(), delimiter=";"))[1:]
        for p in paths
    ]
    lines = [
        line
        for file in sorted(files, key=lambda file: int(file[0][0]))
        for line in file
    ]
    assert max(map(len, files)) == 10
    assert lines == [
        [str(line_number), value] for line_number, value in enumerate(values, start=1)
    ]


def test_schema_validation_reports_all_mismatches(spark, tmp_path):
    invalid_df = spark.sql("SELECT 1L AS src_order, 44 AS route")
    invalid_df.write.parquet(f"{tmp_path}/route_capacity.parquet")
    with pytest.raises(
        SchemaError, match="route is int, not string; capacity is missing"
    ):
        Dataset(spark, tmp_path).check("route_capacity")


def test_scratch_dir_is_under_checkpoint_dir(spark):
    scratch_path = scratch_dir(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path.startswith(checkpoint_dir)
    assert scratch_path != scratch_dir(spark, "test")
