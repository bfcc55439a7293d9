"""Tests that a large trip history is written to date partitions without a shuffle."""

from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from routeledger.catalog import JOBS
from tests.example import EXAMPLE_TABLES
from tests.support import (
    append_rows,
    assert_matches_spec,
    list_data_files,
    connect_duckdb,
    write_tables,
)

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
ONE_TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "4096",
    "spark.sql.files.openCostInBytes": "4096",
}


def test_merged_trips_are_neither_shuffled_nor_sorted(
    spark, set_conf, tmp_path, store_dir
):
    data_dir = write_tables(tmp_path / "data", **EXAMPLE_TABLES)
    for _ in range(5):
        append_rows(data_dir, "trips", EXAMPLE_TABLES["trips"])
    set_conf(ONE_TASK_PER_FILE_CONF)
    original_parquet = DataFrameWriter.parquet
    captured_confs = []

    def parquet_spy(writer, path, **options):
        if "/trips/" in path:
            captured_confs.append(
                (
                    writer._spark.conf.get(MAX_FILE_WRITERS_KEY),
                    spark.conf.get(MAX_FILE_WRITERS_KEY),
                )
            )
        original_parquet(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", parquet_spy):
        merged_df = JOBS["merge_exports_into_trips"](spark, data_dir, store_dir)
    assert len(list_data_files(f"{store_dir}/trips", "service_date=2025-04-01")) == 6
    assert captured_confs == [("128", "0")]
    assert (
        assert_matches_spec(
            merged_df, "merge_exports_into_trips", connect_duckdb(data_dir)
        )
        == 66
    )
