"""Tests for JDBC snapshots. Derby is embedded in the Spark process, so no server is started."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from routeledger.operators.filters import filter_by_months
from routeledger.plans.snapshot import (
    DATABASE_TABLES,
    control_figures,
    snapshot_database,
)
from routeledger.plans.warehouse import Warehouse
from routeledger.schemas import INPUT_SCHEMAS
from routeledger.sources.dataset import Dataset
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def url(spark, awkward_dir):
    jdbc_url = f"jdbc:derby:memory:{Path(awkward_dir).name}"
    for table_name in DATABASE_TABLES:
        df = Dataset(spark, awkward_dir)[table_name]
        if "duties" in df.columns:
            df = df.withColumn("duties", F.to_json("duties"))
        df.write.jdbc(f"{jdbc_url};create=true", table_name)
    return jdbc_url


def test_snapshots_match_source_and_survive_failed_runs(
    spark, awkward_dir, url, store_dir
):
    control_totals = collect_sorted_rows(
        snapshot_database(spark, url, store_dir, connections=3)
    )
    with pytest.raises(Exception, match="not found"):
        snapshot_database(spark, "jdbc:derby:memory:absent", store_dir)
    with pytest.raises(Exception, match="ABSENT"):
        snapshot_database(spark, url, store_dir, source_names={"act_prices": "absent"})

    source = Dataset(spark, awkward_dir)
    snapshots = Warehouse(spark, store_dir).snapshots("database", **INPUT_SCHEMAS)
    for table_name in DATABASE_TABLES:
        assert collect_sorted_rows(snapshots.read(table_name)) == collect_sorted_rows(
            source[table_name]
        )
        table_totals = [row for row in control_totals if row[0] == table_name]
        assert table_totals == collect_sorted_rows(
            control_figures(table_name, source[table_name])
        )
