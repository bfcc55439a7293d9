"""Append-only tables, written in batches, from which downstream tables can be rebuilt."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeledger.operators.filters import collect_distinct_days, filter_by_days
from routeledger.plans.warehouse import Warehouse, distinct_months, with_month
from routeledger.schemas import Schema, conform_to_schema, to_ddl
from routeledger.sources.folders import Folder


class BatchFolders:
    """A Parquet table partitioned by the string column `part` and by batch ID.

    Reads list only the requested partitions, so batches do not slow down as history grows.
    Files are sorted by `sort_by` to enable row group skipping on that column.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, schema: Schema, part: str, sort_by: str
    ):
        self.path = warehouse.path(name)
        self._spark = warehouse.spark
        self._folder = Folder.at(self._spark, self.path)
        self._schema = {**schema, part: "string", "batch_id": "bigint"}
        self._part = part
        self._sort_by = sort_by

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting matching partitions from any previous attempt."""
        batch_df = conform_to_schema(
            df.withColumn("batch_id", F.lit(batch_id)), self._schema
        )
        partition_columns = [self._part, "batch_id"]
        writer = batch_df.sortWithinPartitions(
            *partition_columns, self._sort_by
        ).write.partitionBy(*partition_columns)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def parts(self) -> list[str]:
        return sorted(
            name.partition("=")[2] for name in self._folder.names(f"{self._part}=")
        )

    def read(
        self, partition_values: Iterable[str | int], batch_id: int | None = None
    ) -> DataFrame:
        batch_suffix = "" if batch_id is None else f"/batch_id={batch_id}"
        subdirs = (f"{self._part}={value}{batch_suffix}" for value in partition_values)
        paths = [
            f"{self.path}/{subdir}"
            for subdir in subdirs
            if (self._folder / subdir).exists()
        ]
        reader = self._spark.read.schema(to_ddl(self._schema))
        return (reader.option("basePath", self.path) if paths else reader).parquet(
            *paths
        )


class Journal:
    """A log of all ingested records, partitioned by month and batch. The `day` column is never null."""

    def __init__(
        self, warehouse: Warehouse, name: str, schema: Schema, day: str = "service_date"
    ):
        self.name = name
        self._folders = BatchFolders(
            warehouse, name, schema, "report_month", sort_by=day
        )
        self._day = day

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting matching partitions from any previous attempt."""
        self._folders.write(with_month(df, self._day), batch_id)

    def record(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and read it back from storage."""
        self.write(df, batch_id)
        return self._folders.read(self.months(), batch_id)

    def append(self, df: DataFrame, batch_id: int) -> list[str]:
        """Write a batch and return its distinct dates."""
        return collect_distinct_days(self.record(df, batch_id), self._day)

    def months(self) -> list[str]:
        return self._folders.parts()

    def read_months(self, months: Iterable[str]) -> DataFrame:
        return self._folders.read(months)

    def read_days(self, days: Sequence[str]) -> DataFrame:
        return filter_by_days(self.read_months(distinct_months(days)), self._day, days)
