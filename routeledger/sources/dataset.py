"""Access to input tables, each stored as a Parquet file or directory named `<name>.parquet`."""

from collections.abc import Iterable
from functools import partial, reduce
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger.periods import find_period_columns
from routeledger.schemas import INPUT_SCHEMAS, TARIFF_TYPE, require_schema
from routeledger.session import run_concurrently
from routeledger.sources.store import row_hash

ROUTE_SHEETS = ("route_distances", "route_capacity", "route_tariffs")


def is_one_of(expression: str, values: Iterable[str]) -> Column:
    """Build an IN predicate for many strings, avoiding the per-value JVM calls of `isin`."""
    literals = (
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )
    return F.expr(
        f"{expression} IN ({in_list})" if (in_list := ", ".join(literals)) else "false"
    )


def _validate_input(name: str, df: DataFrame) -> DataFrame:
    schema = dict(INPUT_SCHEMAS[name])
    if name == "route_tariffs":
        schema |= dict.fromkeys(find_period_columns(df.columns).values(), TARIFF_TYPE)
    return require_schema(df, schema, name)


class Dataset:
    """A directory of input tables, each validated against its schema on first access.

    `stand_ins` holds the names of overridden tables, and `origins` the sources of the overrides.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.origins: frozenset[str] = frozenset()
        self.stand_ins: frozenset[str] = frozenset()
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = _validate_input(name, self._scan(name))
        return self._tables[name]

    def replacing(self, *origins: str, **overrides: DataFrame) -> "Dataset":
        """Return a copy of this dataset with the given tables overridden."""
        dataset = Dataset(self.spark, self.data_dir)
        dataset.origins = self.origins.union(origins)
        dataset.stand_ins = self.stand_ins.union(overrides)
        dataset._tables = self._tables | {
            name: _validate_input(name, df) for name, df in overrides.items()
        }
        return dataset

    def check(self, *names: str) -> None:
        """Validate the tables up front to fail fast on a missing table or schema mismatch."""
        unloaded_names = (name for name in names if name not in self._tables)
        run_concurrently(
            self.spark, *(partial(self.__getitem__, name) for name in unloaded_names)
        )

    @property
    def route_sheets(self) -> list[DataFrame]:
        """The distance, capacity and tariff tables, in the order the operators expect."""
        self.check(*ROUTE_SHEETS)
        return [self[name] for name in ROUTE_SHEETS]

    def files(self, name: str) -> DataFrame:
        """List each `file` of a table with its `size` and `modified` time, without reading it.

        Files added after the table was first accessed are not part of it and are excluded.
        """
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(f"{self.data_dir}/{name}.parquet").selectExpr(
            f"'{name}' AS table",
            "_metadata.file_path AS file",
            "length AS size",
            "unix_millis(modificationTime) AS modified",
        )
        input_paths = (urlsplit(uri).path for uri in self[name].inputFiles())
        return files_df.filter(
            is_one_of("regexp_replace(file, '^[^/]*(//[^/]*)?', '')", input_paths)
        )

    def version(self, *names: str) -> int | None:
        """Return a fingerprint that changes when these tables' files are added, removed or modified.

        Reads only file metadata. Returns None if any table is overridden, as it then has no files.
        """
        if not self.stand_ins.isdisjoint(names):
            return None
        self.check(*names)
        listings = run_concurrently(
            self.spark, *(partial(self.files, name) for name in names)
        )
        files_df = reduce(DataFrame.union, listings)
        return int(files_df.agg(F.sum(row_hash(files_df.columns))).first()[0] or 0)

    def with_file(self, name: str) -> DataFrame:
        """Return the table with a source `file` column. Filtering on it prunes the other files."""
        return self[name].select("*", F.col("_metadata.file_path").alias("file"))

    def with_extra(self, name: str, **column_types: str) -> DataFrame:
        """Read the table with extra job-specific columns, validated against the given types."""
        return require_schema(
            self._scan(name), {**INPUT_SCHEMAS[name], **column_types}, name
        )

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read the table as a stream that processes each file added to its directory once."""
        static_df = self._scan(name)
        reader = self.spark.readStream.schema(
            static_df.select(*_validate_input(name, static_df).columns).schema
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # The streaming file source rejects a single-file path but accepts a glob that matches it.
        return _validate_input(
            name, reader.parquet(f"{self.data_dir}/{{{name}.parquet}}")
        )

    def _scan(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")
