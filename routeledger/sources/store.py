"""Table storage built on immutable Parquet directories and atomic commits."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger.schemas import Schema, conform_to_schema, to_ddl
from routeledger.session import cluster_by, run_concurrently, write_unshuffled
from routeledger.sources.folders import Folder
from routeledger.sources.manifest import ManifestEntry, TableManifest

# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_WRITE_ID_COLUMN = "write_id"


def partition_value(partition_path: str) -> str:
    """Decode the partition value from the last segment of a partition path."""
    return unquote(partition_path.rpartition("=")[2])


def row_hash(columns: Iterable[str]) -> Column:
    """Hash the columns, including null positions, as a decimal that can be summed safely."""
    hash_args = ", ".join(f"`{name}` IS NULL, `{name}`" for name in columns)
    return F.expr(f"CAST(xxhash64({hash_args}) AS decimal(24,0))")


def find_changed_partitions(
    old_df: DataFrame, new_df: DataFrame, partition_col: str
) -> list[str]:
    """Return the `partition_col` values (days or months) whose rows differ between two tables.

    Row hashes are summed within each task, so only the partial sums are shuffled.
    """

    def hash_with_sign(df: DataFrame, sign: int) -> DataFrame:
        return df.select(partition_col, (row_hash(new_df.columns) * sign).alias("hash"))

    diff_df = (
        hash_with_sign(old_df, -1)
        .union(hash_with_sign(new_df, 1))
        .groupBy(partition_col)
        .agg(F.sum("hash").alias("hash"))
    )
    changed_values = (
        diff_df.filter("hash != 0")
        .select(F.col(partition_col).cast("string"))
        .collect()
    )
    return sorted(value or NULL_PARTITION for (value,) in changed_values)


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table with a declared schema, overwritten by values of the partition column `unit`.

    Each write goes to a new directory and then commits a manifest mapping every partition to its
    directory. Writes are therefore atomic, and readers get snapshot isolation and list only the
    partitions they request. Concurrent writers are not supported.

    Set `clustered` for tables with many partitions: rows are shuffled by partition first, so that
    tasks do not each write a small file to every partition. Set `unshuffled` instead when copying
    a large input that is already roughly ordered by partition.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: Sequence[str]
    unit: str
    clustered: bool = False
    unshuffled: bool = False

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        return self._manifest.exists()

    def create(self) -> None:
        """Create an empty table if none exists, so it is readable even if a job writes nothing."""
        if not self.exists():
            self._refuse_foreign_table()
            self._manifest.commit({})

    def units(self) -> list[str]:
        """Return the partitions that have data or metadata.

        Like `values`, `folders` and `notes`, this reads only the manifest.
        """
        return list(self._manifest.entries())

    def values(self) -> list[str]:
        """Return the partitions that have data."""
        return list(self.folders())

    def folders(self) -> dict[str, str]:
        """Map each non-empty partition to its directory, which changes on every overwrite."""
        return {
            partition: folder
            for partition, (folder, _) in self._manifest.entries().items()
            if folder
        }

    def notes(self) -> dict[str, Any]:
        entries = self._manifest.entries().items()
        return {
            partition: metadata
            for partition, (_, metadata) in entries
            if metadata is not None
        }

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read all or selected partitions. Raises FileNotFoundError if the table does not exist."""
        folders = self.folders()
        if not folders and not self.exists():
            raise FileNotFoundError(f"no table has been stored in {self.path}")
        selected = (
            folders.keys() if partitions is None else folders.keys() & set(partitions)
        )
        paths = [f"{self.path}/{folders[partition]}" for partition in sorted(selected)]
        reader = self.spark.read.schema(
            to_ddl({**self.schema, _WRITE_ID_COLUMN: "string"})
        )
        df = (reader.option("basePath", self.path) if paths else reader).parquet(*paths)
        return df.selectExpr(*(f"`{name}`" for name in self.schema))

    def replace(
        self,
        df: DataFrame,
        covering: Iterable[str] | None = None,
        notes: Callable[[list[str]], Mapping[str, Any]] | None = None,
    ) -> list[str]:
        """Overwrite the partitions in `df` and in `covering`, and return those that received rows.

        `notes` is called with the overwritten partitions and returns JSON-serializable metadata to
        commit with them. Their previous metadata is discarded.
        """
        df = conform_to_schema(df, self.schema)
        if self.clustered:
            df = cluster_by(df, *self.partition_by)
        if not self.exists():
            self._refuse_foreign_table()
        write_dir = f"{_WRITE_ID_COLUMN}={uuid4().hex}"
        if self.unshuffled:
            write_unshuffled(df, f"{self.path}/{write_dir}", *self.partition_by)
        else:
            df.write.partitionBy(*self.partition_by).parquet(f"{self.path}/{write_dir}")
        written = {
            partition_value(folder): folder for folder in self._unit_folders(write_dir)
        }
        replaced = sorted({*written, *(covering or ())})
        metadata = notes(replaced) if notes else {}
        self._manifest.commit(
            {p: ManifestEntry(written.get(p), metadata.get(p)) for p in replaced}
        )
        return sorted(written)

    def annotate(self, notes: Mapping[str, Any]) -> None:
        """Commit partition metadata without changing the data."""
        if notes:
            folders = self.folders()
            self._manifest.commit(
                {
                    p: ManifestEntry(folders.get(p), metadata)
                    for p, metadata in notes.items()
                }
            )

    def superseded(self) -> list[str]:
        """List overwritten and uncommitted partition paths, safe to delete when no job is running."""
        active_folders = set(self.folders().values())
        write_dirs = self._folder.names(f"{_WRITE_ID_COLUMN}=")
        folders = (
            folder
            for write_dir in write_dirs
            for folder in self._unit_folders(write_dir)
        )
        return sorted(
            f"{self.path}/{folder}"
            for folder in folders
            if folder not in active_folders
        )

    @cached_property
    def _folder(self) -> Folder:
        return Folder.at(self.spark, self.path)

    @cached_property
    def _manifest(self) -> TableManifest:
        return TableManifest(self._folder)

    def _unit_folders(self, parent: str, level: int = 0) -> Iterator[str]:
        column = self.partition_by[level]
        for name in (self._folder / parent).names(f"{column}="):
            folder = f"{parent}/{name}"
            yield from (
                [folder]
                if column == self.unit
                else self._unit_folders(folder, level + 1)
            )

    def _refuse_foreign_table(self) -> None:
        if any(self._folder.names(f"{self.partition_by[0]}=")):
            raise FileExistsError(f"{self.path} holds a table that has no manifest")


def store_table(
    df: DataFrame, path: str, partition_by: Sequence[str], covering: Iterable[str] = ()
) -> PartitionedTable:
    """Write `df` to a table, overwriting by the first partition column, and return the table."""
    partition_col = partition_by[0]
    table = PartitionedTable(
        df.sparkSession, path, dict(df.dtypes), partition_by, partition_col
    )
    table.replace(df, covering)
    return table


class Snapshots:
    """Versioned snapshots of a group of tables that are fully overwritten together.

    Each write goes to a new version directory and becomes visible only once marked complete. A
    failed write therefore leaves the last committed version intact, and a merge can safely read
    the version it supersedes.
    """

    _COMPLETE = "_COMPLETE"

    def __init__(self, spark: SparkSession, path: str, schemas: Mapping[str, Schema]):
        self._spark = spark
        self._path = path
        self._schemas = schemas
        self._folder = Folder.at(spark, path)

    def _versions(self) -> list[str]:
        return sorted(self._folder.names("version-"), reverse=True)

    def _current(self) -> str | None:
        committed = (
            v for v in self._versions() if (self._folder / v).is_marked(self._COMPLETE)
        )
        return next(committed, None)

    def number(self) -> int:
        """Return the monotonically increasing version number, or 0 before the first commit."""
        return int((self._current() or "version-0").partition("-")[2])

    def exists(self) -> bool:
        return self._current() is not None

    def read(self, name: str) -> DataFrame:
        version = self._current()
        if version is None:
            raise FileNotFoundError(f"no complete snapshot in {self._path}")
        if not any((self._folder / version / name).names("part-")):
            raise FileNotFoundError(
                f"the files of {name} are gone from {self._path}/{version}"
            )
        reader = self._spark.read.schema(to_ddl(self._schemas[name]))
        return reader.parquet(f"{self._path}/{version}/{name}")

    def write(self, **tables: DataFrame) -> None:
        next_number = (
            max((int(name.partition("-")[2]) for name in self._versions()), default=0)
            + 1
        )
        version = f"version-{next_number:08d}"
        write_actions = (
            partial(
                conform_to_schema(tables[name], schema).write.parquet,
                f"{self._path}/{version}/{name}",
            )
            for name, schema in self._schemas.items()
        )
        run_concurrently(self._spark, *write_actions)
        (self._folder / version).mark(self._COMPLETE)
