"""Directory listing, marker files and small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager, suppress
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory that may not exist yet. No method deletes files."""

    def __init__(self, jvm, file_system, path):
        self._jvm = jvm
        self._file_system = file_system
        self._path = path

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Folder:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        return cls(
            spark._jvm,
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._jvm, self._file_system, self._path.suffix(f"/{name}"))

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def create(self) -> None:
        self._file_system.mkdirs(self._path)

    def names(self, prefix: str = "") -> list[str]:
        """List entry names starting with `prefix`, fetched from the JVM as a single string."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._path)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        array_seq = getattr(self._jvm, "scala.collection.immutable.ArraySeq")
        joined_paths = array_seq.unsafeWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in joined_paths.split("\0") if path)
        return [name for name in names if name.startswith(prefix)]

    def mark(self, name: str) -> None:
        """Create an empty marker file to record completion atomically."""
        self._file_system.createNewFile((self / name)._path)

    def is_marked(self, name: str) -> bool:
        return (self / name).exists()

    def publish(self, name: str, text: str) -> None:
        """Write a small file atomically. Raises FileExistsError if it already exists."""
        temp_path = (self / f"_draft-{uuid4().hex}")._path
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.is_marked(name) or not self._file_system.rename(
            temp_path, (self / name)._path
        ):
            raise FileExistsError(f"another job has written {self._path}/{name}")

    def read(self, name: str) -> str:
        with closing(self._file_system.open((self / name)._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def remembered[T](self, name: str, compute: Callable[[], T]) -> T:
        """Return a cached JSON value, computing it on a miss. It must depend only on `name`."""
        if self.is_marked(name):
            return json.loads(self.read(name))
        value = compute()
        with suppress(FileExistsError):
            self.publish(name, json.dumps(value))
        return value


class Backlog:
    """A queue of days or months pending maintenance. Add them before the change that requires it."""

    def __init__(self, folder: Folder):
        self._added = folder / "added"
        self._done = folder / "done"

    def add(self, items: Iterable[str]) -> None:
        for item in items:
            self._added.mark(f"{item}.{uuid4().hex}")

    @contextmanager
    def working_off(self) -> Iterator[list[str]]:
        """Yield the pending items and mark them done only if the block succeeds."""
        pending_markers = set(self._added.names()) - set(self._done.names())
        yield sorted({marker.rpartition(".")[0] for marker in pending_markers})
        for marker in pending_markers:
            self._done.mark(marker)
