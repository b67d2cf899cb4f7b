"""File utilities for any file system that Spark supports: HDFS, object stores or local."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

from meterlake.sources import task_files

_MAX_PARALLEL_CALLS = 16
# Up to this many files, renaming on the driver is faster than launching Spark tasks.
_MOST_OWN_MOVES = 256


def run_in_parallel(call: Callable[[str], None], names: Sequence[str]) -> None:
    """Apply ``call`` to each name in a thread pool, since file system calls are I/O-bound."""
    with ThreadPoolExecutor(_MAX_PARALLEL_CALLS) as pool:
        list(pool.map(call, names))


class Folder:
    """A folder on shared storage. Names passed to its methods are relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(self.path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def qualified_path(self) -> str:
        return self._system.makeQualified(self._root).toString()

    def _resolve(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._resolve(name))

    def names(self, name: str = "") -> list[str]:
        """List a folder's entries in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists(name):
            return []
        # Fetch all paths from the JVM as one string to avoid several Py4J round trips per entry.
        jvm = self.spark._jvm
        statuses = self._system.listStatus(self._resolve(name))
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(jvm, "scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in joined_paths.split("\0") if path)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def descendants(self, depth: int) -> list[str]:
        """List the non-hidden entries exactly ``depth`` levels deep, such as "year=2025/month=01"."""
        paths = [""]
        for _ in range(depth):
            paths = [
                f"{parent}/{name}" for parent in paths for name in self.names(parent)
            ]
        return [path.lstrip("/") for path in paths]

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, content: str = "") -> None:
        self.write_bytes(name, content.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file. Non-empty content is written atomically via a temporary file and a rename."""
        temp_name = f"_{uuid.uuid4().hex}.tmp" if content else name
        stream = self._system.create(self._resolve(temp_name), True)
        try:
            stream.write(content)
        finally:
            stream.close()
        if content:
            self.move(temp_name, self, name)

    def move(self, name: str, target: "Folder", target_name: str) -> None:
        destination = target._resolve(target_name)
        if not self._system.exists(destination.getParent()):
            self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._resolve(name), destination):
            raise OSError(
                f"Could not move {self.path}/{name} to {target.path}/{target_name}"
            )

    def move_folder(self, subfolder: str, target: "Folder") -> None:
        """Move a subfolder to the same relative path in ``target``, with a single rename if possible.

        If the destination already exists, files are moved individually, using Spark tasks if there are many.
        """
        if not target.exists(subfolder):
            self.move(subfolder, target, subfolder)
            return
        source, target, names = (
            self / subfolder,
            target / subfolder,
            self.names(subfolder),
        )
        if len(names) > _MOST_OWN_MOVES and task_files.can_open(
            self.spark, source.qualified_path
        ):
            task_files.move_files(
                self.spark, source.qualified_path, target.qualified_path, names
            )
        else:
            run_in_parallel(lambda name: source.move(name, target, name), names)

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of all files under a folder."""
        return (
            self._system.getContentSummary(self._resolve(name)).getLength()
            if self.exists(name)
            else 0
        )

    @contextmanager
    def staging_area(self, keep_with: str | None = None) -> Iterator["Folder"]:
        """Yield a uniquely named staging subfolder and delete it on exit, even after an error.

        The subfolder is retained only if it contains the marker file ``keep_with`` on exit.
        """
        staging_dir = self / uuid.uuid4().hex
        try:
            yield staging_dir
        finally:
            if not (keep_with and staging_dir.exists(keep_with)):
                self._system.delete(staging_dir._root, True)
