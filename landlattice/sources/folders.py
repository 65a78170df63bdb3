"""Directory utilities and scratch directories built on the Hadoop FileSystem API."""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from landlattice.session import new_folder_path

# Directories created by this process. Only these may be deleted.
_owned_scratch_paths: set[str] = set()


class Folder:
    """A directory on any filesystem accessible to the session. It need not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._system.exists(self._hadoop_path.suffix(f"/{name}"))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's immediate children."""
        entries = (
            self._system.listStatus(self._hadoop_path)
            if self._system.exists(self._hadoop_path)
            else ()
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def mean_file_bytes(self) -> float:
        """Return the mean file size in bytes, including subdirectories. The directory must exist."""
        summary = self._system.getContentSummary(self._hadoop_path)
        return summary.getLength() / max(summary.getFileCount(), 1)

    def make(self) -> Folder:
        """Create the directory if it does not exist."""
        if not self._system.exists(self._hadoop_path) and self._system.mkdirs(
            self._hadoop_path
        ):
            _owned_scratch_paths.add(self.path)
        return self

    def remove_if_own(self) -> None:
        """Delete the directory only if this process created it with ``make``."""
        if self.path in _owned_scratch_paths:
            _owned_scratch_paths.discard(self.path)
            self._system.delete(self._hadoop_path, True)

    @contextmanager
    def replacement(self) -> Iterator[str]:
        """Yield the path of an empty staging directory that replaces this one only if the block succeeds."""
        staging_dir = self._hidden_sibling("new").make()
        try:
            yield staging_dir.path
            self.replace_with(staging_dir)
            _owned_scratch_paths.add(self.path)
        finally:
            staging_dir.remove_if_own()

    def replace_with(self, source: Folder) -> None:
        """Move ``source`` to this path.

        An existing directory is deleted if this process created it, and otherwise renamed to a hidden backup.
        """
        self.remove_if_own()
        if self._system.exists(self._hadoop_path):
            self._move_to(self._hidden_sibling("old"))
        source._move_to(self)

    def _hidden_sibling(self, prefix: str) -> Folder:
        name = f".{prefix}-{uuid.uuid4().hex[:8]}-{self._hadoop_path.getName()}"
        return Folder(
            self.spark,
            f"{self._system.makeQualified(self._hadoop_path).getParent().toString()}/{name}",
        )

    def _move_to(self, target: Folder) -> None:
        if not self._system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file atomically."""
        temp_path = self._hadoop_path.suffix(f"/.{uuid.uuid4().hex}")
        stream = self._system.create(temp_path)
        stream.write(text.encode())
        stream.close()
        if not self._system.rename(temp_path, self._hadoop_path.suffix(f"/{name}")):
            raise OSError(f"cannot write {self.path}/{name}")

    def read_note(self, name: str) -> str:
        stream = self._system.open(self._hadoop_path.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class ScratchFolder(Folder):
    """A temporary directory accessible to all executors, deleted when its ``with`` block or the process exits."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, new_folder_path(spark, prefix))
        self.make()
        atexit.register(self._remove_at_exit)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_) -> None:
        atexit.unregister(self._remove_at_exit)
        self.remove_if_own()

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and read it back. Unlike a checkpoint, this allows column pruning in later scans."""
        path = f"{self.path}/table-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _remove_at_exit(self) -> None:
        # The JVM may have already shut down.
        with suppress(Py4JError, ConnectionError):
            self.remove_if_own()
