"""Success markers and small JSON metadata files, stored alongside the data on the same file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

# Spark ignores files whose names begin with an underscore when it reads a directory.
_SUCCESS_MARKER = "_COMPLETE"


class Folder:
    """A directory on a Hadoop-compatible file system. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_class(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def child(self, name: str) -> "Folder":
        """Return the subdirectory with the given name."""
        return Folder(self.spark, f"{self.path}/{name}")

    def make_child(self, name: str) -> "OwnFolder":
        """Create a subdirectory, raising ``FileExistsError`` if it already exists."""
        if self.holds(name):
            raise FileExistsError(f"{self.path}/{name}")
        self._files.mkdirs(self._entry(name))
        return OwnFolder(self.spark, f"{self.path}/{name}")

    def make_temporary_child(self, prefix: str) -> "Folder":
        """Create a uniquely named subdirectory that is deleted when the JVM exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._entry(name))
        self._files.deleteOnExit(self._entry(name))
        return self.child(name)

    def holds(self, name: str) -> bool:
        """Return whether a file or subdirectory with the given name exists."""
        return self._files.exists(self._entry(name))

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob pattern such as ``day=*``."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._entry(pattern)) or []
        ]

    def write_json(self, name: str, document: Any) -> None:
        """Write a small JSON file, overwriting any existing one."""
        stream = self._files.create(self._entry(name), True)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        """Read a JSON file written by :meth:`write_json`."""
        stream = self._files.open(self._entry(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def mark_complete(self) -> None:
        """Write the success marker. Call this after all other writes to the directory have finished."""
        self._files.create(self._entry(_SUCCESS_MARKER), True).close()

    def is_complete(self) -> bool:
        """Whether the folder was marked complete, as opposed to absent or half-written."""
        return self.holds(_SUCCESS_MARKER)

    def complete_children(self) -> list[str]:
        """Return the sorted names of the subdirectories that have a success marker."""
        markers = self._files.globStatus(self._entry(f"*/{_SUCCESS_MARKER}")) or []
        return sorted(marker.getPath().getParent().getName() for marker in markers)


class OwnFolder(Folder):
    """A directory created by the current run. Only these directories can be deleted."""

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._path_class(self.path), True)
