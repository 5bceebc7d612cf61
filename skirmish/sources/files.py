"""Paths on any file system that Spark supports: HDFS, an object store or a local disk."""

from __future__ import annotations

import uuid
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


def java_class(spark: SparkSession, name: str):
    """Look up a class in the session's JVM by its fully qualified name."""
    return getattr(spark._jvm, name)


class Location:
    """A file or directory path, with the file system operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self._uri = str(uri).rstrip("/") or "/"

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, name: object) -> Location:
        return Location(self.spark, f"{self._uri}/{name}")

    @cached_property
    def _path(self):
        return java_class(self.spark, "org.apache.hadoop.fs.Path")(self._uri)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self._uri.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self._uri.removesuffix(self.name) or ".")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def glob(self, pattern: str) -> list[Location]:
        """List the paths under this directory that match `pattern`."""
        matches = self._fs.globStatus((self / pattern)._path) or []
        return [Location(self.spark, status.getPath().toString()) for status in matches]

    def count(self, pattern: str) -> int:
        """Count the paths under this directory that match `pattern`."""
        return len(self._fs.globStatus((self / pattern)._path) or [])

    def nbytes(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def local_path(self) -> str | None:
        """Return the local file system path, or None if this location is on remote storage."""
        return self._path.toUri().getPath() if self._fs.getScheme() == "file" else None

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def write_text(self, text: str) -> None:
        """Atomically replace this file, so readers never see a partial write."""
        temp_file = self.parent / f"_{self.name}.{uuid.uuid4().hex}"
        with closing(self._fs.create(temp_file._path)) as stream:
            stream.write(text.encode("utf-8"))
        if not self._fs.rename(temp_file._path, self._path):
            self._overwrite_with(temp_file)

    def _overwrite_with(self, temp_file: Location) -> None:
        """Rename `temp_file` to this path via FileContext, which stores such as HDFS require for overwrites."""
        rename_enum = java_class(self.spark, "org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_class = java_class(self.spark, "org.apache.hadoop.fs.FileContext")
        file_context = file_context_class.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        file_context.rename(temp_file._path, self._path, options)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        target.parent.make_folder()
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def remove(self) -> None:
        """Delete this directory recursively. Use only on directories the caller created in this run."""
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Like `remove`, but deferred until the application exits."""
        self._fs.deleteOnExit(self._path)
