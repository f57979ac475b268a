"""File utilities for any Hadoop-compatible file system (HDFS, object store or local)."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._settings = spark._jsc.hadoopConfiguration()
        self._handle = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._system = self._handle.getFileSystem(self._settings)

    def __truediv__(self, child: str) -> "Location":
        return Location(self.spark, f"{self.path}/{child}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def uri(self) -> str:
        """Return the fully qualified URI, as required by code running outside the JVM."""
        return self._system.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._handle).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """List the paths matching a glob pattern, sorted and relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self._system.globStatus((self / pattern)._handle) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._handle)

    def touch(self) -> None:
        """Create an empty marker file if it does not already exist."""
        self._system.createNewFile(self._handle)

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to `target`, which must not already exist."""
        if target.exists() or not self._system.rename(self._handle, target._handle):
            raise OSError(f"Cannot move {self.path} to {target.path}")

    def write_line(self, text: str) -> None:
        """Atomically create a single-line file by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_file._handle, False)
        try:
            stream.write(text.encode("ascii"))
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_line(self) -> str:
        stream = self._system.open(self._handle)
        try:
            return stream.readLine()
        finally:
            stream.close()

    def parquet_columns(self) -> list[str]:
        """Read the column names from one data file's footer without starting a Spark job."""
        file_iterator = self._system.listFiles(self._handle, True)
        while file_iterator.hasNext():
            path = file_iterator.next().getPath()
            if not path.getName().startswith(("_", ".")):
                reader = self._java("org.apache.parquet.hadoop.ParquetFileReader")
                schema = (
                    reader.readFooter(self._settings, path)
                    .getFileMetaData()
                    .getSchema()
                )
                return [
                    schema.getFieldName(index)
                    for index in range(schema.getFieldCount())
                ]
        return []

    @contextmanager
    def workspace(self, prefix: str) -> Iterator["Location"]:
        """Create a uniquely named temporary subdirectory and delete it if the block succeeds.

        The directory is kept on failure, since a later run may need it for recovery.
        """
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        yield temp_dir
        self._system.delete(temp_dir._handle, True)
