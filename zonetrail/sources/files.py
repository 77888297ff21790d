"""Directory operations and atomic Parquet writes on Hadoop-compatible file systems.

Output is written to a hidden staging path and renamed on completion, so it is as atomic as the file
system's rename. Nothing is ever overwritten, and only a :class:`TemporaryFolder` can be deleted.
"""

import copy
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Each open file buffers a row group and per-column dictionaries on the heap, and these cannot spill.
# Divide Parquet's default 128 MB row group size among a task's open files.
MAX_OPEN_FILES = 16
PARQUET_BUFFER_OPTIONS = {
    "parquet.block.size": 2**27 // MAX_OPEN_FILES,
    "parquet.dictionary.page.size": 2**17,
}


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child._path = self._path_class(self._path, name)
        return child

    @property
    def uri(self) -> str:
        return self._path.toString()

    @property
    def pattern(self) -> str:
        """The URI with glob characters escaped for Spark readers."""
        return re.sub(r"[][{}*?\\]", r"\\\g<0>", self.uri)

    def __str__(self) -> str:
        return self.uri

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def required(self) -> "Location":
        """Return this location, or raise :class:`FileNotFoundError` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"{self} does not exist")
        return self

    def is_empty(self) -> bool:
        """Return whether the path is missing or is an empty directory."""
        return not (self.exists() and self._fs.listStatusIterator(self._path).hasNext())

    def children(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read this path as Parquet. If ``schema`` is given, select only its columns and skip schema inference."""
        if schema is None:
            return self.spark.read.parquet(self.pattern)
        quoted_columns = (
            "`" + name.replace("`", "``") + "`" for name in schema.fieldNames()
        )
        return (
            self.spark.read.schema(schema).parquet(self.pattern).select(*quoted_columns)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file. Raise if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    @contextmanager
    def drafting(self) -> Iterator[str]:
        """Yield a hidden staging path, and rename it to this location if the block succeeds."""
        self._require_vacant()
        staging = self / f"../_draft-{uuid.uuid4().hex}"
        yield staging.uri
        self._require_vacant()
        if not self._fs.rename(staging._path, self._path):
            raise OSError(f"could not move {staging} to {self}")

    def publish(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` to this path as a new Parquet table, and return a DataFrame that reads it.

        Each task writes directly to its output partitions. It falls back to sorting its remaining rows
        only if it encounters more than ``MAX_OPEN_FILES`` partitions.
        """
        with self.drafting() as staging_path:
            if partition_by:
                _write_partitioned(df, partition_by, staging_path)
            else:
                df.write.parquet(staging_path)
        return self.read(df.schema)

    def _require_vacant(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self} already exists")


class TemporaryFolder:
    """A new, randomly named directory that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        self._made = Location(spark, parent_dir) / f"{prefix}-{uuid.uuid4().hex}"
        self._made.make_folder()
        self._made._fs.deleteOnExit(self._made._path)
        self.uri = self._made.uri

    def remove(self) -> None:
        self._made._fs.delete(self._made._path, True)
        self._made._fs.cancelDeleteOnExit(self._made._path)


def _write_partitioned(df: DataFrame, partition_by: Sequence[str], path: str) -> None:
    # By default, Spark sorts all of a task's rows by the partition columns before writing.
    # With concurrent writers enabled, it sorts only after reaching the open file limit.
    conf = df.sparkSession.conf
    previous_value = conf.get(CONCURRENT_WRITERS_KEY)
    conf.set(CONCURRENT_WRITERS_KEY, MAX_OPEN_FILES + 1)
    try:
        df.write.options(**PARQUET_BUFFER_OPTIONS).partitionBy(*partition_by).parquet(
            path
        )
    finally:
        conf.set(CONCURRENT_WRITERS_KEY, previous_value)
