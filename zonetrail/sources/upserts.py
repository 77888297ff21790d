"""A keyed Parquet table that supports upserts and deletes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from zonetrail.sources.files import Location
from zonetrail.sources.literals import literal_frame

# Compaction writes a new snapshot once the deltas reach this fraction of the last snapshot's size in bytes.
SNAPSHOT_THRESHOLD_RATIO = 0.25


class UpsertTable:
    """A merge-on-read table. Each version is a delta folder of changed rows, and reads keep the latest row per key.

    Write cost scales with the size of the delta, not the table. Deltas are compacted periodically so that
    no read has to merge more than ``snapshot_every`` folders. A full snapshot is rewritten only once the
    deltas reach a significant fraction of its size. Snapshots are sorted by ``sorted_by``, which enables
    data skipping for filters on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType,
        snapshot_every: int = 24,
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.key = list(key)
        self.schema = schema.toNullable()
        self.snapshot_every = snapshot_every
        self.sorted_by = sorted_by

    def has(self, version: int) -> bool:
        """Return whether the given version has been committed."""
        return (self.root / f"changes/{version}").exists()

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        """Write ``changes``, one row per key, as a new version. A row with ``deleted`` set to true deletes its key."""
        if version is None:
            version = max(map(int, (self.root / "changes").children()), default=-1) + 1
        self._write(changes, "changes", version)
        if len(self._folders(version + 1)) > self.snapshot_every:
            self._compact(version)

    def read(self, before: int | None = None, where: Column | None = None) -> DataFrame:
        """Return the current table, or its state before the given version.

        ``where`` is pushed down to the file scan, so if it matches one version of a key it must match all later ones.
        """
        folders = self._folders(before)
        df = self._scan(folders) if where is None else self._scan(folders).filter(where)
        return self._present(self._newest(df) if len(folders) > 1 else df)

    def all_versions(self, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, but skip the deduplication shuffle, so a key may appear more than once."""
        return self._present(self._scan(self._folders(before)))

    def _compact(self, version: int) -> None:
        base, *deltas = self._folders(version + 1)
        delta_bytes = sum((self.root / folder).size() for folder in deltas)
        if (
            base.startswith("snapshots")
            and delta_bytes < SNAPSHOT_THRESHOLD_RATIO * (self.root / base).size()
        ):
            self._write(self._newest(self._scan(deltas)), "folded", version)
        else:
            snapshot = self.read(version + 1)
            self._write(
                snapshot.orderBy(self.sorted_by) if self.sorted_by else snapshot,
                "snapshots",
                version,
            )

    def _newest(self, df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.key).orderBy(desc("version"))
        return df.withColumn("age", row_number().over(newest_first)).filter(
            col("age") == 1
        )

    def _present(self, df: DataFrame) -> DataFrame:
        return df.filter(~col("deleted")).select(*self.schema.fieldNames())

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        deleted = col("deleted") if "deleted" in df.columns else lit(False)
        metadata_columns = [
            deleted.alias("deleted"),
            lit(version).cast("long").alias("version"),
        ]
        (self.root / f"{kind}/{version}").publish(
            df.select(*self.schema.fieldNames(), *metadata_columns)
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType(
            [
                *self.schema,
                StructField("deleted", BooleanType()),
                StructField("version", LongType()),
            ]
        )
        if not folders:
            return literal_frame(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *((self.root / folder).pattern for folder in folders)
        )

    def _folders(self, before: int | None) -> list[str]:
        """List the last snapshot before a version, the last compacted delta since then, and any later deltas."""
        folders, covered = [], -1
        for kind in ("snapshots", "folded", "changes"):
            versions = sorted(map(int, (self.root / kind).children()))
            versions = [
                version
                for version in versions
                if covered < version and (before is None or version < before)
            ]
            folders += [
                f"{kind}/{version}"
                for version in (versions if kind == "changes" else versions[-1:])
            ]
            covered = max(versions, default=covered)
        return folders
