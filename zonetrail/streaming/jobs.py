"""Shared streaming utilities: a job runner and an idempotent upsert sink."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from zonetrail.sources.scratch import temporary_table
from zonetrail.sources.upserts import UpsertTable


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that keeps a table up to date. On restart it resumes from its checkpoint in ``folder``."""

    stream: DataFrame
    folder: str
    write_batch: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query in the background with a processing-time trigger."""
        return self._writer().trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self._writer().trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def _writer(self) -> DataStreamWriter:
        writer = self.stream.writeStream.outputMode("update").foreachBatch(
            self.write_batch
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint")


def once_each(results: DataFrame) -> DataFrame:
    """Deduplicate a lookup feed. Duplicates share an event time, and keying on it lets a watermark evict state."""
    return results.dropDuplicates(["result_id", "resolved_at"])


def upsert_batch_once(
    table: UpsertTable,
    batch: DataFrame,
    version: int,
    compute_changes: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Upsert a micro-batch, or the changes derived from it, unless this version is already committed."""
    if table.has(version):
        # Stateful operators commit a micro-batch only once all of their output has been consumed.
        batch.write.format("noop").mode("append").save()
    elif compute_changes is None:
        table.upsert(batch, version)
    else:
        with temporary_table(batch, "micro-batch") as materialized_batch:
            table.upsert(compute_changes(materialized_batch), version)


def create_upsert_job(updates: DataFrame, folder: str, key: Sequence[str]) -> StreamJob:
    """Create a job that upserts a stream of updated rows into a table in ``folder``."""
    table = UpsertTable(
        updates.sparkSession, f"{folder}/table", key, updates.drop("deleted").schema
    )
    return StreamJob(
        updates,
        folder,
        lambda batch, version: upsert_batch_once(table, batch, version),
        table.read,
    )
