"""Stage lookup results and write them to a store.

Every writer follows the same sequence: start the run, register new names, process each batch of results
(stage it, append its records, append its log rows), and finish the run. As a result, a log row is never
written before its records, an interrupted run shows as unfinished with the lookups made so far, and a run
whose final batch was staged can be recovered from the store alone.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from zonetrail.operators import facts, registry
from zonetrail.schemas import STAGED_RESULTS, conform_to_schema
from zonetrail.sources.literals import literal_frame
from zonetrail.sources.scratch import temporary_table
from zonetrail.sources.store import HistoryStore

# Name suffix for every staged batch except a run's final one.
PARTIAL_SUFFIX = "-partial"


def register_names(
    store: HistoryStore, names: DataFrame, timestamp: datetime | None = None
) -> int:
    """Insert the distinct names missing from the registry and return their count. Existing names are unchanged."""
    return _append_names(
        store, registry.filter_unregistered(names, store.domains), timestamp
    )[1]


@contextmanager
def registered(
    store: HistoryStore, rows: DataFrame, known: DataFrame | None = None
) -> Iterator[DataFrame]:
    """Yield ``id, name`` for each distinct name in ``rows``, registering any new names first.

    The rows and the registry are each read once. ``known`` may be the registry prefiltered to the rows' names.
    """
    joined = (
        rows.select("name")
        .distinct()
        .join(store.domains if known is None else known, "name", "left")
    )
    with temporary_table(
        joined.groupBy("name").agg(F.min("id").alias("id")), "names"
    ) as names:
        label, _ = _append_names(store, names.filter(col("id").isNull()))
        yield names.dropna(subset="id").unionByName(
            store.part("domains", label).drop("created_at")
        )


def _append_names(
    store: HistoryStore, new_names: DataFrame, timestamp: datetime | None = None
) -> tuple[str, int]:
    # Each call needs a unique part label. Idempotency comes from looking the names up before appending.
    label = f"names-{uuid.uuid4().hex}"
    created_at = lit(timestamp or datetime.now(UTC)).alias("created_at")
    return label, store.append("domains", new_names.select("name", created_at), label)


class Staging:
    """Staging area for the results of one open run, or of consecutive runs that are written together."""

    def __init__(
        self, store: HistoryStore, first_run_id: int, last_run_id: int | None = None
    ):
        self.store = store
        self.run_ids = range(
            first_run_id, (first_run_id if last_run_id is None else last_run_id) + 1
        )
        self._name = f"runs_{self.run_ids[0]}_{self.run_ids[-1]}"
        self._folder = store.root / f"staging/{self._name}"
        self._appended: set[tuple[str, str]] = set()

    @classmethod
    def interrupted(cls, store: HistoryStore) -> list["Staging"]:
        """Return the staging areas of unfinished runs whose results are fully staged."""
        names = (store.root / "staging").children()
        if not names:
            return []
        unfinished_ids = {
            run.id for run in store.runs.filter(col("finished_at").isNull()).collect()
        }
        run_ranges = sorted(tuple(map(int, name.split("_")[1:])) for name in names)
        candidates = (
            cls(store, first, last)
            for first, last in run_ranges
            if first in unfinished_ids
        )
        return [
            staging
            for staging in candidates
            if any(map(str.isdigit, staging._folder.children()))
        ]

    def add(self, results: DataFrame, last: bool = True) -> None:
        """Stage a batch of results with ids assigned, so that records and log rows derive from the same answers."""
        if "rcode" not in results.columns:
            results = results.withColumn("rcode", lit(None))
        batch = f"{len(self._folder.children())}{'' if last else PARTIAL_SUFFIX}"
        (self._folder / batch).publish(conform_to_schema(results, STAGED_RESULTS))

    def results(self) -> DataFrame:
        """Return all staged results. Unlike the log, they include the response code for each status."""
        paths = [(self._folder / batch).pattern for batch in self._folder.children()]
        spark = self.store.spark
        return (
            spark.read.schema(STAGED_RESULTS).parquet(*paths)
            if paths
            else literal_frame(spark, [], STAGED_RESULTS)
        )

    def append_records(self) -> None:
        """Append the staged answers that are not stored yet."""
        self._append("dns_records", facts.explode_records)

    def append_log(self) -> None:
        """Append the staged outcomes that are not stored yet."""
        self._append("resolution_log", facts.log_lookups)

    def complete(self) -> None:
        """Append any remaining records and log rows, then mark the runs as finished."""
        self.append_records()
        self.append_log()
        self.store.finish_runs(self.run_ids)

    def _append(self, table: str, transform: Callable[[DataFrame], DataFrame]) -> None:
        for batch in self._folder.children():
            if (table, batch) not in self._appended:
                self.store.append(
                    table,
                    transform((self._folder / batch).read(STAGED_RESULTS)),
                    f"{self._name}-{batch}",
                )
                self._appended.add((table, batch))
