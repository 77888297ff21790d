"""Ingest a feed of completed lookups into a history store, one run per delivery."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays

from zonetrail.ingestion.collection import recover
from zonetrail.ingestion.staging import Staging, registered
from zonetrail.operators.facts import lookups_with_answers
from zonetrail.operators.registry import attach_domain_ids
from zonetrail.operators.resolution import latest_results
from zonetrail.sources.feeds import read_feed
from zonetrail.sources.scratch import temporary_table
from zonetrail.sources.store import HistoryStore
from zonetrail.streaming.jobs import StreamJob


def ingest(inbox: str, store: HistoryStore) -> StreamJob:
    """Store each delivery in the inbox's ``lookup_results``, identified by ``batch_id``, as a run.

    A delivery must arrive atomically, as one file or one subfolder. The job opens the feed itself so that no
    micro-batch size limit can split a delivery. Its output table is the store's lookups with their answers.
    """
    feed = read_feed(store.spark, inbox, "lookup_results", whole_deliveries=True)

    def read() -> DataFrame:
        columns = [
            "run_id",
            "name",
            "record_type",
            "status",
            "value",
            "ttl",
            "resolved_at",
        ]
        return lookups_with_answers(store.history()).select(*columns)

    return StreamJob(
        feed,
        f"{store.root}/feed",
        lambda batch, _: ingest_deliveries(store, batch),
        read,
    )


def ingest_deliveries(store: HistoryStore, batch: DataFrame) -> None:
    """Store complete deliveries, keeping the latest result per DNS question within each delivery.

    Ingestion is idempotent because the ledger maps each delivery to its run. A replayed delivery is skipped
    if its run finished, and otherwise completes that run, even if the stream's checkpoint was lost.
    """
    recover(store)
    # Only ledger metadata is collected to the driver: one id per delivery, regardless of its size.
    delivery_ids = sorted(
        row.batch_id for row in batch.select("batch_id").distinct().collect()
    )
    existing = store.ledger.filter(col("delivery").isin(delivery_ids)).collect()
    new_delivery_ids = sorted(set(delivery_ids) - {run.delivery for run in existing})
    new_runs = dict(enumerate(new_delivery_ids, start=store.next_run_id()))
    store.start_runs(new_runs)
    pending_runs = {
        run.id: run.delivery for run in existing if run.finished_at is None
    } | new_runs

    # Write consecutive runs together, so a backlog needs no more Spark jobs than a single delivery.
    for run_ids in _group_consecutive(pending_runs):
        run_map = map_from_arrays(
            lit([pending_runs[run_id] for run_id in run_ids]), lit(run_ids)
        )
        assigned = batch.withColumn(
            "run_id", run_map.cast("map<long,long>")[col("batch_id")]
        ).dropna(subset="run_id")
        staging = Staging(store, run_ids[0], run_ids[-1])
        with temporary_table(
            latest_results(assigned, within=["run_id"]), "results"
        ) as results:
            # Filter the registry to the batch's names first, so it is scanned once and need not be shuffled.
            existing = store.domains.join(results, "name", "left_semi")
            with registered(store, results, existing) as domains:
                staging.add(attach_domain_ids(results, domains))
        staging.complete()


def _group_consecutive(numbers: Iterable[int]) -> list[list[int]]:
    """Group consecutive integers: 1, 2 and 5 give ``[[1, 2], [5]]``."""
    groups = []
    for number in sorted(numbers):
        if groups and groups[-1][-1] == number - 1:
            groups[-1].append(number)
        else:
            groups.append([number])
    return groups
