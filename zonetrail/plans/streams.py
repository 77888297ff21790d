"""Streaming jobs that process all available data in a feed and then stop.

``output`` holds a job's checkpoint and tables, so rerunning with the same directory processes only
new files. To run a job continuously, start it directly from :mod:`zonetrail.streaming`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from zonetrail.sources.feeds import read_feed
from zonetrail.sources.scratch import scratch_path
from zonetrail.sources.store import HistoryStore
from zonetrail.streaming import bursts, ingest, monitors, transitions
from zonetrail.streaming.jobs import StreamJob


def stream_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each delivery of completed lookups as a run, and return the stored lookups and answers."""
    return ingest.ingest(
        data_dir, HistoryStore.create(spark, output or scratch_path(spark, "store"))
    ).catch_up()


def stream_collapse_retries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Collapse the stream of raw attempts into one outcome per lookup."""
    attempts = read_feed(spark, data_dir, "responses")
    return monitors.collapse_retries(
        attempts, output or scratch_path(spark, "stream")
    ).catch_up()


def stream_live_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the current DNS answers for each monitored domain."""
    return _run_until_caught_up(spark, data_dir, output, monitors.live_state)


def stream_record_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect added and removed record values for monitored domains, in event time."""
    return _run_until_caught_up(spark, data_dir, output, transitions.record_changes)


def stream_stopped_resolving(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an event whenever a monitored domain stops existing or resolves again."""
    return _run_until_caught_up(spark, data_dir, output, transitions.stopped_resolving)


def stream_status_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate lookup outcomes by hour and record type."""
    return _run_until_caught_up(spark, data_dir, output, monitors.status_windows)


def stream_fast_flux(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit alerts for domains with many short-lived addresses in a one-day sliding window."""
    return _run_until_caught_up(spark, data_dir, output, monitors.fast_flux)


def stream_failure_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group each domain's failed lookups into incidents, so an outage produces a single alert."""
    return _run_until_caught_up(spark, data_dir, output, bursts.failure_bursts)


def stream_new_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return answers in the feed that are absent from their domain's stored history."""
    store = HistoryStore(spark, data_dir)
    return _run_until_caught_up(
        spark, data_dir, output, monitors.new_values, store.domains, store.records
    )


def _run_until_caught_up(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    job: Callable[..., StreamJob],
    *tables: DataFrame
) -> DataFrame:
    feed = read_feed(spark, data_dir, "lookup_results")
    return job(feed, output or scratch_path(spark, "stream"), *tables).catch_up()
