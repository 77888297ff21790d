"""Jobs that report the current state and change history of DNS records."""

from pyspark.sql import DataFrame, SparkSession

from zonetrail.ingestion.derived import refresh_sightings
from zonetrail.operators import availability, changes, facts, providers, runs, state
from zonetrail.sources.inputs import read_input
from zonetrail.sources.scratch import scratch_path
from zonetrail.sources.store import HistoryStore


def current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation per domain, record type and value, including removed values."""
    return state.current_state(HistoryStore(spark, data_dir).records)


def live_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that each domain still publishes."""
    store = HistoryStore(spark, data_dir)
    return state.live_state(store.log, store.records)


def current_state_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally merge new runs into the first-seen/last-seen table, without rereading older runs.

    The merge runs twice to simulate a scheduler retry. It is idempotent, so the retry leaves the table unchanged.
    """
    records = HistoryStore(spark, data_dir).records
    output_dir = output or scratch_path(spark, "sightings")
    refresh_sightings(records, output_dir)
    return refresh_sightings(records, output_dir)


def run_snapshot(
    spark: SparkSession, data_dir: str, run_id: int | None = None
) -> DataFrame:
    """Return the lookups and answers of one run, defaulting to the latest finished run."""
    snapshot = runs.run_snapshot(HistoryStore(spark, data_dir).history(), run_id)
    return facts.lookups_with_answers(snapshot).select(
        "run_id", "name", "record_type", "status", "value", "ttl"
    )


def run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two latest finished runs, lookup by lookup."""
    store = HistoryStore(spark, data_dir)
    run_ids = runs.latest_run_ids(store.runs, 2)
    new_run_id, old_run_id = run_ids if len(run_ids) == 2 else (None, None)
    return changes.run_diff(store.log, store.records, old_run_id, new_run_id)


def record_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every added or removed value, such as rotated addresses and new mail hosts."""
    store = HistoryStore(spark, data_dir)
    return changes.record_changes(store.log, store.records)


def record_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each record was published, for point-in-time queries."""
    store = HistoryStore(spark, data_dir)
    return changes.record_validity_intervals(store.log, store.records)


def answers_at_verdict_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domain's known addresses as of the time an analyst labelled it."""
    store = HistoryStore(spark, data_dir)
    return state.answers_at_verdict_time(
        read_input(spark, data_dir, "domain_labels"), store.log, store.records
    )


def stopped_resolving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each transition of a domain from resolving to nonexistent."""
    store = HistoryStore(spark, data_dir)
    return availability.find_resolution_stops(store.domains, store.log)


def outage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return domain outages with their duration and recovery status."""
    store = HistoryStore(spark, data_dir)
    return availability.find_outage_intervals(store.domains, store.log, store.runs)


def address_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how quickly each domain rotates its IPv4 addresses."""
    store = HistoryStore(spark, data_dir)
    return changes.address_rotation(store.domains, store.records)


def primary_mx_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes to each domain's primary MX host."""
    store = HistoryStore(spark, data_dir)
    return changes.primary_mx_changes(store.domains, store.records)


def nameserver_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report domain migrations between DNS providers."""
    return providers.nameserver_migrations(HistoryStore(spark, data_dir).records)


def provider_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each DNS provider's share of domains per run."""
    return providers.provider_concentration(HistoryStore(spark, data_dir).records)


def ipv6_adoption_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report IPv6 readiness per run, with counts of domains that gained or lost it."""
    store = HistoryStore(spark, data_dir)
    return runs.ipv6_adoption_by_run(store.runs, store.log)
