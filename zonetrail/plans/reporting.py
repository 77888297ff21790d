"""Reporting jobs for the stored DNS history and collection health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from zonetrail.ingestion.validation import validate
from zonetrail.operators import quality, reports, resolvers, runs
from zonetrail.schemas import History
from zonetrail.sources.inputs import read_input, read_record_types
from zonetrail.sources.scratch import scratch_path
from zonetrail.sources.store import HistoryStore


def validation_suite(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the six validation reports for the full history and return each report's state and row count."""
    summary = validate(
        HistoryStore(spark, data_dir).history(),
        output or scratch_path(spark, "reports"),
    )
    return summary.select("report", "state", "row_count")


def validate_latest_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the six validation reports for the latest finished run only, so older runs cannot mask failures."""
    history = HistoryStore(spark, data_dir).history()
    run_id = runs.latest_run_id(history.runs)
    summary = validate(
        runs.run_snapshot(history, run_id), output or scratch_path(spark, "reports")
    )
    return summary.select(
        "report", lit(run_id).cast("long").alias("run_id"), "state", "row_count"
    )


def record_count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by record type."""
    return reports.record_count_by_type(HistoryStore(spark, data_dir).records)


def records_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per domain, including domains with none."""
    store = HistoryStore(spark, data_dir)
    return reports.records_per_domain(store.domains, store.records)


def shared_nameservers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nameservers shared by multiple domains, each with its list of domains."""
    store = HistoryStore(spark, data_dir)
    return reports.shared_nameservers(store.domains, store.records)


def shared_nameserver_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per shared nameserver and domain, for providers too large for a single array."""
    store = HistoryStore(spark, data_dir)
    return reports.shared_nameserver_members(store.domains, store.records)


def ipv6_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count AAAA records per domain, including domains with none."""
    store = HistoryStore(spark, data_dir)
    return reports.ipv6_readiness(store.domains, store.records)


def ttl_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum TTL for each domain with records."""
    store = HistoryStore(spark, data_dir)
    return reports.ttl_by_domain(store.domains, store.records)


def resolution_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lookups by domain and status."""
    store = HistoryStore(spark, data_dir)
    return reports.resolution_outcomes(store.domains, store.log)


def resolution_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lookup success rate per domain."""
    store = HistoryStore(spark, data_dir)
    return reports.resolution_success_rate(store.domains, store.log)


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find domains and configured record types that never produced a record."""
    store = HistoryStore(spark, data_dir)
    return reports.coverage_gaps(
        store.domains, store.records, read_record_types(spark, data_dir)
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, totals and duration of each run."""
    store = HistoryStore(spark, data_dir)
    return runs.run_summary(store.runs, store.log, store.records)


def run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's completion status and the domains, lookups and records it added."""
    return runs.run_ledger(HistoryStore(spark, data_dir).history())


def partial_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unfinished runs and their progress."""
    store = HistoryStore(spark, data_dir)
    return runs.partial_runs(store.runs, store.log)


def failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's failure rate per record type with that of previous runs."""
    return runs.failure_spikes(HistoryStore(spark, data_dir).log)


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key, referential integrity and not-null violations in the history and ``staged_records``."""
    store = HistoryStore(spark, data_dir)
    staged_records = read_input(spark, data_dir, "staged_records")
    return quality.integrity_audit(
        History(store.opened_runs, store.domains, store.records, store.log),
        staged_records,
    )


def resolver_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly failures, retries and latency per resolver."""
    return resolvers.resolver_health(read_input(spark, data_dir, "responses"))


def timeout_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the answers lost and wait time saved with shorter timeouts."""
    return resolvers.timeout_tradeoff(read_input(spark, data_dir, "responses"))
