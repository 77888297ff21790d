"""Jobs that train a model on the history. Predictive jobs also log evaluation metrics on a holdout set."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from zonetrail.models import anomalies, embeddings, forecasts, malicious, segments
from zonetrail.sources.inputs import read_input
from zonetrail.sources.store import HistoryStore

# Default cutoffs for the time-based train/test splits.
VERDICT_TEST_FROM = datetime(2025, 3, 16, tzinfo=UTC)
FORECAST_CUTOFF = datetime(2025, 3, 17, tzinfo=UTC)


def malicious_domain_classifier(
    spark: SparkSession, data_dir: str, test_from: datetime = VERDICT_TEST_FROM
) -> DataFrame:
    """Predict the probability that each domain is malicious, training on earlier analyst verdicts."""
    labels = read_input(spark, data_dir, "domain_labels")
    return malicious.classify_domains(
        HistoryStore(spark, data_dir).history(), labels, test_from
    ).scores


def stop_resolving_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Predict the probability that each domain resolving up to the cutoff becomes nonexistent after it."""
    return forecasts.forecast_stops(
        HistoryStore(spark, data_dir).history(), cutoff
    ).scores


def record_change_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use prior lookups to predict the probability that answers changed in the latest lookup per domain and type."""
    store = HistoryStore(spark, data_dir)
    return forecasts.forecast_changes(store.log, store.records).scores


def domain_profile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster domains into at most eight segments by record diversity."""
    store = HistoryStore(spark, data_dir)
    return segments.profile_segments(store.domains, store.records)


def domain_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each domain from its records, TTLs and failures."""
    store = HistoryStore(spark, data_dir)
    return anomalies.anomaly_scores(store.domains, store.log, store.records)


def domain_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding for each domain from its shared nameservers, mail hosts and addresses."""
    store = HistoryStore(spark, data_dir)
    return embeddings.domain_embeddings(store.domains, store.records)
