"""Approximate aggregation jobs that trade a bounded error for a much smaller shuffle."""

from pyspark.sql import DataFrame, SparkSession

from zonetrail.ingestion.derived import refresh_value_sketches
from zonetrail.operators import sketches
from zonetrail.sources.scratch import scratch_path
from zonetrail.sources.store import HistoryStore


def approx_nameserver_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of domains each nameserver serves."""
    return sketches.approx_nameserver_reach(HistoryStore(spark, data_dir).records)


def approx_distinct_values_by_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate per-run and cumulative distinct value counts from stored sketches."""
    stored_sketches = refresh_value_sketches(
        HistoryStore(spark, data_dir).records, output or scratch_path(spark, "sketches")
    )
    return sketches.distinct_values_by_run(stored_sketches)


def approx_ttl_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate TTL quantiles for each record type."""
    return sketches.approx_ttl_quantiles(HistoryStore(spark, data_dir).records)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent answers, such as parking addresses and widely shared nameservers."""
    return sketches.approx_frequent_values(HistoryStore(spark, data_dir).records)
