"""Per-domain features for machine learning models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, try_divide, when

from zonetrail.functions.mail import starts_with_spf
from zonetrail.functions.rdata import STANDARD_TYPES
from zonetrail.functions.statuses import is_failure
from zonetrail.operators.availability import is_up
from zonetrail.operators.changes import record_changes
from zonetrail.operators.registry import domain_names


def count_column(record_type: str) -> str:
    """Return the name of the count column for a record type."""
    return f"n_{record_type.lower()}"


def counts_by_type(record_types: Sequence[str] = STANDARD_TYPES) -> list[Column]:
    """Return aggregate expressions that count the rows of each record type."""
    return [
        count_if(col("record_type") == name).alias(count_column(name))
        for name in record_types
    ]


def domain_features(
    domains: DataFrame, log: DataFrame, records: DataFrame
) -> DataFrame:
    """Build one feature row per domain: record counts, TTLs, IPv6 and SPF flags, reliability and change count."""
    record_features = records.groupBy("domain_id").agg(
        *counts_by_type(),
        avg("ttl").alias("avg_ttl"),
        F.min("ttl").alias("min_ttl"),
        F.max("ttl").alias("max_ttl"),
        bool_or(col("record_type") == "AAAA").alias("has_ipv6"),
        bool_or((col("record_type") == "TXT") & starts_with_spf(col("value"))).alias(
            "has_spf"
        ),
    )
    change_counts = (
        record_changes(log, records)
        .groupBy("domain_id")
        .agg(count("*").alias("n_changes"))
    )
    features = domain_names(domains)
    for feature_group in (record_features, _reliability_features(log), change_counts):
        features = features.join(feature_group, "domain_id", "left")
    count_columns = [*map(count_column, STANDARD_TYPES), "n_changes"]
    columns = [*features.drop("domain_id", "stopped").columns, "stopped"]
    return features.select(*columns).fillna(0, count_columns).fillna(False)


def _reliability_features(log: DataFrame) -> DataFrame:
    """Compute ``domain_id, success_rate, stopped`` in a single pass over the log."""
    per_run = log.groupBy("domain_id", "run_id").agg(
        count("*").alias("attempts"), count_if(is_failure()).alias("failures"), is_up()
    )
    first_up = F.min(when(col("is_up"), col("run_id")))
    last_down = F.max(when(~col("is_up"), col("run_id")))
    success_rate = (F.sum("attempts") - F.sum("failures")) / F.sum("attempts")
    return per_run.groupBy("domain_id").agg(
        success_rate.alias("success_rate"), (first_up < last_down).alias("stopped")
    )


def count_distinct_values(records: DataFrame) -> DataFrame:
    """Return distinct value counts per standard record type, and ``avg_ttl``, for each domain with records."""
    per_value = records.groupBy("domain_id", "record_type", "value").agg(
        F.sum("ttl").alias("ttl_sum"), count("ttl").alias("ttl_count")
    )
    return per_value.groupBy("domain_id").agg(
        *counts_by_type(),
        try_divide(F.sum("ttl_sum"), F.sum("ttl_count")).alias("avg_ttl"),
    )
