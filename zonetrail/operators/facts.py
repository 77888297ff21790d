"""Conversions between lookup results and rows of the two fact tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, inline, lit

from zonetrail.operators.skew import salted_join
from zonetrail.schemas import LOOKUP_KEY, History


def in_run(results: DataFrame, run_id: int, at: datetime | None = None) -> DataFrame:
    """Add ``run_id`` to the results and fill null ``resolved_at`` values with ``at`` (default: now)."""
    resolved_at = coalesce("resolved_at", lit(at or datetime.now(UTC)))
    return results.withColumns(
        {"run_id": lit(run_id).cast("long"), "resolved_at": resolved_at}
    )


def log_lookups(results: DataFrame, domain: str = "domain_id") -> DataFrame:
    """Return one ``resolution_log`` row per result, including failures. The store assigns the ``id``."""
    return results.select(domain, "run_id", "record_type", "status", "resolved_at")


def explode_records(results: DataFrame, domain: str = "domain_id") -> DataFrame:
    """Return one ``dns_records`` row per non-null answer value, regardless of status. The store assigns the ``id``."""
    answers = results.select(
        domain,
        "run_id",
        "record_type",
        inline("records"),
        col("resolved_at").alias("collected_at"),
    )
    return answers.filter(col("value").isNotNull())


def lookups_with_answers(history: History) -> DataFrame:
    """Join logged lookups to their domain ``name`` and answers, one row per answer.

    A lookup without answers gets one row with null ``value`` and ``ttl``.
    """
    answers = history.records.select(
        *LOOKUP_KEY, "value", "ttl", col("id").alias("record_id")
    )
    return salted_join(
        answers,
        _lookups_with_names(history),
        LOOKUP_KEY,
        spread_by=["record_id"],
        how="right",
    )


def lookups_with_answer_counts(history: History) -> DataFrame:
    """Return logged lookups with their domain ``name`` and answer count, ``n_records``."""
    counts = history.records.groupBy(*LOOKUP_KEY).agg(count("*").alias("n_records"))
    return (
        _lookups_with_names(history)
        .join(counts, LOOKUP_KEY, "left")
        .fillna({"n_records": 0})
    )


def _lookups_with_names(history: History) -> DataFrame:
    return history.log.join(
        history.domains.withColumnRenamed("id", "domain_id"), "domain_id"
    )
