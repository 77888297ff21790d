"""Reduce captured attempts, or a feed of completed lookups, to one result per lookup.

A *result* has ``name, record_type, status, records, resolved_at``. Every resolver produces results,
and ingestion stores them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    lit,
    max_by,
    struct,
    when,
)

from zonetrail.functions.names import is_malformed
from zonetrail.functions.statuses import (
    ERROR,
    OK,
    is_failure,
    reply_records,
    reply_status,
)
from zonetrail.schemas import ANSWER_RECORDS, QUESTION_KEY

MAX_ATTEMPTS = 2


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add ``status`` and ``records`` to rows that have ``rcode``, ``answers`` and ``ttl``."""
    return responses.withColumn(
        "status", reply_status(col("rcode"), col("answers"))
    ).withColumn("records", reply_records(col("status"), col("answers"), col("ttl")))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate captured attempts and derive ``status``, ``is_error`` and ``records`` for each."""
    attempts = responses.select(
        "response_id", *QUESTION_KEY, "attempt", "rcode", "answers", "ttl"
    ).distinct()
    return with_outcome(attempts).select(
        "response_id",
        *QUESTION_KEY,
        "attempt",
        "status",
        is_failure().alias("is_error"),
        "records",
    )


def filter_valid_attempts(
    responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return the attempts with a non-null question key and an attempt number from 1 to ``max_attempts``."""
    return responses.dropna(subset=QUESTION_KEY).filter(
        col("attempt").between(1, max_attempts)
    )


def select_final_attempts(
    attempts: DataFrame, *agg_exprs: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the final attempt for each question: the first ``ok`` attempt, or the last if none is ``ok``.

    This is a single aggregation with a fixed-size buffer, so it also supports streaming. ``keep`` lists extra
    columns to retain from the selected attempt, such as ``rcode`` and ``resolver``.
    """
    is_ok = reply_status(col("rcode"), col("answers")) == OK

    def build_sort_key(column: str) -> Column:
        # Bitwise NOT reverses the order of ok attempts without the overflow risk of negation.
        return when(is_ok, bitwise_not(column)).otherwise(col(column)).alias(column)

    precedence = struct(
        is_ok.alias("is_ok"), build_sort_key("attempt"), build_sort_key("response_id")
    )
    raw_columns = [name for name in ("rcode", "answers", "ttl") if name not in keep]
    reply = struct("response_id", "resolved_at", *raw_columns, *keep)
    final_attempts = (
        attempts.withColumn("precedence", precedence)
        .groupBy(*QUESTION_KEY)
        .agg(max_by(reply, "precedence").alias("reply"), *agg_exprs)
    )
    return with_outcome(final_attempts.select("*", "reply.*")).drop(
        "reply", *raw_columns
    )


def collapse_retries(
    responses: DataFrame, max_attempts: int = MAX_ATTEMPTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one result per question with captured attempts, ignoring attempts beyond ``max_attempts``."""
    final_attempts = select_final_attempts(
        filter_valid_attempts(responses, max_attempts), keep=keep
    )
    return final_attempts.select(
        *QUESTION_KEY, "status", "records", "resolved_at", *keep
    )


def resolve_captured(
    plan: DataFrame,
    responses: DataFrame,
    max_attempts: int = MAX_ATTEMPTS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Join each planned lookup to its result from the captured attempts. Unmatched lookups get status ``error``."""
    return plan.join(
        collapse_retries(responses, max_attempts, keep), QUESTION_KEY, "left"
    ).select(
        *plan.columns,
        coalesce("status", lit(ERROR)).alias("status"),
        coalesce("records", array().cast(ANSWER_RECORDS)).alias("records"),
        "resolved_at",
        *keep,
    )


def error_causes(plan: DataFrame, responses: DataFrame) -> DataFrame:
    """Return ``name, record_type, cause, rcode, resolver`` for each planned lookup that ends in ``error``.

    The cause is the first match among ``malformed_name``, ``no_response``, ``server_failure``, ``refused``
    and ``other``. ``rcode`` and ``resolver`` come from the final attempt.
    """
    attempts = responses.withColumn("answered", lit(True))
    errors = resolve_captured(
        plan, attempts, keep=["rcode", "resolver", "answered"]
    ).filter(col("status") == ERROR)
    cause = (
        when(is_malformed(col("name")), "malformed_name")
        .when(col("answered").isNull(), "no_response")
        .when(col("rcode") == "SERVFAIL", "server_failure")
        .when(col("rcode") == "REFUSED", "refused")
        .otherwise("other")
    )
    return errors.select(*QUESTION_KEY, cause.alias("cause"), "rcode", "resolver")


def filter_complete_results(feed: DataFrame) -> DataFrame:
    """Drop lookup feed rows with a null question key column, ``status`` or ``resolved_at``."""
    return feed.dropna(subset=[*QUESTION_KEY, "status", "resolved_at"])


def latest_results(feed: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest complete result per question in a feed. ``within`` lists additional grouping columns."""
    latest = max_by(
        struct("status", "records", "resolved_at"), struct("resolved_at", "result_id")
    )
    grouped = (
        filter_complete_results(feed)
        .groupBy(*within, *QUESTION_KEY)
        .agg(latest.alias("newest"))
    )
    return grouped.select(*within, *QUESTION_KEY, "newest.*")
