"""Resolver performance metrics computed from a run's captured attempts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    least,
    lit,
    struct,
    try_divide,
)

from zonetrail.functions.statuses import RCODE_NOERROR, RCODE_NXDOMAIN, RCODE_TIMEOUT
from zonetrail.functions.times import HOUR, floor_time
from zonetrail.operators.histograms import histogram, percentile

CANDIDATE_TIMEOUTS_MS = (250, 500, 1000, 2000, 5000)


def resolver_health(responses: DataFrame) -> DataFrame:
    """Compute attempt, retry, timeout and error counts and exact latency percentiles per resolver and UTC hour."""
    rcode = col("rcode")
    count_conditions = {
        "n_tries": lit(True),
        "n_retries": col("attempt") > 1,
        "n_timeouts": rcode == RCODE_TIMEOUT,
        "n_errors": rcode.isNull()
        | ~rcode.isin(RCODE_NOERROR, RCODE_NXDOMAIN, RCODE_TIMEOUT),
    }
    keys = ["resolver", "hour_start"]
    attempts = responses.filter(col("resolved_at").isNotNull()).select(
        "response_id",
        coalesce("resolver", lit("system")).alias("resolver"),
        floor_time("resolved_at", HOUR).alias("hour_start"),
        "attempt",
        "rcode",
        "elapsed_ms",
    )
    counts = [
        count_if(condition).alias(name) for name, condition in count_conditions.items()
    ]
    return (
        histogram(attempts.distinct(), keys, "elapsed_ms", *counts)
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            percentile("elapsed_ms", 50).alias("p50_ms"),
            percentile("elapsed_ms", 95).alias("p95_ms"),
        )
    )


def timeout_tradeoff(
    responses: DataFrame, timeouts_ms: Sequence[int] = CANDIDATE_TIMEOUTS_MS
) -> DataFrame:
    """For each timeout, count the conclusive attempts that would complete or time out, and sum the total wait time."""
    elapsed = col("elapsed_ms")
    is_conclusive = col("rcode").isin(RCODE_NOERROR, RCODE_NXDOMAIN)

    def evaluate_timeout(timeout_ms: int) -> Column:
        n_completed = count_if(is_conclusive & (elapsed <= timeout_ms))
        return struct(
            lit(timeout_ms).alias("timeout_ms"),
            n_completed.alias("n_kept"),
            (count_if(is_conclusive) - n_completed).alias("n_lost"),
            try_divide(n_completed, count_if(is_conclusive)).alias("completeness"),
            coalesce(F.sum(least(elapsed, lit(timeout_ms))), lit(0)).alias(
                "total_wait_ms"
            ),
        )

    attempts = (
        responses.filter(elapsed.isNotNull())
        .select("response_id", "rcode", "elapsed_ms")
        .distinct()
    )
    return attempts.agg(
        array(*map(evaluate_timeout, timeouts_ms)).alias("outcomes")
    ).select(inline("outcomes"))
