"""Tables maintained by streaming aggregations over a feed. Each state row is bounded in size."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    window,
)

from zonetrail.functions import statuses
from zonetrail.functions.rdata import ADDRESS_TYPES
from zonetrail.functions.times import HOUR, to_micros
from zonetrail.ingestion.derived import refresh_known_values
from zonetrail.operators.registry import domain_names
from zonetrail.operators.resolution import (
    MAX_ATTEMPTS,
    filter_complete_results,
    select_final_attempts,
    latest_results,
    filter_valid_attempts,
)
from zonetrail.operators.signals import FAST_FLUX_MAX_TTL, FAST_FLUX_MIN_ADDRESSES
from zonetrail.operators.state import RECORD_KEY
from zonetrail.schemas import QUESTION_KEY
from zonetrail.sources.upserts import UpsertTable
from zonetrail.streaming.jobs import (
    StreamJob,
    create_upsert_job,
    once_each,
    upsert_batch_once,
)


def _windows(length: timedelta, slide: timedelta) -> Column:
    return window(
        "resolved_at",
        f"{to_micros(length)} microseconds",
        f"{to_micros(slide)} microseconds",
    )


def _with_window_start(windowed: DataFrame) -> DataFrame:
    return windowed.withColumn("window", col("window.start")).withColumnRenamed(
        "window", "window_start"
    )


def collapse_retries(
    responses: DataFrame, folder: str, max_attempts: int = MAX_ATTEMPTS
) -> StreamJob:
    """Reduce a stream of attempts to one outcome per DNS question, updated as new attempts arrive."""
    attempts = filter_valid_attempts(responses, max_attempts).dropDuplicates(
        ["response_id"]
    )
    outcomes = select_final_attempts(attempts, count("*").alias("n_tries"))
    return create_upsert_job(
        outcomes.select(*QUESTION_KEY, "response_id", "status", "records", "n_tries"),
        folder,
        QUESTION_KEY,
    )


def live_state(feed: DataFrame, folder: str) -> StreamJob:
    """Track each name's current answers. Failed lookups are ignored, and late ones never overwrite newer results."""
    latest = latest_results(feed.filter(statuses.is_conclusive()))
    values = statuses.record_values().alias("live_values")
    return create_upsert_job(
        latest.select(*QUESTION_KEY, "status", values, "resolved_at"),
        folder,
        QUESTION_KEY,
    )


def status_windows(feed: DataFrame, folder: str, length: timedelta = HOUR) -> StreamJob:
    """Compute status counts and the success rate per window and record type. Unknown statuses count as errors."""
    status = col("status")
    non_error_statuses = [name for name in statuses.STATUSES if name != statuses.ERROR]
    metrics = (
        filter_complete_results(feed)
        .select("result_id", "record_type", "status", "resolved_at")
        .transform(once_each)
        .groupBy(_windows(length, length), "record_type")
        .agg(
            count("*").alias("n_lookups"),
            *(
                count_if(status == name).alias(f"n_{name}")
                for name in non_error_statuses
            ),
            count_if(~status.isin(*non_error_statuses)).alias("n_error"),
            (count_if(~statuses.is_failure()) / count("*")).alias("success_rate"),
        )
    )
    return create_upsert_job(
        _with_window_start(metrics), folder, ["window_start", "record_type"]
    )


def fast_flux(
    feed: DataFrame,
    folder: str,
    length: timedelta = 24 * HOUR,
    slide: timedelta = 6 * HOUR,
    max_ttl: float = FAST_FLUX_MAX_TTL,
    min_addresses: int = FAST_FLUX_MIN_ADDRESSES,
) -> StreamJob:
    """Alert on names with many low-TTL addresses in a sliding window.

    An alert is retracted if later rows raise its window's mean TTL above ``max_ttl``.
    """
    lookups = filter_complete_results(feed).filter(
        (col("status") == statuses.OK) & col("record_type").isin(*ADDRESS_TYPES)
    )

    def explode_windowed_answers(df: DataFrame) -> DataFrame:
        answers = df.select("name", "resolved_at", inline("records")).dropna(
            subset="value"
        )
        return answers.select("name", _windows(length, slide), "value", "ttl")

    # Streaming does not support distinct counts, and a set in the state could grow without bound. Instead,
    # one branch deduplicates addresses per window, and the other keeps every TTL.
    addresses = explode_windowed_answers(lookups).drop("ttl").dropDuplicates()
    ttls = explode_windowed_answers(once_each(lookups)).drop("value")
    windows = (
        addresses.unionByName(ttls, allowMissingColumns=True)
        .groupBy("name", "window")
        .agg(count("value").alias("n_addresses"), avg("ttl").alias("avg_ttl"))
        .filter(col("n_addresses") >= min_addresses)
    )
    is_retracted = coalesce(col("avg_ttl") > max_ttl, lit(True))
    return create_upsert_job(
        _with_window_start(windows).withColumn("deleted", is_retracted),
        folder,
        ["name", "window_start"],
    )


def new_values(
    feed: DataFrame, folder: str, domains: DataFrame, records: DataFrame
) -> StreamJob:
    """Track answers that are absent from the history for their name and record type, with their first-seen time.

    Each answer is classified once, on first arrival, against the history's distinct answers. Those are stored in
    ``folder`` and refreshed when this function is called. A micro-batch with no unclassified answers skips them.
    """
    key = [*QUESTION_KEY, "value"]
    known_values = refresh_known_values(records, f"{folder}/known")
    answer_stats = (
        filter_complete_results(feed)
        .filter(col("status") == statuses.OK)
        .transform(once_each)
        .withColumn("value", explode(statuses.record_values()))
        .groupBy(*key)
        .agg(F.min("resolved_at").alias("first_seen"), count("*").alias("n_sightings"))
    )
    flag_columns = {"known_domain": lit(True), "known_value": lit(True)}
    table = UpsertTable(
        feed.sparkSession,
        f"{folder}/table",
        key,
        answer_stats.withColumns(flag_columns).schema,
    )

    def classify_answers(batch: DataFrame) -> DataFrame:
        # Semi-join each stored table to the batch first, so it is scanned but need not be shuffled.
        stored_flags = (
            table.all_versions()
            .join(batch, key, "left_semi")
            .select(*key, *flag_columns)
            .distinct()
        )
        unclassified = batch.join(stored_flags, key, "left_anti")
        if unclassified.isEmpty():
            return batch.join(stored_flags, key)
        candidates = unclassified.join(
            domain_names(domains).join(batch, "name", "left_semi"), "name", "left"
        )
        matched = known_values.join(candidates, RECORD_KEY, "left_semi").withColumn(
            "held", lit(True)
        )
        flags = [
            (count(column) > 0).alias(name)
            for column, name in zip(("domain_id", "held"), flag_columns)
        ]
        newly_classified = (
            candidates.join(matched, RECORD_KEY, "left")
            .groupBy(*batch.columns)
            .agg(*flags)
        )
        return batch.join(stored_flags, key).unionByName(newly_classified)

    def read() -> DataFrame:
        return table.read(where=~col("known_value")).select(
            *key, "known_domain", "first_seen", "n_sightings"
        )

    return StreamJob(
        answer_stats,
        folder,
        lambda batch, version: upsert_batch_once(
            table, batch, version, classify_answers
        ),
        read,
    )
