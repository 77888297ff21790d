"""Sessionize failed lookups into bursts.

Spark's session windows do not support update mode, and without a watermark they never close. Bursts are stored
as mergeable intervals instead: each micro-batch merges its failures into the stored bursts for the same names.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from zonetrail.functions.statuses import NXDOMAIN, is_failure
from zonetrail.functions.times import floor_time, to_micros, seconds_between
from zonetrail.operators.resolution import filter_complete_results
from zonetrail.sources.upserts import UpsertTable
from zonetrail.streaming.jobs import StreamJob, once_each, upsert_batch_once

BURST_KEY = ["name", "first_at"]


def failure_bursts(
    feed: DataFrame,
    folder: str,
    max_gap: timedelta = timedelta(minutes=30),
    min_failures: int = 3,
) -> StreamJob:
    """Track bursts of at least ``min_failures`` failures per name, each within ``max_gap`` of the previous failure.

    Shorter bursts are stored too, because a late failure may extend them or merge two of them.
    """
    failures = (
        filter_complete_results(feed)
        .filter(is_failure())
        .select("result_id", "name", "status", "resolved_at")
        .transform(once_each)
        .select(
            "name",
            col("resolved_at").alias("first_at"),
            col("resolved_at").alias("last_at"),
            lit(1).cast("long").alias("n_failures"),
            (col("status") == NXDOMAIN).cast("long").alias("n_nxdomain"),
        )
    )
    table = UpsertTable(
        feed.sparkSession,
        f"{folder}/table",
        BURST_KEY,
        failures.schema,
        sorted_by="last_at",
    )

    def write_batch(batch: DataFrame, version: int) -> None:
        def compute_changes(new_failures: DataFrame) -> DataFrame:
            # Skip bursts that ended more than max_gap before the batch's first failure, since they cannot change.
            cutoff_micros = new_failures.agg(
                unix_micros(F.min("first_at")) - to_micros(max_gap)
            ).first()[0]
            is_recent = col("last_at") >= timestamp_micros(
                lit(cutoff_micros).cast("long")
            )
            return _revised(
                table.read(before=version, where=is_recent), new_failures, max_gap
            )

        upsert_batch_once(table, batch, version, compute_changes)

    return StreamJob(
        failures,
        folder,
        write_batch,
        lambda: table.read().filter(col("n_failures") >= min_failures),
    )


def _burst_aggregates() -> dict[str, Column]:
    return {
        "first_at": F.min("first_at"),
        "last_at": F.max("last_at"),
        "n_failures": F.sum("n_failures"),
        "n_nxdomain": F.sum("n_nxdomain"),
    }


def _revised(stored: DataFrame, failures: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return the bursts the failures start or extend, plus a tombstone for each stored burst merged into another."""
    # Failures in one max_gap time bucket always share a burst, so pre-aggregating leaves even a hot key few intervals.
    bucketed = (
        failures.groupBy("name", floor_time("first_at", max_gap).alias("slot"))
        .agg(
            *(aggregate.alias(name) for name, aggregate in _burst_aggregates().items())
        )
        .drop("slot")
    )
    affected = stored.join(bucketed, "name", "left_semi")
    intervals = bucketed.withColumn("is_new", lit(True)).unionByName(
        affected.withColumn("is_new", lit(False))
    )

    name_window = Window.partitionBy("name").orderBy("first_at", "is_new")
    gap = seconds_between(
        F.max("last_at").over(name_window.rowsBetween(Window.unboundedPreceding, -1)),
        "first_at",
    )
    burst_window = Window.partitionBy("name", "burst")
    # A burst's first interval holds its totals. Later stored intervals are merged into it and become tombstones.
    totals = {
        name: when(col("opens"), aggregate.over(burst_window)).otherwise(col(name))
        for name, aggregate in _burst_aggregates().items()
    }
    return (
        intervals.withColumn(
            "opens", coalesce(gap > max_gap.total_seconds(), lit(True))
        )
        .withColumn("burst", count_if("opens").over(name_window))
        .withColumns(
            {
                **totals,
                "touched": bool_or("is_new").over(burst_window),
                "deleted": ~col("opens"),
            }
        )
        .filter(col("touched") & (col("opens") | ~col("is_new")))
    )
