"""Detect domain outages (NXDOMAIN) and recoveries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lag,
    lead,
    row_number,
    when,
)

from zonetrail.functions.statuses import NXDOMAIN, OK
from zonetrail.functions.times import seconds_between
from zonetrail.operators.registry import with_domain_names


def is_up() -> Column:
    """Aggregate lookups to true if any is ``ok``, false if any is ``nxdomain`` and none is ``ok``, else null."""
    return bool_or(when(col("status").isin(OK, NXDOMAIN), col("status") == OK)).alias(
        "is_up"
    )


def availability(log: DataFrame) -> DataFrame:
    """Return ``domain_id, run_id, is_up`` for each domain and run with an ``ok`` or ``nxdomain`` lookup."""
    return (
        log.filter(col("status").isin(OK, NXDOMAIN))
        .groupBy("domain_id", "run_id")
        .agg(is_up())
    )


def find_resolution_stops(domains: DataFrame, log: DataFrame) -> DataFrame:
    """Return ``name, last_ok_run_id, stopped_run_id`` for every transition from up to down."""
    run_window = Window.partitionBy("domain_id").orderBy("run_id")
    states = availability(log).withColumns(
        {
            "was_up": lag("is_up").over(run_window),
            "last_ok_run_id": lag("run_id").over(run_window),
        }
    )
    stops = states.filter(col("was_up") & ~col("is_up"))
    return with_domain_names(
        stops.select(
            "domain_id", "last_ok_run_id", col("run_id").alias("stopped_run_id")
        ),
        domains,
    )


def find_outage_intervals(
    domains: DataFrame, log: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return each interval of consecutive runs in which a domain was down, with its recovery run, if any."""
    run_window = Window.partitionBy("domain_id").orderBy("run_id")
    unbounded_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    states = availability(log).join(
        runs.select(col("id").alias("run_id"), "started_at"), "run_id"
    )
    state_changes = states.withColumns(
        {
            "was_up": lag("is_up").over(run_window),
            "position": row_number().over(run_window),
            "end_position": count("*").over(unbounded_window) + 1,
        }
    ).filter(~col("is_up").eqNullSafe(col("was_up")))
    intervals = state_changes.select(
        "domain_id",
        "is_up",
        col("run_id").alias("first_down_run_id"),
        (
            coalesce(lead("position").over(run_window), "end_position")
            - col("position")
        ).alias("n_down_runs"),
        col("was_up").isNotNull().alias("was_up"),
        lead("run_id").over(run_window).alias("recovered_run_id"),
        seconds_between("started_at", lead("started_at").over(run_window)).alias(
            "down_seconds"
        ),
    )
    return with_domain_names(intervals.filter(~col("is_up")).drop("is_up"), domains)
