"""Run-level totals, snapshots and run-over-run trends.

Window functions here operate on aggregates with one row per run, or on series with one lookup per run.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lit,
    try_divide,
)

from zonetrail.functions.statuses import OK, is_conclusive, is_failure
from zonetrail.functions.times import seconds_between
from zonetrail.operators.registry import filter_registered
from zonetrail.schemas import History
from zonetrail.sources.scratch import materialize


def _join_all_runs(runs: DataFrame, *run_metrics: DataFrame) -> DataFrame:
    joined = runs.withColumnRenamed("id", "run_id")
    for metrics in run_metrics:
        joined = joined.join(metrics, "run_id", "left")
    return joined.fillna(0)


def _record_totals(records: DataFrame) -> DataFrame:
    return records.groupBy("run_id").agg(count("*").alias("total_records"))


def _lookups_by_run_and_type(log: DataFrame) -> DataFrame:
    return log.groupBy("run_id", "record_type").agg(
        count("*").alias("n_lookups"), count_if(is_failure()).alias("n_failures")
    )


def _lookup_totals(log: DataFrame) -> DataFrame:
    return (
        _lookups_by_run_and_type(log)
        .groupBy("run_id")
        .agg(
            count("*").alias("n_record_types"),
            F.sum("n_lookups").alias("n_lookups"),
            F.sum("n_failures").alias("total_errors"),
        )
    )


def run_totals(runs: DataFrame, log: DataFrame, records: DataFrame) -> DataFrame:
    """Return ``run_id, finished, n_lookups, total_records, total_errors`` for every run."""
    finished = col("finished_at").isNotNull().alias("finished")
    totals = _join_all_runs(runs, _lookup_totals(log), _record_totals(records))
    return totals.select(
        "run_id", finished, "n_lookups", "total_records", "total_errors"
    )


def run_summary(runs: DataFrame, log: DataFrame, records: DataFrame) -> DataFrame:
    """Return the size, totals and duration of every run. Duration is null for unfinished runs."""
    domain_counts = log.groupBy("run_id").agg(
        count_distinct("domain_id").alias("n_domains")
    )
    return _join_all_runs(
        runs, domain_counts, _lookup_totals(log), _record_totals(records)
    ).select(
        "run_id",
        "n_domains",
        "n_record_types",
        "n_lookups",
        "total_records",
        "total_errors",
        seconds_between("started_at", "finished_at").alias("duration_seconds"),
    )


def domain_totals(log: DataFrame, records: DataFrame) -> DataFrame:
    """Return ``run_id, domain_id, n_lookups, n_errors, n_records`` for each run and domain in either fact table."""
    facts = log.unionByName(
        records.withColumn("is_record", lit(True)), allowMissingColumns=True
    )
    return facts.groupBy("run_id", "domain_id").agg(
        count_if(col("is_record").isNull()).alias("n_lookups"),
        count_if(col("is_record").isNull() & is_failure()).alias("n_errors"),
        count("is_record").alias("n_records"),
    )


def run_ledger(history: History) -> DataFrame:
    """Return :func:`run_totals` plus ``new_domains``, the number of registered domains first logged in each run."""
    first_runs = filter_registered(
        history.log.groupBy("domain_id").agg(F.min("run_id").alias("run_id")),
        history.domains,
    )
    new_domain_counts = first_runs.groupBy("run_id").agg(
        count("*").alias("new_domains")
    )
    return (
        run_totals(history.runs, history.log, history.records)
        .join(new_domain_counts, "run_id", "left")
        .fillna({"new_domains": 0})
        .select(
            "run_id",
            "finished",
            "new_domains",
            "n_lookups",
            "total_records",
            "total_errors",
        )
    )


def partial_runs(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Return unfinished runs with their progress metrics."""
    unfinished = runs.filter(col("finished_at").isNull()).drop("finished_at")
    progress = (
        log.join(unfinished.select(col("id").alias("run_id")), "run_id", "left_semi")
        .groupBy("run_id")
        .agg(
            count_distinct("domain_id").alias("n_domains"),
            count("*").alias("n_lookups"),
            F.max("resolved_at").alias("last_resolved_at"),
        )
    )
    return _join_all_runs(unfinished, progress)


def latest_run_ids(runs: DataFrame, limit: int, finished: bool = True) -> list[int]:
    """Return up to ``limit`` ids of finished (or unfinished) runs, newest first.

    The ids are collected as Python ints so that filtering on them enables partition pruning on the fact tables.
    """
    matching = runs.filter(col("finished_at").isNotNull() == finished)
    return [run.id for run in matching.orderBy(desc("id")).select("id").take(limit)]


def latest_run_id(runs: DataFrame, finished: bool = True) -> int | None:
    """Return the id of the latest finished (or unfinished) run, or ``None`` if there is none."""
    return next(iter(latest_run_ids(runs, 1, finished)), None)


def filter_history_by_run(history: History, run_id: int | None) -> History:
    """Filter the history to one run, keeping the full domain registry. ``None`` matches no run."""
    in_run = col("run_id") == lit(run_id)
    return History(
        runs=history.runs.filter(col("id") == lit(run_id)),
        domains=history.domains,
        records=history.records.filter(in_run),
        log=history.log.filter(in_run),
    )


def run_snapshot(history: History, run_id: int | None = None) -> History:
    """Return one run and the domains it queried. Defaults to the latest finished run, or empty if there is none."""
    run = filter_history_by_run(
        history, latest_run_id(history.runs) if run_id is None else run_id
    )
    queried_domains = run.domains.join(
        run.log.select(col("domain_id").alias("id")).distinct(), "id", "left_semi"
    )
    # Most reports read the domains, so materialize them to avoid recomputing them from the log each time.
    return replace(run, domains=materialize(queried_domains, "visited-domains"))


def failure_spikes(log: DataFrame, factor: float = 2.0) -> DataFrame:
    """Compute the failure rate per run and record type, flagging rates above ``factor`` times that of prior runs."""
    prior_runs_window = (
        Window.partitionBy("record_type")
        .orderBy("run_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rates = _lookups_by_run_and_type(log).withColumns(
        {
            "failure_rate": col("n_failures") / col("n_lookups"),
            "baseline_rate": F.sum("n_failures").over(prior_runs_window)
            / F.sum("n_lookups").over(prior_runs_window),
        }
    )
    is_spike = col("failure_rate") > factor * col("baseline_rate")
    return rates.withColumn("is_spike", coalesce(is_spike, lit(False)))


def ipv6_adoption_by_run(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Return each run's share of checked domains with IPv6, and how many domains gained or lost it."""
    is_ready = col("status") == OK
    aaaa_lookups = log.filter((col("record_type") == "AAAA") & is_conclusive()).select(
        "run_id",
        is_ready.alias("ready"),
        lag(is_ready)
        .over(Window.partitionBy("domain_id").orderBy("run_id"))
        .alias("was_ready"),
    )
    counts = aaaa_lookups.groupBy("run_id").agg(
        count("*").alias("n_checked"),
        count_if("ready").alias("n_ready"),
        count_if(col("ready") & ~col("was_ready")).alias("n_gained"),
        count_if(~col("ready") & col("was_ready")).alias("n_lost"),
    )
    ready_share = try_divide("n_ready", "n_checked").alias("ready_share")
    return _join_all_runs(runs, counts).select(
        "run_id", "n_checked", "n_ready", ready_share, "n_gained", "n_lost"
    )
