"""Collection runs: resolve a lookup plan and append the results to a store."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    size,
    sort_array,
    struct,
)

from zonetrail.functions.statuses import is_failure
from zonetrail.ingestion.staging import Staging, registered
from zonetrail.operators import facts
from zonetrail.operators.bulk import build_lookup_batches
from zonetrail.operators.registry import (
    attach_domain_ids,
    domain_names,
    with_domain_names,
)
from zonetrail.operators.resolution import resolve_captured
from zonetrail.operators.targets import expand_lookups, target_names
from zonetrail.schemas import ANSWER_RECORDS, LOOKUP_KEY, SERIES_KEY
from zonetrail.sources.clients import LookupClient, LookupOptions, dnspython_client
from zonetrail.sources.inputs import require_columns
from zonetrail.sources.store import HistoryStore, StoreError

logger = logging.getLogger(__name__)

# Takes a plan with name and record_type columns and adds status, records, resolved_at and optionally rcode.
# Returns the rows in one or more batches; each batch is written before the next is computed.
Resolver = Callable[[DataFrame, LookupOptions], Sequence[DataFrame]]


def captured(responses: DataFrame) -> Resolver:
    """Create a resolver that replays captured attempts. The timeout and nameservers were fixed at capture time."""
    return lambda plan, options: [
        resolve_captured(plan, responses, options.max_attempts, keep=["rcode"])
    ]


def live_resolver(client: LookupClient = dnspython_client) -> Resolver:
    """Create a resolver that calls a DNS client on the executors."""
    return lambda plan, options: build_lookup_batches(plan, client, options)


@dataclass(frozen=True)
class RunReport:
    """Summary counts for a completed run."""

    run_id: int
    n_lookups: int
    total_records: int
    total_errors: int


def collect(
    store: HistoryStore,
    targets: DataFrame,
    record_types: Sequence[str],
    resolver: Resolver,
    options: LookupOptions = LookupOptions(),
) -> RunReport:
    """Look up each record type for every target in a new run. Failed lookups are logged, not raised."""
    require_columns(targets, ["domain"], "the target list")
    run_id = store.start_run()
    with registered(store, target_names(targets)) as domains:
        return _finish_run(
            store,
            run_id,
            resolver(expand_lookups(domain_names(domains), record_types), options),
        )


def collect_plan(
    store: HistoryStore,
    plan: DataFrame,
    resolver: Resolver,
    options: LookupOptions = LookupOptions(),
) -> RunReport:
    """Execute only the planned lookups in a new run. The run is completed even if the plan is empty."""
    run_id = store.start_run()
    with registered(store, plan) as domains:
        return _finish_run(
            store, run_id, resolver(attach_domain_ids(plan, domains), options)
        )


def append_results(store: HistoryStore, results: DataFrame) -> RunReport:
    """Append externally resolved lookups as a new run. Expects one result per DNS query."""
    return collect_plan(store, results, lambda resolved, options: [resolved])


def resume_run(
    store: HistoryStore,
    run_id: int,
    targets: DataFrame,
    record_types: Sequence[str],
    resolver: Resolver,
    options: LookupOptions = LookupOptions(),
) -> RunReport:
    """Resume an interrupted run, executing only the lookups that are not already logged or staged."""
    require_columns(targets, ["domain"], "the target list")
    run = store.ledger.filter(col("id") == run_id).first()
    if run is None or run.finished_at is not None:
        raise StoreError(f"{store.root} has no unfinished run {run_id}")
    if run.delivery is not None:
        raise StoreError(
            f"run {run_id} came from a feed; restart its stream to complete it"
        )
    staging = Staging(store, run_id)
    staging.append_records()
    staging.append_log()
    in_run = col("run_id") == run_id
    run_log = store.log.filter(in_run)
    n_records = store.records.filter(in_run).count()
    n_lookups, n_errors = run_log.agg(count("*"), count_if(is_failure())).first()
    with registered(store, target_names(targets)) as domains:
        pending_lookups = expand_lookups(domain_names(domains), record_types).join(
            run_log, SERIES_KEY, "left_anti"
        )
        return _finish_run(
            store,
            run_id,
            resolver(pending_lookups, options),
            totals=(n_lookups, n_records, n_errors),
        )


def recover(store: HistoryStore) -> list[int]:
    """Complete every run that was interrupted after staging all its results, and return their ids."""
    staging_areas = Staging.interrupted(store)
    for staging in staging_areas:
        staging.complete()
    return [run_id for staging in staging_areas for run_id in staging.run_ids]


def read_stored_lookups(store: HistoryStore, run_id: int) -> DataFrame:
    """Return a run's log rows with their ``name``, staged ``rcode`` and sorted ``records``."""
    in_run = col("run_id") == run_id
    # A lookup's answers come from a single DNS message, which bounds the size of the collected list.
    answers = sort_array(collect_list(struct("value", "ttl"))).alias("records")
    lookups = (
        store.log.filter(in_run)
        .join(
            Staging(store, run_id).results().select(*LOOKUP_KEY, "rcode"),
            LOOKUP_KEY,
            "left",
        )
        .join(
            store.records.filter(in_run).groupBy(*LOOKUP_KEY).agg(answers),
            LOOKUP_KEY,
            "left",
        )
        .withColumn("records", coalesce("records", array().cast(ANSWER_RECORDS)))
    )
    return with_domain_names(lookups, store.domains)


def _finish_run(
    store: HistoryStore,
    run_id: int,
    batches: Sequence[DataFrame],
    totals: Sequence[int] = (0, 0, 0),
) -> RunReport:
    """Write the batches in order and complete the run. Totals are observed during the write to avoid a reread."""
    n_answers = size(F.filter("records", lambda record: record["value"].isNotNull()))
    metrics = {
        "n_lookups": count("*"),
        "total_records": F.sum(greatest(n_answers, lit(0))),
        "total_errors": count_if(is_failure()),
    }
    staging = Staging(store, run_id)
    for batch in batches:
        observation = Observation()
        observed = batch.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        staging.add(facts.in_run(observed, run_id), last=batch is batches[-1])
        staging.append_records()
        staging.append_log()
        totals = [
            total + (observation.get[name] or 0) for total, name in zip(totals, metrics)
        ]
    staging.complete()
    report = RunReport(run_id, *totals)
    logger.info("finished %s", report)
    return report
