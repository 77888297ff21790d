"""Jobs that write to a history store.

``output`` is the store's path. Unless a job states that it creates a new store, the store extends the history
in the data directory without copying it. If that directory is a store, pass it as ``output`` to append in place.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from zonetrail.ingestion import collection, importing, loading
from zonetrail.ingestion.staging import Staging, register_names
from zonetrail.operators import (
    facts,
    incremental,
    profiles,
    registry,
    resolution,
    runs,
    targets,
)
from zonetrail.plans import planning, reporting
from zonetrail.schemas import QUESTION_KEY, History
from zonetrail.sources.clients import LookupClient, LookupOptions, dnspython_client
from zonetrail.sources.inputs import read_input, read_record_types
from zonetrail.sources.scratch import materialize, scratch_path
from zonetrail.sources.store import HistoryStore


def ingest_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: LookupOptions = LookupOptions(),
) -> DataFrame:
    """Ingest one run from captured responses, and return the stored lookups and answers."""
    return _collect_and_list(
        spark, data_dir, output, _create_captured_resolver(spark, data_dir), options
    )


def ingest_live(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: LookupOptions = LookupOptions(),
    client: LookupClient = dnspython_client,
) -> DataFrame:
    """Ingest one run from live nameservers, and return the stored lookups and answers."""
    return _collect_and_list(
        spark, data_dir, output, collection.live_resolver(client), options
    )


def incremental_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest a run of only the lookups that are due, and return each with its reason and outcome."""
    store = _create_store_from_history(spark, data_dir, output)
    due_lookups = incremental.plan_incremental_lookups(
        planning.expand_lookups(spark, data_dir), store.history()
    )
    due_lookups = materialize(due_lookups, "due-lookups")
    report = collection.collect_plan(
        store, due_lookups, _create_captured_resolver(spark, data_dir)
    )
    stored_lookups = facts.lookups_with_answer_counts(
        runs.filter_history_by_run(store.history(), report.run_id)
    )
    return stored_lookups.join(due_lookups, QUESTION_KEY).select(
        "run_id", *QUESTION_KEY, "reason", "status", "n_records"
    )


def ingest_resume_partial_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume the latest unfinished run by resolving its remaining lookups, and return all of its lookups."""
    store = _create_store_from_history(spark, data_dir, output)
    before = store.history()
    run_id = runs.latest_run_id(before.runs, finished=False)
    if run_id is not None:
        collection.resume_run(
            store,
            run_id,
            *_read_targets_and_types(spark, data_dir),
            _create_captured_resolver(spark, data_dir),
        )
    existing_lookups = runs.filter_history_by_run(before, run_id).log.select(
        "id", lit(False).alias("resumed")
    )
    stored_lookups = facts.lookups_with_answer_counts(
        runs.filter_history_by_run(store.history(), run_id)
    )
    flagged = stored_lookups.join(existing_lookups, "id", "left").fillna(
        {"resumed": True}
    )
    return flagged.select("run_id", *QUESTION_KEY, "status", "n_records", "resumed")


def ingest_restart_after_stop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate a crash between a run's two fact table writes, recover, and return totals for every run."""
    store = _create_store_from_history(spark, data_dir, output)
    run_id = store.start_run()
    plan = _plan_with_ids(spark, data_dir, store)
    results = resolution.resolve_captured(
        plan, read_input(spark, data_dir, "responses")
    )
    staging = Staging(store, run_id)
    staging.add(facts.in_run(results, run_id))
    staging.append_records()

    reopened = HistoryStore(spark, store.root.uri)
    collection.recover(reopened)
    return runs.run_totals(reopened.runs, reopened.log, reopened.records)


def ingest_then_validate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest one run into a new store, then run the validation reports on that store."""
    store = HistoryStore.create(spark, output or scratch_path(spark, "store"))
    report = collection.collect(
        store,
        *_read_targets_and_types(spark, data_dir),
        _create_captured_resolver(spark, data_dir),
    )
    return reporting.validation_suite(
        spark, store.root.uri, f"{store.root}/reports/run-{report.run_id}"
    )


def append_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the latest result per name and type in ``lookup_results`` as one run, and return the stored rows."""
    store = _create_store_from_history(spark, data_dir, output)
    before = store.history()
    results = resolution.latest_results(read_input(spark, data_dir, "lookup_results"))
    stored_answers = _read_stored_answers(
        store, before, collection.append_results(store, results).run_id
    )
    return stored_answers.select(
        "run_id",
        "name",
        "known_id",
        "record_type",
        "status",
        "value",
        "ttl",
        "resolved_at",
    )


def import_collector_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Seed a new shared store from ``lookup_results``, import the history, and return totals per run and name.

    The import runs twice to simulate a scheduler retry. It is idempotent, so the retry leaves the store unchanged.
    """
    store = HistoryStore.create(spark, output or scratch_path(spark, "store"))
    source = HistoryStore(spark, data_dir)
    if store.next_run_id() == 1:
        collection.append_results(
            store,
            resolution.latest_results(read_input(spark, data_dir, "lookup_results")),
        )
    for _ in range(2):
        importing.import_store(store, source, source.root.uri)
    run_status = store.runs.select(
        col("id").alias("run_id"), col("finished_at").isNotNull().alias("finished")
    )
    return (
        runs.domain_totals(store.log, store.records)
        .join(
            run_status.join(
                importing.imported_runs(store, source.root.uri), "run_id", "left"
            ),
            "run_id",
        )
        .join(registry.domain_names(store.domains), "domain_id")
        .select(
            "run_id",
            "source_run_id",
            "finished",
            "name",
            "domain_id",
            "n_lookups",
            "n_errors",
            "n_records",
        )
    )


def upsert_domains(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the target names into the registry, verify that the upsert is idempotent, and return the registry."""
    store = _create_store_from_history(spark, data_dir, output)
    existing_domains = store.domains.select("id", lit(False).alias("is_new"))
    names = targets.target_names(read_input(spark, data_dir, "targets"))
    register_names(store, names)
    if register_names(store, names):
        raise RuntimeError("the target list changed while it was being merged")
    flagged = store.domains.join(existing_domains, "id", "left").fillna(
        {"is_new": True}
    )
    return flagged.select("name", "id", "created_at", "is_new")


def attach_domain_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register new target names, and return the full lookup plan with domain ids."""
    return _plan_with_ids(
        spark, data_dir, _create_store_from_history(spark, data_dir, output)
    ).select(*QUESTION_KEY, "domain_id")


def log_lookups(
    spark: SparkSession, data_dir: str, at: datetime | None = None
) -> DataFrame:
    """Return the rows that ingesting the captured responses would add to ``resolution_log`` (dry run)."""
    return facts.log_lookups(
        _build_next_run_results(spark, data_dir, at), domain="name"
    )


def explode_records(
    spark: SparkSession, data_dir: str, at: datetime | None = None
) -> DataFrame:
    """Return the rows that ingesting the captured responses would add to ``dns_records`` (dry run)."""
    return facts.explode_records(
        _build_next_run_results(spark, data_dir, at), domain="name"
    )


def delta_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Log every captured lookup to ``output``, storing answers only where they differ from the history."""
    results = planning.collapse_retries(spark, data_dir)
    history = HistoryStore(spark, data_dir).history()
    return loading.store_deltas(
        results, history, output or scratch_path(spark, "deltas")
    )


def checked_record_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load valid rows from ``staged_records``, quarantine invalid ones, and return each row's outcome."""
    staged = read_input(spark, data_dir, "staged_records")
    return loading.load_validated_records(
        _create_store_from_history(spark, data_dir, output), staged
    )


def scan_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the history into a new store, and describe its columns alongside those of an empty store.

    Both can then be queried in SQL through the ``filled_<table>`` and ``new_<table>`` views.
    """
    locations = {
        "filled": output or scratch_path(spark, "store"),
        "new": scratch_path(spark, "store"),
    }
    HistoryStore.create(spark, locations["filled"]).load(HistoryStore(spark, data_dir))
    descriptions = []
    for name, location in locations.items():
        history = HistoryStore(spark, location).history()
        history.create_views(f"{name}_")
        descriptions.append(
            profiles.describe_tables(history.by_name()).select(
                lit(name).alias("store"), "*"
            )
        )
    return DataFrame.union(*descriptions)


def _create_store_from_history(
    spark: SparkSession, data_dir: str, output: str | None
) -> HistoryStore:
    return HistoryStore.create(
        spark, output or scratch_path(spark, "store"), base=data_dir
    )


def _read_targets_and_types(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    return read_input(spark, data_dir, "targets"), read_record_types(spark, data_dir)


def _create_captured_resolver(
    spark: SparkSession, data_dir: str
) -> collection.Resolver:
    return collection.captured(read_input(spark, data_dir, "responses"))


def _plan_with_ids(
    spark: SparkSession, data_dir: str, store: HistoryStore
) -> DataFrame:
    raw_targets, record_types = _read_targets_and_types(spark, data_dir)
    names = materialize(targets.target_names(raw_targets), "names")
    register_names(store, names)
    return targets.expand_lookups(
        registry.attach_domain_ids(names, store.domains), record_types
    )


def _collect_and_list(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    resolver: collection.Resolver,
    options: LookupOptions,
) -> DataFrame:
    inputs = _read_targets_and_types(spark, data_dir)
    store = _create_store_from_history(spark, data_dir, output)
    before = store.history()
    stored_answers = _read_stored_answers(
        store, before, collection.collect(store, *inputs, resolver, options).run_id
    )
    is_new = col("known_id").isNull().alias("is_new")
    return stored_answers.select(
        "run_id", "name", is_new, "record_type", "status", "value", "ttl"
    )


def _read_stored_answers(
    store: HistoryStore, before: History, run_id: int
) -> DataFrame:
    """Read a run's lookups and answers from the store. ``known_id`` is the name's id before the run, or null if new."""
    run = runs.filter_history_by_run(store.history(), run_id)
    known_ids = before.domains.select("id", col("id").alias("known_id"))
    return facts.lookups_with_answers(
        replace(run, domains=run.domains.join(known_ids, "id", "left"))
    )


def _build_next_run_results(
    spark: SparkSession, data_dir: str, at: datetime | None
) -> DataFrame:
    return facts.in_run(
        planning.resolve_captured(spark, data_dir),
        HistoryStore(spark, data_dir).next_run_id(),
        at,
    )
