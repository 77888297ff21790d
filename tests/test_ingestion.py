"""Tests for collection runs, run recovery, loading and validation."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.support import (
    START,
    assert_rows,
    at_minute,
    create_df,
    build_history,
    build_history_rows,
    collect_rows,
    run_sql,
    write_tables,
)
from zonetrail import HistoryStore
from zonetrail.ingestion import collection, loading
from zonetrail.ingestion.collection import RunReport
from zonetrail.operators import facts, quality, registry, runs
from zonetrail.plans import ingestion
from zonetrail.plans.sql import load_statement
from zonetrail.sources.clients import LookupOptions, Reply

TARGETS = [("a.test",), ("A.TEST.",), (" a.test ",), ("gone.test",), (None,)]
RECORD_TYPES = ["A", "MX", "A"]
RESPONSES = [
    (1, "a.test", "A", 1, "NOERROR", ["192.0.2.1", "192.0.2.2"], 60, None, 5, START),
    (2, "a.test", "MX", 1, "NOERROR", [], None, None, 5, START),
    (3, "gone.test", "A", 1, "NXDOMAIN", None, None, None, 5, START),
]
EXPECTED_STORED_ROWS = [
    ("a.test", "A", "ok", "192.0.2.1", 60),
    ("a.test", "A", "ok", "192.0.2.2", 60),
    ("a.test", "MX", "noanswer", None, None),
    ("gone.test", "A", "nxdomain", None, None),
    ("gone.test", "MX", "error", None, None),
]


class SimulatedInterruption(Exception):
    pass


@pytest.fixture
def store(spark, tmp_path):
    return HistoryStore.create(spark, str(tmp_path / "store"))


@pytest.fixture
def inputs(spark):
    return (
        create_df(spark, "targets", TARGETS),
        RECORD_TYPES,
        collection.captured(create_df(spark, "responses", RESPONSES)),
    )


def assert_store_has_runs(store, *run_ids):
    stored_df = facts.lookups_with_answers(store.history())
    expected = [(run_id, *row) for run_id in run_ids for row in EXPECTED_STORED_ROWS]
    assert_rows(
        stored_df.select("run_id", "name", "record_type", "status", "value", "ttl"),
        expected,
    )
    assert_rows(
        store.runs.select("id", col("finished_at") >= col("started_at")),
        [(n, True) for n in run_ids],
    )
    assert store.domains.count() == 2


def fail_before_append(monkeypatch, store, table, label_prefix=""):
    original_append = store.append

    def failing_append(target_table, df, label):
        if target_table == table and label.startswith(label_prefix):
            raise SimulatedInterruption
        return original_append(target_table, df, label)

    monkeypatch.setattr(store, "append", failing_append)


def test_repeated_runs_append_identical_records_and_register_domains_once(
    store, inputs
):
    assert collection.collect(store, *inputs) == RunReport(
        run_id=1, n_lookups=4, total_records=2, total_errors=2
    )
    registered_domains = collect_rows(store.domains)
    assert collection.collect(store, *inputs).run_id == 2
    assert_store_has_runs(store, 1, 2)
    assert_rows(store.domains, registered_domains)
    assert_rows(quality.integrity_audit(store.history()).filter("violations > 0"), [])
    assert store.log.filter(col("resolved_at").isNull()).isEmpty()


def test_run_without_targets_is_marked_finished(spark, store, inputs):
    assert collection.collect(
        store, create_df(spark, "targets", []), *inputs[1:]
    ) == RunReport(1, 0, 0, 0)
    assert store.runs.first().finished_at is not None


def test_invalid_target_schema_does_not_start_run(spark, store, inputs):
    with pytest.raises(ValueError, match="domain"):
        collection.collect(store, spark.range(1), *inputs[1:])
    assert store.runs.isEmpty()


@pytest.mark.parametrize(
    "step", [("dns_records",), ("resolution_log",), ("runs", "finish")], ids=" ".join
)
def test_staged_run_recovers_without_original_inputs(
    spark, store, inputs, monkeypatch, step
):
    fail_before_append(monkeypatch, store, *step)
    with pytest.raises(SimulatedInterruption):
        collection.collect(store, *inputs)

    reopened_store = HistoryStore(spark, store.root.uri)
    assert collect_rows(reopened_store.runs, "id", "finished_at") == [(1, None)]
    assert [collection.recover(reopened_store), collection.recover(reopened_store)] == [
        [1],
        [],
    ]
    assert_store_has_runs(reopened_store, 1)


@pytest.mark.parametrize(("table", "n_asked"), [("domains", 4), ("resolution_log", 0)])
def test_resume_resolves_only_unstaged_lookups(
    spark, store, inputs, monkeypatch, table, n_asked
):
    fail_before_append(monkeypatch, store, table)
    with pytest.raises(SimulatedInterruption):
        collection.collect(store, *inputs)
    targets_df, record_types, resolver = inputs

    def asserting_resolver(plan_df, options):
        assert plan_df.count() == n_asked
        return resolver(plan_df, options)

    reopened_store = HistoryStore(spark, store.root.uri)
    assert collection.resume_run(
        reopened_store, 1, targets_df, record_types, asserting_resolver
    ) == RunReport(1, 4, 2, 2)
    assert_store_has_runs(reopened_store, 1)
    with pytest.raises(ValueError, match="no unfinished run"):
        collection.resume_run(reopened_store, 1, *inputs)


def test_feed_run_cannot_be_resumed_with_target_list(store, inputs):
    store.start_runs({1: 42})
    with pytest.raises(ValueError, match="came from a feed"):
        collection.resume_run(store, 1, *inputs)


def test_live_collection_stores_client_replies(spark, tmp_path):
    data_dir = write_tables(tmp_path, targets=TARGETS, record_types=[(1, "A")])

    def client(name, record_type, timeout, nameservers):
        return (
            Reply("NXDOMAIN")
            if name == "gone.test"
            else Reply("NOERROR", nameservers, 7)
        )

    options = LookupOptions(nameservers=["192.0.2.53"], retry_wait=0)
    assert_rows(
        ingestion.ingest_live(spark, data_dir, options=options, client=client),
        [
            (1, "a.test", True, "A", "ok", "192.0.2.53", 7),
            (1, "gone.test", True, "A", "nxdomain", None, None),
        ],
    )


def test_interrupted_live_run_keeps_completed_batches_and_retries_at_most_one(
    spark, store, tmp_path
):
    targets_df = create_df(spark, "targets", [(f"d{i}.test",) for i in range(100)])
    call_log = tmp_path / "calls"
    recovery_marker = tmp_path / "repaired"
    call_log.touch()

    def client(name, *_):
        if len(call_log.read_text().split()) >= 90 and not recovery_marker.exists():
            raise RuntimeError("stopped on purpose")
        with call_log.open("a") as log:
            print(name, file=log)
        return Reply("REFUSED") if name == "d7.test" else Reply("NOERROR", [name], 5)

    options = LookupOptions(max_attempts=1, max_concurrency=1, wave_size=40)
    with pytest.raises(Exception, match="stopped on purpose"):
        collection.collect(
            store, targets_df, ["A"], collection.live_resolver(client), options
        )
    reopened_store = HistoryStore(spark, store.root.uri)
    assert collection.recover(reopened_store) == []
    assert collect_rows(
        runs.partial_runs(reopened_store.runs, reopened_store.log),
        "run_id",
        "n_lookups",
    ) == [(1, 80)]

    recovery_marker.touch()
    report = collection.resume_run(
        reopened_store, 1, targets_df, ["A"], collection.live_resolver(client), options
    )
    assert report == RunReport(1, 100, 99, 1)
    assert len(call_log.read_text().split()) == 110
    stored_df = collection.read_stored_lookups(reopened_store, 1).select(
        "name", "status", "rcode", "records"
    )
    successful_rows = [
        (name, "ok", "NOERROR", [(name, 5)])
        for name, in collect_rows(targets_df)
        if name != "d7.test"
    ]
    assert_rows(stored_df, [*successful_rows, ("d7.test", "error", "REFUSED", [])])


def test_previews_match_stored_run(spark, awkward_dir, tmp_path, monkeypatch):
    fixed_timestamp = at_minute(10**6)
    original_in_run = facts.in_run
    monkeypatch.setattr(
        facts,
        "in_run",
        lambda results, run_id, at=fixed_timestamp: original_in_run(
            results, run_id, at
        ),
    )
    run_id = ingestion.ingest_run(spark, awkward_dir, str(tmp_path)).first().run_id
    run_history = runs.filter_history_by_run(
        HistoryStore(spark, str(tmp_path)).history(), run_id
    )
    for job, stored_df, statement_name in [
        (ingestion.log_lookups, run_history.log, "unstamped_log_rows"),
        (ingestion.explode_records, run_history.records, "unstamped_records"),
    ]:
        preview = job(spark, awkward_dir, fixed_timestamp).toArrow()
        assert_rows(
            preview,
            collect_rows(
                registry.with_domain_names(stored_df, run_history.domains),
                *preview.column_names,
            ),
        )
        expected = collect_rows(run_sql(load_statement(statement_name), awkward_dir))
        assert_rows(
            preview,
            [(*row, timestamp or fixed_timestamp) for *row, timestamp in expected],
        )


def test_upsert_domains_preserves_existing_rows_and_assigns_new_ids(spark, awkward_dir):
    merged_df = ingestion.upsert_domains(spark, awkward_dir)
    existing_domains = run_sql("SELECT name, id, created_at FROM domains", awkward_dir)
    new_domains = run_sql(
        f"SELECT name FROM ({load_statement('distinct_targets')}) EXCEPT SELECT name FROM domains",
        awkward_dir,
    )
    assert_rows(
        merged_df.filter(~col("is_new")).drop("is_new"), collect_rows(existing_domains)
    )
    assert_rows(
        merged_df.filter("is_new").dropna().select("name"), collect_rows(new_domains)
    )
    assert (
        merged_df.select("id").distinct().count()
        == existing_domains.num_rows + new_domains.num_rows
    )


def test_each_planned_domain_gets_unique_id(spark, awkward_dir):
    plan_df = ingestion.attach_domain_ids(spark, awkward_dir)
    expected_lookups = run_sql(load_statement("expand_lookups"), awkward_dir)
    assert_rows(
        plan_df.drop("domain_id"), collect_rows(expected_lookups, "name", "record_type")
    )
    name_id_pairs = set(collect_rows(plan_df, "name", "domain_id")) | set(
        collect_rows(run_sql("SELECT name, id FROM domains", awkward_dir))
    )
    assert (
        len(name_id_pairs)
        == len(dict(name_id_pairs))
        == len({domain_id for _, domain_id in name_id_pairs})
    )


def test_unregistered_domain_fails_job(spark):
    unregistered_df = create_df(spark, "name string", [("stray.test",)])
    with pytest.raises(Exception, match="not registered: stray.test"):
        registry.attach_domain_ids(
            unregistered_df, create_df(spark, "domains", [])
        ).collect()


def test_load_appends_valid_records_once_and_quarantines_invalid_records(
    spark, tmp_path
):
    base_dir = write_tables(
        tmp_path / "base",
        **build_history_rows([(1, "a.test", "A", "ok", ["192.0.2.1"])]),
    )
    store = HistoryStore.create(spark, str(tmp_path / "store"), base_dir)
    valid_row = (50, 1, 1, "A", "", None, None)
    invalid_rows = [
        (1, 1, 1, "A", "x", 1, None),
        (51, 9, 1, "A", "x", 1, None),
        (52, 1, 1, "A", None, 1, None),
    ]
    staged_df = create_df(
        spark, "staged_records", [valid_row, valid_row, *invalid_rows]
    )

    loading.load_validated_records(store, staged_df)
    quarantine_df = spark.read.parquet(f"{store.root}/quarantine.parquet")
    assert_rows(
        quarantine_df.select("id", "outcome"),
        [(1, "id_conflict"), (51, "unknown_run"), (52, "missing_value")],
    )
    reload_df = loading.load_validated_records(store, staged_df)
    assert (50, 2, "already_stored") in collect_rows(
        reload_df, "id", "n_copies", "outcome"
    )
    assert_rows(store.records.filter("id > 1"), [valid_row])


def test_deltas_log_all_lookups_but_store_only_new_or_changed_record_sets(
    spark, tmp_path
):
    history = build_history(
        spark, [(1, name, "A", "ok", ["x"]) for name in ("same", "changed", "failed")]
    )
    results_df = create_df(
        spark,
        "name string, record_type string, status string, records array<struct<value: string, ttl: int>>",
        [
            ("same", "A", "ok", [("x", 1), ("x", 1)]),
            ("changed", "A", "ok", [("y", 1), ("x", 1)]),
            ("failed", "A", "timeout", []),
            ("new", "A", "ok", [("z", 1)]),
        ],
    )
    loading.store_deltas(results_df, history, str(tmp_path / "out"))
    log_df, records_df = (
        spark.read.parquet(f"{tmp_path}/out/delta_{name}.parquet")
        for name in ("log", "records")
    )
    assert_rows(
        log_df.select("name", "delta"),
        [(name, name) for name in ("same", "changed", "failed", "new")],
    )
    assert_rows(
        records_df.select("name", "value"),
        [("changed", "x"), ("changed", "y"), ("new", "z")],
    )
