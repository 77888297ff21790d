"""Tests for importing another collector's store."""

from dataclasses import replace
from random import Random

import pytest

from tests.support import (
    START,
    assert_matches_sql,
    assert_rows,
    at_minute,
    get_file_mtimes,
    build_history_rows,
    collect_rows,
    collect_task_metrics,
    write_tables,
)
from zonetrail import HistoryStore
from zonetrail.ingestion.importing import (
    HASH_JOIN_THRESHOLD_KEY,
    import_store,
    imported_runs,
)
from zonetrail.operators.facts import lookups_with_answers
from zonetrail.operators.quality import integrity_audit
from zonetrail.plans import ingestion
from zonetrail.plans.sql import load_statement

MINUTES_PER_DAY = 1440
LOOKUPS = [
    (5, "new.test", "A", "ok", "xx"),
    (5, "both.test", "A", "ok", "y"),
    (9, "new.test", "A", "error", []),
]


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_import_job_returns_totals_per_run_and_domain(
    spark, awkward_dir, empty_dir, data
):
    data_dir = {"awkward": awkward_dir, "empty": empty_dir}[data]
    totals = ingestion.import_collector_store(spark, data_dir).toArrow()
    assert_matches_sql(
        totals.drop_columns("domain_id"),
        load_statement("collector_import_totals"),
        data_dir,
    )
    name_id_pairs = set(collect_rows(totals, "name", "domain_id"))
    assert (
        len(name_id_pairs)
        == len(dict(name_id_pairs))
        == len({domain_id for _, domain_id in name_id_pairs} - {None})
    )


def test_incremental_import_is_idempotent_after_partial_failure(
    spark, tmp_path, monkeypatch
):
    base_dir = write_tables(
        tmp_path / "own", **build_history_rows([(1, "both.test", "A", "ok", ["z"])])
    )
    store = HistoryStore.create(spark, str(tmp_path / "store"), base_dir)
    initial_tables = build_history_rows(LOOKUPS[:1]) | {
        "runs": [(5, at_minute(5 * MINUTES_PER_DAY), None)]
    }
    updated_tables = build_history_rows(LOOKUPS)
    updated_tables["domains"].append((3, "idle.test", at_minute(3)))
    updated_tables["dns_records"] += [
        (50, 77, 1, "A", "no run", 1, START),
        (51, 5, 77, "A", "no domain", 1, START),
    ]
    sources = [
        HistoryStore(spark, write_tables(tmp_path / str(n), **tables))
        for n, tables in enumerate([initial_tables, updated_tables])
    ]

    original_append = store.append
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            store,
            "append",
            lambda table, *args: original_append(table, *args)
            / (table != "dns_records"),
        )
        import_store(store, sources[0], "laptop")
    import_store(store, sources[1], "laptop")
    mtimes_before = get_file_mtimes(tmp_path)
    import_store(store, sources[1], "laptop")
    assert get_file_mtimes(tmp_path) == mtimes_before

    assert_rows(imported_runs(store, "laptop"), [(2, 5), (3, 9)])
    assert_rows(
        store.runs,
        [
            (
                run_id,
                at_minute(source_id * MINUTES_PER_DAY),
                at_minute(source_id * MINUTES_PER_DAY + 1),
            )
            for run_id, source_id in [(1, 1), (2, 5), (3, 9)]
        ],
    )
    assert_rows(
        store.domains.drop("id"),
        [("both.test", START), ("new.test", START), ("idle.test", at_minute(3))],
    )
    assert_rows(
        lookups_with_answers(store.history()).select("run_id", "name", "value"),
        [
            (1, "both.test", "z"),
            (2, "both.test", "y"),
            *[(2, "new.test", "x")] * 2,
            (3, "new.test", None),
        ],
    )
    quarantine_df = spark.read.parquet(f"{store.root}/quarantine_dns_records.parquet")
    assert_rows(
        quarantine_df.select("source_id", "value"), [(50, "no run"), (51, "no domain")]
    )
    assert_rows(
        integrity_audit(replace(store.history(), runs=store.opened_runs)).filter(
            "violations > 0"
        ),
        [],
    )


def test_import_reads_facts_once_and_reimport_shuffles_only_ids(
    strained_spark, tmp_path
):
    n_records, value_size, rng = 5000, 400, Random(1)
    # Use random synthetic values so compression does not mask the shuffle size.
    values = [rng.randbytes(value_size // 2).hex() for _ in range(n_records)]
    source_dir = write_tables(
        tmp_path / "source", **build_history_rows([(5, "a.test", "TXT", "ok", values)])
    )
    source = HistoryStore(strained_spark, source_dir)
    original_threshold = strained_spark.conf.get(HASH_JOIN_THRESHOLD_KEY)
    store = HistoryStore.create(strained_spark, str(tmp_path / "store"))

    import_tasks, reimport_tasks = (
        collect_task_metrics(
            strained_spark,
            tmp_path / name,
            lambda: import_store(store, source, "laptop"),
        )
        for name in ("first", "repeat")
    )
    assert store.records.count() == n_records
    assert (
        sum(task["Input Metrics"]["Records Read"] for task in import_tasks)
        < 1.1 * n_records
    )
    assert (
        sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in reimport_tasks
        )
        < n_records * value_size / 4
    )
    assert strained_spark.conf.get(HASH_JOIN_THRESHOLD_KEY) == original_threshold


def test_null_keys_and_duplicate_ids_are_imported_or_quarantined(
    strained_spark, tmp_path
):
    # Synthetic rows that violate key constraints. A null ID cannot be matched, so that row is imported again.
    records = [
        (7, 5, 1, "twice"),
        (7, 5, 1, "twice"),
        (None, 5, 1, "no id"),
        (8, 5, 1, None),
        (9, 5, 3, ""),
    ]
    records += [(1, None, 1, "no run"), (2, 5, None, "no domain"), (3, 5, 2, "no name")]
    source_dir = write_tables(
        tmp_path / "source",
        runs=[(5, START, None)] * 2,
        domains=[
            (1, "a.test", START),
            (1, "a.test", None),
            (2, None, START),
            (3, "a.test", START),
        ],
        dns_records=[(*ids, "A", value, None, None) for *ids, value in records],
    )
    store = HistoryStore.create(strained_spark, str(tmp_path / "store"))
    for _ in range(2):
        import_store(store, HistoryStore(strained_spark, source_dir), "laptop")

    assert_rows(
        store.with_provenance("dns_records").select(
            "origin", "run_id", "source_id", "value"
        ),
        [
            ("laptop", 1, *row)
            for row in [*[(7, "twice"), (None, "no id")] * 2, (8, None), (9, "")]
        ],
    )
    assert store.log.isEmpty()
    quarantine_df = strained_spark.read.parquet(
        f"{store.root}/quarantine_dns_records.parquet"
    )
    assert_rows(
        quarantine_df.select("source_id", "run_id", "domain_id", "value"), records[-3:]
    )
    assert set(quarantine_df.columns) == {
        *store.records.drop("id").columns,
        "origin",
        "source_id",
        "part",
    }


@pytest.mark.parametrize("lacking", ["runs", "domains"])
def test_orphans_are_quarantined_once_and_imported_when_source_is_complete(
    spark, tmp_path, lacking
):
    tables = build_history_rows(LOOKUPS)
    store = HistoryStore.create(spark, str(tmp_path / "store"))
    incomplete_source = HistoryStore(
        spark, write_tables(tmp_path / "broken", **tables | {lacking: []})
    )
    import_store(store, incomplete_source, "laptop")
    mtimes_before = get_file_mtimes(tmp_path)
    import_store(store, incomplete_source, "laptop")
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert store.records.isEmpty() and store.log.isEmpty()

    import_store(
        store,
        HistoryStore(spark, write_tables(tmp_path / "complete", **tables)),
        "laptop",
    )
    assert_rows(store.records.select("run_id", "value"), [(1, "x"), (1, "x"), (1, "y")])
    assert_rows(
        store.log.select("run_id", "status"), [(1, "ok"), (1, "ok"), (2, "error")]
    )
    assert (
        spark.read.parquet(f"{store.root}/quarantine_resolution_log.parquet").count()
        == 3
    )
