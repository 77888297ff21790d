"""Tests for the history store, upsert tables and scratch storage."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, count, count_distinct, lit, raise_error, when

from tests.support import (
    START,
    assert_rows,
    get_file_mtimes,
    create_df,
    build_history_rows,
    collect_rows,
    collect_task_metrics,
    write_tables,
)
from zonetrail import HistoryStore
from zonetrail.schemas import HISTORY_TABLES
from zonetrail.sources import scratch
from zonetrail.sources.files import Location
from zonetrail.sources.inputs import read_input
from zonetrail.sources.upserts import UpsertTable


def names(spark, *domain_names):
    return create_df(
        spark,
        "name string, created_at timestamp",
        [(name, START) for name in domain_names],
    )


@pytest.fixture
def plain_history(tmp_path):
    return write_tables(
        tmp_path / "plain",
        **build_history_rows([(7, "a.test", "A", "ok", ["192.0.2.1"])]),
    )


def test_reading_missing_store_returns_empty_tables_without_creating_it(
    spark, tmp_path
):
    tables = HistoryStore(spark, str(tmp_path / "absent")).history().by_name()
    assert {
        name: df.schema.toNullable() for name, df in tables.items()
    } == HISTORY_TABLES
    assert all(df.isEmpty() for df in tables.values())
    assert not (tmp_path / "absent").exists()


def test_finish_runs_marks_only_specified_runs_finished(spark, tmp_path):
    store = HistoryStore.create(spark, str(tmp_path))
    assert [store.start_run(at=START), store.start_run(at=START)] == [1, 2]
    store.finish_runs([2], at=START)
    assert_rows(store.runs, [(1, START, None), (2, START, START)])


def test_append_is_idempotent_per_label(spark, tmp_path):
    store = HistoryStore.create(spark, str(tmp_path))
    assert [
        store.append("domains", names(spark, "a", "b"), "first") for _ in range(2)
    ] == [2, 0]
    assert store.domains.count() == 2


def test_generated_ids_are_unique_and_exceed_existing_ids(spark, tmp_path):
    store = HistoryStore.create(spark, str(tmp_path))
    store.append(
        "domains", create_df(spark, "domains", [(2**50, "given", START)]), "given"
    )
    for label in "xy":
        store.append(
            "domains",
            names(spark, *(f"{label}{n}" for n in range(50))).repartition(5),
            label,
        )
    ids = [row[0] for row in collect_rows(store.domains, "id")]
    assert (len(set(ids)), min(ids)) == (101, 2**50)


def test_failed_append_commits_no_rows(spark, tmp_path):
    store = HistoryStore.create(spark, str(tmp_path))
    name_col = (
        when(col("id") == 7, raise_error("lost"))
        .otherwise(col("id").cast("string"))
        .alias("name")
    )
    with pytest.raises(Exception, match="lost"):
        store.append(
            "domains",
            spark.range(0, 8, 1, 8).select(name_col, lit(START).alias("created_at")),
            "part",
        )
    assert store.domains.isEmpty()
    assert (
        store.append("domains", names(spark, "a"), "part") == store.domains.count() == 1
    )


def test_task_retries_do_not_lose_rows_or_duplicate_ids(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    df = names(spark, *map(str, range(500))).repartition(4, "name")
    store = HistoryStore.create(spark, str(tmp_path))
    assert (
        store.append("domains", df.mapInArrow(fail_first_attempt, df.schema), "part")
        == 500
    )
    assert collect_rows(
        store.domains.agg(count("*"), count_distinct("id"), count_distinct("name"))
    ) == [(500,) * 3]


def test_append_rejects_missing_column(spark, tmp_path):
    with pytest.raises(AnalysisException, match="created_at"):
        HistoryStore.create(spark, str(tmp_path)).append(
            "domains", names(spark, "a").drop("created_at"), "part"
        )


def test_store_extends_base_history_without_modifying_it(
    spark, tmp_path, plain_history
):
    original_mtimes = get_file_mtimes(plain_history)
    assert (
        HistoryStore.create(
            spark, str(tmp_path / "store"), base=plain_history
        ).start_run()
        == 8
    )
    reopened_store = HistoryStore(spark, str(tmp_path / "store"))
    assert_rows(reopened_store.runs.select("id"), [(7,), (8,)])
    assert reopened_store.records.count() == 1
    assert get_file_mtimes(plain_history) == original_mtimes


def test_existing_store_rejects_different_base(spark, tmp_path, plain_history):
    HistoryStore.create(spark, str(tmp_path / "store")).start_run()
    with pytest.raises(ValueError, match="does not continue"):
        HistoryStore.create(spark, str(tmp_path / "store"), base=plain_history)


def test_plain_history_tables_are_read_only(spark, plain_history):
    with pytest.raises(ValueError, match="not created as a store"):
        HistoryStore.create(spark, plain_history)
    with pytest.raises(ValueError, match="not created as a store"):
        HistoryStore(spark, plain_history).start_run()


def test_loaded_history_round_trips_through_sql_views(spark, tmp_path, awkward_dir):
    source = HistoryStore(spark, awkward_dir)
    store = HistoryStore.create(spark, str(tmp_path))
    store.load(source)
    store.history().create_views("loaded_")
    for name, df in source.history().by_name().items():
        assert_rows(spark.sql(f"SELECT * FROM loaded_{name}"), collect_rows(df))


def test_glob_characters_in_paths_are_treated_literally(spark, tmp_path):
    data_dir = write_tables(tmp_path / "dns [2025] {a,b}*", targets=[("a.test",)])
    store = HistoryStore.create(spark, f"{data_dir}/store?", base=data_dir)
    store.append(
        "dns_records",
        create_df(spark, "dns_records", [(1, 2, 3, "A", "x", None, None)]),
        "part",
    )
    assert_rows(store.records, [(1, 2, 3, "A", "x", None, None)])
    assert_rows(read_input(spark, data_dir, "targets"), [("a.test",)])


def test_publish_does_not_overwrite_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Location(spark, str(tmp_path)).publish(spark.range(1))


def test_partitioned_publish_avoids_sort_and_restores_session_config(spark, tmp_path):
    df = spark.range(30, numPartitions=1).withColumn("day", col("id") % 3)
    table = Location(spark, f"{tmp_path}/t")
    task_metrics = collect_task_metrics(
        spark, tmp_path / "log", lambda: table.publish(df, ["day"])
    )
    assert [metrics["Peak Execution Memory"] for metrics in task_metrics] == [0]
    assert table.children() == ["day=0", "day=1", "day=2"]
    assert_rows(table.read(df.schema), [(row_id, row_id % 3) for row_id in range(30)])
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_upserts_deletes_and_snapshots(spark, tmp_path):
    schema = "key string, amount int, deleted boolean"
    versions = [
        [("a", 1, False), ("b", 1, False)],
        [("a", 2, False), ("c", 2, True)],
        [("b", 3, True)],
        [("b", 4, False)],
    ]
    table = UpsertTable(
        spark,
        str(tmp_path),
        ["key"],
        create_df(spark, schema, []).drop("deleted").schema,
        2,
    )
    assert table.read().isEmpty()
    for changes in versions:
        table.upsert(create_df(spark, schema, changes))
    assert (tmp_path / "snapshots" / "2").exists()
    assert_rows(table.read(before=2), [("a", 2), ("b", 1)])
    assert_rows(table.read(before=3), [("a", 2)])
    assert_rows(table.read(), [("a", 2), ("b", 4)])


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get(scratch.CHECKPOINT_DIR_KEY) in path for path in files
    )


def test_scratch_cleanup_removes_only_application_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda session: str(tmp_path))
    (tmp_path / "theirs").write_text("kept")
    with scratch.temporary_table(spark.range(3), "passing") as df:
        assert df.count() == 3
    assert list(get_file_mtimes(tmp_path)) == [tmp_path / "theirs"]

    scratch.materialize(spark.range(3), "lasting")
    scratch.clear_scratch(spark)
    assert list(tmp_path.iterdir()) == [tmp_path / "theirs"]
    assert scratch.materialize(spark.range(3), "afterwards").count() == 3


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert scratch.shared_folder(spark).startswith("file:")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.shared_folder(spark)


def test_materialize_step_deletes_intermediate_files(spark):
    files = []

    def step():
        intermediate_df = scratch.materialize(spark.range(3), "halfway")
        files.extend(Path(urlparse(file).path) for file in intermediate_df.inputFiles())
        return intermediate_df.filter("id > 0")

    assert_rows(scratch.materialize_step(step, "result"), [(1,), (2,)])
    assert files and not any(file.exists() for file in files)


def test_small_upserts_are_compacted_without_rewriting_large_table(spark, tmp_path):
    df = spark.range(0, 20_000, 1, 1).selectExpr("id AS key", "xxhash64(id) AS value")
    table = UpsertTable(spark, str(tmp_path), ["key"], df.schema, snapshot_every=3)
    table.upsert(df)
    for key in range(1, 9):
        table.upsert(
            create_df(
                spark, "key long, value long, deleted boolean", [(key, 0, key % 2 == 1)]
            )
        )
    assert [path.name for path in (tmp_path / "snapshots").iterdir()] == ["3"]
    assert_rows(
        table.read().filter("key BETWEEN 1 AND 8"), [(2, 0), (4, 0), (6, 0), (8, 0)]
    )
    assert (table.read().count(), table.read(before=7).count()) == (19_996, 19_997)
