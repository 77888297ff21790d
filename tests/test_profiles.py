"""Tests for column profiling."""

from datetime import timedelta

from tests.support import START, assert_rows, create_df, collect_task_metrics
from zonetrail import HistoryStore
from zonetrail.operators.profiles import describe_tables


def test_table_is_scanned_once_each_for_string_and_numeric_columns(
    spark, awkward_dir, tmp_path
):
    tables = HistoryStore(spark, awkward_dir).history().by_name()
    tasks = collect_task_metrics(
        spark, tmp_path / "events", describe_tables(tables).collect
    )
    n_rows = sum(table.count() for table in tables.values())
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) <= 2 * n_rows


def test_counts_are_exact_for_nulls_duplicates_and_similar_values(spark):
    ids = [1, 1, 65, -63, -(2**63), 2**63 - 1, None]
    strings = ["a", "a", "A", "a ", "", None, None]
    timestamps = [
        START + timedelta(microseconds=offset) for offset in (0, 0, 1, 64)
    ] + [None] * 3
    schema = "id long, text string, seen_at timestamp, number int"
    tables = {
        "odd": create_df(spark, schema, zip(ids, strings, timestamps, [None] * 7)),
        "empty": create_df(spark, "text string", []),
    }
    assert_rows(
        describe_tables(tables),
        [
            ("odd", "id", 1, "bigint", 7, 1, 5),
            ("odd", "text", 2, "string", 7, 2, 4),
            ("odd", "seen_at", 3, "timestamp", 7, 3, 3),
            ("odd", "number", 4, "int", 7, 7, 0),
            ("empty", "text", 1, "string", 0, 0, 0),
        ],
    )
