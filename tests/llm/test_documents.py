"""Tests for repeating documents according to per-document copy counts."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, create_df
from zonetrail.llm.documents import document_key, repeat_documents

SCHEMA = "doc_id long, text string, source string, copies int"
DISTINCT_ROWS = [
    (1, "a", "web", 0),
    (2, "a", "web", 1),
    (2, "b", None, 3),
    (None, "a", "web", 2),
    (None, None, None, 1),
]


def run_repeat_documents(spark, rows):
    docs = create_df(spark, SCHEMA, rows)
    return repeat_documents(docs, docs.select(document_key(), "copies"), document_key())


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_broadcast_and_shuffle_joins_repeat_rows_identically(request, session):
    expected = [row for row in DISTINCT_ROWS for _ in range(row[3])]
    assert_rows(
        run_repeat_documents(request.getfixturevalue(session), DISTINCT_ROWS), expected
    )


def test_duplicate_keys_use_one_representative_row(spark):
    rows = [
        (1, "a", "web", 2),
        (1, "a", "books", 0),
        (1, "a", "web", 1),
        (2, "b", "web", 0),
        (2, "b", "web", 0),
    ]
    assert_rows(run_repeat_documents(spark, rows), [(1, "a", "books", 0)] * 3)


@pytest.mark.parametrize(
    "rows", [[], [(1, "a", "web", 0)] * 2], ids=["empty", "unwanted"]
)
def test_empty_input_or_zero_copies_returns_no_rows(spark, rows):
    assert run_repeat_documents(spark, rows).isEmpty()


def test_small_input_with_unique_keys_uses_broadcast_join_without_sort_or_shuffle(
    spark, capsys
):
    run_repeat_documents(spark, DISTINCT_ROWS).explain()
    plan = capsys.readouterr().out
    assert (
        "BroadcastHashJoin" in plan
        and "Sort" not in plan
        and "hashpartitioning" not in plan
    )
