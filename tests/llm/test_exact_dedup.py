import hashlib
import re

import duckdb
import pytest

from tests.llm.corpus import (
    create_documents_df,
    nulls_last,
    make_document_rows,
    make_edge_case_rows,
    random_text,
)
from tests.support import assert_rows, collect_rows
from zonetrail.llm import exact_dedup, jobs
from zonetrail.llm.exact_dedup import drop_exact_duplicates, exact_duplicates


def brute_force_exact_duplicates(rows):
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(
            doc_id
        )
    return [
        (
            doc_id,
            min(ids, key=nulls_last),
            len(ids),
            rank == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, ids in groups.items()
        for rank, doc_id in enumerate(sorted(ids, key=nulls_last))
    ]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_duplicate_groups_match_brute_force(spark, rows):
    assert_rows(
        exact_duplicates(create_documents_df(spark, rows)).drop("key"),
        brute_force_exact_duplicates(rows),
    )


def test_normalises_only_ascii_whitespace_runs(spark):
    long_text = random_text(5000, 0)
    texts = [
        "a b",
        "a\tb",
        "a \x0b\x0c\r\n b",
        " a b",
        "a b ",
        "A b",
        "a\u00a0b",
        "a\x1cb",
        long_text + "x",
        long_text + "y",
    ]
    result = exact_duplicates(
        create_documents_df(spark, make_document_rows(texts))
    ).orderBy("doc_id")
    assert [row.keep_id for row in result.collect()] == [0, 0, 0, 3, 4, 5, 6, 7, 8, 9]


def test_skewed_group_is_split_into_sorted_runs_and_keeps_one_row(spark, monkeypatch):
    rows = make_document_rows(
        [
            f"crowd{' ' * (1 + i % 4)}text" if i % 3 else f"text {i % 700}"
            for i in range(3000)
        ]
    )
    rows += rows[:5]
    sorted_runs = exact_dedup._sorted_runs
    captured = []
    monkeypatch.setattr(
        exact_dedup,
        "_sorted_runs",
        lambda contents: captured.append(sorted_runs(contents)) or captured[0],
    )
    assert_rows(
        exact_duplicates(create_documents_df(spark, rows)).drop("key"),
        brute_force_exact_duplicates(rows),
    )
    assert max(collect_rows(captured[0], "run_size")) < (10,)


def test_drop_exact_duplicates_preserves_retained_rows(spark):
    docs = create_documents_df(spark, make_edge_case_rows())
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert set(collect_rows(deduplicated)) <= set(collect_rows(docs))
    assert_rows(
        deduplicated.select("doc_id"),
        [
            row[:1]
            for row in brute_force_exact_duplicates(make_edge_case_rows())
            if row[3]
        ],
    )


def test_job_matches_reference_sql(spark, samples):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{samples}/sf0.01/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(jobs.EXACT_DEDUP_SQL).to_arrow_table()
    result = jobs.exact_dedup(spark, str(samples / "sf0.01"))
    assert result.columns == expected.column_names
    assert_rows(result, collect_rows(expected))
