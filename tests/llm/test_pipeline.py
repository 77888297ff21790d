from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    random_text,
)
from tests.support import create_df, collect_rows

CLEAN_ROWS = [
    (100 + n, random_text(100 + 3 * n, n), ["books", "code", "web"][n % 3])
    for n in range(60)
]
# Synthetic text, deliberately corrupted for the test.
LOW_QUALITY_ROWS = [
    (200 + n, random_text(100 + 9 * n, -n - 1).upper().replace(" ", "$$$ "), "web")
    for n in range(20)
]
DUPLICATE_ROWS = [
    (300, CLEAN_ROWS[0][1].replace(" ", "  ", 1), "web"),
    (301, replace_random_words(CLEAN_ROWS[50][1], 1, 0), "web"),
]


def write_data_folder(spark, folder, rows, labels):
    create_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    create_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    labels = [(row[0], 1) for row in CLEAN_ROWS[::2] + make_edge_case_rows()] + [
        (row[0], 0) for row in LOW_QUALITY_ROWS[::2]
    ]
    folder = write_data_folder(
        spark,
        tmp_path,
        CLEAN_ROWS + LOW_QUALITY_ROWS + DUPLICATE_ROWS + make_edge_case_rows(),
        labels,
    )
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    input_dtypes, stage_id_counts = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        stage_id_counts.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )

    quality_filtered, exact_deduped, near_deduped, mixed, _ = stage_id_counts
    clean_ids = {row[0] for row in CLEAN_ROWS}
    assert quality_filtered.keys() >= clean_ids | {
        300,
        301,
    } and not quality_filtered.keys() & {row[0] for row in LOW_QUALITY_ROWS}
    assert (
        exact_deduped.keys() >= clean_ids | {301}
        and 300 not in exact_deduped
        and exact_deduped[1] == 1
    )
    assert exact_deduped - near_deduped == {301: 1}
    assert (
        mixed.keys() <= near_deduped.keys()
        and max(mixed[doc_id] for doc_id in clean_ids) == 3
    )
    assert (
        Counter(doc_id for doc_id, in collect_rows(docs.filter("start = 0"), "doc_id"))
        == mixed
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, [], [])
    ).isEmpty()
