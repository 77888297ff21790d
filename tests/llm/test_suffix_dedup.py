import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    make_document_rows,
    make_edge_case_rows,
    random_text,
)
from tests.support import assert_rows, collect_rows
from zonetrail.llm import jobs, suffix_dedup, suffixes
from zonetrail.llm.suffix_dedup import SuffixIndex, remove_duplicate_substrings


def brute_force_substring_dedup(rows, length):
    texts = [(row[1] or "").encode() for row in rows]
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    expected = []
    for row, text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        expected.append(
            (
                row[0],
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return expected


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_removes_only_duplicate_substrings(spark, rows):
    assert_rows(
        remove_duplicate_substrings(create_documents_df(spark, rows), n_batches=2).drop(
            "kept_text"
        ),
        brute_force_substring_dedup(rows, 200),
    )


def test_matches_respect_min_length_and_document_boundaries(spark):
    at_threshold, below_threshold, split_text = (
        random_text(99, seed).replace("é", "e")[:n]
        for seed, n in enumerate((199, 199, 300))
    )
    texts = [
        f"<{at_threshold}é",
        f"[{at_threshold}è",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        split_text[:150],
        split_text[150:],
        split_text,
    ]
    result_df = remove_duplicate_substrings(
        create_documents_df(spark, make_document_rows(texts), 1).orderBy("doc_id"),
        n_batches=1,
    ).orderBy("doc_id")
    assert [row.kept_text for row in result_df.collect()] == [
        "<\ufffd",
        "[\ufffd",
        *texts[2:],
    ]


@pytest.mark.parametrize("length, n_batches", [(8, 1), (40, 3)])
def test_duplicate_groups_spanning_steps_and_tasks_match_brute_force(
    strained_spark, monkeypatch, length, n_batches
):
    rng = random.Random(length)
    passage = random_text(40, "passage")
    texts = [
        f"{random_text(6, n)} {passage[rng.randrange(60) : rng.randrange(90, 250)]}{n}"
        for n in range(150)
    ]
    texts += [
        replace_random_words(random_text(80, "base"), 6, seed) for seed in range(30)
    ] + ["ab" * 300 + "c", passage * 3]
    texts += [
        "".join(rng.choices("ab", [9, 1], k=rng.randrange(300))) for _ in range(40)
    ]
    monkeypatch.setattr(suffixes, "TEXT_BYTES_PER_STEP", 700)
    monkeypatch.setattr(suffixes, "WINDOWS_PER_SWEEP", 256)
    monkeypatch.setattr(suffixes, "STRETCHES_PER_STEP", 23)
    result_df = remove_duplicate_substrings(
        create_documents_df(strained_spark, make_document_rows(texts)),
        length,
        n_batches,
    )
    assert_rows(
        result_df.drop("kept_text"),
        brute_force_substring_dedup(make_document_rows(texts), length),
    )


@pytest.mark.parametrize("period", [b"x", b"spam ", b"buy now and save "])
def test_periodic_text_produces_few_index_entries(period):
    batch = pa.record_batch(
        {"document": [1], "text": [period * (1_000_000 // len(period))]}
    )
    assert sum(map(len, suffixes.WindowProcessor(200).sample([batch]))) < 200


def test_index_merges_equal_size_levels_and_scans_without_shuffle(
    spark, monkeypatch, capsys
):
    original_materialize = suffix_dedup.materialize

    def explain_and_materialize(df, purpose):
        if purpose == "matches":
            df.explain()
        return original_materialize(df, purpose)

    monkeypatch.setattr(suffix_dedup, "materialize", explain_and_materialize)
    rows = make_document_rows(
        [f"{random_text(50, n)} {random_text(50, ('shared', n % 3))}" for n in range(5)]
    )
    sizes = []
    with SuffixIndex(spark) as index:
        for row in rows:
            index.add(create_documents_df(spark, [row], 1))
            sizes.append(index.level_sizes)
        spans = index.repeated_spans()
    assert sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert_rows(
        spans.drop("document"),
        [(row[0], row[2]) for row in brute_force_substring_dedup(rows, 200) if row[2]],
    )
    plans = capsys.readouterr().out
    assert "Union" in plans and "Exchange" not in plans
    assert not spark.catalog.listTables(pattern="zonetrail_suffixes*")


def test_job_matches_brute_force(spark, samples):
    rows = collect_rows(
        pq.read_table(samples / "sf0.001/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_substring_dedup(
            rows, 200
        )
    ]
    assert_rows(jobs.substring_dedup(spark, str(samples / "sf0.001")), expected)
