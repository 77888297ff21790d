import itertools
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    nulls_last,
    make_document_rows,
    make_edge_case_rows,
    random_text,
)
from tests.support import assert_rows, create_df, collect_rows
from zonetrail.llm import group_links, jobs, near_dedup
from zonetrail.llm.bottom_k import SKETCH_SIZE, JaccardThreshold, build_bitmaps
from zonetrail.llm.group_links import link_within_groups
from zonetrail.llm.near_dedup import drop_near_duplicates, near_duplicates


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_near_duplicates(rows, width):
    rows = sorted(rows, key=lambda row: nulls_last(row[0]))
    shingle_sets, components = [shingles(row[1], width) for row in rows], list(
        range(len(rows))
    )
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if (
            a
            and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
            and 9 * len(a & b) >= 4 * (len(a) + len(b))
        ):
            to_merge = components[i], components[j]
            components = [
                min(to_merge) if component in to_merge else component
                for component in components
            ]
    return [
        (row[0], len(shingle_sets[i]), rows[components[i]][0], components[i] == i)
        for i, row in enumerate(rows)
    ]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_connected_components_match_brute_force(spark, rows):
    assert_rows(
        near_duplicates(create_documents_df(spark, rows)).drop("key"),
        brute_force_near_duplicates(rows, 5),
    )


def test_threshold_is_exact_and_clustering_is_transitive(spark):
    def make_word_range(prefix, first, last):
        return " ".join(f"{prefix}{i}" for i in range(first, last + 1))

    texts = [
        make_word_range("a", 0, 1000),
        make_word_range("A", 0, 800),
        make_word_range("b", 0, 1000),
        make_word_range("b", 0, 799),
    ]
    texts += [
        make_word_range("c", 10 * step, 100 + 10 * step) for step in (0, 2, 1, 3)
    ] + ["É", "é", "one", "ONE "]
    result = near_duplicates(
        create_documents_df(spark, make_document_rows(texts)), shingle_words=2
    ).orderBy("doc_id")
    assert [row.component_id for row in result.collect()] == [
        0,
        0,
        2,
        3,
        4,
        4,
        4,
        4,
        8,
        9,
        10,
        10,
    ]


def test_splitting_large_groups_into_blocks_preserves_components(
    strained_spark, monkeypatch
):
    base = random_text(120, "base")
    passage = random_text(60, "passage")
    texts = [replace_random_words(base, 2 + seed % 9, seed) for seed in range(150)] + [
        base
    ] * 40
    texts += [f"{passage} {random_text(3 + seed % 25, seed)}" for seed in range(100)]
    rows = make_document_rows(random.Random(0).sample(texts, len(texts)))
    monkeypatch.setattr(near_dedup, "MEMBERS_PER_BLOCK", 16)
    monkeypatch.setattr(near_dedup, "MAX_BROADCAST_CANDIDATES", 0)
    result = near_duplicates(create_documents_df(strained_spark, rows), shingle_words=2)
    assert_rows(result.drop("key"), brute_force_near_duplicates(rows, 2))


def test_variants_matching_only_the_original_skip_cross_block_comparisons(
    spark, monkeypatch
):
    original = random_text(300, "original")
    real_visits = group_links._visits
    visit_counts = []
    texts = [replace_random_words(original, 6, seed) for seed in range(400)] + [
        original
    ]

    def spy_on_visits(*args):
        visit_counts.append((df := real_visits(*args)).count())
        return df

    monkeypatch.setattr(group_links, "_visits", spy_on_visits)
    monkeypatch.setattr(near_dedup, "MEMBERS_PER_BLOCK", 32)
    result = near_duplicates(create_documents_df(spark, make_document_rows(texts)))
    assert_rows(result.select("component_id"), [(0,)] * len(texts))
    assert visit_counts[-1] == 0


def test_comparison_count_is_linear_when_all_group_members_match(spark):
    n_comparisons = spark.sparkContext.accumulator(0)

    def make_match_all_predicate(rows, cells):
        return lambda left, right: n_comparisons.add(len(left)) or np.ones(
            len(left), bool
        )

    members = create_df(
        spark,
        "group long, node long, size long, payload binary",
        [(1, n, 1, b"") for n in range(5000)],
    )
    assert_rows(
        link_within_groups(members, make_match_all_predicate, lit(1), 100),
        [(node, 0) for node in range(1, 5000)],
    )
    assert n_comparisons.value < 5000


@pytest.mark.parametrize("union_size", [5, 10, 60, 70, 100, 145, 500, 5000])
def test_pairs_exactly_at_threshold_pass_all_filters(union_size):
    rng = np.random.default_rng(union_size)
    threshold = JaccardThreshold(80)
    for _ in range(200):
        values = rng.integers(2**63 - 1, size=union_size)
        n_left_only = rng.integers(union_size // 5 + 1)
        hash_sets = [
            np.sort(values[union_size // 5 - n_left_only :]),
            np.sort(values[: union_size - n_left_only]),
        ]
        sizes, sketches = np.array(list(map(len, hash_sets))), [
            hashes[:SKETCH_SIZE] for hashes in hash_sets
        ]
        n_shared = len(np.intersect1d(*sketches))
        assert all(
            n > len(sketch) - n_shared
            for n, sketch in zip(threshold.n_indexed(sizes), sketches)
        )
        bitmaps = [
            build_bitmaps(sketch, np.zeros(len(sketch), int), 1) for sketch in sketches
        ]
        for make_predicate, payloads in [
            (threshold.overlap_test, bitmaps),
            (threshold.exact_test, hash_sets),
        ]:
            batch = pa.record_batch(
                {"size": sizes, "payload": [payload.tobytes() for payload in payloads]}
            )
            assert make_predicate(batch, np.zeros(2, int))(
                np.array([0]), np.array([1])
            ).all()


def test_drop_near_duplicates_keeps_one_unchanged_row_per_component(spark):
    docs = create_documents_df(spark, make_edge_case_rows())
    deduplicated = drop_near_duplicates(docs).toArrow()
    assert deduplicated.column_names == docs.columns and set(
        collect_rows(deduplicated)
    ) <= set(collect_rows(docs))
    assert_rows(
        deduplicated.select(["doc_id"]),
        [
            row[:1]
            for row in brute_force_near_duplicates(make_edge_case_rows(), 5)
            if row[3]
        ],
    )


def test_job_matches_brute_force(spark, samples):
    rows = collect_rows(
        pq.read_table(samples / "sf0.01/documents.parquet"), "doc_id", "text"
    )
    assert_rows(
        jobs.near_dedup(spark, str(samples / "sf0.01")),
        brute_force_near_duplicates(rows, 2),
    )
