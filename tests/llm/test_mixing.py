import itertools
import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import create_documents_df, make_edge_case_rows
from tests.support import assert_rows, create_df, collect_rows
from zonetrail.llm.mixing import mix_sources, plan_mix
from zonetrail.llm.prefix_sums import with_exclusive_prefix_sum


def make_rows_with_sizes(**sizes):
    """Build document rows with the given word counts per source. The keyword ``none`` maps to a null source."""
    pairs = [
        (None if source == "none" else source, n)
        for source, word_counts in sizes.items()
        for n in word_counts
    ]
    return [(doc_id, "word " * n, source) for doc_id, (source, n) in enumerate(pairs)]


def test_prefix_sums_accumulate_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    groups = {
        key: [(key, i, i % 7) for i in range(n)]
        for key, n in [("hot", 900), (None, 200), ("lone", 1)]
    }
    df = create_df(
        session, "key string, i int, n int", itertools.chain(*groups.values())
    )
    expected = [
        (*row, sum(preceding[2] for preceding in group[: row[1]]))
        for group in groups.values()
        for row in group
    ]
    assert_rows(
        with_exclusive_prefix_sum(df, "before", col("n"), ["key"], ["i"]), expected
    )


def test_weights_cycle_in_code_point_order_and_excess_over_cap_is_redistributed(spark):
    # Source "Z" (weight 5) is capped first. Redistributing its excess pushes "a" (weight 2) over its cap too.
    plan = plan_mix(
        create_documents_df(
            spark, make_rows_with_sizes(a=[60], Z=[10], b=[500], none=[430])
        ),
        (5, 2, 1),
    )
    assert_rows(
        plan.select("source", "target"),
        [("Z", 30.0), ("a", 180.0), ("b", 790 / 6), (None, 790 * 5 / 6)],
    )


def test_plan_rounds_expected_copies_and_meets_source_targets(strained_spark):
    rows = make_rows_with_sizes(
        big=[1 + i % 90 for i in range(1500)],
        mid=[1 + i % 60 for i in range(500)],
        small=[20] * 30,
    )
    weights = {"big": 1, "mid": 1, "small": 1}
    plan = plan_mix(create_documents_df(strained_spark, rows), weights).collect()
    for source in weights:
        source_rows = [row for row in plan if row.source == source]
        expected = source_rows[0].target / source_rows[0].source_size
        assert (
            {row.copies for row in source_rows}
            <= {math.floor(expected), math.ceil(expected)}
            <= {0, 1, 2, 3}
        )
        assert (
            abs(sum(row.copies for row in source_rows) - expected * len(source_rows))
            < 1
        )
        assert abs(
            sum(row.taken for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)

    copies = [(row.doc_id, row.copies) for row in plan]
    assert_rows(
        plan_mix(create_documents_df(strained_spark, rows[::-1], 5), weights).select(
            "doc_id", "copies"
        ),
        copies,
    )
    assert set(
        collect_rows(
            plan_mix(create_documents_df(strained_spark, rows), weights, seed=1),
            "doc_id",
            "copies",
        )
    ) != set(copies)


def test_drops_unweighted_source_and_keeps_zero_word_source(spark):
    plan = plan_mix(
        create_documents_df(
            spark, make_rows_with_sizes(none=[10, 10], spam=[20], blank=[0])
        ),
        {None: 1, "blank": 1},
    )
    assert_rows(plan.select("doc_id", "copies"), [(0, 2), (1, 2), (2, 0), (3, 1)])


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_mix_matches_planned_copies_and_preserves_rows(spark, rows):
    docs = create_documents_df(spark, rows)
    plan = plan_mix(docs, (5, 2, 1)).toArrow()
    mixed = mix_sources(docs, (5, 2, 1)).toArrow()
    assert_rows(
        plan.select(["doc_id", "size"]),
        [(i, len((text or "").encode().split())) for i, text, _ in rows],
    )
    planned = [
        (doc_id, source)
        for doc_id, source, n in collect_rows(plan, "doc_id", "source", "copies")
        for _ in range(n)
    ]
    assert Counter(collect_rows(mixed, "doc_id", "source")) == Counter(planned)
    assert mixed.column_names == docs.columns and set(collect_rows(mixed)) <= set(
        collect_rows(docs)
    )


@pytest.mark.parametrize("weights", [(), {"web": -1}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        plan_mix(create_documents_df(spark, []), weights)
