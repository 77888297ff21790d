"""Tests comparing graph algorithms with brute-force results on adversarial graph topologies."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows, create_df, build_history, collect_rows, run_sql
from zonetrail.graphs import components, paths, similarity
from zonetrail.graphs.reach import Reachability
from zonetrail.plans import graphs
from zonetrail.plans.sql import load_statement


def distances_from(start, successors):
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        depth += 1
        frontier = {
            target for node in frontier for target in successors[node]
        } - distances.keys()
        distances |= dict.fromkeys(frontier, depth)
    return distances


def group_by_key(pairs):
    groups = defaultdict(set)
    for key, member in pairs:
        groups[key].add(member)
    return groups


def jaccard(a, b):
    return len(a & b) / len(a | b)


def test_connected_components_with_small_edge_batches(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    monkeypatch.setattr(components, "BATCHES_PER_COMBINE", 1)
    rng = random.Random(0)
    chain = [(node, node + 1) for node in range(600)]
    star = [(-(2**63), leaf) for leaf in range(1000, 1300)]
    random_edges = [
        (rng.randrange(2000, 2500), rng.randrange(2000, 2500)) for _ in range(250)
    ]
    edges = chain + star + random_edges + chain[:5] + [(2**63 - 1, 2**63 - 1)]

    components_df = components.connected_components(
        create_df(session, "a long, b long", edges)
    )
    nodes_by_component = group_by_key(collect_rows(components_df, "component", "node"))
    adjacency = group_by_key(
        pair for a, b in edges if a != b for pair in ((a, b), (b, a))
    )
    assert sum(map(len, nodes_by_component.values())) == len(adjacency)
    for component, members in nodes_by_component.items():
        assert members == distances_from(component, adjacency).keys()


def test_follow_pointers_handles_long_chains_and_cycles(spark):
    chain = [(f"c{n}", f"c{n - 1}") for n in range(1, 301)]
    cycle = [(f"r{n}", f"r{(n + 1) % 16}") for n in range(16)]
    nonterminating_edges = [*cycle, ("tail", "r3"), ("self", "self")]
    resolved_df = paths.follow_pointers(
        create_df(spark, "source string, target string", chain + nonterminating_edges)
    )
    assert_rows(
        resolved_df,
        [(f"c{n}", "c0", n) for n in range(1, 301)]
        + [(name, None, None) for name, _ in nonterminating_edges],
    )


def generate_random_graph(seed):
    """Generate a graph of chains, cycles and random edges in which many sources share the same targets."""
    rng = random.Random(seed)
    edges = {(node, node + 1) for node in range(70)} | {
        (200 + n, 200 + (n + 1) % 9) for n in range(9)
    }
    edges |= {(rng.randrange(100, 140), rng.randrange(100, 150)) for _ in range(45)}
    edges |= {
        (source, rng.choice([3, 50, 105, 110, 203, 207]))
        for source in range(300, 330)
        for _ in range(2)
    }
    return sorted(
        edges | {(70, 100), (5, 5), (10, 30), (60, 40), (400, 400), (401, 402)}
    )


@pytest.mark.parametrize(
    "links",
    [
        generate_random_graph(0),
        [(n, n + 1) for n in range(600)]
        + [(-1 - n, -1 - (n + 7) % 400) for n in range(400)],
    ],
    ids=["tangle", "chain and ring"],
)
def test_reachability_matches_bfs_without_materializing_all_pairs(spark, links):
    successors = group_by_key(links)
    predecessors = group_by_key((b, a) for a, b in links)
    expected_sources, expected_targets = [], []
    for node in {endpoint for edge in links for endpoint in edge}:
        descendants = distances_from(node, successors)
        ancestors = distances_from(node, predecessors)
        in_cycle = bool(descendants.pop(node, 0))
        _ = ancestors.pop(node, 0)
        expected_sources.append(
            (node, len(descendants), max(descendants.values(), default=0), in_cycle)
        )
        expected_targets += (
            [(node, len(ancestors), max(ancestors.values()))] if ancestors else []
        )

    reachability = Reachability(create_df(spark, "source int, target int", links))
    assert_rows(reachability.of_sources(), expected_sources)
    assert_rows(reachability.of_targets(), expected_targets)
    if len(links) == 1000:
        assert (
            reachability._paths.count() == 1
            and reachability._runs.count() < 1.5 * len(links)
        )


def test_related_domains_match_pairwise_comparison(spark):
    rng = random.Random(0)
    domain_resources = {
        f"d{number}": {
            f"r{rng.randrange(12)}" for _ in range(rng.choice([1, 1, 1, 2, 4]))
        }
        | {f"own{number}.{extra}" for extra in range(rng.randrange(3))}
        for number in range(150)
    }
    history = build_history(
        spark,
        [
            (1, name, "A", "ok", [*resources, "everyone"])
            for name, resources in domain_resources.items()
        ],
    )
    expected = []
    for name, own_resources in domain_resources.items():
        ranking = sorted(
            (-jaccard(own_resources, domain_resources[other]), other)
            for other in domain_resources
            if other != name and own_resources & domain_resources[other]
        )
        for rank, (negated_score, other) in enumerate(ranking[:5], start=1):
            expected.append(
                (
                    name,
                    rank,
                    other,
                    len(own_resources & domain_resources[other]),
                    -negated_score,
                )
            )
    assert_rows(similarity.related_domains(history.domains, history.records), expected)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_similar_domains_have_exact_scores_and_near_optimal_matches(
    spark, samples, scale
):
    domain_resources = group_by_key(
        collect_rows(
            run_sql(load_statement("domain_resources"), samples / scale),
            "name",
            "resource",
        )
    )
    matches = collect_rows(graphs.approx_similar_domains(spark, str(samples / scale)))
    for name, other, score in matches:
        assert (
            name != other
            and score
            == pytest.approx(jaccard(domain_resources[name], domain_resources[other]))
            and score >= 0.5
        )

    actual_scores = {name: score for name, _, score in matches}
    best_scores = {
        name: max(
            jaccard(resources, domain_resources[other])
            for other in domain_resources
            if other != name
        )
        for name, resources in domain_resources.items()
    }
    within_tolerance = [
        actual_scores.get(name, 0) >= best_score - 0.2
        for name, best_score in best_scores.items()
        if best_score >= 0.7
    ]
    assert len(actual_scores) == len(matches)
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)


def test_similar_domains_are_independent_of_bucket_splits(
    spark, strained_spark, samples
):
    folder = str(samples / "sf0.01")
    baseline_df, split_df = (
        graphs.approx_similar_domains(session, folder)
        for session in (spark, strained_spark)
    )
    assert_rows(split_df, collect_rows(baseline_df))


def test_every_domain_in_large_identical_group_is_matched(spark):
    lookups = [
        (1, f"parked{number}", "NS", "ok", ["ns1.", "ns2."]) for number in range(3000)
    ]
    history = build_history(
        spark,
        [
            *lookups,
            (1, "alone", "NS", "ok", ["own."]),
            (1, "bare", "NS", "timeout", []),
        ],
    )
    result_df = similarity.approx_similar_domains(history.domains, history.records)
    assert_rows(
        result_df.groupBy(col("name").startswith("parked"), "similarity").count(),
        [(True, 1.0, 3000)],
    )
