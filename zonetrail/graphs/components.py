"""Connected components by randomised contraction.

Each iteration assigns new random ranks and merges every node into the minimum-rank node in its
neighbourhood. This removes a constant fraction of the nodes in expectation, so even a long chain needs
only O(log n) iterations, and the edge count never grows (Bögeholz, Brand and Todor, 2020).
Before each iteration, every task contracts its local edges into star graphs as a map-side combine.
"""

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from zonetrail.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metric,
)

# Pickle the combiner by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of Arrow batches combined at a time, which bounds memory use per task.
BATCHES_PER_COMBINE = 200
EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame, n_edges: int | None = None) -> DataFrame:
    """Return ``node, component`` for every node connected to another by the undirected ``a, b`` edges.

    Nodes are 64-bit ids. Each component is labelled with an arbitrary member's id. Passing ``n_edges``,
    when it is cheap to compute, can save an iteration.
    """
    edges = edges.select("a", "b")
    mappings, superseded = [], []
    for seed in itertools.count():
        ranks = {
            f"{endpoint}_rank": xxhash64(endpoint, lit(seed)) for endpoint in ("a", "b")
        }
        ranked = _partition_by_edge_count(
            edges.filter(col("a") != col("b")).distinct(), n_edges
        ).withColumns(ranks)
        stars, n_edges = materialize_with_metric(
            ranked.mapInArrow(_contract_to_stars, ranked.schema), "stars", count("*")
        )
        drop_materialized(*superseded)
        superseded = [stars]
        if not n_edges:
            break
        mapping = materialize(
            _partition_by_edge_count(_min_rank_neighbours(stars), n_edges), "merges"
        )
        edges = _relabel_nodes(
            _relabel_nodes(stars.select("a", "b"), "a", mapping), "b", mapping
        )
        mappings.append(mapping)

    if not mappings:
        return stars.select(col("a").alias("node"), col("b").alias("component"))
    drop_materialized(stars)
    # Later mappings are smaller, so compose them in reverse order, reading each table once.
    components = mappings.pop()
    while mappings:
        earlier, later = mappings.pop(), components
        components = materialize(
            _relabel_nodes(earlier, "component", later), "components"
        )
        drop_materialized(earlier, later)
    return components


def _partition_by_edge_count(rows: DataFrame, n_edges: int | None) -> DataFrame:
    """Coalesce by edge count, if known. Larger partitions combine more edges, reducing the iterations needed."""
    return rows if n_edges is None else rows.coalesce(n_edges // EDGES_PER_TASK + 1)


def _min_rank_neighbours(edges: DataFrame) -> DataFrame:
    min_rank_endpoint = when(col("a_rank") < col("b_rank"), col("a")).otherwise(
        col("b")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        min_rank_endpoint.alias("neighbour"),
        least("a_rank", "b_rank").alias("rank"),
    )
    return candidates.groupBy("node").agg(
        min_by("neighbour", "rank").alias("component")
    )


def _relabel_nodes(rows: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids, leaving unmapped nodes unchanged."""
    mapping = components.select(
        col("node").alias(column), col("component").alias("merged")
    )
    joined = rows.join(mapping, column, "left")
    return joined.withColumn(column, coalesce("merged", column)).select(*rows.columns)


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connect each node directly to the minimum-rank node of its component within each chunk of batches."""
    while chunk := list(itertools.islice(batches, BATCHES_PER_COMBINE)):
        a, b, a_rank, b_rank = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        nodes, first_indices, endpoints = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        ranks = np.concatenate([a_rank, b_rank])[first_indices]
        # Index nodes in rank order so that a component's smallest index is its minimum-rank node.
        rank_order = np.argsort(ranks)
        nodes = nodes[rank_order]
        ranks = ranks[rank_order]
        centres = min_connected_nodes(
            len(nodes), np.argsort(rank_order)[endpoints].reshape(2, -1)
        )
        leaves = np.flatnonzero(centres != np.arange(len(nodes)))
        columns = [
            nodes[leaves],
            nodes[centres[leaves]],
            ranks[leaves],
            ranks[centres[leaves]],
        ]
        yield pa.RecordBatch.from_arrays(columns, schema=chunk[0].schema)


def min_connected_nodes(n_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component. ``endpoints`` has shape ``(2, n_edges)``."""
    roots = np.arange(n_nodes)
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        # Union-find: attach each edge's larger root to its smaller root, then compress paths.
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
