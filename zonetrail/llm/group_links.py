"""Link matching members of each group without materializing all pairs or loading a large group into one task.

Each task compares members, skips pairs that are already connected, and emits only a spanning forest.
A group that exceeds the block weight is split into blocks, and its leader is replicated to each block.
Members connected to the leader within their block are transitively connected to one another. Only the
remaining members are replicated as probes against every block, so a large cluster of near-duplicates
takes linear work and no match is missed.
"""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from zonetrail.llm.batches import split_batches_by_size, concat_ranges, runs
from zonetrail.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metric,
    temporary_table,
)

# A matcher takes a batch and each row's cell id, and returns a vectorized predicate over pairs of row indices.
# Within one call to the predicate, all pairs from the same cell share their first row.
Matcher = Callable[
    [pa.RecordBatch, np.ndarray], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

# A cell is the unit of comparison: one block, plus at most one partition of probe rows (``party``).
CELL_KEYS = ("group", "block", "party")

PAYLOAD_BYTES_PER_BATCH = 4 * 2**20


def link_within_groups(
    members: DataFrame,
    matcher: Matcher,
    weight: Column,
    block_weight: int,
    oddness: Column | None = None,
) -> DataFrame:
    """Return edges ``a, b`` that connect exactly the nodes that match transitively within groups.

    ``members`` has numeric ``group``, ``node`` (non-negative) and ``size`` columns and a binary ``payload``. It is
    scanned several times, so it should be materialized. Each block has a total weight of about ``block_weight``.
    The member with the lowest outlier score (``oddness``) is the group's leader, which affects only performance.
    """
    n_parts = ceil(F.sum(weight) / block_weight).cast("int")
    leader = F.min("node") if oddness is None else min_by("node", oddness)
    groups = members.groupBy("group").agg(
        n_parts.alias("n_blocks"), leader.alias("leader")
    )
    groups, n_oversized = materialize_with_metric(
        groups.filter(col("n_blocks") > 1), "crowds", count("*")
    )
    edges = materialize(
        _link_within_blocks(members.join(groups, "group", "left"), matcher), "links"
    )
    if n_oversized:
        labels = edges.select("group", col("a").alias("node"), col("b").alias("label"))
        oversized = members.join(groups, "group").join(
            labels, ["group", "node"], "left"
        )
        with temporary_table(
            oversized.withColumn("label", coalesce("label", "node")), "crowded"
        ) as oversized:
            edges = edges.union(
                materialize(
                    _link_within_cells(_visits(oversized, n_parts), matcher), "links"
                )
            )
    drop_materialized(groups)
    return edges.select("a", "b")


def _link_within_blocks(members: DataFrame, matcher: Matcher) -> DataFrame:
    """Link matching members of each block. Nodes in the leader's component link directly to the leader."""
    is_leader = col("node") == col("leader")
    blocks = when(is_leader, _all_partitions("n_blocks")).otherwise(
        _assigned_partition("n_blocks")
    )
    # Edges point to the minimum label, so label the leader with its bitwise complement, which is negative.
    label = when(is_leader, bitwise_not("node")).otherwise(col("node"))
    blocked = members.fillna({"n_blocks": 1}).withColumn("block", explode(blocks))
    edges = _link_within_cells(
        blocked.withColumns({"party": lit(0), "visits": lit(False), "label": label}),
        matcher,
    )
    return edges.withColumn("b", greatest("b", bitwise_not("b")))


def _visits(crowded: DataFrame, n_parts: Column) -> DataFrame:
    """Split members not connected to their leader into probe partitions, and pair each partition with every block."""
    is_unlinked = col("label") != col("leader")
    part_counts = materialize(
        crowded.filter(is_unlinked).groupBy("group").agg(n_parts.alias("n_parties")),
        "parties",
    )
    members = crowded.join(part_counts, "group")

    def replicate(
        rows: DataFrame, blocks: Column, probe_partitions: Column, is_probe: bool
    ) -> DataFrame:
        rows = rows.withColumn("block", explode(blocks)).withColumn(
            "party", explode(probe_partitions)
        )
        return rows.withColumn("visits", lit(is_probe))

    targets = replicate(
        members,
        _assigned_partition("n_blocks"),
        _all_partitions("n_parties"),
        is_probe=False,
    )
    return targets.union(
        replicate(
            members.filter(is_unlinked),
            _all_partitions("n_blocks"),
            _assigned_partition("n_parties"),
            is_probe=True,
        )
    )


def _assigned_partition(n_parts: str) -> Column:
    return array(pmod(xxhash64("node"), col(n_parts)).cast("int"))


def _all_partitions(n_parts: str) -> Column:
    return sequence(lit(0), col(n_parts) - 1)


def _link_within_cells(rows: DataFrame, matcher: Matcher) -> DataFrame:
    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_spanning_forest(batch, matcher)
            for batch in _rebatch_by_cell(batches)
        )

    # Cells are compute-heavy relative to their byte size, so partitions must not be coalesced by size.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = rows.select(*CELL_KEYS, "visits", "label", "size", "payload").repartition(
        n_partitions, *CELL_KEYS
    )
    return cells.sortWithinPartitions(*CELL_KEYS, desc("visits")).mapInArrow(
        link_partition, "group long, a long, b long"
    )


def _find_cell_ranges(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return runs(*(rows[name].to_numpy() for name in CELL_KEYS))


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the sorted rows in size-bounded batches without splitting a cell across batches."""
    pending = []
    for batch in split_batches_by_size(batches, "payload", PAYLOAD_BYTES_PER_BATCH):
        rows = pa.concat_batches([*pending, batch])
        last_cell_start = _find_cell_ranges(rows)[0][-1]
        pending = [rows.slice(last_cell_start)]
        if last_cell_start:
            yield rows.slice(0, last_cell_start)
    yield from pending


def _build_spanning_forest(rows: pa.RecordBatch, matcher: Matcher) -> pa.RecordBatch:
    """Link each label to the minimum connected label in its cell. Each step processes one pivot row per cell."""
    starts, sizes = _find_cell_ranges(rows)
    cell_ids = np.repeat(np.arange(len(starts)), sizes)
    is_probe = rows["visits"].to_numpy(zero_copy_only=False)
    n_probes = np.add.reduceat(is_probe.astype(int), starts)
    n_steps = np.where(n_probes > 0, n_probes, sizes - 1)
    match_pairs = matcher(rows, cell_ids)

    # A tree is identified by its root's row index. Rows with the same cell and input label start in the same tree.
    labels = rows["label"].to_numpy()
    label_codes = np.unique(labels, return_inverse=True)[1]
    _, roots, tree_ids = np.unique(
        cell_ids * len(cell_ids) + label_codes, return_index=True, return_inverse=True
    )
    tree_ids = roots[tree_ids]
    parents = np.arange(len(cell_ids))

    active_cells = np.arange(len(starts))
    for step in itertools.count():
        active_cells = active_cells[n_steps[active_cells] > step]
        if not len(active_cells):
            break
        members = concat_ranges(starts[active_cells], sizes[active_cells])
        pivots = starts[cell_ids[members]] + step
        is_unlinked = tree_ids[members] != tree_ids[pivots]
        active_cells = np.unique(cell_ids[members[is_unlinked]])
        should_compare = is_unlinked & (members > pivots) & ~is_probe[members]
        pivots = pivots[should_compare]
        candidates = members[should_compare]
        is_match = match_pairs(pivots, candidates)
        parents[tree_ids[candidates[is_match]]] = tree_ids[pivots[is_match]]
        tree_ids[members] = parents[tree_ids[members]]

    min_labels = labels.copy()
    np.minimum.at(min_labels, tree_ids, labels)
    changed = roots[min_labels[tree_ids[roots]] != labels[roots]]
    return pa.record_batch(
        {
            "group": rows["group"].take(changed),
            "a": labels[changed],
            "b": min_labels[tree_ids[changed]],
        }
    )
