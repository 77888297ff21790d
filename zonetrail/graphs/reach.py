"""Directed reachability counts at any depth, without materializing the node-level transitive closure.

Nodes with incoming edges are contracted into *segments*: non-branching paths, connected to each other only at
their endpoints. A whole chain or cycle is one segment. A source's reachable set is then a few position ranges
within segments, computed once for sources with the same targets. Only pairs of segments are enumerated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    log2,
    sequence,
    struct,
    when,
    xxhash64,
)

from zonetrail.graphs.paths import follow_pointers, find_cycle_leaders, shortest_paths
from zonetrail.operators.skew import salted_join
from zonetrail.sources.scratch import materialize


class Reachability:
    """Reachability statistics for a table of distinct ``source, target`` edges. Counts exclude the node itself."""

    def __init__(self, edges: DataFrame):
        nodes = materialize(
            edges.select(col("target").alias("node")).distinct(), "nodes"
        )
        inner_edges, root_edges = (
            edges.join(nodes.toDF("source"), "source", how)
            for how in ("left_semi", "left_anti")
        )
        inner_edges = materialize(inner_edges, "inner-links")
        self._places = _build_segments(nodes, inner_edges)
        self._paths = shortest_paths(self._between_segments(inner_edges))

        # Group roots (no incoming edges) by a 128-bit digest of their targets and keep one representative per group.
        digest = struct(
            *(
                bit_xor(xxhash64(lit(half), "target")).alias(half)
                for half in ("high", "low")
            )
        )
        self._digests = materialize(
            root_edges.groupBy("source").agg(digest.alias("digest")), "digests"
        )
        root_groups = self._digests.groupBy("digest").agg(
            F.min("source").alias("source"), count("*").alias("weight")
        )
        self._delegates = materialize(root_groups, "delegates")

        # Roots enter the segments at their targets with depth 1. Other nodes start at their own position.
        root_entries = root_edges.join(self._delegates, "source").join(
            self._placed("target"), "target"
        )
        root_entries = root_entries.select(
            "source", "weight", "target_place.*", lit(1).alias("depth")
        )
        inner_entries = self._placed("source").select(
            "source", lit(1), "source_place.*", lit(0)
        )
        self._runs = self._runs_from(root_entries.union(inner_entries))

    def of_sources(self) -> DataFrame:
        """Return ``source, n_reached, max_depth, in_loop`` for every node.

        ``max_depth`` is the distance to the farthest reachable node.
        """
        n_reached = F.sum(col("end") - col("position")) - count_if(
            col("base") + col("position") == 0
        )
        max_depth = F.max(col("base") + col("end") - 1).cast("int")
        stats = self._runs.groupBy("source").agg(
            n_reached.alias("n_reached"), max_depth.alias("max_depth")
        )
        stats = materialize(stats, "reach")

        stats_by_digest = stats.join(self._delegates, "source").drop("source")
        roots = salted_join(
            self._digests, stats_by_digest, ["digest"], spread_by=["source"]
        )
        cycles = self._paths.filter("source = target").select(
            "source.segment", lit(True).alias("in_loop")
        )
        inner = (
            self._places.withColumnRenamed("node", "source")
            .join(stats, "source")
            .join(cycles, "segment", "left")
        )
        return (
            inner.unionByName(roots, allowMissingColumns=True)
            .select(*stats.columns, "in_loop")
            .fillna(False)
        )

    def of_targets(self) -> DataFrame:
        """Return ``target, n_sources, max_depth`` for every node reachable from another node.

        ``max_depth`` is the distance from the farthest source. As in a segment tree, each range is split into
        aligned power-of-two blocks, and each node aggregates the few blocks that contain it.
        """
        level = explode(sequence(lit(0), ceil(log2("length")).cast("int"))).alias(
            "level"
        )
        start = -_block_index(-col("position"))
        end = _block_index(col("end"))
        boundary_blocks = array_compact(
            array(when(start % 2 == 1, start), when(end % 2 == 1, end - 1))
        )
        blocks = (
            self._runs.select("*", level)
            .filter(start < end)
            .withColumn("block", explode(boundary_blocks))
            .groupBy("segment", "level", "block")
            .agg(F.sum("weight").alias("weight"), F.max("base").alias("base"))
        )
        return (
            self._places.select("*", level)
            .withColumn("block", _block_index(col("position")))
            .join(blocks, ["segment", "level", "block"])
            .groupBy(col("node").alias("target"))
            .agg(
                (F.sum("weight") - 1).alias("n_sources"),
                F.max(col("base") + col("position")).cast("int").alias("max_depth"),
            )
            .filter(col("n_sources") > 0)
        )

    def _placed(self, endpoint: str) -> DataFrame:
        location = struct("segment", "position", "length")
        return self._places.select(
            col("node").alias(endpoint), location.alias(f"{endpoint}_place")
        )

    def _between_segments(self, edges: DataFrame) -> DataFrame:
        """Build edges between segments, weighted by source segment length because each leaves from its last node."""
        joined = edges.join(self._placed("source"), "source").join(
            self._placed("target"), "target"
        )
        endpoints = (
            col(f"{side}_place").dropFields("position").alias(side)
            for side in ("source", "target")
        )
        return joined.filter("target_place.position = 0").select(
            *endpoints, col("source_place.length").alias("depth")
        )

    def _runs_from(self, entries: DataFrame) -> DataFrame:
        """Return disjoint reachable ranges ``[position, end)``. A node's distance is ``base`` plus its position."""
        base = col("depth") - col("position")
        paths = self._paths.select(
            "source.segment", col("target").alias("next"), col("depth").alias("further")
        )
        downstream_entries = entries.join(paths, "segment").select(
            "source",
            "weight",
            "next.segment",
            lit(0),
            "next.length",
            base + col("further"),
        )
        position_window = Window.partitionBy("source", "segment").orderBy("position")
        return (
            entries.union(downstream_entries)
            .groupBy("source", "weight", "segment", "position", "length")
            .agg(F.min(base).alias("base"))
            .withColumn("base", F.min("base").over(position_window))
            .withColumn(
                "end", coalesce(lead("position").over(position_window), "length")
            )
        )


def _block_index(position: Column) -> Column:
    return call_function("shiftright", position, col("level"))


def _build_segments(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``node, segment, position, length`` for every node.

    A segment is identified by its first node. A cycle starts at its minimum node.
    """

    def degree_one_edges(endpoint: str, other: str) -> DataFrame:
        degrees = edges.groupBy(endpoint).agg(
            count("*").alias("n_links"), F.min(other).alias(other)
        )
        return degrees.filter(col("n_links") == 1).select("target", "source")

    predecessors = (
        degree_one_edges("source", "target")
        .intersect(degree_one_edges("target", "source"))
        .toDF("source", "target")
    )
    predecessors = materialize(predecessors, "sole-links")
    walks = follow_pointers(predecessors)
    cyclic_walks = walks.filter(col("target").isNull())
    if not cyclic_walks.isEmpty():
        cycles = materialize(
            predecessors.join(cyclic_walks, "source", "left_semi"), "rings"
        )
        walks = walks.dropna().union(
            follow_pointers(
                cycles.join(find_cycle_leaders(cycles), "source", "left_anti")
            )
        )

    locations = nodes.join(
        walks.toDF("node", "segment", "position"), "node", "left"
    ).fillna({"position": 0})
    locations = locations.withColumn("segment", coalesce("segment", "node"))
    lengths = materialize(
        locations.groupBy("segment").agg(count("*").alias("length")), "lengths"
    )
    return materialize(locations.join(lengths, "segment"), "segments")
