"""Directed graph traversal to arbitrary depth.

These algorithms use path doubling and materialize each iteration as a table. A chain of a million
edges takes twenty iterations, and losing an executor only requires recomputing part of one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, least, lit, struct

from zonetrail.sources.scratch import drop_materialized, materialize_with_metric


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Follow ``source, target`` edges, at most one per source, to a node with no outgoing edge.

    Returns ``source, target, hops``. Target and hops are null for a path that enters a cycle.
    """
    active = pointers.select(
        "source", "target", lit(1).cast("long").alias("hops"), lit(False).alias("ended")
    )
    # Completed paths stay in the table of the iteration that completed them and are not rewritten.
    completed = active.limit(0)
    while True:
        successors = active.union(completed).toDF(
            "target", "next_target", "next_hops", "next_ended"
        )
        extended = active.join(successors, "target", "left").select(
            "source",
            coalesce("next_target", "target").alias("target"),
            (col("hops") + coalesce("next_hops", lit(0))).alias("hops"),
            coalesce("next_ended", lit(True)).alias("ended"),
        )
        # Every terminating path has a suffix that completes in this iteration. If none did, the rest are cyclic.
        continue_condition = bool_or("ended") & bool_or(~col("ended"))
        extended, should_continue = materialize_with_metric(
            extended, "walks", continue_condition
        )
        active = extended.filter(~col("ended"))
        completed = completed.union(extended.filter("ended"))
        if not should_continue:
            return completed.drop("ended").unionByName(
                active.select("source"), allowMissingColumns=True
            )


def find_cycle_leaders(pointers: DataFrame) -> DataFrame:
    """Return each cycle's minimum node as ``source``. The ``source, target`` edges must form disjoint cycles."""
    walks = pointers.select("source", "target", col("source").alias("least"))
    superseded = []
    while True:
        joined = walks.join(walks.toDF("target", "next_target", "next_least"), "target")
        improves = col("next_least") < col("least")
        doubled = joined.select(
            "source", "next_target", least("least", "next_least"), improves
        )
        doubled, changed = materialize_with_metric(
            doubled.toDF(*walks.columns, "improves"), "rings", bool_or("improves")
        )
        drop_materialized(*superseded)
        walks = doubled.drop("improves")
        superseded = [doubled]
        if not changed:
            return walks.filter(col("source") == col("least")).select("source")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return all-pairs shortest paths as ``source, target, depth``, given distinct edges with those columns.

    An edge's ``depth`` is its weight. A node on a cycle is reachable from itself.
    """
    span = 1
    paths, max_hops = materialize_with_metric(
        edges.withColumn("n_links", lit(1)), "paths", F.max("n_links")
    )
    while max_hops == span:
        # A longer shortest path of up to 2 * span edges starts with a shortest path of exactly span edges.
        suffixes = paths.select(
            col("source").alias("target"),
            struct("target", "depth", "n_links").alias("next"),
        )
        totals = {
            name: col(name) + col(f"next.{name}") for name in ("depth", "n_links")
        }
        extended = paths.filter(col("n_links") == span).join(suffixes, "target")
        extended = extended.withColumns({"target": col("next.target"), **totals}).drop(
            "next"
        )
        shortest = (
            paths.unionByName(extended)
            .groupBy("source", "target")
            .agg(F.min(struct(*totals)).alias("best"))
        )
        superseded = paths
        paths, max_hops = materialize_with_metric(
            shortest.select("source", "target", "best.*"), "paths", F.max("n_links")
        )
        drop_materialized(superseded)
        span *= 2
    return paths.drop("n_links")
