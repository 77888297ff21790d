"""Risk score propagation from flagged domains to domains that share their infrastructure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, when

from zonetrail.graphs.resources import (
    Edges,
    flagged_domains,
    resource_uses,
    with_resource_stats,
)
from zonetrail.operators.registry import domain_names
from zonetrail.sources.scratch import drop_materialized, materialize

# Iterations between checkpoints. The edges are shuffled once per interval and the shuffle is reused.
PASSES_PER_CHECKPOINT = 4


def risk_propagation(
    domains: DataFrame,
    records: DataFrame,
    labels: DataFrame,
    passes: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Return ``name, flagged, risk`` for every domain.

    Each domain's score starts at its prior: 1 if flagged, otherwise 0. Each iteration sets a resource's
    score to the mean of its domains' scores, then sets a domain's score to
    ``damping * mean(resource scores) + (1 - damping) * prior``. A domain without resources keeps its prior.
    """
    flagged = flagged_domains(labels)
    prior = col("flagged").isNotNull().cast("double")
    edges = Edges(
        _build_weighted_edges(resource_uses(domains, records)).join(
            flagged, "domain_id", "left"
        )
    )

    mean_resource_risk = F.sum(col("weight") * col("risk")) / F.sum("weight")
    next_risk = ((1 - damping) * F.max(prior) + damping * mean_resource_risk).alias(
        "risk"
    )
    scores = edges.rows.groupBy("domain_id").agg(F.max(prior).alias("risk"))
    superseded = []
    for iteration in range(passes):
        if iteration and iteration % PASSES_PER_CHECKPOINT == 0:
            scores = materialize(scores, "risk")
            drop_materialized(*superseded)
            superseded = [scores]
        scores = edges.to_domains(
            edges.to_resources(scores, avg("risk").alias("risk")), next_risk
        )

    return (
        domain_names(domains)
        .join(flagged, "domain_id", "left")
        .join(scores, "domain_id", "left")
        .select(
            "name", (prior > 0).alias("flagged"), coalesce("risk", prior).alias("risk")
        )
    )


def _build_weighted_edges(uses: DataFrame) -> DataFrame:
    """Build ``domain_id, resource, weight`` edges, kept compact because every iteration reads them.

    Each resource is identified by its minimum ``use_id``. Resources exclusive to one domain always have
    the same score, so they are collapsed into a single edge weighted by their count.
    """
    uses_with_ids = with_resource_stats(uses, F.min("use_id").alias("number"))
    return (
        uses_with_ids.groupBy("domain_id", when(col("n_users") > 1, col("number")))
        .agg(F.min("number").alias("resource"), count("*").alias("weight"))
        .select("domain_id", "resource", "weight")
    )
