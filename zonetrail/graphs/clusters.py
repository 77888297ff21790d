"""Clustering of domains connected directly or transitively by shared infrastructure."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from zonetrail.graphs.components import connected_components
from zonetrail.graphs.resources import (
    flagged_domains,
    resource_uses,
    with_resource_stats,
)
from zonetrail.operators.registry import domain_names
from zonetrail.operators.skew import salted_join
from zonetrail.sources.scratch import materialize


def nameserver_clusters(domains: DataFrame, records: DataFrame) -> DataFrame:
    """Return ``name, cluster, cluster_size`` for every domain with NS records.

    Each cluster is labelled with its lexicographically smallest domain name.
    """
    uses = resource_uses(domains, records, ["NS"])
    members = (
        domain_names(domains)
        .join(uses.select("domain_id").distinct(), "domain_id")
        .join(
            _find_domain_components(_build_hub_edges(uses, col("n_users") > 1)),
            "domain_id",
            "left",
        )
        .select("name", coalesce("component", "domain_id").alias("component"))
    )
    members = materialize(members, "cluster-members")
    clusters = members.groupBy("component").agg(
        F.min("name").alias("cluster"), count("*").alias("cluster_size")
    )
    return salted_join(members, clusters, ["component"], spread_by=["name"]).drop(
        "component"
    )


def infrastructure_clusters(
    domains: DataFrame, records: DataFrame, labels: DataFrame, max_users: int = 10
) -> DataFrame:
    """Return ``cluster, n_domains, n_resources, n_flagged`` for domain groups likely run by one operator.

    Resources used by more than ``max_users`` domains are treated as provider infrastructure and ignored.
    """
    uses = resource_uses(domains, records)
    edges = materialize(
        _build_hub_edges(uses, col("n_users").between(2, max_users)), "operator-links"
    )
    # Each resource produces exactly one self-loop on its hub, so it is counted once, under that domain.
    hub_counts = (
        edges.filter(col("domain_id") == col("hub")).groupBy("domain_id").count()
    )
    return (
        _find_domain_components(edges)
        .join(domain_names(domains), "domain_id")
        .join(hub_counts, "domain_id", "left")
        .join(flagged_domains(labels), "domain_id", "left")
        .groupBy("component")
        .agg(
            F.min("name").alias("cluster"),
            count("*").alias("n_domains"),
            F.sum("count").alias("n_resources"),
            count("flagged").alias("n_flagged"),
        )
        .drop("component")
    )


def _build_hub_edges(uses: DataFrame, condition: Column) -> DataFrame:
    """Return ``domain_id, hub`` edges from each resource's domains to one hub, avoiding all-pairs edges."""
    return with_resource_stats(
        uses, F.min("domain_id").alias("hub"), where=condition
    ).select("domain_id", "hub")


def _find_domain_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", "domain_id"
    )
