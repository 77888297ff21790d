"""Graph analysis jobs over the relationships between domains."""

from pyspark.sql import DataFrame, SparkSession

from zonetrail.graphs import clusters, dependencies, propagation, similarity
from zonetrail.sources.inputs import read_input
from zonetrail.sources.store import HistoryStore


def nameserver_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster domains connected directly or transitively by shared nameservers."""
    store = HistoryStore(spark, data_dir)
    return clusters.nameserver_clusters(store.domains, store.records)


def infrastructure_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster domains connected by uncommon shared infrastructure, and report flagged members."""
    store = HistoryStore(spark, data_dir)
    labels = read_input(spark, data_dir, "domain_labels")
    return clusters.infrastructure_clusters(store.domains, store.records, labels)


def related_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each domain's five most similar domains based on uncommon shared infrastructure."""
    store = HistoryStore(spark, data_dir)
    return similarity.related_domains(store.domains, store.records)


def approx_similar_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each domain to another with nearly identical infrastructure, including large providers."""
    store = HistoryStore(spark, data_dir)
    return similarity.approx_similar_domains(store.domains, store.records)


def cname_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each CNAME chain to its final target, or flag it as a cycle."""
    store = HistoryStore(spark, data_dir)
    return dependencies.cname_chains(store.domains, store.records)


def nameserver_dependents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the domains that depend on each DNS provider, directly or transitively."""
    store = HistoryStore(spark, data_dir)
    return dependencies.nameserver_dependents(store.domains, store.records)


def spf_include_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of each SPF policy's includes and redirects, and detect cycles."""
    store = HistoryStore(spark, data_dir)
    return dependencies.spf_include_closure(store.domains, store.records)


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every domain by propagating risk from flagged domains over shared infrastructure."""
    store = HistoryStore(spark, data_dir)
    labels = read_input(spark, data_dir, "domain_labels")
    return propagation.risk_propagation(store.domains, store.records, labels)
