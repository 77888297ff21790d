"""Domain dependencies through CNAME aliases, nameservers and SPF policies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, lit, max_by, struct, when

from zonetrail.functions import mail
from zonetrail.functions.names import canonical_host, provider_of
from zonetrail.graphs.paths import follow_pointers
from zonetrail.graphs.reach import Reachability
from zonetrail.operators.registry import with_domain_names
from zonetrail.sources.scratch import materialize


def cname_chains(domains: DataFrame, records: DataFrame) -> DataFrame:
    """Return ``name, final_name, hops, ending`` for every alias, following its latest CNAME record.

    ``ending`` is ``tracked`` if the final name is registered, ``external`` if not, or ``loop`` for a cycle.
    """
    latest_cnames = (
        records.filter(col("record_type") == "CNAME")
        .groupBy("domain_id")
        .agg(canonical_host(max_by("value", struct("run_id", "id"))).alias("target"))
    )
    aliases = materialize(
        with_domain_names(latest_cnames, domains).withColumnRenamed("name", "source"),
        "aliases",
    )
    tracked = domains.select(col("name").alias("target"), lit(True).alias("tracked"))
    ending = (
        when(col("target").isNull(), "loop")
        .when(col("tracked"), "tracked")
        .otherwise("external")
    )
    return (
        follow_pointers(aliases)
        .join(tracked, "target", "left")
        .select("source", "target", col("hops").cast("int"), ending)
        .toDF("name", "final_name", "hops", "ending")
    )


def nameserver_dependents(domains: DataFrame, records: DataFrame) -> DataFrame:
    """Return ``provider, n_direct, n_total, max_depth``, counting the domains a provider outage could affect.

    If a provider is itself a registered domain, its dependents count transitively towards its own providers.
    """
    nameservers = _get_latest_values(domains, records, "NS")
    edges = nameservers.select(
        "source", provider_of("value").alias("target")
    ).distinct()
    edges = materialize(edges, "provider-links")
    direct = edges.filter(col("source") != col("target")).groupBy("target").count()
    return direct.join(Reachability(edges).of_targets(), "target").toDF(
        "provider", "n_direct", "n_total", "max_depth"
    )


def spf_include_closure(domains: DataFrame, records: DataFrame) -> DataFrame:
    """Return ``name, n_reached, max_depth, in_loop`` per SPF policy, following includes and redirects transitively."""
    value = col("value")
    # Other SPF terms yield a null target, so policies without includes or redirects stay in the result.
    edges = (
        _get_latest_values(domains, records, "TXT")
        .filter(mail.is_spf(value))
        .select("source", explode_outer(mail.spf_terms(value)).alias("term"))
        .select("source", mail.spf_target(col("term")).alias("target"))
    )
    edges = materialize(edges.distinct(), "policy-links")
    policies = (
        edges.select("source")
        .distinct()
        .join(Reachability(edges.dropna()).of_sources(), "source", "left")
    )
    return policies.withColumnRenamed("source", "name").fillna(0).fillna(False)


def _get_latest_values(
    domains: DataFrame, records: DataFrame, record_type: str
) -> DataFrame:
    """Return ``source, value``: each domain's name and values from its latest run with this record type."""
    matching_records = records.filter(col("record_type") == record_type)
    last_seen = matching_records.groupBy("domain_id", "value").agg(
        F.max("run_id").alias("run_id")
    )
    latest_runs = last_seen.groupBy("domain_id").agg(F.max("run_id").alias("run_id"))
    latest_values = last_seen.join(latest_runs, ["domain_id", "run_id"]).select(
        "domain_id", "value"
    )
    return with_domain_names(latest_values, domains).withColumnRenamed("name", "source")
