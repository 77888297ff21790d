"""DNS provider market share and migrations between providers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc

from zonetrail.functions.names import provider_of
from zonetrail.operators import sets
from zonetrail.sources.scratch import materialize


def _provider_rows(records: DataFrame) -> DataFrame:
    """Return the NS records with ``value`` replaced by the provider."""
    return records.filter(col("record_type") == "NS").withColumn(
        "value", provider_of("value")
    )


def nameserver_migrations(records: DataFrame) -> DataFrame:
    """Count migrations between providers, as ``from_provider, to_provider, n_moves, n_domains``.

    Between consecutive runs of a domain, each (removed, added) provider pair counts as one migration.
    Only adding or only removing a provider does not count.
    """
    bitmaps = materialize(
        sets.build_presence_bitmaps(_provider_rows(records), ["domain_id"]), "providers"
    )
    changes = sets.changed_values(
        sets.pair_consecutive_runs(bitmaps, ["domain_id"]), bitmaps, ["domain_id"]
    )
    changes = materialize(changes, "provider-changes")
    join_keys = ["domain_id", "run_id"]
    removed = changes.filter(~col("is_added")).select(
        *join_keys, col("value").alias("from_provider")
    )
    added = changes.filter("is_added").select(
        *join_keys, col("value").alias("to_provider")
    )
    return (
        removed.join(added, join_keys)
        .groupBy("from_provider", "to_provider")
        .agg(
            count("*").alias("n_moves"), count_distinct("domain_id").alias("n_domains")
        )
    )


def provider_concentration(records: DataFrame) -> DataFrame:
    """Return the domain count, single-provider domain count, share and rank for each run and provider."""
    usage = (
        _provider_rows(records)
        .select("run_id", "domain_id", col("value").alias("provider"))
        .distinct()
    )
    # Attribute each domain to exactly one of its providers, so the attributions sum to the run's domain count.
    attributions = usage.groupBy("run_id", "domain_id").agg(
        F.min("provider").alias("provider"), count("*").alias("n_providers")
    )
    provider_sizes = (
        usage.unionByName(attributions, allowMissingColumns=True)
        .groupBy("run_id", "provider")
        .agg(
            count_if(col("n_providers").isNull()).alias("n_domains"),
            count_if(col("n_providers") == 1).alias("n_sole"),
            count("n_providers").alias("n_credited"),
        )
    )
    provider_sizes = materialize(provider_sizes, "provider-sizes")

    # A run can have millions of providers but few distinct sizes, so rank the sizes and join the ranks back.
    run_window = Window.partitionBy("run_id")
    cumulative_providers = F.sum("n_providers").over(
        run_window.orderBy(desc("n_domains"))
    )
    size_ranks = (
        provider_sizes.groupBy("run_id", "n_domains")
        .agg(count("*").alias("n_providers"), F.sum("n_credited").alias("n_credited"))
        .select(
            "run_id",
            "n_domains",
            (col("n_domains") / F.sum("n_credited").over(run_window)).alias("share"),
            (cumulative_providers - col("n_providers") + 1)
            .cast("int")
            .alias("provider_rank"),
        )
    )
    return provider_sizes.join(size_ranks, ["run_id", "n_domains"]).select(
        "run_id", "provider", "n_domains", "n_sole", "share", "provider_rank"
    )
