"""Mapping between domain names and their ids in the ``domains`` table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, raise_error


def domain_names(domains: DataFrame) -> DataFrame:
    """Return the registry as ``domain_id, name`` to match the join key of the fact tables."""
    return domains.select(col("id").alias("domain_id"), "name")


def with_domain_names(df: DataFrame, domains: DataFrame) -> DataFrame:
    """Replace ``domain_id`` with a leading ``name`` column. Rows of unregistered domains are dropped.

    Aggregate before calling this: Spark does not push an aggregation below a join automatically.
    """
    return domain_names(domains).join(df, "domain_id").drop("domain_id")


def join_all_domains(df: DataFrame, domains: DataFrame) -> DataFrame:
    """Like :func:`with_domain_names`, but a left join: an unmatched domain gets one row filled with nulls."""
    return domain_names(domains).join(df, "domain_id", "left").drop("domain_id")


def filter_registered(df: DataFrame, domains: DataFrame) -> DataFrame:
    """Return the rows whose ``domain_id`` is in the registry.

    Uses an inner join because Spark would push a semi join below the aggregation that reduces ``df``.
    """
    return df.join(domain_names(domains), "domain_id").select(*df.columns)


def filter_unregistered(names: DataFrame, domains: DataFrame) -> DataFrame:
    """Return the rows whose ``name`` is not in the registry."""
    return names.join(domains, "name", "left_anti")


def attach_domain_ids(df: DataFrame, domains: DataFrame) -> DataFrame:
    """Add ``domain_id`` to each row. An unregistered name fails the job instead of being silently dropped."""
    unregistered_error = raise_error(
        concat_ws(" ", lit("name is not registered:"), "name")
    )
    joined = df.join(domain_names(domains), "name", "left")
    return joined.withColumn("domain_id", coalesce("domain_id", unregistered_error))
