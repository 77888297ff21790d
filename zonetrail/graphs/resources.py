"""The bipartite graph of domains and the resources they use: addresses, mail hosts and nameservers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
)

from zonetrail.operators.registry import filter_registered
from zonetrail.operators.skew import HotKeys, salted_join
from zonetrail.sources.scratch import materialize

RESOURCE_TYPES = ("A", "AAAA", "MX", "NS")


def resource_uses(
    domains: DataFrame, records: DataFrame, record_types: Sequence[str] = RESOURCE_TYPES
) -> DataFrame:
    """Materialize ``domain_id, resource, use_id`` for each resource that a registered domain has ever used.

    A resource is a record type combined with its raw value.
    """
    resource = concat_ws(" ", "record_type", "value").alias("resource")
    uses = (
        records.filter(col("record_type").isin(*record_types))
        .select("domain_id", resource)
        .distinct()
    )
    uses_with_ids = filter_registered(uses, domains).withColumn(
        "use_id", monotonically_increasing_id()
    )
    return materialize(uses_with_ids, "resource-uses")


def with_resource_stats(
    uses: DataFrame, *agg_exprs: Column, where: Column | None = None
) -> DataFrame:
    """Add ``n_users`` and other per-resource aggregates to each row, keeping resources that match ``where``."""
    resource_stats = uses.groupBy("resource").agg(
        count("*").alias("n_users"), *agg_exprs
    )
    if where is not None:
        resource_stats = resource_stats.filter(where)
    return salted_join(uses, resource_stats, ["resource"], spread_by=["domain_id"])


class Edges:
    """A ``domain_id, resource`` edge list, materialized for repeated message passing."""

    def __init__(self, rows: DataFrame):
        self.rows = materialize(rows, "edges")
        self._hot_domains = HotKeys(self.rows, ["domain_id"])
        self._hot_resources = HotKeys(self.rows, ["resource"])

    def to_resources(self, domain_values: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Join per-domain values to the edges and aggregate by resource."""
        messages = self._hot_domains.join(
            self.rows, domain_values.hint("shuffle_hash"), spread_by=["resource"]
        )
        return messages.groupBy("resource").agg(*agg_exprs)

    def to_domains(self, resource_values: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Join per-resource values to the edges and aggregate by domain."""
        messages = self._hot_resources.join(
            self.rows, resource_values.hint("shuffle_hash"), spread_by=["domain_id"]
        )
        return messages.groupBy("domain_id").agg(*agg_exprs)


def flagged_domains(labels: DataFrame) -> DataFrame:
    """Return ``domain_id, flagged`` for domains labelled malicious by at least one analyst."""
    return (
        labels.filter(col("malicious") == 1)
        .select("domain_id", lit(True).alias("flagged"))
        .distinct()
    )
