"""Build a run's lookup plan from a raw domain list."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, count, lit, posexplode

from zonetrail.functions.names import normalize_name, url_host


def normalize_domains(targets: DataFrame) -> DataFrame:
    """Return each non-null ``domain`` with its normalized ``name``."""
    return targets.filter(col("domain").isNotNull()).select(
        "domain", normalize_name("domain").alias("name")
    )


def target_names(targets: DataFrame) -> DataFrame:
    """Return the distinct normalized names to resolve, in a ``name`` column."""
    return normalize_domains(targets).select("name").distinct()


def distinct_targets(targets: DataFrame) -> DataFrame:
    """Deduplicate targets by normalized ``name``, counting entries (``n_entries``) and variants (``n_spellings``)."""
    spelling_counts = (
        targets.filter(col("domain").isNotNull()).groupBy("domain").count()
    )
    return spelling_counts.groupBy(normalize_name("domain").alias("name")).agg(
        F.sum("count").alias("n_entries"), count("*").alias("n_spellings")
    )


def targets_from_urls(pages: DataFrame) -> DataFrame:
    """Return ``name, n_urls`` for each host in the ``url`` column. URLs without a plain hostname are dropped."""
    hosts = pages.groupBy(url_host("url").alias("name")).agg(count("*").alias("n_urls"))
    return hosts.filter(col("name").isNotNull())


def distinct_record_types(record_types: Iterable[str]) -> Column:
    """Return a generator column of ``type_position, record_type`` for each distinct type, in first-seen order.

    Types are case-sensitive, so ``ns`` and ``NS`` are distinct.
    """
    types_array = array(*map(lit, record_types)).cast("array<string>")
    return posexplode(array_distinct(types_array)).alias("type_position", "record_type")


def expand_lookups(names: DataFrame, record_types: Iterable[str]) -> DataFrame:
    """Build the lookup plan: pair each row of ``names`` with every distinct ``record_type`` and its ``type_position``."""
    expanded = names.select("*", distinct_record_types(record_types))
    return expanded.select(*names.columns, "record_type", "type_position")
