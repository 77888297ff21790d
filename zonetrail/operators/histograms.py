"""Exact ranks and percentiles computed from value counts.

TTLs and latencies are low-cardinality integers. Pre-aggregating reduces a group of any size to its
distinct values, so only those need to be sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def histogram(
    df: DataFrame, keys: Sequence[str], value: str, *agg_exprs: Column
) -> DataFrame:
    """Return ``keys, value, n, n_up_to, n_total``: per-value, cumulative and total non-null counts in each group."""
    window = Window.partitionBy(*keys)
    counts = df.groupBy(*keys, value).agg(count(value).alias("n"), *agg_exprs)
    return counts.withColumns(
        {
            "n_up_to": F.sum("n").over(window.orderBy(value)),
            "n_total": F.sum("n").over(window),
        }
    )


def percentile(value: str, percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile of a histogram.

    This is the smallest value whose cumulative count reaches ``percent`` percent of the group.
    """
    return F.min(when(col("n_up_to") * 100 >= col("n_total") * percent, col(value)))
