"""Approximate metrics from mergeable sketches, for histories too large to count exactly.

Every sketch has a bounded size and is built before the shuffle, so hot values add no extra cost.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    concat_ws,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    split,
    unhex,
    xxhash64,
)

# 2^14 HyperLogLog registers give a standard error of 0.8%. Small sets are stored sparsely.
HLL_LOG_REGISTERS = 14
TTL_PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# Per-partition sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 512


def approx_nameserver_reach(records: DataFrame) -> DataFrame:
    """Estimate distinct domains per nameserver as ``nameserver, n_records, approx_domains``. ``n_records`` is exact."""
    approx_domains = hll_sketch_estimate(hll_sketch_agg("domain_id", HLL_LOG_REGISTERS))
    return (
        records.filter(col("record_type") == "NS")
        .groupBy(col("value").alias("nameserver"))
        .agg(count("*").alias("n_records"), approx_domains.alias("approx_domains"))
    )


def value_sketches(records: DataFrame) -> DataFrame:
    """Return ``run_id, record_type, n_records, sketch``, with an HLL sketch of distinct values per run and type."""
    # Hash the values first because the sketch ignores empty strings, which are valid values.
    sketch = hll_sketch_agg(xxhash64("value"), HLL_LOG_REGISTERS)
    return records.groupBy("run_id", "record_type").agg(
        count("*").alias("n_records"), sketch.alias("sketch")
    )


def distinct_values_by_run(sketches: DataFrame) -> DataFrame:
    """Estimate per-run and cumulative distinct value counts using only the output of :func:`value_sketches`."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("record_type").orderBy("run_id")
    )
    return sketches.select(
        "run_id",
        "record_type",
        "n_records",
        hll_sketch_estimate("sketch").alias("approx_values"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_values_so_far"),
    )


def approx_ttl_quantiles(
    records: DataFrame,
    percentiles: Sequence[int] = TTL_PERCENTS,
    rank_error: float = 0.001,
) -> DataFrame:
    """Return ``record_type, pct, n_values, ttl``, where ``ttl`` is a stored TTL within ``rank_error`` of the rank."""
    quantiles = percentile_approx(
        "ttl", [pct / 100 for pct in percentiles], math.ceil(1 / rank_error)
    )
    return (
        records.filter(col("ttl").isNotNull())
        .groupBy("record_type")
        .agg(
            count("*").alias("n_values"),
            quantiles.alias("ttl"),
            lit(list(percentiles)).alias("pct"),
        )
        .select("record_type", "n_values", inline(arrays_zip("pct", "ttl")))
        .select("record_type", "pct", "n_values", "ttl")
    )


def approx_frequent_values(records: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return ``record_type, value, approx_count, total_rows`` for the most frequent answers (heavy hitters).

    Every answer in at least ``min_share`` of the rows is reported, and none in less than half that share.
    """
    # A frequent-items sketch tracking k items has an error of at most 3.5 / k of the rows. Bounding the error
    # at a quarter of min_share and setting the threshold at three quarters of it satisfies both guarantees.
    max_items_tracked = lit(math.ceil(3.5 / (min_share / 4)))
    top_k = lit(math.ceil(2 / min_share))
    item = concat_ws(" ", F.hex("record_type"), "value")
    partial_sketches = records.groupBy(spark_partition_id() % MERGE_GROUPS).agg(
        call_function("approx_top_k_accumulate", item, max_items_tracked).alias(
            "sketch"
        ),
        count("*").alias("n_rows"),
    )
    # Group by a constant so that an empty history, whose sketch cannot be merged, produces no rows.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("n_rows").alias("total_rows"),
    )
    top_items = merged.select(
        "total_rows",
        inline(call_function("approx_top_k_estimate", col("sketch"), top_k)),
    )
    parts = split("item", " ", 2)
    return top_items.filter(
        col("count") >= col("total_rows") * min_share * 0.75
    ).select(
        unhex(parts[0]).cast("string").alias("record_type"),
        parts[1].alias("value"),
        col("count").alias("approx_count"),
        "total_rows",
    )
