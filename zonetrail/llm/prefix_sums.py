"""Distributed prefix sums over groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct

from zonetrail.sources.scratch import materialize


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    amount: Column,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add ``output_col``, the sum of ``amount`` over preceding rows with the same keys. Null is a valid key.

    Rows are range-partitioned into equal-sized partitions regardless of key skew. Each partition is summed
    independently, and only one subtotal per partition and key goes through a window over the whole key.
    ``df`` is scanned twice, so it should be materialised.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    section_key = struct(*keys, spark_partition_id().alias("range"))
    # Materialise, because recomputation could sample different range boundaries.
    partitioned = materialize(
        partitioned.withColumns({"section": section_key, "amount": amount}), "ranges"
    )

    subtotals = partitioned.groupBy("section").agg(F.sum("amount").alias("amount"))
    key_window = Window.partitionBy(*(f"section.{key}" for key in keys)).orderBy(
        "section.range"
    )
    offsets = subtotals.select(
        "section", _exclusive_prefix_sum(key_window).alias("carried")
    )
    local_sum = _exclusive_prefix_sum(Window.partitionBy("section").orderBy(*order_by))
    return partitioned.join(offsets, "section").select(
        *df.columns, (col("carried") + local_sum).alias(output_col)
    )


def _exclusive_prefix_sum(window: WindowSpec) -> Column:
    return F.sum("amount").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col("amount")
