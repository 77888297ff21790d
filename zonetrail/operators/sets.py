"""Compare each key's set of values across runs.

Sets are never collected into arrays. Grouping by individual value distributes very large sets across
the cluster, and lets map-side aggregation reduce heavily repeated values before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    getbit,
    lag,
    lit,
    sequence,
    when,
)

from zonetrail.functions.bitmaps import (
    BLOCK_SIZE,
    bit_mask,
    block_index,
    block_contains,
)


def differs() -> Column:
    """Return a predicate for values present on exactly one side of a comparison."""
    return col("in_old") != col("in_new")


def flag_set_membership(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return ``keys, value, in_old, in_new`` for one comparison. The ``is_new`` column marks each row's side."""
    is_new = col("is_new")
    return df.groupBy(*keys, "value").agg(
        bool_or(~is_new).alias("in_old"), bool_or(is_new).alias("in_new"), *agg_exprs
    )


def build_presence_bitmaps(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return ``keys, value, block, runs``, where ``runs`` is a bitmap of the runs in which the key had the value.

    Most answers repeat in every run, so the result is up to 64 times smaller than the history.
    """
    return df.groupBy(*keys, "value", block_index("run_id").alias("block")).agg(
        bit_or(bit_mask("run_id")).alias("runs"), *agg_exprs
    )


def changed_values(
    run_pairs: DataFrame, bitmaps: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per run pair and ``value`` present in exactly one of the two runs, with an ``is_added`` flag.

    The output is clustered by key and value, and sorted by the remaining ``run_pairs`` columns from left to right.
    A downstream window with the same partitioning and ordering needs no extra shuffle or sort.

    Args:
        run_pairs: Distinct rows of ``keys, prev_run_id, run_id``, plus any other columns describing the pair.
            A null run id represents the empty set.
        bitmaps: The output of :func:`build_presence_bitmaps` for the values.
    """
    prev_block = block_index("prev_run_id")
    current_block = block_index("run_id")
    blocks = when(
        prev_block != current_block, array(prev_block, current_block)
    ).otherwise(array(coalesce(prev_block, current_block)))
    block, runs = col("block"), col("runs")
    value_window = Window.partitionBy(*keys, "value").orderBy(
        *run_pairs.drop(*keys).columns
    )
    pair_window = value_window.rangeBetween(Window.currentRow, Window.currentRow)
    # The join itself filters out unchanged values, unless the pair spans two blocks and matches them once per block.
    return (
        run_pairs.withColumn("block", explode(blocks))
        .join(bitmaps, [*keys, "block"])
        .withColumns(
            {
                "in_old": block_contains(block, runs, "prev_run_id"),
                "in_new": block_contains(block, runs, "run_id"),
            }
        )
        .filter(differs())
        .withColumn("n_sides", count("*").over(pair_window))
        .filter(col("n_sides") == 1)
        .select(*run_pairs.columns, "value", col("in_new").alias("is_added"))
    )


def pair_consecutive_runs(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``keys, prev_run_id, run_id, prev_size, size`` for consecutive runs in which a key has any values."""
    offset = col("offset")
    set_sizes = (
        bitmaps.groupBy(*keys, "block", "runs")
        .count()
        .withColumn("offset", explode(sequence(lit(0), lit(BLOCK_SIZE - 1))))
        .filter(getbit("runs", offset) == 1)
        .groupBy(*keys, (col("block") * BLOCK_SIZE + offset).alias("run_id"))
        .agg(F.sum("count").alias("size"))
    )
    run_window = Window.partitionBy(*keys).orderBy("run_id")
    lag_columns = {
        f"prev_{name}": lag(name).over(run_window) for name in ("run_id", "size")
    }
    return set_sizes.withColumns(lag_columns).dropna(subset="prev_run_id")
