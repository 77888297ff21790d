"""Mitigate data skew by distributing hot keys across tasks.

One nameserver can serve half of all domains. Aggregations handle this with map-side partial aggregation,
and adaptive query execution (AQE) splits a skewed join when both sides are freshly shuffled. AQE cannot help
a window, or a join whose other side is aggregated on the join key. Those cases use the range partitioning
and salting in this module.

Hot key detection only affects where rows are processed, never the results.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from zonetrail.sources.scratch import temporary_table

ROWS_PER_SALT_KEY = "spark.zonetrail.skew.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 100_000

# Key sizes are estimated from about this many sampled rows per salt bucket, giving roughly 10% error.
SAMPLES_PER_SALT = 100

# Any key beyond this limit accounts for under 0.01% of the rows and is left unsalted.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 2**14


class HotKeys:
    """Detect and salt keys with too many rows for a single task. Construction scans the key columns."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        # Equal numbers of different widths hash differently, so cast both sides to this table's key types first.
        self._hash = xxhash64(
            *(col(key).try_cast(rows.schema[key].dataType) for key in keys)
        )
        rows_per_salt = int(
            rows.sparkSession.conf.get(ROWS_PER_SALT_KEY, str(DEFAULT_ROWS_PER_SALT))
        )
        samples_per_salt = min(SAMPLES_PER_SALT, rows_per_salt)
        sample_counts = (
            rows.sample(samples_per_salt / rows_per_salt, seed=0)
            .groupBy(self._hash)
            .count()
        )
        hot_keys = (
            sample_counts.filter(col("count") > samples_per_salt)
            .orderBy(desc("count"))
            .take(MAX_HOT_KEYS)
        )
        self._hashes_by_salts = defaultdict(list)
        for key_hash, sample_count in hot_keys:
            n_salts = 2 ** math.ceil(math.log2(sample_count / samples_per_salt))
            self._hashes_by_salts[min(n_salts, MAX_SALTS)].append(key_hash)

    def __bool__(self) -> bool:
        return bool(self._hashes_by_salts)

    def n_salts(self) -> Column:
        """Return the number of salt buckets for a row's key, which is 1 unless the key is hot."""
        salt_count = lit(1)
        for n_salts, hashes in self._hashes_by_salts.items():
            salt_count = when(self._hash.isin(hashes), n_salts).otherwise(salt_count)
        return salt_count

    def salt(self, spread_by: Sequence[str]) -> Column:
        """Compute a row's salt by hashing columns that vary within a key, so it is stable across task retries."""
        return pmod(xxhash64(*spread_by), self.n_salts()).cast("int")

    def join(
        self,
        rows: DataFrame,
        right: DataFrame,
        spread_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join skewed ``rows`` to a DataFrame with few rows per key. Supports inner, left and right joins."""
        if not self:
            return rows.join(right, self.keys, how)
        if how == "right":
            unmatched = right.join(
                rows.select(*self.keys).distinct(), self.keys, "left_anti"
            )
            return self.join(rows, right, spread_by).unionByName(
                unmatched, allowMissingColumns=True
            )
        replicated = right.withColumn(
            "salt", explode(sequence(lit(0), self.n_salts() - 1))
        )
        return (
            rows.withColumn("salt", self.salt(spread_by))
            .join(replicated, [*self.keys, "salt"], how)
            .drop("salt")
        )


def salted_join(
    rows: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Detect hot keys in ``rows`` and apply :meth:`HotKeys.join`. Materialize ``rows`` first, as it is read twice."""
    return HotKeys(rows, keys).join(rows, right, spread_by, how)


@contextmanager
def with_previous(
    rows: DataFrame, keys: Sequence[str], item: str
) -> Iterator[DataFrame]:
    """Yield ``keys, item, previous``, pairing each item with its predecessor in sort order within the key.

    Equivalent to a ``lag`` over the key, but range partitioning splits even the hottest key into evenly sized
    partitions, and each partition's last item is copied to the next. Items must be distinct within a key.
    The input is read twice.
    """
    partitioned = (
        rows.select(*keys, item)
        .repartitionByRange(*keys, item)
        .withColumn("stretch", spark_partition_id())
    )
    # Range boundaries are sampled, so materialize the result to keep them stable.
    with temporary_table(partitioned, "stretches") as materialized:
        # Only a partition's last key can continue into the next, so one boundary row per partition is enough.
        last_rows = materialized.groupBy("stretch").agg(
            F.max(struct(*keys, item)).alias("last")
        )
        next_partition = lead("stretch").over(
            Window.partitionBy(lit(0)).orderBy("stretch")
        )
        boundary_rows = last_rows.select(
            "last.*", next_partition.alias("stretch"), lit(True).alias("borrowed")
        )
        previous = lag(item).over(Window.partitionBy(*keys, "stretch").orderBy(item))
        lagged = materialized.unionByName(
            boundary_rows, allowMissingColumns=True
        ).withColumn("previous", previous)
        yield lagged.filter(col("borrowed").isNull()).select(*keys, item, "previous")
