"""Sort-based exact deduplication.

Normalized texts are range-partitioned on sampled boundaries and sorted, so duplicates are adjacent.
A window then groups rows by their full text and keeps the first row of each run. Hashes are used only
for partitioning and sorting, never to decide that adjacent texts are equal.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    first,
    lit,
    pmod,
    regexp_replace,
    row_number,
    sha2,
    substring,
    when,
    xxhash64,
)

from zonetrail.llm.documents import (
    WHITE_SPACE,
    document_key,
    filter_kept_documents,
    text_or_empty,
)
from zonetrail.operators.skew import MAX_HOT_KEYS, MAX_SALTS
from zonetrail.sources.scratch import freeing_shuffles, materialize

# Range boundaries are collected on the driver, so they hold only a prefix of this length and a full-text hash.
SPLITTER_CHARS = 32

# A text is a hot key if its count in a sample of this fraction of the rows reaches the threshold.
SKEW_SAMPLE_FRACTION = 0.02
HOT_KEY_SAMPLE_THRESHOLD = 3


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    # The pattern skips single spaces, which avoids nearly all replacements.
    return regexp_replace(text, rf"[{WHITE_SPACE}](?:[{WHITE_SPACE}]+|(?<!\x20))", " ")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256, key`` for every row of ``docs``.

    Texts are duplicates if they match in full after :func:`normalize_whitespace`, with null treated as empty.
    Exactly one row per group is kept: the one with the smallest id, nulls last. Identical rows all count
    toward the group size, and at most one of them is kept. Other columns are ignored, and empty input
    produces an empty result.
    """
    contents = docs.select(
        document_key(), normalize_whitespace(text_or_empty()).alias("content")
    )
    contents = contents.withColumns(
        {"start": substring("content", 1, SPLITTER_CHARS), "hash": xxhash64("content")}
    )
    with freeing_shuffles(docs.sparkSession):
        rows = materialize(
            _sorted_runs(contents.withColumn("salt", _salt(contents))), "runs"
        )

    # Merge the salted runs of each hot key by grouping on the full text of each run's first row.
    run_leaders = rows.filter(col("leader_content").isNotNull()).groupBy(
        "leader_content", "text_sha256"
    )
    hot_groups = run_leaders.agg(
        F.min("key").alias("crowd_key"), F.sum("run_size").alias("crowd_size")
    )
    # Safe to broadcast: one narrow row per hot key, and at most MAX_HOT_KEYS of them.
    rows = rows.join(
        broadcast(hot_groups.drop("leader_content")), "text_sha256", "left"
    )
    representative_key = coalesce("crowd_key", "run_key")
    return rows.select(
        "key.doc_id",
        representative_key["doc_id"].alias("keep_id"),
        coalesce("crowd_size", "run_size").alias("group_size"),
        (col("leads") & (col("key") == representative_key)).alias("kept"),
        "text_sha256",
        "key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`exact_duplicates`, preserving all columns and the original text."""
    return filter_kept_documents(docs, exact_duplicates(docs))


def _salt(contents: DataFrame) -> Column:
    """Return a salt that spreads hot keys across range partitions, or null for other texts.

    Sampling affects only partitioning, not the result. An undetected hot key is sorted as a single run.
    """
    counts = contents.sample(SKEW_SAMPLE_FRACTION, seed=0).groupBy("hash").count()
    hot_keys = (
        counts.filter(col("count") >= HOT_KEY_SAMPLE_THRESHOLD)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return when(
        col("hash").isin([row.hash for row in hot_keys]),
        pmod(xxhash64("key"), lit(MAX_SALTS)),
    )


def _sorted_runs(contents: DataFrame) -> DataFrame:
    # Range partitioning already co-locates each run, so the window sorts without another shuffle.
    partitioned = contents.repartitionByRange("start", "hash", "salt")
    run_window = Window.partitionBy("start", "hash", "salt", "content").orderBy("key")
    full_run_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = partitioned.withColumns(
        {
            "leads": row_number().over(run_window) == 1,
            "run_key": first("key").over(full_run_window),
            "run_size": count("*").over(full_run_window),
        }
    )
    return ranked.select(
        "key",
        "leads",
        "run_key",
        "run_size",
        sha2("content", 256).alias("text_sha256"),
        when(col("leads") & col("salt").isNotNull(), col("content")).alias(
            "leader_content"
        ),
    )
