"""Exact substring deduplication (Lee et al., 2022) using a logarithmic number of suffix arrays.

Each new batch of documents gets a suffix array, which is merge-scanned against the arrays of earlier batches
to find adjacent suffixes with a long common prefix. Arrays with equal batch counts are then merged, as in a
binary counter, so n batches leave at most log2(n) + 1 levels and each suffix is rewritten at most that often.

The arrays are sparse: they hold only the suffixes sampled by :mod:`zonetrail.llm.suffixes`, about one in 75.
No duplicates are missed, since every occurrence of a duplicate contains a sampled suffix. Each level is a
bucketed, sorted table, so scans and merges need no shuffle.
"""

import functools
import uuid
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    length,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from zonetrail.llm.documents import text_or_empty
from zonetrail.llm.suffixes import WindowProcessor
from zonetrail.sources.scratch import (
    drop_materialized,
    freeing_shuffles,
    materialize,
    create_scratch_folder,
    temporary_table,
)

SUFFIX_COLUMNS = ("head", "document", "start", "n_windows")
SAMPLED_SUFFIX_SCHEMA = "head binary, document long, start int, n_windows int, n_copies int, repeated boolean, leads boolean"
SUBSTRING_SCHEMA = (
    "family long, document long, doc_id long, start int, n_copies int, stretch binary"
)
MATCH_SCHEMA = "document long, doc_id long, start long, end long, digest binary"


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 200, n_batches: int = 4
) -> DataFrame:
    """Remove duplicate substrings and return ``doc_id, n_bytes, spans, kept_bytes, kept_text`` for every row.

    A UTF-8 byte is removed if it lies in a substring of ``min_length`` bytes that also occurs at another
    position, in the same text or a different one. All occurrences are removed, and matches never cross
    document boundaries. ``spans`` lists the maximal removed ranges as ``start, end``, and ``kept_text`` is
    ``kept_bytes`` decoded with U+FFFD for any partially removed character. The result does not depend on
    ``n_batches``.

    Null text is treated as empty, and texts shorter than ``min_length`` are unchanged. Rows with null ids are
    processed normally, and duplicate rows match each other. Other columns are ignored, and empty input
    produces an empty result.
    """
    with SuffixIndex(docs.sparkSession, min_length) as index:
        index.add(docs, n_batches)
        duplicate_spans = index.repeated_spans().withColumnsRenamed(
            {"document": "found_in", "doc_id": "found_id"}
        )

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        def remove_spans(text: bytes, doc_spans: list[dict]) -> bytes:
            bounds = [
                0,
                *(span[field] for span in doc_spans for field in ("start", "end")),
                len(text),
            ]
            return b"".join(
                text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )

        return pa.array(
            (
                remove_spans(text.as_py(), doc_spans.as_py())
                for text, doc_spans in zip(texts, spans)
            ),
            pa.binary(),
        )

    # Join on the document hash. The id check guards against hash collisions without becoming a join key.
    same_id = coalesce(col("doc_id") == col("found_id"), lit(True))
    joined = _texts(docs).join(
        duplicate_spans, (col("document") == col("found_in")) & same_id, "left"
    )
    joined = joined.withColumn("spans", coalesce("spans", array()))
    return joined.select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        "spans",
        remove_spans_udf("text", "spans").alias("kept_bytes"),
    ).withColumn("kept_text", make_valid_utf8(col("kept_bytes").cast("string")))


class SuffixIndex:
    """An incremental suffix index in scratch storage, which is freed when its ``with`` block exits.

    The index stores offsets into the original texts, so the added DataFrames must remain readable.
    """

    def __init__(self, spark: SparkSession, min_length: int = 200):
        self._spark = spark
        self._windows = WindowProcessor(min_length)
        self._n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._levels: list[_Level] = []
        self._texts: list[DataFrame] = []
        self._matches: list[DataFrame] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for level in self._levels:
            level.remove()
        drop_materialized(*self._matches)

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return [level.n_batches for level in self._levels]

    def add(self, docs: DataFrame, n_batches: int = 1) -> None:
        """Index new documents in ``n_batches`` batches to keep each shuffle small. The input is scanned once."""
        self._texts.append(_texts(docs))
        sampled = (
            self._texts[-1]
            .select("document", "text")
            .mapInArrow(self._windows.sample, SAMPLED_SUFFIX_SCHEMA)
        )
        sampled = sampled.withColumn(
            "batch", pmod("document", lit(n_batches)).cast("int")
        )
        with (
            freeing_shuffles(self._spark),
            temporary_table(
                sampled, "suffixes", partitionBy="batch", compression="zstd"
            ) as sampled,
        ):
            self._record(sampled.filter("repeated"))
            for batch in range(n_batches):
                self._insert(
                    sampled.filter(col("leads") & (col("batch") == batch)).select(
                        *SUFFIX_COLUMNS
                    )
                )

    def repeated_spans(self) -> DataFrame:
        """Return ``document, doc_id, spans`` for indexed documents with duplicates, materialised separately."""
        processor = self._windows
        match = struct("family", "start", "n_windows", "n_copies")
        matches = (
            _union(self._matches)
            .groupBy("document")
            .agg(collect_set(match).alias("matches"))
        )
        substrings = (
            _union(self._texts)
            .join(matches, "document")
            .mapInArrow(processor.cut, SUBSTRING_SCHEMA)
        )
        with freeing_shuffles(self._spark):
            with temporary_table(
                substrings, "stretches", compression="zstd"
            ) as substrings:
                # Range partitioning splits a skewed "family" key evenly and keeps identical substrings adjacent.
                sort_keys = ["family", xxhash64("stretch"), "document", "start"]
                sorted_substrings = substrings.repartitionByRange(
                    *sort_keys
                ).sortWithinPartitions(*sort_keys)
                candidates = materialize(
                    sorted_substrings.mapInArrow(processor.compare, MATCH_SCHEMA),
                    "findings",
                )

            pending = candidates.filter(col("digest").isNotNull())
            pending = pending.withColumn(
                "n_equal", count("*").over(Window.partitionBy("digest"))
            )
            repeats = candidates.filter(col("digest").isNull()).union(
                pending.filter("n_equal > 1").drop("n_equal")
            )
            spans = materialize(_merge_spans(repeats), "spans")
        drop_materialized(candidates)
        return spans

    def _insert(self, suffixes: DataFrame) -> None:
        new_level = _Level(
            suffixes.repartition(self._n_buckets, "head"), self._n_buckets, n_batches=1
        )
        self._levels.append(new_level)

        # Merge scan: all levels share a sort order, so suffixes with the same prefix ("head") are adjacent.
        all_suffixes = _union(
            [
                level.suffixes.withColumn("fresh", lit(level is new_level))
                for level in self._levels
            ]
        )
        prefix_window = Window.partitionBy("head")
        is_match = (count("*").over(prefix_window) > 1) & F.max("fresh").over(
            prefix_window
        )
        self._record(
            all_suffixes.withColumns({"matched": is_match, "n_copies": lit(1)}).filter(
                "matched"
            )
        )

        levels_to_merge = [self._levels.pop()]
        while self._levels and self._levels[-1].n_batches == sum(
            level.n_batches for level in levels_to_merge
        ):
            levels_to_merge.append(self._levels.pop())
        self._levels.append(
            self._merged(levels_to_merge) if len(levels_to_merge) > 1 else new_level
        )

    def _merged(self, levels: list["_Level"]) -> "_Level":
        # Deduplicate by prefix: these matches are already recorded, and later batches only need one suffix to match.
        rank = row_number().over(
            Window.partitionBy("head").orderBy("document", "start")
        )
        ranked = _union([level.suffixes for level in levels]).withColumn("rank", rank)
        merged = _Level(
            ranked.filter("rank = 1").drop("rank"),
            self._n_buckets,
            sum(level.n_batches for level in levels),
        )
        for level in levels:
            level.remove()
        return merged

    def _record(self, suffixes: DataFrame) -> None:
        matches = suffixes.select(
            "document",
            xxhash64("head").alias("family"),
            "start",
            "n_windows",
            "n_copies",
        )
        self._matches.append(materialize(matches, "matches"))


class _Level:
    """The suffix array for one or more batches, stored as a table bucketed and sorted by prefix."""

    def __init__(self, suffixes: DataFrame, n_buckets: int, n_batches: int):
        self.n_batches = n_batches
        self._name = f"zonetrail_suffixes_{uuid.uuid4().hex}"
        self._folder = create_scratch_folder(suffixes.sparkSession, "level")
        writer = (
            suffixes.withColumnRenamed("head", "prefix")
            .write.bucketBy(n_buckets, "prefix")
            .sortBy("prefix")
        )
        writer.saveAsTable(
            self._name,
            format="parquet",
            path=f"{self._folder.uri}/rows",
            compression="zstd",
        )
        # A union only preserves bucketing if the column has no table qualifier, which the rename removes.
        self.suffixes = suffixes.sparkSession.table(self._name).withColumnRenamed(
            "prefix", "head"
        )

    def remove(self) -> None:
        self.suffixes.sparkSession.sql(f"DROP TABLE {self._name}")
        self._folder.remove()


def _texts(docs: DataFrame) -> DataFrame:
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    return texts.select(xxhash64("doc_id", "text").alias("document"), "doc_id", "text")


def _merge_spans(repeats: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("document", "doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = repeats.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    with_run_ids = with_start_flags.withColumn(
        "run", count_if("opens").over(doc_window)
    )
    span = struct(F.min("start").alias("start"), F.max("end").alias("end"))
    merged = with_run_ids.groupBy("document", "doc_id", "run").agg(span.alias("span"))
    return merged.groupBy("document", "doc_id").agg(
        sort_array(collect_list("span")).alias("spans")
    )


def _union(dfs: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, dfs)
