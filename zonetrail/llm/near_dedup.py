"""Near-duplicate detection with bottom-k MinHash sketches.

1. Sketch every text and collapse texts with identical shingle sets into one node.
2. Build an inverted index on each node's rarest sketch values. Link nodes that share a posting list and
   have sufficient sketch overlap to form candidate groups.
3. Compute full shingle sets for candidates only. Within each group, prefilter pairs using the sketch of
   their union, then verify them with exact Jaccard similarity.

No step materializes all pairs or loads a large posting list or group into one task: see
:mod:`zonetrail.llm.group_links`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
)

from zonetrail.graphs.components import connected_components
from zonetrail.llm.batches import (
    binary_array,
    split_batches_by_size,
    sizes_to_offsets,
    concat_ranges,
)
from zonetrail.llm.bottom_k import (
    SKETCH_SIZE,
    JaccardThreshold,
    build_bitmaps,
    shingle_set,
)
from zonetrail.llm.documents import document_key, filter_kept_documents, text_or_empty
from zonetrail.llm.group_links import link_within_groups
from zonetrail.sources.scratch import (
    drop_materialized,
    freeing_shuffles,
    materialize,
    materialize_with_metric,
    temporary_table,
)

TEXT_BYTES_PER_STEP = 4 * 2**20

# Target size of a comparison block. Blocks hold fewer members when their shingle sets are large.
MEMBERS_PER_BLOCK = 512
SHINGLES_PER_BLOCK = 2**19

# Bounds the number of frequent values: fewer than N values can each account for over 1/N of all sketch entries.
MAX_COMMON_VALUES = 2_000_000

# Broadcast up to this many candidates when joining to the texts. Above this, use a shuffle join.
MAX_BROADCAST_CANDIDATES = 250_000


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept, key`` for every row of ``docs``.

    A document's shingles are the distinct n-grams of ``shingle_words`` words in its full text, with A-Z
    lowercased. A shorter text forms a single shingle. Documents are linked if their Jaccard similarity is at
    least ``min_percent`` percent. Every link is verified on the full shingle sets, and the false negative
    rate for a pair exactly at the default threshold is below one in a million.

    ``component_id`` is the smallest id in the connected component, nulls last. Exactly one row per component
    is kept, even if the input has identical rows. A text that is null or has no words is never linked and is
    always kept. Other columns are ignored, and empty input produces an empty result.
    """
    threshold = JaccardThreshold(min_percent)
    texts = docs.select(document_key(), text_or_empty().cast("binary").alias("text"))
    with freeing_shuffles(docs.sparkSession):
        rows = materialize(
            _compute_sketches(texts, shingle_words).withColumn(
                "row", monotonically_increasing_id()
            ),
            "rows",
        )
        deduped = (
            rows.filter(col("size") > 0)
            .groupBy("digest")
            .agg(F.min(struct("key", "row", "size", "sketch")))
        )
        nodes = (
            deduped.toDF("digest", "first")
            .select("digest", "first.*")
            .withColumnRenamed("row", "node")
        )
        nodes, n_nodes = materialize_with_metric(nodes, "nodes", count("*"))

        groups = _find_candidate_groups(nodes, n_nodes, threshold)
        candidates = nodes.join(groups, "node").select(
            "key", "node", col("component").alias("group")
        )
        components = _find_verified_components(
            texts, candidates, shingle_words, threshold
        )
        representatives = _select_representatives(nodes, components)
        drop_materialized(nodes)

    representative = coalesce("keeper", struct("key", col("row").alias("node")))
    return rows.join(representatives, "digest", "left").select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        representative["key"]["doc_id"].alias("component_id"),
        (representative["node"] == col("row")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the rows kept by :func:`near_duplicates`, preserving all columns."""
    return filter_kept_documents(
        docs, near_duplicates(docs, shingle_words, min_percent)
    )


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``key, size, digest, sketch`` per text, where the 128-bit digest identifies the full shingle set."""

    @arrow_udf("size long, digest binary, sketch array<long>")
    def sketch_texts(texts: pa.Array) -> pa.Array:
        sets = (shingle_set(text.as_py(), shingle_words) for text in texts)
        sizes, digests, sketches = zip(
            *((len(s), xxhash.xxh3_128_digest(s), s[:SKETCH_SIZE].copy()) for s in sets)
        )
        columns = [
            pa.array(sizes),
            pa.array(digests),
            pa.array(sketches, pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(columns, ["size", "digest", "sketch"])

    return texts.select("key", sketch_texts("text").alias("summary")).select(
        "key", "summary.*"
    )


def _find_candidate_groups(
    nodes: DataFrame, n_nodes: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return ``node, component`` for nodes with sufficient sketch overlap with another node."""
    frequencies = (
        nodes.select(explode("sketch").alias("value")).groupBy("value").count()
    )
    common_values = frequencies.filter(
        col("count") > max(2, n_nodes * SKETCH_SIZE / MAX_COMMON_VALUES)
    ).toArrow()
    # Any order finds the same edges. Rarest first keeps boilerplate and common phrases out of the posting lists.
    common_values = nodes.sparkSession.sparkContext.broadcast(
        common_values.sort_by("count")["value"].to_numpy()
    )

    def build_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["sketch"].flatten()
            lengths = batch["sketch"].value_lengths().to_numpy()
            frequency_ranks = (
                pc.index_in(values, pa.array(common_values.value))
                .fill_null(-1)
                .to_numpy()
            )
            values = values.to_numpy()
            row_indices = np.repeat(np.arange(len(batch)), lengths)
            rarest_first = values[np.lexsort([frequency_ranks, row_indices])]
            n_indexed = np.minimum(
                threshold.n_indexed(batch["size"].to_numpy()), lengths
            )
            indexed_values = rarest_first[
                concat_ranges(sizes_to_offsets(lengths)[:-1], n_indexed)
            ]
            bitmaps = build_bitmaps(values, row_indices, len(batch))
            payloads = binary_array(
                bitmaps.ravel(), np.arange(len(batch) + 1) * bitmaps.shape[1]
            )
            keys = pa.ListArray.from_arrays(sizes_to_offsets(n_indexed), indexed_values)
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "size": batch["size"],
                    "payload": payloads,
                    "lists": keys,
                }
            )

    schema = "node long, size long, payload binary, lists array<long>"
    with temporary_table(
        nodes.select("node", "size", "sketch").mapInArrow(build_index, schema), "index"
    ) as index:
        postings = index.select(
            explode("lists").alias("group"), "node", "size", "payload"
        )
        edges = link_within_groups(
            postings, threshold.overlap_test, lit(1), MEMBERS_PER_BLOCK
        )
    return connected_components(edges, edges.count())


def _find_verified_components(
    texts: DataFrame,
    candidates: DataFrame,
    shingle_words: int,
    threshold: JaccardThreshold,
) -> DataFrame:
    """Return ``node, component`` for candidates that pass the exact Jaccard test with another group member."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", TEXT_BYTES_PER_STEP):
            sets = [
                shingle_set(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            sizes = np.array(list(map(len, sets)))
            shingles = np.concatenate(sets)
            # A batch randomly samples any large group. Edited copies have unique shingles, but the original has none.
            codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
            offsets = sizes_to_offsets(sizes)
            n_unique = np.add.reduceat(
                np.bincount(codes)[codes] == 1, offsets[:-1], dtype=np.int64
            )
            columns = {
                "size": sizes,
                "payload": binary_array(shingles, offsets),
                "oddness": (n_unique + 1) / sizes,
            }
            yield pa.record_batch(
                {"group": batch["group"], "node": batch["node"], **columns}
            )

    candidates, n_candidates = materialize_with_metric(
        candidates, "candidates", count("*")
    )
    candidate_lookup = (
        broadcast(candidates)
        if n_candidates <= MAX_BROADCAST_CANDIDATES
        else candidates
    )
    candidate_texts = (
        texts.join(candidate_lookup, "key")
        .select("group", "node", "text")
        .dropDuplicates(["node"])
    )
    sets = candidate_texts.mapInArrow(
        compute_shingles,
        "group long, node long, size long, payload binary, oddness double",
    )
    with temporary_table(sets, "sets") as sets:
        drop_materialized(candidates)
        weight = greatest("size", lit(SHINGLES_PER_BLOCK // MEMBERS_PER_BLOCK))
        edges = link_within_groups(
            sets, threshold.exact_test, weight, SHINGLES_PER_BLOCK, col("oddness")
        )
    return connected_components(edges, edges.count())


def _select_representatives(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``digest, keeper``, mapping each shingle set to the key and node id of its component's first row."""
    members = nodes.join(components, "node", "left").select(
        "digest",
        struct("key", "node").alias("own"),
        coalesce("component", "node").alias("component"),
    )
    # Materialize both sides so that AQE's skew join optimization can split a very large component.
    members = materialize(members, "placed")
    representatives = materialize(
        members.groupBy("component").agg(F.min("own").alias("keeper")), "firsts"
    )
    return members.join(representatives, "component").select("digest", "keeper")
