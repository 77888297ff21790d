"""Pack documents into training sequences that each match the target source proportions.

Each source is treated as a token queue, and sequences are filled from the queues by deficit round robin.
Consecutive sequences are grouped into lanes. Each queue's offset at the start of a lane can be computed
from the token totals alone, so texts are tokenised once, token ids are shuffled once, directly to their
lanes, and all lanes are packed in parallel.
"""

import bisect
import functools
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    crc32,
    desc,
    inline,
    least,
    lit,
    nullif,
    spark_partition_id,
    struct,
    substring,
)
from tokenizers import Tokenizer

from zonetrail.llm.batches import (
    binary_array,
    split_batches_by_size,
    sizes_to_offsets,
    flatten_bytes,
    concat_ranges,
    mix64,
)
from zonetrail.llm.documents import text_or_empty
from zonetrail.llm.prefix_sums import with_exclusive_prefix_sum
from zonetrail.llm.round_robin import Mixture
from zonetrail.llm.tokenizing import worker_encoder
from zonetrail.sources.scratch import materialize

# A sequence is too short to represent more proportions than this, so beyond it the smallest sources share a queue.
MAX_QUEUES = 1024

TOKENS_PER_LANE = 2**19
TEXT_BYTES_PER_STEP = 32 * 2**20
ID_BYTES_PER_STEP = 4 * 2**20

SEQUENCES_SCHEMA = """
    sequence_id long, n_tokens long, ids binary,
    pieces array<struct<doc_id: long, source: string, start: long, length: long, doc_tokens: long, offset: long>>
"""


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    weights: Mapping[str | None, float] | None = None,
) -> DataFrame:
    """Pack every token of ``docs`` exactly once and return ``sequence_id, n_tokens, ids, pieces``.

    Each document is tokenised in full, terminated with ``end_id``, and split wherever its source's allocation
    ends. ``ids`` holds little-endian unsigned 32-bit integers. Each piece maps ``length`` tokens of a document,
    beginning at ``start``, to ``offset`` in the sequence. Every sequence except the last is full.

    By default each source's target is its share of all tokens, which every sequence can meet. ``weights``
    overrides the targets and must be positive for every source. An exhausted source's share is redistributed
    to the others. Queues follow the input order, and are shuffled within each lane.

    A null or empty text produces only ``end_id``, and a null source is treated as its own source. Rows with
    null ids and duplicate rows are each packed in full, other columns are ignored, and empty input produces
    an empty result.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1)
    id_type = np.uint16 if vocab_size <= 2**16 else np.uint32
    tokens = materialize(
        _tokenize_documents(docs, tokenizer_json, end_id, id_type),
        "tokens",
        compression="zstd",
    )

    # "stretch" groups the documents that one task read from one source. The struct makes the join key null-safe.
    tokens = tokens.withColumn("stretch", struct("source", "task"))
    group_totals = materialize(
        tokens.groupBy("stretch").agg(F.sum("doc_tokens").alias("n_tokens")),
        "stretches",
    )
    group_totals, mixture = _assign_queues(group_totals, weights)
    group_offsets = with_exclusive_prefix_sum(
        group_totals, "stretch_start", col("n_tokens"), ["queue"], ["stretch"]
    )
    with_offsets = tokens.join(group_offsets, "stretch").withColumn(
        "place", col("stretch_start") + col("ahead")
    )

    packer = _LanePacker(mixture, sequence_length, id_type)
    chunks = with_offsets.select(
        "doc_id", "source", "doc_tokens", "queue", "place", "ids"
    )
    chunks = chunks.mapInArrow(
        packer.cut, f"{chunks.schema.toDDL()}, start long, lane long"
    )
    return chunks.groupBy("lane").applyInArrow(
        lambda lane_chunks: packer.fill(lane_chunks), SEQUENCES_SCHEMA
    )


def build_packing_manifest(sequences: DataFrame) -> DataFrame:
    """Build a manifest of packed sequences: one row per piece, with the CRC-32 of its stored token ids."""
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    ids = substring(
        "ids", (4 * col("offset") + 1).cast("int"), (4 * col("length")).cast("int")
    )
    checksum = crc32(ids).alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def _tokenize_documents(
    docs: DataFrame, tokenizer_json: str, end_id: int, id_type: type[np.integer]
) -> DataFrame:
    """Tokenise each document, recording its task and its token offset (``ahead``) within that task and source."""
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end_id_bytes = id_type(end_id).tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source_offsets = Counter()
        for batch in split_batches_by_size(batches, "text", TEXT_BYTES_PER_STEP):
            encoder = worker_encoder(broadcast_tokenizer.value, id_type)
            columns = {
                "doc_id": batch["doc_id"],
                "source": batch["source"],
                "doc_tokens": [],
                "ahead": [],
                "ids": [],
            }
            for ids, source in zip(
                encoder.encode(batch["text"]), batch["source"].to_pylist()
            ):
                columns["doc_tokens"].append(len(ids) + 1)
                columns["ahead"].append(source_offsets[source])
                columns["ids"].append(ids.tobytes() + end_id_bytes)
                source_offsets[source] += len(ids) + 1
            yield pa.record_batch(columns)

    texts = docs.select(
        col("doc_id").cast("long"), col("source").cast("string"), text_or_empty()
    )
    tokens = texts.mapInArrow(
        tokenize, "doc_id long, source string, doc_tokens long, ahead long, ids binary"
    )
    return tokens.withColumn("task", spark_partition_id())


def _assign_queues(
    group_totals: DataFrame, weights: Mapping[str | None, float] | None
) -> tuple[DataFrame, Mixture]:
    """Return ``group_totals`` with a ``queue`` column, and the ``Mixture`` of queue totals and weights."""
    source_totals = group_totals.groupBy("stretch.source").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    sources = [
        row.source
        for row in source_totals.orderBy(desc("n_tokens"), "source").take(
            MAX_QUEUES + 1
        )
    ]
    if weights is not None and (
        len(sources) > MAX_QUEUES or any(weights.get(name, 0) <= 0 for name in sources)
    ):
        raise ValueError(
            f"weights need at most {MAX_QUEUES} sources, and must be positive for each"
        )

    source_keys = array(
        *(
            struct(lit(name).cast("string").alias("source"))
            for name in sources or [None]
        )
    )
    source_rank = nullif(array_position(source_keys, struct("stretch.source")), lit(0))
    group_totals = group_totals.withColumn(
        "queue", least(source_rank, lit(MAX_QUEUES)) - 1
    )
    totals = np.array(
        [
            total
            for _, total in sorted(
                group_totals.groupBy("queue").sum("n_tokens").collect()
            )
        ],
        np.int64,
    )
    return group_totals, Mixture(
        totals,
        np.array(totals if weights is None else [weights[s] for s in sources], float),
    )


@dataclass(frozen=True)
class _LanePacker:
    """Executor-side packing steps: split documents at lane boundaries, then fill each lane's sequences."""

    mixture: Mixture
    sequence_length: int
    id_type: type[np.integer]

    @property
    def sequences_per_lane(self) -> int:
        return max(TOKENS_PER_LANE // self.sequence_length, 1)

    def start_of(self, lane: int) -> int:
        return min(
            lane * self.sequences_per_lane * self.sequence_length,
            int(self.mixture.totals.sum()),
        )

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_queue_offsets = functools.cache(
            lambda lane: self.mixture.served(self.start_of(lane)).tolist()
        )
        for batch in split_batches_by_size(batches, "ids", ID_BYTES_PER_STEP):
            all_lanes = range(self.mixture.totals.sum() // self.start_of(1) + 1)
            chunks = []
            documents = zip(
                *(batch[name].to_pylist() for name in ("queue", "place", "doc_tokens"))
            )
            for row, (queue, doc_offset, doc_tokens) in enumerate(documents):
                lane, start = (
                    bisect.bisect_right(
                        all_lanes, doc_offset, key=lambda n: get_queue_offsets(n)[queue]
                    )
                    - 1,
                    0,
                )
                while start < doc_tokens:
                    end = min(
                        get_queue_offsets(lane + 1)[queue] - doc_offset, doc_tokens
                    )
                    if end > start:
                        chunks.append((row, start, end - start, lane))
                    lane, start = lane + 1, end
            rows, starts, lengths, lanes = np.array(chunks).T
            ids = binary_array(
                flatten_bytes(batch["ids"])[0].view(self.id_type),
                sizes_to_offsets(lengths),
            )
            metadata = batch.drop_columns("ids").take(rows)
            yield pa.record_batch(
                [*metadata.columns, ids, starts, lanes],
                [*batch.schema.names, "start", "lane"],
            )

    def fill(self, chunks: pa.Table) -> pa.Table:
        lane = chunks["lane"][0].as_py()
        shuffle_keys = mix64(chunks["place"].to_numpy().astype(np.uint64))
        chunks = chunks.take(np.lexsort([shuffle_keys, chunks["queue"].to_numpy()]))
        data, byte_bounds = flatten_bytes(chunks["ids"].combine_chunks())
        token_ids = data.view(self.id_type)
        chunk_bounds = byte_bounds // np.dtype(self.id_type).itemsize

        # In queue-major order the allocations partition the input ids. In sequence-major order they partition the lane.
        allocations = self.mixture.turns(
            self.start_of(lane), self.start_of(lane + 1), self.sequence_length
        )
        allocation_bounds = sizes_to_offsets(allocations.T.ravel())
        allocation_lane_offsets = (
            sizes_to_offsets(allocations.ravel())[:-1]
            .reshape(allocations.shape)
            .T.ravel()
        )

        # Split into pieces at every allocation or document boundary.
        piece_bounds = np.union1d(allocation_bounds, chunk_bounds)
        allocation_idx = (
            np.searchsorted(allocation_bounds, piece_bounds[:-1], side="right") - 1
        )
        lane_offsets = (
            allocation_lane_offsets[allocation_idx]
            + piece_bounds[:-1]
            - allocation_bounds[allocation_idx]
        )
        order = np.argsort(lane_offsets)
        piece_starts = piece_bounds[order]
        lengths = np.diff(piece_bounds)[order]
        lane_offsets = lane_offsets[order]
        chunk_idx = np.searchsorted(chunk_bounds, piece_starts, side="right") - 1

        metadata = chunks.drop_columns("ids").take(chunk_idx)
        pieces = {
            "doc_id": metadata["doc_id"],
            "source": metadata["source"],
            "start": metadata["start"].to_numpy()
            + piece_starts
            - chunk_bounds[chunk_idx],
            "length": lengths,
            "doc_tokens": metadata["doc_tokens"],
            "offset": lane_offsets % self.sequence_length,
        }
        sequence_bounds = sizes_to_offsets(allocations.sum(axis=1))
        pieces = pa.table(pieces).to_struct_array().combine_chunks()
        return pa.table(
            {
                "sequence_id": lane * self.sequences_per_lane
                + np.arange(len(allocations)),
                "n_tokens": np.diff(sequence_bounds),
                "ids": binary_array(
                    token_ids[concat_ranges(piece_starts, lengths)].astype("<u4"),
                    sequence_bounds,
                ),
                "pieces": pa.ListArray.from_arrays(
                    np.searchsorted(lane_offsets, sequence_bounds), pieces
                ),
            }
        )
