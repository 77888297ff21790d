import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import create_documents_df, make_edge_case_rows, random_text
from tests.support import assert_rows
from zonetrail.llm import packing
from zonetrail.llm.documents import get_tokenizer_path
from zonetrail.llm.jobs import PACKING_TOKENIZER
from zonetrail.llm.packing import pack_sequences, build_packing_manifest
from zonetrail.llm.round_robin import Mixture
from zonetrail.llm.tokenizing import BatchEncoder

FRAGMENTS = [
    *"   \n\t\x0b\x1c\x00\x7f\x85\xa0\u1680\u2003\u205f\u3000aàé😀1.'",
    "'s",
    "the",
    "<|endoftext|>",
]
MIXED_SOURCE_ROWS = [
    (
        i,
        random_text(5 + i * 7 % 200, i),
        ["web", "web", "web", "books", "code", None][i % 6],
    )
    for i in range(240)
]


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text()
    return BatchEncoder(tokenizer_json, np.uint16), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_batch_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    actual = [
        ids.tolist() for ids in encoder.encode(pa.array(["skipped", *texts]).slice(1))
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_rank_based_merging_matches_reference_tokenizer(samples):
    tokenizer_json = Path(get_tokenizer_path(PACKING_TOKENIZER)).read_text()
    encoder = BatchEncoder(tokenizer_json, np.uint16)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = pq.read_table(samples / "sf0.01/documents.parquet")["text"].to_pylist()
    texts += [
        f"a{c}b {c}{c} 1{c}.{c}  {c}"
        for c in map(chr, [*range(0x250), *range(0x2010, 0x2028)])
    ]
    texts += [
        text * 2
        for i in range(tokenizer.get_vocab_size())
        if (text := tokenizer.decode([i])).isascii()
    ]
    assert encoder._by_rank
    for text, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 400), st.integers(1, 9)), min_size=1, max_size=6),
    st.integers(1, 6),
)
def test_deficits_are_bounded_across_windows_and_lanes(queues, windows_per_lane):
    totals, weights = np.array(queues).T
    mixture = Mixture(totals, weights.astype(float))
    total = totals.sum()
    lane_size = 16 * windows_per_lane
    allocations = np.vstack(
        [
            mixture.turns(start, min(start + lane_size, total), 16)
            for start in range(0, total, lane_size)
        ]
    )
    assert (
        allocations.min() >= 0
        and (allocations[:-1].sum(axis=1) == 16).all()
        and (allocations.sum(axis=0) == totals).all()
    )
    for served in np.cumsum(allocations, axis=0):
        assert (
            np.abs(mixture.entitled(served.sum()) - served).max() <= len(queues) / 2 + 1
        )


def test_lane_boundaries_are_exact_at_trillion_token_scale():
    totals = np.array([31 * 10**12 + 1, 7 * 10**11, 10**9 + 7, 3])
    mixture = Mixture(totals, totals.astype(float))
    start = 2**44
    allocations = mixture.turns(start, start + 20 * 2048, 2048)
    assert (
        mixture.served(start).sum() == start and (allocations.sum(axis=1) == 2048).all()
    )
    assert (
        mixture.served(start) + allocations.sum(axis=0)
        == mixture.served(start + 20 * 2048)
    ).all()


def pack_and_validate(spark, rows, sequence_length, weights=None):
    """Return the packed sequences, asserting that all but the last are full and each token is packed exactly once."""
    result = pack_sequences(
        create_documents_df(spark, rows),
        get_tokenizer_path(PACKING_TOKENIZER),
        1,
        sequence_length,
        weights,
    )
    sequences = sorted(result.collect())
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    assert all(sequence.n_tokens == sequence_length for sequence in sequences[:-1])

    actual, manifest = Counter(), []
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4")
        offsets = np.cumsum([0, *(piece.length for piece in sequence.pieces)]).tolist()
        assert (
            offsets == [*(piece.offset for piece in sequence.pieces), len(ids)]
            and len(ids) == sequence.n_tokens
        )
        for doc_id, source, start, size, doc_tokens, offset in sequence.pieces:
            piece_tokens = ids[offset : offset + size]
            actual.update(
                (doc_id, source, doc_tokens, *indexed_token)
                for indexed_token in enumerate(piece_tokens.tolist(), start)
            )
            manifest.append(
                (
                    doc_id,
                    start,
                    size,
                    zlib.crc32(piece_tokens),
                    doc_tokens,
                    sequence.sequence_id,
                    offset,
                    source,
                )
            )
    assert_rows(build_packing_manifest(result), manifest)

    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    expected = Counter()
    for doc_id, text, source in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, source, len(ids), *indexed_token)
            for indexed_token in enumerate(ids)
        )
    assert not actual - expected and not expected - actual
    return sequences


def count_tokens_by_source(*sequences):
    totals = defaultdict(int)
    for piece in (piece for sequence in sequences for piece in sequence.pieces):
        totals[piece.source] += piece.length
    return totals


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_packs_every_row_without_truncation(spark, monkeypatch, rows):
    monkeypatch.setattr(packing, "TOKENS_PER_LANE", 20_000)
    assert bool(pack_and_validate(spark, rows, 2048)) == bool(rows)


def test_sequences_match_corpus_source_proportions(strained_spark, monkeypatch):
    monkeypatch.setattr(packing, "TOKENS_PER_LANE", 7 * 256)
    sequences = pack_and_validate(strained_spark, MIXED_SOURCE_ROWS, 256)
    totals = count_tokens_by_source(*sequences)
    for sequence in sequences[:-1]:
        token_counts = count_tokens_by_source(sequence)
        assert all(
            abs(token_counts[source] - 256 * total / sum(totals.values())) < 2
            for source, total in totals.items()
        )


def test_weights_apply_until_source_is_exhausted(spark, monkeypatch):
    monkeypatch.setattr(packing, "TOKENS_PER_LANE", 7 * 256)
    sequences = pack_and_validate(
        spark, MIXED_SOURCE_ROWS, 256, {"web": 1, "books": 4, "code": 2, None: 1}
    )
    assert all(
        count_tokens_by_source(sequence)
        == {"web": 32, "books": 128, "code": 64, None: 32}
        for sequence in sequences[:40]
    )
    assert count_tokens_by_source(sequences[-2]) == {"web": 256}
    with pytest.raises(ValueError, match="positive for each"):
        pack_and_validate(spark, MIXED_SOURCE_ROWS, 256, {"web": 1})


def test_smallest_sources_share_queue_when_max_queues_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(packing, "MAX_QUEUES", 3)
    pack_and_validate(
        spark,
        [(doc_id, text, f"site{doc_id % 30}") for doc_id, text, _ in MIXED_SOURCE_ROWS],
        256,
    )
