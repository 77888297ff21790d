import struct
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tests.llm.corpus import (
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    random_text,
)
from tests.support import assert_rows
from zonetrail.llm import token_counts
from zonetrail.llm.documents import get_tokenizer_path
from zonetrail.llm.jobs import COUNTING_VOCABULARY
from zonetrail.llm.token_counts import ViterbiCounter, count_tokens, piece_scores


def unigram_tokenizer(scores, byte_fallback):
    fallback = (
        [(f"<0x{byte:02X}>", 0.0) for byte in range(256)] if byte_fallback else []
    )
    return Unigram([("<unk>", 0.0), *fallback, *scores.items()], 0, byte_fallback)


@settings(max_examples=400, deadline=None)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    st.text("ab▁é😀", max_size=30),
)
def test_ties_and_unknown_characters_match_unigram_tokenizer(scores, text):
    assert ViterbiCounter(scores, False).count(text) == len(
        unigram_tokenizer(scores, False).tokenize(text)
    )


def test_tie_break_prefers_longest_last_piece_over_fewer_tokens():
    scores = {"a": -1.0, "b": -1.0, "c": -9.0, "d": -1.0, "abc": -2.0, "cd": -1.0}
    assert ViterbiCounter(scores, False).count("abcd") == 3


def as_unigram_model(model: bytes) -> bytes:
    """Convert a SentencePiece BPE model to a unigram model, using coarse scores to make ties common."""
    patched_model = bytearray(model)
    offset = 0
    rank = 1
    # Pieces are serialized first, each as: tag, message length, tag, text length, text, tag, score.
    while model[offset] == 0x0A:
        struct.pack_into(
            "<f", patched_model, offset + 5 + model[offset + 3], -rank.bit_length() / 2
        )
        offset = offset + 2 + model[offset + 1]
        rank = rank + 1
    # These bytes encode the model type (2 for BPE, 1 for unigram), followed by the vocabulary size.
    bpe, unigram = (b"\x18%c\x20\x80\xfa\x01" % model_type for model_type in (2, 1))
    assert model.count(bpe) == 1
    return bytes(patched_model.replace(bpe, unigram))


def test_counts_match_sentencepiece_unigram_model(spark, samples, tmp_path):
    path = tmp_path / "unigram.model"
    path.write_bytes(
        as_unigram_model(Path(get_tokenizer_path(COUNTING_VOCABULARY)).read_bytes())
    )
    processor = SentencePieceProcessor(model_file=str(path))
    texts = pq.read_table(samples / "sf0.001/documents.parquet")["text"].to_pylist() + [
        "one\n  two ",
        "a𒀱b",
        "",
    ]
    result_df = count_tokens(
        create_documents_df(spark, make_document_rows(texts)), str(path)
    )
    assert_rows(
        result_df.drop("n_bytes"),
        [(n, len(processor.encode(text))) for n, text in enumerate(texts)],
    )


def test_cache_eviction_does_not_change_counts(monkeypatch):
    scores = {"▁": -2.0, "a": -2.0, "n": -3.0, "an": -3.0, "▁the": -1.0}
    text = random_text(500, 0).replace(" ", "▁")
    expected = ViterbiCounter(scores, True).count(text)
    monkeypatch.setattr(token_counts, "MAX_REMEMBERED_CHARS", 50)
    small_cache_counter = ViterbiCounter(scores, True)
    assert (small_cache_counter.count(text), len(small_cache_counter) < 50) == (
        expected,
        True,
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_counts_every_row_without_truncation(spark, rows):
    path = get_tokenizer_path(COUNTING_VOCABULARY)
    processor = SentencePieceProcessor(model_file=path)
    tokenizer = unigram_tokenizer(piece_scores(processor), byte_fallback=True)
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(tokenizer.tokenize(processor.normalize(text or ""))),
        )
        for doc_id, text, _ in rows
    ]
    assert_rows(count_tokens(create_documents_df(spark, rows), path), expected)
