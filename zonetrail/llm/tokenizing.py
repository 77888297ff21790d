"""Encode texts to token ids with a ``tokenizers`` file, encoding each distinct word once per batch.

A byte-level BPE tokenizer never merges a space with a preceding non-whitespace character. Texts are split at
these boundaries, the deduplicated words are tokenized, and the ids are reassembled per text. Other
tokenizer types receive the full texts. When the ids are guaranteed to match, merging is delegated to
``tiktoken``, which is three times as fast with the same vocabulary.
"""

import functools
import itertools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from zonetrail.llm.batches import (
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    concat_ranges,
)

# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

SCAN_CHUNK_BYTES = 2**20
WORDS_PER_CALL = 256

# The byte-level pre-tokenizer regex, and the bytes that map to themselves. Other bytes map to U+0100 onwards.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# The two libraries may use different Unicode versions, but all versions agree on Latin letters and common punctuation.
UNSAFE_CHARACTER_PATTERN = r"[^\x00-\u024f\u2010-\u2027]"
# Rank-based merging takes quadratic time on a single very long word.
MAX_TIKTOKEN_CHARS = 16_384


class BatchEncoder:
    """A batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without padding or truncation."""

    def __init__(self, definition: str, id_type: type[np.integer]):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._id_type = id_type
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                t.lstrip or t.rstrip or " " in t.content or not t.content.isascii()
                for t in added_tokens
            )
        )
        self._by_rank = (
            _build_tiktoken_encoding(json.loads(definition)["model"])
            if self._by_word
            else None
        )
        fallback_patterns = [
            UNSAFE_CHARACTER_PATTERN,
            *(re.escape(token.content) for token in added_tokens),
        ]
        self._needs_tokenizer = re.compile("|".join(fallback_patterns)).search
        # A byte-level token represents each byte as one character.
        self._token_bytes = np.array(
            [
                len(tokenizer.id_to_token(i) or "")
                for i in range(tokenizer.get_vocab_size())
            ]
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, in input order."""
        if not self._by_word:
            yield from (self._ids(text.as_py()) for text in texts)
            return
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _word_bounds(data, text_offsets)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = self._encode_words(words.dictionary)
        codes = words.indices.to_numpy()
        n_ids = np.diff(id_offsets)
        for start, end in itertools.pairwise(
            np.searchsorted(word_offsets, text_offsets.astype(np.int32))
        ):
            text_codes = codes[start:end]
            yield ids.take(
                concat_ranges(id_offsets.take(text_codes), n_ids.take(text_codes))
            )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-word offsets. Adjacent words that cannot merge are encoded in one call."""
        data, offsets = flatten_bytes(words)
        starts_call = ~_is_word_boundary(data, offsets[:-1]) | (
            np.arange(len(words)) % WORDS_PER_CALL == 0
        )
        ids = [np.empty(0, self._id_type)]
        n_ids = np.empty(len(words), np.int64)
        for start, end in itertools.pairwise(
            [*np.flatnonzero(starts_call), len(words)]
        ):
            ids.append(
                self._ids(data[offsets[start] : offsets[end]].tobytes().decode())
            )
            token_offsets = offsets[start] + sizes_to_offsets(
                self._token_bytes[ids[-1]]
            )
            n_ids[start:end] = np.diff(
                np.searchsorted(token_offsets, offsets[start : end + 1])
            )
        return np.concatenate(ids), sizes_to_offsets(n_ids)

    def _ids(self, text: str) -> np.ndarray:
        if (
            self._by_rank
            and len(text) <= MAX_TIKTOKEN_CHARS
            and not self._needs_tokenizer(text)
        ):
            return self._by_rank.encode_to_numpy(text).astype(self._id_type)
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            self._id_type,
        )


@functools.lru_cache(maxsize=1)
def worker_encoder(definition: str, id_type: type[np.integer]) -> BatchEncoder:
    """Return this worker process's encoder, cached across tasks because building one costs as much as encoding 4 MB."""
    return BatchEncoder(definition, id_type)


def _build_tiktoken_encoding(model: dict) -> tiktoken.Encoding | None:
    """Build a tiktoken encoding if the model is plain BPE whose ids are the 256 bytes, then its merges in order."""
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if model.get("type", "BPE") != "BPE" or any(map(model.get, unsupported_options)):
        return None
    unprintable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    codepoint_to_byte = dict(enumerate(unprintable, start=0x100))
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = sorted(model["vocab"], key=model["vocab"].get)[: 256 + len(merged)]
    if tokens[256:] != merged or set(tokens[:256]) != set(
        map(chr, [*PRINTABLE_BYTES, *codepoint_to_byte])
    ):
        return None
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }
    return tiktoken.Encoding(
        "ranks", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    offsets = []
    for start in range(0, len(data) + 1, SCAN_CHUNK_BYTES):
        spaces = start + np.flatnonzero(
            data[start : start + SCAN_CHUNK_BYTES] == ord(" ")
        )
        is_boundary = np.zeros(SCAN_CHUNK_BYTES, bool)
        is_boundary[spaces[_is_word_boundary(data, spaces)] - start] = True
        is_boundary[
            text_offsets[text_offsets // SCAN_CHUNK_BYTES == start // SCAN_CHUNK_BYTES]
            - start
        ] = True
        offsets.append((start + np.flatnonzero(is_boundary)).astype(np.int32))
    return np.concatenate(offsets)


def _is_word_boundary(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each position holds a space preceded by a character that is definitely not whitespace."""
    prev_byte = data.take(positions - 1, mode="clip")
    second_prev_byte = data.take(positions - 2, mode="clip")
    follows_non_space = (prev_byte > ord(" ")) & (
        (prev_byte < 0x80) | ~np.isin(second_prev_byte, WIDE_SPACE_BYTES)
    )
    return (data[positions] == ord(" ")) & follows_non_space
