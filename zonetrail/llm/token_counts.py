"""Count tokens under a unigram vocabulary without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a word, ordered by end position. A Viterbi
pass over those matches tracks the best score and its piece count at each position, so no lattice
or backtracking is needed.
"""

import math
import re
from collections.abc import Iterator, Mapping
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length
from sentencepiece import SentencePieceProcessor

from zonetrail.llm.documents import text_or_empty

# SentencePiece's space marker, and the penalty it subtracts from the lowest piece score for an unknown character.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0

# Each task clears its word cache once the cached words exceed this many characters.
MAX_REMEMBERED_CHARS = 8_000_000


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for every row, using the vocabulary of a SentencePiece model file.

    The model's normaliser is applied to each full text, and BOS and EOS tokens are not counted. Null or
    empty text has zero tokens. Null ids and duplicate rows are counted as usual, other columns are
    ignored, and empty input gives an empty result. See :func:`piece_scores` for non-unigram models.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    @arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = None
        for texts in batches:
            if counter is None:
                processor = SentencePieceProcessor(model_proto=model.value)
                counter = ViterbiCounter(
                    piece_scores(processor),
                    any(map(processor.is_byte, range(len(processor)))),
                )
            yield pa.array(
                (counter.count(processor.normalize(text.as_py())) for text in texts),
                pa.int64(),
            )

    text = text_or_empty()
    return docs.select(
        "doc_id",
        octet_length(text).cast("long").alias("n_bytes"),
        n_tokens(text).alias("n_tokens"),
    )


def piece_scores(processor: SentencePieceProcessor) -> dict[str, float]:
    """Return the log-probability of each piece that can match text.

    Unigram models store these directly. BPE models store only ranks, which are converted using Zipf's law,
    so their token counts reflect the best-scoring segmentation and may differ from applying the merges.
    """
    special_checks = (
        processor.is_unknown,
        processor.is_control,
        processor.is_byte,
        processor.is_unused,
    )
    ids = [
        i
        for i in range(len(processor))
        if not any(check(i) for check in special_checks)
    ]
    scores = [processor.get_score(i) for i in ids]
    if all(score.is_integer() for score in scores):
        harmonic = sum(1 / rank for rank in range(1, len(ids) + 1))
        # Multiples of a power of two sum without rounding error, so ties do not depend on position in the text.
        scores = [
            -round(math.log(rank * harmonic) * 256) / 256
            for rank in range(1, len(ids) + 1)
        ]
    return dict(zip(processor.id_to_piece(ids), scores))


class ViterbiCounter(dict):
    """A lazily populated cache of the number of pieces in each word's best segmentation.

    Follows SentencePiece's rules. Ties between paths to a position are broken in favour of the longest
    last piece. A character that is not itself a piece is unknown: it counts as one token per UTF-8 byte with
    ``byte_fallback``; otherwise consecutive unknown characters count as one token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        super().__init__()
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, False))
        self._automaton.make_automaton()
        self._alphabet = {piece for piece in scores if len(piece) == 1}
        self._unknown = (1, min(scores.values()) - UNKNOWN_PENALTY, True)
        self._byte_fallback = byte_fallback
        self._remembered_chars = 0
        # Words can be counted independently only if no token can cross a word boundary.
        can_split = SPACE in scores and not any(
            SPACE in piece.lstrip(SPACE) for piece in scores
        )
        self._words = re.compile(
            f"{SPACE}*+[^{SPACE}]+|{SPACE}+" if can_split else "(?s).+"
        ).findall

    def count(self, normalized_text: str) -> int:
        return sum(map(self.__getitem__, self._words(normalized_text)))

    def __missing__(self, word: str) -> int:
        self._remembered_chars += len(word)
        if self._remembered_chars > MAX_REMEMBERED_CHARS:
            self.clear()
            self._remembered_chars = len(word)
        self[word] = n_pieces = self._viterbi(word)
        return n_pieces

    def _viterbi(self, word: str) -> int:
        # The automaton yields matches ordered by end position, longest first.
        matches = self._automaton.iter(word)
        if not self._alphabet.issuperset(word):
            unknowns = [
                (i, self._unknown)
                for i, character in enumerate(word)
                if character not in self._alphabet
            ]
            matches = sorted([*matches, *unknowns], key=lambda match: match[0])

        # Entry i describes the best path ending at character i. The extra entry at index -1 is the empty path.
        best_scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * len(best_scores)
        last_unknown = None
        for end, (length, score, is_unknown) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end] = score
                counts[end] = counts[end - length] + 1
                if is_unknown:
                    counts[end] += (
                        len(word[end].encode()) - 1
                        if self._byte_fallback
                        else -(last_unknown == end - 1)
                    )
                    last_unknown = end
        return counts[-2]
