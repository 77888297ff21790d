"""Detect credentials in text using regex rules and a randomness model.

Two character-level Markov chains, one for random strings and one for ordinary identifiers, are trained on
labelled samples. A long token is reported if it is far more likely under the first than the second, which
catches keys that no rule matches. All text processing uses column expressions.
"""

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    concat,
    conv,
    explode,
    initcap,
    instr,
    isnotnull,
    length,
    lit,
    lower,
    md5,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from zonetrail.llm.documents import text_or_empty
from zonetrail.llm.expressions import let, literal_array, running_totals

# Detection rules: an assignment to a credential-like name, a cloud access key id, and a long hexadecimal string.
ASSIGNMENT_PREFIX_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
ASSIGNED_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_STRING_PATTERN = "[0-9a-f]{24,}"

RULE_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"

# Character classes of the tokens that the model scores.
CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
ALPHABET = "".join(CHAR_CLASSES)
TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
MIN_TOKEN_CHARS = 16

# Interpolation weight of the class-level transition probability. This smoothing keeps a bigram that is
# missing from the training samples from counting as strong evidence.
CLASS_SHARE = 0.3


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios, ln(P_random / P_ordinary), for each ``ALPHABET`` bigram in row-major order."""

    log_ratios: tuple[float, ...]

    def evidence(self, token: Column) -> Column:
        """Return the log-likelihood ratio of a token of two or more ``ALPHABET`` characters. Positive means random."""
        log_ratios = literal_array(self.log_ratios, "double")
        return aggregate(
            _bigram_indices(token),
            lit(0.0),
            lambda acc, bigram: acc + log_ratios[bigram],
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on ``text, random`` rows, skipping nulls. Empty input gives all-zero log ratios."""
    tokens = regexp_extract_all("text", lit(f"{TOKEN_CHAR_PATTERN}{{2,}}"), 0)
    tokens = samples.select(
        col("random").cast("boolean"), explode(tokens).alias("token")
    ).dropna()
    bigrams = tokens.select(
        "random", explode(_bigram_indices(col("token"))).alias("pair")
    )
    # Safe to collect: there are at most two rows per bigram of the alphabet.
    counts = bigrams.groupBy("random", "pair").count().collect()
    p_random, p_ordinary = (
        _transition_probabilities(
            {bigram: n for label, bigram, n in counts if label == target}
        )
        for target in (True, False)
    )
    return RandomnessModel(
        tuple(round(math.log(p / q), 3) for p, q in zip(p_random, p_ordinary))
    )


def build_training_samples(docs: DataFrame, max_documents: int = 1000) -> DataFrame:
    """Generate ``text, random`` training rows from about ``max_documents`` documents of an unlabelled corpus.

    Ordinary samples are the words and numbers outside any rule match, both verbatim and formatted as code
    identifiers. Random samples are hashes of the same words in common key encodings.
    """
    stride = max(1, math.ceil(docs.count() / max_documents))
    sampled_docs = docs.filter(pmod(xxhash64("doc_id"), lit(stride)) == 0)
    rule_pattern = f"{ASSIGNMENT_PREFIX_PATTERN}{ASSIGNED_CHAR_PATTERN}+|{ACCESS_KEY_PATTERN}|{HEX_STRING_PATTERN}"
    phrase_array = regexp_extract_all(
        regexp_replace(text_or_empty(), rule_pattern, " "),
        lit(f"{TOKEN_CHAR_PATTERN}+(?: {TOKEN_CHAR_PATTERN}+){{0,2}}"),
        0,
    )
    phrase = col("phrase")
    delimited = [translate(phrase, " ", separator) for separator in "_-/"]
    numbered = concat(delimited[0], pmod(xxhash64(phrase), lit(10_000)).cast("string"))
    ordinary_texts = [
        phrase,
        translate(initcap(phrase), " ", ""),
        upper(delimited[0]),
        numbered,
        *delimited[1:],
    ]
    hex_hash = F.hex(xxhash64(phrase, "position"))
    base64 = F.base64(unhex(md5(hex_hash)))
    base36 = conv(hex_hash, 16, 36)
    random_texts = [
        base64,
        translate(base64, "+/", "-_"),
        base36,
        lower(base36),
        hex_hash,
        lower(hex_hash),
    ]
    variants = [
        struct(text.alias("text"), lit(False).alias("random"))
        for text in ordinary_texts
    ]
    variants += [
        struct(text.alias("text"), lit(True).alias("random")) for text in random_texts
    ]
    phrases = sampled_docs.select(posexplode(phrase_array).alias("position", "phrase"))
    variant_idx = pmod(F.hash(phrase, "position"), lit(len(variants)))
    return phrases.select(array(*variants)[variant_idx].alias("row")).select("row.*")


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_evidence: float = 10.0
) -> DataFrame:
    """Return ``doc_id, spans`` for every row, where a span is ``kind, start, end`` in code points, end exclusive.

    Each rule finds its leftmost non-overlapping matches. An assignment span covers both the name and the
    value, and is dropped if the value is too short. The model adds tokens that score at least
    ``min_evidence``, unless they contain an access key or a hexadecimal match. Spans are ordered by start
    and then by kind, and spans of different kinds may overlap.

    Texts are scanned in full, and a null or empty text has no spans. Rows with null ids and duplicate rows
    are scanned normally, other columns are ignored, and empty input produces an empty result.
    """

    def has_long_value(match: Column) -> Column:
        return match.rlike(
            f"^{ASSIGNMENT_PREFIX_PATTERN}{ASSIGNED_CHAR_PATTERN}{{{MIN_ASSIGNED_CHARS}}}"
        )

    def looks_random(token: Column) -> Column:
        return ~token.rlike(f"{ACCESS_KEY_PATTERN}|{HEX_STRING_PATTERN}") & (
            model.evidence(token) >= min_evidence
        )

    detectors = [
        (f"{ASSIGNMENT_PREFIX_PATTERN}{ASSIGNED_CHAR_PATTERN}+", has_long_value),
        (ACCESS_KEY_PATTERN, isnotnull),
        (HEX_STRING_PATTERN, isnotnull),
        (
            f"(?<!{TOKEN_CHAR_PATTERN}){TOKEN_CHAR_PATTERN}{{{MIN_TOKEN_CHARS},}}",
            looks_random,
        ),
    ]
    matches = concat(
        *(
            _match_spans(col("text"), rank, *detector)
            for rank, detector in enumerate(detectors)
        )
    )
    kinds = lit([*RULE_KINDS, MODEL_KIND])
    spans = transform(
        sort_array(matches),
        lambda span: struct(kinds[span["rank"]], span["start"], span["end"]),
    )
    spans = spans.cast("array<struct<kind: string, start: int, end: int>>")
    return docs.select("doc_id", text_or_empty()).select("doc_id", spans.alias("spans"))


def _match_spans(
    text: Column, rank: int, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return ``start, rank, end`` for matches that satisfy ``predicate``, using cumulative match and gap lengths."""

    def build_span(match: Column, end: Column) -> Column:
        span = struct(
            (end - length(match)).alias("start"),
            lit(rank).alias("rank"),
            end.alias("end"),
        )
        return when(predicate(match), span)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = running_totals(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        return when(
            size(matches) > 0, array_compact(zip_with(matches, ends, build_span))
        ).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _bigram_indices(token: Column) -> Column:
    """Return the index of each of the token's character bigrams in the model's lookup table."""
    codes = transform(
        split(token, ""), lambda character: instr(lit(ALPHABET), character) - 1
    )

    def encode_bigrams(codes: Column) -> Column:
        return transform(
            F.slice(codes, 2, size(codes)),
            lambda code, i: codes[i] * len(ALPHABET) + code,
        )

    return let(codes, encode_bigrams)


def _transition_probabilities(counts: dict[int, int]) -> list[float]:
    """Estimate smoothed character transition probabilities from bigram counts."""
    class_of = [char_class for char_class in CHAR_CLASSES for _ in char_class]
    bigrams = [
        divmod(bigram_idx, len(ALPHABET)) for bigram_idx in range(len(ALPHABET) ** 2)
    ]
    char_counts = Counter()
    class_counts = Counter()
    class_pair_counts = Counter()
    for bigram_idx, n in counts.items():
        first, second = bigrams[bigram_idx]
        char_counts[first] += n
        class_counts[class_of[first]] += n
        class_pair_counts[class_of[first], class_of[second]] += n

    probabilities = []
    for bigram_idx, (first, second) in enumerate(bigrams):
        from_class = class_of[first]
        to_class = class_of[second]
        p_class = (
            (class_pair_counts[from_class, to_class] + 1)
            / (class_counts[from_class] + len(CHAR_CLASSES))
            / len(to_class)
        )
        p_char = (counts.get(bigram_idx, 0) + len(ALPHABET) * p_class) / (
            char_counts[first] + len(ALPHABET)
        )
        probabilities.append(CLASS_SHARE * p_class + (1 - CLASS_SHARE) * p_char)
    return probabilities
