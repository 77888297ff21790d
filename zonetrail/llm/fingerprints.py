"""I-Match document fingerprints (Chowdhury et al., 2002) with randomized lexicons (Kołcz et al., 2004).

The lexicon contains the terms whose inverse document frequency (IDF) falls within a band, which excludes
both stop words and typos. A signature is the hash of a text's sorted distinct lexicon terms. Changing one
term changes the signature, so a fingerprint also includes signatures over random subsets of the lexicon.
Each of these is unaffected by edits to terms outside its subset.
"""

import math
import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    lit,
    log,
    lower,
    md5,
    pmod,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from zonetrail.llm.documents import text_or_empty
from zonetrail.llm.expressions import let
from zonetrail.sources.scratch import freeing_shuffles, materialize_with_metric

# Keep terms with a document frequency between 0.01% and 20%.
DEFAULT_IDF_BAND = (math.log(5), math.log(10_000))

# An entry n defines a subset that samples 1 / 2**n of the lexicon. Dense subsets distinguish short texts,
# while sparse ones tolerate the many edits between near-duplicates of a long text.
DEFAULT_HALVINGS = (1, 2, 3, 4, 5, 6, 7, 8) * 3

# Lexicons of up to this many terms (about 25 MB) are sent to every task. Larger ones use a join.
MAX_SHARED_TERMS = 2_000_000
TERMS_PER_SLOT = 4

SEPARATOR = "-"

# Maps a text to its distinct lexicon terms.
TermExtractor = Callable[[Column], Column]


@dataclass(frozen=True)
class Lexicon:
    """A DataFrame of ``term`` hashes and its row count."""

    terms: DataFrame
    size: int


def build_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = DEFAULT_IDF_BAND
) -> Lexicon:
    """Build a lexicon of the terms that occur in at least two documents and have an IDF within ``idf_band``.

    IDF is ln(documents / documents with the term), and terms are lowercased runs of letters and digits.
    Every row counts as a document, including duplicate and empty ones. Regardless of corpus size, the
    lexicon size is at most exp(upper IDF bound) times the mean number of distinct terms per document.
    """
    frequencies = (
        docs.select(explode_outer(_distinct_terms(text_or_empty())).alias("term"))
        .groupBy("term")
        .count()
    )
    idf = log(lit(docs.count()) / col("count"))
    in_band = frequencies.filter(
        col("term").isNotNull() & (col("count") > 1) & idf.between(*idf_band)
    )
    with freeing_shuffles(docs.sparkSession):
        return Lexicon(
            *materialize_with_metric(in_band.select("term"), "lexicon", count("*"))
        )


def with_fingerprint(
    rows: DataFrame,
    lexicon: Lexicon,
    text: str = "text",
    name: str = "fingerprint",
    halvings: Sequence[int] = DEFAULT_HALVINGS,
    seed: int = 0,
) -> DataFrame:
    """Add the fingerprint of each full text as column ``name``, replacing any existing column of that name.

    A fingerprint is a dash-separated list of hex signatures: one for the full lexicon, then one per
    subset, left blank if the text has no terms in that subset. A text with no lexicon terms falls back to
    a hash of its content, so it matches only exact duplicates. Null is treated as empty. All rows and
    all other columns are preserved, and equal texts get equal fingerprints.
    """
    rng = random.Random(seed)
    masks = [sum(1 << bit for bit in rng.sample(range(63), n)) for n in halvings]
    subsets = [(mask, mask & rng.getrandbits(63)) for mask in masks]

    def filter_terms(terms: Column, mask: int, bits: int) -> Column:
        return F.filter(terms, lambda term: term.bitwiseAND(mask) == bits)

    def build_signatures(content: Column, terms: Column) -> Column:
        full_signature = coalesce(_signature(terms), F.hex(xxhash64(content)))
        subset_signatures = transform(
            array(*(filter_terms(terms, *subset) for subset in subsets)), _signature
        )
        return lower(
            array_join(array_prepend(subset_signatures, full_signature), SEPARATOR, "")
        )

    def compute_fingerprint(content: Column) -> Column:
        return let(
            sort_array(extract_terms(content)),
            lambda terms: build_signatures(content, terms),
        )

    match_terms = (
        _match_terms_by_lookup
        if lexicon.size <= MAX_SHARED_TERMS
        else _match_terms_by_join
    )
    texts, extract_terms = match_terms(
        rows.select(struct("*").alias("row"), text_or_empty(text)), lexicon
    )
    # Each column is referenced only once, so the optimizer inlines them all and never copies the lexicon into a row.
    fingerprinted = texts.select(
        "row", let(col("text"), compute_fingerprint).alias("signatures")
    )
    other_columns = (
        fingerprinted["row"][column].alias(column) for column in rows.drop(name).columns
    )
    return fingerprinted.select(*other_columns, fingerprinted["signatures"].alias(name))


def fingerprint_similarity(fingerprint: Column, other: Column) -> Column:
    """Return the fraction of matching signatures, ignoring positions that are blank in both fingerprints."""
    matches = zip_with(
        split(fingerprint, SEPARATOR),
        split(other, SEPARATOR),
        lambda left, right: when((left != "") | (right != ""), left == right),
    )
    return let(
        array_compact(matches),
        lambda flags: F.size(array_remove(flags, False)) / F.size(flags),
    )


def _distinct_terms(text: Column) -> Column:
    words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)
    return array_distinct(transform(words, lambda word: xxhash64(word)))


def _signature(terms: Column) -> Column:
    return when(F.size(terms) > 0, F.hex(xxhash64(terms)))


def _match_terms_by_lookup(
    texts: DataFrame, lexicon: Lexicon
) -> tuple[DataFrame, TermExtractor]:
    """Match lexicon terms without shuffling the texts, using a hash table built by a scalar subquery."""
    n_buckets = lexicon.size // TERMS_PER_SLOT + 1

    def get_bucket(term: Column) -> Column:
        return pmod(term, lit(n_buckets)).cast("int")

    bucketed_terms = lexicon.terms.select(get_bucket(col("term")).alias("id"), "term")
    padded_terms = bucketed_terms.unionByName(
        texts.sparkSession.range(n_buckets), allowMissingColumns=True
    )
    buckets = padded_terms.groupBy("id").agg(collect_list("term").alias("terms"))
    lookup = buckets.agg(
        sort_array(collect_list(struct("id", "terms"))).alias("slots")
    ).select("slots.terms")

    def extract_terms(text: Column) -> Column:
        return F.filter(
            _distinct_terms(text),
            lambda term: array_contains(col("table")[get_bucket(term)], term),
        )

    return texts.withColumn("table", lookup.scalar()), extract_terms


def _match_terms_by_join(
    texts: DataFrame, lexicon: Lexicon
) -> tuple[DataFrame, TermExtractor]:
    """Match lexicon terms with a join, which scales to any lexicon size."""
    texts = texts.withColumn("digest", unhex(md5("text")))
    occurrences = texts.dropDuplicates(["digest"]).withColumn(
        "term", explode(_distinct_terms(col("text")))
    )
    matched = (
        occurrences.join(lexicon.terms, "term")
        .groupBy("digest")
        .agg(collect_list("term").alias("terms"))
    )
    return texts.join(matched, "digest", "left"), lambda text: coalesce(
        "terms", array()
    )
