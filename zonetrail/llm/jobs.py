"""Jobs that run the operators with production settings on the tables in a data directory.

Each job is a function ``job(spark, data_dir)`` that returns results for every document.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from zonetrail.llm.documents import read_table, get_tokenizer_path
from zonetrail.llm.exact_dedup import exact_duplicates
from zonetrail.llm.mixing import plan_mix
from zonetrail.llm.near_dedup import near_duplicates
from zonetrail.llm.packing import pack_sequences, build_packing_manifest
from zonetrail.llm.quality import (
    DEFAULT_THRESHOLD,
    FactorizationMachine,
    score_quality,
    train_quality_model,
)
from zonetrail.llm.secret_scan import (
    MODEL_KIND,
    RULE_KINDS,
    find_secrets,
    build_training_samples,
    train_randomness_model,
)
from zonetrail.llm.suffix_dedup import remove_duplicate_substrings
from zonetrail.llm.token_counts import count_tokens

COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
SOURCE_WEIGHTS = (5, 2, 1)
N_FOLDS = 5

EXACT_DEDUP_SQL = r"""
    WITH contents AS (
        SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
    )
    SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           row_number() OVER (PARTITION BY content ORDER BY doc_id NULLS LAST) = 1 AS kept,
           sha256(content) AS text_sha256
    FROM contents WINDOW copies AS (PARTITION BY content)
"""


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalization and flag the one to keep per group."""
    return exact_duplicates(read_table(spark, data_dir, "documents")).drop("key")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation."""
    return count_tokens(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(COUNTING_VOCABULARY),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix whose source weights cycle through 5, 2, 1."""
    return plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).drop(
        "key"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with at least 80% word-bigram Jaccard similarity and flag the one to keep per cluster."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=2
    ).drop("key")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in 2,048-token sequences that follow the corpus's source mix."""
    docs = read_table(spark, data_dir, "documents")
    return build_packing_manifest(
        pack_sequences(docs, get_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT)
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, match counts per rule, and a digest of the rule-based matches."""
    docs = read_table(spark, data_dir, "documents")
    findings = find_secrets(docs, train_randomness_model(build_training_samples(docs)))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span["kind"] != MODEL_KIND)
    digest = sha2(format_spans(rule_spans), 256).alias("base_sha256")
    return findings.select(
        "doc_id",
        *map(count_spans, RULE_KINDS),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate substrings of 200 bytes or more, and hash the remaining bytes."""
    cleaned = remove_duplicate_substrings(read_table(spark, data_dir, "documents"))
    n_removed = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scores = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_model(spark: SparkSession, data_dir: str) -> FactorizationMachine:
    """Train a quality classifier on the ``labels`` table, excluding the 20% holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    return train_quality_model(
        read_table(spark, data_dir, "documents"), labels, metadata=["n_chars"]
    )


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(0)
