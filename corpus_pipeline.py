"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function ``stage(spark, docs, sf_dir)`` that processes the full output of the previous stage. All
but the last preserve the columns of ``docs``. ``sf_dir`` is the directory containing ``documents`` and ``labels``.

Null text is treated as empty, a null source forms its own group, and null ids sort last. Identical rows are
treated as ordinary duplicates. Text is never truncated, extra columns are passed through regardless of their
names, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zonetrail.llm import jobs
from zonetrail.llm.documents import read_table, get_tokenizer_path
from zonetrail.llm.exact_dedup import drop_exact_duplicates
from zonetrail.llm.mixing import mix_sources
from zonetrail.llm.near_dedup import drop_near_duplicates
from zonetrail.llm.packing import pack_sequences, build_packing_manifest
from zonetrail.llm.quality import drop_low_quality
from zonetrail.sources.scratch import drop_materialized, materialize_step


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_low_quality(docs, jobs.quality_model(spark, sf_dir))


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the document with the smallest id."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents by Jaccard similarity (at least 80% on five-word shingles) and keep each cluster's smallest id."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (at most three copies) so each source's share of words matches its weight."""
    return mix_sources(docs, jobs.SOURCE_WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences that each preserve the source proportions, and return the manifest."""
    return build_packing_manifest(
        pack_sequences(
            docs, get_tokenizer_path(jobs.PACKING_TOKENIZER), jobs.END_OF_DOCUMENT
        )
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", dedup_exact),
    ("near_dedup", dedup_near),
    ("source_mix", mix),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for name, stage in STAGES:
        docs = materialize_step(partial(stage, spark, docs, sf_dir), name)
        drop_materialized(*previous_outputs)
        previous_outputs = [docs]
    return docs
