"""Document helpers shared by the operators: text and key columns, filtering and replication."""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from zonetrail.sources.files import Location
from zonetrail.sources.scratch import freeing_shuffles, materialize_with_metric

# ASCII whitespace, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return (Location(spark, data_dir) / f"{name}.parquet").read()


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_or_empty(column: str = "text") -> Column:
    """Return the document text, with nulls replaced by an empty string."""
    return coalesce(col(column).cast("string"), lit("")).alias("text")


def document_key(*extra_columns: str) -> Column:
    """Build a row key that works even when ids are null or duplicated. Keys sort by id, nulls last.

    Rows share a key only if they match on id, text and ``extra_columns``.
    """
    content_hash = xxhash64(text_or_empty(), *extra_columns)
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", content_hash.alias("content")
    ).alias("key")


def repeat_documents(docs: DataFrame, copy_counts: DataFrame, key: Column) -> DataFrame:
    """Replicate the rows of ``docs`` according to a ``key, copies`` table with one row per document.

    Rows that share a key are deduplicated to the first by their non-text columns, and their copies are summed.
    The counts are materialized first, so Spark knows their size and can broadcast them if they are small enough.
    """
    totals = copy_counts.groupBy("key").agg(
        F.sum("copies").alias("copies"), (count("*") > 1).alias("shared")
    )
    with freeing_shuffles(docs.sparkSession):
        selected, n_duplicate_keys = materialize_with_metric(
            totals.filter(col("copies") > 0), "wanted", count_if("shared")
        )

    keyed_docs = docs.select(key, struct("*").alias("row"))
    if n_duplicate_keys:
        dedup_window = Window.partitionBy("key").orderBy(
            col("row").dropFields("text").cast("string")
        )
        keyed_docs = keyed_docs.withColumn(
            "rank", row_number().over(dedup_window)
        ).filter(col("rank") == 1)
    return (
        keyed_docs.join(selected, "key")
        .select("row", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``docs`` to the rows marked as kept in a ``key, kept`` table with one row per document."""
    return repeat_documents(
        docs,
        decisions.select("key", col("kept").cast("int").alias("copies")),
        document_key(),
    )
