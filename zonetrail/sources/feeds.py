"""Streaming readers for input tables."""

from pyspark.sql import DataFrame, SparkSession

from zonetrail.schemas import INPUT_TABLES
from zonetrail.sources.files import Location

# Approximate micro-batch size when processing a backlog. This also bounds the data that a hot key can
# send to a single task. No rows are skipped.
MAX_BATCH_BYTES = 8 * 2**30

# The file source skips files that are this much older than the newest file seen (one week by default).
# Moved files keep their modification times, so the limit must be effectively disabled.
MAX_FILE_AGE = "36500d"


def read_feed(
    spark: SparkSession, data_dir: str, table_name: str, whole_deliveries: bool = False
) -> DataFrame:
    """Stream ``<data_dir>/<table_name>.parquet``, a single file or a growing directory, with its declared schema.

    With ``whole_deliveries``, each micro-batch reads all available files, so a subdirectory moved into
    the feed is never split across micro-batches.
    """
    parent_dir, _, basename = (
        Location(spark, f"{data_dir}/{table_name}.parquet")
        .required()
        .pattern.rpartition("/")
    )
    reader = spark.readStream.schema(INPUT_TABLES[table_name]).options(
        recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE
    )
    if not whole_deliveries:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    # The file source accepts a single file only if its path is a glob pattern.
    return reader.parquet(f"{parent_dir}/{{{basename}}}")
