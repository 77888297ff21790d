"""SparkSession factory with the recommended settings for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results, so every job also runs on an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming queries keep every row ID in state, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "zonetrail",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
