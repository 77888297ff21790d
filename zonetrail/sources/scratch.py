"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates its lineage and, unlike cached data, the result survives executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from zonetrail.sources.files import Location, TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_table_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_step_folders: ContextVar[list[TemporaryFolder]] = ContextVar("step_folders")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path accessible to all executors. Its contents are deleted on application exit."""
    return f"{_application_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create a temporary directory accessible to all executors. The caller may remove it early."""
    return TemporaryFolder(spark, _application_folder(spark), purpose)


def clear_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch data between jobs. Unsaved results become unreadable."""
    temp_dir = _application_folders.pop(_folder_key(spark), None)
    if temp_dir:
        temp_dir.remove()


def _folder_key(spark: SparkSession) -> tuple[str, str]:
    return spark.sparkContext.applicationId, shared_folder(spark)


def _application_folder(spark: SparkSession) -> str:
    key = _folder_key(spark)
    if key not in _application_folders:
        _application_folders[key] = TemporaryFolder(
            spark, shared_folder(spark), "zonetrail"
        )
    return _application_folders[key].uri


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode may fall back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def materialize(rows: DataFrame, purpose: str, **layout: str) -> DataFrame:
    """Write ``rows`` to scratch space once, and return a DataFrame that reads them back.

    ``layout`` is passed to the Parquet writer and may specify ``partitionBy`` and ``compression``.
    """
    temp_dir = create_scratch_folder(rows.sparkSession, purpose)
    # The path is private, so no staging directory, rename or _SUCCESS marker is needed.
    rows.write.option(SUCCESS_MARKER_KEY, False).parquet(
        temp_dir.uri, mode="append", **layout
    )
    materialized_df = Location(rows.sparkSession, temp_dir.uri).read(rows.schema)
    _table_folders[materialized_df] = temp_dir
    _step_folders.get([]).append(temp_dir)
    return materialized_df


def materialize_with_metric(
    rows: DataFrame, purpose: str, metric: Column
) -> tuple[DataFrame, int | None]:
    """Materialize ``rows`` and compute an aggregate metric in the same pass. See :func:`materialize`."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, metric.alias("measure")), purpose
    )
    return materialized_df, observation.get["measure"]


def materialize_step(step_fn: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Call :func:`materialize` on the result of ``step_fn``, then delete the step's intermediate tables."""
    token = _step_folders.set(temp_dirs := [])
    try:
        rows = step_fn()
    finally:
        _step_folders.reset(token)
    materialized_df = materialize(rows, purpose)
    for temp_dir in temp_dirs:
        temp_dir.remove()
    return materialized_df


def drop_materialized(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`. They must not be read afterwards."""
    for table in tables:
        _table_folders.pop(table).remove()


@contextmanager
def temporary_table(
    rows: DataFrame, purpose: str, **layout: str
) -> Iterator[DataFrame]:
    """Yield a table from :func:`materialize` and delete it on exit, so streams do not accumulate tables."""
    materialized_df = materialize(rows, purpose, **layout)
    try:
        yield materialized_df
    finally:
        drop_materialized(materialized_df)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete shuffle files after each write instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)
