"""Execute a lookup plan across the cluster using a lookup client."""

import math
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from zonetrail.operators.resolution import with_outcome
from zonetrail.schemas import QUESTION_KEY
from zonetrail.sources.clients import (
    REPLY_SCHEMA,
    LookupClient,
    LookupOptions,
    ask_in_batches,
)
from zonetrail.sources.files import Location
from zonetrail.sources.scratch import scratch_path

MAX_THREADS_PER_TASK = 64


def resolve_bulk(
    plan: DataFrame, client: LookupClient, options: LookupOptions = LookupOptions()
) -> DataFrame:
    """Eagerly run every planned lookup and return the plan with each result and its number of ``tries``.

    Lookups have side effects and are nondeterministic, so the results are written to a table. Reusing
    the results, or losing an executor later, does not rerun any lookups.
    """
    results = Location(plan.sparkSession, scratch_path(plan.sparkSession, "results"))
    batches = [
        batch.drop("rcode") for batch in build_lookup_batches(plan, client, options)
    ]
    for index, batch in enumerate(batches):
        (results / f"wave={index}").publish(batch)
    return results.read(batches[0].schema)


def build_lookup_batches(
    plan: DataFrame, client: LookupClient, options: LookupOptions
) -> list[DataFrame]:
    """Return the plan with results and ``rcode``, in one or more batches of at most ``options.wave_size`` lookups.

    A batch calls the client every time it is evaluated, so each must be written once and then read back.
    """
    tasks, threads = allocate_concurrency(
        options.max_concurrency, plan.sparkSession.sparkContext.defaultParallelism
    )
    resolve_partition = partial(
        ask_in_batches, client=client, options=options, threads=threads
    )
    schema = StructType([*plan.schema, *from_arrow_schema(REPLY_SCHEMA)]).toNullable()
    columns = [*plan.columns, "status", "rcode", "tries", "records", "resolved_at"]
    # Set the partition count explicitly because AQE sizes partitions by bytes, and this work is I/O-bound.
    repartitioned = (
        batch.repartition(tasks, *QUESTION_KEY)
        for batch in _split_into_batches(plan, options.wave_size)
    )
    return [
        with_outcome(batch.mapInArrow(resolve_partition, schema)).select(*columns)
        for batch in repartitioned
    ]


def _split_into_batches(plan: DataFrame, batch_size: int) -> list[DataFrame]:
    """Write the plan once and assign its files to batches, so that each batch reads only its own rows."""
    spark = plan.sparkSession
    observation = Observation()
    plan_dir = Location(spark, scratch_path(spark, "plan"))
    plan.observe(observation, count("*").alias("n")).write.option(
        "maxRecordsPerFile", batch_size
    ).parquet(plan_dir.uri)
    stored_plan = spark.read.schema(plan.schema).parquet(plan_dir.pattern)
    if observation.get["n"] <= batch_size:
        return [stored_plan]
    batches, remaining_capacity = [], 0
    for file_name, n_lookups in sorted(
        stored_plan.groupBy("_metadata.file_name").count().collect()
    ):
        if n_lookups > remaining_capacity:
            batches, remaining_capacity = [*batches, []], batch_size
        batches[-1].append((plan_dir / file_name).pattern)
        remaining_capacity -= n_lookups
    return [spark.read.schema(plan.schema).parquet(*files) for files in batches]


def allocate_concurrency(max_concurrency: int, cores: int) -> tuple[int, int]:
    """Return a task count and threads per task whose product does not exceed ``max_concurrency``."""
    tasks = max(
        min(cores, max_concurrency), math.ceil(max_concurrency / MAX_THREADS_PER_TASK)
    )
    return tasks, max_concurrency // tasks
