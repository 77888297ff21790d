"""Detect state transitions between consecutive lookups, in event-time order.

An in-order row only needs to be compared with its key's latest observation. A late row can fall between
two rows that were already compared, so every observation is also archived with its predecessor,
partitioned by day. A micro-batch reads that archive only from the day of its earliest late row onward.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    create_map,
    explode,
    floor,
    lit,
    struct,
    unix_seconds,
    when,
)

from zonetrail.functions import statuses
from zonetrail.operators.resolution import filter_complete_results
from zonetrail.operators.skew import with_previous
from zonetrail.schemas import QUESTION_KEY
from zonetrail.sources.files import Location
from zonetrail.sources.scratch import temporary_table
from zonetrail.sources.upserts import UpsertTable
from zonetrail.streaming.jobs import StreamJob, once_each

EVENT_ORDER = ["resolved_at", "result_id"]


def record_changes(feed: DataFrame, folder: str) -> StreamJob:
    """Track each value ``added`` or ``removed`` between consecutive conclusive lookups of a DNS question."""
    observations = (
        filter_complete_results(feed)
        .filter(statuses.is_conclusive())
        .withColumn("state", statuses.record_values())
    )

    def build_events(transitions: DataFrame) -> DataFrame:
        added = array_except("state", "previous.state")
        removed = array_except("previous.state", "state")
        changes = create_map(lit("added"), added, lit("removed"), removed)
        diffs = transitions.select("*", explode(changes).alias("change", "values"))
        return diffs.select(
            *QUESTION_KEY,
            "result_id",
            "resolved_at",
            explode("values").alias("value"),
            "change",
        )

    return _track_state_changes(observations, folder, QUESTION_KEY, build_events)


def stopped_resolving(feed: DataFrame, folder: str) -> StreamJob:
    """Emit a ``stopped`` event when a name goes from ``ok`` to ``nxdomain``, and ``recovered`` for the reverse."""
    observations = filter_complete_results(feed).filter(
        col("status").isin(statuses.OK, statuses.NXDOMAIN)
    )
    event = (
        when(col("state") == statuses.OK, "recovered")
        .otherwise("stopped")
        .alias("event")
    )

    def build_events(transitions: DataFrame) -> DataFrame:
        previous_at = col("previous.resolved_at").alias("previous_at")
        return transitions.select(
            "name", "result_id", event, "resolved_at", previous_at
        )

    return _track_state_changes(
        observations.withColumnRenamed("status", "state"),
        folder,
        ["name"],
        build_events,
    )


def _track_state_changes(
    observations: DataFrame,
    folder: str,
    keys: Sequence[str],
    build_events: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    """Maintain one row per observation whose ``state`` differs from the ``previous`` observation for its key."""
    spark = observations.sparkSession
    stream = once_each(observations.select(*keys, *EVENT_ORDER, "state"))
    latest = UpsertTable(
        spark,
        f"{folder}/latest",
        keys,
        stream.select(*keys, _observation_struct()).schema,
    )
    transitions = UpsertTable(
        spark,
        f"{folder}/table",
        ["result_id"],
        stream.withColumn("previous", _observation_struct()).schema,
    )
    archive = Location(spark, f"{folder}/archive")

    def write_batch(batch: DataFrame, version: int) -> None:
        # All reads see the state before this version, so a replay only performs the missing writes.
        with temporary_table(
            batch.select(*keys, _observation_struct()), "micro-batch"
        ) as arrived:
            known = latest.all_versions(before=version).join(arrived, keys, "left_semi")
            with (
                temporary_table(
                    _timeline(arrived, known, archive, version), "timeline"
                ) as timeline,
                with_previous(timeline, keys, "entry") as lagged,
            ):
                changed = lagged.filter(col("entry.is_new") | col("previous.is_new"))
                changed = changed.select(
                    *keys, "entry.*", col("previous.observation").alias("previous")
                )
                if not (partition := archive / f"version={version}").exists():
                    partition.publish(
                        changed.withColumn(
                            "day", _epoch_day(col("observation.resolved_at"))
                        ),
                        ["day"],
                    )
                if not transitions.has(version):
                    transitions.upsert(_recompute_transitions(changed), version)
                if not latest.has(version):
                    latest.upsert(
                        timeline.groupBy(*keys).agg(
                            F.max("entry.observation").alias("observation")
                        ),
                        version,
                    )

    return StreamJob(
        stream, folder, write_batch, lambda: build_events(transitions.read())
    )


def _observation_struct() -> Column:
    return struct(*EVENT_ORDER, "state").alias("observation")


def _epoch_day(timestamp: Column) -> Column:
    return floor(unix_seconds(timestamp) / 86_400).cast("int")


def _timeline(
    arrived: DataFrame, known: DataFrame, archive: Location, version: int
) -> DataFrame:
    """Return ``keys, entry`` rows for new observations, flagged ``is_new``, and stored ones that may be adjacent."""
    keys = arrived.drop("observation").columns
    earliest_new = arrived.groupBy(*keys).agg(F.min("observation").alias("first"))
    stored = known.join(earliest_new, keys)
    late_keys = stored.filter(col("observation") > col("first"))
    first_day = (
        late_keys.agg(F.min(_epoch_day(col("first.resolved_at")))).first()[0]
        if archive.children()
        else None
    )
    if first_day is not None:
        template = arrived.withColumns(
            {"previous": col("observation"), "version": lit(0), "day": lit(0)}
        )
        recent = archive.read(template.schema).filter(
            (col("version") < version) & (col("day") >= first_day)
        )
        recent = recent.join(late_keys, keys, "left_semi").select(
            *keys, explode(array("observation", "previous"))
        )
        stored = stored.union(
            recent.toDF(*arrived.columns).dropna().join(earliest_new, keys)
        )

    # Of the observations before a key's earliest new one, only the latest matters, so they share a null group id.
    group_id = when(col("observation") > col("first"), col("observation.result_id"))
    context = stored.groupBy(*keys, group_id).agg(
        F.max("observation").alias("observation")
    )

    def to_entries(df: DataFrame, is_new: bool) -> DataFrame:
        return df.select(
            *keys, struct("observation", lit(is_new).alias("is_new")).alias("entry")
        )

    return to_entries(arrived, True).union(to_entries(context, False))


def _recompute_transitions(changed: DataFrame) -> DataFrame:
    """Return transitions to and from new observations, marking stored ones that no longer differ as ``deleted``."""
    state_differs = col("observation.state") != col("previous.state")
    return changed.filter(state_differs | ~col("is_new")).select(
        "*", "observation.*", (~state_differs).alias("deleted")
    )
