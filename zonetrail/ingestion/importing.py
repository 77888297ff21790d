"""Import another collector's history into a store that has its own runs and ids."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, row_number
from pyspark.sql.types import StructType

from zonetrail.operators.registry import domain_names, filter_unregistered
from zonetrail.sources.files import Location
from zonetrail.sources.scratch import (
    drop_materialized,
    materialize_with_metric,
    temporary_table,
)
from zonetrail.sources.store import FACT_TABLES, PROVENANCE_FIELDS, HistoryStore

HASH_JOIN_THRESHOLD_KEY = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def import_store(store: HistoryStore, source: HistoryStore, origin: str) -> None:
    """Append the rows of ``source`` that ``store`` has not yet imported from the collector named ``origin``.

    Runs get the next available ids in source order, domains are matched by name, and facts are remapped to the
    new ids. Facts whose run or domain is missing from the source go to ``quarantine_<table>.parquet``. Each row
    records its source id, so the import is idempotent and can be rerun after an interruption or for new data.
    """
    history = source.history()
    label = f"import-{uuid.uuid4().hex}"
    has_prior_import = not imported_runs(store, origin).isEmpty()

    # There is only one row per run, so a single-partition window and a broadcast are both cheap.
    run_id = row_number().over(Window.partitionBy("origin").orderBy("source_id")) + lit(
        store.next_run_id() - 1
    )
    open_run_cols = {
        "id": run_id,
        "finished_at": lit(None).cast("timestamp"),
        "delivery": lit(None).cast("long"),
    }
    n_runs = _append_if_nonempty(
        store,
        "runs",
        _exclude_imported(store, "runs", history.runs, origin).withColumns(
            open_run_cols
        ),
        label,
    )
    run_id_map = broadcast(imported_runs(store, origin).toDF("new_run_id", "run_id"))
    # Facts are written after their runs, so a collector's first import has no existing facts to deduplicate against.
    is_initial_import = n_runs > 0 and not has_prior_import

    names = history.domains.groupBy("name").agg(F.min("created_at").alias("created_at"))
    _append_if_nonempty(
        store, "domains", filter_unregistered(names, store.domains), label
    )
    domain_matches = (
        domain_names(history.domains).join(store.domains, "name").groupBy("domain_id")
    )
    is_orphan = col("new_run_id").isNull() | col("new_domain_id").isNull()
    with temporary_table(
        domain_matches.agg(F.min("id").alias("new_domain_id")), "ids"
    ) as domain_id_map:

        def with_new_ids(facts: DataFrame) -> DataFrame:
            joined = facts.join(run_id_map, "run_id", "left").join(
                domain_id_map, "domain_id", "left"
            )
            return joined.withColumn("is_orphan", is_orphan)

        for table in FACT_TABLES:
            df = history.by_name()[table]
            if is_initial_import:
                _import_initial_facts(
                    store, table, with_new_ids(_with_lineage(df, origin)), origin, label
                )
            else:
                _import_incremental_facts(
                    store,
                    table,
                    with_new_ids(_exclude_imported(store, table, df, origin)),
                    origin,
                    label,
                )

    finish_times = (
        history.runs.select(col("id").alias("run_id"), "finished_at")
        .dropna()
        .join(run_id_map, "run_id")
    )
    open_runs = store.ledger.filter(col("finished_at").isNull()).drop("finished_at")
    _append_if_nonempty(
        store,
        "runs",
        open_runs.join(finish_times.withColumnRenamed("new_run_id", "id"), "id"),
        f"finish-{label}",
    )


def imported_runs(store: HistoryStore, origin: str) -> DataFrame:
    """Return ``run_id, source_run_id`` for the runs imported from one collector."""
    runs = store.with_provenance("runs").filter(col("origin") == origin)
    return runs.select(
        col("id").alias("run_id"), col("source_id").alias("source_run_id")
    )


def _with_lineage(df: DataFrame, origin: str) -> DataFrame:
    return df.withColumnRenamed("id", "source_id").withColumn("origin", lit(origin))


def _exclude_imported(
    store: HistoryStore, table: str, df: DataFrame, origin: str
) -> DataFrame:
    imported = store.with_provenance(table).filter(col("origin") == origin)
    return _with_lineage(df, origin).join(imported, "source_id", "left_anti")


def _import_initial_facts(
    store: HistoryStore, table: str, facts: DataFrame, origin: str, label: str
) -> None:
    """Write the facts directly to the store, rescanning them only if there are orphans to quarantine."""
    observation = Observation()
    observed = facts.observe(observation, count_if("is_orphan").alias("n_orphans"))
    # The join tasks also sort for the write, so a sort-merge join would buffer the facts in two sorts at once.
    with _prefer_shuffled_hash_join(store.spark):
        _append_valid_facts(store, table, observed, origin, label)
    if observation.get["n_orphans"]:
        _quarantine_orphans(
            store, table, _exclude_quarantined(store, table, facts), label
        )


def _import_incremental_facts(
    store: HistoryStore, table: str, facts: DataFrame, origin: str, label: str
) -> None:
    """Write the facts not handled by earlier imports. The check for pending rows reads only the id columns."""
    pending = _exclude_quarantined(store, table, facts)
    source_id = col("source_id")
    n_pending, n_orphans, min_id = pending.agg(
        count("*"), count_if("is_orphan"), F.min(source_id)
    ).first()
    if not n_pending:
        return
    # The lower bound drops no pending rows. It lets the scans of both stores skip older row groups.
    with temporary_table(
        pending.filter((source_id >= min_id) | source_id.isNull()), "facts"
    ) as pending:
        if n_orphans:
            _quarantine_orphans(store, table, pending, label)
        if n_pending > n_orphans:
            _append_valid_facts(store, table, pending, origin, label)


def _append_valid_facts(
    store: HistoryStore, table: str, facts: DataFrame, origin: str, label: str
) -> None:
    new_ids = {"run_id": col("new_run_id"), "domain_id": col("new_domain_id")}
    # Rows already in the store's order are not re-sorted. Sorting here keeps the constant origin out of the sort.
    sorted_facts = (
        facts.filter(~col("is_orphan"))
        .withColumns(new_ids)
        .sortWithinPartitions("run_id", "record_type")
    )
    store.append(table, sorted_facts.withColumn("origin", lit(origin)), label)


def _quarantine_location(store: HistoryStore, table: str) -> Location:
    return store.root / f"quarantine_{table}.parquet"


def _quarantine_orphans(
    store: HistoryStore, table: str, facts: DataFrame, label: str
) -> None:
    orphans = facts.filter("is_orphan").drop("new_run_id", "new_domain_id", "is_orphan")
    (_quarantine_location(store, table) / f"part={label}").publish(orphans)


def _exclude_quarantined(
    store: HistoryStore, table: str, facts: DataFrame
) -> DataFrame:
    """Filter out facts that are already quarantined and are still orphans."""
    quarantine = _quarantine_location(store, table)
    if not quarantine.children():
        return facts
    orphans = quarantine.read(StructType(PROVENANCE_FIELDS)).withColumn(
        "is_orphan", lit(True)
    )
    return facts.join(orphans, orphans.columns, "left_anti")


def _append_if_nonempty(
    store: HistoryStore, table: str, df: DataFrame, label: str
) -> int:
    """Materialize the DataFrame, append it unless it is empty, and return the row count."""
    df, n_rows = materialize_with_metric(df, table, count("*"))
    try:
        return store.append(table, df, label) if n_rows else 0
    finally:
        drop_materialized(df)


@contextmanager
def _prefer_shuffled_hash_join(spark: SparkSession) -> Iterator[None]:
    """Temporarily make AQE prefer a shuffled hash join to sort-merge when all partitions of one side are small."""
    previous_threshold = spark.conf.get(HASH_JOIN_THRESHOLD_KEY)
    spark.conf.set(HASH_JOIN_THRESHOLD_KEY, spark.conf.get(PARTITION_SIZE_KEY))
    try:
        yield
    finally:
        spark.conf.set(HASH_JOIN_THRESHOLD_KEY, previous_threshold)
