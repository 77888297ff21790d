"""Load external records subject to the store's constraints, and write lookup results as deltas."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from zonetrail.operators.incremental import lookup_deltas
from zonetrail.operators.quality import LOADED, check_staged_records
from zonetrail.schemas import QUESTION_KEY, History
from zonetrail.sources.files import Location
from zonetrail.sources.scratch import materialize
from zonetrail.sources.store import HistoryStore


def load_validated_records(store: HistoryStore, staged_records: DataFrame) -> DataFrame:
    """Append the staged rows that pass validation, and write the rest to the store's ``quarantine``.

    Returns each distinct row with its outcome. Reloading the same rows adds no records, because
    validation detects that they are already stored.
    """
    checked = materialize(
        check_staged_records(staged_records, store.history()), "checked-records"
    )
    label = f"load-{uuid.uuid4().hex}"
    (store.root / f"quarantine.parquet/part={label}").publish(
        checked.filter(col("outcome") != LOADED)
    )
    store.append("dns_records", checked.filter(col("outcome") == LOADED), label)
    return checked


def store_deltas(results: DataFrame, history: History, folder: str) -> DataFrame:
    """Write every lookup to ``delta_log``, and the new and changed answers to ``delta_records``.

    Both tables are published together in ``folder``, which must not exist. The history is not modified.
    """
    deltas = materialize(lookup_deltas(results, history), "deltas")
    with Location(results.sparkSession, folder).drafting() as temp_path:
        deltas.drop("stored").write.parquet(f"{temp_path}/delta_log.parquet")
        answers = deltas.select(*QUESTION_KEY, explode("stored").alias("value"))
        answers.write.parquet(f"{temp_path}/delta_records.parquet")
    return deltas
