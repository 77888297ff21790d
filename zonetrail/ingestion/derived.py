"""Incrementally maintained tables derived from ``dns_records``. Unchanged runs are not reprocessed.

Each function creates its table in ``folder`` on first use and returns the refreshed table.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from zonetrail.operators import parsing, sketches, state
from zonetrail.sources.files import MAX_OPEN_FILES, Location
from zonetrail.sources.upserts import UpsertTable

RECORDS_PER_TASK = 500_000


def refresh_silver(records: DataFrame, folder: str) -> DataFrame:
    """Refresh the table of parsed records, partitioned by run. Only runs with new rows are read in full."""
    table = Location(records.sparkSession, folder)
    schema = parsing.parse_records(records).schema
    parts = table.children()
    unparsed = records
    row_counts = _count_rows_by_run(records)
    if parts:
        parsed = table.read(schema)
        row_counts = dict(row_counts.items() - _count_rows_by_run(parsed).items())
        in_changed_run = col("run_id").isin(sorted(row_counts))
        unparsed = records.filter(in_changed_run).join(
            parsed.filter(in_changed_run), "id", "left_anti"
        )
    if len(row_counts) > MAX_OPEN_FILES:
        # A task writing this many runs would sort its whole input, so range-partition to give each a few adjacent runs.
        unparsed = unparsed.repartitionByRange(
            sum(row_counts.values()) // RECORDS_PER_TASK + 1, "run_id", "id"
        )
    (table / f"part={len(parts)}").publish(
        parsing.parse_records(unparsed), partition_by=["run_id"]
    )
    return table.read(schema)


def refresh_sightings(records: DataFrame, folder: str) -> DataFrame:
    """Refresh the first and last sighting of each value by merging in new or changed runs."""
    table = UpsertTable(
        records.sparkSession,
        folder,
        state.SIGHTING_KEY,
        state.sightings(records).schema,
    )
    with _track_changed_runs(records, folder) as run_ids:
        if not table.has(0):
            table.upsert(state.sightings(_of_runs(records, run_ids[:-1])))
            run_ids = run_ids[-1:]
        if run_ids:
            table.upsert(
                state.merge_sightings(table.read(), _of_runs(records, run_ids))
            )
    return state.first_and_last_seen(table.read())


def refresh_value_sketches(records: DataFrame, folder: str) -> DataFrame:
    """Upsert one sketch per run and record type for new or changed runs."""
    schema = sketches.value_sketches(records).schema
    table = UpsertTable(records.sparkSession, folder, ["run_id", "record_type"], schema)
    with _track_changed_runs(records, folder) as run_ids:
        if run_ids:
            table.upsert(sketches.value_sketches(_of_runs(records, run_ids)))
    return table.read()


def refresh_known_values(records: DataFrame, folder: str) -> DataFrame:
    """Refresh the history's distinct ``domain_id, record_type, value`` rows from new or changed runs."""
    key = state.RECORD_KEY
    table = UpsertTable(records.sparkSession, folder, key, records.select(*key).schema)
    with _track_changed_runs(records, folder) as run_ids:
        if run_ids:
            values = _of_runs(records, run_ids).select(*key).distinct()
            table.upsert(values.join(table.all_versions(), key, "left_anti"))
    return table.all_versions()


@contextmanager
def _track_changed_runs(records: DataFrame, folder: str) -> Iterator[list[int]]:
    """Yield the ids of all runs with new rows since this folder's last checkpoint, and checkpoint on success.

    The history is append-only, so row counts are enough to detect changes, and counting reads only ``run_id``.
    """
    checkpoints = Location(records.sparkSession, folder) / "run_sizes"
    n_checkpoints = len(checkpoints.children())
    previous_counts = (
        json.loads((checkpoints / str(n_checkpoints - 1)).read_text())
        if n_checkpoints
        else {}
    )
    row_counts = _count_rows_by_run(records)
    changed_ids = sorted(
        run_id
        for run_id, count in row_counts.items()
        if previous_counts.get(str(run_id)) != count
    )
    yield changed_ids
    if changed_ids:
        with (checkpoints / str(n_checkpoints)).drafting() as temp_path:
            Location(records.sparkSession, temp_path).write_text(json.dumps(row_counts))


def _of_runs(records: DataFrame, run_ids: list[int]) -> DataFrame:
    return records.filter(col("run_id").isin(run_ids))


def _count_rows_by_run(records: DataFrame) -> dict[int, int]:
    return dict(records.groupBy("run_id").count().collect())
