"""Helpers for building small test tables and comparing results."""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonetrail import History
from zonetrail.schemas import HISTORY_TABLES, INPUT_TABLES

SCHEMAS = HISTORY_TABLES | INPUT_TABLES
START = datetime(2025, 3, 10, tzinfo=UTC)


def at_minute(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def create_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    row_dicts = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame, where ``schema`` is either a known table name or a DDL string."""
    struct = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(create_arrow_table(struct, rows), struct)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def build_history_rows(lookups: Iterable[tuple]) -> dict[str, list[tuple]]:
    """Build rows for the four history tables from ``(run_id, name, record_type, status, answers)`` lookups.

    Runs are one day apart. Each answer is either a value (with a default TTL of 300) or a ``(value, ttl)`` pair.
    """
    domain_ids, log, records = {}, [], []
    for run_id, name, record_type, status, answers in lookups:
        key = (run_id, domain_ids.setdefault(name, len(domain_ids) + 1), record_type)
        log.append((len(log) + 1, *key, status, at_minute(run_id * 1440)))
        for answer in answers:
            value, ttl = (answer, 300) if isinstance(answer, str) else answer
            records.append(
                (len(records) + 1, *key, value, ttl, at_minute(run_id * 1440))
            )
    return {
        "runs": [
            (run_id, at_minute(run_id * 1440), at_minute(run_id * 1440 + 1))
            for run_id in {row[1] for row in log}
        ],
        "domains": [(domain_id, name, START) for name, domain_id in domain_ids.items()],
        "dns_records": records,
        "resolution_log": log,
    }


def build_history(spark: SparkSession, lookups: Iterable[tuple]) -> History:
    return History(
        *(
            create_df(spark, name, rows)
            for name, rows in build_history_rows(lookups).items()
        )
    )


def _normalize_value(value):
    if isinstance(value, float):
        # Exact halves are common, so add a small offset to move them off the rounding boundary.
        return round(value + 1.234e-12, 9)
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows in order as nested tuples with UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        _normalize_value(row)
        for row in table.select(list(columns or table.column_names)).to_pylist()
    ]


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the result contains exactly the expected rows, ignoring order."""
    actual_counts = Counter(collect_rows(result))
    expected_counts = Counter(_normalize_value(list(row)) for row in expected)
    assert {
        "unexpected": actual_counts - expected_counts,
        "missing": expected_counts - actual_counts,
    } == {"unexpected": {}, "missing": {}}


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: DataFrame | pa.Table, sql: str, folder: str | Path
) -> None:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, folder)
    assert table.column_names == expected.column_names
    assert_rows(table, collect_rows(expected))


def get_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def collect_task_metrics(
    spark: SparkSession, folder: Path, action: Callable[[], object]
) -> list[dict]:
    """Run ``action`` and return its per-task metrics. Creates ``folder`` to store the Spark event log."""
    folder.mkdir()
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_text().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]
