"""The history store: four append-only Parquet tables under one root directory.

::

    <root>/runs.parquet/part=<label>/                        start and finish entries, merged on read
    <root>/domains.parquet/part=<label>/
    <root>/dns_records.parquet/part=<label>/run_id=<n>/
    <root>/resolution_log.parquet/part=<label>/run_id=<n>/

Each append atomically writes one labelled partition. Appends are idempotent: reusing a label is a
no-op, which makes restarts safe. A store supports one writer at a time and any number of readers.
Any directory of plain Parquet tables with these names can be read as a store.
"""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, monotonically_increasing_id
from pyspark.sql.types import LongType, StringType, StructField, StructType

from zonetrail.concurrency import run_concurrently
from zonetrail.schemas import HISTORY_TABLES, RUNS, History, conform_to_schema
from zonetrail.sources.files import Location
from zonetrail.sources.literals import literal_frame

FACT_TABLES = ("dns_records", "resolution_log")

# Runs ingested from a feed also store their delivery ID, so a replay maps to the same run.
LEDGER_SCHEMA = StructType([*RUNS.fields, StructField("delivery", LongType())])
_STORED_SCHEMAS = {**HISTORY_TABLES, "runs": LEDGER_SCHEMA}

# Rows imported from another collector's store also record their origin and original ID.
PROVENANCE_FIELDS = [
    StructField("origin", StringType()),
    StructField("source_id", LongType()),
]


class StoreError(ValueError):
    """Raised when the store's state does not allow the requested write."""


class HistoryStore:
    """Reads and appends to the history in ``root``. Tables that do not exist yet read as empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self._last_ids = self.root / "_last_ids"
        base_pointer = self.root / "_base"
        self.base = (
            HistoryStore(spark, base_pointer.read_text())
            if base_pointer.exists()
            else None
        )
        self._inherited: dict[tuple, DataFrame] = {}

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, base: str | None = None
    ) -> "HistoryStore":
        """Open a store for writing, creating any missing directories.

        With ``base``, the store extends the history in that directory without copying or modifying it:
        reads return the union of both, and appends go to ``root``. Do not append to the base afterwards.
        """
        store = cls(spark, root)
        if store._is_blank():
            store._last_ids.make_folder()
        store._require_writable()
        if base is not None:
            store._continue_from(cls(spark, base))
        for table in HISTORY_TABLES:
            store._folder(table).make_folder()
        return store

    @property
    def ledger(self) -> DataFrame:
        """The ``runs`` table with each run's delivery ID, if any."""
        return _merge_ledger_entries(self._read("runs"))

    @property
    def runs(self) -> DataFrame:
        """One row per collection run."""
        return self.ledger.drop("delivery")

    @property
    def opened_runs(self) -> DataFrame:
        """Raw ``runs`` rows before merging by ID, excluding finish entries written by this library."""
        entries = self._read("runs", StructField("part", StringType()))
        return entries.filter(
            ~col("part").startswith("finish-").eqNullSafe(True)
        ).select(*RUNS.fieldNames())

    @property
    def domains(self) -> DataFrame:
        """One row per domain name ever registered in the store."""
        return self._read("domains")

    @property
    def records(self) -> DataFrame:
        """``dns_records``: one row per lookup answer."""
        return self._read("dns_records")

    @property
    def log(self) -> DataFrame:
        """``resolution_log``: one row per lookup, including failures."""
        return self._read("resolution_log")

    def history(self) -> History:
        """Return a snapshot of all four tables. Later appends are not visible in it."""
        return History(self.runs, self.domains, self.records, self.log)

    def with_provenance(self, table: str) -> DataFrame:
        """Read a table's stored rows with ``origin`` and ``source_id``, which are null unless a row was imported."""
        return self._read(table, *PROVENANCE_FIELDS)

    def part(self, table: str, label: str) -> DataFrame:
        """Read the partition written by a single append."""
        return (self._folder(table) / f"part={label}").read(_STORED_SCHEMAS[table])

    def next_run_id(self) -> int:
        """Return the maximum run ID so far plus one."""
        return self._last_id("runs") + 1

    def start_run(self, at: datetime | None = None) -> int:
        """Start a run with the next run ID and return that ID."""
        run_id = self.next_run_id()
        self.start_runs({run_id: None}, at)
        return run_id

    def start_runs(
        self, delivery_by_run: Mapping[int, int | None], at: datetime | None = None
    ) -> None:
        """Start several runs at once. ``delivery_by_run`` maps each new run ID to its delivery ID."""
        at = at or datetime.now(UTC)
        self._enter(
            "start",
            [
                (run_id, at, None, delivery_id)
                for run_id, delivery_id in delivery_by_run.items()
            ],
        )

    def finish_runs(self, run_ids: Sequence[int], at: datetime | None = None) -> None:
        """Mark runs as finished. This must be their final write."""
        at = at or datetime.now(UTC)
        self._enter("finish", [(run_id, None, at, None) for run_id in run_ids])

    def append(self, table: str, df: DataFrame, label: str) -> int:
        """Append ``df`` as partition ``label`` unless it already exists, and return the number of rows added.

        If ``df`` has no ``id`` column, generate IDs greater than all existing ones. They are unique but not
        consecutive, so tasks can assign them independently.
        """
        self._require_writable()
        partition_dir = self._folder(table) / f"part={label}"
        if partition_dir.exists():
            return 0
        last_id = self._last_id(table)
        if "id" not in df.columns:
            df = df.withColumn("id", monotonically_increasing_id() + lit(last_id) + 1)
        write_metrics = Observation()
        schema = StructType(
            [
                *_STORED_SCHEMAS[table],
                *(field for field in PROVENANCE_FIELDS if field.name in df.columns),
            ]
        )
        df = conform_to_schema(df, schema).observe(
            write_metrics,
            count("*").alias("n_rows"),
            greatest(F.max("id"), lit(last_id)).alias("last_id"),
        )
        writer = df.write
        if table in FACT_TABLES:
            # Most jobs filter by run or record type. This layout enables partition pruning and row group skipping.
            writer = df.sortWithinPartitions("run_id", "record_type").write.partitionBy(
                "run_id"
            )
        with partition_dir.drafting() as staging_path:
            writer.parquet(staging_path)
            self._reserve_ids(table, write_metrics.get["last_id"])
        return write_metrics.get["n_rows"]

    def load(self, source: "HistoryStore") -> None:
        """Copy ``source`` into this empty store, preserving IDs and compacting each table's appends into one."""
        if not self._is_blank():
            raise StoreError(f"{self.root} is not empty")
        tables = {table: source.with_provenance(table) for table in FACT_TABLES}
        tables |= {
            "runs": _merge_ledger_entries(source.with_provenance("runs")),
            "domains": source.domains,
        }
        run_concurrently(
            self.spark, lambda table: self.append(table, tables[table], "load"), tables
        )

    def _is_blank(self) -> bool:
        return self.base is None and all(
            self._folder(table).is_empty() for table in HISTORY_TABLES
        )

    def _require_writable(self) -> None:
        # Adding a partition directory to an unpartitioned table would make Spark ignore its existing files.
        if not self._last_ids.exists():
            raise StoreError(
                f"{self.root} was not created as a store; continue it or load it into one"
            )

    def _continue_from(self, base: "HistoryStore") -> None:
        if base.root.uri in (store.root.uri for store in (self, self.base) if store):
            return
        if not self._is_blank():
            raise StoreError(
                f"{self.root} holds a history that does not continue {base.root}"
            )
        (self.root / "_base").write_text(base.root.uri)
        self.base = base

    def _enter(self, event: str, entries: list[tuple]) -> None:
        if entries:
            run_ids = [entry[0] for entry in entries]
            label = f"{event}-{min(run_ids)}-{max(run_ids)}"
            self.append(
                "runs", literal_frame(self.spark, entries, LEDGER_SCHEMA), label
            )

    def _folder(self, table: str) -> Location:
        return self.root / f"{table}.parquet"

    def _read(self, table: str, *extra_fields: StructField) -> DataFrame:
        schema = StructType([*_STORED_SCHEMAS[table], *extra_fields])
        table_dir = self._folder(table)
        cache_key = (table, *extra_fields)
        # The base store is immutable, so reuse its DataFrames to avoid listing the files again.
        if self.base and cache_key not in self._inherited:
            self._inherited[cache_key] = self.base._read(table, *extra_fields)
        if table_dir.is_empty():
            return (
                self._inherited[cache_key]
                if self.base
                else literal_frame(self.spark, [], schema)
            )
        df = table_dir.read(schema)
        return self._inherited[cache_key].union(df) if self.base else df

    def _last_id(self, table: str) -> int:
        # Each append records its maximum ID in a marker file name, so only the first has to scan the table.
        id_markers = (self._last_ids / table).children()
        if id_markers:
            return max(map(int, id_markers))
        if not self._folder(table).is_empty():
            return self._read(table).agg(F.max("id")).first()[0] or 0
        return self.base._last_id(table) if self.base else 0

    def _reserve_ids(self, table: str, last_id: int) -> None:
        marker = self._last_ids / f"{table}/{last_id}"
        if not marker.exists():
            marker.write_text("")


def _merge_ledger_entries(entries: DataFrame) -> DataFrame:
    """Merge start and finish entries into one row per run."""
    return entries.groupBy("id").agg(
        *(F.max(name).alias(name) for name in entries.drop("id").columns)
    )
