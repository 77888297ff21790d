"""Schemas and join keys for the DNS history tables and their inputs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_LONG = LongType()
_INT = IntegerType()
_TEXT = StringType()
_TIME = TimestampType()


def _struct_type(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


RUNS = _struct_type(id=_LONG, started_at=_TIME, finished_at=_TIME)
DOMAINS = _struct_type(id=_LONG, name=_TEXT, created_at=_TIME)
DNS_RECORDS = _struct_type(
    id=_LONG,
    run_id=_LONG,
    domain_id=_LONG,
    record_type=_TEXT,
    value=_TEXT,
    ttl=_INT,
    collected_at=_TIME,
)
RESOLUTION_LOG = _struct_type(
    id=_LONG,
    run_id=_LONG,
    domain_id=_LONG,
    record_type=_TEXT,
    status=_TEXT,
    resolved_at=_TIME,
)

HISTORY_TABLES = {
    "runs": RUNS,
    "domains": DOMAINS,
    "dns_records": DNS_RECORDS,
    "resolution_log": RESOLUTION_LOG,
}

ANSWER_RECORDS = ArrayType(_struct_type(value=_TEXT, ttl=_INT))

# Lookup results with run and domain IDs assigned. Both fact tables are written from these rows.
STAGED_RESULTS = _struct_type(
    run_id=_LONG,
    domain_id=_LONG,
    record_type=_TEXT,
    status=_TEXT,
    rcode=_TEXT,
    records=ANSWER_RECORDS,
    resolved_at=_TIME,
)

INPUT_TABLES = {
    "targets": _struct_type(domain=_TEXT),
    "record_types": _struct_type(entry_no=_LONG, record_type=_TEXT),
    "responses": _struct_type(
        response_id=_LONG,
        name=_TEXT,
        record_type=_TEXT,
        attempt=_INT,
        rcode=_TEXT,
        answers=ArrayType(_TEXT),
        ttl=_INT,
        resolver=_TEXT,
        elapsed_ms=_INT,
        resolved_at=_TIME,
    ),
    "lookup_results": _struct_type(
        result_id=_LONG,
        batch_id=_LONG,
        name=_TEXT,
        record_type=_TEXT,
        status=_TEXT,
        records=ANSWER_RECORDS,
        resolved_at=_TIME,
    ),
    "staged_records": DNS_RECORDS,
    "domain_labels": _struct_type(domain_id=_LONG, malicious=_INT, labelled_at=_TIME),
    "pages": _struct_type(url=_TEXT),
}

# QUESTION_KEY identifies a DNS query. Once the name has a domain ID, SERIES_KEY identifies that query's
# time series, and LOOKUP_KEY identifies the single lookup that each run adds to it.
QUESTION_KEY = ["name", "record_type"]
SERIES_KEY = ["domain_id", "record_type"]
LOOKUP_KEY = ["domain_id", "record_type", "run_id"]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types. Raise if a column is missing."""
    return df.selectExpr(
        *(f"CAST({field.name} AS {field.dataType.simpleString()})" for field in schema)
    )


@dataclass(frozen=True)
class History:
    """A snapshot of the four history tables as of read time."""

    runs: DataFrame
    domains: DataFrame
    records: DataFrame
    log: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by stored table name."""
        return dict(
            zip(HISTORY_TABLES, (self.runs, self.domains, self.records, self.log))
        )

    def create_views(self, prefix: str = "") -> None:
        """Register the tables as temporary views for ``spark.sql``."""
        for name, df in self.by_name().items():
            df.createOrReplaceTempView(prefix + name)
