"""Readers for collection inputs: target lists, record types and other input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from zonetrail.schemas import INPUT_TABLES, conform_to_schema
from zonetrail.sources.files import Location

TARGET_FORMATS = ("parquet", "csv", "json", "text")

# Use RFC 4180 quoting and preserve whitespace so that entries round-trip unchanged.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# DNS type codes are 16 bits, which bounds the number of distinct record types.
MAX_RECORD_TYPES = 2**16


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def require_columns(df: DataFrame, columns: list[str], source: str) -> None:
    """Raise :class:`MissingColumnError` if ``df`` is missing any of ``columns``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnError(f"{source} has no column {', '.join(missing)}")


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, cast to its declared schema. Raise on a missing path or column."""
    location = Location(spark, f"{data_dir}/{table_name}.parquet").required()
    df = location.read()
    schema = INPUT_TABLES[table_name]
    require_columns(df, schema.fieldNames(), location.uri)
    return conform_to_schema(df, schema)


def read_record_types(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the distinct types in the ``record_types`` table, ordered by first occurrence."""
    record_types = read_input(spark, data_dir, "record_types")
    distinct_types = record_types.groupBy("record_type").agg(
        F.min("entry_no").alias("entry_no")
    )
    rows = distinct_types.orderBy("entry_no").take(MAX_RECORD_TYPES + 1)
    if len(rows) > MAX_RECORD_TYPES:
        raise ValueError(f"{data_dir} lists more than {MAX_RECORD_TYPES} record types")
    return [row.record_type for row in rows]


def read_targets(
    spark: SparkSession, path: str, file_format: str = "parquet", column: str = "domain"
) -> DataFrame:
    """Read a target list into a single ``domain`` column, without normalizing the entries.

    CSV files have a header, JSON files one object per line, and text files one entry per line.
    Raise on a missing path or column, since an empty run would hide the mistake.
    """
    _require_target_format(file_format)
    path = Location(spark, path).required().pattern
    schema = StructType().add(column, StringType())
    if file_format == "text":
        targets = spark.read.schema(schema).text(path)
    elif file_format == "json":
        targets = spark.read.schema(schema).json(path, mode="FAILFAST")
        # JSON has no header. Any non-null value proves the field exists; otherwise infer the schema to check.
        if targets.dropna().isEmpty() and not targets.isEmpty():
            require_columns(spark.read.json(path), [column], path)
    elif file_format == "csv":
        header_df = spark.read.options(**CSV_OPTIONS).csv(path)
        require_columns(header_df, [column], path)
        targets = (
            spark.read.schema(header_df.schema)
            .options(**CSV_OPTIONS)
            .csv(path, enforceSchema=False)
        )
    else:
        require_columns(spark.read.parquet(path), [column], path)
        targets = spark.read.schema(schema).parquet(path)
    return targets.select(targets[column].alias("domain"))


def write_targets(targets: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write a target list for :func:`read_targets`. CSV and text do not support entries containing newlines."""
    _require_target_format(file_format)
    options = {**CSV_OPTIONS, "quoteAll": "true"} if file_format == "csv" else {}
    targets.select("domain").write.format(file_format).options(**options).save(path)


def _require_target_format(file_format: str) -> None:
    if file_format not in TARGET_FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}; expected one of {', '.join(TARGET_FORMATS)}"
        )
