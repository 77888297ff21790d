"""Convert legacy ARC crawls to deduplicated WARC files, and read WARC files.

Tasks stream files one record at a time. The first pass extracts each capture's digest, Spark selects
the canonical capture for each payload, and the second pass rewrites every file with duplicates as
revisit records. Payloads are never shuffled, and no file has to fit in memory.
"""

import gzip
import re
from collections.abc import Callable, Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    struct,
    to_timestamp,
    try_to_timestamp,
    unix_seconds,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonetrail.llm.archive_records import (
    CorruptArchiveError,
    convert_arc_records,
    open_input_stream,
    iter_warc_records,
    writing,
)
from zonetrail.sources.files import Location
from zonetrail.sources.scratch import materialize, temporary_table

CAPTURES_SCHEMA = """
    path string, record_id string, uri string, date string, http_head string, payload_digest string, payload_bytes long
"""
RECORDS_SCHEMA = """
    path string, record_type string, record_id string, uri string, date string, refers_to string,
    payload_digest string, payload_bytes long, http_head string, payload binary
"""
CONVERSIONS_SCHEMA = (
    "arc_file string, warc_file string, n_records long, n_revisits long, damage string"
)

# WARC header fields that map to the columns record_type through payload_digest.
WARC_HEADER_FIELDS = (
    "type",
    "record-id",
    "target-uri",
    "date",
    "refers-to",
    "payload-digest",
)

BYTES_PER_BATCH = 4 * 2**20
GZIP_LEVEL = 3


def convert_arc_to_warc(
    spark: SparkSession,
    source: str,
    output: str,
    min_revisit_bytes: int = 0,
    precedence: Column | None = None,
) -> DataFrame:
    """Write a ``.warc.gz`` file in the new folder ``output`` for each ``.arc`` or ``.arc.gz`` file under ``source``.

    The file header becomes a ``warcinfo`` record, HTTP and DNS captures become ``response`` records, and the
    rest ``resource`` records. Responses with an identical payload of at least ``min_revisit_bytes``, including
    empty payloads, are deduplicated: one is kept and the others become ``revisit`` records that reference it.
    The one kept has the highest ``precedence``, an expression over ``uri``, ``date`` and ``http_head``, and by
    default is the earliest. Nulls rank lowest, and ties, such as repeated captures, are broken by record id.

    Returns ``arc_file, warc_file, n_records, n_revisits, damage`` for each file, or no rows if there are no
    files. A corrupt file is converted up to its first malformed record, and ``damage`` holds the error message.
    A file that cannot be read or decompressed fails the job, since the error may be transient.
    """
    root = Location(spark, source).required().uri
    files, n_files = _list_files(spark, source, "*.{arc,arc.gz}")
    if precedence is None:
        precedence = -unix_seconds(to_timestamp("date"))

    def get_archive_name(path: str) -> str:
        return path.removeprefix(root).lstrip("/") or path.rpartition("/")[2]

    def read_captures(path: str) -> Iterator[tuple]:
        # Ignore corruption here, since the second pass hits the same error and reports it.
        with open_input_stream(path) as stream, suppress(CorruptArchiveError):
            for record in convert_arc_records(stream, get_archive_name(path)):
                if (
                    record.fields["WARC-Type"] == "response"
                    and len(record.payload) >= min_revisit_bytes
                ):
                    header_values = (
                        record.fields[f"WARC-{name}"]
                        for name in ("Record-ID", "Target-URI", "Date")
                    )
                    digest = record.fields["WARC-Payload-Digest"]
                    yield path, *header_values, record.http_head.decode(
                        "latin-1"
                    ), digest, len(record.payload)

    def convert_file(revisits: pa.Table) -> pa.Table:
        path = revisits["path"][0].as_py()
        originals = dict(
            zip(revisits["record_id"].to_pylist(), revisits["original"].to_pylist())
        )
        report = {"arc_file": get_archive_name(path), "n_records": 0, "n_revisits": 0}
        report["warc_file"] = (
            re.sub(r"\.arc\.gz$", "", get_archive_name(path)) + ".warc.gz"
        )
        with open_input_stream(path) as stream, writing(
            f"{temp_path}/{report['warc_file']}"
        ) as warc:
            try:
                for record in convert_arc_records(stream, get_archive_name(path)):
                    if original := originals.get(record.fields["WARC-Record-ID"]):
                        record = record.as_revisit(**original)
                        report["n_revisits"] += 1
                    # Write each record as its own gzip member so that readers can seek to any record.
                    warc.write(gzip.compress(record.encoded(), GZIP_LEVEL, mtime=0))
                    report["n_records"] += 1
            except CorruptArchiveError as error:
                report["damage"] = str(error)
        return pa.Table.from_pylist([report], report_schema)

    report_schema = to_arrow_schema(StructType.fromDDL(CONVERSIONS_SCHEMA))
    capture = struct(
        precedence.alias("precedence"),
        struct("record_id", "uri", "date").alias("record"),
    )
    captures = _flat_map_files(files, read_captures, CAPTURES_SCHEMA).select(
        "path", "payload_digest", capture.alias("capture")
    )
    with temporary_table(captures, "captures") as captures:
        payloads = captures.groupBy("payload_digest").agg(
            F.max("capture").alias("best"), count("*").alias("n")
        )
        originals = payloads.where("n > 1").select(
            "payload_digest", col("best.record").alias("original")
        )
        # Materialize both join sides so that AQE can split partitions skewed by a very common payload.
        with temporary_table(originals, "originals") as originals, Location(
            spark, output
        ).drafting() as temp_path:
            Location(spark, temp_path).make_folder()
            revisits = captures.join(originals, "payload_digest").select(
                "path", "capture.record.record_id", "original"
            )
            revisits = revisits.where(col("record_id") != col("original.record_id"))
            file_revisits = files.unionByName(
                revisits, allowMissingColumns=True
            ).repartition(2 * n_files + 1, "path")
            return materialize(
                file_revisits.groupBy("path").applyInArrow(
                    convert_file, CONVERSIONS_SCHEMA
                ),
                "conversions",
            )


def read_warc(
    spark: SparkSession, source: str, with_payloads: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``source`` into one row per record (see ``RECORDS_SCHEMA``).

    ``payload`` and ``payload_bytes`` describe the record's own payload, which is empty for a revisit. If
    ``with_payloads`` is false, the ``payload`` column is null. A corrupt file fails the job.
    """

    def read_records(path: str) -> Iterator[tuple]:
        with open_input_stream(path) as stream:
            for record in iter_warc_records(stream):
                header_values = (
                    record.fields.get(f"warc-{name}") for name in WARC_HEADER_FIELDS
                )
                payload = record.payload if with_payloads else None
                yield path, *header_values, len(
                    record.payload
                ), record.http_head.decode("latin-1"), payload

    records = _flat_map_files(
        _list_files(spark, source, "*.{warc,warc.gz}")[0], read_records, RECORDS_SCHEMA
    )
    return records.withColumn("date", try_to_timestamp("date"))


def _list_files(
    spark: SparkSession, folder: str, pattern: str
) -> tuple[DataFrame, int]:
    """Return the ``path`` of each matching file, with about one file per partition, and the file count."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    files = reader.load(Location(spark, folder).pattern).select("path")
    n_files = files.count()
    return files.repartitionByRange(max(n_files, 1), "path"), n_files


def _flat_map_files(
    files: DataFrame, read_rows: Callable[[str], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply ``read_rows`` to each file, passing the rows to Spark in Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for row in (
            row
            for batch in batches
            for path in batch["path"].to_pylist()
            for row in read_rows(path)
        ):
            rows.append(row)
            n_bytes += sum(
                len(value) for value in row if isinstance(value, str | bytes)
            )
            if n_bytes >= BYTES_PER_BATCH:
                yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return files.mapInArrow(read_partition, schema)
