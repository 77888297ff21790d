"""Column-level data profiling."""

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, unix_micros, when

from zonetrail.functions.bitmaps import bit_mask, block_index
from zonetrail.sources.literals import literal_frame

NUMBER_TYPES = ("int", "bigint", "timestamp")


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column of the given tables: position, data type, and exact row, null and distinct counts."""
    columns = [
        (table_name, column_name, ordinal, data_type)
        for table_name, table in tables.items()
        for ordinal, (column_name, data_type) in enumerate(table.dtypes, start=1)
    ]
    # Scan each table's string and numeric columns separately, so that no task holds the values of both.
    string_cols = defaultdict(list)
    numeric_cols = defaultdict(list)
    for index, (table_name, column_name, _, data_type) in enumerate(columns):
        cols = numeric_cols if data_type in NUMBER_TYPES else string_cols
        cols[table_name].append(
            _cast_to_string_or_long(column_name, data_type).alias(str(index))
        )
    # Ids are dense, so bitmaps reduce their shuffle size by up to 64x. Each distinct string gets a one-bit bitmap.
    cell = col("cell")
    encodings = [
        (numeric_cols, block_index(cell), bit_mask(cell)),
        (string_cols, cell, when(cell.isNotNull(), 1)),
    ]
    counts = (
        reduce(
            DataFrame.union,
            [_words(tables, cols, key, mask) for cols, key, mask in encodings if cols],
        )
        .groupBy("column")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(when(col("word").isNull(), col("n_rows"))).alias("n_nulls"),
            F.sum(bit_count("word")).alias("n_distinct"),
        )
    )
    column_metadata = literal_frame(
        counts.sparkSession,
        [(index, *column) for index, column in enumerate(columns)],
        "column int, table_name string, column_name string, ordinal int, data_type string",
    )
    return column_metadata.join(counts, "column", "left").drop("column").fillna(0)


def _words(
    tables: Mapping[str, DataFrame],
    cols: Mapping[str, list[Column]],
    key: Column,
    mask: Column,
) -> DataFrame:
    """Return ``column, n_rows, word``: the row count and bitmap word for each column and ``key``.

    ``cols`` maps table names to the columns to scan, each aliased to its numeric index.
    """
    scans = [
        tables[name].select(columns).unpivot([], None, "column", "cell")
        for name, columns in cols.items()
    ]
    by_key = reduce(DataFrame.union, scans).groupBy(
        col("column").cast("int").alias("column"), key.alias("key")
    )
    return by_key.agg(count("*").alias("n_rows"), bit_or(mask).alias("word")).drop(
        "key"
    )


def _cast_to_string_or_long(name: str, data_type: str) -> Column:
    """Cast integer columns to long, timestamps to epoch microseconds, and all other types to string."""
    if data_type == "timestamp":
        return unix_micros(name)
    return col(name).cast("long" if data_type in NUMBER_TYPES else "string")
