"""Small DataFrames built from literal values, such as ledger entries and job summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType


def literal_frame(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a single-partition DataFrame from ``rows``. Unlike ``createDataFrame``, this starts no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    structs = [struct(*map(lit, row)).cast(schema) for row in rows]
    df = spark.range(0, 1, 1, 1).select(inline(array(*structs).cast(ArrayType(schema))))
    return df if rows else df.limit(0)
