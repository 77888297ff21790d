"""The five lookup statuses and their mapping from resolver replies."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    coalesce,
    col,
    sort_array,
    struct,
    transform,
    when,
)

from zonetrail.schemas import ANSWER_RECORDS

OK = "ok"
NOANSWER = "noanswer"
NXDOMAIN = "nxdomain"
TIMEOUT = "timeout"
ERROR = "error"
STATUSES = (OK, NOANSWER, NXDOMAIN, TIMEOUT, ERROR)

# Response codes that map to a dedicated status. TIMEOUT means no reply was received.
RCODE_NOERROR = "NOERROR"
RCODE_NXDOMAIN = "NXDOMAIN"
RCODE_TIMEOUT = "TIMEOUT"


def is_failure(status_col: str = "status") -> Column:
    """Check whether a lookup failed. Having no records of the requested type is not a failure."""
    return ~col(status_col).isin(OK, NOANSWER)


def is_conclusive(status_col: str = "status") -> Column:
    """Check whether a lookup has a definitive result. Timeouts, errors and unknown statuses do not."""
    return col(status_col).isin(OK, NOANSWER, NXDOMAIN)


def reply_status(rcode: Column, answers: Column) -> Column:
    """Map a reply to a status. Response codes must match exactly; unknown or null codes are errors."""
    has_answer = array_min(answers).isNotNull()
    return (
        when(rcode == RCODE_NOERROR, when(has_answer, OK).otherwise(NOANSWER))
        .when(rcode == RCODE_NXDOMAIN, NXDOMAIN)
        .when(rcode == RCODE_TIMEOUT, TIMEOUT)
        .otherwise(ERROR)
    )


def reply_records(status: Column, answers: Column, ttl: Column) -> Column:
    """Pair each answer with the answer set's TTL. Return an empty array unless the status is ``ok``."""
    records = transform(
        array_compact(answers),
        lambda answer: struct(answer.alias("value"), ttl.alias("ttl")),
    )
    return when(status == OK, records).otherwise(array().cast(ANSWER_RECORDS))


def record_values(records_col: str = "records") -> Column:
    """Return the sorted, distinct, non-null values in a record array. A null array is treated as empty."""
    values = array_distinct(array_compact(col(records_col)["value"]))
    return coalesce(sort_array(values), array().cast("array<string>"))
