"""Data quality checks for unique, foreign key and not-null constraints, which Parquet does not enforce."""

from collections.abc import Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from zonetrail.functions.statuses import OK, STATUSES
from zonetrail.operators.profiles import describe_tables
from zonetrail.operators.skew import HotKeys, salted_join
from zonetrail.schemas import DNS_RECORDS, LOOKUP_KEY, History
from zonetrail.sources.scratch import materialize

REQUIRED_COLUMNS = {
    "runs": ["id"],
    "domains": ["id", "name"],
    "dns_records": ["id", *LOOKUP_KEY, "value"],
    "resolution_log": ["id", *LOOKUP_KEY, "status"],
    "staged_records": ["id", *LOOKUP_KEY, "value"],
}

LOADED = "loaded"


def integrity_audit(
    history: History, staged_records: DataFrame | None = None
) -> DataFrame:
    """Return ``table_name, check_name, violations`` for every check, including those that pass.

    A row is counted in every check it violates. Staged records are also audited if provided.
    """
    tables = history.by_name()
    if staged_records is not None:
        tables["staged_records"] = staged_records
    return _key_checks(tables).union(_lookup_checks(tables))


def _key_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    keys = {name: table.select("id") for name, table in tables.items()}
    keys["domains"] = tables["domains"].select("id", "name")
    violations = {
        "null_": col("n_nulls"),
        "unique_": col("n_rows") - col("n_nulls") - col("n_distinct"),
    }
    checks = [
        struct(
            concat(lit(prefix), "column_name").alias("check_name"),
            count.alias("violations"),
        )
        for prefix, count in violations.items()
    ]
    return describe_tables(keys).select("table_name", inline(array(*checks)))


def _lookup_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check the fact tables for required columns, referential integrity and consistency between log and records."""
    facts = {name: table for name, table in tables.items() if "run_id" in table.columns}
    checks = {
        ("resolution_log", "unknown_status"): col("n_unknown"),
        ("resolution_log", "ok_without_records"): when(
            col("n_dns_records") == 0, col("n_ok")
        ),
        ("dns_records", "records_without_ok"): when(
            col("n_ok") == 0, col("n_dns_records")
        ),
    }
    for name in facts:
        checks |= {
            (name, f"null_{key}"): when(col(key).isNull(), col(f"n_{name}"))
            for key in LOOKUP_KEY
        }
        checks[name, f"null_{REQUIRED_COLUMNS[name][-1]}"] = col(f"n_blank_{name}")
    lookups = _count_rows_per_lookup(facts)
    for entity, parent_table in {
        "run": tables["runs"],
        "domain": tables["domains"],
    }.items():
        lookups = lookups.join(
            _distinct_parent_ids(parent_table, entity), f"{entity}_id", "left"
        )
        is_orphan = col(f"{entity}_id").isNotNull() & col(f"known_{entity}").isNull()
        checks |= {
            (name, f"orphan_{entity}_id"): when(is_orphan, col(f"n_{name}"))
            for name in facts
        }
    return _sum_violations(lookups, checks)


def _count_rows_per_lookup(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows, null values or statuses, and ok and unknown statuses per lookup, in one shuffle."""
    is_missing = {
        name: (col("source") == name) & col(REQUIRED_COLUMNS[name][-1]).isNull()
        for name in facts
    }
    tagged = [table.withColumn("source", lit(name)) for name, table in facts.items()]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)
        .groupBy(*LOOKUP_KEY)
        .agg(
            *(count_if(col("source") == name).alias(f"n_{name}") for name in facts),
            *(count_if(is_missing[name]).alias(f"n_blank_{name}") for name in facts),
            count_if(col("status") == OK).alias("n_ok"),
            count_if(~col("status").isin(*STATUSES)).alias("n_unknown"),
        )
    )


def _sum_violations(
    df: DataFrame, checks: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Sum violations over ``df``, returning one row per table and check name."""
    totals = [
        struct(lit(table_name), lit(check_name), coalesce(F.sum(violations), lit(0)))
        for (table_name, check_name), violations in checks.items()
    ]
    check_results = df.agg(array(*totals).alias("totals")).select(inline("totals"))
    return check_results.toDF("table_name", "check_name", "violations")


def _distinct_parent_ids(parent_table: DataFrame, entity: str) -> DataFrame:
    """Return ``<entity>_id, known_<entity>``, deduplicated because the store being checked may have duplicate ids."""
    return parent_table.select(
        col("id").alias(f"{entity}_id"), lit(True).alias(f"known_{entity}")
    ).distinct()


def check_staged_records(staged_records: DataFrame, history: History) -> DataFrame:
    """Deduplicate and validate staged rows, adding ``n_copies`` and the ``outcome`` that loading each would have.

    The outcome is the first match among ``missing_value``, ``unknown_run``, ``unknown_domain``,
    ``already_stored``, ``id_conflict`` and ``loaded``. Otherwise valid rows that share an id all conflict.
    """
    columns = DNS_RECORDS.fieldNames()
    is_incomplete = reduce(
        or_, (col(name).isNull() for name in REQUIRED_COLUMNS["staged_records"])
    )
    validation_error = (
        when(is_incomplete, "missing_value")
        .when(col("known_run").isNull(), "unknown_run")
        .when(col("known_domain").isNull(), "unknown_domain")
    )
    deduplicated = staged_records.groupBy(*columns).agg(F.count("*").alias("n_copies"))
    validated = (
        HotKeys(staged_records, ["domain_id"])
        .join(
            deduplicated,
            _distinct_parent_ids(history.domains, "domain"),
            spread_by=columns,
            how="left",
        )
        .join(_distinct_parent_ids(history.runs, "run"), "run_id", "left")
        .select(*columns, "n_copies", validation_error.alias("fault"))
    )
    validated = materialize(validated, "screened-records")

    id_counts = (
        validated.filter(col("fault").isNull())
        .groupBy("id")
        .agg(F.count("*").alias("n_claims"))
    )
    existing = history.records.join(id_counts, "id", "left_semi").select(
        "id", struct(*columns).alias("stored")
    )
    outcome = (
        when(col("fault").isNotNull(), col("fault"))
        .when(col("stored").eqNullSafe(struct(*columns)), "already_stored")
        .when(col("stored").isNotNull() | (col("n_claims") > 1), "id_conflict")
        .otherwise(LOADED)
    )
    joined = salted_join(
        validated,
        id_counts.join(existing, "id", "left"),
        ["id"],
        spread_by=columns,
        how="left",
    )
    return joined.select(*columns, "n_copies", outcome.alias("outcome"))
