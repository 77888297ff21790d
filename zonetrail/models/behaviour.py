"""Numeric features derived from a domain's name, records and lookups.

The features are rates and logarithms rather than totals, so a model trained on a short period
of history also applies to a longer one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    length,
    lit,
    log1p,
    regexp_count,
    row_number,
    sqrt,
    when,
)

from zonetrail.functions import statuses
from zonetrail.functions.rdata import STANDARD_TYPES
from zonetrail.operators.registry import domain_names

# Exponential decay for the recent failure rate: the weight of each of a domain's runs relative to the next one.
RECENCY_DECAY = 0.7


def build_behaviour_features(
    domains: DataFrame, log: DataFrame, records: DataFrame
) -> DataFrame:
    """Return ``domain_id, name`` and non-null feature columns for every domain."""
    name = col("name")
    lexical_features = {
        "name_length": log1p(length(name)),
        "name_digits": log1p(regexp_count(name, lit("[0-9]"))),
        "name_labels": log1p(regexp_count(name, lit(r"\."))),
        "name_has_hyphen": name.contains("-").cast("double"),
    }
    return (
        domain_names(domains)
        .withColumns(lexical_features)
        .join(_record_features(records), "domain_id", "left")
        .join(_reliability_features(log), "domain_id", "left")
        .fillna(0.0)
    )


def feature_names(features_df: DataFrame) -> list[str]:
    """Return the feature column names of a :func:`build_behaviour_features` result."""
    return features_df.drop("domain_id", "name").columns


def log_ttl(ttl: Column | str) -> Column:
    """Log-transform a TTL, treating negative and null values as zero."""
    return log1p(greatest(ttl, lit(0)))


def _record_features(records: DataFrame) -> DataFrame:
    per_value = records.groupBy("domain_id", "record_type", "value").agg(
        count("*").alias("n_rows"), F.max("ttl").alias("ttl")
    )
    ttl = when(col("ttl").isNotNull(), log_ttl("ttl"))
    return per_value.groupBy("domain_id").agg(
        *(
            log1p(count_if(col("record_type") == rtype)).alias(f"{rtype}_values")
            for rtype in STANDARD_TYPES
        ),
        lit(1.0).alias("has_records"),
        avg(ttl).alias("usual_ttl"),
        F.max(ttl).alias("longest_ttl"),
        avg((col("n_rows") == 1).cast("double")).alias("one_off_values"),
    )


def _reliability_features(log: DataFrame) -> DataFrame:
    outcomes = {
        "nxdomain": col("status") == statuses.NXDOMAIN,
        "noanswer": col("status") == statuses.NOANSWER,
        "failure": ~statuses.is_conclusive(),
    }
    per_run = log.groupBy("domain_id", "run_id").agg(
        count("*").alias("n_lookups"),
        *(count_if(condition).alias(name) for name, condition in outcomes.items()),
    )
    recency_rank = row_number().over(
        Window.partitionBy("domain_id").orderBy(desc("run_id"))
    )
    weight = col("weight")
    # The square root stops the few domains that always fail from shrinking the fitted coefficient for all the others.
    recent_failures = sqrt(
        F.sum(weight * col("failure")) / F.sum(weight * col("n_lookups"))
    )
    return (
        per_run.withColumn("weight", F.pow(RECENCY_DECAY, recency_rank))
        .groupBy("domain_id")
        .agg(
            *(
                (F.sum(name) / F.sum("n_lookups")).alias(f"{name}_rate")
                for name in outcomes
            ),
            recent_failures.alias("recent_failures"),
        )
    )
