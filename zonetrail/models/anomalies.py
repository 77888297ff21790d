"""Unsupervised anomaly detection that compares each domain's behaviour with that of all domains."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, covar_pop, lit, log1p

from zonetrail.models.behaviour import log_ttl
from zonetrail.operators.features import count_distinct_values
from zonetrail.operators.registry import with_domain_names
from zonetrail.operators.reports import lookup_success
from zonetrail.sources.scratch import materialize

# Principal components whose variance is below this fraction of the largest are dropped as numerical noise.
RANK_TOLERANCE = 1e-12


def anomaly_scores(domains: DataFrame, log: DataFrame, records: DataFrame) -> DataFrame:
    """Return ``name, score`` (squared Mahalanobis distance from the mean) for domains with a TTL and a lookup.

    The features are the distinct counts of addresses, nameservers and mail hosts, the mean TTL, and the
    lookup failure rate. Constant or collinear features are handled as with a pseudo-inverse.
    """
    features = {
        "addresses": log1p("n_a"),
        "nameservers": log1p("n_ns"),
        "mail_hosts": log1p("n_mx"),
        "ttl": log_ttl("avg_ttl"),
        "failures": col("failures") / col("attempts"),
    }
    domain_stats = (
        count_distinct_values(records)
        .dropna(subset="avg_ttl")
        .join(lookup_success(log), "domain_id")
    )
    features_df = domain_stats.select(
        "domain_id", *(feature.alias(name) for name, feature in features.items())
    )
    features_df = materialize(with_domain_names(features_df, domains), "behaviour")

    means, covariance = _mean_and_covariance(features_df, list(features))
    variances, components = np.linalg.eigh(covariance)
    score = lit(0.0)
    for variance, component in zip(variances.tolist(), components.T.tolist()):
        if variance > RANK_TOLERANCE * variances.max():
            projection = sum(
                (col(name) - mean) * weight
                for name, mean, weight in zip(features, means, component)
            )
            score += projection**2 / variance
    return features_df.select("name", score.alias("score"))


def _mean_and_covariance(
    df: DataFrame, columns: list[str]
) -> tuple[list[float], np.ndarray]:
    """Return the means and population covariance matrix of the columns, or zeros for empty input."""
    covariances = (
        covar_pop(*pair) for pair in combinations_with_replacement(columns, 2)
    )
    stats = [value or 0.0 for value in df.agg(*map(avg, columns), *covariances).first()]
    upper = np.zeros((len(columns), len(columns)))
    upper[np.triu_indices(len(columns))] = stats[len(columns) :]
    return stats[: len(columns)], upper + np.triu(upper, 1).T
