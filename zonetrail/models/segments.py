"""Unsupervised clustering of domains by their DNS records into segments such as parked, hosted or rotating."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, count, lit, log1p, sqrt, var_pop

from zonetrail.functions.rdata import STANDARD_TYPES
from zonetrail.operators.features import count_column, count_distinct_values
from zonetrail.operators.registry import with_domain_names
from zonetrail.sources.scratch import materialize_with_metric

PROFILE_COLUMNS = [count_column(record_type) for record_type in STANDARD_TYPES]


def profile_segments(
    domains: DataFrame,
    records: DataFrame,
    n_segments: int = 8,
    max_unexplained: float = 0.4,
    seeds: Sequence[int] = range(8),
) -> DataFrame:
    """Run k-means and return ``name, segment, segment_size, distance`` for every domain with records.

    A profile is the ``log1p`` of the distinct value count for each standard record type, and ``distance``
    is the Euclidean distance to the segment centroid. K-means can converge to a local minimum, so more seeds are
    tried while the unexplained fraction of variance exceeds ``max_unexplained``, and the best model is kept.
    """
    counts = with_domain_names(count_distinct_values(records), domains)
    profiles = counts.select(
        "name", *(log1p(name).alias(name) for name in PROFILE_COLUMNS)
    )
    profiles, total_sum_squares = materialize_with_metric(
        profiles, "profiles", sum(map(var_pop, PROFILE_COLUMNS)) * count("*")
    )

    assignments = profiles.withColumn("segment", lit(0))
    if total_sum_squares:
        vectors = VectorAssembler(
            inputCols=PROFILE_COLUMNS, outputCol="features"
        ).transform(profiles)
        models = []
        for seed in seeds:
            models.append(
                KMeans(k=n_segments, seed=seed, predictionCol="segment").fit(vectors)
            )
            if models[-1].summary.trainingCost <= max_unexplained * total_sum_squares:
                break
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(vectors)

    centroids = assignments.groupBy("segment").agg(
        count("*").alias("segment_size"),
        *(avg(name).alias(f"mean_{name}") for name in PROFILE_COLUMNS),
    )
    distance = sqrt(
        sum((col(name) - col(f"mean_{name}")) ** 2 for name in PROFILE_COLUMNS)
    )
    # Safe to broadcast: there are at most n_segments centroids.
    return assignments.join(broadcast(centroids), "segment").select(
        "name", "segment", "segment_size", distance.alias("distance")
    )
