"""Domain embeddings in which domains on related infrastructure have high cosine similarity.

The method is iterated random projection (Chen et al., "Fast and Accurate Network Embeddings via Very
Sparse Random Projection", 2019). It only aggregates over edges, so it needs neither pairwise domain
comparisons nor a model that grows with the number of resources.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    getbit,
    greatest,
    lit,
    log2,
    sqrt,
    xxhash64,
)

from zonetrail.graphs.resources import Edges, resource_uses, with_resource_stats
from zonetrail.operators.registry import join_all_domains


def domain_embeddings(
    domains: DataFrame, records: DataFrame, dimensions: int = 32
) -> DataFrame:
    """Return ``name, n_shared, embedding`` for every domain, based on its ``n_shared`` shared resources.

    Each resource is initialized with a random unit vector. Each domain sums its resources' vectors, weighting
    rarer ones higher. Each resource then adds the mean of its domains' vectors, and the sums are recomputed,
    which captures domains linked only through a third domain. Embeddings are L2-normalized, so the dot
    product equals cosine similarity, except that a domain with no shared resources gets the zero vector.
    """
    dim_cols = [f"axis_{i}" for i in range(dimensions)]
    shared = with_resource_stats(
        resource_uses(domains, records), where=col("n_users") > 1
    )
    rarity_weight = (1 / log2("n_users")).alias("weight")
    edges = Edges(
        shared.select(
            "domain_id", xxhash64("resource").alias("resource"), rarity_weight
        )
    )
    initial = dict(zip(dim_cols, _random_unit_vector(col("resource"), dimensions)))
    weight = col("weight")

    first_pass = edges.rows.groupBy("domain_id").agg(
        *(F.sum(weight * initial[c]).alias(c) for c in dim_cols)
    )
    centroids = edges.to_resources(
        _normalize_vectors(first_pass, dim_cols), *(avg(c).alias(c) for c in dim_cols)
    )
    sums = (F.sum(weight * (initial[c] + col(c))).alias(c) for c in dim_cols)
    second_pass = _normalize_vectors(
        edges.to_domains(centroids, count("*").alias("n_shared"), *sums), dim_cols
    )

    embedding = array(*dim_cols).cast("array<float>").alias("embedding")
    return (
        join_all_domains(second_pass, domains)
        .fillna(0)
        .select("name", "n_shared", embedding)
    )


def _random_unit_vector(seed: Column, dimensions: int) -> list[Column]:
    """Return a unit vector whose signs come from the bits of the seed's hashes."""
    bits = (
        getbit(xxhash64(seed, lit(dim // 64)), lit(dim % 64))
        for dim in range(dimensions)
    )
    return [(bit - 0.5) * (2 / dimensions**0.5) for bit in bits]


def _normalize_vectors(vectors: DataFrame, dim_cols: list[str]) -> DataFrame:
    squared_norm = aggregate(array(*dim_cols), lit(0.0), lambda acc, x: acc + x * x)
    with_norm = vectors.withColumn("length", greatest(sqrt(squared_norm), lit(1e-12)))
    return with_norm.withColumns({c: col(c) / col("length") for c in dim_cols}).drop(
        "length"
    )
