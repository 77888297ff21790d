"""Similarity search over domains, using the Jaccard index of their infrastructure resources."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from zonetrail.graphs.resources import resource_uses, with_resource_stats
from zonetrail.operators.registry import domain_names
from zonetrail.operators.skew import salted_join, with_previous
from zonetrail.sources.scratch import materialize

# Two domains with similarity s match on a given MinHash value with probability s. Each band of
# BAND_LENGTH values is hashed to a bucket, and the next SORT_SIGNATURE_LENGTH values sort its members.
BAND_LENGTH = 3
SORT_SIGNATURE_LENGTH = 6


def _jaccard() -> Column:
    return col("n_shared") / (col("size") + col("other_size") - col("n_shared"))


def related_domains(
    domains: DataFrame, records: DataFrame, top: int = 5, max_users: int = 50
) -> DataFrame:
    """Return each domain's ``top`` most similar domains, ranked by exact Jaccard similarity.

    Resources used by more than ``max_users`` domains are ignored as uninformative provider infrastructure.
    Ties are broken by name in ascending order.
    """
    uses = resource_uses(domains, records)
    informative_uses = materialize(
        with_resource_stats(uses, where=col("n_users") <= max_users), "telling-uses"
    )
    pairs = _candidate_pairs(
        _group_by_shared_resources(informative_uses, domains), top
    ).withColumn("similarity", _jaccard())
    rank_window = Window.partitionBy("name").orderBy(desc("similarity"), "related_name")
    return (
        pairs.withColumn("related_rank", row_number().over(rank_window))
        .filter(col("related_rank") <= top)
        .select("name", "related_rank", "related_name", "n_shared", "similarity")
    )


def _group_by_shared_resources(
    informative_uses: DataFrame, domains: DataFrame
) -> DataFrame:
    """Return ``members, n_resources`` for each set of domains that shares informative resources.

    Members are sorted by ascending resource count. An informative resource has at most ``max_users``
    domains, which bounds the size of each collected list.
    """
    is_shared = col("n_users") > 1
    profiles = (
        informative_uses.groupBy("domain_id")
        .agg(
            count("*").alias("size"), (count_if(is_shared) > 1).alias("shares_several")
        )
        .join(domain_names(domains), "domain_id")
        .select("domain_id", struct("size", "name", "shares_several").alias("member"))
    )
    return (
        salted_join(
            informative_uses.filter(is_shared),
            profiles,
            ["domain_id"],
            spread_by=["resource"],
        )
        .groupBy("resource")
        .agg(sort_array(collect_list("member")).alias("members"))
        .groupBy("members")
        .agg(count("*").alias("n_resources"))
    )


def _candidate_pairs(domain_groups: DataFrame, top: int) -> DataFrame:
    """Return ``name, size, related_name, other_size, n_shared`` for every pair that could rank in the ``top``.

    When only one resource is shared, domains with the fewest resources are the most similar, so only a
    group's first ``top + 1`` members qualify. Other pairs qualify only if they could share a second resource.
    """
    candidates = {
        "leaders": F.slice("members", 1, top + 1),
        "contenders": F.filter(
            "members", lambda member, index: (index <= top) | member["shares_several"]
        ),
    }
    candidate_members = when(col("shares_several"), col("contenders")).otherwise(
        col("leaders")
    )
    return (
        domain_groups.withColumns(candidates)
        .select("n_resources", *candidates, inline("members"))
        .withColumn("other", explode(candidate_members))
        .filter(col("name") != col("other.name"))
        .groupBy(
            "name",
            "size",
            col("other.name").alias("related_name"),
            col("other.size").alias("other_size"),
        )
        .agg(F.sum("n_resources").alias("n_shared"))
    )


def approx_similar_domains(
    domains: DataFrame,
    records: DataFrame,
    min_similarity: float = 0.5,
    n_bands: int = 12,
) -> DataFrame:
    """Return ``name, similar_name, similarity`` for each domain's approximate nearest neighbour.

    Resources of large providers are included. Candidates are generated by MinHash LSH and then scored
    exactly, so reported similarities are exact but a better match may be missed.
    """
    uses = resource_uses(domains, records)
    candidates = _lsh_candidate_pairs(uses, n_bands).filter(
        col("size") >= col("other_size") * min_similarity
    )
    pairs = (
        candidates.join(uses, "domain_id")
        .join(uses.withColumnRenamed("domain_id", "other_id"), ["other_id", "resource"])
        .groupBy(*candidates.columns)
        .agg(count("*").alias("n_shared"))
        .withColumn("similarity", _jaccard())
        .filter(col("similarity") >= min_similarity)
    )
    symmetric_pairs = array(
        struct("domain_id", "other_id"),
        struct(col("other_id").alias("domain_id"), col("domain_id").alias("other_id")),
    )
    best_matches = (
        pairs.select("similarity", inline(symmetric_pairs))
        .groupBy("domain_id")
        .agg(F.max(struct("similarity", "other_id")).alias("best"))
        .select("domain_id", "best.*")
    )
    names = domain_names(domains)
    named_matches = best_matches.join(names, "domain_id").join(
        names.toDF("other_id", "similar_name"), "other_id"
    )
    return named_matches.select("name", "similar_name", "similarity")


def _lsh_candidate_pairs(uses: DataFrame, n_bands: int) -> DataFrame:
    """Return distinct ``domain_id, size, other_id, other_size`` pairs that are adjacent in an LSH bucket.

    Members with more similar signatures sort closer together, so pairing adjacent members finds
    likely best matches at a cost linear in the bucket size.
    """
    resource = col("resource_hash")
    signature = array(
        *(
            F.min(F.hash(resource, lit(seed)))
            for seed in range(n_bands * BAND_LENGTH + SORT_SIGNATURE_LENGTH)
        )
    )
    signatures = (
        uses.withColumn("resource_hash", xxhash64("resource"))
        .groupBy("domain_id")
        .agg(
            count("*").alias("size"),
            bit_xor(resource).alias("digest"),
            signature.alias("signature"),
        )
    )
    band_start = col("band") * BAND_LENGTH + 1
    members = (
        materialize(signatures, "signatures")
        .withColumn("band", explode(sequence(lit(0), lit(n_bands - 1))))
        .withColumn("bucket", xxhash64(F.slice("signature", band_start, BAND_LENGTH)))
        .withColumn(
            "rest",
            F.slice("signature", band_start + BAND_LENGTH, SORT_SIGNATURE_LENGTH),
        )
    )
    # Include the digest in the sort key so that domains with identical resources are adjacent.
    members = members.withColumn(
        "member", struct("rest", "size", "digest", "domain_id", "band")
    )
    with with_previous(members, ["bucket"], "member") as neighbours:
        a, b = (
            struct(f"{side}.size", f"{side}.domain_id")
            for side in ("member", "previous")
        )
        # Put the domain with fewer resources first, since its resources are looked up in the other's.
        pairs = (
            neighbours.dropna()
            .filter(a != b)
            .select(least(a, b).alias("a"), greatest(a, b).alias("b"))
        )
        pairs = pairs.select("a.*", "b.*").toDF(
            "size", "domain_id", "other_size", "other_id"
        )
        return materialize(pairs.distinct(), "proposals")
