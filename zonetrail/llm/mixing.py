"""Mix sources to target weights using systematic sampling.

Each document's expected number of copies is ``target / source size``. The cumulative sum of these values,
shifted by one random offset per source, assigns each document an interval. The document is emitted once per
integer in that interval, so its copy count is its expectation rounded up or down. Documents are ordered by
size, so a source's sampled word count differs from its target by at most the size of its longest document.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from zonetrail.llm.documents import (
    WHITE_SPACE,
    document_key,
    repeat_documents,
    text_or_empty,
)
from zonetrail.llm.prefix_sums import with_exclusive_prefix_sum
from zonetrail.sources.literals import literal_frame
from zonetrail.sources.scratch import materialize, temporary_table

Weights = Mapping[str | None, float] | Sequence[float]

# Decimal addition is exact, so the sums do not depend on range partition boundaries.
EXPECTATION_TYPE = "decimal(16, 12)"
TOTAL_EXPECTATION_TYPE = "decimal(30, 12)"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, copies, source, key`` for every row of ``docs``.

    Sizes are word counts. A budget of ``fraction`` of all words is allocated to sources by weight. Each
    source is capped at ``max_epochs`` times its size, and the excess is redistributed to the others.
    ``weights`` is either a mapping from source to weight (omitted sources get 0) or a sequence that is cycled
    over the sources in code point order. The mix is deterministic for a given seed, regardless of partitioning.

    Null is treated as a separate source and sorts last. A null or empty text has size 0, and a source
    with no words is passed through once. Null ids and duplicate rows are sampled like any other row.
    Other columns are ignored, and empty input produces an empty result.
    """
    if (
        not weights
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError("there must be weights, and none may be negative")
    word_count = regexp_count(text_or_empty(), lit(f"[^{WHITE_SPACE}]+")).cast("long")
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col("source").cast("string").alias("name"))
    sizes = docs.select(
        document_key("source"), source_key.alias("origin"), word_count.alias("size")
    )
    with temporary_table(sizes, "sizes") as sizes:
        sources = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
        targets = _with_targets(
            materialize(_with_weights(sources, weights), "sources"),
            fraction,
            max_epochs,
        )
        expected_copies = coalesce(try_divide("target", "source_size"), lit(1.0)).cast(
            EXPECTATION_TYPE
        )
        expectations = sizes.join(
            targets.withColumn("expected", expected_copies), "origin"
        )
        order = ["size", xxhash64("key", lit(seed))]
        cumulative = with_exclusive_prefix_sum(
            expectations, "expected_before", col("expected"), ["origin"], order
        )

    offset = (pmod(xxhash64("origin", lit(seed)), lit(2**32)) / 2**32).cast(
        EXPECTATION_TYPE
    )
    start = col("expected_before").cast(TOTAL_EXPECTATION_TYPE) + offset
    copies = (floor(start + col("expected")) - floor(start)).cast("long")
    return cumulative.select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        col("origin.name").alias("source"),
        "key",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` using the copy counts from :func:`plan_mix`. Copies keep all columns, including the id."""
    return repeat_documents(
        docs,
        plan_mix(docs, weights, fraction, max_epochs, seed),
        document_key("source"),
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        lookup = literal_frame(
            sources.sparkSession, list(weights.items()), "name string, weight double"
        )
        return sources.join(
            lookup.select(struct("name").alias("origin"), "weight"), "origin", "left"
        ).fillna(0)
    indexed = with_exclusive_prefix_sum(
        sources, "number", lit(1), [], [asc_nulls_last("origin.name")]
    )
    weight_array = array(*(lit(float(weight)) for weight in weights))
    return indexed.select(
        *sources.columns,
        weight_array[(col("number") % len(weights)).cast("int")].alias("weight"),
    )


def _with_targets(sources: DataFrame, fraction: float, max_epochs: int) -> DataFrame:
    """Allocate the word budget across sources by water-filling. Each iteration caps more sources or terminates."""
    cap = col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = cap <= col("weight") * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_words_per_weight = (
            (total_words * fraction - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(cap.cast("double"), col("weight") * words_per_weight)
            )
        words_per_weight = next_words_per_weight
