"""A quality classifier: a factorisation machine (Rendle, 2010) over word, structure and metadata features.

Each feature has a weight and a small vector of latent factors, and each pair of features in a document
interacts through the dot product of their vectors. The sum over all pairs is half of (the square of the sum
minus the sum of the squares), so scoring is linear in the document's length.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    greatest,
    lit,
    struct,
    xxhash64,
)

from zonetrail.llm.batches import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    concat_ranges,
    word_hashes,
)
from zonetrail.llm.documents import text_or_empty

DEFAULT_THRESHOLD = 0.3

WORD_HASH_BUCKETS = 2**17

# Thermometer encoding: each statistic lies in [0, 1] and activates one feature per threshold it exceeds.
BIN_THRESHOLDS = np.linspace(0, 1, 16, endpoint=False) ** 2
BIN_FEATURE_VALUE = 0.25

# The fraction of a text's bytes in each of these classes is used as a statistic.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
    b" \t",
    bytes([*range(9), *range(14, 32)]),
    bytes(range(128, 256)),
)
_BYTE_CLASS_MATRIX = np.array(
    [np.isin(np.arange(256), list(byte_class)) for byte_class in BYTE_CLASSES], np.int64
)
N_STATISTICS = len(BYTE_CLASSES) + 6

MINIBATCH_SIZE = 32
LEARNING_RATE = 0.05
REGULARIZATION_STRENGTH = 0.01


@dataclass(frozen=True)
class FactorizationMachine:
    """A trained model. ``metadata`` lists the numeric columns used as features in addition to the text."""

    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...]

    def chances(
        self, indices: np.ndarray, values: np.ndarray, offsets: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return P(label = 1) and the factor sums for documents whose features start at ``offsets``."""
        scaled = self.factors[indices] * values[:, None]
        factor_sums = np.add.reduceat(scaled, offsets)
        unary_terms = np.add.reduceat(
            self.weights[indices] * values - np.einsum("ij,ij->i", scaled, scaled) / 2,
            offsets,
        )
        logits = unary_terms + np.einsum("ij,ij->i", factor_sums, factor_sums) / 2
        return (1 + np.tanh(logits.astype(float) / 2)) / 2, factor_sums


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_rows: int = 10_000,
    rank: int = 8,
    steps: int = 1000,
    seed: int = 0,
) -> FactorizationMachine:
    """Fit a model on at most ``max_rows`` labelled documents, sampled by a hash of their ids.

    ``labels`` has ``doc_id`` and a ``quality`` of 0 or 1. Label rows with a null are dropped, multiple labels
    for one id are averaged, and documents are deduplicated by id, keeping the first in text order. If there
    are no labelled documents, the model scores everything 0.5.
    """
    mean_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    sampled_labels = mean_labels.orderBy(xxhash64("doc_id", lit(seed)), "doc_id").limit(
        max_rows
    )
    labelled = docs.select(
        "doc_id", _build_model_inputs(metadata).alias("inputs")
    ).join(broadcast(sampled_labels), "doc_id")
    examples = labelled.groupBy("doc_id", "label").agg(F.min("inputs").alias("inputs"))

    @arrow_udf("slots array<int>, values array<float>")
    def featurize(inputs: pa.Array) -> pa.Array:
        indices, values = zip(*map(_extract_features, inputs))
        columns = [
            pa.array(indices, pa.list_(pa.int32())),
            pa.array(values, pa.list_(pa.float32())),
        ]
        return pa.StructArray.from_arrays(columns, ["slots", "values"])

    train_set = (
        examples.withColumn("features", featurize("inputs"))
        .select("doc_id", "label", "features.*")
        .toArrow()
    )
    n_features = (
        WORD_HASH_BUCKETS + 1 + (N_STATISTICS + len(metadata)) * len(BIN_THRESHOLDS)
    )
    model = FactorizationMachine(
        np.zeros(n_features, np.float32),
        np.zeros((n_features, rank), np.float32),
        tuple(metadata),
    )
    if train_set.num_rows:
        _fit_adagrad(model, train_set, steps, np.random.default_rng(seed))
    return model


def score_quality(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return ``doc_id, score`` for every row: the probability of label 1, given its full text and metadata.

    Null text is treated as empty, and null metadata as 0. Rows with null ids and duplicate rows are scored
    normally, other columns are ignored, and empty input produces an empty result.
    """
    return docs.select("doc_id", _score(docs, model).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: FactorizationMachine, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep the rows whose :func:`score_quality` score is at least ``threshold``, preserving all columns."""
    return docs.filter(_score(docs, model) >= threshold)


def _score(docs: DataFrame, model: FactorizationMachine) -> Column:
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (model.weights, model.factors, model.metadata)
    )

    @arrow_udf("double")
    def score(inputs: pa.Array) -> pa.Array:
        local_model = FactorizationMachine(*broadcast_params.value)
        return pa.array(
            [
                local_model.chances(*_extract_features(row), [0])[0].item()
                for row in inputs
            ],
            pa.float64(),
        )

    return score(_build_model_inputs(model.metadata))


def _build_model_inputs(metadata: Sequence[str]) -> Column:
    values = array(*(greatest(col(name).cast("double"), lit(0.0)) for name in metadata))
    return struct(
        text_or_empty().cast("binary").alias("text"),
        values.cast("array<double>").alias("metadata"),
    )


def _extract_features(inputs: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    """Return a document's sparse feature indices and values: hashed words, a bias term and binned statistics."""
    text = inputs["text"].as_py()
    words = word_hashes(text)
    word_indices, counts = np.unique(
        (words % WORD_HASH_BUCKETS).astype(np.int32), return_counts=True
    )
    bigram_hashes = np.sort(words[:-1] * GOLDEN_RATIO_64 + words[1:])
    lines = [line for line in text.split(b"\n") if line]
    n_words = max(len(words), 1)
    n_bytes = max(len(text), 1)
    statistics = [
        *(
            _BYTE_CLASS_MATRIX
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / n_bytes
        ),
        _log_scale(len(words)),
        min(len(text) / n_words / 20, 1),
        1 - len(counts) / n_words,
        (counts.max(initial=1) - 1) / n_words,
        np.count_nonzero(bigram_hashes[1:] == bigram_hashes[:-1]) / n_words,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / n_bytes,
        *map(_log_scale, inputs["metadata"].as_py()),
    ]
    active_bins = np.flatnonzero(np.array(statistics)[:, None] > BIN_THRESHOLDS)
    indices = np.concatenate(
        [word_indices, [WORD_HASH_BUCKETS], WORD_HASH_BUCKETS + 1 + active_bins],
        dtype=np.int32,
    )
    return indices, np.concatenate(
        [np.sqrt(counts / n_words), [1], np.full(len(active_bins), BIN_FEATURE_VALUE)],
        dtype=np.float32,
    )


def _log_scale(number: float) -> float:
    return min(math.log10(1 + number) / 7, 1)


def _fit_adagrad(
    model: FactorizationMachine,
    train_set: pa.Table,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Minimise log loss on ``train_set`` with mini-batch AdaGrad, updating the model in place."""
    id_order = np.argsort(train_set["doc_id"].to_numpy())
    labels = train_set["label"].to_numpy()
    all_indices, all_values = (
        pc.list_flatten(train_set[name]).to_numpy() for name in ("slots", "values")
    )
    offsets = sizes_to_offsets(pc.list_value_length(train_set["slots"]).to_numpy())

    # Initialise randomly, as all-zero factors have no gradient. Unseen features stay zero and do not affect scores.
    seen_features = np.unique(all_indices)
    model.factors[seen_features] = rng.normal(
        0, 0.01, (len(seen_features), model.factors.shape[1])
    )
    squared_grad_sums = np.full(
        (len(model.weights), 1 + model.factors.shape[1]), 0.1, np.float32
    )
    for _ in range(steps):
        rows = id_order[rng.integers(len(id_order), size=MINIBATCH_SIZE)]
        sizes = offsets[rows + 1] - offsets[rows]
        entries = concat_ranges(offsets[rows], sizes)
        indices = all_indices[entries]
        values = all_values[entries]
        probabilities, factor_sums = model.chances(
            indices, values, sizes_to_offsets(sizes)[:-1]
        )

        weight_grads = np.repeat(probabilities - labels[rows], sizes) * values
        interaction_terms = (
            np.repeat(factor_sums, sizes, axis=0)
            - model.factors[indices] * values[:, None]
        )
        active_idx, inverse_idx = np.unique(indices, return_inverse=True)
        gradient = np.column_stack(
            [
                np.bincount(inverse_idx, weight_grads * term)
                for term in (1, *interaction_terms.T)
            ]
        )
        gradient += REGULARIZATION_STRENGTH * np.column_stack(
            [model.weights[active_idx], model.factors[active_idx]]
        )
        squared_grad_sums[active_idx] += gradient**2
        update = LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[active_idx])
        model.weights[active_idx] -= update[:, 0]
        model.factors[active_idx] -= update[:, 1:]
