"""Shingle sets, their bottom-k sketches, and the pairwise similarity predicates that run inside tasks.

A set holds the sorted hashes of a text's shingles under a single hash function. Its sketch is the smallest
``SKETCH_SIZE`` hashes, which form a uniform sample of the set.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from zonetrail.llm.batches import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    flatten_bytes,
    concat_ranges,
    mix64,
    word_hashes,
)

SKETCH_SIZE = 64
BITMAP_BITS = 256

# Maximum false-negative probability of each sketch filter, for a pair exactly at the threshold.
MAX_MISS_PROBABILITY = 1e-7

# Sentinel that sorts after every shingle hash, used to pad the sketches of small sets.
PADDING_VALUE = np.iinfo(np.int64).max

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted distinct hashes of a text's shingles. A text shorter than a shingle yields a single hash."""
    words = word_hashes(text)
    width = max(min(shingle_words, len(words)), 1)
    hashes = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        hashes = mix64(hashes + words[i : i + len(hashes)])
    hashes = np.sort((hashes >> np.uint64(1)).view(np.int64))
    return hashes[np.diff(hashes, prepend=-1) > 0]


def build_bitmaps(
    values: np.ndarray, sketch_indices: np.ndarray, n_sketches: int
) -> np.ndarray:
    """Build one packed bitmap per sketch, with a bit set for each of its values."""
    bits = np.zeros((n_sketches, BITMAP_BITS), bool)
    bits[sketch_indices, values % BITMAP_BITS] = True
    return np.packbits(bits, axis=1)


class JaccardThreshold:
    """Bounds and predicates on sets and their sketches for a Jaccard similarity of at least ``percent``."""

    def __init__(self, percent: int):
        if not 0 < percent <= 100:
            raise ValueError("the similarity must be above 0 and at most 100 percent")
        self.percent = percent
        # Maximum number of unshared values allowed in a sketch, indexed by the unshared percentage of its set.
        self._tolerated = np.array(
            [_binomial_bound(unshared_percent / 100) for unshared_percent in range(101)]
        )

    def n_indexed(self, sizes: np.ndarray) -> np.ndarray:
        """Return the sketch prefix length to index, under any fixed ordering, so that every similar set is found."""
        max_unshared = np.minimum(
            sizes * (100 - self.percent) // self.percent,
            self._tolerated[100 - self.percent],
        )
        min_shared = np.minimum(
            _ceil_div(sizes * self.percent, 100), SKETCH_SIZE - max_unshared
        )
        return np.minimum(sizes, SKETCH_SIZE) - min_shared + 1

    def overlap_test(
        self, batch: pa.RecordBatch, _cell_ids: np.ndarray
    ) -> PairPredicate:
        """Build a predicate for whether two sketches can overlap enough.

        Each bit that differs between their bitmaps implies a value present in only one sketch.
        """
        sizes = batch["size"].to_numpy()
        bitmaps = (
            flatten_bytes(batch["payload"])[0].view(np.uint64).reshape(len(sizes), -1)
        )

        def predicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pair_sizes = np.stack([sizes[left], sizes[right]])
            max_unshared = np.maximum(
                pair_sizes
                - _ceil_div(pair_sizes.sum(axis=0) * self.percent, 100 + self.percent),
                0,
            )
            sketch_sizes = np.minimum(pair_sizes, SKETCH_SIZE)
            min_shared = sketch_sizes - np.minimum(
                max_unshared, self._tolerated[_ceil_div(100 * max_unshared, pair_sizes)]
            )
            hamming_distance = np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(
                axis=1, dtype=int
            )
            return self._sizes_allow(*pair_sizes) & (
                hamming_distance
                <= sketch_sizes.sum(axis=0) - 2 * min_shared.min(axis=0)
            )

        return predicate

    def exact_test(self, batch: pa.RecordBatch, cell_ids: np.ndarray) -> PairPredicate:
        """Build an exact Jaccard predicate on full sets. Only pairs passing the union sketch filter are intersected."""
        sizes = batch["size"].to_numpy()
        values = flatten_bytes(batch["payload"])[0].view(np.int64)
        starts = sizes_to_offsets(sizes)[:-1]
        sketches = np.full((len(sizes), SKETCH_SIZE), PADDING_VALUE)
        sketches[np.arange(SKETCH_SIZE) < sizes[:, None]] = values[
            concat_ranges(starts, np.minimum(sizes, SKETCH_SIZE))
        ]
        # Salt the shingle hashes by cell, so one lookup table can mark the pivot set of every cell at once.
        salted_hashes = pa.array(
            values.view(np.uint64)
            + np.repeat(cell_ids.astype(np.uint64) * GOLDEN_RATIO_64, sizes)
        )
        shingle_ids = salted_hashes.dictionary_encode().indices.to_numpy()
        in_pivot = np.zeros(len(shingle_ids), bool)

        def predicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mask = self._sizes_allow(sizes[left], sizes[right])
            n_unshared = _count_unshared_in_union_sketch(
                sketches[left[mask]], sketches[right[mask]]
            )
            mask[mask] = n_unshared <= self._tolerated[100 - self.percent]
            left, right, pivots = left[mask], right[mask], np.unique(left[mask])

            pivot_shingle_ids = shingle_ids[
                concat_ranges(starts[pivots], sizes[pivots])
            ]
            in_pivot[pivot_shingle_ids] = True
            is_shared = in_pivot[
                shingle_ids[concat_ranges(starts[right], sizes[right])]
            ]
            in_pivot[pivot_shingle_ids] = False
            n_shared = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes[right])[:-1], dtype=np.int64
            )
            mask[mask] = 100 * n_shared >= self.percent * (
                sizes[left] + sizes[right] - n_shared
            )
            return mask

        return predicate

    def _sizes_allow(
        self, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * np.minimum(left_sizes, right_sizes) >= self.percent * np.maximum(
            left_sizes, right_sizes
        )


def _count_unshared_in_union_sketch(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the values in each pair's union sketch that occur in only one set. Their fraction estimates 1 - Jaccard."""
    merged = np.sort(np.hstack([left, right]), axis=1)
    is_valid = merged != PADDING_VALUE
    is_duplicate = np.zeros(merged.shape, bool)
    is_duplicate[:, 1:] = merged[:, 1:] == merged[:, :-1]
    in_sketch = is_valid & (
        np.cumsum(~is_duplicate, axis=1, dtype=np.int16) <= SKETCH_SIZE
    )
    return np.count_nonzero(in_sketch, axis=1) - 2 * np.count_nonzero(
        in_sketch & is_duplicate, axis=1
    )


def _binomial_bound(p: float) -> int:
    """Return the smallest ``k`` with ``P(X > k) <= MAX_MISS_PROBABILITY`` for ``X ~ Binomial(SKETCH_SIZE, p)``."""
    tail_probability = 0.0
    for k in range(SKETCH_SIZE, 0, -1):
        tail_probability += (
            math.comb(SKETCH_SIZE, k) * p**k * (1 - p) ** (SKETCH_SIZE - k)
        )
        if tail_probability > MAX_MISS_PROBABILITY:
            return k
    return 0


def _ceil_div(numerator: np.ndarray, denominator: np.ndarray | int) -> np.ndarray:
    return -(-numerator // denominator)
