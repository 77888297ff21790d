"""Executor-side code for the suffix index: sampling suffixes to index and comparing the text around matches.

A *window* is any ``min_length`` consecutive bytes of a text. Each window selects one position within it, based
only on content (its minimiser: Roberts et al., 2004), so equal windows select the same position, and the suffixes
that start there share a fixed-length prefix (``head``). Consecutive windows usually select the same position,
so few suffixes need indexing. A suffix's *span* (``stretch``) is the bytes of all the windows that select it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from zonetrail.llm.batches import (
    GOLDEN_RATIO_64,
    binary_array,
    split_batches_by_size,
    sizes_to_offsets,
    flatten_bytes,
    concat_ranges,
    runs,
)

HASHED_BYTES = 8
WINDOWS_PER_SWEEP = 2**15
TEXT_BYTES_PER_STEP = 8 * 2**20
STRETCHES_PER_STEP = 2048


@dataclass(frozen=True)
class WindowProcessor:
    """Suffix index stages that depend on the window length."""

    length: int

    def __post_init__(self):
        if self.length < HASHED_BYTES:
            raise ValueError(f"repeats must be at least {HASHED_BYTES} bytes long")

    @property
    def head_length(self) -> int:
        return max(self.length // 4, HASHED_BYTES)

    def sample(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the sampled suffixes as ``head, document, start, n_windows, n_copies, repeated, leads``.

        Suffixes that share a prefix within a batch are all marked ``repeated``, and only the first has ``leads``
        set, so even a passage that fills a third of the corpus is indexed only once per batch.
        """
        for batch in split_batches_by_size(batches, "text", TEXT_BYTES_PER_STEP):
            data, offsets = flatten_bytes(batch["text"])
            chunk_starts = range(0, len(data) - self.length + 1, WINDOWS_PER_SWEEP)
            if not chunk_starts:
                continue
            positions, starts, n_windows, n_copies = np.hstack(
                [self._elect(data, offsets, i) for i in chunk_starts]
            )
            rows = np.searchsorted(offsets, starts, side="right") - 1
            prefixes = _extract_substrings(data, positions, self.head_length)
            is_duplicate, is_first = _flag_duplicates(prefixes)
            yield pa.record_batch(
                {
                    "head": prefixes,
                    "document": batch["document"].take(rows),
                    "start": (starts - offsets[rows]).astype(np.int32),
                    "n_windows": n_windows.astype(np.int32),
                    "n_copies": n_copies.astype(np.int32),
                    "repeated": is_duplicate | (n_copies > 1),
                    "leads": is_first,
                }
            )

    def _elect(self, data: np.ndarray, offsets: np.ndarray, base: int) -> np.ndarray:
        """Return the position, first window, window count and span copy count of each minimiser in one chunk."""
        n_windows = min(WINDOWS_PER_SWEEP, len(data) - self.length + 1 - base)
        n_candidates = self.length - self.head_length + 1
        words = np.ndarray(
            n_windows + n_candidates - 1, "<u8", data, offset=base, strides=(1,)
        )
        # Pack the hash in the high bits and the position in the low bits, so hash ties go to the leftmost position.
        min_keys = (words * GOLDEN_RATIO_64) >> np.uint64(24) << np.uint64(
            24
        ) | np.arange(len(words), dtype=np.uint64)
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            covered = covered + step

        # Mask out windows that cross a text boundary.
        sentinel = np.iinfo(np.uint64).max
        for end in (
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [base + 1, base + n_windows + self.length]
                    )
                )
            ]
            - base
        ):
            min_keys[max(end - self.length + 1, 0) : end] = sentinel
        starts, sizes = runs(min_keys)
        starts, sizes = np.stack([starts, sizes])[:, min_keys[starts] != sentinel]
        hashes, positions = np.divmod(min_keys[starts], 2**24)
        indices = np.flatnonzero(
            ~self._echoes(
                data[base : base + n_windows + self.length - 1], starts, sizes, hashes
            )
        )
        n_copies = np.diff(indices, append=len(starts))
        return np.stack(
            [
                base + positions[indices].astype(np.int64),
                base + starts[indices],
                sizes[indices],
                n_copies,
            ]
        )

    def _echoes(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        hashes: np.ndarray,
    ) -> np.ndarray:
        """Flag spans equal to the previous span. Periodic text has one per period but needs only one index entry."""
        is_repeat = np.zeros(len(starts), bool)
        is_repeat[1:] = (
            (hashes[1:] == hashes[:-1])
            & (sizes[1:] == sizes[:-1])
            & (np.diff(starts) == sizes[1:])
        )
        for period in np.unique(sizes[is_repeat]):
            n_diffs = sizes_to_offsets(data[period:] != data[:-period])
            indices = np.flatnonzero(is_repeat & (sizes == period))
            is_repeat[indices] = (
                n_diffs[starts[indices] + self.length - 1]
                == n_diffs[starts[indices] - period]
            )
        return is_repeat

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``family, document, doc_id, start, n_copies, stretch`` for each entry in each text's ``matches``."""
        for batch in batches:
            data, offsets = flatten_bytes(batch["text"])
            all_rows = np.repeat(
                np.arange(len(batch)), batch["matches"].value_lengths().to_numpy()
            )
            for chunk_start in range(0, len(all_rows), STRETCHES_PER_STEP):
                rows = all_rows[chunk_start : chunk_start + STRETCHES_PER_STEP]
                family, start, n_windows, n_copies = (
                    batch["matches"].flatten().slice(chunk_start, len(rows)).flatten()
                )
                begins = offsets[rows] + start.to_numpy()
                ends = begins + n_windows.to_numpy() + self.length - 1
                spans = pa.array(
                    [
                        data[a:b].tobytes()
                        for a, b in zip(begins.tolist(), ends.tolist())
                    ],
                    pa.binary(),
                )
                doc_columns = batch.select(["document", "doc_id"]).take(rows).columns
                names = ["family", "document", "doc_id", "start", "n_copies", "stretch"]
                yield pa.record_batch(
                    [family, *doc_columns, start, n_copies, spans], names
                )

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare spans sorted by ``family`` and yield ``document, doc_id, start, end, digest``.

        A row with a null digest is a run of windows confirmed as duplicates byte for byte. The first and last
        ``family`` groups of a chunk may continue in another chunk or task, so each of their distinct windows is
        also emitted with a 128-bit digest, to be matched across chunks in a later stage.
        """
        for batch in batches:
            for chunk_start in range(0, len(batch), STRETCHES_PER_STEP):
                yield from self._compare(batch.slice(chunk_start, STRETCHES_PER_STEP))

    def _compare(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = flatten_bytes(batch["stretch"])
        family = batch["family"].to_numpy()
        n_windows = np.maximum(np.diff(offsets) - self.length + 1, 0)

        def build_batch(
            rows: np.ndarray,
            shift: np.ndarray | int,
            sizes: np.ndarray | int,
            digests: list | None = None,
        ):
            starts = batch["start"].to_numpy()[rows].astype(np.int64) + shift
            columns = [
                starts,
                starts + sizes + self.length - 1,
                pa.array(digests or [None] * len(rows), pa.binary()),
            ]
            doc_columns = batch.select(["document", "doc_id"]).take(rows).columns
            return pa.record_batch(
                [*doc_columns, *columns],
                ["document", "doc_id", "start", "end", "digest"],
            )

        # Every window of a duplicate span is a duplicate, so only one copy of the span needs further comparison.
        n_copies, (duplicates, unique) = batch["n_copies"].to_numpy(), _flag_duplicates(
            batch["stretch"]
        )
        duplicates, unique = (
            np.flatnonzero(mask & (n_windows > 0))
            for mask in (duplicates | (n_copies > 1), unique)
        )
        yield build_batch(duplicates, 0, (n_windows * n_copies)[duplicates])

        rows, positions = np.repeat(unique, n_windows[unique]), concat_ranges(
            offsets[unique], n_windows[unique]
        )
        on_boundary = (family == family[0]) | (family == family[-1])
        group_sizes = runs(family[unique])[1]
        is_candidate = np.repeat(
            on_boundary[unique] | (np.repeat(group_sizes, group_sizes) > 1),
            n_windows[unique],
        )
        rows, positions = rows[is_candidate], positions[is_candidate]
        if not len(rows):
            return
        windows = _extract_substrings(data, positions, self.length)
        is_duplicate, is_first = _flag_duplicates(windows)
        run_starts, sizes = runs(rows, is_duplicate)
        run_starts, sizes = (
            run_starts[is_duplicate[run_starts]],
            sizes[is_duplicate[run_starts]],
        )
        yield build_batch(
            rows[run_starts], positions[run_starts] - offsets[rows[run_starts]], sizes
        )

        pending = np.flatnonzero(is_first & on_boundary[rows])
        digests = list(map(xxhash.xxh3_128_digest, windows.take(pending).to_pylist()))
        yield build_batch(
            rows[pending], positions[pending] - offsets[rows[pending]], 1, digests
        )


def _extract_substrings(data: np.ndarray, starts: np.ndarray, length: int) -> pa.Array:
    return binary_array(
        sliding_window_view(data, length)[starts].ravel(),
        np.arange(len(starts) + 1) * length,
    )


def _flag_duplicates(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each string occurs more than once, and whether it is the first occurrence."""
    # Dictionary codes are assigned in order of first appearance.
    codes = strings.dictionary_encode().indices.to_numpy()
    return (
        np.bincount(codes)[codes] > 1,
        np.diff(np.maximum.accumulate(codes), prepend=-1) > 0,
    )
