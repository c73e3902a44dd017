"""Arrow batches in pieces of bounded size, and vector lookups of integer keys."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4_000_000


def bounded_slices(batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut each batch so that a piece holds about ``slice_bytes`` of ``column``, one row at least.

    A batch is bounded by rows, not bytes, so long texts would otherwise make its
    intermediate arrays large.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // slice_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in itertools.pairwise(cuts):
            yield batch.slice(start, end - start)


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column's texts, null as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


class KeyIndex:
    """Position of each 64-bit key in a fixed set of distinct keys, for whole arrays at once.

    Keys go to random slots of a sparse table; those that collide go to the next,
    smaller table. One probe answers almost every lookup.
    """

    def __init__(self, keys: np.ndarray):
        keys = np.asarray(keys, dtype=np.uint64)
        left = np.arange(len(keys), dtype=np.int32)
        self.tables: list[tuple[np.uint64, np.uint64, np.ndarray, np.ndarray]] = []
        rng = np.random.default_rng(7)
        while len(left):
            bits = max(4, int(len(left) * 8).bit_length())
            factor, shift = np.uint64(rng.integers(1 << 62) * 2 + 1), np.uint64(64 - bits)
            slot = (keys[left] * factor) >> shift
            _, first = np.unique(slot, return_index=True)
            held, place = np.zeros(1 << bits, np.uint64), np.full(1 << bits, -1, np.int32)
            held[slot[first]], place[slot[first]] = keys[left[first]], left[first]
            self.tables.append((factor, shift, held, place))
            left = np.delete(left, first)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, -1 where it is none of the set."""
        keys = keys.astype(np.uint64, copy=False)
        found = np.full(len(keys), -1, np.int32)
        todo = np.arange(len(keys))
        for factor, shift, held, place in self.tables:
            slot = (keys[todo] * factor) >> shift
            hit = (held[slot] == keys[todo]) & (place[slot] >= 0)
            found[todo[hit]] = place[slot[hit]]
            todo = todo[~hit & (place[slot] >= 0)]
            if not len(todo):
                break
        return found
