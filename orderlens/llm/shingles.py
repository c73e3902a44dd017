"""Sets of word shingles as 64-bit hashes, for many texts at once, and their sketches."""

from __future__ import annotations

import numpy as np

_rng = np.random.default_rng(20_24)
BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_VALUES[[9, 10, 11, 12, 13, 32]] = 0
STEP = np.uint64(0xD6E8FEB86659FD93)
GAPS = np.array([9, 10, 11, 12, 13, 32], np.uint8)


def mixed(x: np.ndarray) -> np.ndarray:
    """Every input bit spread over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words.

    Words are separated by ASCII white space; A to Z count as lower case. A text with
    fewer words is one shingle, one without words has none.
    """
    raw = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
    data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    ends = np.cumsum([len(r) + 1 for r in raw])
    gap = np.isin(data, GAPS)
    starts = np.flatnonzero(~gap & np.r_[True, gap[:-1]])
    empty = np.empty(0, np.uint64)
    if not len(starts):
        return [empty] * len(texts)
    span = np.diff(np.r_[starts, len(data)])
    place = np.arange(starts[0], len(data)) - np.repeat(starts, span)
    powers = np.multiply.accumulate(np.full(int(span.max()), STEP))
    word = mixed(np.add.reduceat(BYTE_VALUES[data[starts[0]:]] * powers[place], starts - starts[0]))
    factors = np.multiply.accumulate(np.full(words, np.uint64(0x9FB21C651E98DF25)))
    runs = sum((word[k:len(word) - words + 1 + k] * factors[k] for k in range(words)), np.zeros(max(0, len(word) - words + 1), np.uint64)) if len(word) >= words else empty
    runs = mixed(runs)
    bounds = np.searchsorted(starts, np.r_[0, ends]).tolist()
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= words:
            found = np.sort(runs[a:b - words + 1])
            sets.append(found[np.r_[True, found[1:] != found[:-1]]])
        elif b > a:
            sets.append(mixed((word[a:b] * factors[:b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(empty)
    return sets


class Sketcher:
    """One-permutation MinHash: a set's hashes fall into bins, and each bin keeps its smallest.

    An empty bin takes the value of the first filled one in a random order of its own
    (optimal densification), so two sets agree in a bin with the probability of their
    similarity. Bins form bands; sets that agree in a whole band are candidates.
    """

    def __init__(self, bands: int, rows: int):
        self.bands, self.rows, self.bins = bands, rows, bands * rows
        rng = np.random.default_rng(11)
        self.order = np.argsort(rng.random((self.bins, self.bins)), axis=1).astype(np.uint16)
        self.factors = rng.integers(1, 1 << 63, rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def band_keys(self, hashes: np.ndarray) -> np.ndarray:
        """One key for each band of a set of sorted hashes that isn't empty."""
        at = ((hashes >> np.uint64(32)) * np.uint64(self.bins) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        filled = at[first]
        values = np.zeros(self.bins, np.uint64)
        values[filled] = hashes[first]
        if len(filled) < self.bins:
            open_bins = np.setdiff1d(np.arange(self.bins), filled, assume_unique=True)
            values[open_bins] = hashes[first][self.order[np.ix_(open_bins, filled)].argmin(axis=1)]
        keys = (values.reshape(self.bands, self.rows) * self.factors).sum(axis=1, dtype=np.uint64)
        return mixed(keys + np.arange(self.bands, dtype=np.uint64))
