"""Benchmark passages in training documents, found by winnowed fingerprints.

Of every window of ten words, the smallest hash of a seven-word run is its fingerprint.
A passage of ten words that a document shares with a benchmark item has the same
fingerprint on both sides, so no shared window is missed. Fingerprints that meet are
extended to their whole windows, and equal windows are hits. Items of fewer words are
one window, which is its own fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.llm.batches import bounded_slices
from orderlens.llm.shingles import mixed
from orderlens.plans.workspace import new_run_dir

WINDOW_WORDS, RUN_WORDS = 10, 7
#: Bytes hashed at a time; longer words are hashed whole.
CHUNK = 1 << 20
#: The filter for documents has at most 2**LARGEST_FILTER bits (8 MB), however many items there are.
LARGEST_FILTER = 26

_rng = np.random.default_rng(1_910)
#: A random number for each byte of a word, the same for a letter in upper and lower case; 0 for all other bytes.
BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
for _first, _last in ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)):
    BYTE_VALUES[_first:_last + 1] = 0
STEP = int(_rng.integers(1, 1 << 63)) * 2 + 1
UP, DOWN = np.uint64(STEP % 2**64), np.uint64(pow(STEP, -1, 2**64))


@cache
def _usual_powers(base: np.uint64) -> np.ndarray:
    return np.multiply.accumulate(np.full(CHUNK, base))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return _usual_powers(base)[:count] if count <= CHUNK else np.multiply.accumulate(np.full(count, base))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of the texts, and where each text's words begin and end among them."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(content or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = BYTE_VALUES[data] != 0
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    after = ~inside[1:]
    after[edges - 1] = True
    ends = np.flatnonzero(inside[:-1] & after) + 1
    hashes = np.empty(len(starts), np.uint64)
    cuts = np.unique(np.r_[np.searchsorted(starts, np.arange(0, len(data), CHUNK)), len(starts)])
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        part = data[starts[a]:ends[b - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[part] * _powers(UP, len(part)), out=sums[1:])
        first, last = starts[a:b] - starts[a], ends[a:b] - starts[a]
        # Dividing by the power of the place makes a word's sum the same wherever it stands.
        hashes[a:b] = (sums[last] - sums[first]) * _powers(DOWN, int(first[-1]) + 1)[first]
    return mixed(hashes), np.searchsorted(starts, bounds)


def windows(words: np.ndarray, bounds: np.ndarray, sizes: Iterable[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each size the places of all windows of so many words, their fingerprints and their hashes."""
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))
    wanted, runs, hashes = set(sizes), {}, np.zeros(len(words), np.uint64)
    for size in range(1, min(max(wanted, default=0), len(words)) + 1):
        hashes = hashes[:len(words) - size + 1] * UP + words[size - 1:]
        if size == RUN_WORDS or size in wanted:
            runs[size] = mixed(hashes + np.uint64(size))
    for size in sorted(wanted & runs.keys()):
        at = np.flatnonzero(left[:len(runs[size])] >= size)
        prints = runs[size]
        if size == WINDOW_WORDS:
            prints = np.min([runs[RUN_WORDS][k:len(prints) + k] for k in range(WINDOW_WORDS - RUN_WORDS + 1)], axis=0)
        yield size, at, prints[at], runs[size][at]


def benchmark_windows(benchmark: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(item, size, print, window) for every window of every item; ids as text, a missing one as the empty text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            words, bounds = word_hashes(batch.column("text"))
            own_size = np.repeat(np.minimum(np.diff(bounds), WINDOW_WORDS), np.diff(bounds))
            for size, at, prints, hashes in windows(words, bounds, np.unique(own_size[own_size > 0]).tolist()):
                own = own_size[at] == size
                item = batch.column("item").take(pa.array(np.searchsorted(bounds, at[own], "right") - 1))
                yield pa.RecordBatch.from_arrays([item, pa.array(np.full(own.sum(), size, np.int32)), pa.array(prints[own].view(np.int64)), pa.array(hashes[own].view(np.int64))], ["item", "size", "print", "window"])

    rows = benchmark.select(F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("item"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "item string, size int, print long, window long").distinct()


def hash_filter(index: DataFrame, bits: int) -> np.ndarray:
    """A bit for the top ``bits`` bits of every fingerprint and window hash, as 64-bit numbers."""
    slot = F.explode(F.array(*[F.shiftrightunsigned(c, 64 - bits) for c in ("print", "window")])).alias("slot")
    held = index.select(slot).select(F.shiftright("slot", 6).alias("at"), F.expr("shiftleft(1L, cast(slot & 63 as int))").alias("bit")).groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(1 << bits >> 6, np.uint64)
    out[held["at"].to_numpy()] = held["bits"].to_numpy().view(np.uint64)
    return out


def _holds(held: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes >> np.uint64(58 - (len(held).bit_length() - 1))
    return (held[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def find_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row (id, n_words, n_hit, items) for each row of ``docs``.

    A word is a run of digits, letters and other characters beyond ASCII; A to Z count as
    lower case. ``n_hit`` counts the document's words within any occurrence of a window of
    an item, and ``items`` lists the ids of these items as text, in order. A null or empty
    text has no words, on either side. Repeated documents are judged each; items that
    share an id count as one. Other columns are not read.

    Documents are read once. A filter of bounded size drops nearly all of their windows
    there; what passes is joined with the items' own windows, which decide. Documents
    that hit the same windows share one list of items, so a passage in many documents and
    many items is never paired out.
    """
    spark, root = docs.sparkSession, new_run_dir(docs.sparkSession, "benchmark-passages")
    benchmark_windows(benchmark, item_column, item_text_column).write.parquet(f"{root}/index")
    index = spark.read.parquet(f"{root}/index")
    sizes = sorted(r["size"] for r in index.select("size").distinct().collect())
    bits = min(LARGEST_FILTER, max(12, (index.count() * 32).bit_length()))
    sent = spark.sparkContext.broadcast(hash_filter(index, bits))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            words, bounds = word_hashes(batch.column("text"))
            found = [np.empty((0, 4), np.int64)]
            for size, at, prints, hashes in windows(words, bounds, sizes):
                likely = np.flatnonzero(_holds(sent.value, prints))
                likely = likely[_holds(sent.value, hashes[likely])]
                found.append(np.stack([at[likely], np.full(len(likely), size), prints[likely].view(np.int64), hashes[likely].view(np.int64)], axis=1))
            place, size, prints, hashes = np.concatenate(found).T
            row = np.searchsorted(bounds, place, "right") - 1
            order = np.lexsort((place, hashes, row))
            row, place, size, prints, hashes = (x[order] for x in (row, place, size, prints, hashes))
            first = np.r_[True, (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])][:len(row)]
            marks = pa.StructArray.from_arrays([pa.array(place - bounds[row]), pa.array(size.astype(np.int32)), pa.array(prints), pa.array(hashes), pa.array(first)], ["start", "size", "print", "window", "first"])
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(ends), marks)], ["id", "n_words", "marks"])

    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    marked = texts.mapInArrow(run, f"id {id_type}, n_words long, marks array<struct<start: long, size: int, print: long, window: long, first: boolean>>")
    marked.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{root}/documents")
    marked = spark.read.parquet(f"{root}/documents")

    known = index.select("size", "print", "window").distinct()
    hits = marked.select("row", F.inline("marks")).join(known, ["size", "print", "window"])
    # Each hit adds the words after the end of all earlier ones.
    end = F.col("start") + F.col("size")
    earlier = F.max(end).over(Window.partitionBy("row").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(earlier, F.lit(0))))
    # Documents with the same set of windows have the same two digests of it.
    digest = lambda seed: F.bit_xor(F.when(F.col("first"), F.xxhash64("window", F.lit(seed)))).alias(f"set_{seed}")
    judged = hits.withColumn("fresh", fresh).groupBy("row").agg(F.sum("fresh").alias("n_hit"), digest(1), digest(2)).checkpoint()
    chosen = judged.groupBy("set_1", "set_2").agg(F.min("row").alias("row"))
    pairs = hits.where("first").join(chosen, "row").join(index, ["size", "print", "window"]).select("set_1", "set_2", "item").distinct()
    items = pairs.groupBy("set_1", "set_2").agg(F.sort_array(F.collect_list("item")).alias("items"))
    told = marked.select("row", "id", "n_words").join(judged.join(items, ["set_1", "set_2"]), "row", "left")
    return told.select(F.col("id").alias(id_column), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
