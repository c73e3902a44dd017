"""Exact top-k inner-product search with an impact-ordered index.

Vectors lie in blocks. For each dimension a block's index lists its vectors by impact
(their component), in segments of equal quantised impact. A query takes the segments
with the largest contributions first and adds them up. What the rest can still add is
bounded, so at every point some vectors are proven to be outside the top k; once
only few others are left, these are scored exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_VECTORS, QUERY_VECTORS = 8192, 1024
#: Segments of a dimension, at most; larger components share a segment.
SEGMENTS = 1024
#: A query takes segments down to these shares of its largest contribution, and stops
#: once all but a few vectors (``FEW`` times k) are proven to be outside.
LEVELS = (0.02, 0.005, 0.0)
FEW = 8


@dataclass
class ImpactIndex:
    """Postings by dimension and quantised impact; ``first[d, s]`` is where segment s begins."""

    matrix: np.ndarray
    postings: np.ndarray
    segments: np.ndarray
    first: np.ndarray
    shift: int

    @classmethod
    def build(cls, matrix: np.ndarray) -> ImpactIndex:
        low = matrix.min(axis=0)
        shift = max(0, int((matrix.max(axis=0) - low).max() // SEGMENTS).bit_length())
        segment = (matrix - low).T >> shift
        order = np.argsort(segment, axis=1, kind="stable")
        width = int(segment.max()) + 1
        counts = np.stack([np.bincount(s, minlength=width) for s in segment])
        first = np.concatenate([np.zeros((len(counts), 1), np.int64), np.cumsum(counts, axis=1)], axis=1)
        return cls(matrix.astype(np.float64), order, np.take_along_axis(segment, order, axis=1).astype(np.float64), first, shift)

    def members(self, query: np.ndarray, k: int) -> np.ndarray:
        """Vectors that may be among the k best for the query; all others are proven not to be."""
        count, dims = self.matrix.shape
        if count <= k:
            return np.arange(count)
        width = self.first.shape[1] - 1
        step = np.abs(query) << self.shift
        slack = (step - np.abs(query)).sum()  # components within a segment differ by so much
        most = step * (width - 1)
        taken = np.full(dims, width)  # segments from here on, counted from the least useful, are added up
        gain, possible, rows = np.zeros(count), np.arange(count), np.arange(dims)
        for level in LEVELS:
            upto = np.minimum(taken, np.ceil(level * most.max() / np.maximum(step, 1)).astype(np.int64))
            # For negative components of the query the small impacts are the useful ones.
            up = query >= 0
            begin = self.first[rows, np.where(up, upto, width - taken)].tolist()
            end = self.first[rows, np.where(up, taken, width - upto)].tolist()
            parts = [(d, a, b) for d, (a, b) in enumerate(zip(begin, end, strict=True)) if a < b and step[d]]
            if parts:
                worth = [self.segments[d, a:b] * step[d] if up[d] else (width - 1 - self.segments[d, a:b]) * step[d] for d, a, b in parts]
                gain += np.bincount(np.concatenate([self.postings[d, a:b] for d, a, b in parts]), weights=np.concatenate(worth), minlength=count)
            taken = upto
            rest = (np.maximum(taken - 1, 0) * step).sum() + 2 * slack
            possible = np.flatnonzero(gain + rest >= np.partition(gain, count - k)[count - k])
            if len(possible) <= FEW * k:
                break
        return possible


def _packed(rows: DataFrame, group: str, size: int, total: int) -> DataFrame:
    """Vectors in rows of about ``size`` each: (group, ids, dims, values)."""
    groups = max(1, -(-total // size))

    def run(table: pa.Table) -> pa.Table:
        lists = table.column("vector").combine_chunks()
        length = np.diff(lists.offsets.to_numpy())
        matrix = np.zeros((len(length), int(length.max(initial=0))), np.int64)
        matrix[np.repeat(np.arange(len(length)), length), np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)] = lists.flatten().to_numpy()
        return pa.table({group: table.column(group)[:1], "ids": pa.array([table.column("id").to_pylist()], pa.list_(pa.int64())), "dims": pa.array([matrix.shape[1]], pa.int32()), "vectors": pa.array([matrix.tobytes()], pa.binary())})

    keyed = rows.withColumn(group, F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))
    return keyed.groupBy(group).applyInArrow(run, f"{group} int, ids array<long>, dims int, vectors binary")


def nearest(vectors: DataFrame, is_query: Column, k: int, scale: float = 64.0, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Rows (query_id, rank, id, score): the k vectors with the largest inner product for each query.

    Components count as ``floor(scale * x)``. Queries are the rows that ``is_query``
    selects; a query is no candidate for itself. Equal scores go to the smaller id, and
    fewer than k candidates are all returned. Vectors that are null or hold a null or
    non-finite component, and rows without an id, take no part. Of rows that share an id,
    the one whose vector sorts first counts. Shorter vectors count
    as padded with zeros. Blocks of queries meet blocks of vectors, so neither side
    must fit into one task.
    """
    usable = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), is_query.alias("asks"))
            .where(usable & F.col("id").isNotNull())
            .groupBy("id").agg(F.bool_or("asks").alias("asks"), F.min(F.transform("vector", lambda x: F.floor(x * scale))).alias("vector"))).checkpoint()
    total, asking = rows.count(), rows.where("asks").count()
    blocks = _packed(rows.drop("asks"), "block", BLOCK_VECTORS, total)
    asked = _packed(rows.where("asks").drop("asks"), "batch", QUERY_VECTORS, asking)
    pairs = lambda df, name, n, size: df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(max(1, -(-n // size)) - 1))))
    left = pairs(blocks, "batch", asking, QUERY_VECTORS).groupBy("block", "batch")
    right = pairs(asked, "block", total, BLOCK_VECTORS).groupBy("block", "batch")

    def search(block: pa.Table, batch: pa.Table) -> pa.Table:
        out: dict[str, list[np.ndarray]] = {"query_id": [], "vec_id": [], "score": []}
        if block.num_rows and batch.num_rows:
            (ids, stored), (askers, queries) = (
                (np.array(t.column("ids")[0].as_py()), np.frombuffer(t.column("vectors")[0].as_py(), np.int64).reshape(-1, t.column("dims")[0].as_py())) for t in (block, batch))
            dims = min(stored.shape[1], queries.shape[1])
            index = ImpactIndex.build(stored[:, :dims]) if dims else None
            for asker, query in zip(askers.tolist(), queries[:, :dims], strict=True):
                members = index.members(query, k + 1) if index else np.arange(len(ids))
                score = (index.matrix[members] @ query).astype(np.int64) if index else np.zeros(len(ids), np.int64)
                others = ids[members] != asker
                members, score = members[others], score[others]
                if len(score) > k:
                    near = score >= np.partition(score, len(score) - k)[len(score) - k]
                    members, score = members[near], score[near]
                best = np.lexsort((ids[members], -score))[:k]
                out["query_id"].append(np.full(len(best), asker))
                out["vec_id"].append(ids[members[best]])
                out["score"].append(score[best])
        return pa.table({name: pa.array(np.concatenate(x) if x else np.empty(0, np.int64), pa.int64()) for name, x in out.items()})

    found = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("vec_id").alias(id_column), "score")
