"""Packing documents into training sequences of equal length.

Documents become token pieces no longer than a sequence. The pieces are dealt out at
random to groups of bounded size, and each group is packed by best fit followed by a
local search: pieces move from the emptiest sequence into the gaps of others, alone or
in exchange for smaller ones (one for one, two for one, one for two). Every step makes
a full sequence fuller and the emptiest emptier, which raises the sum of squared fill,
until sequences run empty and drop out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import bounded_slices, texts_of
from orderlens.llm.byte_pieces import encoder, read_ranks, token_ids

#: Pieces packed together; a group wastes part of one sequence at most more than all at once.
GROUP_PIECES = 12_000
#: A search ends after so many sequences in a row that didn't run empty.
PATIENCE = 150


def token_pieces(docs: DataFrame, ranks_file: str, sequence_length: int, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces (id, piece, start, length, tokens) of every document's tokens and one end token.

    ``tokens`` are little-endian unsigned 32-bit ids, as training loaders read them. A
    document over ``sequence_length`` is cut into pieces of that length, the first one
    shorter if need be. A null or empty text is the end token alone. Repeated rows give
    repeated pieces; columns of other names are not read.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(ranks.value)
        for batch in bounded_slices(batches, "text"):
            row, piece, start, length, tokens = [], [], [], [], []
            for i, text in enumerate(texts_of(batch, "text")):
                ids = np.array([*token_ids(encoding, text), end_id], dtype="<u4").tobytes()
                n = len(ids) // 4
                cuts = [0, *range(n % sequence_length or sequence_length, n + 1, sequence_length)]
                for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    row.append(i), piece.append(k), start.append(a), length.append(b - a), tokens.append(ids[4 * a:4 * b])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(tokens, pa.binary())],
                ["id", "piece", "start", "length", "tokens"])

    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {id_type}, piece int, start long, length long, tokens binary").withColumnRenamed("id", id_column)


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each item: largest items first, each into the fullest bin that takes it."""
    bins, open_bins, count = np.empty(len(sizes), np.int64), {}, 0
    free = 0  # bit g is set if a bin has a gap of g
    order = np.argsort(-sizes, kind="stable")
    for i, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        if fits := free >> size:
            gap = size + (fits & -fits).bit_length() - 1
            b = open_bins[gap].pop()
            if not open_bins[gap]:
                free ^= 1 << gap
        else:
            b, gap, count = count, capacity, count + 1
        bins[i] = b
        if gap > size:
            open_bins.setdefault(gap - size, []).append(b)
            free |= 1 << (gap - size)
    return bins


def exchange(sizes: np.ndarray, bins: np.ndarray, capacity: int, patience: int = PATIENCE) -> np.ndarray:
    """The bins after a local search that empties as many as it can."""
    bins = bins.copy()
    fill = np.bincount(bins, weights=sizes).astype(np.int64)
    least = -(-int(sizes.sum()) // capacity)
    emptied = True
    while emptied and np.count_nonzero(fill) > least:
        emptied, failed = False, 0
        items = np.flatnonzero(fill[bins] < capacity)
        size, at = sizes[items], bins[items]
        order = np.lexsort((size, at))
        one, two = order[:-1], order[1:]  # neighbours by size in one bin, as pairs to exchange
        both = at[one] == at[two]
        one, two = one[both], two[both]
        pair_size = size[one] + size[two]

        def place(moving: np.ndarray, source: int) -> bool:
            """Put items into another bin, for nothing or for less than their size."""
            need = int(size[moving].sum())
            gap = capacity - fill
            gap[source] = -1
            gap[fill == 0] = -1
            open_gap = np.where(gap >= need, gap, capacity + 1)
            target, back = int(open_gap.argmin()), np.empty(0, np.int64)
            if open_gap[target] > capacity:
                room = gap[at]
                spare = np.where((room > 0) & (size < need) & (size + room >= need), size + room - need, capacity)
                best = int(spare.argmin())
                if spare[best] < capacity:
                    back = np.array([best])
                elif len(moving) == 1 and len(one):
                    room = np.where(at[one] == at[two], gap[at[one]], -1)
                    spare = np.where((room > 0) & (pair_size < need) & (pair_size + room >= need), pair_size + room - need, capacity)
                    best = int(spare.argmin())
                    if spare[best] < capacity:
                        back = np.array([one[best], two[best]])
                if not len(back):
                    return False
                target = int(at[back[0]])
            moved = need - int(size[back].sum())
            at[moving], at[back] = target, source
            fill[target] += moved
            fill[source] -= moved
            return True

        for source in np.argsort(fill, kind="stable"):
            if failed >= patience:
                break
            if not 0 < fill[source] < capacity:
                continue
            moved = True
            while moved and fill[source]:
                own = np.flatnonzero(at == source)
                own = own[np.argsort(-size[own], kind="stable")]
                moved = any(place(own[k:k + 1], source) for k in range(min(len(own), 8))) or len(own) > 1 and place(own[:2], source)
            failed = 0 if not fill[source] else failed + 1
            emptied |= not fill[source]
        bins[items] = at
    return bins


def pack(pieces: DataFrame, sequence_length: int, length_column: str = "length") -> DataFrame:
    """``pieces`` with the sequence each lies in (``sequence_id``) and its ``offset`` there.

    Offsets have no gaps from 0. Every row is placed, repeated ones too; an empty table
    gives an empty table. Lengths must be from 1 to ``sequence_length``. Existing columns
    named ``sequence_id`` or ``offset`` are replaced. The pieces are written to the
    checkpoint folder once, so that tokens aren't made twice and a lost executor costs
    its own share only.
    """
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    names = pieces.columns
    spread = pieces.withColumn("packing_group", F.pmod(F.xxhash64(*[c for c in names if pieces.schema[c].dataType.typeName() in ("long", "integer", "string")]), F.lit(groups)))

    def run(table: pa.Table) -> pa.Table:
        sizes = table.column(length_column).to_numpy().astype(np.int64)
        bins = exchange(sizes, best_fit(sizes, sequence_length), sequence_length)
        order = np.argsort(bins, kind="stable")
        new = np.r_[True, np.diff(bins[order]) > 0]
        before = np.cumsum(sizes[order]) - sizes[order]
        offset, number = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
        offset[order] = before - np.maximum.accumulate(np.where(new, before, 0))
        number[order] = np.cumsum(new) - 1
        group = table.column("packing_group")[0].as_py()
        return table.drop_columns("packing_group").append_column("sequence_id", pa.array(group << 32 | number)).append_column("offset", pa.array(offset))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return spread.groupBy("packing_group").applyInArrow(run, f"{schema}, sequence_id long, offset long")
