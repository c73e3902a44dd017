"""SentencePiece BPE encoding by vectorised merge rounds, and decoding.

The distinct words of many texts lie in one flat symbol array. Each round finds
every word's best-ranked adjacent pair with one segmented minimum, merges it in all
words at once from the left, and compacts the array, until no word has a pair left.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderlens.llm.batches import KeyIndex, bounded_slices, texts_of

SPACE = "▁"
#: A piece holds spaces only at its start, so no merge crosses the start of such a unit.
UNIT = re.compile(" *[^ ]+| +")
NO_PAIR = np.int32(2**31 - 1)
CACHED_UNITS, LONGEST_CACHED = 300_000, 48
#: Longer words would need too many rounds; their pairs wait in a queue instead.
LONGEST_IN_ROUNDS = 1000


class PieceCodec:
    """Encoder and decoder for a byte-fallback BPE model with a dummy space before the text.

    The model must leave texts as they are (no normalisation, white space kept);
    another one is refused rather than encoded differently from its own library.
    """

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        size = self.library.vocab_size()
        pieces = [self.library.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i))]
        if self.library.encode("  a ﬁ ") and self.library.decode(self.library.encode("  a ﬁ ")) != "  a ﬁ ":
            raise ValueError("the model normalises texts; only models that keep them as they are can be encoded")
        if any(SPACE in pieces[i].lstrip(SPACE) for i in plain):
            raise ValueError("the model has pieces that span words")
        self.byte_ids = np.array([self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        # A character that is no piece gets a symbol beyond the vocabulary.
        self.size = size
        self.symbol = np.arange(0x110000, dtype=np.int32) + size
        symbol_of = {pieces[i]: i for i in plain}
        for piece, i in symbol_of.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        _, rank = np.unique([-self.library.get_score(i) for i in range(size)], return_inverse=True)
        pairs, made = [], []
        best_use = np.full(size, NO_PAIR)
        for piece, i in symbol_of.items():
            for cut in range(1, len(piece)):
                parts = [symbol_of.get(x, int(self.symbol[ord(x)]) if len(x) == 1 else -1) for x in (piece[:cut], piece[cut:])]
                if min(parts) >= 0:
                    pairs.append(parts[0] << 32 | parts[1])
                    made.append(i)
                    for x in parts:
                        if x < size:
                            best_use[x] = min(best_use[x], rank[i])
        self.piece_of = dict(zip(pairs, made, strict=True))
        self.pairs, self.made = KeyIndex(np.array(pairs, dtype=np.uint64)), np.array(made, dtype=np.int32)
        self.rank = rank.astype(np.int32)
        # All occurrences of a pair may merge in one round only if the merged piece can't
        # take part in a better pair, and no other piece has the same score.
        alone = np.bincount(rank, minlength=size)[rank] == 1
        self.together = alone & (best_use > rank)
        self.bytes_of = [b"" if self.library.is_control(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        for b, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([b])
        self.units: dict[str, bytes] = {}

    def _pairs_at(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece made by each pair of symbols and its rank."""
        at = self.pairs.find(left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64))
        made = np.where(at >= 0, self.made[at], -1)
        return made, np.where(at >= 0, self.rank[made], NO_PAIR)

    def merge(self, words: list[str]) -> list[bytes]:
        """Ids of each word (as 32-bit integers), its spaces written as the space symbol."""
        if not words:
            return []
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        sizes = np.array([len(w) for w in words])
        symbols, word = self.symbol[codes], np.repeat(np.arange(len(words)), sizes)
        made, rank = np.full(len(symbols), -1, np.int32), np.full(len(symbols), NO_PAIR)
        inner = np.flatnonzero(word[:-1] == word[1:])
        made[inner], rank[inner] = self._pairs_at(symbols[inner], symbols[inner + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            length = np.diff(np.r_[starts, len(word)])
            best = np.repeat(np.minimum.reduceat(rank, starts), length)
            over = best == NO_PAIR
            if over.any():
                done.append((word[over], symbols[over]))
                keep = ~over
                symbols, word, made, rank, best = symbols[keep], word[keep], made[keep], rank[keep], best[keep]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == best)
            # In a row of overlapping matches, every second one merges, from the left.
            head = np.r_[True, np.diff(at) > 1]
            first = np.maximum.accumulate(np.where(head, np.arange(len(at)), 0))
            take = (np.arange(len(at)) - first) % 2 == 0
            leading = np.r_[True, word[at[1:]] != word[at[:-1]]]
            at = at[take & (leading | self.together[made[at]])]
            symbols[at] = made[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            symbols, word, made, rank = symbols[keep], word[keep], made[keep], rank[keep]
            near = np.zeros(len(symbols), bool)
            near[at] = near[at[at > 0] - 1] = True
            changed = np.flatnonzero(near)
            made[changed], rank[changed] = -1, NO_PAIR
            changed = changed[changed < len(symbols) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            made[changed], rank[changed] = self._pairs_at(symbols[changed], symbols[changed + 1])
        word = np.concatenate([w for w, _ in done])
        order = np.argsort(word, kind="stable")
        symbols = np.concatenate([s for _, s in done])[order]
        return self._with_bytes(symbols, np.searchsorted(word[order], np.arange(len(words) + 1)))

    def merge_long(self, word: str) -> bytes:
        """The ids of one word, by merging its best pair, the leftmost of equals, until none is left."""
        symbols = self.symbol[np.frombuffer(word.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)].tolist()
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue: list[tuple[int, int, int, int]] = []

        def add(left: int) -> None:
            right = after[left]
            if right < end and (made := self.piece_of.get(symbols[left] << 32 | symbols[right])) is not None:
                heappush(queue, (int(self.rank[made]), left, symbols[left], symbols[right]))

        for left in range(end - 1):
            add(left)
        while queue:
            _, left, first, second = heappop(queue)
            right = after[left]
            if symbols[left] != first or right >= end or symbols[right] != second:
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = self.piece_of[first << 32 | second], -1
            after[left] = after[right]
            if after[left] < end:
                before[after[left]] = left
            add(left)
            if before[left] >= 0:
                add(before[left])
        left_over = np.array([s for s in symbols if s >= 0])
        return self._with_bytes(left_over, np.array([0, len(left_over)]))[0]

    def _with_bytes(self, symbols: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The ids of each word as 32-bit integers, characters outside the vocabulary spelt as bytes."""
        flat, cuts = symbols.astype("<i4").tobytes(), (bounds * 4).tolist()
        out = [flat[a:b] for a, b in itertools.pairwise(cuts)]
        outside = np.flatnonzero(symbols >= self.size)
        for w in np.unique(np.searchsorted(bounds, outside, side="right") - 1).tolist():
            ids: list[int] = []
            for s in symbols[bounds[w]:bounds[w + 1]].tolist():
                ids += [s] if s < self.size else self.byte_ids[list(chr(s - self.size).encode("utf-8", "replace"))].tolist()
            out[w] = np.array(ids, dtype="<i4").tobytes()
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, without begin or end marks; none for an empty text."""
        split = [UNIT.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        if len(self.units) > CACHED_UNITS:
            self.units.clear()
        new = list(set().union(*split).difference(self.units))
        short = [u for u in new if len(u) <= LONGEST_IN_ROUNDS]
        ids = dict(zip(short, self.merge([u.replace(" ", SPACE) for u in short]), strict=True))
        ids |= {u: self.merge_long(u.replace(" ", SPACE)) for u in new if len(u) > LONGEST_IN_ROUNDS}
        long = {u: ids.pop(u) for u in new if len(u) > LONGEST_CACHED}
        self.units |= ids
        known = self.units | long if long else self.units
        return [np.frombuffer(b"".join(map(known.__getitem__, units)), dtype="<i4") for units in split]

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the dummy space before it."""
        try:
            if not ids or min(ids) <= 2:
                return self.library.decode(ids)
            text = b"".join(map(self.bytes_of.__getitem__, ids)).decode()
        except UnicodeDecodeError:
            return self.library.decode(ids)
        return text.removeprefix(" ") if self.bytes_of[ids[0]].startswith(b" ") else text


_codecs: dict[int, PieceCodec] = {}


def _codec(model: bytes) -> PieceCodec:
    """One codec for each Python process and model; it keeps the words it has seen."""
    key = hash(model)
    if key not in _codecs:
        _codecs[key] = PieceCodec(model)
    return _codecs[key]


def encode_texts(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, ids) for each row of ``docs``: ``ids`` are the piece ids of the whole text.

    A null or empty text has no ids. Repeated rows are encoded each; other columns of
    ``docs`` are not read, so their names don't matter. The model file is read here and
    sent to the tasks; its size doesn't depend on the data.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in bounded_slices(batches, "text"):
            ids = codec.encode(texts_of(batch, "text"))
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = np.concatenate(ids).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))], ["id", "ids"])

    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {id_type}, ids array<int>").withColumnRenamed("id", id_column)


def decode_ids(encoded: DataFrame, model_file: str, ids_column: str = "ids", text_column: str = "decoded") -> DataFrame:
    """``encoded`` with a column for the text of its ids; null ids give the empty text.

    An existing column named ``text_column`` is replaced.
    """
    model = encoded.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        codec = _codec(model.value)
        return pa.array([codec.decode(x.as_py() or []) for x in ids], pa.string())

    return encoded.withColumn(text_column, decode(F.col(ids_column)))
