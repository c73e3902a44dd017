"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word's
probability is the sum over all ways to cut it into pieces, by a forward pass over its
characters; a text's is the product over its words. The piece probabilities are learned
from labelled documents by expectation-maximisation over the same segmentations.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderlens.llm.batches import KeyIndex, bounded_slices, texts_of

#: Labelled documents that are learned from, for each language at most.
TRAINING_DOCUMENTS = 200
UNKNOWN = "und"
LETTERS = regex.compile(r"\p{L}+")
#: Probabilities of longer words are kept as logs, since plain numbers would vanish.
PLAIN_LETTERS = 31
#: Probability of a character that no piece covers.
STRANGE = 1e-8
CACHED_WORDS = 400_000
CACHED_LETTERS = 12_000_000
ROUNDS = 3
BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class LanguageModel:
    """``share[p, l]``: probability of piece p in language l; one more row for no piece."""

    languages: list[str]
    pieces: list[str]
    share: np.ndarray


def vocabulary(model_file: str) -> list[str]:
    """Lower-case pieces of letters, a space before those that begin a word."""
    library = SentencePieceProcessor(model_file=model_file)
    texts = (library.id_to_piece(i).replace("▁", " ").lower() for i in range(library.vocab_size()))
    return sorted({t for t in texts if LETTERS.fullmatch(t.removeprefix(" "))} | {" "})


def words_of(text: str) -> list[str]:
    """Lower-case words with a space before."""
    return [" " + w for w in LETTERS.findall(text.lower())]


@dataclass
class Scale:
    """How probabilities are kept, as they are or as logs: their product, sum, one and zero."""

    times: np.ufunc
    plus: np.ufunc
    one: float
    zero: float
    logs: bool

    def of(self, chance: np.ndarray | float) -> np.ndarray | float:
        with np.errstate(divide="ignore"):
            return np.log(chance) if self.logs else chance


PLAIN, LOGS = Scale(np.multiply, np.add, 1.0, 0.0, False), Scale(np.add, np.logaddexp, 0.0, -np.inf, True)


class Lattice:
    """All segmentations of words into the pieces of a vocabulary."""

    def __init__(self, pieces: list[str]):
        self.none = len(pieces)
        keys, length = np.zeros(len(pieces), np.uint64), np.array([*map(len, pieces)])
        self.longest = int(length.max())
        for n in np.unique(length):
            at = np.flatnonzero(length == n)
            keys[at] = self._keys(self._codes([pieces[i] for i in at]), n)[-1][:, 0]
        self.index = KeyIndex(keys)

    @staticmethod
    def _codes(words: list[str]) -> np.ndarray:
        width = max(map(len, words))
        return np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), width).astype(np.uint64)

    @staticmethod
    def _keys(codes: np.ndarray, longest: int) -> list[np.ndarray]:
        """For each length from 1, a key of every run of so many characters."""
        keys = [codes + np.uint64(1)]
        for n in range(1, min(longest, codes.shape[1])):
            keys.append(keys[-1][:, :-1] * BASE + codes[:, n:] + np.uint64(1))
        return keys

    def edges(self, words: list[str]) -> list[np.ndarray]:
        """For each length from 1, the piece at every position of the words, or ``none``."""
        out = []
        for key in self._keys(self._codes(words), self.longest):
            found = self.index.find(key.ravel()).reshape(key.shape)
            out.append(np.where(found < 0, self.none, found))
        return out

    @staticmethod
    def forward(edges: list[np.ndarray], share: np.ndarray, scale: Scale) -> np.ndarray:
        """[position, word, language]: probability of the characters before the position.

        ``share`` and the result are on the given scale.
        """
        count, width = edges[0].shape
        seen = np.full((width + 1, count, share.shape[1]), scale.zero)
        seen[0], strange = scale.one, scale.of(STRANGE)
        for end in range(1, width + 1):
            for n, piece in enumerate(edges[:end], 1):
                chance = share[piece[:, end - n]]
                scale.plus(seen[end], scale.times(seen[end - n], np.maximum(chance, strange) if n == 1 else chance), out=seen[end])
        return seen

    def by_length(self, words: list[str]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Positions and edges of words of one length each, some thousands at a time."""
        length = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(length, kind="stable")
        for same in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
            step = max(1, 8192 * 32 // max(32, int(length[same[0]])))
            for k in range(0, len(same), step):
                at = same[k:k + step]
                yield at, self.edges([words[i] for i in at.tolist()])

    def log_chance(self, words: list[str], share: np.ndarray) -> np.ndarray:
        """[word, language]: log of the sum over all segmentations."""
        out, logs = np.zeros((len(words), share.shape[1])), LOGS.of(share)
        for at, edges in self.by_length(words) if words else ():
            if edges[0].shape[1] <= PLAIN_LETTERS:
                out[at] = np.log(self.forward(edges, share, PLAIN)[-1])
            else:
                out[at] = self.forward(edges, logs, LOGS)[-1]
        return out

    def expected(self, words: list[str], counts: np.ndarray, share: np.ndarray) -> np.ndarray:
        """[piece, language]: how often each piece is expected in words seen so often."""
        out = np.zeros_like(share)
        for at, edges in self.by_length(words):
            width = edges[0].shape[1]
            scale = PLAIN if width <= PLAIN_LETTERS else LOGS
            shares, strange = scale.of(share), scale.of(STRANGE)
            before = self.forward(edges, shares, scale)
            after = np.full_like(before, scale.zero)
            after[width] = scale.of(counts[at]) - before[width] if scale.logs else counts[at] / before[width]
            for start in range(width - 1, -1, -1):
                for n in range(1, min(len(edges), width - start) + 1):
                    piece = edges[n - 1][:, start]
                    chance = shares[piece]
                    chance = np.maximum(chance, strange) if n == 1 else chance
                    scale.plus(after[start], scale.times(after[start + n], chance), out=after[start])
                    used = scale.times(scale.times(before[start], chance), after[start + n])
                    used = np.exp(used) if scale.logs else used
                    for k in range(share.shape[1]):
                        out[:, k] += np.bincount(piece, used[:, k], len(out))
        return out


def learn_languages(labelled: DataFrame, model_file: str, text_column: str = "text", label_column: str = "lang", id_column: str = "doc_id", documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Piece probabilities by language, from about ``documents`` labelled rows of each.

    The rows are chosen by a hash of their id; rows with a null text or label are left
    out. Only word counts of the chosen rows reach the driver, so their size is bounded
    by ``documents``. Without labelled rows the model knows no language.
    """
    pieces = vocabulary(model_file)
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(label_column).alias("label")).where("text is not null and label is not null")
    sizes = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], pieces, np.zeros((len(pieces) + 1, 0)))
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    share_of = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, documents / sizes[name]))])
    chosen = rows.where(draw < share_of[F.col("label")])
    words = chosen.select("label", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))).alias("word")).groupBy("label", "word").count().toArrow()
    column = {name: i for i, name in enumerate(languages)}
    counted: dict[str, Counter] = {}
    for label, word, n in zip(*(words.column(c).to_pylist() for c in ("label", "word", "count")), strict=True):
        for part in words_of(word):
            counted.setdefault(part, Counter())[column[label]] += n
    counts = np.zeros((len(counted), len(languages)))
    for i, by_language in enumerate(counted.values()):
        for k, n in by_language.items():
            counts[i, k] = n
    lattice, seen = Lattice(pieces), list(counted)
    share = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
    share[-1] = 0
    for _ in range(ROUNDS if seen else 0):
        expected = lattice.expected(seen, counts, share)[:-1]
        # A piece that a language lacks keeps a small part of its overall share.
        smooth = expected + 0.01 * (expected.sum(axis=1, keepdims=True) / max(expected.sum(), 1) * expected.sum(axis=0)) + 1e-3
        share[:-1] = smooth / smooth.sum(axis=0)
    return LanguageModel(languages, pieces, share)


class _Scorer:
    """Scores texts by a model, and keeps the words it has seen."""

    def __init__(self, model: LanguageModel):
        self.model, self.lattice = model, Lattice(model.pieces)
        self.known: dict[str, int] = {}
        self.letters = 0
        self.chance = np.zeros((0, len(model.languages)))

    def score(self, texts: list[str]) -> tuple[list[str], list[float]]:
        if not self.model.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        split = [words_of(t) for t in texts]
        if len(self.known) > CACHED_WORDS or self.letters > CACHED_LETTERS:
            self.known.clear()
            self.letters = 0
            self.chance = self.chance[:0]
        new = list(set().union(*split).difference(self.known))
        self.letters += sum(map(len, new))
        self.known |= dict(zip(new, range(len(self.chance), len(self.chance) + len(new)), strict=True))
        self.chance = np.concatenate([self.chance, self.lattice.log_chance(new, self.model.share)])
        names, scores = [], []
        for words in split:
            if not words:
                names.append(UNKNOWN), scores.append(0.0)
                continue
            total = self.chance[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))].sum(axis=0)
            best = int(total.argmax())
            names.append(self.model.languages[best])
            scores.append(float(1 / np.exp(total - total[best]).sum()))
        return names, scores


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, language, score) for each row of ``docs``, from the whole text alone.

    ``score`` is the language's probability among those of the model. A text that is
    null or has no letter gets ``und`` and 0, as every text does if the model knows no
    language. Equal probabilities go to the first name. Other columns are not read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    scorers: dict[int, _Scorer] = {}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = scorers.setdefault(0, _Scorer(sent.value))
        for batch in bounded_slices(batches, "text"):
            names, scores = scorer.score(texts_of(batch, "text"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["id", "language", "score"])

    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {id_type}, language string, score double").withColumnRenamed("id", id_column)
