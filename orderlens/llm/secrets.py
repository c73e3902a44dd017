"""Secrets in texts: fixed patterns, and passwords by the cost of guessing them.

A value in a credential context ("password: ...") counts as a secret if an attacker
needs many guesses for it. The cost is the cheapest way to cut the value into words,
dates, repeats, keyboard walks and characters tried one by one.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import bounded_slices, texts_of
from orderlens.llm.byte_pieces import ranked_tokens, read_ranks

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Words before a credential, in English, German, French and Spanish.
CONTEXT_WORDS = ("password", "passwd", "passphrase", "passcode", "pwd", "secret", "token", "api_key", "apikey", "credential", "login", "passwort", "kennwort", "mot de passe", "contraseña", "clave")
CONTEXT = re.compile(rf"(?:{'|'.join(CONTEXT_WORDS)})s?[\"']?\s{{0,3}}(?:is|ist|est|es|[:=]{{1,2}})\s{{0,3}}[\"']?([^\s\"'<>]{{6,}})", re.I)
#: Guesses, as a power of ten, from which a value counts as a secret.
LEAST_GUESSES = 8.0
KINDS = ("assign", "access", "hex", "guess")

ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "qwertzuiop", "azertyuiop", "abcdefghijklmnopqrstuvwxyz",
        "1qaz", "2wsx", "3edc", "4rfv", "5tgb", "6yhn", "7ujm", "8ik", "9ol")
#: Each character with those next to it on a keyboard row or column, or in the alphabet.
NEXT = {a + b for row in ROWS for a, b in zip(row, row[1:], strict=False)} | {b + a for row in ROWS for a, b in zip(row, row[1:], strict=False)}
DATE = re.compile(r"(?:(?:19|20)\d\d[-/.]?(?:0?[1-9]|1[0-2])[-/.]?(?:0?[1-9]|[12]\d|3[01])|(?:0?[1-9]|[12]\d|3[01])[-/.]?(?:0?[1-9]|1[0-2])[-/.]?(?:(?:19|20)\d\d|\d\d)|(?:19|20)\d\d)")
LONGEST_WORD, LONGEST_DATE = 16, 10


def word_ranks(ranks: bytes) -> dict[str, int]:
    """Lower-case words of a public vocabulary by how common they are, 1 for the first."""
    words: dict[str, int] = {}
    for token in ranked_tokens(ranks):
        word = token.decode("utf-8", "ignore").strip().lower()
        if len(word) >= 3 and word.isalpha():
            words.setdefault(word, len(words) + 1)
    return words


def guess_cost(value: str, words: dict[str, int]) -> float:
    """Guesses needed for ``value``, as a power of ten: the cheapest cut into known patterns.

    Each further part costs a little more, for the attacker must guess the cut too.
    """
    low = value.lower()
    alphabet = math.log10(max(10, sum(n for n, has in ((26, low != value or value.islower()), (26, low != value), (10, any(c.isdigit() for c in value)), (33, not value.isalnum())) if has)))
    cost = [0.0] + [math.inf] * len(value)
    run = walk = 0
    for end in range(1, len(value) + 1):
        cost[end] = cost[end - 1] + alphabet
        run = run if end > 1 and value[end - 1] == value[end - 2] else end - 1
        walk = walk if end > 1 and low[end - 2:end] in NEXT else end - 1
        if end - run >= 3:
            cost[end] = min(cost[end], cost[run] + alphabet + math.log10(end - run) + 0.3)
        if end - walk >= 3:
            cost[end] = min(cost[end], cost[walk] + 1.7 + math.log10(end - walk) + 0.3)
        for start in range(max(0, end - LONGEST_WORD), end - 2):
            part = low[start:end]
            if rank := words.get(part):
                capitals = 0.3 if value[start:end] != part else 0.0
                cost[end] = min(cost[end], cost[start] + math.log10(rank + 1) + capitals + 0.3)
            if end - start <= LONGEST_DATE and part[-1].isdigit() and part[0].isdigit() and DATE.fullmatch(part):
                cost[end] = min(cost[end], cost[start] + math.log10(366 * 120) + 0.3)
    return cost[-1]


def _joined(spans: list[tuple]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches of text that the spans cover."""
    starts, ends = [], []
    for start, end, *_ in sorted(spans):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start), ends.append(end)
    return starts, ends


def _overlaps(taken: tuple[list[int], list[int]], start: int, end: int) -> bool:
    before = bisect_left(taken[0], end)
    return before > 0 and taken[1][before - 1] > start


def find_in(text: str, words: dict[str, int], least_guesses: float = LEAST_GUESSES) -> list[tuple[int, int, str, float | None]]:
    """Spans (start, end, kind, guesses) in order; guesses only for values judged by them."""
    low = text.lower()
    found: list[tuple[int, int, str, float | None]] = []
    if any(k in low for k in ("password", "passwd", "secret", "token", "api")):
        found += [(*m.span(), "assign", None) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(*m.span(), "access", None) for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex", None) for m in HEX.finditer(text)]
    if any(k in low for k in CONTEXT_WORDS):
        taken = _joined(found)
        for m in CONTEXT.finditer(text):
            value = m[1].rstrip(".,;:!?)")
            start, end = m.start(1), m.start(1) + len(value)
            if len(value) >= 6 and not _overlaps(taken, start, end) and (guesses := guess_cost(value, words)) >= least_guesses:
                found.append((start, end, "guess", guesses))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def find_secrets(docs: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text", least_guesses: float = LEAST_GUESSES) -> DataFrame:
    """One row (id, secrets) for each row of ``docs``; ``secrets`` lists the spans in the whole text.

    A span has its kind (assign, access, hex or guess), start and end in code points, end
    exclusive, and for ``guess`` the guesses as a power of ten. They come by start, then
    kind. A null or empty text has none. Other columns are not read.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("log10_guesses", pa.float64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ranks(ranks.value)
        for batch in bounded_slices(batches, "text"):
            found = [[{"kind": k, "start": a, "end": b, "log10_guesses": g} for a, b, k, g in find_in(t, words, least_guesses)] for t in texts_of(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(span))], ["id", "secrets"])

    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {id_type}, secrets array<struct<kind string, start long, end long, log10_guesses double>>").withColumnRenamed("id", id_column)
