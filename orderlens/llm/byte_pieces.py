"""Byte-level BPE token ids, from a public rank file."""

from __future__ import annotations

import base64
import re
from pathlib import Path

import tiktoken

#: How the vocabulary's own tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space as the split pattern knows it, in runs that its matcher has no stack for.
LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def ranked_tokens(ranks: bytes) -> dict[bytes, int]:
    """Each token's bytes with its rank, in the order of the file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


_encoders: dict[int, tiktoken.Encoding] = {}


def read_ranks(path: str) -> bytes:
    return Path(path).read_bytes()


def encoder(ranks: bytes) -> tiktoken.Encoding:
    """One encoder for each Python process and vocabulary; names of special tokens are ordinary text."""
    key = hash(ranks)
    if key not in _encoders:
        _encoders[key] = tiktoken.Encoding(f"ranks-{key}", pat_str=SPLIT, mergeable_ranks=ranked_tokens(ranks), special_tokens={})
    return _encoders[key]


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a whole text, whatever white space it holds.

    A run of white space is one part of the split but for its last character, which
    belongs to the word after it. Very long runs are cut out and encoded as that part.
    """
    if len(text) < 100_000:
        return encoding.encode_ordinary(text)
    ids, at = [], 0
    for gap in LONG_GAP.finditer(text):
        end = gap.end() - (gap.end() < len(text))
        ids += encoding.encode_ordinary(text[at:gap.start()]) + encoding._encode_single_piece(text[gap.start():end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])
