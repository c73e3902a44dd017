"""Token ids against the tokenizers' own libraries; packing, search and totals against plain sums."""

import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlens.llm import packing, queries, token_counts
from orderlens.llm.byte_pieces import encoder, read_ranks, token_ids
from orderlens.llm.sentence_pieces import PieceCodec, decode_ids, encode_texts
from orderlens.llm.vector_search import nearest
from tests.llm.conftest import ODD_TEXTS, tokenizer

RANKS = "byte_bpe_50k.tiktoken"


def test_pieces_equal_the_library(llm_spark):
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choices(" ▁aabett heinr12\n.é̀漢", k=rng.randint(0, 60))) for _ in range(400)]
    docs = llm_spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    rows = decode_ids(encode_texts(docs, tokenizer("piece_bpe_32k.model")), tokenizer("piece_bpe_32k.model")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "")
        assert r.ids == ids and r.decoded == library.decode(ids)


def test_long_words_and_long_white_space_equal_the_libraries():
    rng, pieces = random.Random(6), SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    codec = PieceCodec(Path(tokenizer("piece_bpe_32k.model")).read_bytes())
    for text in ("".join(rng.choices("abcdefghijklmnopqrstuvwxyzé日", k=50_000)), "ab" * 20_000, " " * 30_000 + "=" * 5000):
        assert codec.encode([text])[0].tolist() == pieces.encode(text)
    library, encoding = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), encoder(read_ranks(tokenizer(RANKS)))
    for text in (" " * 5_000_000, "a" + "\n" * 5_000_000 + "b", "x  " + " \n\t" * 100_000 + " y" + "\u3000" * 200_000 + "z \n", "".join(rng.choices("ab  \n", k=200_000))):
        assert token_ids(encoding, text) == library.encode(text, add_special_tokens=False).ids


def test_packed_pieces_hold_all_tokens(odd_docs):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    packed = packing.pack(packing.token_pieces(odd_docs, tokenizer(RANKS), 64, 2), 64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packed:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(ODD_TEXTS):
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.tokens for r in pieces), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.length for r in pieces[1:]] == [64] * (len(pieces) - 1)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64


def test_exchange_empties_bins_that_best_fit_leaves():
    sizes = np.array([6, 6, 5, 5, 5, 3])  # three full bins of 10 exist: best fit opens a fourth
    loose = np.arange(6)
    bins = packing.exchange(sizes, loose, 12)
    fill = np.bincount(bins, weights=sizes)
    assert fill.max() <= 12 and np.count_nonzero(fill) == 3


def test_token_totals_follow_inserts_deletes_and_revisions(llm_spark, tmp_path):
    counts = lambda rows: llm_spark.createDataFrame(rows, "doc_id long, source string, lang string, version string, n_tokens long")
    first = counts([(1, "a", "en", "v1", 10), (2, "a", "en", "v1", 5), (3, None, "de", "v1", 7)])
    second = counts([(1, "a", "en", "v1", 12), (3, None, "de", "v2", 8), (4, "b", None, "v1", 1)])
    root = str(tmp_path / "totals")
    assert token_counts.totals(llm_spark, root).count() == 0
    assert token_counts.apply_batch(token_counts.changes_between(None, first), root, 1)
    change = token_counts.changes_between(first, second)
    assert token_counts.apply_batch(change, root, 2)
    assert not token_counts.apply_batch(change, root, 2)
    with pytest.raises(ValueError):
        token_counts.apply_batch(change, root, 4)
    got = {tuple(r) for r in token_counts.totals(llm_spark, root).collect()}
    assert got == {("a", "en", "v1", 1, 12), (None, "de", "v2", 1, 8), ("b", None, "v1", 1, 1)}


def test_token_totals_after_a_change_of_tokenizer(llm_spark, odd_docs, tmp_path, monkeypatch):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    applied, apply = [], token_counts.apply_batch
    monkeypatch.setattr(token_counts, "apply_batch", lambda *args, **named: applied.append(apply(*args, **named)))
    got = {tuple(r) for r in queries.token_totals(llm_spark, str(tmp_path)).collect()}
    assert applied == [True, True, False]
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    tokens = defaultdict(list)
    for i, text in enumerate(ODD_TEXTS):
        tokens[None if i % 4 == 0 else "en"].append(len(library.encode(text or "", add_special_tokens=False).ids))
    assert got == {("s", lang, "byte_bpe_50k", len(n), sum(n)) for lang, n in tokens.items()}


def test_search_matches_brute_force(llm_spark):
    rng = np.random.default_rng(2)
    vectors = [rng.normal(size=6).round(1).tolist() for _ in range(300)]
    vectors[7], vectors[8], vectors[9], vectors[11] = None, [1.0, None], [float("nan")] * 6, vectors[10]
    df = llm_spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in nearest(df, F.col("vec_id") % 10 == 0, 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    whole = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) for i, v in enumerate(vectors) if i not in (7, 8, 9)}
    for q in range(0, 300, 10):
        best = sorted(((int(v @ whole[q]), -i) for i, v in whole.items() if i != q), reverse=True)[:5]
        assert got[q] == [(-i, score) for score, i in best]
    # Repeated ids are one vector, that which sorts first.
    again = df.union(df.where("vec_id % 10 = 0")).union(llm_spark.createDataFrame([(20, [1e6] * 6)], df.schema))
    assert {tuple(r) for r in nearest(again, F.col("vec_id") % 10 == 0, 5).collect()} == {(q, k, i, score) for q, rows in got.items() for k, (i, score) in enumerate(rows, 1)}
    assert nearest(df.where("vec_id < 0"), F.lit(True), 5).count() == 0
