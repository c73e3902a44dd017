"""The registered queries and the pipeline over small tables, digests included."""

import re
import zlib
from collections import defaultdict
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from orderlens.llm import queries
from tests.llm import plain
from tests.llm.conftest import ODD_TEXTS, tokenizer

#: Made-up secrets and personal data among ordinary text.
TEXTS = [*ODD_TEXTS, "my Password: 'abcdefgh1234' and token=short", "AKIA" + "Z9" * 9 + " deadbeef00112233", "mail a.b@c.de, 10.1.2.3, +49 30 1234567", "4111 1111 1111 1111",
         " ".join(f"word{k}" for k in range(3000)), " ".join(f"word{k}" for k in range(3000)) + " end", "one two three four five six seven eight nine ten eleven"]


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(llm_spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    rows = [(k, t, "en" if k % 3 else None, "web" if k % 2 else None, None if t is None else len(t)) for k, t in enumerate(TEXTS)]
    llm_spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    llm_spark.createDataFrame([(5, "Two, three four five six seven eight nine ten eleven twelve"), (12, "deadbeef00112233"), (7, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root)


def by_id(frame):
    rows = {r.doc_id: r for r in frame.collect()}
    assert len(rows) == len(TEXTS)
    return [rows[k] for k in range(len(TEXTS))]


def test_piece_ids_and_texts(llm_spark, folder):
    library = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    for text, row in zip(TEXTS, by_id(queries.piece_round_trip(llm_spark, folder)), strict=True):
        ids = library.encode(text or "")
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))


def test_checksums_of_packed_pieces(llm_spark, folder):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    pieces, total = defaultdict(dict), 0
    rows = queries.packed_sequences(llm_spark, folder).collect()
    for r in rows:
        pieces[r.doc_id][r.piece] = r
    for k, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        total += len(ids)
        assert sum(p.length for p in pieces[k].values()) == len(ids)
        for p in pieces[k].values():
            assert p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())
    assert len({r.sequence_id for r in rows}) == -(-total // queries.SEQUENCE_LENGTH)


def test_digests_of_fixed_spans(llm_spark, folder):
    patterns = {
        "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 12),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18), "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16)}
    for text, row in zip(TEXTS, by_id(queries.secret_spans(llm_spark, folder)), strict=True):
        spans = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, (pattern, valid)) in enumerate(patterns.items()) for m in re.finditer(pattern, text or "") if valid(m)]
        assert row.base_sha256 == digest(",".join(s for *_, s in sorted(spans)))
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
    personal = by_id(queries.personal_data_spans(llm_spark, folder))
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in personal[len(ODD_TEXTS) + 2:len(ODD_TEXTS) + 4]] == [(1, 1, 0, 1), (0, 0, 1, 0)]
    assert personal[0].base_sha256 == digest("") and personal[len(ODD_TEXTS) + 3].base_sha256 == digest("card:0:19")


def test_exact_copies_and_benchmark_passages(llm_spark, folder):
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    for k, row in enumerate(by_id(queries.exact_copy_groups(llm_spark, folder))):
        assert (row.keep_id, row.group_size, row.kept, row.text_sha256) == (texts.index(texts[k]), texts.count(texts[k]), texts.index(texts[k]) == k, digest(texts[k]))
    items = [(5, "Two, three four five six seven eight nine ten eleven twelve"), (12, "deadbeef00112233")]
    for text, row in zip(TEXTS, by_id(queries.contaminated_documents(llm_spark, folder)), strict=True):
        words, hit, found = plain.hit_words(text, items)
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == (words, hit, len(found), digest(",".join(found)), hit > 0)


def test_pipeline_delivers_the_tokens_of_what_it_keeps(llm_spark, folder, tmp_path):
    rows = corpus_pipeline.run(llm_spark, folder).collect()
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    tokens = {k: b"".join(r.tokens for r in own) for k, own in groupby(sorted(rows, key=lambda r: (r.doc_id, r.piece)), key=lambda r: r.doc_id)}
    assert np.frombuffer(tokens[4], "<u4").tolist() == [*library.encode("a", add_special_tokens=False).ids, 2]
    letters = {k for k, t in enumerate(TEXTS) if any(c.isalpha() for c in t or "")}
    copies = {len(ODD_TEXTS) - 1, len(ODD_TEXTS) + 5}  # an exact copy, and a near one
    assert set(tokens) == letters - copies
    llm_spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(llm_spark, str(tmp_path)).count() == 0
