"""Exact and near copies against brute force over small sets of texts."""

import random
import re

from orderlens.llm import near_copies
from orderlens.llm.exact_copies import find_copies
from orderlens.llm.near_copies import components, find_near_copies
from tests.llm.conftest import ODD_TEXTS


def _plain(text):
    return re.sub(r"[ \t-\r]+", " ", text or "")


def test_exact_copies_match_brute_force(odd_docs):
    got = {r.doc_id: r for r in find_copies(odd_docs.repartition(5)).collect()}
    assert len(got) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        same = [k for k, other in enumerate(ODD_TEXTS) if _plain(other) == _plain(text)]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (same[0], len(same), i == same[0])


def test_empty_table(odd_docs):
    none = odd_docs.where("false")
    assert find_copies(none).count() == 0
    assert find_near_copies(none).count() == 0


def _shingles(text, n):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_near_copies_match_brute_force(llm_spark):
    # Made-up texts: copies of a few originals with some words replaced, and odd ones.
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = list(ODD_TEXTS)
    for _ in range(8):
        words = rng.choices(vocabulary, k=rng.randint(30, 200))
        for changes in (0, 0, 1, 1, 2, 3, 5, 8):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    sets = [_shingles(t, 4) for t in texts]
    part = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = max(part[i], part[j]), min(part[i], part[j])
                part = [new if p == old else p for p in part]
    docs = llm_spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in find_near_copies(docs, words=4).collect()}
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(texts))] == part


def test_components_of_a_long_chain(llm_spark):
    links = llm_spark.range(200).selectExpr("id + 1 as a", "id as b").union(llm_spark.createDataFrame([(501, 500)], "a long, b long"))
    got = {r.node: r.component for r in components(links).collect()}
    assert all(got[i] == 0 for i in range(1, 201)) and got[501] == 500


def test_blocks_join_what_is_linked(llm_spark, monkeypatch):
    # Made-up texts: chains of copies, each with one more word replaced than the last.
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 300)
    rng, texts = random.Random(5), []
    for chain in range(3):
        words = [f"c{chain}w{i}" for i in range(80)]
        for step in range(10):
            texts.append(" ".join(words))
            words[rng.randrange(80)] = f"c{chain}s{step}"
    rows = [("x", i, 77, i, True, t) for i, t in enumerate(texts)]
    groups = llm_spark.createDataFrame(rows, "centre string, node long, size long, component long, outside boolean, id_text string")
    links = near_copies.joining_links(groups.drop("id_text"), groups.selectExpr("node as id", "id_text as text"), 4, 80)
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {i: i // 10 * 10 for i in range(30) if i % 10}
    assert links.count() < 30 * 29 // 2
