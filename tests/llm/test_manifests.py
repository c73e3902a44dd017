"""Benchmark passages, conversation repair and the manifest, compared with plain versions."""

import random
from itertools import groupby

from orderlens.llm import benchmark_passages, conversation_repair, merkle
from tests.llm import plain


def test_passages_equal_a_plain_search(llm_spark, odd_docs):
    draw = random.Random(3)
    words = "alpha Beta gamma. delta-eps zeta eta theta iota 7 été 日本 ß".split()
    items = [(k, " ".join(draw.choices(words, k=draw.choice([1, 2, 4, 9, 10, 11, 12, 25, 40])))) for k in range(40)]
    items += [(50, None), (51, ""), (52, " -- "), (53, items[3][1]), (None, "the end of the day"), (54, "x " * 30)]
    texts = ["".join(draw.choice([f" {' '.join(draw.choices(words, k=7))} ", f"\n{draw.choice(items)[1] or ''}. "]) for _ in range(draw.randint(1, 9))) for _ in range(80)]
    texts += ["x " * 500, items[0][1].upper(), " ".join(t or "" for _, t in items), "long" * 900_000 + " " + items[7][1]]
    docs = odd_docs.unionByName(llm_spark.createDataFrame([(100 + k, t, None, None, 0, "") for k, t in enumerate(texts)], odd_docs.schema))
    benchmark = llm_spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmark_passages.find_passages(docs, benchmark).collect()}
    assert found == {r.doc_id: plain.hit_words(r.text, items) for r in docs.select("doc_id", "text").collect()}


def test_passages_of_empty_tables(llm_spark, odd_docs):
    empty = llm_spark.createDataFrame([], "item_id long, text string")
    assert {(r.n_hit, *r["items"]) for r in benchmark_passages.find_passages(odd_docs, empty).collect()} == {(0,)}
    assert benchmark_passages.find_passages(odd_docs.limit(0), empty).count() == 0


def conversations():
    """Made-up turns with every fault, repeated turn numbers and unknown roles."""
    draw = random.Random(4)
    rows = []
    for conv in range(150):
        roles = draw.choice([["user", "assistant"], ["user", "user", "assistant", "system", "tool", None]])
        for turn in range(draw.choice([1, 2, 5, 9])):
            role = roles[turn % 2] if len(roles) == 2 and draw.random() < 0.8 else draw.choice(roles)
            rows.append((conv, draw.choice([turn, turn, turn * 3, None]), role, draw.choice(["Yes.", "No", f"Turn {turn}?", " \n", "", None, f"Well {draw.random()}! "]), "extra"))
    return rows + [(200, k, "user", "Again.", "") for k in range(3000)] + [(None, 1, "user", "Who?", ""), (None, 2, "assistant", "You.", "")]


def test_repairs_equal_a_plain_search(llm_spark):
    rows = conversations()
    table = llm_spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    found = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_conversations(table).collect()}
    order = lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2].encode(), r[3].encode())
    filled = sorted(((c, t, " " if role is None else role, " " if text is None else text) for c, t, role, text, _ in rows), key=order)
    assert found == {conv: plain.repaired([r[1:] for r in own]) for conv, own in groupby(filled, key=lambda r: r[0])}
    assert conversation_repair.repair_conversations(table.limit(0)).count() == 0


def test_runs_of_any_length_cost_what_single_turns_do():
    symbols = "b" * 5 + "e" * 1000 + "i" * 77 + "g" * 3 + "e" * 500 + "l"
    cost, codes = conversation_repair.cheapest_edits(symbols)
    left = conversation_repair.END
    for symbol in reversed(symbols):
        left = conversation_repair.passed(conversation_repair.transition(symbol, 0), left)
    assert cost == left[0] and len(codes) == len(symbols)


def test_manifest_equals_a_plain_tree(llm_spark, odd_docs):
    more = [(100 + k, f"text {k}", "de" if k % 3 else "fr", None if k % 5 else "web", k, "") for k in range(2600)]
    rows = [*map(tuple, odd_docs.collect()), *more, (7, "again", "en", "s", 1, ""), (7, "again", "en", "s", 1, ""), (None, None, None, None, None, None)]
    docs = llm_spark.createDataFrame(rows, odd_docs.schema).withColumnRenamed("id", "n_chars")
    leaves = sorted((r[2] is not None, r[2] or "", r[0] is not None, r[0] or 0, plain.leaf_of((r[0], r[3], r[2], r[4], r[1]))) for r in rows)
    trees = [plain.tree_of([x[4] for x in own]) for _, own in groupby(leaves, key=lambda x: x[:2])]
    root, above = plain.tree_of([subroot for subroot, _ in trees])
    steps = [[*proof, *above[k]] for k, (_, proofs) in enumerate(trees) for proof in proofs]
    expected = sorted((leaf[4], root, "".join(a + b for a, b in way)) for leaf, way in zip(leaves, steps, strict=True))
    known = merkle.manifest(docs).checkpoint()
    assert sorted(map(tuple, known.select("leaf", "root", merkle.siblings(known["proof"])).collect())) == expected
    assert {r.subroot for r in known.collect()} == {subroot for subroot, _ in trees}
    assert merkle.verify(docs, known).where("verified and folded_root = root").count() == len(rows)
    changed = docs.where("doc_id is null or doc_id <> 101").replace("text 5", "text 6", "text")
    assert [r.doc_id for r in merkle.verify(changed, known).where("not verified").orderBy("doc_id").collect()] == [101, 105]


def test_manifest_of_one_row_and_none(llm_spark, odd_docs):
    docs = odd_docs.withColumnRenamed("id", "n_chars")
    one = merkle.manifest(docs.where("doc_id = 4")).collect()
    assert len(one) == 1 and one[0].leaf == one[0].root == one[0].subroot and not one[0].proof
    assert merkle.manifest(docs.limit(0)).count() == 0
