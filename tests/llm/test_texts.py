"""Scans, language identification and main text. All secrets and personal data here are made up."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm import languages, main_text, personal_data, secrets
from orderlens.llm.byte_pieces import read_ranks
from orderlens.llm.page_tree import joined, parse
from tests.llm.conftest import ODD_TEXTS, tokenizer

FIXED = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(x - 9 * (x > 9) for x in doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_personal_data_keeps_every_fixed_span(llm_spark):
    rng = random.Random(4)
    parts = ["a.b@c.de", "x@y", "@", "10.0.0.256", "1.2.3.4", ".5", "4111 1111 1111 1111", "4111111111111112", "+1 (555) 010-9999", "+49", "-", " ", "é", "😀", "_q@r.s", "12", "mail: "]
    texts = ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(400)]
    docs = llm_spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classifier = personal_data.learn_span_classifier(docs)
    rows = personal_data.with_personal_data(docs, classifier).withColumn("masked", personal_data.masked(F.col("text"), F.col("personal_data"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = {(m.start(), m.end(), k) for k, p in FIXED.items() for m in re.finditer(p, r.text or "") if _passes(k, m[0])}
        assert {(s.start, s.end, s.kind) for s in r.personal_data if s.kind != "other"} == want
        assert not want or "[" in r.masked
    assert personal_data.learn_span_classifier(docs.where("false"))[0] < 0


def test_masks_replace_spans(llm_spark):
    docs = llm_spark.createDataFrame([("😀 write to a.b@c.de or 1.2.3.4!",)], "text string")
    found = personal_data.with_personal_data(docs, [-30.0] + [0.0] * 5)
    assert found.select(personal_data.masked(F.col("text"), F.col("personal_data"))).first()[0] == "😀 write to [EMAIL] or [IP]!"


def test_account_numbers_are_found_whatever_follows(llm_spark):
    number = "DE89370400440532013000"  # made up for the test
    texts = [f"IBAN: {number}{rest}" for rest in ("", ", thanks", "\nRegards", " is mine", ". Bye")]
    docs = llm_spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.with_personal_data(docs, [30.0] + [0.0] * 5).collect()
    assert {r.doc_id: [(r.text[s.start:s.end], s.kind) for s in r.personal_data] for r in found} == {i: [(number, "other")] for i in range(len(texts))}


def test_secrets_by_pattern_and_by_guess_cost(llm_spark):
    words = secrets.word_ranks(read_ranks(tokenizer("byte_bpe_50k.tiktoken")))
    cost = lambda value: secrets.guess_cost(value, words)
    assert cost("password") < cost("hunter2") < cost("x9$Kf!2mQz") and cost("aaaaaaaaaa") < 4 and cost("qwertyuiop") < 5 and cost("1qaz2wsx") < 6 and cost("19850412") < 6
    texts = ['Token: password: abcdefghijklmnop', 'api_key="abcdef_12345.67"', "AKIA" + "A1" * 8, "0123456789abcdef0", "The password is x9$Kf!2mQz.", "password: changeme", *ODD_TEXTS]
    docs = llm_spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.secrets] for r in secrets.find_secrets(docs, tokenizer("byte_bpe_50k.tiktoken")).collect()}
    assert got[1] == [("assign", 'api_key="abcdef_12345.67')]
    assert got[2] == [("access", texts[2])] and got[3] == [("hex", texts[3])]
    assert got[4] == [("guess", "x9$Kf!2mQz")] and got[5] == []
    assert all(not got[i] for i in range(6, len(texts)))


def test_many_credentials_in_one_text_take_linear_time():
    words, lines = {}, "secret: abcdefghijkl99\nlogin: x9$Kf!2mQz\n"  # made up for the test
    found = secrets.find_in(lines * 20_000, words)
    assert [k for _, _, k, _ in found] == ["assign", "guess"] * 20_000


def test_languages_of_held_out_texts(llm_spark, odd_docs):
    samples = {
        "en": "the house and the garden are with them when this was over there again", "de": "der hund und die katze sind nicht mit ihnen wenn das haus auch schon alt ist",
        "fr": "le chien et la maison ne sont pas avec eux quand cette porte est ouverte", "es": "el perro y la casa no son con ellos cuando esta puerta está abierta"}
    rng, rows = random.Random(5), []
    for i in range(200):
        lang = rng.choice(list(samples))
        rows.append((i, " ".join(rng.choices(samples[lang].split(), k=12)), lang))
    docs = llm_spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.learn_languages(docs.where("doc_id < 150"), tokenizer("piece_bpe_32k.model"))
    got = {r.doc_id: r for r in languages.identify_languages(docs.where("doc_id >= 150"), model).collect()}
    assert sum(got[i].language == lang for i, _, lang in rows[150:]) >= 48
    odd = {r.doc_id: r for r in languages.identify_languages(odd_docs, model).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert (odd[i].language == "und") == (not any(c.isalpha() for c in text or "")) and 0 <= odd[i].score <= 1
    numbers = llm_spark.createDataFrame([(1, "½ ² ①"), (2, "12")], "doc_id long, text string")
    assert {(r.language, r.score) for r in languages.identify_languages(numbers, model).collect()} == {("und", 0.0)}
    unknown = languages.learn_languages(docs.where("false"), tokenizer("piece_bpe_32k.model"))
    assert {r.language for r in languages.identify_languages(docs, unknown).collect()} == {"und"}


def test_words_are_summed_over_all_segmentations():
    pieces = [" ", " a", "a", "ab", "abababababab", "b"]
    share = np.array([[0.1, 0.2], [0.1, 0.1], [0.2, 0.1], [0.1, 0.3], [0.4, 0.2], [0.1, 0.1], [0, 0]])
    words = languages.words_of("ab" * 7 + " " + "AB" * 25 + " " + "ab" * 1500)
    got = languages.Lattice(pieces).log_chance(words, share)
    counts = np.ones((len(words), 2))
    letters = languages.Lattice(pieces).expected(words, counts, share)[:-1].T @ [*map(len, pieces)]
    assert np.allclose(letters, sum(map(len, words)))
    for word, chances in zip(words[:2], got, strict=False):
        total = [np.ones(2)]
        for end in range(1, len(word) + 1):
            total.append(sum(total[end - len(p)] * share[i] for i, p in enumerate(pieces) if word[:end].endswith(p)))
        assert np.allclose(chances, np.log(total[-1]))
    assert [*map(len, words)] == [15, 51, 3001] and np.isfinite(got).all()


def test_unlabelled_documents_with_letters_stay(llm_spark, odd_docs):
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(llm_spark, unlabelled, "")
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, text in enumerate(ODD_TEXTS) if any(c.isalpha() for c in text or "")]


def test_main_text_of_pages(llm_spark):
    body = "<p>First &amp; only, with   some words. It goes on for a while, as texts do.</p><p>Second part<br>goes on. There is more to say here.</p>"
    plain = ["<body><p>Just one short paragraph.</p></body>", "<article><p data-x=5'>It's a quote, isn't it?</p></article>", "<div class=content><p>Prices in dollars, of last week.</p><table><tr><td>Iron</td><td>12.50</td></tr></table><p>They rose again.</p></div>"]
    pages = [
        f'<html><body><nav><a href="/">Home</a></nav><article><h1>Title</h1>{body}</article><div class="comments"><p>Nice one!</p></div><footer>&copy; x</footer></body></html>',
        f'<body><div class="sidebar"><ul><li><a href="/a">More</a></li></ul></div><div class="content"><h1>Title</h1>{body}<div class="ad">Buy now</div></div><script>var a="</p>"</script></body>',
        None, "", "<html></html>", *plain]
    df = llm_spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(df).collect()}
    want = "Title\nFirst & only, with some words. It goes on for a while, as texts do.\nSecond part goes on. There is more to say here."
    assert [got[i] for i in range(8)] == [want, want, "", "", "", "Just one short paragraph.", "It's a quote, isn't it?", "Prices in dollars, of last week.\nIron\n12.50\nThey rose again."]


def test_custom_elements_and_empty_drawings_hide_no_text():
    for tag in ("<svg-icon name='x'></svg-icon>", "<template-card>", "<title-bar/>", '<svg class="a>b" />', "<svg/>"):
        page = f"<body>{tag}<article><p>All of this stays.</p></article><svg><text>Drawn</text></svg><p>The end.</p></body>"
        blocks = parse(page)
        assert joined(blocks, np.ones(len(blocks), bool)) == "All of this stays.\nThe end."
