"""Personal data in texts: fixed patterns, and further spans judged by weak supervision.

Labelers vote on every candidate: strict patterns, a gazetteer of words that announce
personal data, the words around, and digit checks. Expectation-maximisation estimates
how reliable each labeler is from their agreement alone, and a logistic classifier
trained on the resulting probabilities decides on the spans. All of it is built from
Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Java patterns of the four kinds. Possessive repeats and look-behinds only spare the
#: matcher work: they find what the plain repeats find.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Looser forms that only count if the classifier accepts them: addresses with the at
#: sign spelt out, identity and account numbers, and phone numbers without a plus.
LOOSE = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]++(?: ?[\[(](?:dot|DOT)[\])] ?|\.)[A-Za-z]{2,}+"
    r"|(?<![A-Za-z0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![A-Za-z0-9-])"
    r"|(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
    r"|(?<![A-Za-z0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![A-Za-z0-9-])"
)
#: Words that announce personal data, in English, German, French and Spanish.
GAZETTEER = r"(?i)\b(?:e-?mail|mail|phone|tel|telefon|t[ée]l[ée]phone|tel[ée]fono|mobile|call|fax|contact|kontakt|contacto|ssn|social security|iban|konto|account|compte|cuenta|card|karte|carte|tarjeta|passport|ausweis)\b"
CONTEXT_CHARS = 30
VOTES = ("strict", "announced", "labelled", "digits", "apart")
#: EM rounds; the votes have few patterns, so each round is a few sums.
ROUNDS = 25
PRESUMED = 0.1


def _matches(text: Column, pattern: str) -> Column:
    """Spans (start, end, value) of all matches, in code points."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    step = F.arrays_zip(gaps.alias("gap"), values.alias("value"))
    empty = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint,value:string>>").alias("spans"))

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value")))).alias("spans"))

    return F.aggregate(F.filter(step, lambda x: x["value"].isNotNull()), empty, add, lambda x: x["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the digits pass the check of payment card numbers."""
    last_first = F.filter(F.split(F.reverse(digits), ""), lambda c: c != "")
    doubled = F.transform(last_first, lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c > "4", 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, x: total + x) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    """The checks that a match of a fixed pattern must also pass."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.when(F.length(_digits(value)).between(14, 19), _passes_luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _judged(text: Column, span: Column, kind: Column, strict: Column) -> Column:
    """The span with each labeler's vote."""
    start = span["start"].cast("int")
    before = F.substr(text, F.greatest(start - CONTEXT_CHARS + 1, F.lit(1)), F.least(start, F.lit(CONTEXT_CHARS)))
    after = F.substr(text, span["end"].cast("int") + 1, F.lit(1))
    return F.struct(
        span["start"].alias("start"), span["end"].alias("end"), kind.alias("kind"),
        strict.alias("strict"),
        before.rlike(GAZETTEER).alias("announced"),
        before.rlike(r"[:=#][ \"']*$").alias("labelled"),
        (F.length(_digits(span["value"])) >= 9).alias("digits"),
        (before.rlike(r"(?:^|[\s(<\"':=])$") & after.rlike(r"^(?:$|[\s).,;>\"'])")).alias("apart"))


#: What a text must hold for a pattern to be worth searching: most texts stop here.
SIGNS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]++\.[0-9]",
    "card": r"[0-9](?:[ -]?[0-9]){13}",
    "phone": r"\+[0-9]",
    "other": r"[0-9]{2}[ .)-]|[A-Z]{2}[0-9]{2}[A-Z0-9]{4}|[\[(](?:at|AT)[\])]",
}


def _searched(text: Column, kind: str, pattern: str) -> Column:
    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")
    return F.when(text.rlike(SIGNS[kind]), _matches(text, pattern)).otherwise(none)


def _fixed_spans(text: Column, kind: str) -> Column:
    """Spans of one fixed pattern; only those that pass its checks have the ``strict`` vote."""
    return F.transform(_searched(text, kind, PATTERNS[kind]), lambda x: _judged(text, x, F.lit(kind), _valid(kind, x["value"])))


def _candidates(text: Column) -> Column:
    """All spans of the fixed patterns, those that fail their checks too, and the loose ones."""
    loose = F.transform(_searched(text, "other", LOOSE), lambda x: _judged(text, x, F.lit("other"), F.lit(False)))
    return F.concat(*[_fixed_spans(text, kind) for kind in KINDS], loose)


def _reliabilities(patterns: list[tuple[tuple[bool, ...], int]]) -> tuple[float, list[tuple[float, float]]]:
    """Share of true spans and, for each labeler, its rate of yes votes on true and on false ones.

    Expectation-maximisation over counts of vote patterns, begun from the majority vote.
    Each labeler is presumed somewhat better than chance (``PRESUMED``), which tells true
    from false where nearly all spans have the same votes.
    """
    total = sum(n for _, n in patterns)
    presumed = total * PRESUMED
    truth = [sum(votes) / len(votes) for votes, _ in patterns]
    share, rates = 0.5, []
    for _ in range(ROUNDS):
        true = sum(n * t for (_, n), t in zip(patterns, truth, strict=True))
        share = (true + 1) / (total + 2)
        rates = [(
            (sum(n * t for (votes, n), t in zip(patterns, truth, strict=True) if votes[k]) + 0.8 * presumed) / (true + presumed),
            (sum(n * (1 - t) for (votes, n), t in zip(patterns, truth, strict=True) if votes[k]) + 0.2 * presumed) / (total - true + presumed)) for k in range(len(VOTES))]
        truth = []
        for votes, _ in patterns:
            odds = math.log(share / (1 - share)) + sum(math.log(yes / no) if vote else math.log((1 - yes) / (1 - no)) for vote, (yes, no) in zip(votes, rates, strict=True))
            truth.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
    return share, rates


def learn_span_classifier(docs: DataFrame, text_column: str = "text") -> list[float]:
    """Intercept and one weight for each vote, learned from the documents without labels.

    All documents are read. Only counts of vote patterns, of which there are at most 32,
    leave the executors. Without any candidate the classifier accepts nothing.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    spans = docs.select(F.explode(_candidates(text)).alias("span")).select(*[F.col(f"span.{v}").alias(v) for v in VOTES])
    counts = spans.groupBy(*VOTES).count().coalesce(1).checkpoint()
    patterns = [(tuple(bool(r[v]) for v in VOTES), r["count"]) for r in counts.orderBy(*VOTES).collect()]
    if not patterns:
        return [-30.0] + [0.0] * len(VOTES)
    share, rates = _reliabilities(patterns)
    odds = F.lit(math.log(share / (1 - share)))
    for vote, (yes, no) in zip(VOTES, rates, strict=True):
        odds = odds + F.when(F.col(vote), math.log(yes / no)).otherwise(math.log((1 - yes) / (1 - no)))
    truth = 1 / (1 + F.exp(-odds))
    numbers = [F.col(v).cast("double").alias(v) for v in VOTES]
    # Each pattern stands for its spans twice: as true and as false, by their probability.
    examples = counts.select(*numbers, F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), (F.col("count") * truth).alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("count") * (1 - truth)).alias("weight")))).alias("x")).select(*VOTES, "x.*")
    table = VectorAssembler(inputCols=list(VOTES), outputCol="features").transform(examples)
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=30).fit(table)
    return [float(model.intercept), *map(float, model.coefficients)]


def with_personal_data(docs: DataFrame, classifier: list[float], text_column: str = "text", spans_column: str = "personal_data") -> DataFrame:
    """``docs`` with the spans of personal data in the whole text, by start, then kind.

    A span has start and end in code points (end exclusive), its kind (email, ip, card,
    phone, or ``other`` for those that only the classifier accepts) and its probability.
    Spans of the four kinds always stay; ``other`` ones never overlap them. A null or
    empty text has none. An existing column named ``spans_column`` is replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    intercept, *weights = classifier

    def judged(x: Column) -> Column:
        odds = F.lit(intercept)
        for vote, weight in zip(VOTES, weights, strict=True):
            odds = odds + F.when(x[vote], weight).otherwise(0.0)
        order = F.array_position(F.array(*map(F.lit, (*KINDS, "other"))), x["kind"])
        return F.struct(x["start"].alias("start"), order.alias("order"), x["end"].alias("end"), x["kind"].alias("kind"), (1 / (1 + F.exp(-odds))).alias("probability"))

    found = docs.withColumn(spans_column, _candidates(text))
    # Few texts have loose spans, so the comparison with all fixed ones is short.
    kept = F.filter(F.col(spans_column), lambda x: x["strict"] | ((x["kind"] == "other") & (judged(x)["probability"] >= 0.5) & ~F.exists(F.col(spans_column), lambda y: y["strict"] & (y["start"] < x["end"]) & (x["start"] < y["end"]))))
    ordered = F.array_sort(F.transform(kept, judged))
    return found.withColumn(spans_column, F.transform(ordered, lambda x: x.dropFields("order")))


def masked(text: Column, spans: Column) -> Column:
    """The text with a mark such as ``[EMAIL]`` in place of each span; overlapping spans share the first one's mark."""
    start_state = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(done: Column, x: Column) -> Column:
        gap = F.substr(text, (done["at"] + 1).cast("int"), (x["start"] - done["at"]).cast("int"))
        apart = x["start"] >= done["at"]
        parts = F.when(apart, F.concat(done["parts"], F.array(gap, F.concat(F.lit("["), F.upper(x["kind"]), F.lit("]"))))).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], x["end"]).alias("at"), parts.alias("parts"))

    done = F.aggregate(spans, start_state, add)
    rest = F.substr(text, (done["at"] + 1).cast("int"), F.length(text))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(done["parts"], ""), rest)).otherwise(text)
