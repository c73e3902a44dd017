"""Main text of web pages, by boosted trees over the page's blocks.

The trees score each block on its own. A search from the leaves up then finds the best
choice for the page as a whole: text begins at some block and holds for everything
below it, except parts that are cut out, and nothing within a cut part comes back.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import bounded_slices, texts_of
from orderlens.llm.boosted_trees import BoostedTrees
from orderlens.llm.page_tree import Block, features, joined, parse

#: Practice pages that the trees learn from.
PRACTICE_PAGES = 400
#: Cost of a change between text and other matter from a block to one within it.
CHANGE = 2.0
SYLLABLES = "ta ri no el sa me ko un de ra li po st er an fi gu is mo ve".split()


class _Practice:
    """Pages in many common layouts whose main text is known, for training only."""

    def __init__(self, seed: int):
        self.draw = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        d = self.draw
        text = " ".join("".join(d.choices(SYLLABLES, k=d.randint(1, 4))) + ("," if d.random() < 0.06 else ". " if d.random() < 0.08 else "") for _ in range(d.randint(least, most)))
        return text.capitalize()

    def element(self, tags: str, names: str, inner: str, role: str) -> str:
        """An element of one of the tags, with one of the names or none; ``role`` marks what it is."""
        d = self.draw
        tag = d.choice(tags.split())
        name = f' {d.choice(["class", "class", "id"])}="{d.choice(names.split())}{d.choice(["", "", "-wrap", " clear", "-1"])}"' if names and d.random() < 0.75 else ""
        return f'<{tag}{name} title="{role}">{inner}</{tag}>'

    def links(self, least: int, most: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/x">{self.words(1, 4)}</a></li>' for _ in range(self.draw.randint(least, most))) + "</ul>"

    def other(self) -> str:
        d = self.draw
        short = lambda: self.words(3, 40) if d.random() < 0.5 else f"<p>{self.words(4, 45)}</p>"
        return d.choice([
            lambda: self.element("nav nav div", "nav menu navbar breadcrumb", self.links(3, 9), "other"),
            lambda: self.element("aside aside div", "sidebar related widget side popular", f"<h3>{self.words(1, 3)}</h3>" + d.choice([self.links(2, 6), short()]), "other"),
            lambda: self.element("div div aside section", "ad ads advert sponsored banner promo", short(), "other"),
            lambda: self.element("div div section", "cookie notice consent newsletter alert", short() + "<button>OK</button>", "other"),
            lambda: self.element("form", "search login subscribe", f"<label>{self.words(1, 5)}</label><input><button>{self.words(1, 2)}</button>", "other"),
            lambda: self.element("section div", "comments comment discussion replies", f"<h3>{self.words(1, 3)}</h3>" + "".join(f'<div class="comment"><p>{self.words(3, 50)}</p></div>' for _ in range(d.randint(1, 5))), "other"),
        ])()

    def article(self) -> str:
        d = self.draw
        parts = [f"<h1>{self.words(2, 12)}</h1>"] if d.random() < 0.85 else []
        for _ in range(d.choice([0, 1, 1, 2, 3, 4, 6, 10, 16])):
            text = self.words(1, d.choice([4, 20, 60, 160]))
            parts.append(d.choices([f"<p>{text}</p>", f"<p>{text}", f"<p><b>{text}<br>", f"<h2>{self.words(1, 8)}</h2>", f"<blockquote>{text}</blockquote>", f"<ul><li>{text}</li><li>{self.words(2, 12)}</li></ul>", f"<div>{text}</div>", f"<pre>{text}</pre>", self.table()], [12, 2, 2, 2, 1, 1, 1, 0.5, 1])[0])
            if d.random() < 0.2:
                parts.append(self.other())
        if len(parts) < 2:
            parts.append(f"<p>{self.words(1, 30)}</p>")
        tag, names = d.choice([("article", ""), ("article", "post entry story"), ("main", "content main"), ("div", "content post entry story article"), ("section", "content article post")])
        return self.element(tag, names, "".join(parts), "main")

    def table(self) -> str:
        d = self.draw
        columns = d.randint(2, 4)
        return "<table>" + "".join("<tr>" + "".join(f"<td>{self.words(1, 4)}</td>" for _ in range(columns)) + "</tr>" for _ in range(d.randint(2, 6))) + "</table>"

    def bare(self) -> str:
        """A page that is nothing but its text, without an element around it."""
        d = self.draw
        return "".join(f'<{tag} title="main">{self.words(1, d.choice([4, 12, 60]))}</{tag}>' for tag in d.choices(["p", "div", "h1", "h2"], [6, 2, 1, 1], k=d.randint(1, 6)))

    def page(self) -> str:
        d = self.draw
        if d.random() < 0.2:
            return f"<html><body>{self.bare()}{self.other() if d.random() < 0.3 else ''}</body></html>"
        around = [self.other() for _ in range(d.randint(0, 4))]
        cut = d.randint(0, len(around))
        head = self.element("header div", "header masthead top", f"<h1>{self.words(1, 3)}</h1>" + (self.links(2, 6) if d.random() < 0.5 else ""), "other") if d.random() < 0.5 else ""
        foot = self.element("footer footer div", "footer copyright bottom", f"&copy; {self.words(2, 30)}", "other") if d.random() < 0.85 else ""
        middle = "".join(around[:cut]) + self.article() + "".join(around[cut:])
        if d.random() < 0.4:
            middle = self.element("div", "wrapper container page site", middle, "frame")
        return f"<html><body>{head}{middle}{foot}</body></html>"


@cache
def trained_trees(pages: int = PRACTICE_PAGES, seed: int = 5) -> BoostedTrees:
    """Trees that tell blocks of main text, learned from so many practice pages."""
    practice, rows, truth = _Practice(seed), [], []
    for _ in range(pages):
        page = practice.page()
        blocks = parse(page)
        roles = _roles(page, blocks)
        rows.append(features(blocks))
        truth += roles
    return BoostedTrees().fit(np.concatenate(rows), np.array(truth, dtype=float))


def _roles(page: str, blocks: list[Block]) -> list[bool]:
    """Whether each block of a practice page lies in main text, by the marks on its elements."""
    inside = [False]
    for block in blocks[1:]:
        mark = page[block.at:page.index(">", block.at)]
        inside.append('title="main"' in mark or inside[block.parent] and 'title="other"' not in mark)
    return inside


def choose(blocks: list[Block], score: np.ndarray, change: float = CHANGE) -> np.ndarray:
    """The best consistent choice of blocks: before the text, within it, or cut out of it.

    On a page so small that a change costs more than its text brings, changes are free.
    """
    n = len(blocks)
    total = np.stack([-score, score, -score], axis=1)  # before, text, cut out
    step = np.zeros((n, 2), bool)
    for k in range(n - 1, 0, -1):
        before, text, cut = total[k]
        step[k] = text - change > before, cut - change > text
        total[blocks[k].parent] += max(before, text - change), max(text, cut - change), cut
    state = np.zeros(n, np.int64)
    for k in range(1, n):
        above = state[blocks[k].parent]
        state[k] = above + (above < 2 and step[k, above])
    return state == 1 if change == 0 or (state == 1).any() else choose(blocks, score, 0)


def main_text(page: str, trees: BoostedTrees) -> str:
    """Main text of one page, its blocks joined by line breaks; empty if there is none."""
    blocks = parse(page)
    return joined(blocks, choose(blocks, trees.score(features(blocks)))) if len(blocks) > 1 else joined(blocks, np.array([True]))


def extract_main_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """One row (id, text) for each row of ``pages``: the main text of the whole page.

    White space within a block becomes one space, and blocks come in page order with a
    line break between. A page that is null, empty or without main text gives the empty
    text; one without any markup is all text. Other columns are not read.
    """
    trees = pages.sparkSession.sparkContext.broadcast(trained_trees())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "html"):
            parsed = [parse(p) for p in texts_of(batch, "html")]
            scores = np.split(trees.value.score(np.concatenate([features(b) for b in parsed])), np.cumsum([*map(len, parsed)])[:-1])
            texts = [joined(b, choose(b, s) if len(b) > 1 else np.array([True])) for b, s in zip(parsed, scores, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    id_type = pages.schema[id_column].dataType.simpleString()
    rows = pages.select(F.col(id_column).alias("id"), F.col(html_column).alias("html"))
    return rows.mapInArrow(run, f"id {id_type}, text string").withColumnRenamed("id", id_column)
