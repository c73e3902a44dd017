"""The block elements of a web page as a tree, with the features that tell its main text."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np

#: Comments, empty drawings, elements left out with all they hold, tags, declarations.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:[^>\"']|\"[^\"]*\"|'[^']*')*/>|<(script|style|noscript|template|svg|iframe|textarea|title)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?][^>]*>", re.S | re.I)
#: Elements within a line of text; all others begin a block of their own.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag of the key closes an open element of these names, up to the next container.
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
CONTAINERS = frozenset("html body div section article main aside nav header footer form ul ol dl table blockquote figure".split())
#: Words in class, id and role names that speak for or against main text.
WORDS = {
    "text": "article content post entry story body main text blog news page read",
    "menu": "nav menu navbar breadcrumb breadcrumbs tabs toolbar topbar pagination pager skip toc",
    "frame": "header footer masthead banner copyright legal colophon site logo brand foot head bottom top",
    "side": "sidebar aside side widget related recommended popular trending more tags share social links secondary rail",
    "notice": "cookie cookies consent gdpr notice alert modal popup overlay subscribe newsletter signup paywall promo warning",
    "advert": "ad ads advert advertisement sponsor sponsored sponsors promoted banner adsense dfp",
    "form": "form search login input contact register field",
    "talk": "comment comments reply replies discussion disqus respond thread reader",
}
LEXICON = {word: k for k, words in enumerate(WORDS.values()) for word in words.split()}
TAGS = ("article", "main", "section", "div", "p", "nav", "header", "footer", "aside", "form", "ul", "li", "table", "blockquote", "pre", "figure", "h1", "h2")
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
NAME_PARTS = re.compile(r"[a-z]+")
ATTRIBUTE = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)


@dataclass
class Block:
    """A block element that starts at ``at``; ``parts`` are its own texts, each with the number of its line."""

    tag: str
    parent: int
    names: np.ndarray
    depth: int
    order: int
    at: int
    parts: list[tuple[int, str]] = field(default_factory=list)
    linked: int = 0


def parse(page: str) -> list[Block]:
    """Blocks in page order, each after its parent; the first one is the page itself.

    Scripts, styles, titles and comments are left out. Missing end tags are implied.
    """
    blocks = [Block("html", -1, np.zeros(len(WORDS)), 0, 0, 0)]
    children = [0]
    stack: list[tuple[str, int]] = [("html", 0)]
    block_places: list[int] = []  # places in the stack that hold blocks
    opened = Counter()
    run = at = 0

    def close(place: int) -> None:
        for name, _ in stack[place:]:
            opened[name] -= 1
        del stack[place:]
        while block_places and block_places[-1] >= place:
            block_places.pop()

    for m in TOKEN.finditer(page):
        if m.start() > at:
            raw = page[at:m.start()]
            block = blocks[stack[-1][1]]
            block.parts.append((run, raw))
            if opened["a"]:
                block.linked += len(raw.strip())
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if m[2]:
            if opened[tag]:
                place = len(stack) - 1
                while stack[place][0] != tag:
                    place -= 1
                close(place)
                run += tag not in INLINE
        elif tag == "br":
            blocks[stack[-1][1]].parts.append((run, " "))
        elif tag in VOID:
            run += tag == "hr"
        elif tag in INLINE:
            stack.append((tag, stack[-1][1]))
            opened[tag] += 1
        elif tag not in ("html", "body"):
            closed = CLOSES.get(tag, {"p"})
            for place in reversed(block_places):
                if stack[place][0] in closed:
                    close(place)
                    break
                if stack[place][0] in CONTAINERS:
                    break
            parent = stack[-1][1]
            names = np.zeros(len(WORDS))
            if m[4]:
                for value in ATTRIBUTE.findall(m[4]):
                    for word in NAME_PARTS.findall(value.lower()):
                        if word in LEXICON:
                            names[LEXICON[word]] = 1
            block_places.append(len(stack))
            stack.append((tag, len(blocks)))
            opened[tag] += 1
            blocks.append(Block(tag, parent, names, blocks[parent].depth + 1, children[parent], m.start()))
            children[parent] += 1
            children.append(0)
            run += 1
    if at < len(page):
        blocks[stack[-1][1]].parts.append((run, page[at:]))
    return blocks


def features(blocks: list[Block]) -> np.ndarray:
    """One row for each block: tag, names, depth, siblings, and the density of its subtree."""
    n = len(blocks)
    parent = np.array([b.parent for b in blocks])
    own = np.array([sum(len(t.strip()) for _, t in b.parts) for b in blocks], dtype=float)
    stops = np.array([sum(t.count(". ") + t.count(",") + t.rstrip().endswith(".") for _, t in b.parts) for b in blocks], dtype=float)
    sums = np.stack([own, np.array([b.linked for b in blocks], dtype=float), stops, np.ones(n), np.array([b.tag == "p" for b in blocks], dtype=float)], axis=1)
    before = np.cumsum(own) - own
    children = np.zeros(n)
    for k in range(n - 1, 0, -1):
        sums[parent[k]] += sums[k]
        children[parent[k]] += 1
    text, linked, marks, inside, paragraphs = sums.T
    tags = np.array([[b.tag == t for t in TAGS] + [b.tag in HEADINGS] for b in blocks], dtype=float)
    names = np.stack([b.names for b in blocks])
    depth, order = np.array([b.depth for b in blocks], dtype=float), np.array([b.order for b in blocks], dtype=float)
    above_names, above_tags = np.zeros_like(names), np.zeros_like(tags)
    for k in range(1, n):
        above_names[k] = np.maximum(above_names[parent[k]], names[parent[k]])
        above_tags[k] = np.maximum(above_tags[parent[k]], tags[parent[k]])
    up = np.maximum(parent, 0)
    shape = np.stack([
        depth, order, children[up], np.log1p(text), np.log1p(own), linked / np.maximum(text, 1), marks / np.maximum(text, 1) * 100, text / inside,
        paragraphs, text / max(text[0], 1), before / max(text[0], 1), text / np.maximum(text[up], 1), linked[up] / np.maximum(text[up], 1)], axis=1)
    return np.concatenate([shape, tags, names, above_tags, above_names], axis=1)


def joined(blocks: list[Block], chosen: np.ndarray) -> str:
    """The chosen blocks' own texts in page order, one line for each run of text."""
    runs: dict[int, list[str]] = {}
    for block, keep in zip(blocks, chosen, strict=True):
        if keep:
            for run, text in block.parts:
                runs.setdefault(run, []).append(text)
    lines = (" ".join(html.unescape("".join(runs[run])).split()) for run in sorted(runs))
    return "\n".join(line for line in lines if line)
