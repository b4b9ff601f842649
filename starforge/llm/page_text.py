"""Main text of web pages: boosted trees judge the elements, a search over the page picks a consistent whole.

A page is read into a tree of block elements; inline markup only adds to their text. Every
block is described by its subtree's text and link density, its attribute tokens and those
around it, its depth and its siblings. Gradient-boosted trees, trained when the job starts on
``layouts.training_pages``, turn that into the log odds of being main text. An element can only
stay if its parent does. Of all choices that keep to this, the one with the largest sum of log
odds, weighted by text length, is found from the leaves up.

Character references are decoded. White space within a block becomes one space; blocks without
text vanish, and the others are joined by line feeds in page order. A null page counts as empty
and has an empty text, as has a page without main text. Stray tags do no harm. Controls, drawings
and embedded objects are left out with all they hold; one without an end tag within its parent only
loses its text up to the next block, as what follows is more likely the page's. As in browsers, an
unclosed script, style, title or text area runs to the page's end. Pages are read one by one, whole;
repeated rows stay, and an empty table gives an empty result. Columns other than ``keep`` and the page's are
left out, and may have any name.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm import boosting, layouts

#: A tag ends at the next ``<`` outside quotes at the latest, so that each is looked at once.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea)\b[^<>]*+(?:(?<!/)>.*?(?:</\1\s*>|\Z)|>(?:(?:(?!</?\1\b).)*+</\1\s*>)?)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/][^<>]*+>",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
NAME_PART = re.compile(r"[a-z]+")

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose text is no text of the page.
SKIPPED = frozenset("button iframe noscript object select svg template".split())
#: Elements that end when one of the same group begins beside them.
CLOSED_BY_LIKE = {"li": "li", "td": "cell", "th": "cell", "tr": "tr", "dd": "term", "dt": "term"}
#: Attribute tokens, and element names, that tell of main text or of what surrounds it.
MAIN_TOKENS = frozenset("article main content post entry story text body".split())
OTHER_TOKENS = frozenset(
    "ad ads advert advertisement adsbygoogle aside author banner bar breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disqus footer form header legal links login masthead menu meta modal nav navbar navigation newsletter "
    "notice popup promo promotion related reply respond response responses search share sidebar signup social sponsor sponsored "
    "subscribe tags toolbar top widget".split()
)
#: Blocks longer than this weigh no more, so that one long comment can't outweigh an article.
LONG_TEXT = 2_000
#: Weight of the text in a block's descendants for the block's own verdict.
REGION = 0.2
PAGES_AT_ONCE = 500


class Block:
    __slots__ = ("tag", "parent", "depth", "main", "other", "pieces", "own", "size", "links", "blocks", "children",
                 "at", "kept", "before")

    def __init__(self, tag: str, parent: Block | None, tokens: set[str], at: int) -> None:
        self.tag, self.parent, self.at = tag, parent, at
        self.depth = parent.depth + 1 if parent else 0
        self.main = (parent.main if parent else 0) + bool(tokens & MAIN_TOKENS)
        self.other = (parent.other if parent else 0) + bool(tokens & OTHER_TOKENS)
        self.pieces: list[tuple[int, list[str]]] = []  # runs of own text, with their place on the page
        self.own = self.size = self.links = 0
        self.blocks = 1
        self.children: list[Block] = []


def read_page(html: str) -> list[Block]:
    """All blocks of a page, parents before their children."""
    top = Block("body", None, set(), 0)
    blocks, at, in_link, fresh, muted, done = [top], top, False, True, False, 0
    opened: Counter[str] = Counter()  # blocks around the current place, by name

    def add(text: str, place: int) -> None:
        nonlocal fresh
        if text and not muted and not (fresh and text.isspace()):
            text = unescape(text) if "&" in text else text
            if fresh:
                at.pieces.append((place, []))
                fresh = False
            at.pieces[-1][1].append(text)
            at.own += len(text)
            at.links += len(text) * in_link

    def innermost(name: str) -> Block:
        """The open block of this name around the current place, or else ``top``."""
        block = at if opened[name] else top
        while block is not top and block.tag != name:
            block = block.parent
        return block

    def enter(tag: str, tokens: set[str]) -> None:
        nonlocal at
        at = Block(tag, at, tokens, len(blocks))
        at.parent.children.append(at)
        blocks.append(at)
        opened[tag] += 1

    def leave(block: Block) -> None:
        nonlocal at
        while at is not block.parent:
            opened[at.tag] -= 1
            at = at.parent

    for m in TOKEN.finditer(html):
        if m.start() > done:
            add(html[done : m.start()], done)
        done = m.end()
        name = m[3]
        if name is None:
            continue
        name = name.lower()
        if name == "a":
            in_link = not m[2]
        elif name == "br":
            add(" ", m.start())
        elif name in SKIPPED:
            if m[2]:
                open_one = innermost(name)
                if open_one is not top:  # all blocks since then are inside
                    leave(open_one)
                    at.children.pop()
                    del blocks[open_one.at :]
                    fresh, in_link, muted = open_one.before
            elif not m[4].endswith("/"):
                enter(name, set())
                at.before = fresh, in_link, muted
                fresh = muted = True
        elif name not in BLOCKS:
            continue
        elif m[2]:
            open_one = innermost(name)
            if open_one is not top:
                leave(open_one)
            fresh, in_link, muted = True, False, False
        elif name != "body":
            if at.tag == "p":
                leave(at)
            like = CLOSED_BY_LIKE.get(name)
            if like and CLOSED_BY_LIKE.get(at.tag) == like:
                leave(at)
            fresh, in_link, muted = True, False, False
            if name != "hr":
                tokens = {name}
                if m[4]:
                    for found in ATTRIBUTE.findall(m[4]):
                        tokens.update(NAME_PART.findall("".join(found).lower()))
                enter(name, tokens)
    add(html[done:], done)
    for b in reversed(blocks):
        b.size += b.own
        if b.parent:
            b.parent.size += b.size
            b.parent.links += b.links
            b.parent.blocks += b.blocks
    return blocks


def describe(blocks: list[Block]) -> list[tuple]:
    """The features of every block."""
    page = blocks[0].size + 1
    rows = []
    for b in blocks:
        around = b.parent or b
        siblings = len(around.children) or 1
        rows.append((
            b.own, b.size, b.size / b.blocks, b.links / (b.size + 1), b.depth, b.main, b.other,
            b.tag == "p", b.tag[0] == "h" and len(b.tag) == 2, b.tag == "li", b.tag in ("td", "th"),
            siblings, around.size / siblings, around.links / (around.size + 1), b.size / (around.size + 1),
            around.size / page, around.own, around.size / around.blocks,
        ))
    return rows


def choose(blocks: list[Block], odds: list[float]) -> str:
    """The text of the best choice of blocks in which every block's parent is chosen too."""
    worth = [0.0] * len(blocks)
    for i in range(len(blocks) - 1, -1, -1):
        b = blocks[i]
        worth[i] += odds[i] * (min(b.own, LONG_TEXT) + REGION * min(b.size - b.own, LONG_TEXT))
        if b.parent and worth[i] > 0:
            worth[b.parent.at] += worth[i]
    pieces = []
    for b in blocks:
        b.kept = worth[b.at] > 0 and (b.parent is None or b.parent.kept)
        if b.kept:
            pieces += b.pieces
    texts = (" ".join("".join(parts).split()) for _, parts in sorted(pieces, key=lambda p: p[0]))
    return "\n".join(t for t in texts if t)


def train() -> boosting.Trees:
    """Learn from pages whose main text is known; a block is main if any of its subtree's text is."""
    rows, target, weight = [], [], []
    for html in layouts.training_pages():
        blocks = read_page(html)
        main = [any(layouts.MAIN_MARK in part for _, parts in b.pieces for part in parts) for b in blocks]
        for b in reversed(blocks):
            if b.parent and main[b.at]:
                main[b.parent.at] = True
        rows += describe(blocks)
        target += main
        weight += [np.log1p(b.size) for b in blocks]
    return boosting.train(np.array(rows, float), np.array(target, float), np.array(weight))


def extract_main_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id",),
                      trees: boosting.Trees | None = None) -> DataFrame:
    """The ``keep`` columns and ``text``, the main text, of every row."""
    shared = pages.sparkSession.sparkContext.broadcast(tuple(trees or train()))

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        judge = boosting.Trees(*shared.value)
        for htmls in batches:
            out: list[str] = []
            for i in range(0, len(htmls), PAGES_AT_ONCE):
                read = [read_page(h or "") for h in htmls[i : i + PAGES_AT_ONCE]]
                odds = judge.evidence(np.array([row for blocks in read for row in describe(blocks)], float)).tolist()
                done = 0
                for blocks in read:
                    out.append(choose(blocks, odds[done : done + len(blocks)]))
                    done += len(blocks)
            yield pd.Series(out)

    return pages.select(*keep, extract(F.col(html_col)).alias("text"))
