"""Main text of web pages from flat text blocks and a small decision tree.

A page is cut into blocks at block-level tags, in page order. Each block is described
by its number of words and its link density, the same of the blocks before and after
it, and by what the elements around it say about themselves. A decision tree trained
on the labelled blocks below tells article text from the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtime.llm.words import blocks

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
_NAMES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_WORD = re.compile(r"[a-z]+")

# Elements whose content is never text of the page. They leave the block around them whole.
HIDDEN = frozenset("script style noscript template title textarea select option button svg iframe object canvas".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that do not end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
ASIDE = frozenset("nav footer aside form menu dialog".split())
ARTICLE = frozenset("article main".split())
# Words in class, id, role or label that name something beside the article.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr "
    "header masthead menu nav navbar navigation newsletter notice pager pagination popup promo promotion related reply respond share "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)

# Next to one of these, `header` names the article's own headline.
ARTICLE_NAMES = frozenset("article content entry headline post story title".split())


def _aside_names(attributes: str) -> frozenset[str]:
    """Words in an element's names that put it beside the article."""
    words = {w for m in _NAMES.finditer(attributes) for w in _WORD.findall(m[1].lower())}
    return frozenset(words & ASIDE_NAMES - ({"header"} if words & ARTICLE_NAMES else set()))


class Element:
    """An open element: whether its kind or its name puts it beside the article, and the plain words in it."""

    def __init__(self, tag: str, aside: bool, named: bool):
        self.tag, self.aside, self.named, self.words, self.wraps = tag, aside, named, 0, False


def _forgive_wrappers(paths: list[tuple[Element, ...]], words: list[int]) -> None:
    """Ignore the names of elements around the main article or most of the text.

    Such names (`has-sidebar`, `share-enabled`) tell what a wrapper also has. `words` are
    the words outside links of each block, `paths` the elements around it. The main article
    is the article element with the most text of its own, if no more lies outside of all.
    """
    own: dict[tuple[Element, ...], int] = {(): 0}
    for path, n in zip(paths, words, strict=True):
        if not any(e.aside for e in path):
            inner = max((i + 1 for i, e in enumerate(path) if e.tag in ARTICLE), default=0)
            own[path[:inner]] = own.get(path[:inner], 0) + n
            for e in path:
                e.wraps |= e.words > 0 or e is not path[-1]  # one block of bare text, as in an advert, is no wrapper's
                e.words += n
    total = sum(own.values())
    around = set(max(own, key=own.__getitem__))
    for path in paths:
        whole = total
        for e in path:
            if e.named and (e in around or (e.wraps and 2 * e.words > whole)):
                e.named = False
            if e.tag in ARTICLE:
                whole = e.words


class Block(NamedTuple):
    """Text of a block, words in links, and whether it lies beside or inside an article."""

    text: str
    words: int
    linked: int
    aside: bool
    article: bool


def text_blocks(page: str) -> list[Block]:
    """The flat blocks of a page in order, without scripts, styles and comments, and without
    inline elements inside a block whose name puts them beside the article, such as adverts."""
    found: list[Block] = []
    paths: list[tuple[Element, ...]] = []  # the elements around each block
    stack: list[Element] = []
    pieces: list[tuple[str, bool, Element | None]] = []  # text, whether in a link, the named inline element around it
    hidden = ""

    def add(text: str) -> None:
        named = next((e for e in reversed(stack) if e.named and e.tag in INLINE), None)
        pieces.append((text, any(e.tag == "a" for e in stack), named))

    def close_block() -> None:
        # An inline element that is still open goes around whole blocks and is judged like any other.
        kept = [(text, link) for text, link, inside in pieces if inside is None or inside in stack or inside.tag == "a"]
        text = " ".join("".join([text for text, _ in kept]).split())
        if text:
            linked = sum(len(part.split()) for part, link in kept if link)
            found.append(Block(text, len(text.split(" ")), linked, False, any(e.tag in ARTICLE for e in stack)))
            paths.append(tuple(stack))
        pieces.clear()

    at = 0
    for token in _TOKEN.finditer(page):
        if not hidden and token.start() > at:
            add(unescape(page[at : token.start()]))
        at = token.end()
        tag = (token[2] or "").lower()
        if hidden:
            hidden = "" if token[1] and tag == hidden else hidden
            continue
        if not tag:
            continue
        if tag == "br":
            add(" ")
        elif tag not in INLINE and tag not in HIDDEN:
            close_block()
        if token[1]:
            open_tags = [e.tag for e in stack]
            if tag in open_tags:
                del stack[len(stack) - 1 - open_tags[::-1].index(tag) :]
        elif tag in HIDDEN and not token[3].endswith("/"):
            hidden = tag
        elif tag not in VOID:
            named = tag not in ("html", "body") and _aside_names(token[3])
            in_article = any(e.tag in ARTICLE for e in stack)
            if tag in ("p", "li", "a"):  # these end an unclosed one before them
                while stack and stack[-1].tag == tag:
                    stack.pop()
            stack.append(Element(tag, tag in ASIDE or (tag == "header" and not in_article), bool(named) and tag not in ARTICLE))
    if not hidden and at < len(page):
        add(unescape(page[at:]))
    close_block()
    _forgive_wrappers(paths, [max(b.words - b.linked, 0) for b in found])
    return [b._replace(aside=any(e.aside or e.named for e in path)) for b, path in zip(found, paths, strict=True)]


FEATURES = ("words", "links", "words before", "links before", "words after", "links after", "beside", "in article")

# Labelled blocks made up for training: the features above (links are shares of words), then 1 for article text.
LABELLED = """
6 1 0 0 5 1 1 0 0
5 1 6 1 8 1 1 0 0
1 1 1 1 1 1 1 0 0
1 1 1 1 12 0 1 0 0
9 0 1 1 11 0 1 0 0
11 0 1 1 9 0 1 0 0
30 0 1 1 10 0 1 0 0
60 0 12 0 80 0 1 0 0
14 0.2 70 0 0 0 1 0 0
25 0 90 0 0 0 1 0 0
18 0 3 0 0 0 1 0 0
40 0.1 55 0 22 0 1 1 0
12 0 60 0 15 0 1 1 0
90 0 40 0 8 0 1 1 0
3 0 80 0 40 0 1 1 0
10 0 9 0 60 0 0 1 1
8 0 12 0 4 0 0 1 1
2 0 50 0 70 0 0 1 1
1 0 3 0 2 0 0 1 1
60 0 10 0 80 0 0 1 1
150 0.02 60 0 90 0 0 1 1
45 0.3 80 0 70 0 0 1 1
5 1 60 0 50 0 0 1 1
7 0 90 0 20 0 0 1 1
20 0.9 40 0 35 0 0 1 1
9 0.8 0 0 30 0 0 1 1
80 0 70 0 14 0.2 0 1 1
70 0 10 0 4 1 0 1 1
30 0 25 0 6 1 0 1 1
70 0 10 0 90 0 0 0 1
120 0.05 70 0 60 0.1 0 0 1
35 0 80 0 90 0 0 0 1
28 0.1 60 0 2 1 0 0 1
41 0 0 0 2 1 0 0 1
50 0 45 0 3 1 0 0 1
22 0.1 30 0 12 0.9 0 0 1
80 0.2 5 1 4 1 0 0 1
17 0 4 1 3 1 0 0 1
12 0 2 1 75 0 0 0 1
9 0 3 1 120 0 0 0 1
6 0 1 1 40 0 0 0 1
10 0 110 0 64 0 0 0 1
4 0 55 0 90 0 0 0 1
7 0 30 0 25 0 0 0 1
200 0 0 0 0 0 0 0 1
16 0 0 0 0 0 0 0 1
4 0 0 0 0 0 0 0 1
4 1 3 1 5 1 0 0 0
2 1 2 1 1 1 0 0 0
1 1 1 1 1 1 0 0 0
6 1 41 0 0 0 0 0 0
2 1 41 0 0 0 0 0 0
3 1 60 0 4 1 0 0 0
5 1 0 0 30 0 0 0 0
1 1 0 0 60 0 0 0 0
3 1 20 0 50 0 0 0 0
20 0.9 90 0 12 0.8 0 0 0
30 0.7 8 1 9 1 0 0 0
12 0.8 40 0 0 0 0 0 0
8 0.6 70 0 0 0 0 0 0
5 0 2 1 3 1 0 0 0
6 0 4 1 2 1 0 0 0
3 0 3 1 4 1 0 0 0
2 0 1 1 1 1 0 0 0
4 0 2 1 6 0.9 0 0 0
"""
DEPTH, SMALLEST_LEAF = 6, 3


class Tree(NamedTuple):
    """A leaf (`feature` below 0) with its label, or a split: `below` up to `limit`, else `above`."""

    feature: int
    limit: float
    label: int
    below: Tree | None = None
    above: Tree | None = None


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = DEPTH) -> Tree:
    """A decision tree that splits on the purest cut. Leaves hold several rows and the tree is
    shallow, so that no single row makes a rule."""
    majority = int(2 * labels.sum() >= len(labels))
    best = (np.inf, 0, 0.0)
    if labels.min() != labels.max() and depth:
        for feature in range(rows.shape[1]):
            values = np.unique(rows[:, feature])
            for limit in (values[:-1] + values[1:]) / 2:
                sides = labels[rows[:, feature] <= limit], labels[rows[:, feature] > limit]
                if min(map(len, sides)) >= SMALLEST_LEAF:
                    best = min(best, (sum(len(s) * s.mean() * (1 - s.mean()) for s in sides), feature, float(limit)))
    if best[0] == np.inf:
        return Tree(-1, 0, majority)
    below = rows[:, best[1]] <= best[2]
    return Tree(best[1], best[2], majority, grow(rows[below], labels[below], depth - 1), grow(rows[~below], labels[~below], depth - 1))


@cache
def default_tree() -> Tree:
    table = np.array([[float(x) for x in line.split()] for line in LABELLED.split("\n") if line])
    return grow(table[:, :-1], table[:, -1])


def is_article(tree: Tree, row: tuple[float, ...]) -> bool:
    while tree.feature >= 0:
        tree = tree.below if row[tree.feature] <= tree.limit else tree.above
    return bool(tree.label)


def main_text(page: str | None, tree: Tree | None = None) -> str:
    """The article's blocks, separated by an empty line; an empty text if there are none."""
    found = text_blocks(page or "")
    counts = [(0, 0.0), *[(b.words, min(b.linked / b.words, 1)) for b in found], (0, 0.0)]
    tree = tree or default_tree()
    chosen = [b.text for i, b in enumerate(found) if is_article(tree, (*counts[i + 1], *counts[i], *counts[i + 2], b.aside, b.article))]
    return "\n\n".join(chosen)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "html"):
        yield pa.RecordBatch.from_arrays([block["row"], pa.array([main_text(p) for p in block["html"].to_pylist()], pa.string())], ["row", "text"])


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """The pages' other columns with `text`, the main text; a null page has an empty text.

    A column named `text` is replaced.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in (html_column, "text")])
    rows = pages.select(others.alias("row"), F.col(f"`{html_column}`").alias("html"))
    return rows.mapInArrow(_extract, f"row {rows.schema['row'].dataType.simpleString()}, text string").select("row.*", "text")
