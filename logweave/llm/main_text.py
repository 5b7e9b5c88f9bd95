"""Main text of web pages: boosted trees score page elements, a decoder picks whole regions.

The trees learn from pages that mark their article and their menus, footers and notices
themselves.  Each such page is also learned from with those marks hidden, so that pages
without them are judged by their text, links and structure.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.tables import stored
from logweave.operators.joins import scratch_path

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
NEVER_TEXT = set("button head iframe noscript object script select style svg template textarea title".split())
# What a head can hold; anything else ends it, as pages may leave out its end tag.
HEAD_TAGS = set("base basefont bgsound link meta noframes noscript script style template title".split())
ASIDE_TAGS = set("aside dialog footer form header menu nav".split())
MAIN_TAGS = {"article", "main"}
# Words in class, id and role attributes that tell what an element is for.
ASIDE_WORDS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies copyright dialog disclaimer disqus footer form header login masthead menu menubar modal nav navbar "
    "navigation newsletter notice pagination popup promo promoted recommended related replies reply search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
MAIN_WORDS = set("article articlebody body content entry main post story text".split())
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Element:
    """A block element: its place in the tree, its marks, and what it holds itself."""

    tag: str
    parent: int
    depth: int
    aside: bool = False
    main: bool = False
    chars: int = 0
    linked: int = 0
    children: list[int] = field(default_factory=list)


class PageParser(HTMLParser):
    """Block elements of a page and its text blocks ``(element, text)``, in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", -1, 0)]
        self.blocks: list[tuple[int, str]] = []
        self.stack: list[tuple[str, int]] = []
        self.open: Counter = Counter()
        self.parts: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()
        self._unmark_wrappers()

    def _at(self) -> int:
        return self.stack[-1][1] if self.stack else 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            self.blocks.append((self._at(), text))
            self.elements[self._at()].chars += len(text)

    def _unmark_wrappers(self) -> None:
        """Take the marks off elements around the article, such as ``<div class="has-sidebar">``.

        The article is the main element with the most text, if that is a quarter of the page.
        On a page without one, an element that holds a heading and half of the text is such a
        wrapper.
        """
        chars = [e.chars for e in self.elements]
        headed = [e.tag == "h1" for e in self.elements]
        for i in range(len(self.elements) - 1, 0, -1):
            chars[self.elements[i].parent] += chars[i]
            headed[self.elements[i].parent] |= headed[i]
        articles = [i for i, e in enumerate(self.elements) if e.main and not e.aside and 4 * chars[i] >= chars[0] > 0]
        if articles:
            at = self.elements[max(articles, key=lambda i: chars[i])].parent
            while at > 0:
                self.elements[at].aside = False
                at = self.elements[at].parent
        for i, e in enumerate(self.elements):
            if e.tag in ("html", "body") or (not articles and headed[i] and 2 * chars[i] >= chars[0]):
                e.aside = False

    def _end_head(self) -> None:
        if self.stack and self.stack[-1][0] == "head":
            self.handle_endtag("head")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_TAGS:
            self._end_head()
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            if tag == "hr":
                self._end_block()
            return
        at = self._at()
        words = {w.lower() for k, v in attrs if k in ("class", "id", "role") for w in WORD.findall(v or "")}
        if tag in INLINE and words & ASIDE_WORDS and not any(self.open[t] for t in NEVER_TEXT):
            # Such as an advert in the middle of a sentence: judged on its own, like a block.
            self._end_block()
            self.elements.append(Element(tag, at, self.elements[at].depth + 1, aside=True))
            self.elements[at].children.append(len(self.elements) - 1)
            at = len(self.elements) - 1
        elif tag not in INLINE:
            self._end_block()
            # A new block ends an open paragraph, and a list item ends the one before.
            if self.elements[at].tag == "p" or self.elements[at].tag == tag == "li":
                self.handle_endtag(self.elements[at].tag)
            parent = self._at()
            aside = tag in ASIDE_TAGS or bool(words & ASIDE_WORDS)
            main = tag in MAIN_TAGS or (bool(words & MAIN_WORDS) and not aside)
            at = len(self.elements)
            self.elements.append(Element(tag, parent, self.elements[parent].depth + 1, aside, main))
            self.elements[parent].children.append(at)
        self.stack.append((tag, at))
        self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self.open[tag]:
            return
        if tag in INLINE:
            for name, at in reversed(self.stack):
                if self.elements[at].tag in INLINE:
                    self._end_block()
                if name == tag:
                    break
                if name not in INLINE:
                    # An inline end tag closes nothing beyond its own block.
                    return
        else:
            self._end_block()
        while self.stack:
            name, _ = self.stack.pop()
            self.open[name] -= 1
            if name == tag:
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not any(self.open[t] for t in NEVER_TEXT):
            self.parts.append(data)
            if self.open["a"]:
                self.elements[self._at()].linked += len(data.strip())


def features(elements: list[Element], hide_main: bool = False, hide_aside: bool = False) -> np.ndarray:
    """One row of numbers per element: marks on its path, text and link density, depth, siblings."""
    n = len(elements)
    chars, linked, size = (np.zeros(n) for _ in range(3))
    for i in range(n - 1, -1, -1):
        e = elements[i]
        chars[i] += e.chars
        linked[i] += e.linked
        size[i] += 1
        if e.parent >= 0:
            for total in (chars, linked, size):
                total[e.parent] += total[i]
    rows = np.zeros((n, 10))
    kinds = [Counter(elements[c].tag for c in e.children) for e in elements]
    for i, e in enumerate(elements):
        up = max(e.parent, 0)
        siblings = max(1, len(elements[up].children))
        rows[i] = (
            (e.aside or rows[up, 0]) and not hide_aside,
            (e.main or rows[up, 1]) and not hide_main,
            min(e.depth, 50),
            np.log1p(chars[i]),
            min(1.0, linked[i] / max(1.0, chars[i])),
            chars[i] / size[i],
            siblings,
            kinds[up][e.tag] / siblings,
            chars[i] / max(1.0, chars[up]),
            e.tag in ("p", "h1", "h2", "h3", "blockquote", "pre"),
        )
    return rows


@dataclass
class Trees:
    """Boosted trees as arrays of nodes; without any, the marks alone decide."""

    trees: list[tuple[float, np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Above 0 where an element is likely main text."""
        if not self.trees:
            return 1 - 2 * rows[:, 0]
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for weight, feature, threshold, branches, value in self.trees:
            at = np.zeros(len(rows), dtype=int)
            while (inner := feature[at] >= 0).any():
                right = (rows[every, feature[at]] > threshold[at]).astype(int)
                at = np.where(inner, branches[at, right], at)
            total += weight * value[at]
        return total


def keep_regions(elements: list[Element], margins: np.ndarray) -> np.ndarray:
    """Which elements' own text belongs to the main text.

    On the way down, the page turns from outside to main text and from main text to left
    out, at most once each, so nothing below a part that was left out comes back.  Among
    all such choices, the one with the best sum of margins, weighted by text, is taken.
    """
    n = len(elements)
    outside, inside, dropped = (np.zeros(n) for _ in range(3))
    for i in range(n - 1, -1, -1):
        own = elements[i].chars * margins[i]
        outside[i] -= own
        inside[i] += own
        dropped[i] -= own
        if (up := elements[i].parent) >= 0:
            outside[up] += max(outside[i], inside[i])
            inside[up] += max(inside[i], dropped[i])
            dropped[up] += dropped[i]
    state = np.zeros(n, dtype=int)
    for i, e in enumerate(elements):
        before = state[e.parent] if i else 0
        if before == 0:
            state[i] = int(inside[i] > outside[i])
        else:
            state[i] = 2 if before == 2 or dropped[i] > inside[i] else 1
    return state == 1


def fit_trees(pages: DataFrame, max_pages: int = 2000, id_col: str = "page_id", html_col: str = "html") -> Trees:
    """Learn from about ``max_pages`` pages, chosen by a hash of their ids, that mark their article.

    Where no page does, or all their text is of one kind, the returned trees are empty.
    """
    share = max_pages / max(max_pages, pages.count())
    sample = pages.filter(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < F.lit(int(share * (1 << 20)))).select(html_col)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html in batch.column(0):
                elements = PageParser(html.as_py() or "").elements
                marks = features(elements)
                if not any(e.tag in MAIN_TAGS for e in elements):
                    continue
                labels = (marks[:, 1] > 0) & (marks[:, 0] == 0)
                shown = [features(elements, *hide)[1:] for hide in ((False, False), (True, False), (True, True))]
                # Comments and notices can read just like an article; their marks must outweigh that.
                aside = marks[1:].copy()
                aside[:, 0] = 1
                known = np.concatenate([np.tile(labels[1:], 3), np.zeros(len(aside))]).astype(float)
                yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(list(np.concatenate([*shown, aside])))], ["label", "values"])

    learned = stored(sample.mapInArrow(rows, "label double, values array<double>"), "page-elements")
    if learned.select("label").distinct().count() < 2:
        return Trees()
    model = GBTClassifier(maxIter=20, maxDepth=4, seed=1).fit(learned.select("label", array_to_vector("values").alias("features")))
    path = scratch_path(pages.sparkSession, "page-trees")
    model.save(path)
    nodes = pages.sparkSession.read.parquet(f"{path}/data").select("treeID", "nodeData.*").toPandas()
    trees = []
    for tree, part in nodes.sort_values(["treeID", "id"]).groupby("treeID"):
        splits = part["split"].map(lambda s: (s["featureIndex"], *s["leftCategoriesOrThreshold"][:1]))
        feature = np.array([s[0] for s in splits])
        threshold = np.array([s[1] if len(s) > 1 else 0.0 for s in splits])
        trees.append((model.treeWeights[int(tree)], feature, threshold, part[["leftChild", "rightChild"]].to_numpy(), part["prediction"].to_numpy()))
    return Trees(trees)


def extract(html: str | None, trees: Trees) -> str:
    """The main text of one page: its blocks in order, joined by single spaces."""
    page = PageParser(html or "")
    kept = keep_regions(page.elements, trees.margins(features(page.elements)))
    return " ".join(text for at, text in page.blocks if kept[at])


def main_text(trees: Trees, html: Column) -> Column:
    """Main text of a page; null and empty pages, and pages without an article, give an empty text."""

    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(lambda html: extract(html, trees))

    return F.pandas_udf(texts, "string")(html)
