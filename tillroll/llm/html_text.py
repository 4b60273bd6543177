"""Main text of web pages from a tree-structured graphical model over the DOM.

Every block element is a binary variable, content or not.  Potentials connect it to its parent
and to what can be seen of it: tag, words in its class, id and role, length and share of links.
They are counted on labelled pages.  Sum-product messages sent up and then down the tree give
each block's exact marginal, and the text of blocks that are likelier content than not is kept.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import map_batches
from tillroll.llm.labelled_pages import PAGES

_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_UNSEEN = frozenset("head script style noscript template title svg iframe object button select textarea".split())
#: Elements that a head may hold; any other, or text, ends it even without an end tag.
_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements whose own text is in no block yet.
_OUTER = frozenset("page html body".split())
#: Elements that hold other blocks; where an article begins or ends, it is mostly with one of these.
_FRAMES = frozenset("html body main article section div td th center aside header footer nav form".split())
_NAMES = re.compile(r"[a-z]+")

#: Markup: comments, scripts and other raw text as a whole, declarations, and tags with attributes.
#: A tag that is never finished ends where the next begins, so that time stays in proportion to length.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?:script|style|title|textarea|noscript)\b.*?(?:</(?:script|style|title|textarea|noscript)\s*>|\Z)"""
    r"""|<[!?][^<>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)(?:>|(?=<)|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")


class PageTree:
    """Block elements in page order: ``parent``, ``seen`` (features), and ``runs`` of text with their block."""

    def __init__(self, html: str) -> None:
        self.parent, self.seen, self.marks, self.frame = [-1], [["tag:page"]], [None], [True]
        self.runs: list[list] = []
        self.chars, self.linked = [0], [0]
        self.open, self.depth = [("page", 0)], Counter()
        self.links = self.unseen = 0
        self.loose = (-1, -1)
        at = 0
        for m in _MARKUP.finditer(html):
            if m.start() > at:
                self._text(html[at : m.start()])
            at = m.end()
            if m[1]:
                self._end(m[2].lower())
            elif m[2]:
                self._start(m[2].lower(), m[3])
        if at < len(html):
            self._text(html[at:])
        for features, chars, linked in zip(self.seen, self.chars, self.linked, strict=True):
            features.append(f"chars:{(chars > 0) + (chars > 40) + (chars > 120)}")
            if chars:
                features.append(f"links:{int(2 * linked / chars)}")

    def _start(self, tag: str, attributes: str) -> None:
        if self.open[-1][0] == "head" and tag not in _HEAD:
            self._close("head")
        if tag in _VOID:
            if tag in ("br", "hr"):
                self._text(" ")
            return
        if tag not in _INLINE:
            if self.open[-1][0] == tag == "li" or any(t == "p" for t, _ in self.open[-8:]):
                self._close("li" if tag == "li" and self.open[-1][0] == "li" else "p")
            attrs = [(k.lower(), a or b or c) for k, a, b, c in _ATTRIBUTE.findall(attributes)] if attributes else []
            names = " ".join(v for k, v in attrs if k in ("class", "id", "role")).lower()
            features = [f"tag:{tag}", *(f"name:{n}" for n in dict.fromkeys(_NAMES.findall(names)))]
            mark = next((k for k, _ in attrs if k in ("content", "noise")), None)
            self.open.append((tag, self._block(features, mark)))
            self.depth[tag] += 1
            self.unseen += tag in _UNSEEN
        elif tag == "a":
            self.links += 1

    def _block(self, features: list[str], mark: str | None = None) -> int:
        self.frame.append(features[0][4:] in _FRAMES or self.open[-1][0] in _OUTER)
        self.parent.append(self.open[-1][1])
        self.seen.append(features)
        self.marks.append(mark)
        self.chars.append(0)
        self.linked.append(0)
        return len(self.parent) - 1

    def _end(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        elif tag not in _INLINE and tag not in _VOID:
            self._close(tag)

    def _close(self, tag: str) -> None:
        if self.depth[tag]:
            while True:
                closed = self.open.pop()[0]
                self.depth[closed] -= 1
                self.unseen -= closed in _UNSEEN
                if closed == tag:
                    break
            self.links = 0

    def _text(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self._close("head")
        if self.unseen:
            return
        data = unescape(data)
        tag, block = self.open[-1]
        if tag in _OUTER:  # loose text is a paragraph of its own, up to the next block
            if self.loose != (block, len(self.parent) - 1) and data.strip():
                self.loose = (block, self._block(["tag:p"]))
            if self.loose == (block, len(self.parent) - 1):
                block = self.loose[1]
        if self.runs and self.runs[-1][0] == block and len(self.parent) == self.runs[-1][2]:
            self.runs[-1][1].append(data)
        else:
            self.runs.append([block, [data], len(self.parent)])
        length = len(data.strip())
        self.chars[block] += length
        self.linked[block] += length * (self.links > 0)


class ContentModel:
    """Log potentials: between parent and child, apart for frames and other blocks, and of each feature."""

    def __init__(self, pages: tuple[str, ...] = PAGES) -> None:
        edges, features, blocks = np.ones((2, 2, 2)), Counter(), np.zeros(2)
        for page in pages:
            tree = PageTree(page)
            label = [0]
            for parent, mark, frame in zip(tree.parent[1:], tree.marks[1:], tree.frame[1:], strict=True):
                label.append({"content": 1, "noise": 0}.get(mark, label[parent]))
                edges[int(frame), label[parent], label[-1]] += 1
            for y, seen in zip(label, tree.seen, strict=True):
                blocks[y] += 1
                features.update((f, y) for f in seen)
        self.edges = np.log(edges / edges.sum(axis=2, keepdims=True)).tolist()
        known = {f for f, _ in features}
        self.features = {f: [float(np.log((features[f, y] + 0.05) / (blocks[y] + 1))) for y in (0, 1)] for f in known}

    def marginals(self, tree: PageTree) -> list[float]:
        """Probability that each block is content, by one pass up the tree and one down."""
        edges = [self.edges[frame] for frame in tree.frame]
        own = []
        for seen in tree.seen:
            known = [self.features[f] for f in seen if f in self.features]
            own.append([sum(f[0] for f in known), sum(f[1] for f in known)])
        n, up = len(own), [(0.0, 0.0)] * len(own)
        for i in range(n - 1, 0, -1):  # children stand behind their parents
            (a, b), ((e00, e01), (e10, e11)) = own[i], edges[i]
            up[i] = (_add(e00 + a, e01 + b), _add(e10 + a, e11 + b))
            own[tree.parent[i]][0] += up[i][0]
            own[tree.parent[i]][1] += up[i][1]
        belief = [tuple(own[0])] + [(0.0, 0.0)] * (n - 1)
        belief[0] = (own[0][0], own[0][1] - 20.0)  # the page as a whole is no article
        for i in range(1, n):
            (p, q), ((e00, e01), (e10, e11)) = belief[tree.parent[i]], edges[i]
            p, q = p - up[i][0], q - up[i][1]
            a, b = own[i][0] + _add(p + e00, q + e10), own[i][1] + _add(p + e01, q + e11)
            top = max(a, b)
            belief[i] = (a - top, b - top)
        return [1 / (1 + math.exp(min(a - b, 700.0))) for a, b in belief]

    def main_text(self, html: str) -> str:
        """The text of all content blocks, white space collapsed, joined by empty lines."""
        tree = PageTree(html)
        likely = self.marginals(tree)
        blocks = (" ".join("".join(parts).split()) for block, parts, _ in tree.runs if likely[block] >= 0.5)
        return "\n\n".join(b for b in blocks if b)


def _add(a: float, b: float) -> float:
    """ln(e^a + e^b)"""
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def page_texts(pages: DataFrame, labelled: tuple[str, ...] = PAGES) -> DataFrame:
    """``page_id``, ``url``, main ``text`` (empty if there is none) and its ``n_chars`` for every page.

    Null html counts as empty.  ``labelled`` are pages marked like those in ``labelled_pages``.
    """
    model = ContentModel(labelled)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.main_text(html.as_py() or "") for html in batch.column("html")]
            arrays = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return map_batches(rows, extract, "page_id long, url string, text string, n_chars long")
