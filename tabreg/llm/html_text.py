"""The main text of web pages, by a graphical model on the tree of their blocks.

Each block of a page (a paragraph, a list, a section ...) is main text or not.  What
a block looks like speaks for one or the other, and so does its parent: parts of an
article are mostly article, parts of a menu are menu.  As the blocks form a tree, messages
passed once up and once down it give the exact probability of each block.

The same messages train the model: its weights are moved until the probabilities agree
with pages whose blocks are labelled.  ``labelled_pages`` has pages written for that,
in many layouts, as a page may name its parts or leave them to be told by their text.
"""

from __future__ import annotations

import functools
import html
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabreg.llm.labelled_pages import PAGES, composed_pages
from tabreg.llm.rows import texts

BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup html label legend li main menu nav ol option p pre search section select summary table "
    "tbody td tfoot th thead tr ul".split()
)
BREAKS = frozenset(["br", "hr"])
#: Elements whose content is not marked up, and is no text of the page.
RAW = frozenset("iframe math noembed noframes noscript script style svg template textarea title video audio canvas object".split())
#: Elements that end where another of their kind begins, up to the element that holds them.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDERS = frozenset(["ul", "ol", "menu", "dl", "table", "tbody", "thead", "tfoot", "select"])
FEATURES, STEPS, RATE, SHRINK = 1 << 16, 300, 1.0, 1e-3
#: Where no text of a page is likelier main than not, text at least this likely is; below, the page has none.
LEAST_LIKELY = 0.01

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[a-zA-Z/!?][^>]*+(?:>|\Z)", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_LABEL = re.compile(r'data-main="([01])"')
_PART = re.compile(r"[a-z]+")
_LINK = re.compile(r"\bhref\b", re.I)
#: What a sentence can end with, closing quotes and brackets included.
SENTENCE_ENDS = tuple(".!?:;…。！？\"”»)")


class Page:
    """The blocks of a page (parent, features, label) and its runs of text with their blocks."""

    def __init__(self, source: str):
        self.parent, self.tag, self.names, self.label = [-1], ["html"], [()], [0]
        self.runs: list[tuple[int, str]] = []
        self.linked = [0]
        self._read(source)

    def _read(self, source: str) -> None:
        stack, text, at, links = [0], [], 0, 0

        def flush() -> None:
            if text:
                self.runs.append((stack[-1], "".join(text)))
                text.clear()

        while match := _TAG.search(source, at):
            if match.start() > at:
                text.append(source[at : match.start()])
                self.linked[stack[-1]] += (match.start() - at) * (links > 0)
            at = match.end()
            tag = (match[2] or "").lower()
            if tag == "a":
                links = 0 if match[1] else int(_LINK.search(match[3]) is not None)
            elif tag in BREAKS:
                flush()
            elif tag in RAW and not match[1]:
                end = re.compile(f"</{tag}[^>]*>", re.I).search(source, at)
                at = end.end() if end else len(source)
            elif tag == "html" and (label := _LABEL.search(match[3])):
                self.label[0] = int(label[1])
            elif tag not in BLOCKS or tag == "html":
                continue
            elif match[1]:
                flush()
                if tag in (self.tag[i] for i in stack[1:]):
                    while self.tag[stack.pop()] != tag:
                        pass
            else:
                flush()
                if self.tag[stack[-1]] == "p" or tag == "body" and self.tag[stack[-1]] == "head":
                    stack.pop()
                for depth in range(len(stack) - 1, 0, -1):
                    if self.tag[stack[depth]] in ENDED_BY.get(tag, ()):
                        del stack[depth:]
                        break
                    if self.tag[stack[depth]] in HOLDERS and not (tag == "tr" and self.tag[stack[depth]] == "tr"):
                        break
                found = _NAMES.findall(match[3]) if match[3] else ()
                label = _LABEL.search(match[3]) if match[3] else None
                self.parent.append(stack[-1])
                self.tag.append(tag)
                self.names.append(tuple({p for n in found for p in _PART.findall(n.lower())}))
                self.label.append(int(label[1]) if label else self.label[stack[-1]])
                self.linked.append(0)
                stack.append(len(self.tag) - 1)
        text.append(source[at:])
        flush()

    def features(self) -> list[list[int]]:
        """Hashed features of each block.

        Its element and names, its parent's element, how much text it has and how much of
        that is linked, alone and with all blocks inside; whether sentences end there; its
        part of the page's text; how much text its neighbours have, and whether no block has more.
        """
        n = len(self.tag)
        size, ends = [0] * n, [False] * n
        for block, run in self.runs:
            shown = run.strip()
            size[block] += len(shown)
            ends[block] |= shown.endswith(SENTENCE_ENDS)
        plain = [max(0, s - k) for s, k in zip(size, self.linked)]
        whole, linked, within = plain.copy(), self.linked.copy(), [[] for _ in range(n)]
        for i in range(n - 1, 0, -1):
            whole[self.parent[i]] += whole[i]
            linked[self.parent[i]] += linked[i]
            within[self.parent[i]].append(i)
        near = [0] * n
        for row in within:
            for a, b in zip(row, row[1:]):
                near[a], near[b] = max(near[a], whole[b]), max(near[b], whole[a])
        found, most = [], max(plain)
        for i, tag in enumerate(self.tag):
            share = min(3, 4 * self.linked[i] // (size[i] + 1))
            names = [
                f"tag {tag}", f"in {self.tag[self.parent[i]]} {tag}", f"size {_level(size[i])} {ends[i]}", f"links {share}",
                f"whole {_level(whole[i])}", f"whole links {min(3, 4 * linked[i] // (whole[i] + linked[i] + 1))}",
                f"part {4 * whole[i] // (whole[0] + 1)}", f"near {_level(near[i])}", f"most {plain[i] == most}",
                *(f"name {name}" for name in self.names[i]),
            ]
            found.append([_code(name) for name in names])
        return found


def _level(size: int) -> int:
    return min(size, 1023).bit_length() // 2


@functools.lru_cache(1 << 16)
def _code(name: str) -> int:
    return zlib.crc32(name.encode()) % FEATURES


@dataclass
class Forest:
    """Blocks of many pages as arrays; ``levels`` has the blocks of each depth below the top."""

    parent: np.ndarray
    rows: np.ndarray
    features: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, pages: list[Page]) -> Forest:
        parent, rows, features, depth, first = [], [], [], [], 0
        for page in pages:
            own = [0] * len(page.parent)
            for i, p in enumerate(page.parent[1:], 1):
                own[i] = own[p] + 1
            depth += own
            parent += [max(p, 0) + first for p in page.parent]
            for i, found in enumerate(page.features()):
                rows += [first + i] * len(found)
                features += found
            first += len(page.parent)
        order = np.argsort(depth, kind="stable")
        cuts = np.cumsum(np.bincount(depth)) if depth else []
        return cls(np.array(parent, int), np.array(rows, int), np.array(features, int), np.split(order, cuts[:-1])[1:] if depth else [])

    def marginals(self, weights: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-probabilities of the two states of each block, and of the four of each block and its parent.

        ``pair[s, t]`` scores a parent in state s with a child in state t.
        """
        own = np.zeros((len(self.parent), 2))
        own[:, 1] = np.bincount(self.rows, weights[self.features], len(own))
        up, down = np.zeros_like(own), np.zeros_like(own)
        for level in reversed(self.levels):
            up[level] = np.logaddexp.reduce(pair[None] + own[level][:, None, :], axis=2)
            np.add.at(own, self.parent[level], up[level])
        joint = np.zeros((len(own), 2, 2))
        for level in self.levels:
            above = self.parent[level]
            rest = own[above] + down[above] - up[level]
            joint[level] = rest[:, :, None] + pair[None] + own[level][:, None, :]
            down[level] = np.logaddexp.reduce(rest[:, :, None] + pair[None], axis=1)
        state = own + down
        joint -= np.logaddexp.reduce(joint, axis=(1, 2), keepdims=True)
        return state - np.logaddexp.reduce(state, axis=1, keepdims=True), joint


@functools.cache
def trained(pages: tuple[str, ...] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the features and of parent-child states, from pages with ``data-main`` labels (inherited by inner blocks).

    Without ``pages``, all those of ``labelled_pages`` are learned from.
    """
    parsed = [Page(p) for p in pages or PAGES + composed_pages()]
    forest, label = Forest.of(parsed), np.array([v for p in parsed for v in p.label])
    weights, pair = np.zeros(FEATURES), np.zeros((2, 2))
    inner = np.concatenate(forest.levels)
    true_pair = np.zeros((2, 2))
    np.add.at(true_pair, (label[forest.parent[inner]], label[inner]), 1)
    squares, pair_squares = np.full(FEATURES, 1e-6), np.full((2, 2), 1e-6)
    for _ in range(STEPS):
        state, joint = forest.marginals(weights, pair)
        change = np.bincount(forest.features, (label - np.exp(state[:, 1]))[forest.rows], FEATURES) - SHRINK * weights
        pair_change = true_pair - np.exp(joint[inner]).sum(0) - SHRINK * pair
        squares += change**2
        pair_squares += pair_change**2
        weights += RATE * change / np.sqrt(squares)
        pair += RATE * pair_change / np.sqrt(pair_squares)
    return weights, pair


def main_runs(pages: list[Page], model: tuple[np.ndarray, np.ndarray]) -> list[list[bool]]:
    """Which runs of text of each page are main text."""
    main = np.exp(Forest.of(pages).marginals(*model)[0][:, 1]) if pages else ()
    found, first = [], 0
    for page in pages:
        best = max((main[first + block] for block, run in page.runs if not run.isspace()), default=0.0)
        least = 0.5 if best > 0.5 else max(best / 2, LEAST_LIKELY)
        found.append([bool(main[first + block] > least) for block, _ in page.runs])
        first += len(page.parent)
    return found


def extract(sources: list[str], model: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """Main text of pages: character references decoded, white space inside a block and between blocks one space."""
    pages = [Page(s) for s in sources]
    found = []
    for page, chosen in zip(pages, main_runs(pages, model)):
        kept = (html.unescape(run) for (_, run), main in zip(page.runs, chosen) if main)
        found.append(" ".join(" ".join(kept).split()))
    return found


def main_text(source: Column | str, model: tuple[np.ndarray, np.ndarray] | None = None) -> Column:
    """The main text of a column of HTML; empty for null, empty or purely decorative pages.

    A page is read whole, however long; a task holds about a million characters of pages,
    or one longer page, at a time.
    """
    used = model or trained()

    def apply(column: pa.Array) -> pa.Array:
        found, batch, size = [], [], 0
        for text in texts(column):
            batch.append(text)
            size += len(text)
            if size > 1 << 20:
                found += extract(batch, used)
                batch, size = [], 0
        return pa.array(found + extract(batch, used), pa.string())

    apply.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(apply, "string")(source)
