"""Main text of web pages by a linear-chain conditional random field over leaf blocks.

A page is cut into leaf blocks: runs of text between block-level tags.  Each has features of its
ancestors (tags, words of classes and ids) and of its text (length, links, punctuation).  The
field weighs the features and the change of label between neighbours; it is trained
on labelled pages by maximum likelihood and decoded by Viterbi.

A null, empty or text-free page has an empty text.  Repeated rows are kept; extra columns are
ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.llm.common import read_table, slices
from flockstat.llm.labelled_pages import labelled_pages
from flockstat.session import ship_package

_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_UNSEEN = frozenset("script style template noscript title iframe object svg select datalist canvas audio video".split())

#: Tags whose start ends an open element of the same kind.
_SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: An open element inside which such a start begins anew.
_SCOPES = frozenset("ul ol dl table article section div aside nav main header footer form blockquote body".split())

_NAME_PARTS = re.compile(r"[a-z]+")


@dataclass
class Block:
    """One leaf block: its text, the characters of it inside links, and what its ancestors are."""

    text: str
    linked: int
    ancestors: frozenset[str]


class BlockReader(HTMLParser):
    """Cuts a page into leaf blocks, closing elements the page leaves open.

    Of classes and ids only the ``known`` words are kept, if given.
    """

    def __init__(self, known: Container[str] | None = None) -> None:
        super().__init__(convert_charrefs=True)
        self.known = known
        #: How deep the open elements of each tag are, and those that begin a scope.
        self.depths: defaultdict[str, list[int]] = defaultdict(list)
        self.scopes = [0]
        self.blocks: list[Block] = []
        self.open: list[tuple[str, frozenset[str]]] = [("", frozenset())]
        self.parts: list[str] = []
        self.linked = self.unseen = self.links = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.linked, self.open[-1][1]))
        self.parts, self.linked = [], 0

    def pop(self) -> str:
        tag = self.open.pop()[0]
        self.depths[tag].pop()
        if tag in _SCOPES:
            self.scopes.pop()
        self.unseen -= tag in _UNSEEN
        self.links -= tag == "a"
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _EMPTY:
            if tag == "br":
                self.parts.append("\n")
            elif tag == "hr":
                self.flush()
            return
        if tag not in _INLINE:
            self.flush()
        if tag in _SIBLINGS:
            while (depth := max((self.depths[name][-1] for name in _SIBLINGS[tag] if self.depths[name]), default=0)) > self.scopes[-1]:
                while len(self.open) > depth:
                    self.pop()
        above = self.open[-1][1]
        if tag not in _INLINE:
            names = {part for key, value in attrs if key in ("class", "id", "role") and value for part in _NAME_PARTS.findall(value.lower())}
            added = {"<" + tag, *names}.difference(above)
            added = added if self.known is None else {name for name in added if name in self.known}
            above = above | added if added else above
        self.depths[tag].append(len(self.open))
        if tag in _SCOPES:
            self.scopes.append(len(self.open))
        self.open.append((tag, above))
        self.unseen += tag in _UNSEEN
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.flush()
        if self.depths[tag]:
            while self.pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def read_blocks(html: str, known: Container[str] | None = None) -> list[Block]:
    """The page's leaf blocks in page order."""
    reader = BlockReader(known)
    reader.feed(html)
    reader.close()
    reader.flush()
    return reader.blocks


def features(block: Block) -> set[str]:
    """What the field looks at in a block."""
    size = len(block.text)
    return block.ancestors | {f"length {min(size, 400).bit_length()}", f"linked {round(4 * min(1, block.linked / size))}",
                              "sentence" if block.text[-1] in ".!?\"" else "no sentence", "constant"}


class BlockField:
    """Linear-chain conditional random field with two labels, main text (1) or not (0)."""

    def __init__(self, names: Iterable[str]):
        self.index = {name: i for i, name in enumerate(sorted(names))}
        self.weights = np.zeros((len(self.index), 2))
        self.change = np.zeros((2, 2))

    def rows(self, blocks: list[Block]) -> list[list[int]]:
        return [[self.index[name] for name in features(block) if name in self.index] for block in blocks]

    def emissions(self, rows: list[list[int]]) -> np.ndarray:
        return np.array([self.weights[row].sum(axis=0) for row in rows])

    def gradient(self, rows: list[list[int]], labels: list[int], weights: np.ndarray, change: np.ndarray) -> None:
        """Add what raises the log-likelihood of ``labels`` to the two sums."""
        scores, n = self.emissions(rows), len(rows)
        ahead, behind = scores.copy(), np.zeros((n, 2))
        for i in range(1, n):
            ahead[i] += np.logaddexp(*(ahead[i - 1][:, None] + self.change))
        for i in range(n - 2, -1, -1):
            behind[i] = np.logaddexp(*(self.change + scores[i + 1] + behind[i + 1]).T)
        total = np.logaddexp(*ahead[-1])
        expected = np.exp(ahead + behind - total)
        for i, row in enumerate(rows):
            weights[row] -= expected[i]
            weights[row, labels[i]] += 1
            if i:
                change -= np.exp(ahead[i - 1][:, None] + self.change + scores[i] + behind[i] - total)
                change[labels[i - 1], labels[i]] += 1

    def decode(self, blocks: list[Block]) -> list[int]:
        """The likeliest labels (Viterbi)."""
        if not blocks:
            return []
        scores = self.emissions(self.rows(blocks)).tolist()
        (a, b), (c, d) = self.change.tolist()
        best, back = scores[0], []
        for off, on in scores[1:]:
            back.append((int(best[1] + c > best[0] + a), int(best[1] + d > best[0] + b)))
            best = [max(best[0] + a, best[1] + c) + off, max(best[0] + b, best[1] + d) + on]
        labels = [int(best[1] > best[0])]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def train(pages: list[tuple[str, list[int]]], rounds: int = 60, rate: float = 0.5, shrink: float = 0.02) -> BlockField:
    """Fit a field to pages with one label per leaf block."""
    read = [(read_blocks(html), labels) for html, labels in pages]
    field = BlockField({name for blocks, _ in read for block in blocks for name in features(block)})
    rows = [(field.rows(blocks), labels) for blocks, labels in read if blocks]
    seen = [np.full(field.weights.shape, 1e-6), np.full((2, 2), 1e-6)]
    for _ in range(rounds):
        sums = [-shrink * field.weights, -shrink * field.change]
        for own, labels in rows:
            field.gradient(own, labels, *sums)
        for parameter, step, past in zip((field.weights, field.change), sums, seen):
            past += step**2
            parameter += rate * step / np.sqrt(past)
    return field


def main_text(field: BlockField, html: str) -> str:
    """The page's main blocks, joined by an empty line."""
    blocks = read_blocks(html, field.index)
    return "\n\n".join(block.text for block, label in zip(blocks, field.decode(blocks)) if label)


def extract(pages: DataFrame, field: BlockField) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``."""
    ship_package(pages.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "html"):
            found = [main_text(field, html) for html in texts]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()),
                                              pa.array(map(len, found), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html").mapInArrow(
        read, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages."""
    return extract(read_table(spark, root, "pages"), train(labelled_pages()))
