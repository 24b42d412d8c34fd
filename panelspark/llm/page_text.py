"""The main text of web pages, by a conditional random field over their blocks.

A page is read as a sequence of leaf blocks: stretches of text between
block-level tags. Tags, classes and ids of all enclosing elements and the
block's own text give features; a linear-chain conditional random field with
the labels *main* and *other* is trained on labelled pages and decoded with
the Viterbi algorithm, so a block's neighbours count as well.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.labelled_pages import labelled_pages
from panelspark.llm.session import ship_package

BITS = 14
# Tags that leave the text around them in one block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr label".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An open element of the key ends where a tag of the value starts.
ENDS = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
# What follows a tag's name. A quote opens a value only after "=" and if it closes again, so every text is read in one way.
_REST = r"""(?:[^>=]|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_TOKEN = re.compile(
    r"<!--(?P<note>.*?)(?:-->|\Z)"
    rf"|<svg\b{_REST}(?<=/)>"  # an icon without content
    rf"|<(?P<raw>script|style|noscript|template|iframe|svg|textarea)\b{_REST}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>{_REST})>"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"|</?[a-zA-Z].*+\Z",  # a page that was cut off inside a tag
    re.S | re.I)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    text: str
    path: tuple[str, ...]  #: tags and name parts of the enclosing elements, outermost first
    linked: float  #: share of the text inside links
    main: bool  #: inside a ``<!--main-->`` mark of a labelled page


@dataclass
class _Element:
    tag: str
    names: tuple[str, ...] = field(default=())


def read_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded and white space folded."""
    blocks: list[Block] = []
    stack: list[_Element] = []
    pieces: list[tuple[str, bool]] = []
    main, at = False, 0

    def flush() -> None:
        text = " ".join(unescape("".join(t for t, _ in pieces)).split())
        if text:
            path = tuple(dict.fromkeys(name for e in stack if e.tag not in INLINE for name in (e.tag, *e.names)))
            links = sum(len(t) for t, linked in pieces if linked)
            blocks.append(Block(text, path, links / max(1, sum(len(t) for t, _ in pieces)), main))
        pieces.clear()

    for m in _TOKEN.finditer(html):
        if m.start() > at:
            pieces.append((html[at:m.start()], any(e.tag == "a" for e in stack)))
        at = m.end()
        if m["tag"] is None:
            if m["note"] in ("main", "/main"):
                flush()
                main = m["note"] == "main"
            continue
        tag = m["tag"].lower()
        if tag == "br":
            pieces.append((" ", False))
            continue
        if tag not in INLINE:
            flush()
        if m["close"]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k].tag == tag:
                    del stack[k:]
                    break
                if tag in INLINE and stack[k].tag not in INLINE:
                    break
        elif tag not in VOID:
            if tag not in INLINE:
                for k in range(len(stack) - 1, -1, -1):
                    ends = ENDS.get(stack[k].tag, ())
                    if ends is None or tag in ends:
                        del stack[k:]
                        break
                    if stack[k].tag not in INLINE:
                        break
            names = tuple(p.lower() for q in _NAMES.findall(m["rest"]) for p in _PARTS.findall("".join(q))) if "=" in m["rest"] else ()
            stack.append(_Element(tag, names))
    if at < len(html):
        pieces.append((html[at:], False))
    flush()
    return blocks


_WORDS = re.compile(r"(?i)cookie|copyright|©|rights reserved|privacy|subscribe|newsletter|sign up|log ?in|share|comment|reply|advert|sponsor|read more|related|menu|search")


def features(block: Block) -> list[int]:
    """Columns of a block: its surroundings, and its text by length, links, ending and tell-tale words."""
    size = len(block.text)
    named = [f"in:{name}" for name in block.path] + [f"leaf:{block.path[-1] if block.path else ''}"]
    named += [f"size:{min(size, 2000).bit_length()}", f"links:{round(4 * block.linked)}", f"end:{block.text[-1] in '.!?…»”'}", "bias"]
    named += [f"says:{w.lower()}" for w in set(_WORDS.findall(block.text))] if size < 300 else []
    return [_column(name) for name in named]


@lru_cache(1 << 16)
def _column(name: str) -> int:
    return zlib.crc32(name.encode()) & ((1 << BITS) - 1)


@dataclass
class PageModel:
    state: np.ndarray  #: per column the score of *main* over *other*
    step: np.ndarray  #: scores of label pairs of neighbours

    def label(self, blocks: list[Block]) -> list[bool]:
        """The most probable labels of a page's blocks."""
        if not blocks:
            return []
        scores = [float(self.state[features(b)].sum()) for b in blocks]
        (oo, om), (mo, mm) = self.step.tolist()
        other, main, back = 0.0, scores[0], []
        for s in scores[1:]:
            back.append((main + mo > other + oo, main + mm > other + om))
            other, main = max(other + oo, main + mo), max(other + om, main + mm) + s
        label = main > other
        labels = [label]
        for from_main in reversed(back):
            label = from_main[label]
            labels.append(label)
        return labels[::-1]


def fit_pages(pages: list[str], epochs: int = 12, rate: float = 0.3, decay: float = 1e-3) -> PageModel:
    """Maximise the conditional likelihood of labelled pages (main text between ``<!--main-->`` and ``<!--/main-->``)."""
    state, step = np.zeros(1 << BITS), np.zeros((2, 2))
    seen, seen_step = np.full(1 << BITS, 1.0), np.ones((2, 2))
    read = [(np.array([b.main for b in blocks], int), [np.array(features(b)) for b in blocks]) for blocks in map(read_blocks, pages) if blocks]
    for _ in range(epochs):
        for truth, rows in read:
            own = np.exp(np.clip(np.array([[0.0, state[r].sum()] for r in rows]), -30, 30))
            move, n = np.exp(step), len(rows)
            ahead, behind = np.empty((n, 2)), np.ones((n, 2))
            ahead[0] = own[0] / own[0].sum()
            for k in range(1, n):
                ahead[k] = ahead[k - 1] @ move * own[k]
                ahead[k] /= ahead[k].sum()
            for k in range(n - 2, -1, -1):
                behind[k] = move @ (own[k + 1] * behind[k + 1])
                behind[k] /= behind[k].sum()
            single = ahead * behind
            single /= single.sum(1, keepdims=True)
            wrong_step = np.zeros((2, 2))
            for k in range(1, n):
                pair = ahead[k - 1][:, None] * move * (own[k] * behind[k])
                wrong_step -= pair / pair.sum()
                wrong_step[truth[k - 1], truth[k]] += 1
            seen_step += wrong_step ** 2
            step += rate * (wrong_step - decay * step) / np.sqrt(seen_step)
            for row, error in zip(rows, truth - single[:, 1]):
                seen[row] += error ** 2
                state[row] += rate * (error - decay * state[row]) / np.sqrt(seen[row])
    return PageModel(state, step)


def extract_main_text(pages: DataFrame, model: PageModel | None = None, html_column: str = "html") -> DataFrame:
    """Add ``main_text`` to every page: its main blocks, joined by a space.

    Pages that are null, empty or all boilerplate give an empty text. A page cut
    off inside a tag keeps the text before it. An input column ``main_text`` is
    replaced. The model defaults to one trained on the package's labelled pages.
    """
    ship_package(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(model or fit_pages(labelled_pages()))

    @F.pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for html in batch:
                blocks = read_blocks(html or "")
                out.append(" ".join(b.text for b, main in zip(blocks, shared.value.label(blocks)) if main))
            yield pd.Series(out, dtype=object)

    return pages.withColumn("main_text", main_text(F.coalesce(html_column, F.lit(""))))
