"""The main text of web pages.

A page is read as a flat row of text blocks. Each block is described by its words, its
share of link text and the same of its neighbours, and by whether it stands inside an
article or inside a part named as furniture. A decision tree, grown from a small table
of labelled blocks, says which blocks are main text.
"""

from __future__ import annotations

import functools
import html
import re
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never text.
_SILENT = "script|style|noscript|template|svg|iframe|object|select|textarea|title"
#: Elements that stay inside a line of text; all others end a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
    "s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLE = frozenset(("article", "main"))
_FURNITURE = frozenset(("nav", "footer", "aside", "button", "dialog", "menu"))
#: A form with one of these inside is the frame of the whole page.
_PAGE_PARTS = frozenset(("article", "main", "h1"))
#: Words in class, id or role that name furniture.
_FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion footer "
    "header menu nav navbar navigation newsletter notice popup promo related replies responses share sidebar social "
    "sponsored subscribe widget".split()
)
#: A name that begins or ends like this tells how an element looks or what it lacks, not what it is: "no-sidebar", "comments-open".
_STATE_BEGINS = frozenset("no not has have with without is hide show".split())
_STATE_ENDS = frozenset("open closed enabled disabled fixed collapsed expanded".split())
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_SILENT})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")

_LABELLED = Path(__file__).with_name("labelled_pages.html")


class Block(NamedTuple):
    text: str
    words: int
    link_words: int
    in_article: bool
    in_furniture: bool
    labelled_main: bool


class _Open(NamedTuple):
    tag: str
    in_article: bool
    in_furniture: bool
    main: bool
    form: int = 0


def _names_furniture(name: str) -> bool:
    found = _WORD.findall(name)
    states = found and (found[0] in _STATE_BEGINS or found[-1] in _STATE_ENDS)
    return not states and any(word in _FURNITURE_NAMES for word in found)


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _FURNITURE or (tag == "header" and not in_article):
        return True
    return tag not in ("html", "head", "body", "main") and any(
        _names_furniture(name) for names in _NAMES.findall(attributes) for name in names.lower().split()
    )


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order; broken or missing end tags do no harm.

    A <main> element is never furniture, whatever stands around it. A form is, unless it
    frames the page.
    """
    out: list[tuple[Block, int]] = []
    forms, frames = 0, {0}
    stack = [_Open("", False, False, False)]
    pieces: list[str] = []
    linked: list[str] = []
    in_link = False

    def close() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            top = stack[-1]
            links = len(html.unescape(" ".join(linked)).split())
            out.append((Block(text, len(text.split()), links, top.in_article, top.in_furniture, top.main), top.form))
        pieces.clear()
        linked.clear()

    at = 0
    for found in _TAG.finditer(page):
        text = page[at : found.start()]
        at = found.end()
        pieces.append(text)
        if in_link:
            linked.append(text)
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not found[2]
        if tag == "br":
            pieces.append(" ")
        if tag in _INLINE:
            continue
        close()
        in_link = False
        if found[2]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
            if depth:
                del stack[depth:]
        elif tag not in _VOID and not found[4].endswith("/"):
            if tag in ("p", "li") and stack[-1].tag == tag:
                stack.pop()
            top = stack[-1]
            in_article = top.in_article or tag in _ARTICLE
            furniture = tag != "main" and (top.in_furniture or _is_furniture(tag, found[4], in_article))
            if tag in _PAGE_PARTS:
                frames.add(top.form)
            forms += tag == "form"
            stack.append(_Open(tag, in_article, furniture, "data-main" in found[4], forms if tag == "form" else top.form))
    rest = page[at:]
    pieces.append(rest[: rest.rfind("<")] if re.search(r"<[a-zA-Z/!][^>]*\Z", rest) else rest)
    close()
    return [block._replace(in_furniture=block.in_furniture or form not in frames) for block, form in out]


def features(page: list[Block]) -> np.ndarray:
    """Per block: words and link share of the block before, itself and the one after; where it stands."""
    own = np.array([(b.words, b.link_words / b.words) for b in page]).reshape(-1, 2)
    edge = np.zeros((1, 2))
    around = [np.vstack([edge, own[:-1]])[: len(own)], own, np.vstack([own[1:], edge])[: len(own)]]
    place = np.array([(b.in_article, b.in_furniture) for b in page], float).reshape(-1, 2)
    return np.hstack([*around, place])


class Node(NamedTuple):
    """A question to a block, is ``feature`` over ``limit``, with what follows; a leaf has a share only."""

    share: float
    feature: int = -1
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 6, smallest: int = 2) -> Node:
    """A decision tree that parts the labels at each node as purely as one question can."""
    share = float(y.mean()) if len(y) else 0.0
    best = (share * (1 - share) * len(y) - 1e-9, -1, 0.0)
    if depth and 0 < share < 1:
        for k in range(x.shape[1]):
            values = np.unique(x[:, k])
            for limit in (values[1:] + values[:-1]) / 2:
                high = x[:, k] > limit
                if smallest <= high.sum() <= len(y) - smallest:
                    parts = y[high], y[~high]
                    best = min(best, (sum(p.mean() * (1 - p.mean()) * len(p) for p in parts), k, float(limit)))
    if best[1] < 0:
        return Node(share)
    high = x[:, best[1]] > best[2]
    return Node(share, best[1], best[2], grow_tree(x[~high], y[~high], depth - 1, smallest), grow_tree(x[high], y[high], depth - 1, smallest))


def classify(tree: Node, x: np.ndarray) -> np.ndarray:
    """Which rows are main text."""
    if tree.low is None or tree.high is None:
        return np.full(len(x), tree.share >= 0.5)
    high = x[:, tree.feature] > tree.limit
    out = np.empty(len(x), bool)
    out[high], out[~high] = classify(tree.high, x[high]), classify(tree.low, x[~high])
    return out


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """The training table: made-up pages in which main blocks carry ``data-main``."""
    pages = [blocks(p) for p in _LABELLED.read_text(encoding="utf-8").splitlines()]
    return np.vstack([features(p) for p in pages]), np.array([b.labelled_main for p in pages for b in p])


@functools.lru_cache(maxsize=1)
def default_tree() -> Node:
    return grow_tree(*labelled_blocks())


def main_text(page: str, tree: Node) -> str:
    """The main blocks of a page, one per line."""
    found = blocks(page)
    return "\n".join(b.text for b, main in zip(found, classify(tree, features(found)), strict=True) if main) if found else ""


def extract_text(pages: DataFrame, tree: Node | None = None) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and ``n_chars``, one row per page.

    A null or empty page, or one without main text, has the empty text. Repeated rows are
    extracted alike; other columns are ignored.
    """
    tree = tree or default_tree()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py(), tree) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(extract, f"page_id {kind}, url string, text string").withColumn(
        "n_chars", F.length("text").cast("long")
    )
