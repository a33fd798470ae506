"""Main text of web pages by minimum-cut labelling of their text blocks.

A classifier gives each block of a page its log-odds of being content, and ties
it that strongly to a content or a boilerplate terminal.  Neighbouring blocks,
and blocks next to each other in the same element, are tied to one another.
The minimum cut between the terminals labels all blocks of a page at once: it
follows strong evidence and otherwise keeps neighbours together.

The classifier is a logistic regression.  It learns from pages that mark their
article, and so tells content from boilerplate on pages that do not.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.tables import ship_code, text_column

#: Elements whose content is no markup, up to their end tag, and never shown as text.
RAW = {"script", "style", "textarea", "title", "iframe"}
#: Elements that hide the elements and text in them.
HIDDEN = {"template", "noscript", "select", "datalist", "button", "svg", "object", "canvas", "math"}
#: Elements that begin and end a block of text.
BLOCKS = ("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
          "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table tbody td tfoot "
          "th thead tr ul").split()
BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog", "search"}
PROSE_TAGS = {"p", "h1", "h2", "h3", "blockquote", "pre"}
CONTENT_TAGS = {"article", "main"}
#: Names (class, id or role) of something other than the article.
BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog disclaimer disqus footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter pager pagination popup promo promotion recommended replies reply respond "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Names that parts of an article have as well.
UNSURE_WORDS = set("alert byline header notice notification related search tags".split())
#: Words that may stand beside these in a name and say only where or how something is shown.
LAYOUT_WORDS = set(
    "area bar block bottom box button buttons container content form inner item items left link links list main outer page panel "
    "right section site slot top unit wrap wrapper".split())
#: Names of reader comments, which stand inside the article's element on many pages.
READER_WORDS = {"comment", "comments", "disqus", "replies", "reply", "respond"}
CLOSED_BY_SAME = {"p", "li", "td", "th", "tr", "dt", "dd", "option"}

#: How much an element's tag or name speaks for boilerplate.
UNSURE, STRONG = 1, 2
#: What the classifier looks at in a text, with the log-odds expected of each before any page is seen.
IN_TEXT = {"any block": -1.0, "ten words, counted twice at most": 1.0, "ends like a sentence": 0.5, "mostly links": -2.0, "tag of prose": 1.0}
#: The same inside a marked article, which is learned apart: what is rare there need not be boilerplate.
IN_ARTICLE = IN_TEXT | {"any block": 3.0}
IN_NAMES = {"unsure name": -3.0, "name or tag of boilerplate": -12.0}
PRIOR = np.array([*IN_TEXT.values(), *IN_ARTICLE.values(), *IN_NAMES.values()])
#: About so many pages are learned from.
TRAINING_PAGES = 2000
#: Pull of the expected log-odds, against the mean loss per block.
TRUST = 0.003
#: Ties between neighbouring blocks, and between those of one element.
NEXT, SIBLING = 0.5, 1.0
_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)>|<[!?/][^>]*>", re.S)
_END = re.compile(r"</(" + "|".join(sorted(RAW | HIDDEN)) + r")(?=[\s/>])[^>]*>", re.I)
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I) for tag in RAW}
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORDS = re.compile(r"[a-z]+")


@dataclass
class Element:
    tag: str
    boilerplate: int
    content: bool


@dataclass
class Block:
    text: str
    element: Element | None
    linked: int


def name_evidence(name: str, heading: bool) -> int:
    """How much a class, id or role speaks for boilerplate, judged as a whole.

    Ids inside the article's element often come from a ``heading``; of those,
    only the names of reader comments are certain.
    """
    words = set(_WORDS.findall(name)) - LAYOUT_WORDS
    if not words or not words <= BOILERPLATE_WORDS | UNSURE_WORDS:
        return 0
    return STRONG if words & (READER_WORDS if heading else BOILERPLATE_WORDS) else UNSURE


def text_blocks(html: str) -> list[Block]:
    """The non-empty text blocks of a page in order, with white space joined and character references decoded."""
    found: list[Block] = []
    opened: list[Element] = []
    pieces: list[str] = []
    at = linked = 0
    in_link = False
    hidden: list[str] = []
    last_end = {m[1].lower(): m.start() for m in _END.finditer(html)}

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            found.append(Block(text, opened[-1] if opened else None, linked))
        pieces.clear()
        linked = 0

    def hide(token: re.Match, tag: str) -> int:
        """Follow what hides text up to ``token``, and return where to read on."""
        drawing = "svg" in hidden or "math" in hidden
        empty = token["rest"].endswith("/") and (drawing or tag in ("svg", "math"))
        if hidden == ["option"] and (tag in _BLOCK_SET or tag in ("option", "optgroup")):
            hidden.clear()  # its end tag may be left out
        if token["end"]:
            if tag in hidden:  # the last end tag of a page ends all that are open
                every = token.start() == last_end.get(tag)
                del hidden[hidden.index(tag) if every else len(hidden) - 1 - hidden[::-1].index(tag):]
        elif tag in RAW and not empty:
            if last_end.get(tag, -1) >= token.end():
                return _RAW_END[tag].search(html, token.end()).end()
            return token.end() if drawing else len(html)
        elif tag in HIDDEN and not empty and last_end.get(tag, -1) >= token.end() or tag == "option" and not hidden:
            hidden.append(tag)
        return token.end()

    while token := _TOKEN.search(html, at):
        if token.start() > at and not hidden:
            pieces.append(html[at:token.start()])
            linked += (token.start() - at) * in_link
        tag = (token["tag"] or "").lower()
        at = hide(token, tag) if tag else token.end()
        if hidden:
            continue
        if tag == "a":
            in_link = not token["end"]
        elif tag in ("br", "img", "wbr"):
            pieces.append(" " if tag == "br" else "")
        elif tag in _BLOCK_SET:
            close()
            in_link = False
            if tag == "hr":
                continue
            names = [k for k, e in enumerate(opened) if e.tag == tag]
            if token["end"]:
                if names:
                    del opened[names[-1]:]
                continue
            if tag in CLOSED_BY_SAME and opened and opened[-1].tag == tag:
                opened.pop()
            parent = opened[-1] if opened else Element("", 0, False)
            named = [(m[1].lower(), n) for m in _NAMES.finditer(token["rest"]) for n in (m[2] or m[3] or m[4] or "").lower().split()]
            content = parent.content or tag in CONTENT_TAGS or ("role", "main") in named
            aside = STRONG if tag in BOILERPLATE_TAGS or tag == "header" and not parent.content else 0
            if tag not in ("html", "body", "article", "main"):
                aside = max([aside, *(name_evidence(n, content and kind == "id") for kind, n in named)])
            opened.append(Element(tag, max(parent.boilerplate, aside), content))
    if not hidden:
        pieces.append(html[at:])
    close()
    return found


_BLOCK_SET = frozenset(BLOCKS)


def block_features(block: Block, hidden: bool = False) -> tuple[float, ...]:
    """What the classifier knows of a block, in the order of ``PRIOR``; with ``hidden`` as if nothing were marked or named."""
    element = block.element or Element("", 0, False)
    text = (1.0, min(block.text.count(" ") + 1, 20) / 10, float(block.text[-1] in ".!?…。:;\"”»"), float(2 * block.linked > len(block.text)),
            float(element.tag in PROSE_TAGS))
    unseen = (0.0,) * len(text)
    if hidden:
        return *text, *unseen, 0.0, 0.0
    return *(unseen + text if element.content else text + unseen), float(element.boilerplate == UNSURE), float(element.boilerplate == STRONG)


def labelled_blocks(html: str) -> Iterator[tuple[tuple[float, ...], bool]]:
    """Features of each block of a page that marks its article, and whether the block is content.

    Each block comes a second time with marks and names hidden, which teaches
    what the text itself tells.  Blocks with an unsure name are left out.
    """
    blocks = text_blocks(html)
    if any(b.element and b.element.content for b in blocks):
        for block in blocks:
            element = block.element or Element("", 0, False)
            if element.boilerplate != UNSURE:
                for hidden in (False, True):
                    yield block_features(block, hidden), element.content and not element.boilerplate


def fit_blocks(features: np.ndarray, content: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log-odds per feature that make the labels likeliest, given what is expected of them (Newton's method)."""
    weights, share = PRIOR.copy(), counts / counts.sum()
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -50, 50)))
        slope = features.T @ (share * (chance - content)) + TRUST * (weights - PRIOR)
        bend = (features.T * (share * chance * (1 - chance))) @ features + TRUST * np.eye(len(PRIOR))
        step = np.linalg.solve(bend, slope)
        weights -= step / max(1.0, np.abs(step).max())
    return weights


def learn_blocks(pages: DataFrame, html_col: str = "html", training_pages: int = TRAINING_PAGES) -> np.ndarray:
    """Fit the block classifier on about ``training_pages`` of ``pages``, chosen by a hash of the page.

    Equal blocks are counted by Spark; there are under 2,000 different ones,
    whatever the size of the pages.  Without a page that marks its article the
    expected log-odds are returned.
    """
    ship_code()
    drawn = F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, training_pages / max(1, pages.count())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(row for h in batch.column("html") for row in labelled_blocks(h.as_py()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f for f, _ in found], pa.list_(pa.float64())), pa.array([c for _, c in found], pa.bool_()),
                 pa.array(found.values(), pa.int64())], names=["features", "content", "blocks"])

    rows = (pages.select(text_column(html_col).alias("html")).where(drawn).mapInArrow(run, "features array<double>, content boolean, blocks long")
            .groupBy("features", "content").agg(F.sum("blocks").alias("blocks")).orderBy("features", "content").collect())
    if not rows:
        return PRIOR
    return fit_blocks(*(np.array([r[k] for r in rows], dtype=float) for k in range(3)))


def minimum_cut(terminals: list[tuple[float, float]], ties: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes stay on the first terminal's side of a minimum cut.

    ``terminals`` holds each node's capacities to both terminals, ``ties`` the
    capacities between nodes.  Flow is pushed along shortest paths until none
    is left; a node is on the first side if flow could still reach it.
    """
    spare = [a - b for a, b in terminals]  # what goes straight through a node needs no path
    room: list[dict[int, float]] = [{} for _ in terminals]
    for (a, b), capacity in ties.items():
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    while True:
        came: dict[int, int] = {k: -1 for k, x in enumerate(spare) if x > 1e-9}
        queue, sink = deque(came), -1
        while queue and sink < 0:
            a = queue.popleft()
            for b, left in room[a].items():
                if left > 1e-9 and b not in came:
                    came[b] = a
                    if spare[b] < -1e-9:
                        sink = b
                        break
                    queue.append(b)
        if sink < 0:
            return [k in came for k in range(len(terminals))]
        path = [sink]
        while came[path[-1]] >= 0:
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path[:-1], strict=True))
        flow = min(spare[path[-1]], -spare[sink], *(room[a][b] for a, b in steps))
        spare[path[-1]] -= flow
        spare[sink] += flow
        for a, b in steps:
            room[a][b] -= flow
            room[b][a] += flow


def label(terminals: list[tuple[float, float]], ties: dict[tuple[int, int], float]) -> list[bool]:
    """The sides of :func:`minimum_cut`, found for all certain nodes at once.

    A node whose terminals outweigh all its ties lies on the stronger one's
    side in every minimum cut.  It then pulls its neighbours there, which may
    make them certain too.  Only what stays open is cut.
    """
    spare = [a - b for a, b in terminals]
    near: list[dict[int, float]] = [{} for _ in terminals]
    for (a, b), capacity in ties.items():
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + capacity
    side: list[bool | None] = [None] * len(terminals)
    waiting = deque(range(len(terminals)))
    while waiting:
        k = waiting.popleft()
        pull = sum(near[k].values())
        if side[k] is None and (spare[k] > pull + 1e-9 or -spare[k] >= pull):
            side[k] = spare[k] > pull
            for other, capacity in near[k].items():
                spare[other] += capacity if side[k] else -capacity
                del near[other][k]
                waiting.append(other)
            near[k] = {}
    rest = [k for k, s in enumerate(side) if s is None]
    at = {k: n for n, k in enumerate(rest)}
    cut = minimum_cut([(max(spare[k], 0.0), max(-spare[k], 0.0)) for k in rest],
                      {(at[a], at[b]): capacity for a in rest for b, capacity in near[a].items() if a < b})
    for k, kept in zip(rest, cut, strict=True):
        side[k] = kept
    return [bool(s) for s in side]


def main_text(html: str, weights: np.ndarray = PRIOR) -> str:
    """The article of a page: its content blocks in order, joined by line feeds.

    ``weights`` are the classifier's, from :func:`learn_blocks`.
    """
    blocks = text_blocks(html)
    if not blocks:
        return ""
    ties: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for k, block in enumerate(blocks):
        if k:
            ties[k - 1, k] = NEXT
        before = last.get(id(block.element))
        if before is not None:
            ties[before, k] = ties.get((before, k), 0.0) + SIBLING
        last[id(block.element)] = k
    odds = (np.array([block_features(b) for b in blocks]) @ weights).tolist()
    keep = label([(max(x, 0.0), max(-x, 0.0)) for x in odds], ties)
    return "\n".join(b.text for b, kept in zip(blocks, keep, strict=True) if kept)


def extract_main_text(pages: DataFrame, html_col: str = "html", weights: np.ndarray = PRIOR) -> DataFrame:
    """Replace the column ``html_col`` of ``pages`` by ``text``, the main text of the page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments are left out.  A null or empty page, or one without an
    article, gives an empty text.  One row per input row, repeated ones too; a
    column that is already named ``text`` is replaced.  ``weights`` come from
    :func:`learn_blocks`.
    """
    ship_code()
    others = [c for c in pages.columns if c not in (html_col, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py(), weights) for h in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), texts], names=[*others, "text"])

    return pages.select(*others, text_column(html_col).alias("html")).mapInArrow(
        run, pages.select(*others).schema.add("text", "string"))
