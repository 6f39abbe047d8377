"""Extract the main text of web pages by labelling their blocks with a recurrent network.

A page is read as its sequence of leaf blocks. Each block becomes a vector: hashed names,
classes and ids of the elements around it, hashed words, and a few measures. A
bidirectional LSTM reads the whole sequence, so that each block is judged in the context
of the page, and keeps the blocks of the article. It is trained on made-up page layouts
filled with blocks of text from the pages themselves.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratecraft.llm import text as kernel
from ratecraft.llm.recurrent import Tagger
from ratecraft.llm.spans import sample_texts

#: Slices of pages whose texts fill the training layouts, and their length.
TRAINING_ROWS, TRAINING_CHARS = 300, 4000
#: Blocks read at a time. The network's state goes on to the next ones, so that labels don't depend on this.
SEQUENCE = 512
#: Elements that lie deeper than this count as children of the last one above, as in browsers.
DEPTH = 512
_PATH, _WORDS = 192, 24
_CHUNK_CHARS = 1 << 22

_MARKUP = re.compile(
    r"<!--(?:.*?-->|.*)"
    r"|<(script|style|iframe|textarea)\b[^>]*>(?:.*?</\1\s*>|.*)"
    r"|<title\b[^>]*>(?:(?!</?(?:title|head|body)\b).)*+"
    r"|<(template|noscript|svg|math|select|button|object)\b[^>]*>(?:(?!<\2\b).)*?</\2\s*>"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^'\"<>]|\"[^\"<]*\"|'[^'<]*')*+>|[^>]*>)"
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed head hr img input link meta param source track wbr".split())
_SPACE = re.compile(r"\s+")
_TAG_START = re.compile(r"<[A-Za-z/!?]")


@dataclass
class Block:
    """A leaf's text (references decoded, white space joined), the names around it and its share of link text."""

    text: str
    path: tuple[str, ...]
    links: float


def blocks(html: str) -> list[Block]:
    """The non-empty leaf blocks of a page, in order. Broken markup closes as browsers do, as far as needed."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked, in_link, at = 0, 0, 0

    def close_block() -> None:
        nonlocal linked
        words = _SPACE.sub(" ", unescape("".join(parts))).strip()
        if words:
            found.append(Block(words, tuple(name for _, names in stack for name in names), min(1.0, linked / len(words))))
        parts.clear()
        linked = 0

    def leave(tag: str) -> None:
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] == tag:
                del stack[k:]
                return

    end = html.rfind(">") + 1  # no tag ends behind it
    for m in _MARKUP.finditer(html, 0, end):
        if m.start() > at:
            parts.append(html[at : m.start()])
            linked += (m.start() - at) * (in_link > 0)
        at = m.end()
        if m[4] is None:
            continue
        tag = m[4].lower()
        if tag in _INLINE:
            in_link = max(0, in_link + (-1 if m[3] else 1)) if tag == "a" else in_link
            if tag == "br":
                parts.append(" ")
            continue
        close_block()
        in_link = 0
        if m[3]:
            leave(tag)
        elif tag not in _VOID:
            if stack and stack[-1][0] == "p":
                stack.pop()  # a paragraph ends where another block begins
            if tag in ("li", "dt", "dd", "tr", "td", "th", "option") and stack and stack[-1][0] == tag:
                stack.pop()
            if len(stack) == DEPTH:
                stack.pop()
            names = [w.lower() for n in _NAMES.findall(m[5]) for w in re.split(r"[^A-Za-z]+", "".join(n)) if w]
            stack.append((tag, (f"<{tag}>", *names)))
    parts.append(_TAG_START.split(html[at:], maxsplit=1)[0])
    close_block()
    return found


_SLOTS: dict[tuple[str, ...], np.ndarray] = {}


def _path_slots(path: tuple[str, ...]) -> np.ndarray:
    slots = _SLOTS.get(path)
    if slots is None:
        if len(_SLOTS) > 50_000:
            _SLOTS.clear()
        slots = _SLOTS[path] = np.unique([zlib.crc32(name.encode()) % _PATH for name in path]).astype(np.int64)
    return slots


def vectors(page: list[Block]) -> np.ndarray:
    """A row of features for each block."""
    found = np.zeros((len(page), _PATH + _WORDS + 4), np.float32)
    if not page:
        return found
    slots = [_path_slots(b.path) for b in page]
    found[np.repeat(np.arange(len(page)), [len(s) for s in slots]), np.concatenate(slots)] = 1
    for row, data, bounds in kernel.pieces(pa.array([b.text for b in page], pa.string())):
        starts, ends, words = kernel.runs(data, bounds, kernel.NOT_SPACE)
        of, count = kernel.owners(words), np.diff(words)
        slot = (kernel.hashes(kernel.LOWER[data], starts, ends) % np.uint64(_WORDS)).astype(np.int64)
        held = np.bincount(of * _WORDS + slot, minlength=len(count) * _WORDS).reshape(-1, _WORDS)
        found[row : row + len(count), _PATH : _PATH + _WORDS] = held / np.maximum(count, 1)[:, None]
        found[row : row + len(count), -4] = np.log1p(count) / 5
    found[:, -3] = [b.links for b in page]
    found[:, -2] = [b.text[-1] in ".!?:;\"'" for b in page]
    found[:, -1] = 1
    return found


# Names that layouts give to the parts of a page.
_OUTER = {
    "menu": "nav menu navbar navigation topnav breadcrumb breadcrumbs tabs", "header": "header masthead topbar banner branding logo", "footer": "footer copyright colophon bottom legal",
    "side": "aside sidebar related widget rail recommended trending popular", "advert": "ad ads advert advertisement sponsor sponsored promo promotion", "form": "form newsletter subscribe signup login search",
    "notice": "notice cookie consent gdpr alert popup modal disclaimer", "comments": "comments comment replies reply discussion disqus respond",
}
_TAGS = {"menu": ("nav", "div", "ul"), "header": ("header", "div"), "footer": ("footer", "div"), "side": ("aside", "div", "section"), "advert": ("div", "aside", "section"), "form": ("form", "div"), "notice": ("div", "section"), "comments": ("section", "div", "ol")}
_ARTICLE = "article content main post entry story body text page"
_NEUTRAL = "wrapper container page site layout row inner app root"


@dataclass
class _Layout:
    """A made-up page: its markup and, by block, whether it belongs to the article."""

    rng: random.Random
    texts: list[str]
    html: list[str] = field(default_factory=list)
    labels: list[int] = field(default_factory=list)

    def say(self, tag: str, words: str, label: int) -> None:
        self.html.append(f"<{tag}>{words}</{tag}>")
        self.labels.append(label)

    def short(self) -> str:
        return " ".join(self.rng.choice(self.texts).split()[: self.rng.randint(1, 5)]) or "More"

    def outer(self, kind: str) -> None:
        """A part that is not the article, named by its tag, by a class or id, or both."""
        tag = self.rng.choice(_TAGS[kind])
        named = tag in ("div", "section", "ul", "ol") or self.rng.random() < 0.4
        name = f' {self.rng.choice(["class", "class", "id"])}="{self.rng.choice(_OUTER[kind].split())}"' if named else ""
        self.html.append(f"<{tag}{name}>")
        if kind == "menu" or kind in ("side", "footer", "header") and self.rng.random() < 0.4:
            for _ in range(self.rng.randint(2, 7)):
                self.say("li", f'<a href="/x">{self.short()}</a>', 0)
        else:
            for _ in range(self.rng.randint(1, 4)):
                words = self.rng.choice(self.texts) if kind in ("comments", "advert", "notice", "side", "footer") and self.rng.random() < 0.7 else self.short()
                self.say(self.rng.choice(["p", "p", "div", "h3"]), words, 0)
        self.html.append(f"</{tag}>")

    def listing(self) -> None:
        """A list or table of the article, at times a long one, of plain or linked items."""
        outer, inner = self.rng.choice([("ul", "li"), ("ul", "li"), ("ol", "li"), ("dl", "dd"), ("table", "td")])
        linked, long = self.rng.random() < 0.4, self.rng.random() < 0.5
        self.html.append(f"<{outer}>")
        for _ in range(self.rng.randint(2, 40 if self.rng.random() < 0.3 else 8)):
            words = self.rng.choice(self.texts) if long else self.short()
            self.say(inner, f'<a href="/x">{words}</a>' if linked else words, 1)
        self.html.append(f"</{outer}>")

    def article(self, alone: bool) -> None:
        """The article, in an element of its own or, if `alone`, straight among the page's other parts."""
        tag = self.rng.choice(["article", "article", "main", "div"])
        name = f' class="{self.rng.choice(_ARTICLE.split())}"' if tag == "div" or self.rng.random() < 0.3 else ""
        if not alone:
            self.html.append(f"<{tag}{name}>")
        if self.rng.random() < 0.9:
            self.say("h1", self.rng.choice([self.short(), self.rng.choice(self.texts)]), 1)
        for _ in range(self.rng.randint(1, 14)):
            words = self.rng.choice(self.texts) if self.rng.random() < 0.8 else self.short()
            self.say(self.rng.choice(["p"] * 9 + ["h2", "h3", "blockquote", "pre"]), words, 1)
            if self.rng.random() < 0.06:
                self.listing()
            if self.rng.random() < 0.08:
                self.outer(self.rng.choice(["advert", "form", "side", "side", "notice"]))
        if not alone:
            self.html.append(f"</{tag}>")

    def build(self) -> tuple[list[Block], list[int]]:
        kinds = list(_OUTER)
        around = self.rng.choice(_NEUTRAL.split()) if self.rng.random() < 0.3 else None
        if around:
            self.html.append(f'<div class="{around}">')
        if self.rng.random() < 0.8:
            for kind in ("notice", "header", "menu", "advert"):
                if self.rng.random() < 0.6:
                    self.outer(kind)
        self.article(self.rng.random() < 0.35)
        for kind in self.rng.sample(kinds, self.rng.randint(0, 5)):
            self.outer(kind)
        if around:
            self.html.append("</div>")
        return blocks("<html><body>" + "".join(self.html) + "</body></html>"), self.labels


def train_labeller(pages: list[str], layouts: int = 1600, steps: int = 240) -> Tagger:
    """A labeller fitted to made-up layouts filled with the texts of `pages`."""
    rng = random.Random(9)
    texts = [b.text.replace("&", "&amp;").replace("<", "&lt;") for page in pages for b in blocks(page) if re.search(r"\w", b.text)] or ["A line of text."]
    steps_held = 64
    x, gold = np.zeros((steps_held, layouts, _PATH + _WORDS + 4), np.float32), np.zeros((steps_held, layouts), np.int64)
    for k in range(layouts):
        page, labels = _Layout(rng, texts).build()
        if len(page) == len(labels):
            size = min(steps_held, len(page))
            # At the start or the end of the steps, so that both directions learn to begin with a page.
            place = slice(0, size) if k % 2 else slice(steps_held - size, steps_held)
            some = slice(0, size) if k % 2 else slice(len(page) - size, len(page))
            x[place, k], gold[place, k] = vectors(page[some]), labels[some]
    return Tagger(x.shape[2], 12, 2, False).fit(x, gold, steps, 64)


def _states(labeller: Tagger, pages: list[list[Block]], k: int) -> list[np.ndarray]:
    """The network's hidden states for each block of each page, read ahead (k = 0) or back (k = 1)."""
    ordered = [page[::-1] for page in pages] if k else pages
    found: list[list[np.ndarray]] = [[] for _ in pages]
    carried: list[np.ndarray] = []
    for at in range(0, max(map(len, pages)), SEQUENCE):
        some = [page[at : at + SEQUENCE] for page in ordered]
        seen, first = vectors([b for page in some for b in page]), np.cumsum([0, *map(len, some)])
        x = np.zeros((max(map(len, some)), len(some), seen.shape[1]), np.float32)
        for j, page in enumerate(some):
            x[: len(page), j] = seen[first[j] : first[j + 1]]
        states = labeller.read_on(x, k, carried)
        for j, page in enumerate(some):
            found[j].append(states[: len(page), j])
    return [np.concatenate(parts)[:: 1 - 2 * k] for parts in found]


def main_texts(labeller: Tagger, pages: list[str]) -> list[str]:
    """The article of each page, its blocks in order with an empty line between."""
    read = [blocks(page) for page in pages]
    found = [""] * len(pages)
    order = sorted((k for k, page in enumerate(read) if page), key=lambda k: len(read[k]))
    for at in range(0, len(order), 64):
        some = order[at : at + 64]
        ahead, back = (_states(labeller, [read[k] for k in some], way) for way in (0, 1))
        for k, a, b in zip(some, ahead, back):
            kept = labeller.step_scores(a, b).argmax(axis=1) == 1
            found[k] = "\n\n".join(block.text for block, keep in zip(read[k], kept) if keep)
    return found


def extract_main_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """The main text of every page: the columns of `pages` without the HTML, then `text` and `n_chars`.

    A null or empty page, or one without an article, has an empty text. Columns of `pages`
    named text or n_chars are left out.
    """
    labeller = train_labeller(sample_texts(pages, TRAINING_ROWS, TRAINING_CHARS, id_column, html_column))
    shared = pages.sparkSession.sparkContext.broadcast(labeller)
    others = [c for c in pages.columns if c not in (html_column, "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[str] = []
            held: list[str] = []
            size = 0
            for value in batch.column(len(others)):
                held.append(value.as_py() or "")
                size += len(held[-1])
                if size >= _CHUNK_CHARS:
                    found += main_texts(shared.value, held)
                    held, size = [], 0
            if held:
                found += main_texts(shared.value, held)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.string()), pa.array([len(t) for t in found], pa.int64())], [*others, "text", "n_chars"])

    fields = "".join(f"`{c}` {pages.schema[c].dataType.simpleString()}, " for c in others)
    return pages.select(*others, html_column).mapInArrow(extract, fields + "text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every row of `pages`."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet")).select("page_id", "url", "text", "n_chars")
