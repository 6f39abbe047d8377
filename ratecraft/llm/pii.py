"""Find and mask personal data: fixed patterns, and a character tagger for looser spellings.

The tagger is a bidirectional LSTM with a chained output layer (CRF). It is trained
on text slices from the corpus with made-up e-mail addresses, IP addresses, card and
phone numbers put in, whose spans are known. It reads whole texts in overlapping
windows. Where two windows overlap, each decides the half that lies further from its
edge, and the tags of the whole text then give the spans. A tagged span counts only
if its characters can be such a value.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratecraft.llm.recurrent import Tagger
from ratecraft.llm.spans import CHUNK_CHARS, Span, apart, find_spans, sample_texts, span_digest

KINDS = ("email", "ip", "card", "phone")
#: Text slices the tagger is trained on, and their length.
TRAINING_ROWS, TRAINING_CHARS = 600, 400
WINDOW, OVERLAP = 256, 32
_SLICE = 64

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """Personal data in its usual spelling, leftmost and without overlap within a kind."""
    found = [("email", *span, True) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span(), True))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span(), True))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(_digits(m[0])) <= 15:
            found.append(("phone", *m.span(), True))
    return found


_BEFORE_AT, _AT, _DOT = (re.compile(p) for p in (r"[\w.%+-]+", r" ?[\[(]? ?(?:@|at) ?[\])]? ?(?=[\w-])", r" ?[\[(]? ?(?:\.|dot) ?[\])]? ?(?=[\w-])"))


def spelled_address(value: str) -> bool:
    """Whether a text is an address, its signs possibly in words, as in "me at example dot com".

    A "dot" may also be part of a name, so all readings are followed at once, from left to right.
    """
    local = _BEFORE_AT.match(value)
    # Places that lie behind a letter of the first name, and of a later one.
    first, later = [False] * (len(value) + 1), [False] * (len(value) + 1)
    for k in range(1, local.end() + 1 if local else 0):
        if sign := _AT.match(value, k):
            first[sign.end() + 1] = True
    for k, letter in enumerate(value):
        if first[k] or later[k]:
            if letter.isalnum() or letter in "_-":
                first[k + 1] |= first[k]
                later[k + 1] |= later[k]
            if sign := _DOT.match(value, k):
                later[sign.end() + 1] = True
    return later[-1]


def _possible(kind: str, value: str) -> bool:
    digits = _digits(value)
    if kind == "email":
        return spelled_address(value) and re.search(r"@|[\[( ]at[\]) ]", value) is not None
    if kind == "ip":
        return re.fullmatch(r"\d{1,3}(?: ?[\[(]?\.[\])]? ?\d{1,3}){3}", value) is not None and all(int(p) <= 255 for p in re.findall(r"\d+", value))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return 10 <= len(digits) <= 15 and re.fullmatch(r"[\d +().-]+", value) is not None and re.search(r"\d[ ().-]+\d", value) is not None


def _made_up(kind: str | None, rng: random.Random) -> str:
    """An invented value of a kind; None gives number-like text that is not personal."""
    digits = lambda n: "".join(rng.choice(string.digits) for _ in range(n))
    word = lambda: "".join(rng.choice(string.ascii_lowercase) for _ in range(rng.randint(2, 9)))
    if kind == "email":
        at, dot = rng.choice([("@", ".")] * 3 + [(" at ", " dot "), (" [at] ", " [dot] "), ("(at)", ".")])
        return f"{word()}{rng.choice(['', '.', '_'])}{rng.choice([word(), digits(2)])}{at}{word()}{rng.choice(['', digits(1)])}{dot}{rng.choice(['com', 'org', 'net', 'example' + dot + 'com'])}"
    if kind == "ip":
        return rng.choice([".", ".", "[.]"]).join(str(rng.randint(0, 255)) for _ in range(4))
    if kind == "card":
        return rng.choice(["", "", " ", "-", "."]).join(digits(4) for _ in range(4))
    if kind == "phone":
        return rng.choice(["+1 (%s) %s-%s", "+1 (%s) %s-%s", "(%s) %s-%s", "%s-%s-%s", "+44 %s %s %s", "%s.%s.%s"]) % (digits(3), digits(3), digits(4))
    return rng.choice([
        lambda: f"{rng.randint(0, 9)}.{rng.randint(0, 30)}", lambda: f"{digits(4)}-{digits(2)}-{digits(2)}", lambda: digits(rng.randint(1, 6)),
        lambda: "".join(rng.choice("0123456789abcdef") for _ in range(rng.choice([16, 32, 40]))), lambda: f"{digits(3)},{digits(3)}.{digits(2)}", lambda: word().upper() + "!!",
    ])()


def _symbols(text: str) -> np.ndarray:
    """ASCII characters as they are, all others as one symbol."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 128).astype(np.uint8)


def train_tagger(texts: list[str], steps: int = 220) -> Tagger:
    """A tagger fitted to slices of `texts` with made-up values put in."""
    rng = random.Random(5)
    texts = [t for t in texts if t] or ["and so on "]
    x, gold = np.zeros((_SLICE, 3000), np.uint8), np.zeros((_SLICE, 3000), np.int64)
    for k in range(x.shape[1]):
        text = rng.choice(texts)
        start = rng.randrange(max(1, len(text) - _SLICE))
        slice_ = text[start : start + _SLICE]
        tags = [0] * len(slice_)
        for kind, a, b, _ in pattern_spans(slice_):
            tags[a:b] = [KINDS.index(kind) + 1] * (b - a)
        kind = rng.choice([*KINDS, *KINDS, None, None, ""])
        if kind != "":
            value, at = _made_up(kind, rng), rng.randrange(len(slice_) + 1)
            while 0 < at < len(slice_) and slice_[at - 1] not in " \n":
                at -= 1
            slice_ = f"{slice_[:at]}{value}{rng.choice(['', ' ', ' ', '. '])[: at < len(slice_) or 0] or ' '}{slice_[at:]}"
            tags[at:at] = [KINDS.index(kind) + 1 if kind else 0] * len(value) + [0] * (len(slice_) - len(tags) - len(value))
        size = min(_SLICE, len(slice_))
        x[:size, k], gold[:size, k] = _symbols(slice_)[:size], tags[:size]
    return Tagger(129, 8, len(KINDS) + 1, True).fit(x, gold, steps, 128)


def _tagged(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """The spans the tagger sees in each text."""
    step = WINDOW - OVERLAP
    coded = [_symbols(t) for t in texts]
    counts = [max(1, -(-(len(c) - OVERLAP) // step)) for c in coded]
    windows = np.zeros((sum(counts), WINDOW), np.uint8)
    row = 0
    for codes, count in zip(coded, counts):
        for k in range(count):
            part = codes[k * step : k * step + WINDOW]
            windows[row + k, : len(part)] = part
        row += count
    tags = np.empty(windows.shape, np.int8)
    for k in range(0, len(windows), 1024):
        some = np.ascontiguousarray(windows[k : k + 1024].T)
        tags[k : k + 1024] = tagger.decode(tagger.scores(some)).T
    found, row = [], 0
    busy = tags.any(axis=1)
    for text, codes, count in zip(texts, coded, counts):
        spans: list[Span] = []
        if busy[row : row + count].any():
            whole = np.zeros(len(codes) + 2, np.int8)
            for k in range(count):
                skip = OVERLAP // 2 if k else 0
                part = tags[row + k, skip : len(codes) - k * step]
                whole[1 + k * step + skip : 1 + k * step + skip + len(part)] = part
            whole[-1] = 0
            edges = np.flatnonzero(whole[1:] != whole[:-1])
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if kind := int(whole[a + 1]):
                    value = text[a:b]
                    a, b = a + len(value) - len(value.lstrip(" \n.,;:!#$%&*\"'")), b - len(value) + len(value.rstrip(" \n.,;:!#$%&*\"'"))
                    if a < b and _possible(KINDS[kind - 1], text[a:b]):
                        spans.append((KINDS[kind - 1], a, b, False))
        found.append(spans)
        row += count
    return found


def _finder(docs: DataFrame, id_column: str, text_column: str):
    tagger = train_tagger(sample_texts(docs, TRAINING_ROWS, TRAINING_CHARS, id_column, text_column))
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def find(texts: list[str]) -> list[list[Span]]:
        found = [pattern_spans(t) for t in texts]
        return [base + apart(base, more) for base, more in zip(found, _tagged(shared.value, texts))]

    return find


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of personal data in every text: (doc_id, spans), one row per input row.

    A null or empty text has no spans. The tagger adds spans that touch none from the patterns.
    """
    return find_spans(docs, _finder(docs, id_column, text_column), KINDS, id_column, text_column)


def mask_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All rows and columns of `docs`, with every span of personal data in the text replaced by its kind, as in <EMAIL>.

    Where spans overlap, the first to start stands for all. A null text stays null.
    """
    find, place = _finder(docs, id_column, text_column), docs.columns.index(text_column)

    def masked(text: str, spans: list[Span]) -> str:
        parts, end = [], 0
        for kind, a, b, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
            if a >= end:
                parts += [text[end:a], f"<{kind.upper()}>"]
            end = max(end, b)
        return "".join([*parts, text[end:]])

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = batch.column(place).to_pylist(), []
            start, size = 0, 0
            for k, text in enumerate(texts, 1):
                size += len(text or "")
                if size >= CHUNK_CHARS or k == len(texts):
                    some = [t or "" for t in texts[start:k]]
                    found += [None if t is None else masked(t, s) for t, s in zip(texts[start:k], find(some))]
                    start, size = k, 0
            columns = list(batch.columns)
            columns[place] = pa.array(found, batch.column(place).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(mask, docs.schema)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every row of `documents`."""
    return span_digest(personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet")), KINDS)
