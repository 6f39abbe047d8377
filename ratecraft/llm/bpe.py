"""Encode texts with a byte-pair vocabulary with word ends, and decode the ids.

The vocabulary file (JSON) gives tokens and ranked merges. Texts are normalised to
NFC, white space becomes one space, letters become lower case, and the text is cut
into words. Each word keeps its parts and the ranks of adjacent parts in one short
array: the lowest rank is found by a scan, its boundary deleted, and the two
neighbouring ranks are looked up anew. Very long words use a heap in place of the scan.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_SPACE = regex.compile(r"\p{White_Space}+")
# Letters and numbers that Unicode gained after version 16. Vocabularies of this kind take them for symbols.
_LATER = (
    "\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D"
    "\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB"
    "\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016EA0-\U00016EB8"
    "\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA\U00018D09-\U00018D20\U00018D80-\U00018DF2"
    "\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24"
    "\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5"
    "\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD"
    "\U000323B0-\U00033479\U0003D000-\U0003FC3F"
)
# Capitals that gained a small letter in versions 16 and 17, which `str.lower` may not know yet.
_SMALL = {0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x19B}
_SMALL |= {c: c + 32 for c in range(0x10D50, 0x10D66)} | {c: c + 27 for c in range(0x16EA0, 0x16EB9)}
_RECENT = regex.compile(f"[{_LATER}{''.join(map(chr, _SMALL))}]")
_OLDER_WORD = regex.compile(rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d|[\p{{L}}--[{_LATER}]]+|[\p{{N}}--[{_LATER}]]|(?:[^\p{{White_Space}}\p{{L}}\p{{N}}]|[{_LATER}])+")
_NEVER = 1 << 60
_MARK = " "  # no run between white space begins with one, so it sets special tokens apart
_SCANNED = 64  # letters up to which scanning is the faster way
_SIDE_BY_SIDE = 2048
_CACHED = 1 << 18
_CHUNK_CHARS = 1 << 20


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next free one from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class WordPairEncoder:
    """The vocabulary of one file, with a bounded cache of encoded words."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            held = json.load(file)
        model = held["model"]
        ids, self.end = model["vocab"], model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in held["added_tokens"]}
        self.tokens = np.empty(1 + max([*ids.values(), *self.special.values()]), dtype=object)
        for token, k in [*ids.items(), *self.special.items()]:
            self.tokens[k] = token
        self.tokens = self.tokens.tolist()
        # Both parts of a pair in one number, to the merge's rank and new part in one number: the lowest comes first.
        self.merges = {ids[a] << 20 | ids[b]: rank << 20 | ids[a + b] for rank, (a, b) in enumerate(model["merges"])}
        letters = _byte_letters()
        self.inner = np.array([ids[x] for x in letters], np.int64)
        self.last = np.array([ids[x + self.end] for x in letters], np.int64)
        order = sorted(self.merges)
        self.pairs = np.array([*order, _NEVER], np.int64)
        self.merged = np.array([*map(self.merges.get, order), _NEVER], np.int64)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.special_ids = {_MARK + token: np.int32(k).tobytes() for token, k in self.special.items()}
        self.cache: dict[str, bytes] = dict(self.special_ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as consecutive 32-bit integers."""
        cut = [self._runs(text) for text in texts]
        wanted = set().union(*cut)
        if len(self.cache) + len(wanted) > _CACHED:
            self.cache = dict(self.special_ids)
        cache = self.cache
        if new := [run for run in wanted if run not in cache]:
            words = [_WORD.findall(run) if run.isascii() or not _RECENT.search(run) else _OLDER_WORD.findall(run.translate(_SMALL)) for run in new]
            held = self._words(list(set().union(*words)))
            cache.update((run, b"".join([held[word] for word in found])) for run, found in zip(new, words))
        return [b"".join([cache[run] for run in runs]) for runs in cut]

    def decode(self, ids: list[int]) -> str:
        """The tokens of ids, word-end marks included, with a space between."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def _runs(self, text: str) -> list[str]:
        """A text's runs between white space, normalised; special tokens stand alone."""
        if self.cut is not None and "<" in text:
            parts = self.cut.split(text)
            if len(parts) > 1:
                return [run for k, part in enumerate(parts) for run in ([_MARK + part] if k % 2 else self._runs(part))]
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # no final form of sigma
        text = text.lower()
        # split() also cuts at these four controls, which are not white space here.
        return _SPACE.split(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()

    def _words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of distinct words. Words of one length are merged side by side, one array row each."""
        found: dict[str, bytes] = {}
        lengths: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            letters = word.encode()
            if len(letters) > _SCANNED:
                found[word] = np.array(self._heap([*self.inner[list(letters[:-1])].tolist(), int(self.last[letters[-1]])]), np.int32).tobytes()
            else:
                lengths.setdefault(len(letters), []).append((word, letters))
        for length, group in lengths.items():
            for k in range(0, len(group), _SIDE_BY_SIDE):
                some = group[k : k + _SIDE_BY_SIDE]
                letters = np.frombuffer(b"".join([x for _, x in some]), np.uint8).reshape(-1, length)
                parts = np.concatenate([self.inner[letters[:, :-1]], self.last[letters[:, -1:]]], axis=1)
                sizes = self._scan(parts).tolist()
                found.update((word, row[: 4 * size]) for (word, _), row, size in zip(some, map(np.ndarray.tobytes, parts.astype(np.int32)), sizes))
        return found

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 20 | right
        place = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[place] == pair, self.merged[place], _NEVER)

    def _scan(self, parts: np.ndarray) -> np.ndarray:
        """Merge the parts of each row in place; returns the number of parts left."""
        sizes = np.full(len(parts), parts.shape[1])
        if parts.shape[1] < 2:
            return sizes
        rows, held = np.arange(len(parts)), parts.copy()
        ranks = np.concatenate([self._ranks(held[:, :-1], held[:, 1:]), np.full((len(rows), 1), _NEVER)], axis=1)
        places = np.arange(parts.shape[1])
        while True:
            at = ranks.argmin(axis=1)
            least = ranks[np.arange(len(at)), at]
            done = least == _NEVER
            if done.any():
                parts[rows[done]] = held[done]
                rows, held, ranks, at, least = rows[~done], held[~done], ranks[~done], at[~done], least[~done]
            if not len(rows):
                return sizes
            each = np.arange(len(rows))
            after = np.minimum(places + (places > at[:, None]), places[-1])  # without the boundary behind `at`
            held = np.take_along_axis(held, after, 1)
            held[each, at] = least & 0xFFFFF
            ranks = np.take_along_axis(ranks, np.minimum(places + (places >= at[:, None]), places[-1]), 1)
            sizes[rows] -= 1
            size = sizes[rows]
            for k, valid in ((at, at < size - 1), (at - 1, at > 0)):
                ranks[each[valid], k[valid]] = self._ranks(held[each[valid], k[valid]], held[each[valid], k[valid] + 1])
            last = at == size - 1
            ranks[each[last], at[last]] = _NEVER

    def _heap(self, parts: list[int]) -> list[int]:
        end = len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        waiting: list[tuple[int, int, int]] = []

        def offer(k: int) -> None:
            if k >= 0 and after[k] < end and (merged := self.merges.get(pair := parts[k] << 20 | parts[after[k]])):
                heapq.heappush(waiting, (merged, k, pair))

        for k in range(end - 1):
            offer(k)
        while waiting:
            merged, k, pair = heapq.heappop(waiting)
            gone = after[k]
            if parts[k] < 0 or gone >= end or parts[k] << 20 | parts[gone] != pair:
                continue
            parts[k], parts[gone], after[k] = merged & 0xFFFFF, -1, after[gone]
            if after[k] < end:
                before[after[k]] = k
            offer(before[k])
            offer(k)
        return [p for p in parts if p >= 0]


def _shipped(spark: SparkSession, vocabulary: str) -> str:
    """Send the vocabulary file to all executors; the name it has there."""
    spark.sparkContext.addFile(vocabulary)
    return os.path.basename(vocabulary)


_ENCODERS: dict[str, WordPairEncoder] = {}


def _encoder(name: str) -> WordPairEncoder:
    """This worker's encoder, read once."""
    path = SparkFiles.get(name)
    if path not in _ENCODERS:
        _ENCODERS[path] = WordPairEncoder(path)
    return _ENCODERS[path]


def _chunks(column: pa.Array) -> Iterator[list[str]]:
    """The texts of a column (null: empty) in lists of bounded total length."""
    held, size = [], 0
    for value in column:
        text = value.as_py() or ""
        held.append(text)
        size += len(text)
        if size >= _CHUNK_CHARS:
            yield held
            held, size = [], 0
    yield held


def encode_texts(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every text: (doc_id, ids array<int>), one row per input row.

    A null or empty text has no ids. Strings of special tokens inside a text become
    those tokens. Other columns are not read.
    """
    name = _shipped(docs.sparkSession, vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in batches:
            found: list[bytes] = []
            for some in _chunks(batch.column(1)):
                found += encoder.encode(some)
            bounds = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add the column `decoded`, the text of the ids; null ids give null."""
    name = _shipped(encoded.sparkSession, vocabulary)
    place = encoded.columns.index("ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in batches:
            texts = [None if ids.values is None else encoder.decode(ids.values.to_numpy().tolist()) for ids in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{fields}, decoded string")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every row of `documents`.

    The folder in TOKENIZER_DIR holds the vocabulary.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary)
    return decode_ids(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
