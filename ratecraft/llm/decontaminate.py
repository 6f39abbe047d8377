"""Find benchmark passages in texts by Wu-Manber multi-pattern search over words.

A benchmark item gives one pattern for every window of ten words, or one for the
whole item if it is shorter. The search looks at the last block of words where a
pattern could end. A shift table says how far the next possible end lies, so most
positions are never examined. Where the shift is zero, the block's hash bucket
names the patterns to test, and their words are compared directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import text

WINDOW = 10
BLOCK = 3
#: Benchmark text searched for in one pass over the documents. It bounds what is broadcast.
PASS_BYTES = 16 << 20
_LANE = 64
_SHIFT_BITS = 20


@dataclass
class Patterns:
    """All patterns of one length: their words, a shift table and hash buckets."""

    length: int
    words: np.ndarray  # word hashes of the items, end to end
    first: np.ndarray  # first word of each pattern, in bucket order
    item: np.ndarray  # item of each pattern, in bucket order
    bucket: np.ndarray  # hash of each pattern's last and first block, ascending
    shift: np.ndarray

    @classmethod
    def of(cls, length: int, words: np.ndarray, first: np.ndarray, item: np.ndarray) -> Patterns:
        size = min(BLOCK, length)
        blocks = _blocks(words, size)
        shift = np.full(1 << _SHIFT_BITS, length - size + 1, np.uint8)
        for end in range(size - 1, length):
            np.minimum.at(shift, _slot(blocks[first + end - size + 1]), length - 1 - end)
        bucket = _bucket(blocks, first, first + length - size)
        order = np.argsort(bucket, kind="stable")
        return cls(length, words, first[order], item[order], bucket[order], shift)

    def search(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence in rows of words: the position of its first word and its item."""
        size = min(BLOCK, self.length)
        blocks = _blocks(words, size)
        opens, count = bounds[:-1], np.maximum(np.diff(bounds) - self.length + 1, 0)
        lanes = -(-count // _LANE)
        step = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = np.repeat(opens, lanes) + step * _LANE
        stop = np.minimum(at + _LANE, np.repeat(opens + count, lanes))
        found = []
        while len(at):
            shift = self.shift[_slot(blocks[at + self.length - size])].astype(np.int64)
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            ahead = at < stop
            at, stop = at[ahead], stop[ahead]
        maybe = np.concatenate(found) if found else np.zeros(0, np.int64)
        bucket = _bucket(blocks, maybe, maybe + self.length - size)
        low, high = np.searchsorted(self.bucket, bucket, "left"), np.searchsorted(self.bucket, bucket, "right")
        many = high - low
        pattern = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        maybe = np.repeat(maybe, many)
        same = np.ones(len(maybe), bool)
        for k in range(self.length):
            same &= words[maybe + k] == self.words[self.first[pattern] + k]
        return maybe[same], self.item[pattern[same]]


def _blocks(words: np.ndarray, size: int) -> np.ndarray:
    count = max(len(words) - size + 1, 0)
    total = words[:count].copy()
    for k in range(1, size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k : k + count]
    return total


def _slot(blocks: np.ndarray) -> np.ndarray:
    return ((blocks * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - _SHIFT_BITS)).astype(np.int64)


def _bucket(blocks: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return text.mix(blocks[last] * np.uint64(0xBF58476D1CE4E5B9) + blocks[first])


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = text.LOWER[data]
    starts, ends, words = text.runs(data, bounds, text.LETTER_OR_DIGIT)
    return text.hashes(data, starts, ends), words


def _patterns(texts: list[str]) -> list[Patterns]:
    """The patterns of items, by length. An item without words has none."""
    parts = [_words(data, bounds) for _, data, bounds in text.pieces(pa.array(texts, pa.string()))]
    if not parts:
        return []
    words = np.concatenate([w for w, _ in parts])
    count = np.concatenate([np.diff(b) for _, b in parts])
    bounds = np.r_[0, np.cumsum(count)]
    found = []
    for length in range(1, WINDOW + 1):
        rows = np.flatnonzero(count >= length if length == WINDOW else count == length)
        many = count[rows] - length + 1
        if len(rows):
            first = np.repeat(bounds[rows] - np.cumsum(many) + many, many) + np.arange(many.sum())
            found.append(Patterns.of(length, words, first, np.repeat(rows, many)))
    return found


def _item_blocks(items: DataFrame, id_column: str, text_column: str) -> Iterator[tuple[list[str | None], list[Patterns]]]:
    """The benchmark as blocks of bounded size, streamed through the driver one at a time."""
    ids: list[str | None] = []
    texts: list[str] = []
    size = 0
    for row in items.select(F.col(id_column).cast("string"), F.coalesce(F.col(text_column), F.lit(""))).toLocalIterator():
        if size + len(row[1]) > PASS_BYTES and texts:
            yield ids, _patterns(texts)
            ids, texts, size = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
    yield ids, _patterns(texts)


def _one_pass(spark: SparkSession, found: DataFrame, ids: list[str | None], patterns: list[Patterns]) -> DataFrame:
    shared = spark.sparkContext.broadcast((np.array(ids, dtype=object), patterns))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, patterns = shared.value
        for batch in batches:
            before, known = batch.column("hits").to_pylist(), batch.column("items").to_pylist()
            counts, totals, hits, items = [], [], [], []
            for row, data, bounds in text.pieces(batch.column("text")):
                words, rows = _words(data, bounds)
                hit = np.zeros(len(words), bool)
                seen: list[set] = [set(known[row + k] or ()) for k in range(len(bounds) - 1)]
                for group in patterns:
                    at, item = group.search(words, rows)
                    hit |= text.covered(at, group.length, len(words))
                    of = np.searchsorted(rows, at, "right") - 1
                    for k, name in set(zip(of.tolist(), item.tolist())):
                        if names[name] is not None:
                            seen[k].add(names[name])
                counts.append(np.diff(rows))
                items += [sorted(x) for x in seen]
                for k, (start, end) in enumerate(zip(rows[:-1], rows[1:])):
                    if old := before[row + k]:
                        hit[start:end] |= np.unpackbits(np.frombuffer(old, np.uint8), count=end - start).astype(bool)
                    hits.append(np.packbits(hit[start:end]).tobytes() if hit[start:end].any() else None)
                totals.append(text.by_row(hit, rows))
            if counts:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text"), pa.array(np.concatenate(counts)), pa.array(np.concatenate(totals)), pa.array(hits, pa.binary()), pa.array(items, pa.list_(pa.string()))],
                    ["doc_id", "text", "n_words", "n_hit", "hits", "items"],
                )

    return found.mapInArrow(search, found.schema)


def benchmark_overlap(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Words of each text that lie in benchmark windows, and the items found; one row per input row.

    Texts and items that are null, empty or without words match nothing. An item
    without an id marks words but is not named. Items with one id count once.
    """
    spark = docs.sparkSession
    found = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
        F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"), F.lit(None).cast("binary").alias("hits"), F.array().cast("array<string>").alias("items"),
    )
    for ids, patterns in _item_blocks(items, item_id_column, item_text_column):
        found = _one_pass(spark, found, ids, patterns)
    return found.select("doc_id", "n_words", "n_hit", "items")


def drop_contaminated(docs: DataFrame, items: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of `docs` whose text holds no benchmark window, with all their columns.

    Rows are judged where they are, so nothing is joined or shuffled.
    """
    spark, place = docs.sparkSession, docs.columns.index(text_column)
    for _, patterns in _item_blocks(items, "item_id", "text"):
        shared = spark.sparkContext.broadcast(patterns)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for row, data, bounds in text.pieces(batch.column(place)):
                    words, rows = _words(data, bounds)
                    for group in shared.value:
                        clean[row + np.searchsorted(rows, group.search(words, rows)[0], "right") - 1] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items found in every row of `documents`."""
    found = benchmark_overlap(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
