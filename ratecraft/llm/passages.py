"""Remove passages of many words that occur more than once in a corpus.

A window of `length` words can only be repeated if every shorter run of words in it is.
So the search goes up in lengths, each twice the one before. At every level a window is
stood for by the least (by hash) of its runs of that length, which equal windows have in
common. Runs that occur once rule out the windows they stand for. Only texts with windows
left go on to the next level, until the runs are as long as the windows or none is left.

A run is stood for by its hash, so equal runs meet in one aggregate and are never paired.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import text
from ratecraft.llm.tables import RunTables

LENGTH = 35
#: Shorter runs of words are so common that looking for repeated ones rules out little.
SHORTEST = 8
_NONE = np.uint64((1 << 64) - 1)
_SPACES = r"[\x20\x09-\x0D]+"
_POOL, _RUNS = "text_id long, copies long, text string, repeated array<long>", "key long, text_id long, n long"


def levels(length: int) -> list[int]:
    """Run lengths to go through: each at most twice the one before, the last being `length`."""
    found = [length]
    while found[0] >= 2 * SHORTEST:
        found.insert(0, -(-found[0] // 2))
    return found


def _sliding(values: np.ndarray, span: int, pick: np.ufunc) -> np.ndarray:
    """pick.reduce of every `span` consecutive values, by their first; fewer at the end."""
    found, have = values.copy(), 1
    while have < span:
        step = min(have, span - have)
        if step < len(found):
            found[:-step] = pick(found[:-step], found[step:])
        have += step
    return found


def _runs(hashed: np.ndarray, words: np.ndarray, run: int) -> np.ndarray:
    """The hash of the `run` words from each word on, or _NONE where the text ends before."""
    keys, at = text.windows(hashed, words, run)
    found = np.full(len(hashed), _NONE)
    found[at] = np.minimum(keys, _NONE - np.uint64(1))
    return found


def _member(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which keys are among ascending ones."""
    return ordered[np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)] == keys if len(ordered) else np.zeros(len(keys), bool)


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Word hashes of a batch (text_id, copies, text, repeated), piece by piece: first row, hashes, offsets by row, repeated runs."""
    for row, data, bounds in text.pieces(batch.column(2)):
        starts, ends, words = text.runs(data, bounds, text.NOT_SPACE)
        repeated = batch.column(3).slice(row, len(bounds) - 1).flatten().to_numpy(zero_copy_only=False)
        yield row, text.hashes(data, starts, ends), words, np.unique(repeated.astype(np.int64).view(np.uint64))


def _windows_left(hashed: np.ndarray, words: np.ndarray, length: int, before: int, repeated: np.ndarray) -> np.ndarray:
    """Which words begin a window of `length` words that the level before (0: none) did not rule out."""
    inside = np.arange(len(hashed)) + length <= words[1:][text.owners(words)]
    return inside & _member(_sliding(_runs(hashed, words, before), length - before + 1, np.minimum), repeated) if before else inside


def _representatives(length: int, before: int, run: int):
    """The runs that stand for the windows left in a text: (key, text_id, n), n being how many texts of the task have it."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for row, hashed, words, repeated in _pieces(batch):
                keys, span = _runs(hashed, words, run), length - run + 1
                left = _windows_left(hashed, words, length, before, repeated)
                least = np.where(left, _sliding(keys, span, np.minimum), 0).astype(np.uint64)
                at = np.flatnonzero((_sliding(least[::-1], span, np.maximum)[::-1] == keys) & (keys != _NONE))
                owner = row + text.owners(words)[at]
                yield pa.RecordBatch.from_arrays([pa.array(keys[at].view(np.int64)), pa.array(ids[owner]), pa.array(copies[owner])], ["key", "text_id", "n"])

    return find


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text of a batch once, with its number."""
    for batch in batches:
        _, first, times = np.unique(batch.column(0).to_numpy(), return_index=True, return_counts=True)
        once = batch.take(pa.array(first))
        yield pa.RecordBatch.from_arrays([once.column(0), pa.array(times.astype(np.int64)), once.column(1), pa.nulls(len(once), pa.list_(pa.int64()))], ["text_id", "copies", "text", "repeated"])


def _without(length: int, before: int):
    """Cut the windows left from each text, but for those that `once` rules out: the digest of its words, what is kept of them, and that digest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = batch.column(2), []
            for row, hashed, words, repeated in _pieces(batch):
                once = batch.column(4).slice(row, len(words) - 1).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                left = _windows_left(hashed, words, length, before, repeated) & ~_member(_runs(hashed, words, length), np.unique(once.view(np.uint64)))
                stays = ~text.covered(np.flatnonzero(left), length, len(hashed))
                for k in range(len(words) - 1):
                    held, keep = texts[row + k].as_py().encode().split(), stays[words[k] : words[k + 1]]
                    rest = b" ".join(compress(held, keep))
                    found.append((hashlib.sha256(b" ".join(held)).hexdigest(), len(held) - int(keep.sum()), rest.decode(), hashlib.sha256(rest).hexdigest()))
            columns = list(zip(*found)) or [[]] * 4
            kinds = (pa.string(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["words_sha256", "n_removed", "rest", "rest_sha256"])

    return cut


def without_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """Remove every word inside a window of `length` words that also begins anywhere else: (doc_id, n_words, n_removed, kept, kept_sha256).

    Windows are judged on the texts as given, so all copies of a passage go, also within one
    text. `kept` is the remaining words, joined by single spaces. Words are runs of characters
    other than ASCII white space, compared as they are. One row per input row: a null or blank
    text has no words, texts shorter than a window lose none, and repeated rows count as copies
    of each other. An empty table gives no rows.

    A task holds a few texts at a time, and needs up to about 60 times the bytes of the longest.
    """
    tables = RunTables(docs.sparkSession, "repeated-passages")
    texts = docs.where(F.col(text_column).isNotNull()).select(F.xxhash64(text_column).alias("text_id"), F.col(text_column).alias("text"))
    *shorter, _ = levels(length)
    pool, before = texts.mapInArrow(_distinct, _POOL), 0
    for run in shorter:
        find = _representatives(length, before, run)
        asked = pool.mapInArrow(find, _RUNS) if before else texts.mapInArrow(lambda batches: find(_distinct(batches)), _RUNS)
        runs = tables.keep(f"runs-{run}", asked)
        # Written first, so that Spark can split a run that very many texts share when it joins.
        repeated = tables.keep(f"repeated-{run}", runs.groupBy("key").agg(F.sum("n").alias("times")).where("times > 1").select("key"))
        by_text = runs.join(repeated, "key").groupBy("text_id").agg(F.collect_set("key").alias("repeated"))
        pool = tables.keep(f"texts-{run}", pool.drop("repeated").join(by_text, "text_id").select("text_id", "copies", "text", "repeated"))
        tables.drop(f"runs-{run}", f"repeated-{run}", *([f"texts-{before}"] if before else []))
        before = run
    # Most windows that come this far are repeated. Those that are not occur in one text, which the aggregate can name.
    once = (
        pool.mapInArrow(_representatives(length, before, length), _RUNS).groupBy("key").agg(F.sum("n").alias("times"), F.min("text_id").alias("text_id"))
        .where("times = 1").groupBy("text_id").agg(F.collect_list("key").alias("once"))
    )
    left = pool.join(once, "text_id", "left").select("text_id", "copies", "text", "repeated", "once")
    cut = left.mapInArrow(_without(length, before), "words_sha256 string, n_removed long, rest string, rest_sha256 string")
    cut = tables.keep("cut", cut.where("n_removed > 0").dropDuplicates(["words_sha256"]))
    if before:
        tables.drop(f"texts-{before}")
    kept = F.trim(F.regexp_replace(F.coalesce(F.col(text_column), F.lit("")), _SPACES, " "))
    words = F.when(F.col("kept") == "", 0).otherwise(F.length("kept") - F.length(F.replace("kept", F.lit(" "), F.lit(""))) + 1).cast("long")
    known = docs.select(F.col(id_column).alias("doc_id"), kept.alias("kept")).select("doc_id", "kept", words.alias("n_words"), F.sha2("kept", 256).alias("words_sha256"))
    return known.join(cut, "words_sha256", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("rest", "kept").alias("kept"), F.coalesce("rest_sha256", "words_sha256").alias("kept_sha256"),
    )


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated passages of 35 words leave of every text of `documents`."""
    found = without_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")
