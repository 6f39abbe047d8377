"""Repetition rules: how much of a text lies in repeated n-grams and lines.

For several n-gram lengths, rolling hashes of word windows find the windows
that occur twice or more in a text, and the characters of the words they cover
are counted. Lines are treated alike. A text is rejected when too large a share
of its characters repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratecraft.llm import text

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_HEAD = (np.arange(256) & 0xC0) != 0x80  # the first byte of a code point
_LINE = np.arange(256) != 0x0A


@dataclass(frozen=True)
class RepetitionRules:
    """Limits on a text. Shares are of the characters in its words.

    Words in repeated windows of `window` words may be `window_share` of all words.
    `ngram_shares` maps an n-gram length to the largest share inside repeated n-grams.
    """

    min_words: int = 20
    window: int = 8
    window_percent: int = 30
    ngram_shares: tuple[tuple[int, float], ...] = ((5, 0.40), (10, 0.25))
    line_share: float = 0.30


FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _measure(data: np.ndarray, bounds: np.ndarray, rules: RepetitionRules) -> dict[str, np.ndarray]:
    rows = len(bounds) - 1
    starts, ends, words = text.runs(data, bounds, text.NOT_SPACE)
    heads = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_HEAD[data], out=heads[1:])
    chars = heads[ends] - heads[starts]
    hashed = text.hashes(data, starts, ends)
    salt = text.mix(np.arange(1, rows + 1, dtype=np.uint64))
    of_word = text.owners(words)
    found = {
        "n_words": np.diff(words),
        "word_chars": text.by_row(chars, words),
        "n_symbols": text.by_row(_SYMBOL[data], bounds),
    }

    def in_repeats(length: int) -> np.ndarray:
        keys, at = text.windows(hashed, words, length)
        return text.covered(at[text.repeated(keys ^ salt[of_word[at]])], length, len(hashed))

    found["n_repeat_words"] = text.by_row(in_repeats(rules.window), words)
    all_chars = np.maximum(found["word_chars"], 1)
    clean = np.ones(rows, bool)
    for length, share in rules.ngram_shares:
        inside = text.by_row(np.where(in_repeats(length), chars, 0), words)
        found[f"repeated_{length}gram_share"] = inside / all_chars
        clean &= inside <= share * all_chars

    opens, closes, lines = text.runs(data, bounds, _LINE)
    with_word = np.searchsorted(starts, closes) > np.searchsorted(starts, opens)
    keys = text.hashes(data, opens, closes) ^ salt[text.owners(lines)]
    order = np.argsort(keys, kind="stable")
    later = np.zeros(len(keys), bool)
    later[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    later &= with_word
    found["n_dup_lines"] = text.by_row(later, lines)
    line_chars = np.zeros(len(chars) + 1, np.int64)
    np.cumsum(chars, out=line_chars[1:])
    held = line_chars[np.searchsorted(starts, closes)] - line_chars[np.searchsorted(starts, opens)]
    repeated_chars = text.by_row(np.where(later, held, 0), lines)
    found["repeated_line_share"] = repeated_chars / all_chars
    clean &= repeated_chars <= rules.line_share * all_chars

    failed = (found["n_words"] < rules.min_words) | (100 * found["n_repeat_words"] > rules.window_percent * found["n_words"])
    return found | {"base_failed": failed, "kept": clean & ~failed}


def _measured(column: pa.Array, rules: RepetitionRules) -> dict[str, np.ndarray]:
    parts = [_measure(data, bounds, rules) for _, data, bounds in text.pieces(column)]
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]} if parts else {}


def repetition_report(docs: DataFrame, rules: RepetitionRules = RepetitionRules(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measure every text and judge it by the rules; one row per input row.

    A null or empty text has no words and fails. Other columns are not read.
    """
    shares = [f"repeated_{length}gram_share" for length, _ in rules.ngram_shares] + ["repeated_line_share"]
    kind = docs.schema[id_column].dataType.simpleString()
    schema = (
        f"doc_id {kind}, " + ", ".join(f"{name} long" for name in FIELDS)
        + ", base_failed boolean, kept boolean, " + ", ".join(f"{name} double" for name in shares)
    )
    names = [*FIELDS, "base_failed", "kept", *shares]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = _measured(batch.column(1), rules)
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(found[name]) for name in names)], ["doc_id", *names])

    return docs.select(id_column, text_column).mapInArrow(measure, schema)


def keep_unrepetitive(docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text_column: str = "text") -> DataFrame:
    """The rows whose text passes the rules, with all their columns."""
    place = docs.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(_measured(batch.column(place), rules)["kept"]))

    return docs.mapInArrow(keep, docs.schema)


def document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures and verdict for every row of `documents`."""
    return repetition_report(spark.read.parquet(f"{tables_dir}/documents.parquet"))
