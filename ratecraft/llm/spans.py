"""Spans of characters found in texts, as an array column, and digests of it."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: kind, start and end (exclusive) in code points, and whether a fixed pattern gave the span.
Span = tuple[str, int, int, bool]
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.bool_())]))
CHUNK_CHARS = 1 << 19


def apart(found: list[Span], new: list[Span]) -> list[Span]:
    """Those of `new` that overlap none of `found`."""
    ordered = sorted((start, end) for _, start, end, _ in found)
    starts, reach = [start for start, _ in ordered], [0, *accumulate((end for _, end in ordered), max)]
    return [s for s in new if reach[bisect_left(starts, s[2])] <= s[1]]


def find_spans(docs: DataFrame, find: Callable[[list[str]], list[list[Span]]], kinds: tuple[str, ...], id_column: str, text_column: str) -> DataFrame:
    """Apply `find` to lists of whole texts (null: empty): (doc_id, spans), ordered by start, then kind as listed."""
    rank = {kind: k for k, kind in enumerate(kinds)}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[Span]] = []
            held: list[str] = []
            size = 0
            for value in batch.column(1):
                held.append(value.as_py() or "")
                size += len(held[-1])
                if size >= CHUNK_CHARS:
                    found += find(held)
                    held, size = [], 0
            if held:
                found += find(held)
            rows = [[dict(zip(("kind", "start", "end", "pattern"), s)) for s in sorted(x, key=lambda s: (s[1], rank[s[0]]))] for x in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, _ARROW)], ["doc_id", "spans"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(scan, f"doc_id {kind}, spans array<struct<kind:string,start:long,end:long,pattern:boolean>>")


def pattern_count(kind: str) -> Column:
    """How many spans of a kind the fixed patterns gave."""
    return F.size(F.filter("spans", lambda s: s["pattern"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def span_digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts by kind and a digest of the pattern spans, and the list of all spans."""
    return found.select(
        "doc_id", *(pattern_count(kind) for kind in kinds),
        F.sha2(listed(F.filter("spans", lambda s: s["pattern"])), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def sample_texts(docs: DataFrame, rows: int, chars: int, id_column: str, text_column: str) -> list[str]:
    """Slices of at most `chars` characters from `rows` texts, for training; both chosen by a hash of the row's id."""
    hashed = docs.withColumn("_h", F.shiftrightunsigned(F.xxhash64(id_column), 11))
    # A share of the hashes that holds about twice the rows wanted keeps what tasks send to the driver small.
    share = min(1.0, 2 * rows / max(1, docs.select(id_column).count()))
    picked = hashed.where((F.col("_h") <= int(share * 2**53)) & (F.length(text_column) > 0)).select(F.col("_h").alias("h"), F.col(text_column).alias("t"))
    start = F.when(F.length("t") > chars, F.pmod("h", F.length("t") - chars)).otherwise(0).cast("int") + 1
    return [r[1] for r in picked.select("h", F.substring("t", start, F.lit(chars)).alias("t")).orderBy("h", "t").limit(rows).collect()]
