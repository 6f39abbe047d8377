"""Compress vectors into short codes: product quantisation with exact whole-number codebooks.

Each vector is cut into equal parts, and each part is replaced by the index of the
nearest entry in a codebook for its position. A few fixed pivots per position make the
search short (LAESA). The distances from all parts to the pivots are computed once and
kept. By the triangle inequality, the distance between a part and an entry is at least
the difference of their distances to any pivot. Entries are visited from the lowest such
bound on, and exact distances are computed only until the bound passes the best found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import vectors
from ratecraft.llm.tables import RunTables

SCALE = 256
PARTS, ENTRIES, ROUNDS, PIVOTS = 16, 64, 2, 4
_FINE = 16  # bounds are compared in sixteenths


def choose_pivots(entries: np.ndarray) -> np.ndarray:
    """Up to PIVOTS entries that lie far apart: the first, then always the one farthest from those chosen."""
    chosen = [0]
    while len(chosen) < min(PIVOTS, len(entries)):
        apart = ((entries[:, None] - entries[chosen]) ** 2).sum(2).min(1)
        chosen.append(int(apart.argmax()))
    return entries[chosen]


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry (ties: the lower index) and the squared distance to it.

    `to_pivots` holds the parts' squared distances to the pivots.
    """
    many = len(entries)
    between = np.sqrt(((entries[:, None] - pivots) ** 2).sum(2))
    bound = np.zeros((len(parts), many))
    for k, root in enumerate(np.sqrt(to_pivots).T):
        np.maximum(bound, np.abs(root[:, None] - between[:, k]), out=bound)
    # Rounded down, a bound never passes the distance it stands for. Sorting keeps the entry's index beside it.
    order = (bound * _FINE * (1 - 1e-9)).astype(np.int64) * many + np.arange(many)
    order.sort(axis=1)
    best, code = np.full(len(parts), np.iinfo(np.int64).max), np.zeros(len(parts), np.int64)
    open_ = np.arange(len(parts))
    for visit in range(many):
        low, entry = np.divmod(order[open_, visit], many)
        near = (low / _FINE) ** 2 <= best[open_]
        open_, entry = open_[near], entry[near]
        if not len(open_):
            break
        square = ((parts[open_] - entries[entry]) ** 2).sum(1)
        better = (square < best[open_]) | ((square == best[open_]) & (entry < code[open_]))
        best[open_[better]], code[open_[better]] = square[better], entry[better]
    return code, best


@dataclass
class Codebooks:
    """Entries by part position, with the pivots that stay fixed while the entries move."""

    entries: np.ndarray
    pivots: np.ndarray

    @classmethod
    def first(cls, rows: np.ndarray, parts: int) -> Codebooks:
        """Begin with the parts of some vectors."""
        entries = rows.reshape(len(rows), parts, -1).transpose(1, 0, 2)
        return cls(entries, np.stack([choose_pivots(e) for e in entries]))

    def measure(self, rows: np.ndarray) -> np.ndarray:
        """Squared distances of every vector's parts to their pivots, part by part."""
        cut = rows.reshape(len(rows), len(self.entries), 1, -1)
        return ((cut - self.pivots) ** 2).sum(3).reshape(len(rows), -1)

    def encode(self, rows: np.ndarray, measured: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of every vector, and the squared distances summed over its parts."""
        cut = rows.reshape(len(rows), len(self.entries), -1)
        to_pivots = measured.reshape(len(rows), len(self.entries), -1)
        found = [nearest(cut[:, k], to_pivots[:, k], self.entries[k], self.pivots[k]) for k in range(len(self.entries))]
        return np.stack([code for code, _ in found], axis=1), sum(square for _, square in found)

    def moved(self, total: np.ndarray) -> Codebooks:
        """Each used entry moves to the mean of its parts, rounded down. `total` holds sums by part, entry and component, then counts."""
        sums, count = total[: self.entries.size].reshape(self.entries.shape), total[self.entries.size :].reshape(self.entries.shape[:2])
        mean = sums // np.maximum(count, 1)[..., None]
        return Codebooks(np.where(count[..., None] > 0, mean, self.entries).astype(np.int64), self.pivots)

    def digest(self) -> str:
        """SHA-256 of all components by part, entry and place."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def vector_codes(
    rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
    size: int = 64, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
) -> DataFrame:
    """Encode every complete vector: (vec_id, label, code, error, codebooks_sha256).

    Components are taken as floor(256 * x). The codebooks begin with the vectors of the
    smallest ids and are refined over all vectors. `code` has two hex digits per part, `error`
    is the squared distance between a vector and what its code stands for.

    Vectors that are null, of another size, or hold a null or non-finite component are left
    out. Components beyond 2**19 in magnitude count as 2**19. Equal ids and equal vectors are
    coded each on its own. Fewer vectors than entries give shorter codebooks, and no vectors
    no rows.
    """
    tables = RunTables(rows.sparkSession, "vector-codes")
    kept = rows.select(F.col(id_column).alias("vec_id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector")).where(vectors.complete("vector", size))
    begin = kept.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).toArrow()["vector"]
    if not len(begin):
        return kept.select("vec_id", "label", *(F.lit(None).cast(kind).alias(c) for c, kind in (("code", "string"), ("error", "long"), ("codebooks_sha256", "string")))).where("false")
    books = Codebooks.first(vectors.whole(begin.combine_chunks(), size, SCALE), parts)
    names = {c: kept.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    head = ", ".join(f"{c} {kind}" for c, kind in names.items())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = vectors.whole(batch.column(2), size, SCALE)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], vectors.lists(held, pa.int32()), vectors.lists(books.measure(held), pa.int64())], [*names, "vector", "to_pivots"]
            )

    measured = tables.keep("measured", kept.mapInArrow(measure, f"{head}, vector array<int>, to_pivots array<long>"))
    width = books.pivots.shape[0] * books.pivots.shape[1]
    for _ in range(rounds):
        sums = measured.select("vector", "to_pivots").mapInArrow(_totals(books, size, width), "sums array<long>")
        books = books.moved(vectors.add_up(sums, books.entries.size + books.entries[..., 0].size))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, error = books.encode(vectors.integers(batch.column(2), size), vectors.integers(batch.column(3), width))
            text = [bytes(code).hex() for code in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(text, pa.string()), pa.array(error)], [*names, "code", "error"])

    return measured.mapInArrow(encode, f"{head}, code string, error long").withColumn("codebooks_sha256", F.lit(books.digest()))


def _totals(books: Codebooks, size: int, width: int):
    """A task's sums of parts by the entry nearest to them, then its counts, as one row."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, count = np.zeros(books.entries.shape, np.int64), np.zeros(books.entries.shape[:2], np.int64)
        for batch in batches:
            rows = vectors.integers(batch.column(0), size)
            codes, _ = books.encode(rows, vectors.integers(batch.column(1), width))
            for k, part in enumerate(rows.reshape(len(rows), len(books.entries), -1).transpose(1, 0, 2)):
                np.add.at(sums[k], codes[:, k], part)
                count[k] += np.bincount(codes[:, k], minlength=count.shape[1])
        yield pa.RecordBatch.from_arrays([vectors.lists(np.r_[sums.ravel(), count.ravel()][None], pa.int64())], ["sums"])

    return total


def with_label_error(coded: DataFrame, tables: RunTables) -> DataFrame:
    """Add label_error, the error summed over all rows of the same label (nulls are one label).

    The sums are written first, so that Spark knows their size and sends them to all tasks only if they are few.
    """
    total = F.sum(F.col("error").cast("decimal(38,0)")).try_cast("long").alias("label_error")
    sums = tables.keep("label-errors", coded.groupBy("label").agg(total)).withColumnRenamed("label", "of")
    return coded.join(sums, coded["label"].eqNullSafe(sums["of"])).drop("of")


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of every complete vector of `embeddings`, with its error and its label's."""
    tables = RunTables(spark, "embedding-codes")
    coded = tables.keep("coded", vector_codes(spark.read.parquet(f"{tables_dir}/embeddings.parquet")))
    return with_label_error(coded, tables).select("vec_id", "code", "error", "label_error", "codebooks_sha256")
