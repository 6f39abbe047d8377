"""Group vectors around centroids: exact k-means on whole numbers with few distance computations.

For every vector and centroid, the last exact distance is kept with the round it was
computed in. The history of all centroids is kept too, so a stored distance is loosened
by how far the centroid lies from where it was then (ns-bounds). That is never more than
the sum of its moves, and less when it turns back. A vector is measured again only where
the loosened distances leave its nearest centroid in doubt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import vectors
from ratecraft.llm.tables import RunTables

SCALE = 1024
CLUSTERS, ROUNDS, SEED = 8, 10, 3
_SLACK = 1e-9
_PAIRS = 1 << 13


def _squares(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows of two matrices, a slice at a time."""
    return np.concatenate([((rows[k : k + _PAIRS] - centroids[k : k + _PAIRS]) ** 2).sum(1) for k in range(0, len(rows), _PAIRS)] or [np.zeros(0, np.int64)])


def assign(rows: np.ndarray, cluster: np.ndarray, squares: np.ndarray, measured: np.ndarray, history: np.ndarray) -> int:
    """Move every row to its nearest centroid of the last round in `history` (ties: the smaller number).

    `squares` and `measured` hold the last exact squared distances to all centroids and their
    rounds. They and `cluster` are updated in place. Returns how many distances were computed.
    """
    now, each = len(history) - 1, np.arange(len(rows))
    apart = np.sqrt(((history - history[-1]) ** 2).sum(2))
    moved = apart[measured, np.arange(squares.shape[1])]
    root = np.sqrt(squares)
    low = (root - moved) * (1 - _SLACK) - _SLACK - moved * _SLACK
    high = (root + moved)[each, cluster] * (1 + _SLACK) + _SLACK
    doubt = low <= high[:, None]
    doubt[each, cluster] = False
    at = np.flatnonzero(doubt.any(axis=1))
    own = cluster[at]
    squares[at, own], measured[at, own] = _squares(rows[at], history[-1][own]), now
    doubt = doubt[at] & (low[at] <= (np.sqrt(squares[at, own]) * (1 + _SLACK) + _SLACK)[:, None])
    row, other = np.nonzero(doubt)
    squares[at[row], other], measured[at[row], other] = _squares(rows[at[row]], history[-1][other]), now
    known = np.where(measured[at] == now, squares[at], np.iinfo(np.int64).max)
    cluster[at] = known.argmin(axis=1)
    return len(at) + len(row)


def _first(kept: DataFrame, clusters: int, seed: int, size: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of the hashes."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    begin = kept.select(digest.alias("h"), "vector").orderBy("h", "vector").limit(clusters).toArrow()["vector"]
    return vectors.whole(begin.combine_chunks(), size, SCALE)


def vector_clusters(
    rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
    size: int = 64, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
) -> tuple[DataFrame, np.ndarray]:
    """Assign every complete vector to one of `clusters` centroids: (vec_id, cluster, distance), and the centroids.

    Components are taken as floor(1024 * x); distances are squared. In each round, a centroid
    moves to the mean of its vectors, rounded down; one without vectors stays.

    Vectors that are null, of another size, or hold a null or non-finite component are left
    out. Components beyond 2**17 in magnitude count as 2**17. Equal ids and equal vectors are
    assigned each on its own. Fewer vectors than clusters give fewer clusters, and no vectors no rows.
    """
    tables = RunTables(rows.sparkSession, "vector-clusters")
    kept = rows.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("vector")).where(vectors.complete("vector", size))
    history = _first(kept, clusters, seed, size)[None]
    many = history.shape[1]
    kind = kept.schema["vec_id"].dataType
    names = ["vec_id", "vector", "cluster", "squares", "measured", "sums"]
    schema = f"vec_id {kind.simpleString()}, vector array<int>, cluster int, squares array<long>, measured array<int>, sums array<long>"

    def step(history: np.ndarray):
        """One round over a task's vectors: their new state, and at the end a row with the sums and counts by cluster."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, id_type = np.zeros((many, size + 1), np.int64), pa.int64()
            for batch in batches:
                id_type = batch.column(0).type
                if len(history) == 1:
                    held = vectors.whole(batch.column(1), size, SCALE)
                    squares = np.stack([((held - c) ** 2).sum(1) for c in history[0]], axis=1)
                    cluster, measured = squares.argmin(axis=1), np.zeros(squares.shape, np.int64)
                else:
                    held, squares, measured = (vectors.integers(batch.column(c), n) for c, n in ((1, size), (3, many), (4, many)))
                    cluster = batch.column(2).to_numpy().astype(np.int64)
                    assign(held, cluster, squares, measured, history)
                for k in range(many):
                    inside = cluster == k
                    sums[k, :size] += held[inside].sum(axis=0)
                    sums[k, size] += inside.sum()
                state = [vectors.lists(held, pa.int32()), pa.array(cluster, pa.int32()), vectors.lists(squares, pa.int64()), vectors.lists(measured, pa.int32())]
                yield pa.RecordBatch.from_arrays([batch.column(0), *state, pa.nulls(len(batch), pa.list_(pa.int64()))], names)
            nothing = [pa.nulls(1, t) for t in (id_type, pa.list_(pa.int32()), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([*nothing, vectors.lists(sums.reshape(1, -1), pa.int64())], names)

        return run

    if not many:
        return kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).where("false"), history[-1]
    state = kept
    for turn in range(rounds):
        found = tables.keep(f"round-{turn}", state.mapInArrow(step(history), schema))
        if turn:
            tables.drop(f"round-{turn - 1}")
        total = vectors.add_up(found.where("sums is not null"), many * (size + 1)).reshape(many, size + 1)
        mean = total[:, :size] // np.maximum(total[:, size:], 1)
        history = np.concatenate([history, np.where(total[:, size:] > 0, mean, history[-1]).astype(np.int64)[None]])
        state = found.where("sums is null").drop("sums")

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, squares, measured = (vectors.integers(batch.column(c), n) for c, n in ((1, size), (3, many), (4, many)))
            cluster = batch.column(2).to_numpy().astype(np.int64)
            assign(held, cluster, squares, measured, history)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(_squares(held, history[-1][cluster]))], ["vec_id", "cluster", "distance"])

    found = tables.keep("found", state.mapInArrow(last, f"vec_id {kind.simpleString()}, cluster int, distance long"))
    tables.drop(f"round-{rounds - 1}")
    return found, history[-1]


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster and squared distance of every complete vector of `embeddings`, with sums of the distances."""
    found, centroids = vector_clusters(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    inertia = dict.fromkeys(range(len(centroids)), 0) | {r[0]: int(r[1]) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    held = lambda total: F.lit(total if total < 1 << 63 else None)  # a sum that no long can hold is null
    by_cluster = lambda values, kind: F.element_at(F.array(*values).cast(f"array<{kind}>"), F.col("cluster") + 1)
    return found.select(
        "vec_id", "cluster", "distance", by_cluster(map(held, inertia.values()), "long").alias("cluster_inertia"),
        held(sum(inertia.values())).cast("long").alias("inertia"), by_cluster(map(F.lit, digests), "string").alias("centroid_sha256"),
    )
