"""Shards that follow a Hilbert curve through several metadata columns.

Each column is cut into intervals of about equal weight, the interval numbers are
coordinates on a Hilbert curve, and rows sorted along the curve are cut into runs of
equal length. A file then covers a small range of every column at once, so filters on
any of them skip most files. All steps are Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.session import materialize

#: Each column is cut into 2 ** BITS intervals.
BITS = 5
#: Most frequent strings that place the intervals of a text column. It bounds what the driver holds, and rarer values still get an interval.
STRINGS = 4096


def curve_steps(dimensions: int) -> tuple[list[int], list[int]]:
    """The curve as a state machine: for state * 2**n + corner, the corner's rank and the next state.

    A state is the corner where the curve enters a cube and the axis along which it leaves.
    """
    n, size = dimensions, 1 << dimensions
    turn = lambda x, k: ((x << k % n) | (x >> (n - k % n))) & (size - 1)
    gray = lambda w: w ^ (w >> 1)
    ranks, following = [], []
    for state in range(size * n):
        enter, axis = divmod(state, n)
        for corner in range(size):
            w = next(w for w in range(size) if gray(w) == turn(corner ^ enter, n - (axis + 1) % n))
            entry = 0 if w == 0 else gray(2 * ((w - 1) // 2))
            odd = w if w % 2 else w - 1
            along = 0 if w == 0 else next(k for k in range(n + 1) if not odd >> k & 1) % n
            ranks.append(w)
            following.append((enter ^ turn(entry, axis + 1)) * n + (axis + along + 1) % n)
    return ranks, following


def curve_index(coordinates: list[Column], bits: int) -> Column:
    """The position on the Hilbert curve of whole-number coordinates of `bits` bits each."""
    n = len(coordinates)
    ranks, following = (F.array(*map(F.lit, x)) for x in curve_steps(n))

    def step(seen: Column, level: Column) -> Column:
        corner = sum((F.call_function("shiftright", c, level).bitwiseAND(1) * (1 << k) for k, c in enumerate(coordinates)), F.lit(0))
        at = seen["state"] * (1 << n) + corner
        return F.struct((seen["index"] * (1 << n) + F.get(ranks, at)).alias("index"), F.get(following, at).alias("state"))

    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("state"))
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0)), start, step)["index"]


def _interval(rows: DataFrame, column: str) -> Column:
    """The number of the interval a value falls in, in order of the values; null is in the first."""
    parts = 1 << BITS
    if rows.schema[column].dataType.typeName() == "string":
        common = rows.where(F.col(column).isNotNull()).groupBy(column).count().orderBy(F.desc("count"), column).limit(STRINGS).collect()
        total, seen, bounds = sum(r[1] for r in common), 0, []
        for value, count in sorted(map(tuple, common)):
            if seen * parts >= total * (len(bounds) + 1):
                bounds.append(value)
            seen += count
    else:
        bounds = rows.agg(F.percentile_approx(column, [k / parts for k in range(1, parts)], 1000)).first()[0] or []
    if not bounds:
        return F.lit(0)
    return F.coalesce(F.size(F.filter(F.array(*map(F.lit, sorted(set(bounds)))), lambda b: b <= F.col(column))), F.lit(0))


def curve_shards(rows: DataFrame, dimensions: list[str], shards: int, ties: list[str]) -> DataFrame:
    """Add `shard` (from 0) and `slot` (place in the shard, from 0) to rows cut along the curve.

    Shard sizes differ by one row at most. Rows in one cell of the curve go by `ties`, so a
    cell that holds many rows is still spread over tasks and shards. An empty table stays empty.
    """
    index = curve_index([_interval(rows, d) for d in dimensions], BITS)
    ordered = rows.withColumn("_curve", index).repartitionByRange("_curve", *ties).sortWithinPartitions("_curve", *ties)
    placed = materialize(ordered.withColumns({"_task": F.spark_partition_id(), "_place": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)}))
    tasks = placed.groupBy("_task").count()  # a row per task
    before = tasks.select("_task", (F.sum("count").over(Window.orderBy("_task")) - F.col("count")).alias("_before"), F.sum("count").over(Window.partitionBy()).alias("_all"))
    shard = F.expr(f"cast((_before + _place) * {shards} div _all as int)")
    first = F.expr(f"(shard * _all + {shards - 1}) div {shards}")
    numbered = placed.join(F.broadcast(before), "_task").withColumn("shard", shard)
    return numbered.withColumn("slot", F.expr("_before + _place") - first).select(*rows.columns, "shard", "slot")


def shard_documents(docs: DataFrame, shards: int = 16, dimensions: tuple[str, ...] = ("lang", "source"), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Shard and slot of every text, by `dimensions` and text size: (doc_id, size, text_crc32, shard, slot).

    size is the text's UTF-8 bytes plus 1. A null text has size 1 and the checksum of an
    empty text. Equal texts lie side by side within their cell of the curve.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        *(F.col(d).alias(f"_by{k}") for k, d in enumerate(dimensions)),
    )
    found = curve_shards(rows, [f"_by{k}" for k in range(len(dimensions))] + ["size"], shards, ["text_crc32", "doc_id"])
    return found.select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(docs: DataFrame, placed: DataFrame, path: str, id_column: str = "doc_id") -> None:
    """Write the rows of `docs` as Parquet below `path`, a folder per shard, each file a run along the curve."""
    places = placed.select(F.col("doc_id").alias(id_column), "shard", "slot")
    docs.join(places, id_column).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").drop("slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of `documents` in one of 16 shards of equal row counts."""
    placed = shard_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
