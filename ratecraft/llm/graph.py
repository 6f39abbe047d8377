"""Connected components of an edge table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.tables import RunTables


def components(edges: DataFrame, tables: RunTables, name: str) -> DataFrame:
    """Give every node of `edges` (a, b: long) the smallest node it can reach, as (node, root).

    The result is a table of `tables` whose name begins with `name`; only the last round's stays.

    Each round hangs a node's larger neighbours, then its smaller ones, under its
    smallest neighbour, until all edges point at roots. The number of rounds grows
    with the logarithm of the number of nodes. Loops and repeated edges do no harm.
    """
    turn = 0
    pairs = tables.keep(f"{name}-0", edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("near")).select("a", F.least("a", "near").alias("near"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("near").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("near"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("near").alias("b")), F.struct(F.col("b").alias("a"), F.col("near").alias("b")))).alias("e"))
        turn += 1
        pairs = tables.keep(f"{name}-{turn}", small.select("e.a", "e.b").where("a <> b").distinct())
        tables.drop(f"{name}-{turn - 1}")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
