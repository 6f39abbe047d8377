"""Writing result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write a result table; ``overwrite`` replaces the table at ``path``.

    CSV output carries a header row and no index column.
    """
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        writer.format(fmt).save(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write a table and return a frame that reads it back.

    Reading back cuts the lineage: later stages start from the written files,
    so a lost executor never recomputes the stages before them.
    """
    write_table(df, path, mode=mode)
    return spark.read.parquet(path)
