"""Readers for the workload's Parquet tables and the all-text CSV feeds.

Tables are read lazily with ``spark.read.parquet``; callers select the columns
they need so the scan's ReadSchema stays narrow and filters reach the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The seven tables of the rate and saving workload.
WORKLOAD_TABLES = (
    "economies",
    "regimes",
    "model_specs",
    "rate_series",
    "rate_log",
    "accounts_quarterly",
    "accounts_annual",
)

# Text columns of one feed line, in file order.
FEED_TEXT_COLUMNS = (
    "date_text",
    "change_text",
    "rate_text",
    "other_change_text",
    "other_rate_text",
    "extra_change_text",
    "extra_rate_text",
    "note",
)


class MissingInputError(RuntimeError):
    """A required input table does not exist."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; a missing table raises MissingInputError."""
    try:
        return spark.read.parquet(table_path(tables_dir, name))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise MissingInputError(f"required input table {name!r} is missing under {tables_dir}") from exc
        raise


def require_tables(spark: SparkSession, tables_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Open every named table up front so a missing one fails before any work."""
    return {n: read_table(spark, tables_dir, n) for n in names}


def _clean_cell(cell: str) -> Column:
    """A cell's text without a byte-order mark, which also hides the quotes of a file's first cell."""
    return F.regexp_replace(cell, '^\uFEFF"?([^"]*)"?$', "$1")


def read_text_csv(spark: SparkSession, folder: str, columns: dict[str, int]) -> DataFrame:
    """All lines of the CSV files below a folder, as text: the columns picked by position, and where each line stands.

    Nothing is inferred and nothing is skipped: preambles, headers and padding rows come
    through and are removed later by the parsers, which keeps every valid row wherever it
    sits in the file. `file` is the path, and (`block`, `line`) order the lines of a file.
    A folder that is missing or holds no lines raises MissingInputError.
    """
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(max(columns.values()) + 1)])
    reader = spark.read.schema(schema).option("header", "false").option("mode", "PERMISSIVE").option("encoding", "UTF-8")
    try:
        raw = reader.option("recursiveFileLookup", "true").csv(folder)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise MissingInputError(f"no files under {folder}") from exc
        raise
    found = raw.select(
        *(_clean_cell(f"c{position}").alias(name) for name, position in columns.items()),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"),
    )
    if not raw.take(1):  # stops at the first line; isEmpty() would open every file
        raise MissingInputError(f"no lines in the files under {folder}")
    return found


def read_change_log(spark: SparkSession, folder: str, date: int = 0, rate: int = 2) -> DataFrame:
    """Lines of the rate feeds below a folder. A feed's file is named for its series, as in `s104.csv`."""
    lines = read_text_csv(spark, folder, {"date_text": date, "rate_text": rate})
    series = F.regexp_extract("file", r"s(\d+)\.csv", 1).try_cast("long")
    return lines.select(series.alias("series_id"), "date_text", "rate_text", F.col("block").alias("line_no"), F.col("line").alias("line_id"))


def read_release(spark: SparkSession, folder: str, columns: dict[str, int]) -> DataFrame:
    """Lines of wide account releases below a folder, with some columns by position.

    A release's file is named for its economy and region, as in `e3_ABC-0000012.csv`.
    """
    lines = read_text_csv(spark, folder, columns)
    part = lambda group: F.regexp_extract("file", r"e(\d+)_([A-Z]+-\d+)\.csv", group)
    return lines.select(part(1).try_cast("long").alias("economy_id"), part(2).alias("region_code"), *columns, F.col("block").alias("published_at"), F.col("line").alias("row_id"))


def read_first_available(sources: Iterable[tuple[str, Callable[[], DataFrame]]], key: str) -> DataFrame:
    """For every value of `key`, the rows of the first source that has it, with the source's label as `frequency`.

    A source is a label and a function that opens it. Missing sources are passed over, but not all may be missing.
    """
    found: DataFrame | None = None
    missing = []
    for label, read in sources:
        try:
            rows = read().withColumn("frequency", F.lit(label))
        except MissingInputError as exc:
            missing.append(str(exc))
            continue
        found = rows if found is None else found.unionByName(rows.join(found.select(key).distinct(), key, "left_anti"))
    if found is None:
        raise MissingInputError("; ".join(missing))
    return found
