"""Row-ordered features of keyed series: lags, differences, trend, regime flags.

Lags and differences count rows, not calendar time, within
``Window.partitionBy(keys).orderBy(t)``: a missing period silently lengthens
a lag, exactly as shifting a sorted frame does. All lags of one call share one
window, so Catalyst plans a single exchange and sort for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(keys: Sequence[str], order: str):
    return Window.partitionBy(*keys).orderBy(order)


def add_lags(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str], lags: Sequence[int], fmt: str = "{col}_lag{k}") -> DataFrame:
    """Add ``lag(col, k)`` for every column and lag; NULL where no earlier row exists."""
    w = series_window(keys, order)
    return df.select("*", *[F.lag(c, k).over(w).alias(fmt.format(col=c, k=k)) for c in cols for k in lags])


def add_diffs(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str], fmt: str = "d_{col}") -> DataFrame:
    """Add first differences ``col - lag(col)``; NULL on each key's first row."""
    w = series_window(keys, order)
    return df.select("*", *[(F.col(c) - F.lag(c).over(w)).alias(fmt.format(col=c)) for c in cols])


def add_row_index(df: DataFrame, keys: Sequence[str], order: str, name: str = "trend") -> DataFrame:
    """Zero-based row index within each key, in time order."""
    return df.withColumn(name, (F.row_number().over(series_window(keys, order)) - 1).cast("long"))


def within(t: Column, start, end) -> Column:
    """True when ``start <= t <= end``, both bounds inclusive."""
    return (t >= F.lit(start)) & (t <= F.lit(end))


def period_label(t: Column, start, end) -> Column:
    """'before', 'during' or 'after' a date range; 'during' includes both ends."""
    return (
        F.when(t < F.lit(start), F.lit("before"))
        .when(t <= F.lit(end), F.lit("during"))
        .when(t > F.lit(end), F.lit("after"))
    )


def complete_cases(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with no NULL in any of the columns."""
    return df.dropna(subset=list(cols))


def head_tail(df: DataFrame, keys: Sequence[str], order: str, n: int) -> DataFrame:
    """The first and last ``n`` rows of each key, with ``side`` and 1-based ``position``."""
    asc = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    desc = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    ranked = df.select("*", F.row_number().over(asc).alias("_h"), F.row_number().over(desc).alias("_t"))
    sides = F.array(
        F.when(F.col("_h") <= n, F.struct(F.lit("head").alias("side"), F.col("_h").alias("position"))),
        F.when(F.col("_t") <= n, F.struct(F.lit("tail").alias("side"), F.col("_t").alias("position"))),
    )
    out = ranked.where((F.col("_h") <= n) | (F.col("_t") <= n)).withColumn("_s", F.explode(sides)).where(F.col("_s").isNotNull())
    return out.select("*", F.col("_s.side").alias("side"), F.col("_s.position").cast("int").alias("position")).drop("_s", "_h", "_t")
