"""Change logs to regular series: validity intervals, day-weighted means, daily fill.

A change log holds one row per key and effective date; the value holds until
the next row. Instead of materialising a daily calendar and forward-filling it,
every change becomes a half-open validity interval ``[valid_from, valid_to)``
(``lead`` over the key's changes) and only the periods an interval touches are
exploded. A silent stretch of three years becomes twelve quarter rows, not a
thousand day rows, and the work stays proportional to changes plus periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions.periods import PERIOD_MONTHS, period_step


def latest_per_date(changes: DataFrame, keys: Sequence[str], date_col: str, tie_cols: Sequence[str]) -> DataFrame:
    """One row per key and date: the row with the largest tie-break columns wins.

    A partial (map-side) aggregate, so repeated dates are reduced before the
    shuffle and no single key ever has to fit in one task.
    """
    others = [c for c in changes.columns if c not in (*keys, date_col)]
    order = F.struct(*[F.col(c) for c in tie_cols])
    best = F.max_by(F.struct(*[F.col(c) for c in others]), order).alias("_best")
    return changes.groupBy(*keys, date_col).agg(best).select(*keys, date_col, "_best.*")


def change_intervals(
    changes: DataFrame, keys: Sequence[str], date_col: str = "effective_date", next_col: str = "valid_to"
) -> DataFrame:
    """Add the exclusive end of each change's validity: the next change's date, or NULL."""
    w = Window.partitionBy(*keys).orderBy(date_col)
    return changes.withColumn(next_col, F.lead(date_col).over(w))


def clip_interval(start: Column, end: Column, lo: Column, hi_inclusive: Column) -> tuple[Column, Column]:
    """Clip ``[start, end)`` (end NULL = open) to the days ``lo .. hi_inclusive``."""
    hi_excl = F.date_add(hi_inclusive, 1)
    a = F.greatest(start, lo) if lo is not None else start
    b = F.least(F.coalesce(end, hi_excl), hi_excl)
    return a, b


def period_overlaps(
    df: DataFrame, start_col: str, end_col: str, period: str = "quarter", out: str = "period_start"
) -> DataFrame:
    """One row per period that the half-open interval touches, with the days of overlap.

    Rows with an empty interval are dropped. Adds ``out`` and ``days``.
    """
    months = PERIOD_MONTHS[period]
    a, b = F.col(start_col), F.col(end_col)
    starts = F.sequence(F.trunc(a, period), F.trunc(F.date_sub(b, 1), period), period_step(period))
    exploded = df.where(a < b).withColumn(out, F.explode(starts))
    p = F.col(out)
    days = F.datediff(F.least(b, F.add_months(p, months)), F.greatest(a, p))
    return exploded.withColumn("days", days)


def day_weighted_means(
    overlaps: DataFrame, keys: Sequence[str], value_col: str, period_col: str = "period_start"
) -> DataFrame:
    """Sum value x days and days per key and period (partial aggregation first)."""
    covered = F.when(F.col(value_col).isNotNull(), F.col("days"))
    return overlaps.groupBy(*keys, period_col).agg(
        F.sum(F.col(value_col) * F.col("days")).alias("value_days"),
        F.sum(covered).cast("int").alias("covered_days"),
    )


def change_period_sums(
    changes: DataFrame, keys: Sequence[str], date_col: str, value_col: str, last_day: str, period: str = "quarter", out: str = "period_start"
) -> DataFrame:
    """Sum value x days and days per key and period, from the first change to ``last_day``, a column that is constant per key.

    The last change in force in a period gives its row. Sums run only over the
    changes inside one period, so no table of all periods is held in memory,
    however long the silent stretches are.
    """
    months, date, first = PERIOD_MONTHS[period], F.col(date_col), F.col("_first")
    known = changes.where(date <= F.col(last_day)).withColumn("_first", F.trunc(date, period))
    log = Window.partitionBy(*keys).orderBy("_first", date_col)
    so_far = Window.partitionBy(*keys, "_first").orderBy(date_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = known.withColumns({"_next": F.lead(date).over(log), "_carried": F.lag(value_col).over(log), "_before": F.lag(first).over(log)})
    known = known.withColumn("_end", F.coalesce("_next", F.date_add(last_day, 1)))

    held = F.datediff(F.least("_end", F.add_months(first, months)), date)
    carried = F.when(F.col("_before") < first, F.datediff(date, first)).otherwise(0)  # the days before a period's first change
    days = lambda value, n: F.when(F.col(value).isNotNull(), n).otherwise(0)
    known = known.withColumns({
        "_value_days": F.sum(F.coalesce(F.col(value_col) * held, F.lit(0.0)) + F.coalesce(F.col("_carried") * carried, F.lit(0.0))).over(so_far),
        "_days": F.sum(days(value_col, held) + days("_carried", carried)).over(so_far),
    })
    reached = F.trunc(F.date_sub("_end", 1), period)
    last = F.when(F.trunc("_next", period) == reached, F.add_months(reached, -months)).otherwise(reached)
    rows = known.withColumn("_last", last).where(first <= F.col("_last")).withColumn(out, F.explode(F.sequence(first, F.col("_last"), period_step(period))))
    whole = F.datediff(F.least("_end", F.add_months(out, months)), out)
    opening = F.col(out) == first
    return rows.select(
        *(c for c in changes.columns if c not in (date_col, value_col, last_day)),
        out,
        F.when(opening, F.col("_value_days")).otherwise(F.col(value_col) * whole).alias("value_days"),
        F.when(opening, F.col("_days")).otherwise(days(value_col, whole)).cast("int").alias("covered_days"),
    )


def expand_days(df: DataFrame, start_col: str, end_col: str, day_col: str = "day") -> DataFrame:
    """One row per day of each half-open interval ``[start, end)``."""
    a, b = F.col(start_col), F.col(end_col)
    return df.where(a < b).withColumn(day_col, F.explode(F.sequence(a, F.date_sub(b, 1))))


def value_as_of(
    changes: DataFrame, keys: Sequence[str], date_col: str, value_cols: Sequence[str], at: Column
) -> DataFrame:
    """Per key, the latest change dated on or before ``at`` (a backward as-of lookup).

    A filtered partial aggregate: each task keeps only its best row per key.
    """
    best = F.max_by(F.struct(F.col(date_col).alias("since"), *[F.col(c) for c in value_cols]), F.col(date_col))
    return changes.where(F.col(date_col) <= at).groupBy(*keys).agg(best.alias("_b")).select(*keys, "_b.*")
