"""Calendar periods, rounding and grids as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_MONTHS = {"month": 1, "quarter": 3, "year": 12}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_start(c: Column | str, period: str = "quarter") -> Column:
    """First day of the calendar period holding the date."""
    return F.trunc(_col(c), period)


def period_step(period: str) -> Column:
    """The interval between successive period starts."""
    return F.expr(f"INTERVAL {PERIOD_MONTHS[period]} MONTHS")


def period_end_exclusive(start: Column, period: str) -> Column:
    """First day of the following period."""
    return F.add_months(start, PERIOD_MONTHS[period])


def quarter_label(c: Column | str) -> Column:
    """Quarter as text, such as 2000Q1."""
    return F.date_format(_col(c), "yyyy'Q'Q")


def first_period_on_or_after(c: Column | str, period: str = "quarter") -> Column:
    """Start of the first period whose first day is on or after the date."""
    d = _col(c)
    t = F.trunc(d, period)
    return F.when(t < d, F.add_months(t, PERIOD_MONTHS[period])).otherwise(t)


def round_half_even(c: Column | str, digits: int) -> Column:
    """Scale, round half to even, scale back: the rounding of NumPy and pandas.

    For 1.015 at two places this gives 1.01, because 1.015 * 100 is
    101.49999999999999 in binary; ``F.bround`` would give 1.02.
    """
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def grid_value(lo: Column, hi: Column, index: Column, points: int) -> Column:
    """Point ``index`` of ``points`` evenly spaced values from lo to hi, both ends included."""
    return F.when(index == points - 1, hi).otherwise(
        index.cast("double") * ((hi - lo) / F.lit(float(points - 1))) + lo
    )
