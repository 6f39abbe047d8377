"""Distribution tails, significance marks and formatted estimates as columns.

Spark has no built-in normal, chi-square, t or F tail. Spark ships Apache
Commons Math, so the tails call its regularized gamma and beta functions
through ``reflect``. These are JVM calls on result rows (one per key and term),
never on observations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"

Z_975 = 1.959964  # two-sided 95% point of the standard normal


def _d(c: Column | str | float) -> Column:
    if isinstance(c, Column):
        return c.cast("double")
    if isinstance(c, str):
        return F.col(c).cast("double")
    return F.lit(float(c))


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *args).try_cast("double")


def erfc(x: Column) -> Column:
    """Complementary error function."""
    return _reflect(_ERF, "erfc", _d(x))


def normal_cdf(z: Column) -> Column:
    """Standard normal distribution function."""
    z = _d(z)
    return F.when(z.isNotNull() & ~F.isnan(z), 0.5 * erfc(-z / F.lit(math.sqrt(2.0))))


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided p-value of a z statistic: erfc(|z| / sqrt 2)."""
    z = _d(z)
    return F.when(z.isNotNull() & ~F.isnan(z), erfc(F.abs(z) / F.lit(math.sqrt(2.0))))


def chi2_sf(stat: Column, df: Column | float) -> Column:
    """Upper tail of the chi-square law with ``df`` degrees of freedom."""
    x, k = _d(stat), _d(df)
    ok = x.isNotNull() & k.isNotNull() & (k > 0) & ~F.isnan(x)
    return F.when(ok & (x <= 0), F.lit(1.0)).when(
        ok, _reflect(_GAMMA, "regularizedGammaQ", k / 2.0, x / 2.0)
    )


def t_two_sided_p(t: Column, df: Column | float) -> Column:
    """Two-sided p-value of a Student t statistic with ``df`` degrees of freedom."""
    t, v = _d(t), _d(df)
    ok = t.isNotNull() & v.isNotNull() & (v > 0) & ~F.isnan(t)
    x = v / (v + t * t)
    return F.when(ok, _reflect(_BETA, "regularizedBeta", x, v / 2.0, F.lit(0.5)))


def f_sf(stat: Column, df_num: Column | float, df_den: Column | float) -> Column:
    """Upper tail of the F law."""
    f, d1, d2 = _d(stat), _d(df_num), _d(df_den)
    ok = f.isNotNull() & d1.isNotNull() & d2.isNotNull() & (d1 > 0) & (d2 > 0) & ~F.isnan(f)
    x = d2 / (d2 + d1 * f)
    return F.when(ok & (f <= 0), F.lit(1.0)).when(
        ok, _reflect(_BETA, "regularizedBeta", x, d2 / 2.0, d1 / 2.0)
    )


def correlation_p(r: Column, n: Column) -> Column:
    """Two-sided p-value of a correlation: t = r sqrt((n-2)/(1-r^2)) on n-2 degrees."""
    r, n = _d(r), _d(n)
    t = r * F.sqrt((n - 2.0) / (1.0 - r * r))
    return F.when(r.isNull(), None).when(F.abs(r) >= 1.0, F.lit(0.0)).otherwise(t_two_sided_p(t, n - 2.0))


def stars(p: Column, cuts: tuple[float, ...] = (0.01, 0.05, 0.10)) -> Column:
    """Significance marks by strict comparison: '***' below the first cut, and so on."""
    p = _d(p)
    expr = None
    for i, cut in enumerate(cuts):
        mark = "*" * (len(cuts) - i)
        expr = F.when(p < cut, F.lit(mark)) if expr is None else expr.when(p < cut, F.lit(mark))
    return expr.otherwise(F.lit(""))


def fixed(x: Column, digits: int, signed: bool = False) -> Column:
    """Number as text with ``digits`` places after half-to-even rounding."""
    from ratecraft.functions.periods import round_half_even

    r = round_half_even(_d(x), digits)
    r = F.when(r == 0, F.lit(0.0)).otherwise(r)  # no negative zero
    pattern = ("%+." if signed else "%.") + f"{digits}f"
    return F.format_string(pattern, r)
