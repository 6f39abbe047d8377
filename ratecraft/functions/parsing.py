"""Column expressions that turn feed and release text into typed values.

Every parser is strict: text that does not match the documented form becomes
NULL instead of raising, so one malformed line never stops a job (ANSI mode is
on by default in Spark 4, where a plain cast would throw).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of a feed date, checked before parsing.
DAY_MONTH_NAME_YEAR = r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}$"  # 07-Jun-1995, any case
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"  # 1995-06-07
DAY_MONTH_YEAR_SLASHED = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"  # 7/6/1995, day first

# A rate in a feed: optional minus sign, digits, optional decimal part.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"

# An amount in a release once separators are removed. Markers of a missing amount, such as ".." and "n.a.", do not match.
AMOUNT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

MONTH_NAME_YEAR = r"^[A-Za-z]{3}-[0-9]{4}$"  # Mar-2000
YEAR_QUARTER = r"^[0-9]{4}[Qq][1-4]$"  # 2000Q1

MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def strip_text(c: Column | str) -> Column:
    """Trim leading and trailing white space (spaces, tabs, line breaks)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(" \t\n\x0b\f\r"))


def _month_number(name: Column) -> Column:
    """The number of a month given by its first three letters in any case, else NULL."""
    return F.try_element_at(F.create_map(*[F.lit(x) for k, m in enumerate(MONTHS, 1) for x in (m, f"{k:02d}")]), F.lower(name))


def _date_of(year: Column, month: Column, day: Column) -> Column:
    """The date of three texts. A cast reads a date far faster than a pattern does, and lines come in millions."""
    return F.concat(year, F.lit("-"), month, F.lit("-"), day).try_cast("date")


def parse_feed_date(c: Column | str) -> Column:
    """Parse a feed date written dd-MMM-yyyy, yyyy-MM-dd or d/M/yyyy; else NULL.

    Impossible calendar dates such as 31-Feb-2020 also give NULL.
    """
    t = strip_text(c)
    return F.coalesce(
        F.when(t.rlike(DAY_MONTH_NAME_YEAR), _date_of(F.substring(t, 8, 4), _month_number(F.substring(t, 4, 3)), F.substring(t, 1, 2))),
        F.when(t.rlike(ISO_DATE), t.try_cast("date")),
        F.when(t.rlike(DAY_MONTH_YEAR_SLASHED), _date_of(F.split_part(t, F.lit("/"), F.lit(3)), F.split_part(t, F.lit("/"), F.lit(2)), F.split_part(t, F.lit("/"), F.lit(1)))),
    )


def parse_plain_decimal(c: Column | str) -> Column:
    """Parse '-1.25' style numbers; words, ranges, 'n/a' and blanks give NULL."""
    t = strip_text(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def parse_amount(c: Column | str) -> Column:
    """Parse a release amount: thousands commas removed, missing markers NULL."""
    t = F.regexp_replace(strip_text(c), ",", "")
    return F.when(t.rlike(AMOUNT), t.try_cast("double"))


def parse_period_quarter(c: Column | str) -> Column:
    """First day of the quarter named by a release period text, else NULL.

    MMM-yyyy names the quarter holding that month, yyyy-MM-dd the quarter
    holding that day, and yyyyQn that quarter.
    """
    t = strip_text(c)
    month_year = _date_of(F.substring(t, 5, 4), _month_number(F.substring(t, 1, 3)), F.lit("01"))
    iso = t.try_cast("date")
    year_q = F.make_date(
        F.substring(t, 1, 4).cast("int"),
        (F.substring(t, 6, 1).cast("int") - 1) * 3 + 1,
        F.lit(1),
    )
    day = F.coalesce(
        F.when(t.rlike(MONTH_NAME_YEAR), month_year),
        F.when(t.rlike(ISO_DATE), iso),
        F.when(t.rlike(YEAR_QUARTER), year_q),
    )
    return F.trunc(day, "quarter")
