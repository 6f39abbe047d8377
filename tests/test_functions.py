import math

import pytest
from pyspark.sql import functions as F

from ratecraft.functions.parsing import parse_amount, parse_feed_date, parse_period_quarter, parse_plain_decimal
from ratecraft.functions.periods import quarter_label, round_half_even
from ratecraft.functions.stats import chi2_sf, correlation_p, f_sf, normal_two_sided_p, stars, t_two_sided_p


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).collect()[0]["out"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("07-Jun-1995", "1995-06-07"),
        ("  07-JUN-1995 ", "1995-06-07"),
        ("1997-04-27", "1997-04-27"),
        ("7/10/1998", "1998-10-07"),
        ("16/4/2007", "2007-04-16"),
        ("31-Feb-2020", None),
        ("Publication date", None),
        ("", None),
        (None, None),
        ("6.50 to 7.00", None),
    ],
)
def test_parse_feed_date(spark, text, expected):
    got = one(spark, parse_feed_date("v"), text)
    assert (None if got is None else got.isoformat()) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("13.35", 13.35), (" 5.25 ", 5.25), ("-0.10", -0.1), ("7", 7.0), ("n/a", None), ("TBA", None),
     ("5.30 to 5.80", None), ("NaN", None), ("1d", None), ("+0.25", None), (None, None)],
)
def test_parse_plain_decimal(spark, text, expected):
    assert one(spark, parse_plain_decimal("v"), text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("12,345.6", 12345.6), (" 51171.9 ", 51171.9), ("..", None), ("n.a.", None), ("", None), (None, None), ("0", 0.0)],
)
def test_parse_amount(spark, text, expected):
    assert one(spark, parse_amount("v"), text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("Mar-2000", "2000-01-01"), ("Jun-2001", "2001-04-01"), ("2000-04-01", "2000-04-01"),
     ("2001-06-30", "2001-04-01"), ("2003Q4", "2003-10-01"), ("2003Q5", None), ("junk", None)],
)
def test_parse_period_quarter(spark, text, expected):
    got = one(spark, parse_period_quarter("v"), text)
    assert (None if got is None else got.isoformat()) == expected


def test_round_half_even_matches_numpy(spark):
    import numpy as np

    vals = [1.015, 2.5, 0.125, -1.005, 2.675, 5.324175824]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r["o"] for r in df.select(round_half_even("v", 2).alias("o")).collect()]
    assert got == [float(np.round(v, 2)) for v in vals]


def test_quarter_label(spark):
    import datetime

    assert one(spark, quarter_label(F.col("v")), datetime.date(2000, 2, 1), "v date") == "2000Q1"


def test_distribution_tails(spark):
    row = spark.range(1).select(
        normal_two_sided_p(F.lit(1.959964)).alias("z"),
        chi2_sf(F.lit(2.661), F.lit(4)).alias("c4"),
        chi2_sf(F.lit(3.0), F.lit(2)).alias("c2"),
        t_two_sided_p(F.lit(2.0), F.lit(10)).alias("t"),
        f_sf(F.lit(3.0), F.lit(2), F.lit(20)).alias("f"),
        correlation_p(F.lit(1.0), F.lit(10)).alias("r1"),
    ).collect()[0]
    assert row["z"] == pytest.approx(0.05, abs=1e-6)
    assert row["c4"] == pytest.approx(0.6161, abs=1e-4)
    assert row["c2"] == pytest.approx(math.exp(-1.5), rel=1e-12)
    assert row["t"] == pytest.approx(0.073388, abs=1e-5)
    assert row["f"] == pytest.approx(1.3 ** -10, rel=1e-9)  # F(2, d) tail is (1 + 2f/d)^(-d/2)
    assert row["r1"] == 0.0


def test_stars(spark):
    df = spark.createDataFrame([(0.005,), (0.01,), (0.049,), (0.099,), (0.5,)], "p double")
    assert [r["s"] for r in df.select(stars(F.col("p")).alias("s")).collect()] == ["***", "**", "**", "*", ""]


def test_dates_are_read_by_casts_instead_of_patterns(spark):
    # Patterns took a third longer; the odd spellings must still give what they gave.
    lines = spark.createDataFrame([("mAy-2000", "29-Feb-2021"), ("anf-2000", "1/13/2020"), ("2000q3", "01-Sep-2020")], "period string, day string")
    read = lines.select(parse_period_quarter("period").cast("string").alias("p"), parse_feed_date("day").cast("string").alias("d"))
    assert [tuple(r) for r in read.collect()] == [("2000-04-01", None), (None, None), ("2000-07-01", "2020-09-01")]
    assert "gettimestamp" not in read._jdf.queryExecution().optimizedPlan().toString().lower()
