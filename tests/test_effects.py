"""Features, effects, refits and bands of the models against dense NumPy fits, on one made-up region."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecraft.functions.stats import fixed
from ratecraft.plans.dimensions import ModelSpec, Regime
from ratecraft.plans.modelling import SpecFits, model_frame_of

SHOCK = Regime(1, None, "shock", "shock", dt.date(2013, 4, 1), dt.date(2013, 12, 31))
TERMS = ("cash_rate", "cash_rate_lag1", "saving_rate_lag1", "shock", "trend")
SPECS = {
    4: ModelSpec(4, "adl", "saving_rate", TERMS, "hac", 4, False, None, 1),
    5: ModelSpec(5, "adl without shock", "saving_rate", TERMS[:3] + TERMS[4:], "hac", 4, False, 1, None),
}


@pytest.fixture(scope="module")
def series():
    rng = np.random.default_rng(8)
    rate, saving = np.round(3 + np.cumsum(rng.normal(0, 0.4, 48)), 4), [5.0]
    for r in rate[1:]:
        saving.append(round(2 + 0.6 * saving[-1] - 0.3 * r + rng.normal(0, 0.3), 2))
    return [dt.date(2008 + k // 4, k % 4 * 3 + 1, 1) for k in range(48)], rate, np.array(saving)


@pytest.fixture(scope="module")
def panel(spark, series):
    rows = [(1, "A", d, float(c), float(s)) for d, c, s in zip(*series)]
    return spark.createDataFrame(rows, "economy_id long, region_code string, date date, cash_rate double, saving_rate double").repartition(3)


@pytest.fixture(scope="module")
def fits(panel):
    return SpecFits(panel, {1: SHOCK}, SPECS)


@pytest.fixture(scope="module")
def dense(series):
    """Dates, design, response and coefficients of both specs."""
    dates, rate, saving = series
    shock = np.array([SHOCK.start_date <= d <= SHOCK.end_date for d in dates], float)[1:]
    x = np.column_stack([np.ones(47), rate[1:], rate[:-1], saving[:-1], shock, np.arange(1, 48)])
    parts = {4: (x, saving[1:]), 5: (np.delete(x, 4, axis=1)[shock == 0], saving[1:][shock == 0])}
    return {k: (x, y, np.linalg.lstsq(x, y, rcond=None)[0]) for k, (x, y) in parts.items()}


def test_lags_differences_and_trend_count_rows(panel, series):
    _, rate, saving = series
    rows = model_frame_of(panel, {1: SHOCK}).orderBy("date").collect()
    assert [r.trend for r in rows] == list(range(48)) and sum(r.regime_1 for r in rows) == 3
    assert (rows[0].cash_rate_lag1, rows[0].d_saving_rate, rows[1].cash_rate_lag2, rows[1].d_cash_rate_lag1) == (None,) * 4
    for k in range(2, 48):
        found = [rows[k][c] for c in ("cash_rate_lag1", "cash_rate_lag2", "saving_rate_lag1", "d_cash_rate", "d_saving_rate", "d_cash_rate_lag1", "d_saving_rate_lag1")]
        np.testing.assert_allclose(found, [rate[k - 1], rate[k - 2], saving[k - 1], rate[k] - rate[k - 1], saving[k] - saving[k - 1], rate[k - 1] - rate[k - 2], saving[k - 1] - saving[k - 2]], atol=1e-12)


def test_numbers_as_text(spark):
    values = spark.createDataFrame([(0.125,), (-0.001,), (-2.5,), (None,)], "v double")
    found = values.select(fixed(F.col("v"), 2).alias("a"), fixed(F.col("v"), 2, signed=True).alias("b")).collect()
    assert [tuple(r) for r in found[:3]] == [("0.12", "+0.12"), ("0.00", "+0.00"), ("-2.50", "-2.50")]
