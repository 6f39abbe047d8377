"""Rolling, pooled and long-run models against dense NumPy fits, on a made-up panel with gaps, short and constant series."""

import datetime as dt
import math

import numpy as np
import pytest

from ratecraft.plans import long_run, rate_effects
from ratecraft.plans.dimensions import ModelSpec, Regime

SHOCK = Regime(1, None, "shock", "shock", dt.date(2010, 4, 1), dt.date(2010, 12, 31))
SPEC = ModelSpec(4, "adl", "saving_rate", ("cash_rate", "cash_rate_lag1", "saving_rate_lag1", "shock", "trend"), "hac", 4, False, None, 1)
day = lambda q: dt.date(q // 4, q % 4 * 3 + 1, 1)


@pytest.fixture(scope="module")
def series():
    rng = np.random.default_rng(6)
    found = {}
    for k, (code, n) in enumerate({"A": 70, "B": 52, "C": 60, "D": 6, "E": 55, "F": 1}.items()):
        rate = np.round(3 + np.cumsum(rng.normal(0, 0.3, n)), 4) if code != "E" else np.full(n, 1.5)
        saving = 4 + 0.8 * rate + rng.normal(0, 0.4, n) if code == "A" else 4 + np.cumsum(rng.normal(0, 0.5, n))
        quarters = np.arange(2005 * 4, 2005 * 4 + n)
        keep = np.ones(n, bool)
        if code == "B":
            keep[[7, 20, 21]] = False
        found[code] = (1 + k // 2, quarters[keep], rate[keep], np.round(saving, 2)[keep])
    return found


@pytest.fixture(scope="module")
def panel(spark, series):
    rows = [(e, code, day(int(q)), "", float(c), float(s), "quarterly") for code, (e, qs, cs, ss) in series.items() for q, c, s in zip(qs, cs, ss)]
    return spark.createDataFrame(rows, "economy_id long, region_code string, date date, quarter string, cash_rate double, saving_rate double, frequency string").repartition(3)


def headline(quarters, rate, saving):
    """Design without intercept and response of the headline model, from the second row on."""
    shock = np.array([SHOCK.start_date <= day(int(q)) <= SHOCK.end_date for q in quarters[1:]], float)
    return np.column_stack([rate[1:], rate[:-1], saving[:-1], shock, np.arange(1, len(rate))]), saving[1:]


def test_every_window_matches_a_dense_fit(panel, series):
    found = {(r.region_code, r.window_end): r for r in rate_effects.rolling_rate_effect_of(panel, {1: SHOCK}, SPEC).collect()}
    wanted = 0
    for code, (_, quarters, rate, saving) in series.items():
        for end in quarters[quarters - quarters[0] >= 39]:
            wanted += 1
            row = found[code, day(int(end))]
            assert row.window_start == day(int(end) - 39)
            x, y = headline(quarters, rate, saving)
            inside = (quarters[1:] > end - 40) & (quarters[1:] <= end)
            x, y = x[inside], y[inside]
            x = np.column_stack([np.ones(len(x)), x[:, np.ptp(x, axis=0) > 0] if code != "E" else x])
            assert row.n == len(x)
            if code == "E":
                assert row.status == "rank_deficient" and row.estimate is None and row.p_value is None
                continue
            b = np.linalg.lstsq(x, y, rcond=None)[0]
            u = x * (y - x @ b)[:, None]
            s = u.T @ u + sum((1 - l / 5) * (u[l:].T @ u[:-l] + u[:-l].T @ u[l:]) for l in range(1, 5))
            inverse = np.linalg.inv(x.T @ x)
            error = math.sqrt((inverse @ s @ inverse)[1, 1])
            assert row.status == "ok"
            np.testing.assert_allclose([row.estimate, row.std_error], [b[1], error], rtol=1e-6)
            np.testing.assert_allclose(row.p_value, math.erfc(abs(b[1] / error) / math.sqrt(2)), rtol=1e-5, atol=1e-12)
    assert wanted == len(found)


def test_pooled_fit_matches_one_dummy_per_region(panel, series):
    used = {code: headline(*v[1:]) for code, v in series.items() if len(v[1]) > 1}
    x, y = (np.concatenate([u[k] for u in used.values()]) for k in (0, 1))
    region = np.concatenate([[code] * len(u[1]) for code, u in used.items()])
    economy = np.array([series[code][0] for code in region])
    dummies = np.column_stack([region == code for code in used]).astype(float)
    b = np.linalg.lstsq(np.column_stack([x, dummies]), y, rcond=None)[0]
    e = y - np.column_stack([x, dummies]) @ b
    x = x - dummies @ np.linalg.lstsq(dummies, x, rcond=None)[0]
    scores = np.array([(x * e[:, None])[economy == k].sum(axis=0) for k in np.unique(economy)])
    inverse = np.linalg.inv(x.T @ x)
    errors = np.sqrt(np.diag(inverse @ scores.T @ scores @ inverse))
    found = {r.term: r for r in rate_effects.pooled_rate_effect_of(panel, SHOCK).collect()}
    assert set(found) == set(rate_effects.POOLED_TERMS)
    for k, term in enumerate(rate_effects.POOLED_TERMS):
        r = found[term]
        assert (r.n, r.regions, r.economies, r.status) == (len(y), len(used), len(set(economy)), "ok")
        np.testing.assert_allclose([r.estimate, r.std_error, r.ci_high], [b[k], errors[k], b[k] + 1.959963984540054 * errors[k]], rtol=1e-6)


def test_single_economy_gives_only_estimates(panel):
    found = rate_effects.pooled_rate_effect_of(panel.where("region_code = 'A'"), SHOCK).collect()
    assert all(r.status == "ok" and r.estimate is not None and r.std_error is None and r.p_value is None for r in found)
    short = rate_effects.pooled_rate_effect_of(panel.where("region_code in ('D', 'F')"), SHOCK).collect()
    assert {(r.status, r.estimate, r.n, r.regions) for r in short} == {("too_few_rows", None, 5, 1)}


def dense_residual_root(rate, saving):
    x = np.column_stack([np.ones(len(rate)), rate])
    u = saving - x @ np.linalg.lstsq(x, saving, rcond=None)[0]
    d = np.diff(u)

    def fit(lags, first):
        rows = range(first, len(d))
        x = np.array([[u[t], *(d[t - k] for k in range(1, lags + 1))] for t in rows])
        b = np.linalg.lstsq(x, d[first:], rcond=None)[0]
        ssr = ((d[first:] - x @ b) ** 2).sum()
        return ssr, len(x), b[0] / math.sqrt(np.linalg.inv(x.T @ x)[0, 0] * ssr / (len(x) - lags - 1))

    aic = [2 * (p + 1) + n * (math.log(2 * math.pi * s / n) + 1) for p in range(9) for s, n, _ in [fit(p, 8)]]
    lags = int(np.argmin(aic))
    return lags, *fit(lags, lags)[1:]


def test_residual_root_matches_dense_fits_and_tells_a_shared_path(panel, series):
    found = {r.region_code: r for r in long_run.cointegration_test_of(panel).collect()}
    assert set(found) == set(series)
    for code in "ABC":
        lags, n, statistic = dense_residual_root(*series[code][2:])
        r = found[code]
        assert (r.used_lag, r.nobs) == (lags, n)
        np.testing.assert_allclose(r.statistic, statistic, rtol=1e-6)
        assert r.cointegrated == (statistic < r.crit_5pct)
    assert found["A"].cointegrated and not found["C"].cointegrated
    assert all(found[code][1:] == (None,) * 5 for code in "DEF")


def test_bounds_match_dense_fits_in_any_unit(spark, panel, series):
    found = {r.region_code: r for r in long_run.bounds_test_of(panel, SHOCK).collect()}
    scaled = {r.region_code: r for r in long_run.bounds_test_of(panel.selectExpr("economy_id", "region_code", "date", "cash_rate / 1e6 as cash_rate", "saving_rate * 50 + 7 as saving_rate"), SHOCK).collect()}
    assert set(found) == set(series)
    for code, (_, quarters, rate, saving) in series.items():
        r, n = found[code], len(rate) - 1
        assert r.n == n
        if code in "DEF":
            assert (r.f_stat, r.verdict) == (None, None)
            continue
        x, _ = headline(quarters, rate, saving)
        full = np.column_stack([np.ones(n), np.diff(rate), x[:, 3:], saving[:-1], rate[:-1]])
        ssr = [((np.diff(saving) - m @ np.linalg.lstsq(m, np.diff(saving), rcond=None)[0]) ** 2).sum() for m in (full, full[:, :-2])]
        f = (ssr[1] - ssr[0]) / 2 / (ssr[0] / (n - 6))
        np.testing.assert_allclose([r.f_stat, scaled[code].f_stat], f, rtol=1e-6)
        assert r.verdict == ("relation" if f > 7.30 else "none" if f < 6.56 else "inconclusive")
