import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratecraft.operators.regression import coefficient_rows, fit_linear, solve_many, whole_keys

K = 2


def frame(spark, groups):
    """groups: key -> (cov_type, hac_lags, k, rows of (t, y, x0, x1))."""
    rows = []
    for key, (cov, lags, k, obs) in groups.items():
        for t, y, *xs in obs:
            xs = list(xs) + [0.0] * (K - len(xs))
            rows.append((key, t, float(y), float(xs[0]), float(xs[1]), k, cov, lags))
    return spark.createDataFrame(rows, "key string, t int, y double, x0 double, x1 double, k int, cov_type string, hac_lags int")


def fit(spark, groups, max_lags=4):
    res = fit_linear(frame(spark, groups), ["key"], "t", K, max_lags=max_lags)
    summary = {r["key"]: r for r in res.summary.collect()}
    return res, summary


EXACT = [(i + 1, y, float(i + 1)) for i, y in enumerate([2, 4, 5, 4, 5])]


def test_small_exact_case_hac_and_hc3(spark):
    res, s = fit(spark, {"hac": ("hac", 1, 1, EXACT), "hc3": ("hc3", None, 1, EXACT)}, max_lags=1)
    h, c = s["hac"], s["hc3"]
    assert h["status"] == "ok" and h["n"] == 5
    assert h["est"][0] == pytest.approx(2.2) and h["est"][1] == pytest.approx(0.6)
    assert h["r2"] == pytest.approx(0.6) and h["adj_r2"] == pytest.approx(0.466667, abs=1e-6)
    assert h["se"][1] == pytest.approx(0.164924, abs=1e-6)
    assert c["se"][1] == pytest.approx(0.429760, abs=1e-6)
    assert h["dw"] == pytest.approx(2.016667, abs=1e-6)
    assert h["lb_q"][0] == pytest.approx(0.196875, abs=1e-9)
    assert h["bp_stat"] == pytest.approx(1.388889, abs=1e-6)
    resid = [r["resid"] for r in res.rows.where(F.col("key") == "hac").orderBy("t").collect()]
    assert resid == pytest.approx([-0.8, 0.6, 1.0, -0.6, -0.2])


def test_degenerate_keys_do_not_disturb_a_healthy_key(spark):
    rng = np.random.default_rng(7)
    healthy = [(t, 1 + 0.5 * x + rng.normal(), x) for t, x in enumerate(rng.normal(size=30))]
    groups = {
        "healthy": ("hac", 4, 1, healthy),
        "constant_x": ("hac", 4, 1, [(t, t * 0.3, 2.0) for t in range(10)]),
        "zero_dummy": ("hac", 4, 2, [(t, float(t % 3), float(t), 0.0) for t in range(10)]),
        "duplicated": ("hac", 4, 2, [(t, float(t % 4), float(t), float(t)) for t in range(10)]),
        "too_few": ("hac", 4, 2, [(t, float(t), float(t * t), float(t % 2)) for t in range(3)]),
        "leverage_one": ("hc3", None, 2, [(t, float(t % 3) + t, float(t), 1.0 if t == 5 else 0.0) for t in range(10)]),
    }
    _, s = fit(spark, groups)
    _, alone = fit(spark, {"healthy": groups["healthy"]})
    assert s["healthy"]["est"] == pytest.approx(alone["healthy"]["est"])
    assert s["healthy"]["se"] == pytest.approx(alone["healthy"]["se"])
    assert s["constant_x"]["status"] == "rank_deficient"
    assert s["zero_dummy"]["status"] == "rank_deficient"
    assert s["duplicated"]["status"] == "rank_deficient"
    assert s["too_few"]["status"] == "too_few_rows"
    assert s["leverage_one"]["status"] == "ok"
    assert s["leverage_one"]["se"] is None
    for key in ("constant_x", "zero_dummy", "duplicated", "too_few"):
        assert s[key]["est"] is None


def dense(y, X, cov, L):
    B = np.linalg.inv(X.T @ X)
    b = B @ X.T @ y
    e = y - X @ b
    if cov == "hac":
        u = X * e[:, None]
        S = u.T @ u
        for lag in range(1, L + 1):
            G = u[lag:].T @ u[:-lag]
            S += (1 - lag / (L + 1)) * (G + G.T)
    else:
        h = np.einsum("ij,jk,ik->i", X, B, X)
        S = (X * (e**2 / (1 - h) ** 2)[:, None]).T @ X
    return b, np.sqrt(np.diag(B @ S @ B)), e


@pytest.mark.parametrize("cov,lags", [("hac", 4), ("hac", 2), ("hc3", None)])
def test_matches_dense_numpy_for_many_keys(spark, cov, lags):
    rng = np.random.default_rng(11)
    groups, truth = {}, {}
    for g in range(6):
        n = 20 + 7 * g
        x0, x1 = rng.normal(size=n) * (g + 1), rng.normal(size=n) + 50  # large mean tests the centring
        y = 3 - 2 * x0 + 0.5 * x1 + rng.standard_t(4, size=n)
        order = rng.permutation(n)  # rows arrive in no particular order
        groups[f"g{g}"] = (cov, lags, 2, [(int(t), y[t], x0[t], x1[t]) for t in order])
        X = np.column_stack([np.ones(n), x0, x1])
        truth[f"g{g}"] = dense(y, X, cov, lags or 0)
    res, s = fit(spark, groups)
    for key, (b, se, e) in truth.items():
        assert s[key]["est"] == pytest.approx(b, rel=1e-9, abs=1e-9)
        assert s[key]["se"] == pytest.approx(se, rel=1e-8)
        assert s[key]["dw"] == pytest.approx(np.sum(np.diff(e) ** 2) / np.sum(e**2), rel=1e-9)


def test_coefficient_rows_inference(spark):
    res, _ = fit(spark, {"hac": ("hac", 1, 1, EXACT)}, max_lags=1)
    named = res.summary.withColumn("names", F.array(F.lit("const"), F.lit("x")))
    rows = {r["term"]: r for r in coefficient_rows(named, ["key"], "names").collect()}
    x = rows["x"]
    assert x["z"] == pytest.approx(0.6 / 0.164924, rel=1e-5)
    assert x["ci_low"] == pytest.approx(0.6 - 1.959964 * x["std_error"])
    assert 0 < x["p_value"] < 0.001


def test_exact_line_has_no_residual_tests(spark):
    _, s = fit(spark, {"line": ("hac", 1, 1, [(t, 0.1 + 0.7 * t, float(t)) for t in range(12)])}, max_lags=1)
    assert s["line"]["skew"] is None and s["line"]["omnibus"] is None and s["line"]["bp_stat"] is None


def test_tests_do_not_depend_on_the_unit(spark):
    small = [(t, y * 1e-9, x) for t, y, x in EXACT]
    _, s = fit(spark, {"one": ("hac", 1, 1, EXACT), "small": ("hac", 1, 1, small)}, max_lags=1)
    assert s["small"]["bp_stat"] == pytest.approx(s["one"]["bp_stat"])


def test_many_keys_are_solved_together():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(4, 30, 2))
    x[2, :, 1] = 2 * x[2, :, 0]
    y = 1.0 + x @ np.array([2.0, -1.0])
    mean, centred = x.mean(axis=1), x - x.mean(axis=1, keepdims=True)
    response = y - y.mean(axis=1, keepdims=True)
    moments = np.einsum("ita,itb->iab", centred, centred) / 30, np.einsum("ita,it->ia", centred, response) / 30
    found = solve_many(np.array([30, 30, 30, 2]), np.array([2, 0, 2, 2]), mean, *moments, response.var(axis=1), y.mean(axis=1))
    assert found["status"].tolist() == ["ok", "ok", "rank_deficient", "too_few_rows"]
    assert np.allclose(found["beta"][0], [2.0, -1.0]) and np.isclose(found["intercept"][0], 1.0)
    assert np.isclose(found["intercept"][1], y[1].mean()) and np.isnan(found["intercept"][2:]).all()


def test_batches_are_cut_only_between_keys():
    table = pa.table({"key": ["a", "a", "a", "b", "c", "c", None], "t": range(7)})
    for size in range(1, 8):
        parts = list(whole_keys(iter(table.to_batches(max_chunksize=size)), ["key"]))
        assert pa.concat_tables(parts) == table
        ends = [part["key"].to_pylist() for part in parts]
        assert all(left[-1] != right[0] for left, right in zip(ends, ends[1:]))
