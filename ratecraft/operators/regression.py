"""Least squares for every key at once, with Newey-West (HAC) or HC3 errors.

Spark deals the observations out by key and puts each key's in order. A task
then goes through them once, many keys at a time:

1. Moments: counts, means and centred (co)variances per key.
2. Solve: coefficients, the inverse moment matrix and a rank check.
3. Residuals: centred scores, Newey-West lag sums, HC3 leverages and the inputs
   of the residual tests.
4. Finalise: V = B S B, standard errors, fit and test statistics.

A task holds a few thousand observations at a time, or those of one key if it has
more. `key_moments` and `solve_key_moments` do the first two steps alone, with a
grouped aggregate that never brings a key's observations together.

Model metadata travels in columns (``k`` active regressors, ``cov_type``,
``hac_lags``), so many specifications stacked as extra key values are fitted
in the same passes. Regressor columns past ``k`` are ignored (fill them with 0).

Definitions: Newey-West with Bartlett weights 1 - l/(L+1) and no small-sample
factor; HC3 with leverage h = x'(X'X)^-1 x and weights e^2/(1-h)^2; errors and
tests use the normal law for robust errors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.functions.stats import Z_975, chi2_sf, f_sf, normal_two_sided_p
from ratecraft.session import materialize

EXACT_FIT = 1e-20  # residuals this small beside the response, in squares, are rounding noise
LB_MAX_LAG = 8
RANK_RCOND = 1e-12
ROWS_PER_TASK = 500_000  # observations that one task puts in order


# ------------------------------------------------------------ numeric kernels


def _rank_ok(cov: np.ndarray, means: np.ndarray) -> tuple[bool, np.ndarray]:
    """Full rank of [1, X] given centred covariance; also returns the scale D."""
    d = np.diag(cov).copy()
    # Relative to the mean, so that the unit of a column does not matter.
    if np.any(~np.isfinite(d)) or np.any(d <= 1e-14 * means * means):
        return False, d
    sd = np.sqrt(d)
    corr = cov / np.outer(sd, sd)
    eig = np.linalg.eigvalsh(corr)
    return bool(eig.min() > RANK_RCOND * max(eig.max(), 1.0)), sd


def solve_many(n: np.ndarray, k: np.ndarray, mx: np.ndarray, cxx: np.ndarray, cxy: np.ndarray, vy: np.ndarray, my: np.ndarray) -> dict[str, np.ndarray]:
    """Coefficients and inverse moments of many keys' regressions with an intercept, a row per key. Missing numbers are NaN."""
    rows, K = mx.shape
    missing = np.full(rows, np.nan)
    out = {"status": np.where(n <= k + 1, "too_few_rows", "ok").astype(object), "beta": np.zeros((rows, K)), "intercept": missing.copy(),
           "binv": np.zeros((rows, K, K)), "ssr_m": missing.copy(), "cond": missing.copy()}
    none = np.flatnonzero((n > k + 1) & (k == 0))
    out["intercept"][none], out["ssr_m"][none], out["cond"][none] = my[none], np.maximum(n * vy, 0.0)[none], 1.0
    for size in np.unique(k[(n > k + 1) & (k > 0)]):
        at = np.flatnonzero((n > k + 1) & (k == size))
        S, m, c = cxx[at, :size, :size], mx[at, :size], cxy[at, :size]
        d = np.einsum("iaa->ia", S)
        # Relative to the mean, so that the unit of a column does not matter.
        varies = ~(~np.isfinite(d) | (d <= 1e-14 * m * m)).any(axis=1)
        out["status"][at[~varies]] = "rank_deficient"
        at, S, m, c, sd = at[varies], S[varies], m[varies], c[varies], np.sqrt(d[varies])
        scale = sd[:, :, None] * sd[:, None, :]
        eig = np.linalg.eigvalsh(S / scale)
        full = eig[:, 0] > RANK_RCOND * np.maximum(eig[:, -1], 1.0)
        out["status"][at[~full]] = "rank_deficient"
        at, S, m, c, scale = at[full], S[full], m[full], c[full], scale[full]
        inverse = np.linalg.inv(S / scale) / scale
        slopes = np.einsum("iab,ib->ia", inverse, c)
        raw = np.empty((len(at), size + 1, size + 1))
        raw[:, 0, 0], raw[:, 0, 1:], raw[:, 1:, 0], raw[:, 1:, 1:] = 1.0, m, m, S + m[:, :, None] * m[:, None, :]
        ev = np.linalg.eigvalsh(n[at, None, None] * raw)
        out["beta"][at, :size] = slopes
        out["binv"][at, :size, :size] = inverse / n[at, None, None]
        out["intercept"][at] = my[at] - (m * slopes).sum(axis=1)
        out["ssr_m"][at] = np.maximum(n[at] * (vy[at] - (c * slopes).sum(axis=1)), 0.0)
        positive = ev[:, 0] > 0
        out["cond"][at[positive]] = np.sqrt(ev[positive, -1] / ev[positive, 0])
    return out


def series_moments(x: np.ndarray, y: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """Counts, means and centred moments of many series that lie one after another, each from its `first` row, as `solve_many` takes them.

    `x` has a row per regressor.
    """
    n = np.diff(np.r_[first, len(y)])
    spread = lambda v: np.repeat(v, n, axis=-1)
    # Sums run over differences from the first value, so that a constant has no variance at all.
    mean = lambda v: v[..., first] + np.add.reduceat(v - spread(v[..., first]), first, axis=-1) / n
    mx, my = mean(x), mean(y)
    centred, response = x - spread(mx), y - spread(my)
    cxx = np.empty((len(n), len(x), len(x)))
    for a in range(len(x)):
        for b in range(a, len(x)):
            cxx[:, a, b] = cxx[:, b, a] = np.add.reduceat(centred[a] * centred[b], first) / n
    cxy = np.add.reduceat(centred * response, first, axis=-1) / n
    # The intercept rests on the plain mean: residuals of a constant response then show its rounding, and errors are not exactly 0.
    plain = np.bincount(np.repeat(np.arange(len(n)), n), y) / n
    return {"n": n, "mx": mx.T, "cxx": cxx, "cxy": cxy.T, "vy": np.add.reduceat(response * response, first) / n, "my": plain}


def residual_sums(x: np.ndarray, y: np.ndarray, first: np.ndarray, mx: np.ndarray, my: np.ndarray, beta: np.ndarray, binv: np.ndarray, hac_lags: np.ndarray, hc3: bool) -> dict[str, np.ndarray]:
    """What errors and residual tests need of many solved series, summed per series. `hac_lags` is 0 where no lags count."""
    n = np.diff(np.r_[first, len(y)])
    owner = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(y)) - first[owner]
    total = lambda v: np.add.reduceat(v, first, axis=-1)

    def lagged(v: np.ndarray, lag: int) -> np.ndarray:
        out = np.zeros_like(v)
        out[..., lag:] = v[..., : max(v.shape[-1] - lag, 0)]
        return np.where(place >= lag, out, 0.0)

    def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.stack([total(one * right) for one in left], axis=0).transpose(2, 0, 1)

    centred = x - mx.T[:, owner]
    e = y - my[owner] - (beta.T[:, owner] * centred).sum(axis=0)
    terms = np.vstack([np.ones(len(y)), centred])
    scores = terms * e
    partner = 0.5 * scores
    for lag in range(1, int(hac_lags.max(initial=0)) + 1):
        weight = np.where(hac_lags >= lag, 1.0 - lag / (hac_lags + 1.0), 0.0)
        partner += weight[owner] * lagged(scores, lag)
    half = products(scores, partner)
    squares = e * e
    ssr, sum_e = total(squares), total(e)
    mean_e = sum_e / n
    off = e - mean_e[owner]
    m2, m3, m4 = (total(off**power) for power in (2, 3, 4))
    spread = squares - (ssr / n)[owner]
    shaped = np.where(m2 > 0, m2, np.nan)
    before = [lagged(e, j) for j in range(1, LB_MAX_LAG + 1)]
    out = {
        "ssr": ssr, "sum_e": sum_e, "dw_num": total(np.where(place >= 1, e - before[0], 0.0) ** 2),
        "var_e2": total(spread * spread) / n, "cov_xe2": (total(centred * spread) / n).T,
        "skew_e": np.sqrt(n) * m3 / shaped**1.5, "kurt_e": n * m4 / shaped**2 - 3.0,
        "lb_xy": np.stack([total(e * b) for b in before], axis=1), "lb_y": np.stack([total(b) for b in before], axis=1),
        "lb_x": np.stack([total(np.where(place >= j, e, 0.0)) for j in range(1, LB_MAX_LAG + 1)], axis=1),
        "hac_s": half + half.transpose(0, 2, 1),
    }
    if hc3:
        leverage = 1.0 / n[owner]
        for a, one in enumerate(centred):
            leverage = leverage + one * (binv[:, a].T[:, owner] * centred).sum(axis=0)
        left = (1.0 - leverage) ** 2
        out["hc3_m"] = products(terms * np.divide(squares, left, out=np.zeros_like(left), where=left > 0), terms)
        out["max_h"] = np.maximum.reduceat(leverage, first)
    return out


def full_rank_inverse(products: np.ndarray) -> np.ndarray | None:
    """The inverse of a matrix of summed products, or None where its columns are linearly dependent."""
    ok, scale = _rank_ok(products, np.zeros(len(products)))
    return np.linalg.inv(products / np.outer(scale, scale)) / np.outer(scale, scale) if ok else None


def robust_slopes(x: np.ndarray, y: np.ndarray, hac_lags: int) -> tuple[str, np.ndarray | None, np.ndarray | None]:
    """Status, slopes and Newey-West errors of y on the columns of x and an intercept, for one short series in order."""
    n, k = x.shape
    if n <= k + 1:
        return "too_few_rows", None, None
    mean = x.mean(axis=0)
    centred, response = x - mean, y - y.mean()
    one = lambda value: np.asarray(value)[None]
    solved = solve_many(one(n), one(k), one(mean), one(centred.T @ centred / n), one(centred.T @ response / n), one(response @ response / n), one(y.mean()))
    if solved["status"][0] != "ok":
        return solved["status"][0], None, None
    slopes, inverse = solved["beta"][0], solved["binv"][0]
    scores = centred * (response - centred @ slopes)[:, None]
    total = scores.T @ scores
    for lag in range(1, min(hac_lags, n - 1) + 1):
        crossed = scores[lag:].T @ scores[:-lag]
        total += (1 - lag / (hac_lags + 1)) * (crossed + crossed.T)
    return "ok", slopes, np.sqrt(np.maximum(np.diag(inverse @ total @ inverse), 0))


def _omnibus(n: np.ndarray, g1: np.ndarray, b2: np.ndarray) -> np.ndarray:
    """D'Agostino-Pearson K^2 from population skewness g1 and kurtosis b2 (not excess); NaN under eight rows."""
    n = np.where(n < 8, np.nan, n)
    y = g1 * np.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2.0) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + np.sqrt(2 * (beta2 - 1))
    delta = 1 / np.sqrt(0.5 * np.log(w2))
    alpha = np.sqrt(2.0 / (w2 - 1))
    y = np.where(y == 0, 1.0, y)
    zs = delta * np.log(y / alpha + np.sqrt((y / alpha) ** 2 + 1))
    e = 3.0 * (n - 1) / (n + 1)
    varb2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1.0) * (n + 3) * (n + 5))
    x = (b2 - e) / np.sqrt(varb2)
    sb1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * np.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sb1 * (2.0 / sb1 + np.sqrt(1 + 4.0 / (sb1**2)))
    term1 = 1 - 2 / (9.0 * a)
    denom = 1 + x * np.sqrt(2 / (a - 4.0))
    denom = np.where(denom == 0, np.nan, denom)
    term2 = np.sign(denom) * ((1 - 2.0 / a) / abs(denom)) ** (1 / 3.0)
    zk = (term1 - term2) / np.sqrt(2 / (9.0 * a))
    return zs * zs + zk * zk


def _wald(v: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """b' V^-1 b / k for many keys with k slopes each; NaN where V has no full rank."""
    out = np.full(len(v), np.nan)
    d = np.einsum("iaa->ia", v)
    at = np.flatnonzero((np.isfinite(d) & (d > 0)).all(axis=1))
    sd = np.sqrt(d[at])
    eig = np.linalg.eigvalsh(v[at] / (sd[:, :, None] * sd[:, None, :]))
    at = at[eig[:, 0] > RANK_RCOND * np.maximum(eig[:, -1], 1.0)]
    out[at] = (beta[at] * np.linalg.solve(v[at], beta[at][:, :, None])[:, :, 0]).sum(axis=1) / beta.shape[1]
    return out


def fit_tests(n: np.ndarray, k: np.ndarray, cov_type: np.ndarray, found: dict[str, np.ndarray], sums: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Errors, fit statistics and residual tests of many solved keys, from `solve_many` and `residual_sums`; NaN where undefined."""
    binv, beta, ssr = found["binv"], found["beta"], sums["ssr"]
    K = beta.shape[1]
    mean_e = sums["sum_e"] / n
    css = ssr - n * mean_e * mean_e
    out = {"ssr": ssr, "tss": found["vy"] * n, "dw": np.where(ssr > 0, sums["dw_num"] / ssr, np.nan), "resid_std": np.sqrt(np.maximum(css, 0.0) / (n - 1))}
    # Covariance of the centred model, then of the model with its intercept.
    bc = np.zeros((len(n), K + 1, K + 1))
    bc[:, 0, 0], bc[:, 1:, 1:] = 1.0 / n, binv
    v = bc * np.where(n > k + 1, ssr / (n - k - 1), np.nan)[:, None, None]
    for kind, name in (("hac", "hac_s"), ("hc3", "hc3_m")):
        at = cov_type == kind
        if at.any():
            v[at] = bc[at] @ sums[name][at] @ bc[at] if name in sums else np.nan
    if "max_h" in sums:
        v[(cov_type == "hc3") & ~(sums["max_h"] < 1.0 - 1e-10)] = np.nan
    shift = np.tile(np.eye(K + 1), (len(n), 1, 1))
    shift[:, 0, 1:] = np.where(np.arange(K) < k[:, None], -found["mx"], 0.0)
    v = shift @ v @ shift.transpose(0, 2, 1)
    out["se"] = np.sqrt(np.einsum("iaa->ia", v))
    out["f_stat"] = np.full(len(n), np.nan)
    for size in np.unique(k[k > 0]):
        at = np.flatnonzero(k == size)
        out["f_stat"][at] = _wald(v[at, 1 : size + 1, 1 : size + 1], beta[at, :size])
    # Breusch-Pagan (studentized): n R^2 of e^2 on the regressors.
    varies = css > EXACT_FIT * out["tss"]
    c, ve2 = np.where(np.arange(K) < k[:, None], sums["cov_xe2"], 0.0), sums["var_e2"]
    bp = n * n * np.einsum("ia,iab,ib->i", c, binv, c) / ve2
    out["bp_stat"] = np.where((k > 0) & varies & (ve2 > 1e-14 * (ssr / n) ** 2), bp, np.nan)
    # Residual shape and autocorrelation.
    shaped = varies & np.isfinite(sums["skew_e"])
    out["skew"], out["kurt"] = np.where(shaped, sums["skew_e"], np.nan), np.where(shaped, sums["kurt_e"] + 3.0, np.nan)
    out["omnibus"] = _omnibus(n.astype(float), out["skew"], out["kurt"])
    lag, rows, mean = np.arange(1, LB_MAX_LAG + 1), n[:, None], mean_e[:, None]
    r = (sums["lb_xy"] - mean * (sums["lb_x"] + sums["lb_y"]) + (rows - lag) * mean * mean) / css[:, None]
    q = rows * (rows + 2) * np.cumsum(np.where(lag < rows, r * r / (rows - lag), 0.0), axis=1)
    out["lb_q"] = np.where(shaped[:, None] & (lag < rows), q, np.nan)
    return out


# ------------------------------------------------------------------ the engine


@dataclass
class LinearFit:
    """Lazy results of a keyed regression.

    ``summary`` has one row per key: status, n, k, est (intercept first),
    se, and fit and test statistics. ``rows`` has the sample rows with
    ``fitted`` and ``resid`` (ok keys only).
    """

    summary: DataFrame
    rows: DataFrame
    keys: list[str]


def in_key_order(data: DataFrame, keys: Sequence[str], order: str, rows: int | None = None) -> DataFrame:
    """Deal rows out by key, to more tasks the more `rows` there are (counted if not given), each key's in order."""
    rows = data.count() if rows is None else rows
    return data.repartition(1 + rows // ROWS_PER_TASK, *keys).sortWithinPartitions(*keys, order)


def first_rows(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Where each key begins, in rows that come key by key."""
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for key in keys:
        code = table[key].combine_chunks().dictionary_encode("encode").indices.to_numpy(zero_copy_only=False)
        new[1:] |= code[1:] != code[:-1]
    return np.flatnonzero(new)


def whole_keys(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """The same rows, cut only between keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [held[-1].slice(held[-1].num_rows - 1)] if held else []
        begins = first_rows(pa.Table.from_batches([*last, batch]), keys)[1:] - len(last)
        if len(begins):
            yield pa.Table.from_batches([*held, batch.slice(0, begins[-1])] if begins[-1] else held)
            held, batch = [], batch.slice(begins[-1])
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _lists(values: np.ndarray, sizes: np.ndarray | None = None) -> pa.Array:
    """A list per row, of its first `sizes` values if given; NaN becomes null, and a row without any value a null list."""
    inside = np.ones(values.shape, bool) if sizes is None else np.arange(values.shape[1]) < sizes[:, None]
    offsets = np.r_[0, np.cumsum(inside.sum(axis=1))].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[inside], from_pandas=True), mask=pa.array(np.isnan(values).all(axis=1)))


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


def key_moments(data: DataFrame, keys: Sequence[str], K: int) -> DataFrame:
    """Pass 1: one row per key with n, k, cov_type, hac_lags, my, vy and the moment arrays mx, cxx, cxy.

    ``data`` holds keys, ``y``, ``x0..x{K-1}``, ``k``, ``cov_type``, ``hac_lags``.
    The leading k x k block of the moments is the moment matrix of the model
    with the first k regressors, so nested models on one sample share a pass.
    """
    xs = [f"x{i}" for i in range(K)]
    aggs = [F.count("*").alias("n"), F.avg("y").alias("my"), F.var_pop("y").alias("vy")]
    aggs += [F.avg(x).alias(f"_m{i}") for i, x in enumerate(xs)]
    aggs += [F.covar_pop(xs[i], xs[j]).alias(f"_c{i}_{j}") for i in range(K) for j in range(i, K)]
    aggs += [F.covar_pop(x, "y").alias(f"_cy{i}") for i, x in enumerate(xs)]
    # k, cov_type and hac_lags are constant per key, so grouping by them keeps
    # one row per key; as grouping columns (not first() buffers, which cannot
    # hold a string in place) they let Spark plan a hash aggregate with a
    # map-side partial step instead of sorting every row.
    mom = data.groupBy(*keys, "k", "cov_type", "hac_lags").agg(*aggs)
    full = [F.col(f"_c{min(i, j)}_{max(i, j)}") for i in range(K) for j in range(K)]
    mom = mom.select(
        *keys, "n", "k", "cov_type", "hac_lags", "my", "vy",
        F.array(*[F.col(f"_m{i}") for i in range(K)]).alias("mx"),
        F.array(*full).alias("cxx"),
        F.array(*[F.col(f"_cy{i}") for i in range(K)]).alias("cxy"),
    )
    return mom


def _solved_fields(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    arr = T.ArrayType(T.DoubleType())
    return _key_fields(df, keys) + [
        T.StructField("n", T.LongType()), T.StructField("k", T.IntegerType()),
        T.StructField("cov_type", T.StringType()), T.StructField("hac_lags", T.IntegerType()),
        T.StructField("my", T.DoubleType()), T.StructField("vy", T.DoubleType()),
        T.StructField("mx", arr), T.StructField("status", T.StringType()),
        T.StructField("beta", arr), T.StructField("intercept", T.DoubleType()),
        T.StructField("binv", arr), T.StructField("ssr_m", T.DoubleType()), T.StructField("cond", T.DoubleType()),
    ]


def solve_key_moments(mom: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The solve: coefficients and inverse moments from each key's moment row."""
    schema = T.StructType(_solved_fields(mom, keys))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            if not rows:
                continue
            number = lambda c: batch.column(c).to_numpy(zero_copy_only=False)
            listed = lambda c: batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(rows, -1)
            mx = listed("mx")
            found = solve_many(number("n"), number("k"), mx, listed("cxx").reshape(rows, mx.shape[1], mx.shape[1]), listed("cxy"), number("vy").astype(float), number("my").astype(float))
            made = {c: _lists(v.reshape(rows, -1)) if v.ndim > 1 else pa.array(v, pa.string() if c == "status" else pa.float64(), from_pandas=True) for c, v in found.items()}
            yield pa.RecordBatch.from_arrays([made[c] if c in made else batch.column(c) for c in schema.names], schema.names)

    return mom.mapInArrow(solve, schema)


def fit_linear(
    data: DataFrame,
    keys: Sequence[str],
    order: str,
    K: int,
    max_lags: int = 0,
    need_hac: bool = True,
    need_hc3: bool = True,
    rows: int | None = None,
) -> LinearFit:
    """Fit y on x0..x{K-1} with an intercept for every key; robust errors per key's cov_type.

    ``data`` holds keys, ``order``, ``y``, ``x0..x{K-1}``, none of them null, and ``k``,
    ``cov_type`` and ``hac_lags``, constant per key. Key columns must not reuse the names
    of the other columns or of the summary. ``rows`` is about how many rows there are, if known.
    """
    keys = list(keys)
    xs = [f"x{i}" for i in range(K)]
    arr = T.ArrayType(T.DoubleType())
    tested = [
        T.StructField("se", arr), T.StructField("ssr", T.DoubleType()), T.StructField("tss", T.DoubleType()),
        T.StructField("dw", T.DoubleType()), T.StructField("f_stat", T.DoubleType()),
        T.StructField("bp_stat", T.DoubleType()), T.StructField("resid_std", T.DoubleType()),
        T.StructField("skew", T.DoubleType()), T.StructField("kurt", T.DoubleType()),
        T.StructField("omnibus", T.DoubleType()), T.StructField("lb_q", arr),
    ]
    schema = T.StructType(_solved_fields(data, keys) + tested)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, keys):
            first = first_rows(table, keys)
            model = table.select([*keys, "k", "cov_type", "hac_lags"]).take(first)
            x, y = np.stack([table[c].to_numpy() for c in xs]), table["y"].to_numpy()
            k, errors = model["k"].to_numpy(), model["cov_type"].to_numpy()
            found = series_moments(x, y, first)
            found |= solve_many(k=k, **found)
            lags = np.minimum(np.nan_to_num(model["hac_lags"].to_numpy().astype(float)), max_lags) if need_hac else np.zeros(len(first))
            sums = residual_sums(x, y, first, *(found[c] for c in ("mx", "my", "beta", "binv")), lags, need_hc3)
            with np.errstate(divide="ignore", invalid="ignore"):
                tests = fit_tests(found["n"], k, errors, found, sums)
            for value in tests.values():
                value[found["status"] != "ok"] = np.nan
            made = {c: _lists(v, k + 1 if c == "se" else None) if v.ndim > 1 else pa.array(v, pa.float64(), from_pandas=True) for c, v in tests.items()}
            made |= {c: _lists(found[c].reshape(len(first), -1)) for c in ("mx", "beta", "binv")}
            made |= {c: pa.array(found[c], pa.float64(), from_pandas=True) for c in ("my", "vy", "intercept", "ssr_m", "cond")}
            made |= {"n": pa.array(found["n"], pa.int64()), "status": pa.array(found["status"], pa.string())}
            columns = [made[c] if c in made else model[c].combine_chunks() for c in schema.names]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    ordered = in_key_order(data, keys, order, rows).select(*keys, "y", *xs, "k", "cov_type", "hac_lags")
    # One row per key, read by the summary and by the scored rows.
    final = materialize(ordered.mapInArrow(fit, schema))

    solved = final.where(F.col("status") == "ok").select(*keys, F.col("mx").alias("_mx"), F.col("beta").alias("_beta"), F.col("my").alias("_my"))
    fitted = F.col("_my")
    for i, x in enumerate(xs):
        fitted = fitted + F.col("_beta")[i] * (F.col(x) - F.col("_mx")[i])
    scored = data.join(solved, keys).select(*keys, order, "y", fitted.alias("fitted")).withColumn("resid", F.col("y") - F.col("fitted"))
    return LinearFit(summary=_with_inference(final, K), rows=scored, keys=keys)


def _with_inference(final: DataFrame, K: int) -> DataFrame:
    """Add estimates, z, p-values, intervals and fit statistics as columns."""
    ok = F.col("status") == "ok"
    n = F.col("n").cast("double")
    p = (F.col("k") + 1).cast("double")
    est = F.when(ok, F.concat(F.array(F.col("intercept")), F.slice("beta", 1, K)))
    ll = -(n / 2.0) * (F.log(F.lit(2 * np.pi)) + F.log(F.col("ssr") / n) + 1.0)
    r2 = 1.0 - F.try_divide(F.col("ssr"), F.col("tss"))  # NULL for a constant response
    return final.select(
        "*",
        est.alias("est"),
        F.when(ok, r2).alias("r2"),
        F.when(ok, 1.0 - (1.0 - r2) * (n - 1.0) / (n - p)).alias("adj_r2"),
        F.when(ok & (F.col("ssr") > 0), ll).alias("log_lik"),
    ).select(
        "*",
        (2.0 * p - 2.0 * F.col("log_lik")).alias("aic"),
        (p * F.log(n) - 2.0 * F.col("log_lik")).alias("bic"),
        F.when(F.col("f_stat").isNotNull(), f_sf(F.col("f_stat"), F.col("k"), n - p)).alias("f_p"),
        chi2_sf(F.col("bp_stat"), F.col("k")).alias("bp_p"),
    )


def coefficient_rows(summary: DataFrame, keys: Sequence[str], names_col: str) -> DataFrame:
    """One row per key and term: estimate, std_error, z, p_value and 95% interval.

    ``names_col`` is an array of term names, intercept first. Terms of keys
    that are not ok carry NULL numbers.
    """
    items = F.transform(
        F.col(names_col),
        lambda name, i: F.struct(
            name.alias("term"),
            F.col("est")[i].alias("estimate"),
            F.col("se")[i].alias("std_error"),
        ),
    )
    long = summary.select(*keys, F.inline(items))
    z = F.try_divide(F.col("estimate"), F.col("std_error"))
    z = F.when(F.col("std_error") > 0, z)
    return long.select(
        *keys,
        "term",
        "estimate",
        "std_error",
        z.alias("z"),
        normal_two_sided_p(z).alias("p_value"),
        (F.col("estimate") - Z_975 * F.col("std_error")).alias("ci_low"),
        (F.col("estimate") + Z_975 * F.col("std_error")).alias("ci_high"),
    )
