"""Do saving and the policy rate share a long-run relation? Two tests per region."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.operators.features import series_window
from ratecraft.operators.regression import full_rank_inverse, key_moments, solve_key_moments
from ratecraft.plans.cleaning import clean_panel
from ratecraft.plans.dimensions import Regime, load_regimes
from ratecraft.plans.modelling import model_frame_of

MAX_LAG = 8
#: 5 percent points of the residual unit-root test for two series and an intercept: limit, and terms in 1/T and 1/T^2.
RESIDUAL_ROOT_5PCT = (-3.33613, -6.1101, -6.823)
#: 5 percent bounds of the F statistic for one regressor and an unrestricted trend: all stationary, all integrated.
BOUNDS_5PCT = (6.56, 7.30)


def choose_and_fit(products: np.ndarray, n: int, early: np.ndarray) -> tuple[int, int, float] | None:
    """Lag length by AIC, rows of the refit, and the t-ratio of the lagged level; None where a fit is not possible.

    `products` sums the products of [level, lag 1 .. lag 8, response] over the rows that all lag
    lengths share, and `early` holds the few rows before them, which only shorter ones can use.
    The model of p lags is the leading block, so all come from the same sums.
    """

    def fit(sums: np.ndarray, rows: int, size: int) -> tuple[float, np.ndarray, np.ndarray] | None:
        inverse = full_rank_inverse(sums[:size, :size]) if rows > size else None
        if inverse is None:
            return None
        slopes = inverse @ sums[:size, -1]
        return float(sums[-1, -1] - slopes @ sums[:size, -1]), slopes, inverse

    criteria = []
    for size in range(1, MAX_LAG + 2):
        found = fit(products, n, size)
        if found is None or found[0] <= 0:
            return None
        criteria.append(2 * size + n * (np.log(2 * np.pi * found[0] / n) + 1))
    lag = int(np.argmin(criteria))
    more = early[~np.isnan(early[:, : lag + 1]).any(axis=1)]
    more = np.nan_to_num(more)
    rows = n + len(more)
    found = fit(products + more.T @ more, rows, lag + 1)
    if found is None or found[0] <= 0:
        return None
    ssr, slopes, inverse = found
    return lag, rows, float(slopes[0] / np.sqrt(inverse[0, 0] * ssr / (rows - lag - 1)))


def cointegration_test_of(panel: DataFrame) -> DataFrame:
    """Engle-Granger test per region: a unit-root test of the residuals of saving rate on cash rate.

    One aggregate per region sums the products that every lag length needs and keeps the at most
    eight rows that only shorter lags can use.
    """
    over_time, region = series_window(["region_code"], "date"), Window.partitionBy("region_code")
    mean = lambda c: F.avg(c).over(region)
    centred = panel.select("region_code", "date", (F.col("cash_rate") - mean("cash_rate")).alias("c"), (F.col("saving_rate") - mean("saving_rate")).alias("s"), F.abs(mean("cash_rate")).alias("size"))
    both, own = F.sum(F.col("c") * F.col("s")).over(region), F.sum(F.col("c") * F.col("c")).over(region)
    slope = F.when(own > 1e-14 * F.count("*").over(region) * F.col("size") * F.col("size"), both / own)
    u = centred.select("region_code", "date", (F.col("s") - slope * F.col("c")).alias("u"))
    change = u.select("region_code", "date", F.lag("u").over(over_time).alias("v0"), (F.col("u") - F.lag("u").over(over_time)).alias("d"), F.row_number().over(over_time).alias("row"))
    values = ["v0", *(f"v{k}" for k in range(1, MAX_LAG + 1)), "d"]
    rows = change.select("region_code", "row", "v0", "d", *(F.lag("d", k).over(over_time).alias(f"v{k}") for k in range(1, MAX_LAG + 1)))
    shared, count = F.col("row") > MAX_LAG + 1, len(values)
    sums = rows.groupBy("region_code").agg(
        F.count("*").alias("n"),
        F.array(*(F.sum(F.when(shared, F.col(a) * F.col(b))) for a in values for b in values)).alias("products"),
        F.collect_list(F.when((F.col("row") > 1) & ~shared, F.array(*values))).alias("early"),
    )
    schema = T.StructType([sums.schema["region_code"]]).add("used_lag", "integer").add("nobs", "long").add("statistic", "double").add("n", "long")

    def test(batches):
        for batch in batches:
            found = []
            for r in batch.itertuples(index=False):
                products = np.array([np.nan if x is None else x for x in r.products], float).reshape(count, count)
                early = np.array([[np.nan if x is None else x for x in row] for row in r.early], float).reshape(-1, count)
                result = choose_and_fit(products, r.n - MAX_LAG - 1, early) if np.isfinite(products).all() else None
                found.append((r.region_code, *(result or (None, None, None)), r.n))
            yield pd.DataFrame(found, columns=schema.names).astype({"used_lag": "Int32", "nobs": "Int64", "statistic": "Float64"})

    t = (F.col("n") - 1).cast("double")
    limit, first, second = RESIDUAL_ROOT_5PCT
    critical = F.when(F.col("statistic").isNotNull(), limit + first / t + second / (t * t))
    return sums.mapInPandas(test, schema).select("region_code", "used_lag", "nobs", "statistic", critical.alias("crit_5pct"), (F.col("statistic") < critical).alias("cointegrated"))


def cointegration_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do saving rate and policy rate move together in the long run? One verdict per region."""
    return cointegration_test_of(clean_panel(spark, tables_dir))


def bounds_test_of(panel: DataFrame, shock: Regime) -> DataFrame:
    """Bounds test per region: do lagged levels of saving and cash rate add to the model of saving's changes?

    The levels come last among the regressors, so the fits with and without them are solved from one moment row.
    """
    terms = ["d_cash_rate", f"regime_{shock.regime_id}", "trend", "saving_rate_lag1", "cash_rate_lag1"]
    sample = model_frame_of(panel, {shock.regime_id: shock}).where(F.col("d_saving_rate").isNotNull()).select(
        "region_code", F.col("d_saving_rate").alias("y"), *(F.col(t).cast("double").alias(f"x{k}") for k, t in enumerate(terms)),
        F.lit(len(terms)).alias("k"), F.lit("none").alias("cov_type"), F.lit(None).cast("int").alias("hac_lags"),
    )
    moments = key_moments(sample, ["region_code"], len(terms)).withColumn("k", F.explode(F.array(F.lit(len(terms) - 2), F.lit(len(terms)))))
    fits = solve_key_moments(moments, ["region_code"]).groupBy("region_code").agg(
        F.max("n").alias("n"), F.max(F.when(F.col("k") == len(terms), F.col("ssr_m"))).alias("ssr"), F.max(F.when(F.col("k") < len(terms), F.col("ssr_m"))).alias("ssr_r")
    )
    f_stat = F.try_divide((F.col("ssr_r") - F.col("ssr")) / 2, F.col("ssr") / (F.col("n") - len(terms) - 1))
    low, high = BOUNDS_5PCT
    verdict = F.when(F.col("f_stat") > high, "relation").when(F.col("f_stat") < low, "none").when(F.col("f_stat").isNotNull(), "inconclusive")
    return panel.select("region_code").distinct().join(fits.withColumn("f_stat", F.when(F.col("ssr").isNotNull(), f_stat)), "region_code", "left").select(
        "region_code", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "f_stat", verdict.alias("verdict")
    )


def bounds_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Is there a long-run relation in the headline model, whether its series are stationary or integrated?"""
    return bounds_test_of(clean_panel(spark, tables_dir), load_regimes(spark, tables_dir)[1])
