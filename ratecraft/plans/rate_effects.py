"""The headline rate effect from other angles: over rolling windows, and from all regions together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.functions.stats import Z_975, normal_two_sided_p
from ratecraft.operators.features import series_window
from ratecraft.operators.regression import full_rank_inverse, robust_slopes
from ratecraft.plans.analysis import HEADLINE_SPEC
from ratecraft.plans.cleaning import clean_panel
from ratecraft.plans.dimensions import ModelSpec, Regime, load_regimes, load_specs
from ratecraft.plans.modelling import model_frame_of

WINDOW_QUARTERS = 40
POOLED_TERMS = ("cash_rate", "cash_rate_lag1", "saving_rate_lag1", "shock", "trend")


def rolling_windows(region: pd.DataFrame, terms: tuple[str, ...], hac_lags: int, quarters: int) -> Iterator[tuple]:
    """Fit `y` on the terms in each window of a region's quarters: (start, end, n, estimate, std_error, status).

    `quarter` counts quarters from any origin. A window ends at each row that has enough quarters before it.
    A shock term that does not vary in a window is left out there. The first term is the one reported.
    """
    region = region.sort_values("quarter")
    at, y, x = region["quarter"].to_numpy(), region["y"].to_numpy(float), region[list(terms)].to_numpy(float)
    usable = ~(np.isnan(y) | np.isnan(x).any(axis=1))
    for end in at[at - at[0] >= quarters - 1]:
        inside = slice(*np.searchsorted(at, [end - quarters + 1, end + 1]))
        rows = np.flatnonzero(usable[inside]) + inside.start
        varies = [t != "shock" or (len(rows) > 0 and np.ptp(x[rows, k]) > 0) for k, t in enumerate(terms)]
        status, slopes, errors = robust_slopes(x[rows][:, varies], y[rows], hac_lags)
        yield end - quarters + 1, end, len(rows), *((slopes[0], errors[0]) if status == "ok" else (None, None)), status


def rolling_rate_effect_of(panel: DataFrame, regimes: dict[int, Regime], spec: ModelSpec, quarters: int = WINDOW_QUARTERS) -> DataFrame:
    """The cash rate's coefficient in `spec`, refitted over every window of consecutive calendar quarters of a region.

    Lags are made before windows are cut. Gaps give a window fewer rows, never more quarters.
    A region has four rows a year, so a task holds one region's quarters at a time, however
    many regions there are, and windows share them instead of each copying its rows.
    """
    number = F.year("date") * 4 + F.quarter("date") - 1
    value = {"shock": F.col(f"regime_{spec.shock_regime_id}") if spec.shock_regime_id is not None else F.lit(0)}
    terms = ("cash_rate", *(t for t in spec.regressors if t != "cash_rate"))
    frame = model_frame_of(panel, regimes).select(
        "region_code", number.cast("long").alias("quarter"), F.col(spec.response).cast("double").alias("y"), *(value.get(t, F.col(t)).cast("double").alias(t) for t in terms)
    )
    schema = T.StructType([frame.schema["region_code"]]).add("first", "long").add("last", "long").add("n", "long").add("estimate", "double").add("std_error", "double").add("status", "string")

    def fit(region: pd.DataFrame) -> pd.DataFrame:
        found = [(region["region_code"].iloc[0], *row) for row in rolling_windows(region, terms, spec.hac_lags or 0, quarters)]
        return pd.DataFrame(found, columns=schema.names).astype({"estimate": float, "std_error": float})

    day = lambda quarter: F.make_date(F.floor(F.col(quarter) / 4).cast("int"), (F.pmod(quarter, F.lit(4)) * 3 + 1).cast("int"), F.lit(1))
    number_of = lambda c: F.when(F.col("status") == "ok", F.col(c)).alias(c)
    found = frame.groupBy("region_code").applyInPandas(fit, schema).select(
        "region_code", day("first").alias("window_start"), day("last").alias("window_end"), "n", number_of("estimate"), number_of("std_error"), "status"
    )
    z = F.when(F.col("std_error") > 0, F.col("estimate") / F.col("std_error"))
    return found.select("region_code", "window_start", "window_end", "n", "estimate", "std_error", normal_two_sided_p(z).alias("p_value"), "status")


def rolling_rate_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does the headline rate effect drift? Its estimate per region over rolling 40-quarter windows."""
    return rolling_rate_effect_of(clean_panel(spark, tables_dir), load_regimes(spark, tables_dir), load_specs(spark, tables_dir)[HEADLINE_SPEC])


def solve_pooled(moments: pd.DataFrame) -> tuple[str, np.ndarray | None, np.ndarray | None]:
    """Slopes and clustered errors from one row of centred moments (xx, xy, n, regions) per cluster."""
    k = len(POOLED_TERMS)
    xx = np.array([m for m in moments["xx"]], float).reshape(-1, k, k)
    xy = np.array([m for m in moments["xy"]], float).reshape(-1, k)
    if moments["n"].sum() <= moments["regions"].sum() + k:
        return "too_few_rows", None, None
    inverse = full_rank_inverse(xx.sum(axis=0))
    if inverse is None:
        return "rank_deficient", None, None
    slopes = inverse @ xy.sum(axis=0)
    scores = xy - xx @ slopes
    errors = np.sqrt(np.diag(inverse @ (scores.T @ scores) @ inverse)) if (moments["n"] > 0).sum() > 1 else None
    return "ok", slopes, errors


def pooled_rate_effect_of(panel: DataFrame, shock: Regime) -> DataFrame:
    """The headline model over all regions of a frequency, with an intercept per region and errors clustered by economy.

    Taking each region's means out of its rows stands for its intercept. A cluster's score is linear in its
    moments, so one aggregate per economy is all that the estimates and their errors need.
    """
    over_time, region = series_window(["region_code"], "date"), Window.partitionBy("region_code")
    frame = panel.select(
        "frequency", "economy_id", "region_code", "date", F.col("saving_rate").alias("y"), "cash_rate", F.lag("cash_rate").over(over_time).alias("cash_rate_lag1"),
        F.lag("saving_rate").over(over_time).alias("saving_rate_lag1"), shock.flag("date").alias("shock"), (F.row_number().over(over_time) - 1).alias("trend"),
    )
    used = F.col("cash_rate_lag1").isNotNull() & F.col("saving_rate_lag1").isNotNull()
    inside = [F.when(used, F.col(c).cast("double")) for c in ("y", *POOLED_TERMS)]
    y, *x = (f"_{c}" for c in ("y", *POOLED_TERMS))
    centred = frame.select("frequency", "economy_id", "region_code", *((v - F.avg(v).over(region)).alias(c) for v, c in zip(inside, (y, *x))))
    total = lambda a, b: F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0))
    moments = centred.groupBy("frequency", "economy_id").agg(
        F.array(*(total(a, b) for a in x for b in x)).alias("xx"), F.array(*(total(a, y) for a in x)).alias("xy"),
        F.count(y).alias("n"), F.count_distinct(F.when(F.col(y).isNotNull(), F.col("region_code"))).alias("regions"),
    )
    schema = "frequency string, term string, estimate double, std_error double, n long, regions long, economies long, status string"

    def fit(clusters: pd.DataFrame) -> pd.DataFrame:
        status, slopes, errors = solve_pooled(clusters)
        nothing = [None] * len(POOLED_TERMS)
        found = pd.DataFrame({"frequency": clusters["frequency"].iloc[0], "term": POOLED_TERMS, "estimate": nothing if slopes is None else slopes, "std_error": nothing if errors is None else errors})
        return found.assign(n=clusters["n"].sum(), regions=clusters["regions"].sum(), economies=(clusters["n"] > 0).sum(), status=status).astype({"estimate": float, "std_error": float})

    found = moments.groupBy("frequency").applyInPandas(fit, schema)
    found = found.select("frequency", "term", *(F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("estimate", "std_error")), "n", "regions", "economies", "status")
    z = F.when(F.col("std_error") > 0, F.col("estimate") / F.col("std_error"))
    return found.select(
        "frequency", "term", "estimate", "std_error", z.alias("z"), normal_two_sided_p(z).alias("p_value"),
        (F.col("estimate") - Z_975 * F.col("std_error")).alias("ci_low"), (F.col("estimate") + Z_975 * F.col("std_error")).alias("ci_high"), "n", "regions", "economies", "status",
    )


def pooled_rate_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rate effect from all regions together, per frequency of their accounts."""
    return pooled_rate_effect_of(clean_panel(spark, tables_dir), load_regimes(spark, tables_dir)[1])
