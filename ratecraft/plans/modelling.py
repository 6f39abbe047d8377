"""Modelling frames and the fit of every specification for every region.

The modelling frame adds, in date order within a region, one-row lags, a
zero-based trend, first differences and their lags, and a 0/1 flag per
regime, all from one window. Every specification is then one projection of
that frame; the projections are stacked with a single ``explode`` (no union,
no cross join) and fitted together by the keyed regression engine, with
(region_code, spec_id) as the key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators.features import series_window
from ratecraft.operators.regression import LinearFit, coefficient_rows, fit_linear
from ratecraft.plans.cleaning import Inputs, clean_panel, panel_from
from ratecraft.plans.dimensions import ModelSpec, Regime, load_regimes, load_specs
from ratecraft.session import materialize

KEYS = ["region_code", "spec_id"]


def model_frame_of(panel: DataFrame, regimes: dict[int, Regime], keys: tuple[str, ...] = ("region_code",)) -> DataFrame:
    """Level and difference features plus one flag column per regime (``regime_<id>``), per series named by `keys`."""
    w = series_window(list(keys), "date")
    c, s = F.col("cash_rate"), F.col("saving_rate")
    c1, c2 = F.lag("cash_rate", 1).over(w), F.lag("cash_rate", 2).over(w)
    s1, s2 = F.lag("saving_rate", 1).over(w), F.lag("saving_rate", 2).over(w)
    flags = [r.flag("date").alias(f"regime_{rid}") for rid, r in regimes.items()]
    return panel.select(
        "economy_id",
        *keys,
        "date",
        "cash_rate",
        "saving_rate",
        c1.alias("cash_rate_lag1"),
        s1.alias("saving_rate_lag1"),
        (F.row_number().over(w) - 1).cast("long").alias("trend"),
        (s - s1).alias("d_saving_rate"),
        (c - c1).alias("d_cash_rate"),
        c2.alias("cash_rate_lag2"),
        (c1 - c2).alias("d_cash_rate_lag1"),
        (s1 - s2).alias("d_saving_rate_lag1"),
        *flags,
    )


def regime_flag_map(regimes: dict[int, Regime]) -> Column:
    """label -> 0/1 flag for every regime that covers the row's economy."""
    entries = [F.when(r.applies(), F.struct(F.lit(r.label).alias("k"), r.flag("date").alias("v"))) for r in regimes.values()]
    present = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return F.map_from_entries(F.transform(present, lambda e: F.struct(e["k"], e["v"])))


def _regressor(name: str, spec: ModelSpec) -> Column:
    if name == "shock":
        if spec.shock_regime_id is None:
            return F.lit(0.0)
        return F.col(f"regime_{spec.shock_regime_id}").cast("double")
    return F.col(name).cast("double")


def max_regressors(specs: Iterable[ModelSpec]) -> int:
    return max([len(s.regressors) for s in specs] + [1])


def stacked_samples(frame: DataFrame, specs: dict[int, ModelSpec], K: int) -> DataFrame:
    """One row per region, spec and sample row: y, x0..x{K-1} and the spec's settings.

    A row enters a spec's sample when the response and all regressors are
    present and it is outside the spec's excluded regime (dropped after the
    lags were made).
    """
    items = []
    for spec in specs.values():
        y = F.col(spec.response).cast("double")
        xs = [_regressor(name, spec) for name in spec.regressors]
        keep = y.isNotNull()
        for x in xs:
            keep = keep & x.isNotNull()
        if spec.exclude_regime_id is not None:
            keep = keep & (F.col(f"regime_{spec.exclude_regime_id}") == 0)
        padded = xs + [F.lit(0.0)] * (K - len(xs))
        item = F.struct(
            F.lit(spec.spec_id).cast("long").alias("spec_id"),
            y.alias("y"),
            *[x.alias(f"x{i}") for i, x in enumerate(padded)],
            F.lit(len(xs)).cast("int").alias("k"),
            F.lit(spec.errors).alias("cov_type"),
            F.lit(spec.hac_lags).cast("int").alias("hac_lags"),
        )
        items.append(F.when(keep, item))
    stacked = F.filter(F.array(*items), lambda s: s.isNotNull())
    return frame.select("region_code", "date", F.inline(stacked))


def spec_terms_map(specs: dict[int, ModelSpec]) -> Column:
    """spec_id -> array of term names (const first)."""
    args = []
    for spec in specs.values():
        args += [F.lit(spec.spec_id).cast("long"), F.array(*[F.lit(t) for t in spec.terms])]
    return F.create_map(*args)


def _spine(frame: DataFrame, specs: dict[int, ModelSpec]) -> DataFrame:
    """Every region times every spec id."""
    ids = F.array(*[F.lit(i).cast("long") for i in specs])
    return frame.select("region_code").distinct().select("region_code", F.explode(ids).alias("spec_id"))


class SpecFits:
    """Fits of chosen specifications for every region of a panel, shared by the queries."""

    def __init__(self, panel: DataFrame, regimes: dict[int, Regime], specs: dict[int, ModelSpec]):
        self.specs = specs
        self.frame = model_frame_of(panel, regimes)
        self.K = max_regressors(specs.values())
        lags = [s.hac_lags or 0 for s in specs.values() if s.errors == "hac"]
        data = stacked_samples(self.frame, specs, self.K)
        self.fit: LinearFit = fit_linear(
            data,
            KEYS,
            "date",
            self.K,
            max_lags=max(lags + [0]),
            need_hac=any(s.errors == "hac" for s in specs.values()),
            need_hc3=any(s.errors == "hc3" for s in specs.values()),
            rows=panel.count() * len(specs),
        )
        spine = _spine(self.frame, specs)
        self.summary = materialize(
            spine.join(self.fit.summary, KEYS, "left").withColumn(
                "terms", F.element_at(spec_terms_map(specs), F.col("spec_id"))
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str, spec_ids: Iterable[int] | None = None, panel: DataFrame | None = None) -> SpecFits:
        regimes = load_regimes(spark, tables_dir)
        specs = load_specs(spark, tables_dir)
        if spec_ids is not None:
            wanted = set(spec_ids)
            specs = {k: v for k, v in specs.items() if k in wanted}
        if panel is None:
            panel = clean_panel(spark, tables_dir)
        return cls(panel, regimes, specs)

    def materialize(self, spark: SparkSession, folder: str) -> SpecFits:
        """Write the per-key summary and scored rows once and read them back.

        Every result table of a job derives from these two, so writing them
        cuts the lineage: later writes never refit, and a lost executor only
        recomputes from the written files.
        """
        from ratecraft.sources.sinks import write_and_reload

        self.summary = write_and_reload(spark, self.summary, f"{folder}/_fit_summary")
        rows = write_and_reload(spark, self.fit.rows, f"{folder}/_fit_rows")
        self.fit = LinearFit(summary=self.fit.summary, rows=rows, keys=self.fit.keys)
        return self

    def coefficients(self) -> DataFrame:
        return coefficient_rows(self.summary, KEYS, "terms")

    def fit_stats(self) -> DataFrame:
        s = self.summary
        ok = F.col("status") == "ok"
        k = F.size("terms")
        n = F.coalesce(F.col("n"), F.lit(0)).cast("long")

        def only_ok(c: str) -> Column:
            return F.when(ok, F.col(c)).alias(c)

        return s.select(
            "region_code",
            "spec_id",
            n.alias("n"),
            k.cast("int").alias("k"),
            (n - k).cast("long").alias("df_resid"),
            only_ok("ssr"),
            only_ok("r2"),
            only_ok("adj_r2"),
            only_ok("log_lik"),
            only_ok("aic"),
            only_ok("bic"),
            F.when(ok, F.col("dw")).alias("durbin_watson"),
            F.coalesce(F.col("status"), F.lit("too_few_rows")).alias("status"),
        )

    def ok_summary(self) -> DataFrame:
        return self.summary.where(F.col("status") == "ok")


def model_frame_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The level modelling frame per region: lags, trend and regime flags."""
    regimes = load_regimes(spark, tables_dir)
    panel = panel_from(Inputs.load(spark, tables_dir))
    w = series_window(["region_code"], "date")
    return panel.select(
        "economy_id",
        "region_code",
        "date",
        "cash_rate",
        "saving_rate",
        F.lag("cash_rate").over(w).alias("cash_rate_lag1"),
        F.lag("saving_rate").over(w).alias("saving_rate_lag1"),
        (F.row_number().over(w) - 1).cast("long").alias("trend"),
        regime_flag_map(regimes).alias("regime_flags"),
    )


def model_frame_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first-difference modelling frame per region."""
    panel = panel_from(Inputs.load(spark, tables_dir))
    frame = model_frame_of(panel, {})
    return frame.select(
        "region_code", "date", "d_saving_rate", "d_cash_rate", "cash_rate_lag1", "cash_rate_lag2",
        "d_cash_rate_lag1", "d_saving_rate_lag1",
    )


def fit_model_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients with robust errors of every specification for every region."""
    return SpecFits.load(spark, tables_dir).coefficients()


def model_fit_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit statistics and status of every region and specification."""
    return SpecFits.load(spark, tables_dir).fit_stats()
