"""End-to-end jobs: cleaning, the main analysis, the difference analysis and exploration.

Each job writes its result tables under one output folder and returns its
summary table read back from disk. The analysis jobs take the path of a written
panel, so that one cleaning run serves them all. Intermediate results that several tables
derive from (the joined panel, the per-key fit summaries) are written once
and read back, which cuts the lineage so that later writes never recompute
earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import describe as D
from ratecraft.operators.describe import exact_quantile
from ratecraft.plans import analysis as A
from ratecraft.plans import panel as P
from ratecraft.plans.cleaning import (
    PANEL_COLUMNS,
    Inputs,
    is_valid,
    joined_panel_from,
    quarantine_of,
    validation_summary_of,
)
from ratecraft.plans.dimensions import load_regimes, load_specs
from ratecraft.plans.modelling import SpecFits
from ratecraft.plans.stationarity import integration_order_of, unit_root_test_of
from ratecraft.session import run_folder
from ratecraft.sources.sinks import write_and_reload, write_table


def run_cleaning(spark: SparkSession, tables_dir: str, output_dir: str, as_of: str | None = None) -> DataFrame:
    """The cleaning job: write panel, panel_quarantine and validation_summary; return the panel.

    A missing input table fails the job before anything is written. The
    joined table is written once; validation splits it into the panel (valid
    rows) and the quarantine (one row per broken rule), so every joined
    region-quarter lands in exactly one of them.
    """
    inputs = Inputs.load(spark, tables_dir, as_of=as_of)
    joined = write_and_reload(spark, joined_panel_from(inputs), f"{output_dir}/_joined")
    write_table(quarantine_of(joined), f"{output_dir}/panel_quarantine")
    write_table(validation_summary_of(joined), f"{output_dir}/validation_summary")
    panel = joined.where(is_valid()).select(*PANEL_COLUMNS)
    return write_and_reload(spark, panel, f"{output_dir}/panel")


def build_quarterly_panel(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the cleaning job and return the clean panel as written."""
    return run_cleaning(spark, tables_dir, output_dir or run_folder(spark, "cleaning"))


def _job_panel(spark: SparkSession, tables_dir: str, job_dir: str, panel_path: str | None) -> DataFrame:
    """The panel that an earlier cleaning job wrote to `panel_path`; without a path, the cleaning job runs first."""
    return spark.read.parquet(panel_path) if panel_path else run_cleaning(spark, tables_dir, f"{job_dir}/cleaning")


def _main_summary(fits: SpecFits) -> DataFrame:
    """One row per region: the headline fit, its effects, diagnostics and refit."""
    stats = fits.fit_stats().where(F.col("spec_id") == A.HEADLINE_SPEC).select("region_code", "status", "n", "r2")
    coef = fits.coefficients()
    impact = coef.where((F.col("spec_id") == A.HEADLINE_SPEC) & (F.col("term") == "cash_rate")).select(
        "region_code",
        F.col("estimate").alias("impact_estimate"),
        F.col("std_error").alias("impact_std_error"),
        F.col("p_value").alias("impact_p_value"),
    )
    effects = A.dynamic_effects_of(fits).select("region_code", "long_run")
    lb = A.ljung_box_of(fits).where(F.col("spec_id") == A.HEADLINE_SPEC).groupBy("region_code").agg(
        F.max(F.when(F.col("lag") == 4, F.col("p_value"))).alias("lb4_p"),
        F.max(F.when(F.col("lag") == 8, F.col("p_value"))).alias("lb8_p"),
    )
    bp = A.breusch_pagan_of(fits).where(F.col("spec_id") == A.HEADLINE_SPEC).select("region_code", F.col("p_value").alias("bp_p"))
    excl = coef.where((F.col("spec_id") == A.EXCLUDED_SPEC) & (F.col("term") == "cash_rate")).select(
        "region_code", F.col("estimate").alias("impact_excl")
    )
    out = stats
    for part in (impact, effects, lb, bp, excl):
        out = out.join(part, "region_code", "left")
    return out.select(
        "region_code", "status", "n", "r2", "impact_estimate", "impact_std_error", "impact_p_value",
        "long_run", "lb4_p", "lb8_p", "bp_p", "impact_excl",
    )


MAIN_SPECS = (1, 2, 3, 4, 5)


def main_analysis_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, panel_path: str | None = None) -> DataFrame:
    """The main analysis: nested level models, effects, diagnostics and the refit, per region.

    Writes panel_describe, fit_model_specs, model_fit_stats, model_comparison_table,
    ljung_box_test, breusch_pagan_test, refit_without_shock, scored_fits and
    the one-row-per-region summary, which it returns.
    """
    out = output_dir or run_folder(spark, "main-analysis")
    panel = _job_panel(spark, tables_dir, out, panel_path)
    regimes, specs = load_regimes(spark, tables_dir), load_specs(spark, tables_dir)
    fits = SpecFits(panel, regimes, {k: v for k, v in specs.items() if k in MAIN_SPECS}).materialize(spark, out)
    long = D.unpivot(panel.select("region_code", "date", *P.VARIABLES), ["region_code", "date"], P.VARIABLES)
    write_table(D.describe(long, ["region_code", "variable"]), f"{out}/panel_describe")
    write_table(fits.coefficients(), f"{out}/fit_model_specs")
    write_table(fits.fit_stats(), f"{out}/model_fit_stats")
    write_table(A.model_comparison_table_of(fits), f"{out}/model_comparison_table")
    write_table(A.ljung_box_of(fits), f"{out}/ljung_box_test")
    write_table(A.breusch_pagan_of(fits), f"{out}/breusch_pagan_test")
    write_table(A.refit_without_shock_of(fits), f"{out}/refit_without_shock")
    write_table(A.scored_fits_of(fits), f"{out}/scored_fits")
    return write_and_reload(spark, _main_summary(fits), f"{out}/main_analysis_summary")


DIFFERENCE_SPECS = (6, 7, 8, 9)


def difference_analysis_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, panel_path: str | None = None) -> DataFrame:
    """Level models with HC3 errors and difference models with Newey-West errors, summarised.

    Writes coefficients, fit statistics and scored rows of specs 6 to 9 and
    returns the focal summary (one row per region and spec).
    """
    out = output_dir or run_folder(spark, "difference-analysis")
    panel = _job_panel(spark, tables_dir, out, panel_path)
    regimes, specs = load_regimes(spark, tables_dir), load_specs(spark, tables_dir)
    fits = SpecFits(panel, regimes, {k: v for k, v in specs.items() if k in DIFFERENCE_SPECS}).materialize(spark, out)
    write_table(fits.coefficients(), f"{out}/fit_model_specs")
    write_table(fits.fit_stats(), f"{out}/model_fit_stats")
    write_table(A.scored_fits_of(fits), f"{out}/scored_fits")
    return write_and_reload(spark, A.focal_summary_of(fits), f"{out}/focal_summary")


def exploration_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, panel_path: str | None = None) -> DataFrame:
    """Profile, distributions, associations, lag scan, unit roots and persistence per region.

    Writes one table per analysis and returns one row per region that joins
    the headline numbers of each.
    """
    out = output_dir or run_folder(spark, "exploration")
    panel = _job_panel(spark, tables_dir, out, panel_path)
    regimes = load_regimes(spark, tables_dir)
    wide = regimes[P.WIDE_SHOCK]
    long = D.unpivot(panel.select("region_code", "date", *P.VARIABLES), ["region_code", "date"], P.VARIABLES)
    describe = write_and_reload(spark, D.describe(long, ["region_code", "variable"]), f"{out}/panel_describe")
    shapes = write_and_reload(spark, D.shape_moments(long, ["region_code", "variable"]), f"{out}/shape_moments")
    write_table(D.histogram(panel, ["region_code"], "saving_rate", 18), f"{out}/saving_rate_histogram")
    write_table(D.kernel_density(panel, ["region_code"], "saving_rate"), f"{out}/saving_rate_density")
    corr = write_and_reload(
        spark, D.correlations(P.with_samples(panel, wide), ["region_code", "sample"], "cash_rate", "saving_rate"),
        f"{out}/rate_saving_correlation",
    )
    write_table(
        D.line_on_grid(P.with_samples(panel, regimes[P.NARROW_SHOCK]), ["region_code", "sample"], "cash_rate", "saving_rate"),
        f"{out}/rate_saving_line",
    )
    scan = write_and_reload(spark, P.lag_correlation_scan_of(panel, wide), f"{out}/lag_correlation_scan")
    write_table(P.regime_periods_of(panel, wide), f"{out}/regime_periods")
    orders = write_and_reload(spark, integration_order_of(unit_root_test_of(panel)), f"{out}/integration_order")
    level = panel.select("region_code", "date", F.col("saving_rate").alias("y"))
    acf = write_and_reload(spark, D.autocorrelation(level, ["region_code"], "date", "y"), f"{out}/autocorrelation_level")
    peak = scan.where(F.col("r").isNotNull() & (F.col("sample") == "full")).groupBy("region_code").agg(
        F.min_by("lag", F.struct(-F.abs(F.col("r")), F.col("lag"))).alias("peak_lag")
    )
    s_desc = describe.where(F.col("variable") == "saving_rate").select(
        "region_code", F.col("count").alias("rows"), F.col("mean").alias("saving_mean"), F.col("std").alias("saving_std")
    )
    s_shape = shapes.where(F.col("variable") == "saving_rate").select("region_code", F.col("skewness").alias("saving_skewness"))
    full = corr.where(F.col("sample") == "full").select("region_code", "pearson", "spearman")
    order = orders.where(F.col("variable") == "saving_rate").select("region_code", F.col("order").alias("saving_order"))
    r1 = acf.where(F.col("lag") == 1).select("region_code", F.col("r").alias("saving_acf1"))
    span = panel.groupBy("region_code").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    summary = span
    for part in (s_desc, s_shape, full, peak, order, r1):
        summary = summary.join(part, "region_code", "left")
    return write_and_reload(spark, summary, f"{out}/exploration_summary")


def economy_effect_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Across the regions of each economy, the distribution of the headline effect on saving."""
    regimes, specs = load_regimes(spark, tables_dir), load_specs(spark, tables_dir)
    from ratecraft.plans.cleaning import clean_panel
    from ratecraft.session import materialize

    panel = clean_panel(spark, tables_dir)
    fits = SpecFits(panel, regimes, {k: v for k, v in specs.items() if k in MAIN_SPECS})
    regions = panel.select("region_code", "economy_id").distinct()
    per_region = materialize(_main_summary(fits).join(regions, "region_code"))
    ok = F.col("status") == "ok"
    agg = per_region.groupBy("economy_id").agg(
        F.count("*").alias("regions"),
        F.count_if(ok).alias("ok_regions"),
        F.avg(F.when(ok, F.col("impact_estimate"))).alias("mean_impact"),
        F.avg(F.when(ok, F.when(F.col("impact_estimate") < 0, 1.0).otherwise(0.0))).alias("share_negative"),
        F.avg(F.when(ok, F.when(F.col("impact_p_value") < 0.05, 1.0).otherwise(0.0))).alias("share_significant"),
    )
    oks = per_region.where(ok)
    med = exact_quantile(oks, ["economy_id"], "impact_estimate", 0.5).select("economy_id", F.col("quantile").alias("median_impact"))
    med_lr = exact_quantile(oks, ["economy_id"], "long_run", 0.5).select("economy_id", F.col("quantile").alias("median_long_run"))
    res = agg.join(med, "economy_id", "left").join(med_lr, "economy_id", "left")
    has = F.col("ok_regions") > 0
    return res.select(
        "economy_id",
        F.col("regions").cast("long"),
        F.col("ok_regions").cast("long"),
        F.when(has, F.col("mean_impact")).alias("mean_impact"),
        F.when(has, F.col("median_impact")).alias("median_impact"),
        F.when(has, F.col("share_negative")).alias("share_negative"),
        F.when(has, F.col("share_significant")).alias("share_significant"),
        F.when(has, F.col("median_long_run")).alias("median_long_run"),
    )
