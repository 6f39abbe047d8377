"""Queries over the clean quarterly panel: exploration statistics per region.

Each region's panel is a short quarterly series, so per-region windows and
aggregates are bounded by the calendar length whatever the number of regions;
cross-region statistics (per economy and quarter) use partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.functions.periods import period_step
from ratecraft.operators import describe as D
from ratecraft.operators.features import head_tail, series_window
from ratecraft.plans.cleaning import PANEL_COLUMNS, Inputs, clean_panel, panel_from
from ratecraft.plans.dimensions import Regime, load_regimes

VARIABLES = ("cash_rate", "saving_rate")
WIDE_SHOCK = 3  # the widest pandemic window, default for the exploration queries
NARROW_SHOCK = 1  # the pandemic window of the headline model


def load_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_panel(spark, tables_dir)


def _regime(spark: SparkSession, tables_dir: str, regime_id: int) -> Regime:
    regimes = load_regimes(spark, tables_dir)
    if regime_id not in regimes:
        raise KeyError(f"no regime {regime_id}")
    return regimes[regime_id]


def _long(panel: DataFrame) -> DataFrame:
    return D.unpivot(panel.select("region_code", "date", *VARIABLES), ["region_code", "date"], VARIABLES)


def with_samples(panel: DataFrame, regime: Regime) -> DataFrame:
    """Each row once as 'full' and, when outside the regime, again as 'excluding'."""
    inside = regime.contains("date")
    labels = F.when(inside, F.array(F.lit("full"))).otherwise(F.array(F.lit("full"), F.lit("excluding")))
    return panel.withColumn("sample", F.explode(labels))


# --------------------------------------------------------------- the queries


def panel_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2018-12-31 23:59:59") -> DataFrame:
    """The clean panel as it could have been built at ``as_of`` from what had arrived."""
    return panel_from(Inputs.load(spark, tables_dir, as_of=as_of))


def panel_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, quarters missing strictly inside its span, with the last present quarter before."""
    panel = load_panel(spark, tables_dir)
    prev = F.lag("date").over(series_window(["region_code"], "date"))
    steps = panel.select("region_code", "date", prev.alias("gap_start")).where(
        F.col("gap_start").isNotNull() & (F.add_months(F.col("gap_start"), 3) < F.col("date"))
    )
    missing = F.sequence(F.add_months(F.col("gap_start"), 3), F.add_months(F.col("date"), -3), period_step("quarter"))
    return steps.select("region_code", F.explode(missing).alias("missing_quarter"), "gap_start")


def panel_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of both variables per region."""
    return D.describe(_long(load_panel(spark, tables_dir)), ["region_code", "variable"])


def approx_panel_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quartiles of both variables per region, for very long panels."""
    return D.approx_quartiles(_long(load_panel(spark, tables_dir)), ["region_code", "variable"])


def shape_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis of both variables per region."""
    return D.shape_moments(_long(load_panel(spark, tables_dir)), ["region_code", "variable"])


def saving_rate_histogram(spark: SparkSession, tables_dir: str, bins: int = 18) -> DataFrame:
    """Equal-width histogram of each region's saving rate, as counts and density."""
    panel = load_panel(spark, tables_dir)
    return D.histogram(panel, ["region_code"], "saving_rate", bins)


def saving_rate_density(spark: SparkSession, tables_dir: str, points: int = 200, pad: float = 1.0) -> DataFrame:
    """Gaussian kernel density of each region's saving rate on a fixed grid."""
    panel = load_panel(spark, tables_dir)
    return D.kernel_density(panel, ["region_code"], "saving_rate", points, pad)


def rate_saving_correlation(spark: SparkSession, tables_dir: str, regime_id: int = WIDE_SHOCK) -> DataFrame:
    """Pearson and Spearman correlation of cash rate and saving rate, full and without a regime."""
    panel = with_samples(load_panel(spark, tables_dir), _regime(spark, tables_dir, regime_id))
    return D.correlations(panel, ["region_code", "sample"], "cash_rate", "saving_rate")


def rate_saving_line(spark: SparkSession, tables_dir: str, regime_id: int = NARROW_SHOCK, points: int = 100) -> DataFrame:
    """Least-squares line of saving rate on cash rate on a grid, full and without a regime."""
    panel = with_samples(load_panel(spark, tables_dir), _regime(spark, tables_dir, regime_id))
    return D.line_on_grid(panel, ["region_code", "sample"], "cash_rate", "saving_rate", points)


def lag_correlation_scan_of(panel: DataFrame, regime: Regime, lags=range(9)) -> DataFrame:
    """Saving rate against the cash rate k rows earlier; 'excluding' drops the regime first."""
    stacked = with_samples(panel, regime)
    scan = D.lagged_pearson(stacked, ["region_code", "sample"], "date", "saving_rate", "cash_rate", list(lags))
    keep = (F.col("sample") == "full") | (F.col("n") > 5)
    return scan.select(
        "region_code",
        "sample",
        "lag",
        "n",
        F.when(keep, F.col("r")).alias("r"),
        F.when(keep, F.col("p_value")).alias("p_value"),
    )


def lag_correlation_scan(spark: SparkSession, tables_dir: str, regime_id: int = WIDE_SHOCK) -> DataFrame:
    """Correlation of saving rate with the cash rate 0 to 8 quarters earlier, with and without a regime."""
    return lag_correlation_scan_of(load_panel(spark, tables_dir), _regime(spark, tables_dir, regime_id))


def peak_lag_correlation(spark: SparkSession, tables_dir: str, regime_id: int = WIDE_SHOCK) -> DataFrame:
    """Per region and sample, the lag with the strongest correlation (ties to the smaller lag)."""
    scan = lag_correlation_scan(spark, tables_dir, regime_id).where(F.col("r").isNotNull())
    best = F.min_by(
        F.struct("lag", "r", "p_value", "n"), F.struct(-F.abs(F.col("r")), F.col("lag"))
    ).alias("_b")
    return scan.groupBy("region_code", "sample").agg(best).select(
        "region_code", "sample", F.col("_b.lag").alias("peak_lag"), "_b.r", "_b.p_value", "_b.n"
    )


def autocorrelation(spark: SparkSession, tables_dir: str, max_lag: int = 12) -> DataFrame:
    """Autocorrelation of saving rate levels and first differences, lags 0 to 12, with bands."""
    panel = load_panel(spark, tables_dir)
    w = series_window(["region_code"], "date")
    diff = F.col("saving_rate") - F.lag("saving_rate").over(w)
    forms = panel.select("region_code", "date", "saving_rate", diff.alias("_d")).select(
        "region_code",
        "date",
        F.inline(
            F.array(
                F.struct(F.lit("level").alias("form"), F.col("saving_rate").alias("y")),
                F.struct(F.lit("difference").alias("form"), F.col("_d").alias("y")),
            )
        ),
    ).where(F.col("y").isNotNull())
    return D.autocorrelation(forms, ["region_code", "form"], "date", "y", max_lag)


def regime_periods_of(panel: DataFrame, regime: Regime) -> DataFrame:
    from ratecraft.operators.features import period_label

    label = F.when(regime.applies(), period_label(F.col("date"), regime.start_date, regime.end_date))
    return panel.select("region_code", "date", label.alias("period"))


def regime_periods(spark: SparkSession, tables_dir: str, regime_id: int = WIDE_SHOCK) -> DataFrame:
    """Each panel row labelled before, during or after a regime."""
    return regime_periods_of(load_panel(spark, tables_dir), _regime(spark, tables_dir, regime_id))


def regime_period_means(spark: SparkSession, tables_dir: str, regime_id: int = WIDE_SHOCK) -> DataFrame:
    """Mean cash rate and saving rate per region before, during and after a regime."""
    panel = load_panel(spark, tables_dir)
    regime = _regime(spark, tables_dir, regime_id)
    from ratecraft.operators.features import period_label

    label = F.when(regime.applies(), period_label(F.col("date"), regime.start_date, regime.end_date))
    return (
        panel.withColumn("period", label)
        .where(F.col("period").isNotNull())
        .groupBy("region_code", "period")
        .agg(
            F.count("*").alias("rows"),
            F.avg("cash_rate").alias("mean_cash_rate"),
            F.avg("saving_rate").alias("mean_saving_rate"),
        )
    )


def panel_without_regime(spark: SparkSession, tables_dir: str, regime_id: int = NARROW_SHOCK) -> DataFrame:
    """The panel without the quarters of a regime, for the economies it covers."""
    panel = load_panel(spark, tables_dir)
    regime = _regime(spark, tables_dir, regime_id)
    return panel.where(~regime.contains("date")).select(*PANEL_COLUMNS)


def panel_head_tail(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first and last n quarters of each region."""
    panel = load_panel(spark, tables_dir).select("region_code", "date", "cash_rate", "saving_rate")
    return head_tail(panel, ["region_code"], "date", n).select(
        "region_code", "side", "position", "date", "cash_rate", "saving_rate"
    )


def panel_lags(spark: SparkSession, tables_dir: str, max_lag: int = 8) -> DataFrame:
    """Lags 0 to 8 of both variables for every panel row, counted in rows."""
    panel = load_panel(spark, tables_dir)
    w = series_window(["region_code"], "date")
    lagged = panel.select(
        "region_code",
        "date",
        *[(F.col(c) if k == 0 else F.lag(c, k).over(w)).alias(f"_{c}{k}") for k in range(max_lag + 1) for c in VARIABLES],
    )
    items = F.array(
        *[
            F.struct(
                F.lit(k).alias("lag"),
                F.col(f"_cash_rate{k}").alias("cash_rate_lag"),
                F.col(f"_saving_rate{k}").alias("saving_rate_lag"),
            )
            for k in range(max_lag + 1)
        ]
    )
    return lagged.select("region_code", "date", F.inline(items)).withColumn("lag", F.col("lag").cast("int"))


def calendar_lags_of(panel: DataFrame, max_lag: int = 8) -> DataFrame:
    """Lags 0..max_lag of both variables counted in calendar quarters.

    Where the quarter k steps back is missing from a region's panel the lag
    is NULL, instead of reaching further back as a row-counted lag does. Each
    lag is a range frame of exactly one quarter on a quarter index; all frames
    share one window spec, so the plan has one shuffle and one sort.
    """
    qidx = F.year("date") * 4 + F.quarter("date") - 1
    base = panel.select("region_code", "date", *VARIABLES, qidx.cast("long").alias("_q"))
    w = Window.partitionBy("region_code").orderBy("_q")

    def back(c: str, k: int):
        return F.col(c) if k == 0 else F.first(c).over(w.rangeBetween(-k, -k))

    lagged = base.select(
        "region_code",
        "date",
        *[back(c, k).alias(f"_{c}{k}") for k in range(max_lag + 1) for c in VARIABLES],
    )
    items = F.array(
        *[
            F.struct(
                F.lit(k).alias("lag"),
                F.col(f"_cash_rate{k}").alias("cash_rate_lag"),
                F.col(f"_saving_rate{k}").alias("saving_rate_lag"),
            )
            for k in range(max_lag + 1)
        ]
    )
    return lagged.select("region_code", "date", F.inline(items)).withColumn("lag", F.col("lag").cast("int"))


def panel_calendar_lags(spark: SparkSession, tables_dir: str, max_lag: int = 8) -> DataFrame:
    """Lags 0 to 8 of both variables for every panel row, counted in calendar quarters."""
    return calendar_lags_of(load_panel(spark, tables_dir), max_lag)


def regional_dispersion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-region spread of the saving rate per economy and quarter.

    The exact median keeps a counter per distinct value; validated saving
    rates have two decimals within [-20, 40], so at most 6,001 counters per
    group however many regions an economy has.
    """
    panel = load_panel(spark, tables_dir)
    s = F.col("saving_rate")
    return panel.groupBy("economy_id", "date").agg(
        F.count("*").alias("regions"),
        F.max("cash_rate").alias("cash_rate"),
        F.avg(s).alias("mean_saving"),
        F.stddev_samp(s).alias("std_saving"),
        F.min(s).alias("min_saving"),
        F.percentile(s, F.lit(0.5)).alias("median_saving"),
        F.max(s).alias("max_saving"),
    )
