import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratecraft.operators.resample import change_intervals, change_period_sums, clip_interval, day_weighted_means, expand_days, period_overlaps
from ratecraft.plans.cleaning import daily_series_rate, quarterly_series_rate_from

D = dt.date


def weighted(spark, rows, lo, hi, period="quarter"):
    df = spark.createDataFrame(rows, "key string, effective_date date, rate double")
    iv = change_intervals(df, ["key"])
    a, b = clip_interval(F.col("effective_date"), F.col("valid_to"), F.lit(lo), F.lit(hi))
    clipped = iv.select("key", "rate", "effective_date", a.alias("a"), b.alias("b"))
    return clipped


def test_time_weighted_quarter_means_and_seed(spark):
    rows = [
        ("a", D(2023, 12, 15), 2.0), ("a", D(2024, 2, 1), 3.0), ("a", D(2024, 4, 1), 4.0),
        ("a", D(2024, 6, 30), 5.0), ("a", D(2024, 7, 15), 9.0),
        ("b", D(2024, 3, 1), 1.0),
    ]
    clipped = weighted(spark, rows, D(2024, 1, 1), D(2024, 6, 30))
    sums = day_weighted_means(period_overlaps(clipped, "a", "b", "quarter", "q"), ["key"], "rate", "q")
    got = {(r["key"], r["q"]): (r["value_days"] / r["covered_days"], r["covered_days"]) for r in sums.collect()}
    assert got[("a", D(2024, 1, 1))][0] == pytest.approx(242 / 91)
    assert got[("a", D(2024, 4, 1))][0] == pytest.approx(365 / 91)
    assert got[("b", D(2024, 1, 1))] == (1.0, 31)
    assert got[("b", D(2024, 4, 1))] == (1.0, 91)


def test_interval_and_daily_forms_agree(spark):
    rows = [("k", D(2020, 1, 1) + dt.timedelta(days=37 * i), float(i % 7)) for i in range(40)]
    clipped = weighted(spark, rows, D(2020, 3, 1), D(2023, 11, 30))
    by_interval = day_weighted_means(period_overlaps(clipped, "a", "b", "month", "m"), ["key"], "rate", "m")
    daily = expand_days(clipped, "a", "b").groupBy("key", F.trunc("day", "month").alias("m")).agg(
        F.avg("rate").alias("mean"), F.count("*").alias("days")
    )
    j = by_interval.join(daily, ["key", "m"]).collect()
    assert len(j) == by_interval.count() == daily.count() == 45
    for r in j:
        assert r["covered_days"] == r["days"]
        assert r["value_days"] / r["covered_days"] == pytest.approx(r["mean"], abs=1e-12)


def test_change_sums_agree_with_intervals(spark):
    rows = [("k", D(2020, 1, 10) + dt.timedelta(days=41 * i + i * i % 7), float(i % 7)) for i in range(30)]
    rows += [("quiet", D(2019, 4, 1), 2.0), ("edges", D(2020, 3, 31), 1.0), ("edges", D(2020, 4, 1), 2.0), ("edges", D(2021, 12, 31), 3.0), ("late", D(2022, 1, 1), 1.0)]
    changes = spark.createDataFrame(rows, "key string, day date, rate double").withColumn("last_day", F.lit(D(2021, 12, 31)))
    iv = change_intervals(changes, ["key"], "day")
    a, b = clip_interval(F.col("day"), F.col("valid_to"), None, F.col("last_day"))
    for period in ("month", "quarter"):
        expected = day_weighted_means(period_overlaps(iv.select("key", "rate", a.alias("a"), b.alias("b")), "a", "b", period, "p"), ["key"], "rate", "p")
        found = change_period_sums(changes, ["key"], "day", "rate", "last_day", period, "p")
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))


def test_series_quarters_are_not_aggregated_once_expanded(spark):
    changes = spark.createDataFrame([(1, 1, D(2020, 1, 1), 2.0)], "series_id long, economy_id long, effective_date date, rate double")
    series = spark.createDataFrame([(1, 1, "policy")], "series_id long, economy_id long, kind string")
    economies = spark.createDataFrame([(1, D(2020, 12, 31))], "economy_id long, calendar_end date")
    quarters = quarterly_series_rate_from(changes, series, economies)
    assert quarters.count() == 4
    assert "Aggregate" not in quarters._jdf.queryExecution().optimizedPlan().toString()


def test_daily_rates_take_little_room(spark, tmp_path):
    changes = [(s, 1, D(2000, 1, 1) + dt.timedelta(days=30 * k), f"{D(2000, 1, 1) + dt.timedelta(days=30 * k)}", f"{k % 9}.25") for s in range(60) for k in range(240)]
    lines = spark.createDataFrame([(i, i, *c[:2], c[3], c[4]) for i, c in enumerate(changes)], "line_id long, line_no int, series_id long, economy_id long, date_text string, rate_text string")
    lines.write.parquet(f"{tmp_path}/rate_log.parquet")
    spark.createDataFrame([(s, 1, "deposit") for s in range(60)], "series_id long, economy_id long, kind string").write.parquet(f"{tmp_path}/rate_series.parquet")
    spark.createDataFrame([(1, D(2019, 12, 31))], "economy_id long, calendar_end date").write.parquet(f"{tmp_path}/economies.parquet")
    daily_series_rate(spark, str(tmp_path)).coalesce(1).write.parquet(f"{tmp_path}/days")
    days = spark.read.parquet(f"{tmp_path}/days").count()
    assert days == 60 * 7305
    assert sum(f.stat().st_size for f in (tmp_path / "days").glob("*.parquet")) < 2 * days
