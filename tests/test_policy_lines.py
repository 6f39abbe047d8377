"""Policy lines are chosen before parsing, and the panel join leaves the growing side in place."""

from ratecraft.plans import cleaning


def test_only_policy_series_are_kept(spark, small_tables):
    inputs = cleaning.Inputs.load(spark, small_tables)
    kept = cleaning.policy_lines(inputs.rate_log, inputs.economies).select("series_id").distinct()
    policy = inputs.economies.select("policy_series_id").distinct()
    assert kept.subtract(policy.withColumnRenamed("policy_series_id", "series_id")).count() == 0


def test_panel_join_broadcasts_the_policy_side(spark):
    saving = spark.createDataFrame([(1, "r", "2000-01-01", "q", 1.0, "f")], "economy_id long, region_code string, quarter_start string, quarter string, saving_rate double, frequency string")
    policy = spark.range(10).selectExpr("id as economy_id", "'2000-01-01' as quarter_start", "1.0 as cash_rate")
    plan = cleaning.join_saving_policy(saving, policy)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "BuildRight" in plan and "Exchange hashpartitioning" not in plan


def test_many_regimes_are_read_whole(spark, tmp_path):
    from ratecraft.plans.dimensions import load_regimes

    rows = spark.range(1500).selectExpr("id as regime_id", "cast(null as long) as economy_id", "'x' as label", "'shock' as kind", "date'2020-01-01' as start_date", "date'2020-06-30' as end_date")
    rows.write.parquet(str(tmp_path / "regimes.parquet"))
    assert len(load_regimes(spark, str(tmp_path))) == 1500


def test_amounts_are_parsed_once_for_all_validation_rules(spark, small_tables):
    panel = cleaning.panel_from(cleaning.Inputs.load(spark, small_tables))
    plan = panel._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("regexp_replace") <= 6


def test_lines_are_cleaned_by_series_in_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 100)
    log = spark.range(1000).selectExpr("id as line_id", "id % 50 as series_id", "1L as economy_id", "cast(id as int) as line_no", "'2020-01-01' as date_text", "'1.0' as rate_text").coalesce(1)
    changes = cleaning.clean_rate_changes_from(cleaning.lines_by_series(log))
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert changes.count() == 50 and plan.count("Exchange") == 1
    assert cleaning.lines_by_series(log).rdd.getNumPartitions() == 11
