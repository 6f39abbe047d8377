"""The cleaning and panel queries agree with their reference SQL run in DuckDB."""

import duckdb
import numpy as np
import pandas as pd
import pytest

from ratecraft.plans import cleaning, cleaning_sql, jobs, panel

# Each query with the SQL that states its result.
QUERIES = {
    "clean_rate_changes": (cleaning.clean_rate_changes, cleaning_sql.CLEAN_RATE_CHANGES_SQL),
    "quarterly_policy_rate": (cleaning.quarterly_policy_rate, cleaning_sql.QUARTERLY_POLICY_RATE_SQL),
    "monthly_policy_rate": (cleaning.monthly_policy_rate, cleaning_sql.MONTHLY_POLICY_RATE_SQL),
    "daily_policy_rate": (cleaning.daily_policy_rate, cleaning_sql.DAILY_POLICY_RATE_SQL),
    "quarterly_saving_ratio": (cleaning.quarterly_saving_ratio, cleaning_sql.QUARTERLY_SAVING_RATIO_SQL),
    "build_quarterly_panel": (jobs.build_quarterly_panel, cleaning_sql.BUILD_QUARTERLY_PANEL_SQL),
    "panel_quarantine": (cleaning.panel_quarantine, cleaning_sql.PANEL_QUARANTINE_SQL),
    "validation_summary": (cleaning.validation_summary, cleaning_sql.VALIDATION_SUMMARY_SQL),
    "rate_as_of": (cleaning.rate_as_of, cleaning_sql.RATE_AS_OF_SQL),
    "policy_change_calendar": (cleaning.policy_change_calendar, cleaning_sql.POLICY_CHANGE_CALENDAR_SQL),
    "feed_file_profile": (cleaning.feed_file_profile, cleaning_sql.FEED_FILE_PROFILE_SQL),
    "panel_describe": (panel.panel_describe, cleaning_sql.PANEL_DESCRIBE_SQL),
    "panel_gaps": (panel.panel_gaps, cleaning_sql.PANEL_GAPS_SQL),
    "panel_head_tail": (panel.panel_head_tail, cleaning_sql.PANEL_HEAD_TAIL_SQL),
    "panel_calendar_lags": (panel.panel_calendar_lags, cleaning_sql.PANEL_CALENDAR_LAGS_SQL),
    "regime_periods": (panel.regime_periods, cleaning_sql.REGIME_PERIODS_SQL),
    "panel_without_regime": (panel.panel_without_regime, cleaning_sql.PANEL_WITHOUT_REGIME_SQL),
    "regime_period_means": (panel.regime_period_means, cleaning_sql.REGIME_PERIOD_MEANS_SQL),
    "regional_dispersion": (panel.regional_dispersion, cleaning_sql.REGIONAL_DISPERSION_SQL),
}

TABLES = ("economies", "regimes", "model_specs", "rate_series", "rate_log", "accounts_quarterly", "accounts_annual")


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if not pd.api.types.is_float_dtype(out[c]):
            out[c] = out[c].astype(str).replace({"NaT": "None", "nan": "None", "<NA>": "None"})
    keys = [c for c in out.columns if not pd.api.types.is_float_dtype(out[c])]
    return out.sort_values(keys).reset_index(drop=True)


@pytest.fixture(scope="module")
def duck(data_root):
    def connect(folder):
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_root / folder / t}.parquet'")
        return con

    return connect


# "odd" holds the tables with nulls, repeated rows and repeated keys.
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, duck, data_root, folder, name):
    if not (data_root / folder).is_dir():
        pytest.skip(f"no {folder} tables")
    query, sql = QUERIES[name]
    want = _normal(duck(folder).execute(sql).df())
    got = _normal(query(spark, str(data_root / folder)).toPandas())
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    for c in got.columns:
        if pd.api.types.is_float_dtype(want[c]) or pd.api.types.is_float_dtype(got[c]):
            a = pd.to_numeric(want[c], errors="coerce").to_numpy(float)
            b = pd.to_numeric(got[c], errors="coerce").to_numpy(float)
            np.testing.assert_allclose(b, a, rtol=1e-9, atol=1e-9, equal_nan=True, err_msg=c)
        else:
            assert got[c].tolist() == want[c].tolist(), c
