"""Analysis jobs on a panel that the cleaning job wrote before."""

import shutil

from ratecraft.plans import jobs


def test_written_panel_replaces_the_raw_tables(spark, small_tables, tmp_path):
    jobs.run_cleaning(spark, small_tables, str(tmp_path / "cleaning"))
    (tmp_path / "settings").mkdir()
    for name in ("regimes.parquet", "model_specs.parquet"):
        shutil.copy(f"{small_tables}/{name}", tmp_path / "settings" / name)
    found = jobs.difference_analysis_job(spark, str(tmp_path / "settings"), str(tmp_path / "a"), str(tmp_path / "cleaning" / "panel"))
    wanted = jobs.difference_analysis_job(spark, small_tables, str(tmp_path / "b"))
    order = ["region_code", "spec_id"]
    rounded = [[tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.orderBy(*order).collect()] for df in (found, wanted)]
    assert rounded[0] == rounded[1] and rounded[0]
