"""The cleaning job on made-up raw files: marks, quotes, metadata lines, corrections and missing sources."""

import datetime as dt

import pytest
from ratecraft.sources.tables import read_change_log

TITLE = "".join(f'"Title, part {k}"\n' for k in range(9))


def wide(period, cells, width):
    line = [""] * width
    line[0] = period
    for place, value in cells.items():
        line[place] = f'"{value}"'
    return ",".join(line) + "\n"


@pytest.fixture()
def economies(spark):
    rows = [(1, 101, dt.date(2020, 1, 1), dt.date(2020, 12, 31)), (2, 102, dt.date(2020, 1, 1), dt.date(2020, 12, 31))]
    return spark.createDataFrame(rows, "economy_id long, policy_series_id long, calendar_start date, calendar_end date")


@pytest.fixture()
def files(tmp_path):
    feeds, quarterly, annual = (tmp_path / name for name in ("feeds/bank", "quarterly", "annual"))
    for folder in (feeds, quarterly, annual):
        folder.mkdir(parents=True)
    (feeds / "s101.csv").write_text('﻿"01-Jan-2020",,"1.00",,,,,"a, note"\n\n01-Apr-2020,+1.00,2.00\n01-Apr-2020,+1.50,2.50\n01-Jul-2020,,n/a\n', encoding="utf-8")
    (feeds / "s102.csv").write_text(TITLE + "2020-01-01,,30.00\n2020-04-01,,4.00\n", encoding="utf-8")
    (feeds / "s999.csv").write_text("2020-01-01,,9.00\n", encoding="utf-8")
    both = wide("Mar-2020", {74: "1,000.0", 76: "100"}, 90) + wide("Jun-2020", {74: "2000", 76: ".."}, 90) + wide("Sep-2020", {74: "2000", 76: "300"}, 90)
    (quarterly / "e1_AAA-0000001.csv").write_text("﻿" + TITLE + "Period\n" + both, encoding="utf-8")
    (annual / "e1_AAA-0000001.csv").write_text(TITLE + wide("Jun-2020", {35: "7.00"}, 40), encoding="utf-8")
    (annual / "e2_BBB-0000002.csv").write_text(TITLE + wide("Jun-2020", {35: "8.25"}, 40), encoding="utf-8")
    return tmp_path


def test_looking_for_lines_reads_only_the_first_files(spark, tmp_path):
    for k in range(40):
        (tmp_path / f"s{k}.csv").write_text("2020-01-01,,1.00\n")
    spark.sparkContext.setJobGroup("look-for-lines", "read a folder")
    read_change_log(spark, str(tmp_path))
    spark.sparkContext.setJobGroup("", "")
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("look-for-lines") for s in tracker.getJobInfo(job).stageIds]
    assert sum(stage.numTasks for stage in stages if stage) == 1
