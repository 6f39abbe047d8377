"""Calendar-quarter lags agree with a brute-force lookup, gaps and nulls included."""

import datetime as dt

from ratecraft.plans.panel import calendar_lags_of


def test_calendar_lags_match_brute_force(spark):
    # Made-up panel rows: a gap in 2000Q3, a year boundary, a null value and a one-row region.
    rows = [
        ("A", dt.date(2000, 1, 1), 5.0, 3.0),
        ("A", dt.date(2000, 4, 1), 5.25, None),
        ("A", dt.date(2000, 10, 1), 5.5, 2.5),
        ("A", dt.date(2001, 1, 1), 5.5, 2.0),
        ("A", dt.date(2002, 1, 1), 4.0, 4.0),
        ("B", dt.date(1999, 10, 1), 1.0, -1.5),
    ]
    panel = spark.createDataFrame(rows, "region_code string, date date, cash_rate double, saving_rate double")
    got = {
        (r["region_code"], r["date"], r["lag"]): (r["cash_rate_lag"], r["saving_rate_lag"])
        for r in calendar_lags_of(panel, max_lag=8).collect()
    }
    by_key = {(r[0], r[1].year * 4 + (r[1].month - 1) // 3): (r[2], r[3]) for r in rows}
    want = {}
    for region, date, _, _ in rows:
        q = date.year * 4 + (date.month - 1) // 3
        for k in range(9):
            want[(region, date, k)] = by_key.get((region, q - k), (None, None))
    assert got == want
    # 2000Q4 one quarter back is the missing 2000Q3, not the 2000Q2 row.
    assert got[("A", dt.date(2000, 10, 1), 1)] == (None, None)
    assert got[("A", dt.date(2000, 10, 1), 2)] == (5.25, None)
