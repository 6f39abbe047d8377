"""Reference SQL (DuckDB dialect) stating what the cleaning and panel queries return.

Each constant is one SELECT over views named after the tables. Where it can,
the SQL takes another route than the Spark plan: day-weighted means come from
a daily calendar filled by an ASOF join rather than from validity intervals,
and winners are picked with QUALIFY rather than max_by. Tests compare the
Spark queries with these statements.
"""

from __future__ import annotations


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _amount(x: str) -> str:
    t = f"replace({_trim(x)}, ',', '')"
    return (
        f"(CASE WHEN {x} IS NULL OR {t} IN ('..', 'n.a.', '') "
        f"OR NOT regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN NULL "
        f"ELSE CAST({t} AS DOUBLE) END)"
    )


def _period_quarter(x: str) -> str:
    t = _trim(x)
    return (
        "CAST(date_trunc('quarter', CASE "
        f"WHEN regexp_full_match({t}, '[A-Za-z]{{3}}-[0-9]{{4}}') THEN try_strptime('01-' || {t}, '%d-%b-%Y') "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({t}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}[Qq][1-4]') THEN CAST(make_date(CAST(substr({t}, 1, 4) AS INTEGER), "
        f"(CAST(substr({t}, 6, 1) AS INTEGER) - 1) * 3 + 1, 1) AS TIMESTAMP) "
        "END) AS DATE)"
    )


def _quarter_label(x: str) -> str:
    return f"(strftime({x}, '%Y') || 'Q' || CAST(quarter({x}) AS VARCHAR))"


CLEAN_CHANGES_CTE = f"""
typed_lines AS (
  SELECT series_id, economy_id, line_no, line_id,
    CAST(CASE
      WHEN regexp_full_match({_trim('date_text')}, '[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{4}}') THEN try_strptime({_trim('date_text')}, '%d-%b-%Y')
      WHEN regexp_full_match({_trim('date_text')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({_trim('date_text')}, '%Y-%m-%d')
      WHEN regexp_full_match({_trim('date_text')}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({_trim('date_text')}, '%d/%m/%Y')
    END AS DATE) AS effective_date,
    CASE WHEN regexp_full_match({_trim('rate_text')}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({_trim('rate_text')} AS DOUBLE) END AS rate
  FROM rate_log
),
clean_changes AS (
  SELECT CAST(series_id AS BIGINT) AS series_id, CAST(economy_id AS BIGINT) AS economy_id, effective_date, rate,
         CAST(line_no AS INTEGER) AS line_no
  FROM typed_lines
  WHERE effective_date IS NOT NULL AND rate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY series_id, effective_date ORDER BY line_no DESC, line_id DESC) = 1
)"""

CLEAN_RATE_CHANGES_SQL = f"""
WITH {CLEAN_CHANGES_CTE}
SELECT series_id, economy_id, effective_date, rate, line_no FROM clean_changes
"""

POLICY_QUARTERS_CTE = f"""{CLEAN_CHANGES_CTE},
policy_changes AS (
  SELECT e.economy_id, c.effective_date, c.rate
  FROM clean_changes c JOIN economies e ON c.series_id = e.policy_series_id
),
calendar_days AS (
  SELECT economy_id, CAST(unnest(generate_series(CAST(calendar_start AS TIMESTAMP), CAST(calendar_end AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM economies
),
policy_days AS (
  SELECT d.economy_id, d.day, p.rate, p.effective_date
  FROM calendar_days d ASOF LEFT JOIN policy_changes p ON d.economy_id = p.economy_id AND d.day >= p.effective_date
),
policy_quarters AS (
  SELECT q.economy_id, q.quarter_start, {_quarter_label('q.quarter_start')} AS quarter,
    CASE WHEN q.covered > 0 THEN round_even(q.m * 10000, 0) / 10000 END AS cash_rate,
    CAST(q.covered AS INTEGER) AS covered_days
  FROM (
    SELECT economy_id, CAST(date_trunc('quarter', day) AS DATE) AS quarter_start, avg(rate) AS m, count(rate) AS covered
    FROM policy_days GROUP BY ALL
  ) q JOIN economies e USING (economy_id)
  WHERE q.quarter_start >= e.calendar_start
)"""

QUARTERLY_POLICY_RATE_SQL = f"""
WITH {POLICY_QUARTERS_CTE}
SELECT CAST(economy_id AS BIGINT) AS economy_id, quarter_start, quarter, cash_rate, covered_days FROM policy_quarters
"""

MONTHLY_POLICY_RATE_SQL = f"""
WITH {POLICY_QUARTERS_CTE}
SELECT CAST(m.economy_id AS BIGINT) AS economy_id, m.month_start,
  CASE WHEN m.covered > 0 THEN round_even(m.m * 10000, 0) / 10000 END AS rate, CAST(m.covered AS INTEGER) AS covered_days
FROM (
  SELECT economy_id, CAST(date_trunc('month', day) AS DATE) AS month_start, avg(rate) AS m, count(rate) AS covered
  FROM policy_days GROUP BY ALL
) m JOIN economies e USING (economy_id)
WHERE m.month_start >= e.calendar_start
"""

DAILY_POLICY_RATE_SQL = f"""
WITH {POLICY_QUARTERS_CTE}
SELECT CAST(economy_id AS BIGINT) AS economy_id, day, rate, coalesce(day = effective_date, false) AS changed FROM policy_days
"""

SAVING_RATIO_CTE = f"""
quarterly_rows AS (
  SELECT a.economy_id, a.region_code, a.published_at, a.row_id, {_period_quarter('a.period_text')} AS quarter_start,
    {_amount('a.net_saving_text')} AS ns, {_amount('a.disposable_income_text')} AS di
  FROM accounts_quarterly a JOIN economies e ON a.economy_id = e.economy_id
  WHERE e.preferred_release = 'quarterly'
),
annual_rows AS (
  SELECT a.economy_id, a.region_code, a.published_at, a.row_id, {_period_quarter('a.period_text')} AS quarter_start,
    {_amount('a.saving_ratio_text')} AS sr
  FROM accounts_annual a JOIN economies e ON a.economy_id = e.economy_id
  WHERE e.preferred_release <> 'quarterly'
),
vintages AS (
  SELECT economy_id, region_code, quarter_start, published_at,
    CASE WHEN ns IS NOT NULL AND di IS NOT NULL AND di <> 0 THEN 100.0 * ns / di END AS raw_rate, 'quarterly' AS frequency
  FROM quarterly_rows WHERE quarter_start IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY region_code, quarter_start ORDER BY published_at DESC, row_id DESC) = 1
  UNION ALL
  SELECT economy_id, region_code, quarter_start, published_at, sr AS raw_rate, 'annual' AS frequency
  FROM annual_rows WHERE quarter_start IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY region_code, quarter_start ORDER BY published_at DESC, row_id DESC) = 1
),
saving AS (
  SELECT CAST(economy_id AS BIGINT) AS economy_id, region_code, quarter_start, {_quarter_label('quarter_start')} AS quarter,
    round_even(raw_rate * 100, 0) / 100 AS saving_rate, frequency, published_at
  FROM vintages
)"""

QUARTERLY_SAVING_RATIO_SQL = f"""
WITH {SAVING_RATIO_CTE}
SELECT * FROM saving
"""

PANEL_CTE = f"""{POLICY_QUARTERS_CTE},
{SAVING_RATIO_CTE},
joined AS (
  SELECT s.economy_id, s.region_code, s.quarter_start AS date, s.quarter, p.cash_rate, s.saving_rate, s.frequency
  FROM saving s JOIN policy_quarters p ON s.economy_id = p.economy_id AND s.quarter_start = p.quarter_start
),
flagged AS (
  SELECT *,
    cash_rate IS NULL AS null_cash_rate,
    saving_rate IS NULL AS null_saving_rate,
    cash_rate IS NOT NULL AND NOT (cash_rate BETWEEN 0 AND 20) AS cash_rate_range,
    saving_rate IS NOT NULL AND NOT (saving_rate BETWEEN -20 AND 40) AS saving_rate_range
  FROM joined
),
panel AS (
  SELECT economy_id, region_code, date, quarter, cash_rate, saving_rate, frequency FROM flagged
  WHERE NOT (null_cash_rate OR null_saving_rate OR cash_rate_range OR saving_rate_range)
)"""

BUILD_QUARTERLY_PANEL_SQL = f"""
WITH {PANEL_CTE}
SELECT * FROM panel
"""

PANEL_QUARANTINE_SQL = f"""
WITH {PANEL_CTE}
SELECT economy_id, region_code, date, cash_rate, saving_rate, 'null_cash_rate' AS rule FROM flagged WHERE null_cash_rate
UNION ALL SELECT economy_id, region_code, date, cash_rate, saving_rate, 'null_saving_rate' FROM flagged WHERE null_saving_rate
UNION ALL SELECT economy_id, region_code, date, cash_rate, saving_rate, 'cash_rate_range' FROM flagged WHERE cash_rate_range
UNION ALL SELECT economy_id, region_code, date, cash_rate, saving_rate, 'saving_rate_range' FROM flagged WHERE saving_rate_range
"""

VALIDATION_SUMMARY_SQL = f"""
WITH {PANEL_CTE},
counts AS (
  SELECT economy_id, count(*) AS rows,
    count_if(null_cash_rate) AS a, count_if(null_saving_rate) AS b, count_if(cash_rate_range) AS c, count_if(saving_rate_range) AS d
  FROM flagged GROUP BY economy_id
)
SELECT economy_id, 'null_cash_rate' AS rule, CAST(rows AS BIGINT) AS rows, CAST(a AS BIGINT) AS violations FROM counts
UNION ALL SELECT economy_id, 'null_saving_rate', rows, b FROM counts
UNION ALL SELECT economy_id, 'cash_rate_range', rows, c FROM counts
UNION ALL SELECT economy_id, 'saving_rate_range', rows, d FROM counts
"""

RATE_AS_OF_SQL = f"""
WITH {CLEAN_CHANGES_CTE},
latest AS (
  SELECT series_id, rate, effective_date AS since FROM clean_changes WHERE effective_date <= DATE '2019-12-31'
  QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY effective_date DESC) = 1
)
SELECT CAST(s.series_id AS BIGINT) AS series_id, CAST(s.economy_id AS BIGINT) AS economy_id, l.rate, l.since
FROM rate_series s LEFT JOIN latest l ON s.series_id = l.series_id
"""

POLICY_CHANGE_CALENDAR_SQL = f"""
WITH {CLEAN_CHANGES_CTE},
moves AS (
  SELECT e.economy_id, c.effective_date, e.calendar_start, e.calendar_end,
    c.rate - lag(c.rate) OVER (PARTITION BY e.economy_id ORDER BY c.effective_date) AS move
  FROM clean_changes c JOIN economies e ON c.series_id = e.policy_series_id
)
SELECT CAST(economy_id AS BIGINT) AS economy_id, CAST(date_trunc('quarter', effective_date) AS DATE) AS quarter_start,
  count(*) AS changes, sum(move) AS total_move, arg_min(move, (-abs(move), effective_date)) AS largest_move
FROM moves
WHERE move IS NOT NULL AND move <> 0 AND effective_date BETWEEN calendar_start AND calendar_end
GROUP BY ALL
"""

FEED_FILE_PROFILE_SQL = f"""
WITH {CLEAN_CHANGES_CTE},
distinct_lines AS (SELECT DISTINCT * FROM rate_log),
kinds AS (
  SELECT l.file_name, l.series_id, l.line_id, t.effective_date, t.rate,
    CASE
      WHEN coalesce({_trim('l.date_text')}, '') = '' AND coalesce({_trim('l.change_text')}, '') = ''
       AND coalesce({_trim('l.rate_text')}, '') = '' AND coalesce({_trim('l.other_change_text')}, '') = ''
       AND coalesce({_trim('l.other_rate_text')}, '') = '' AND coalesce({_trim('l.extra_change_text')}, '') = ''
       AND coalesce({_trim('l.extra_rate_text')}, '') = '' AND coalesce({_trim('l.note')}, '') = '' THEN 'blank'
      WHEN t.effective_date IS NULL THEN 'unparsed'
      WHEN t.rate IS NULL THEN 'bad_value'
      ELSE 'data'
    END AS kind
  FROM distinct_lines l JOIN (SELECT DISTINCT line_id, effective_date, rate FROM typed_lines) t ON l.line_id = t.line_id
),
totals AS (SELECT file_name, count(*) AS all_rows FROM rate_log GROUP BY file_name)
SELECT k.file_name, CAST(any_value(k.series_id) AS BIGINT) AS series_id, count(*) AS lines,
  CAST(any_value(t.all_rows) - count(*) AS BIGINT) AS repeated_rows,
  count_if(kind = 'data') AS data_lines, count_if(kind = 'unparsed') AS unparsed_lines,
  count_if(kind = 'blank') AS blank_lines, count_if(kind = 'bad_value') AS bad_value_lines,
  min(effective_date) FILTER (kind = 'data') AS first_date, max(effective_date) FILTER (kind = 'data') AS last_date,
  min(rate) FILTER (kind = 'data') AS min_rate, max(rate) FILTER (kind = 'data') AS max_rate
FROM kinds k JOIN totals t USING (file_name)
GROUP BY k.file_name
"""

PANEL_DESCRIBE_SQL = f"""
WITH {PANEL_CTE},
long AS (
  SELECT region_code, 'cash_rate' AS variable, cash_rate AS value FROM panel
  UNION ALL SELECT region_code, 'saving_rate', saving_rate FROM panel
)
SELECT region_code, variable, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long GROUP BY ALL
"""

PANEL_GAPS_SQL = f"""
WITH {PANEL_CTE},
steps AS (
  SELECT region_code, date, lag(date) OVER (PARTITION BY region_code ORDER BY date) AS gap_start FROM panel
)
SELECT region_code, CAST(unnest(generate_series(CAST(gap_start + INTERVAL 3 MONTH AS TIMESTAMP),
  CAST(date - INTERVAL 3 MONTH AS TIMESTAMP), INTERVAL 3 MONTH)) AS DATE) AS missing_quarter, gap_start
FROM steps WHERE gap_start IS NOT NULL AND gap_start + INTERVAL 3 MONTH < date
"""

PANEL_CALENDAR_LAGS_SQL = f"""
WITH {PANEL_CTE},
lags AS (SELECT CAST(range AS INTEGER) AS lag FROM range(0, 9))
SELECT p.region_code, p.date, l.lag, b.cash_rate AS cash_rate_lag, b.saving_rate AS saving_rate_lag
FROM panel p CROSS JOIN lags l
LEFT JOIN panel b ON b.region_code = p.region_code AND b.date = p.date - l.lag * INTERVAL 3 MONTH
"""

PANEL_HEAD_TAIL_SQL = f"""
WITH {PANEL_CTE},
ranked AS (
  SELECT region_code, date, cash_rate, saving_rate,
    row_number() OVER (PARTITION BY region_code ORDER BY date) AS h,
    row_number() OVER (PARTITION BY region_code ORDER BY date DESC) AS t
  FROM panel
)
SELECT region_code, 'head' AS side, CAST(h AS INTEGER) AS position, date, cash_rate, saving_rate FROM ranked WHERE h <= 5
UNION ALL
SELECT region_code, 'tail', CAST(t AS INTEGER), date, cash_rate, saving_rate FROM ranked WHERE t <= 5
"""

REGIME_PERIODS_SQL = f"""
WITH {PANEL_CTE},
r AS (SELECT * FROM regimes WHERE regime_id = 3)
SELECT p.region_code, p.date,
  CASE WHEN r.economy_id IS NOT NULL AND r.economy_id <> p.economy_id THEN NULL
       WHEN p.date < r.start_date THEN 'before' WHEN p.date <= r.end_date THEN 'during' ELSE 'after' END AS period
FROM panel p, r
"""

PANEL_WITHOUT_REGIME_SQL = f"""
WITH {PANEL_CTE},
r AS (SELECT * FROM regimes WHERE regime_id = 1)
SELECT p.* FROM panel p, r
WHERE NOT ((r.economy_id IS NULL OR r.economy_id = p.economy_id) AND p.date BETWEEN r.start_date AND r.end_date)
"""

REGIME_PERIOD_MEANS_SQL = f"""
WITH {PANEL_CTE},
r AS (SELECT * FROM regimes WHERE regime_id = 3),
labelled AS (
  SELECT p.region_code, p.cash_rate, p.saving_rate,
    CASE WHEN r.economy_id IS NOT NULL AND r.economy_id <> p.economy_id THEN NULL
         WHEN p.date < r.start_date THEN 'before' WHEN p.date <= r.end_date THEN 'during' ELSE 'after' END AS period
  FROM panel p, r
)
SELECT region_code, period, count(*) AS rows, avg(cash_rate) AS mean_cash_rate, avg(saving_rate) AS mean_saving_rate
FROM labelled WHERE period IS NOT NULL GROUP BY ALL
"""

REGIONAL_DISPERSION_SQL = f"""
WITH {PANEL_CTE}
SELECT economy_id, date, count(*) AS regions, max(cash_rate) AS cash_rate, avg(saving_rate) AS mean_saving,
  stddev_samp(saving_rate) AS std_saving, min(saving_rate) AS min_saving, quantile_cont(saving_rate, 0.5) AS median_saving,
  max(saving_rate) AS max_saving
FROM panel GROUP BY ALL
"""
