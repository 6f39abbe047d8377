"""The cleaning job: raw feed lines and release vintages to a validated quarterly panel.

Flow: rate_log lines -> clean changes (one per series and date) -> validity
intervals -> day-weighted quarterly policy rate per economy. Account vintages ->
latest vintage per region and quarter -> saving ratio. The two meet in an
inner join on economy and quarter, are validated, and the valid rows are
written as the clean panel; the rest go to a quarantine with the broken rule.

Every function here is lazy and returns a DataFrame. Functions named
``*_from`` take input frames, so the same logic serves full rebuilds,
point-in-time rebuilds and incremental refreshes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.parsing import (
    parse_amount,
    parse_feed_date,
    parse_period_quarter,
    parse_plain_decimal,
    strip_text,
)
from ratecraft.functions.periods import (
    first_period_on_or_after,
    period_step,
    quarter_label,
    round_half_even,
)
from ratecraft.operators.resample import (
    change_intervals,
    change_period_sums,
    clip_interval,
    day_weighted_means,
    expand_days,
    latest_per_date,
    period_overlaps,
    value_as_of,
)
from ratecraft.sources.tables import FEED_TEXT_COLUMNS, read_table, require_tables

# Validation rules of the clean panel, with inclusive bounds.
CASH_RATE_RANGE = (0.0, 20.0)
SAVING_RATE_RANGE = (-20.0, 40.0)
RULES = ("null_cash_rate", "null_saving_rate", "cash_rate_range", "saving_rate_range")

#: Feed lines that one task tells apart at a time.
LINES_PER_TASK = 500_000

CLEANING_INPUTS = ("rate_log", "economies", "accounts_quarterly", "accounts_annual")


@dataclass
class Inputs:
    """The raw tables of one cleaning run, optionally cut at a point in time."""

    rate_log: DataFrame
    economies: DataFrame
    accounts_quarterly: DataFrame
    accounts_annual: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str, as_of: str | None = None) -> Inputs:
        t = require_tables(spark, tables_dir, CLEANING_INPUTS)
        inputs = cls(t["rate_log"], t["economies"], t["accounts_quarterly"], t["accounts_annual"])
        return inputs.known_at(as_of) if as_of is not None else inputs

    def known_at(self, as_of: str) -> Inputs:
        """Only the lines loaded and vintages published by ``as_of``."""
        ts = F.lit(as_of).cast("timestamp_ntz")
        return Inputs(
            self.rate_log.where(F.col("loaded_at") <= ts),
            self.economies,
            self.accounts_quarterly.where(F.col("published_at") <= ts),
            self.accounts_annual.where(F.col("published_at") <= ts),
        )


# ---------------------------------------------------------------- rate changes


def parsed_feed_lines(lines: DataFrame) -> DataFrame:
    """Feed lines with ``effective_date`` and ``rate`` parsed (NULL where invalid)."""
    return lines.select(
        "line_id",
        "file_name",
        "line_no",
        "series_id",
        "economy_id",
        parse_feed_date("date_text").alias("effective_date"),
        parse_plain_decimal("rate_text").alias("rate"),
        *FEED_TEXT_COLUMNS,
    )


def clean_rate_changes_from(lines: DataFrame, keep_line_id: bool = False) -> DataFrame:
    """One clean change per series and effective date.

    Lines whose date or rate does not parse are not changes (metadata, blank,
    padding, ranges in words, n/a, TBA). Copies of a line count once, and of
    several valid lines for one date the largest line_no wins (line_id breaks
    any remaining tie so the result never depends on scan order).
    """
    valid = lines.select(
        "series_id",
        "economy_id",
        "line_no",
        "line_id",
        parse_feed_date("date_text").alias("effective_date"),
        parse_plain_decimal("rate_text").alias("rate"),
    ).where(F.col("effective_date").isNotNull() & F.col("rate").isNotNull())
    best = latest_per_date(valid, ["series_id"], "effective_date", ["line_no", "line_id"])
    return best.select(
        F.col("series_id").cast("long"),
        F.col("economy_id").cast("long"),
        "effective_date",
        F.col("rate").cast("double"),
        F.col("line_no").cast("int"),
        *([F.col("line_id").cast("long")] if keep_line_id else []),
    )


def lines_by_series(rate_log: DataFrame) -> DataFrame:
    """Feed lines dealt out by series, to more tasks the more there are.

    A task then cleans a bounded number of lines, however large the files are, and
    later steps that go series by series need no further exchange.
    """
    return rate_log.repartition(1 + rate_log.count() // LINES_PER_TASK, "series_id")


def clean_rate_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rate changes of every series in the feeds."""
    return clean_rate_changes_from(lines_by_series(read_table(spark, tables_dir, "rate_log")))


def policy_lines(rate_log: DataFrame, economies: DataFrame) -> DataFrame:
    """Only the feed lines of the economies' policy series, chosen before any parsing.

    Changes are cleaned per series, so dropping the other series first changes
    nothing in the policy series and spares parsing and de-duplicating the
    lender feeds. The lowest and highest policy series id, one row, become a
    range filter that reaches the Parquet scan; a semi-join picks the series.
    """
    low, high = economies.agg(F.min("policy_series_id"), F.max("policy_series_id")).first()
    keys = economies.select(F.col("policy_series_id").alias("series_id")).distinct()
    return rate_log.where(F.col("series_id").between(F.lit(low), F.lit(high))).join(keys, "series_id", "left_semi")


def policy_changes_from(changes: DataFrame, economies: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Changes of each economy's policy series, with its calendar bounds. `also` names further keys of both sides."""
    eco = economies.select(
        "economy_id",
        *also,
        F.col("policy_series_id").alias("series_id"),
        "calendar_start",
        "calendar_end",
    )
    return changes.drop("economy_id").join(eco, ["series_id", *also])


# ---------------------------------------------------------- day-weighted rates


def _period_spine(economies: DataFrame, period: str, out: str, also: Sequence[str] = ()) -> DataFrame:
    """Per economy, every period whose first day lies in [calendar_start, calendar_end]."""
    first = first_period_on_or_after("calendar_start", period)
    seq = F.when(first <= F.col("calendar_end"), F.sequence(first, F.col("calendar_end"), period_step(period)))
    return economies.select("economy_id", *also, F.explode(seq).alias(out))


def policy_period_rate_from(changes: DataFrame, economies: DataFrame, period: str, out: str, also: Sequence[str] = ()) -> DataFrame:
    """Day-weighted mean policy rate per economy and calendar period.

    A change counts from its own date and holds until the next one, so changes
    before the calendar seed its first days and later changes still apply. Days
    before the first change are not covered; a period without covered days has
    a NULL rate and covered_days 0. Keys in `also`, such as a snapshot's day, set
    further copies of the log apart.
    """
    keys = ["economy_id", *also]
    pol = change_intervals(policy_changes_from(changes, economies, also), keys)
    a, b = clip_interval(F.col("effective_date"), F.col("valid_to"), F.col("calendar_start"), F.col("calendar_end"))
    clipped = pol.select(*keys, "rate", a.alias("a"), b.alias("b"))
    sums = day_weighted_means(period_overlaps(clipped, "a", "b", period, out), keys, "rate", out)
    spine = _period_spine(economies, period, out, also)
    rate = round_half_even(F.try_divide(F.col("value_days"), F.col("covered_days")), 4)
    return spine.join(sums, [*keys, out], "left").select(
        F.col("economy_id").cast("long"),
        *also,
        out,
        F.when(F.col("covered_days") > 0, rate).alias("rate"),
        F.coalesce(F.col("covered_days"), F.lit(0)).cast("int").alias("covered_days"),
    )


def quarterly_policy_rate_from(inputs: Inputs) -> DataFrame:
    return policy_quarters_from(clean_rate_changes_from(policy_lines(inputs.rate_log, inputs.economies)), inputs.economies)


def policy_quarters_from(changes: DataFrame, economies: DataFrame) -> DataFrame:
    """Day-weighted mean policy rate per economy and calendar quarter, from clean changes."""
    q = policy_period_rate_from(changes, economies, "quarter", "quarter_start")
    return q.select(
        "economy_id",
        "quarter_start",
        quarter_label("quarter_start").alias("quarter"),
        F.col("rate").alias("cash_rate"),
        "covered_days",
    )


def quarterly_policy_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-weighted mean policy rate per economy and calendar quarter."""
    return quarterly_policy_rate_from(Inputs.load(spark, tables_dir))


def monthly_policy_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-weighted mean policy rate per economy and calendar month."""
    inputs = Inputs.load(spark, tables_dir)
    changes = clean_rate_changes_from(policy_lines(inputs.rate_log, inputs.economies))
    return policy_period_rate_from(changes, inputs.economies, "month", "month_start")


def _series_calendars(rate_series: DataFrame, economies: DataFrame) -> DataFrame:
    """Economy, kind and calendar end of every series: the small side of a join with the series' changes."""
    return rate_series.select("series_id", F.col("economy_id").alias("series_economy"), "kind").join(
        economies.select(F.col("economy_id").alias("series_economy"), "calendar_end"), "series_economy"
    ).hint("shuffle_hash")


def series_intervals_from(changes: DataFrame, rate_series: DataFrame, economies: DataFrame) -> DataFrame:
    """Validity intervals of every series' changes, cut at its economy's calendar end."""
    iv = change_intervals(changes.join(_series_calendars(rate_series, economies), "series_id"), ["series_id"])
    a, b = clip_interval(F.col("effective_date"), F.col("valid_to"), None, F.col("calendar_end"))
    return iv.select(
        "series_id",
        F.col("series_economy").alias("economy_id"),
        "kind",
        "effective_date",
        "rate",
        a.alias("a"),
        b.alias("b"),
    )


def quarterly_series_rate_from(changes: DataFrame, rate_series: DataFrame, economies: DataFrame) -> DataFrame:
    """Day-weighted quarterly mean rate of every series, from its first change's quarter."""
    log = changes.select("series_id", "effective_date", "rate").join(_series_calendars(rate_series, economies), "series_id")
    sums = change_period_sums(log.withColumnRenamed("series_economy", "economy_id"), ["series_id"], "effective_date", "rate", "calendar_end", "quarter", "quarter_start")
    return sums.select(
        F.col("series_id").cast("long"),
        F.col("economy_id").cast("long"),
        "kind",
        "quarter_start",
        quarter_label("quarter_start").alias("quarter"),
        F.when(
            F.col("covered_days") > 0,
            round_half_even(F.try_divide(F.col("value_days"), F.col("covered_days")), 4),
        ).alias("rate"),
        F.col("covered_days").cast("int"),
    )


def quarterly_series_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-weighted quarterly mean rate for every series, lender products included."""
    t = require_tables(spark, tables_dir, ("rate_log", "rate_series", "economies"))
    changes = clean_rate_changes_from(lines_by_series(t["rate_log"]))
    return quarterly_series_rate_from(changes, t["rate_series"], t["economies"])


def daily_series_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate in force on every day of every series, first change to calendar end.

    Changes are put in order of their dates first: neighbouring rows then share
    their days, which files store as short references instead of whole dates.
    """
    t = require_tables(spark, tables_dir, ("rate_log", "rate_series", "economies"))
    iv = series_intervals_from(clean_rate_changes_from(lines_by_series(t["rate_log"])), t["rate_series"], t["economies"])
    days = expand_days(iv.sortWithinPartitions("a", "b"), "a", "b")
    return days.select(
        "series_id",
        "day",
        "rate",
        (F.col("day") == F.col("effective_date")).alias("changed"),
    )


def daily_policy_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The policy rate in force on every day of each economy's calendar; NULL before the first change."""
    inputs = Inputs.load(spark, tables_dir)
    pol = change_intervals(
        policy_changes_from(clean_rate_changes_from(policy_lines(inputs.rate_log, inputs.economies)), inputs.economies),
        ["economy_id"],
    )
    a, b = clip_interval(F.col("effective_date"), F.col("valid_to"), F.col("calendar_start"), F.col("calendar_end"))
    covered = pol.select("economy_id", "effective_date", "rate", a.alias("a"), b.alias("b"))
    first = pol.groupBy("economy_id").agg(F.min("effective_date").alias("first_change"))
    eco = inputs.economies.select("economy_id", "calendar_start", "calendar_end").join(first, "economy_id", "left")
    end_excl = F.date_add(F.col("calendar_end"), 1)
    before_first = eco.select(
        "economy_id",
        F.lit(None).cast("date").alias("effective_date"),
        F.lit(None).cast("double").alias("rate"),
        F.col("calendar_start").alias("a"),
        F.least(F.coalesce(F.col("first_change"), end_excl), end_excl).alias("b"),
    )
    days = expand_days(covered.unionByName(before_first), "a", "b")
    return days.select(
        F.col("economy_id").cast("long"),
        "day",
        "rate",
        F.coalesce(F.col("day") == F.col("effective_date"), F.lit(False)).alias("changed"),
    )


def rate_as_of(spark: SparkSession, tables_dir: str, at: str = "2019-12-31") -> DataFrame:
    """The rate each series had in force on date ``at``, and since when."""
    t = require_tables(spark, tables_dir, ("rate_log", "rate_series"))
    changes = clean_rate_changes_from(lines_by_series(t["rate_log"]))
    latest = value_as_of(changes, ["series_id"], "effective_date", ["rate"], F.lit(at).cast("date"))
    return t["rate_series"].select(F.col("series_id").cast("long"), F.col("economy_id").cast("long")).join(
        latest, "series_id", "left"
    ).select("series_id", "economy_id", "rate", "since")


def policy_change_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per economy and quarter, how often and how far the policy rate moved."""
    inputs = Inputs.load(spark, tables_dir)
    pol = policy_changes_from(clean_rate_changes_from(policy_lines(inputs.rate_log, inputs.economies)), inputs.economies)
    from ratecraft.operators.features import series_window

    prev = F.lag("rate").over(series_window(["economy_id"], "effective_date"))
    moves = pol.select("economy_id", "effective_date", "calendar_start", "calendar_end", (F.col("rate") - prev).alias("move"))
    moves = moves.where(
        F.col("move").isNotNull()
        & (F.col("move") != 0)
        & F.col("effective_date").between(F.col("calendar_start"), F.col("calendar_end"))
    )
    largest = F.min_by(F.col("move"), F.struct(-F.abs(F.col("move")), F.col("effective_date")))
    return moves.groupBy("economy_id", F.trunc("effective_date", "quarter").alias("quarter_start")).agg(
        F.count("*").alias("changes"),
        F.sum("move").alias("total_move"),
        largest.alias("largest_move"),
    )


# ------------------------------------------------------------- feed profiling


LINE_KINDS = ("data", "unparsed", "blank", "bad_value")


def feed_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed file: distinct lines by kind (data, metadata, blank, bad value), span and range."""
    log = read_table(spark, tables_dir, "rate_log")
    lines = parsed_feed_lines(log)
    blank = F.lit(True)
    for c in FEED_TEXT_COLUMNS:
        blank = blank & (F.coalesce(strip_text(c), F.lit("")) == "")
    kind = (
        F.when(blank, LINE_KINDS.index("blank"))
        .when(F.col("effective_date").isNull(), LINE_KINDS.index("unparsed"))
        .when(F.col("rate").isNull(), LINE_KINDS.index("bad_value"))
        .otherwise(LINE_KINDS.index("data"))
    )
    # Copies of a line are identical, so the first level reduces them to one row
    # per line (counting the copies) before the per-file totals. Nearly all lines
    # are distinct: they are dealt out first, to more tasks the more there are.
    parsed = lines.select("file_name", "line_id", "series_id", kind.alias("kind"), "effective_date", "rate")
    per_line = parsed.repartition(1 + log.count() // LINES_PER_TASK, "file_name", "line_id").groupBy("file_name", "line_id").agg(
        F.count("*").alias("copies"),
        F.first("series_id").alias("series_id"),
        F.first("kind").alias("kind"),
        F.first("effective_date").alias("effective_date"),
        F.first("rate").alias("rate"),
    )
    is_data = F.col("kind") == LINE_KINDS.index("data")

    def n(k: str) -> Column:
        return F.count_if(F.col("kind") == LINE_KINDS.index(k)).cast("long")

    return per_line.groupBy("file_name").agg(
        F.first("series_id").cast("long").alias("series_id"),
        F.count("*").alias("lines"),
        (F.sum("copies") - F.count("*")).cast("long").alias("repeated_rows"),
        n("data").alias("data_lines"),
        n("unparsed").alias("unparsed_lines"),
        n("blank").alias("blank_lines"),
        n("bad_value").alias("bad_value_lines"),
        F.min(F.when(is_data, F.col("effective_date"))).alias("first_date"),
        F.max(F.when(is_data, F.col("effective_date"))).alias("last_date"),
        F.min(F.when(is_data, F.col("rate"))).alias("min_rate"),
        F.max(F.when(is_data, F.col("rate"))).alias("max_rate"),
    )


# -------------------------------------------------------------- saving ratio


def _latest_vintage(rows: DataFrame, value_cols: list[str], also: Sequence[str] = ()) -> DataFrame:
    """Per region, quarter and key in `also`, the row with the latest published_at (ties: larger row_id)."""
    keyed = rows.select(
        "economy_id",
        "region_code",
        parse_period_quarter("period_text").alias("quarter_start"),
        "published_at",
        "row_id",
        *value_cols,
        *also,
    ).where(F.col("quarter_start").isNotNull())
    return latest_per_date(keyed, ["region_code", *also], "quarter_start", ["published_at", "row_id"])


def saving_ratio_quarterly_from(accounts_quarterly: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Saving ratio from the quarterly accounts: 100 x net saving / disposable income.

    Amounts are parsed before the vintages are grouped: every later use of the ratio, such as
    each validation rule, would otherwise parse the texts again.
    """
    ratio = F.try_divide(F.lit(100.0) * parse_amount("net_saving_text"), parse_amount("disposable_income_text"))
    kept = _latest_vintage(accounts_quarterly.withColumn("raw_rate", ratio), ["raw_rate"], also)
    return kept.select(
        "economy_id", "region_code", "quarter_start", "raw_rate", F.lit("quarterly").alias("frequency"),
        "published_at", "row_id", *also,
    )


def saving_ratio_annual_from(accounts_annual: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Saving ratio from the annual fallback release, stamped on the quarter of its June period."""
    kept = _latest_vintage(accounts_annual.withColumn("raw_rate", parse_amount("saving_ratio_text")), ["raw_rate"], also)
    return kept.select(
        "economy_id",
        "region_code",
        "quarter_start",
        "raw_rate",
        F.lit("annual").alias("frequency"),
        "published_at",
        "row_id",
        *also,
    )


def preferred_vintages_from(accounts_quarterly: DataFrame, accounts_annual: DataFrame, economies: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Latest vintage per region, quarter and key in `also` from each economy's preferred release, unrounded."""
    pref = economies.select("economy_id", "preferred_release")
    quarterly_eco = pref.where(F.col("preferred_release") == "quarterly").select("economy_id")
    annual_eco = pref.where(F.col("preferred_release") != "quarterly").select("economy_id")
    q = saving_ratio_quarterly_from(accounts_quarterly.join(quarterly_eco, "economy_id", "left_semi"), also)
    a = saving_ratio_annual_from(accounts_annual.join(annual_eco, "economy_id", "left_semi"), also)
    return q.unionByName(a)


def format_saving_ratio(vintages: DataFrame) -> DataFrame:
    """The published columns of the saving ratio: label, rounding to two places."""
    return vintages.select(
        F.col("economy_id").cast("long"),
        "region_code",
        "quarter_start",
        quarter_label("quarter_start").alias("quarter"),
        round_half_even("raw_rate", 2).alias("saving_rate"),
        "frequency",
        "published_at",
    )


def quarterly_saving_ratio_from(inputs: Inputs) -> DataFrame:
    """Saving ratio per region and quarter from each economy's preferred release."""
    return format_saving_ratio(
        preferred_vintages_from(inputs.accounts_quarterly, inputs.accounts_annual, inputs.economies)
    )


def quarterly_saving_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Household saving ratio per region and quarter from the latest release vintage."""
    return quarterly_saving_ratio_from(Inputs.load(spark, tables_dir))


# ------------------------------------------------------- join and validation


def joined_panel_from(inputs: Inputs) -> DataFrame:
    """Saving ratio and policy rate per region and quarter, before validation.

    The policy side has one row per economy and quarter (a few thousand rows
    whatever the data volume), so that side is broadcast and the growing
    saving side stays where it is.
    """
    return join_saving_policy(quarterly_saving_ratio_from(inputs), quarterly_policy_rate_from(inputs))


def join_saving_policy(saving: DataFrame, policy_quarters: DataFrame) -> DataFrame:
    """Inner join of formatted saving ratios and quarterly policy rates on economy and quarter."""
    policy = policy_quarters.select("economy_id", "quarter_start", "cash_rate")
    return saving.join(F.broadcast(policy), ["economy_id", "quarter_start"], "inner").select(
        "economy_id",
        "region_code",
        F.col("quarter_start").alias("date"),
        "quarter",
        "cash_rate",
        "saving_rate",
        "frequency",
    )


def rule_flags() -> dict[str, Column]:
    """Each validation rule as a boolean column: true when the row breaks it."""
    c, s = F.col("cash_rate"), F.col("saving_rate")
    return {
        "null_cash_rate": c.isNull(),
        "null_saving_rate": s.isNull(),
        "cash_rate_range": c.isNotNull() & ~c.between(*CASH_RATE_RANGE),
        "saving_rate_range": s.isNotNull() & ~s.between(*SAVING_RATE_RANGE),
    }


def is_valid() -> Column:
    broken = F.lit(False)
    for flag in rule_flags().values():
        broken = broken | flag
    return ~broken


PANEL_COLUMNS = ("economy_id", "region_code", "date", "quarter", "cash_rate", "saving_rate", "frequency")


def panel_from(inputs: Inputs) -> DataFrame:
    """The valid joined rows: the clean panel, unwritten."""
    return joined_panel_from(inputs).where(is_valid()).select(*PANEL_COLUMNS)


def clean_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean panel computed once and checkpointed, for queries that read it several times.

    The panel has one row per region and quarter, far smaller than the feeds
    and releases it comes from, so it is the natural point to cut lineage.
    """
    from ratecraft.session import materialize

    return materialize(panel_from(Inputs.load(spark, tables_dir)))


def quarantine_of(joined: DataFrame) -> DataFrame:
    """One row per region, quarter and broken rule, values copied from the join."""
    flags = rule_flags()
    broken = F.filter(
        F.array(*[F.when(flag, F.lit(name)) for name, flag in flags.items()]), lambda r: r.isNotNull()
    )
    return joined.select(
        "economy_id", "region_code", "date", "cash_rate", "saving_rate", F.explode(broken).alias("rule")
    )


def validation_summary_of(joined: DataFrame) -> DataFrame:
    """Rows and rule violations per economy, four rules per economy, zeros included."""
    flags = rule_flags()
    counts = joined.groupBy("economy_id").agg(
        F.count("*").alias("rows"), *[F.count_if(flag).alias(name) for name, flag in flags.items()]
    )
    stacked = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("long").alias("violations")) for n in flags])
    return counts.select("economy_id", F.col("rows").cast("long"), F.inline(stacked)).select(
        "economy_id", "rule", "rows", "violations"
    )


def panel_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined region-quarters that fail validation, one row per broken rule."""
    return quarantine_of(joined_panel_from(Inputs.load(spark, tables_dir)))


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of validation failures per economy and rule."""
    return validation_summary_of(joined_panel_from(Inputs.load(spark, tables_dir)))


def panel_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and measured column: rows, span, nulls, range, quarantined rows and type."""
    joined = joined_panel_from(Inputs.load(spark, tables_dir))
    flags = rule_flags()
    types = {f.name: f.dataType.simpleString().upper() for f in joined.schema.fields}
    per_col = []
    for col in ("cash_rate", "saving_rate"):
        flagged = flags[f"null_{col}"] | flags[f"{col}_range"]
        per_col.append(
            F.struct(
                F.lit(col).alias("column_name"),
                F.lit(types[col]).alias("data_type"),
                F.count_if(F.col(col).isNull()).cast("long").alias("nulls"),
                F.min(col).alias("min_value"),
                F.max(col).alias("max_value"),
                F.count_if(flagged).cast("long").alias("flagged"),
            )
        )
    agg = joined.groupBy("region_code").agg(
        F.count("*").alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.array(*per_col).alias("_cols"),
    )
    return agg.select("region_code", "rows", "first_date", "last_date", F.inline("_cols")).select(
        "region_code", "column_name", "data_type", F.col("rows").cast("long"), "first_date", "last_date",
        "nulls", "min_value", "max_value", "flagged",
    )
