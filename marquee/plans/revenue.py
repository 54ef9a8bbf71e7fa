"""Box-office revenue reports.

Reports arrive daily or for a weekend and carry a noisy cumulative counter
``gross_up_to_date`` per film and country. Summing ``gross_profit`` would
undercount weekend reports, so monthly revenue is recovered from the counter:
the month's highest counter minus the previous observed month's, falling back
to the month's own sum when the counter fell.

Plan shape: one scan of ``revenue`` (only the needed columns reach the Parquet
reader), a partial/final hash aggregate to one row per film, country and month
(map-side combine shrinks the data before the only wide shuffle), then a
``lag`` window over the already small monthly rows, clustered by film and
country. Everything is built-in expressions, so it stays in whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from marquee.functions.calendar import monday_week, report_date, season, season_order, weekday_name
from marquee.functions.text import trim_fold
from marquee.operators.keys import assign_ids
from marquee.sources.tables import TableStore

SERIES = ["film_id", "country"]
PERIOD = ["year", "month"]
MONTHLY_COLUMNS = ["film_id", "country", "year", "month", "monthly_gross"]
SEASONAL_COLUMNS = ["years_ago_4", "years_ago_3", "years_ago_2", "years_ago_1", "current_year"]


def report_periods(revenue: DataFrame) -> DataFrame:
    """Each report with the Tuesday it is booked to and that day's year and month."""
    d = report_date("year", "week")
    return revenue.select(
        "id",
        d.alias("report_date"),
        F.year(d).alias("period_year"),
        F.month(d).alias("period_month"),
    )


def monthly_periods(revenue: DataFrame) -> DataFrame:
    """One row per film, country and report month: highest counter and summed revenue."""
    d = report_date("year", "week")
    return (revenue
            .select(*SERIES, F.year(d).alias("year"), F.month(d).alias("month"),
                    "gross_profit", "gross_up_to_date")
            .groupBy(*SERIES, *PERIOD)
            .agg(F.max("gross_up_to_date").alias("cur"), F.sum("gross_profit").alias("total")))


def _by_month() -> WindowSpec:
    return Window.partitionBy(*SERIES).orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())


def _month_gross(cur: Column, total: Column, prev: Column) -> Column:
    """A month's revenue from its highest counter, its summed revenue and the counter before."""
    return (F.when(prev.isNull(), cur)
            .when(cur > prev, cur - prev)
            .when(cur < prev, total)
            .otherwise(F.lit(0))).cast("long")


def monthly_from_periods(periods: DataFrame) -> DataFrame:
    """Monthly revenue from per-month counters (see :func:`monthly_gross`)."""
    with_prev = periods.withColumn("_prev", F.lag("cur").over(_by_month()))
    return with_prev.select(*SERIES, *PERIOD,
                            _month_gross(F.col("cur"), F.col("total"), F.col("_prev")).alias("monthly_gross"))


def monthly_gross(revenue: DataFrame) -> DataFrame:
    """Monthly revenue per film, country and report month.

    The month is that of the report date derived from ``(year, week)``; the
    stored ``date`` is ignored. With ``cur`` the month's highest counter,
    ``total`` its summed revenue and ``prev`` the counter of the series' latest
    earlier month with reports: ``cur - prev`` when the counter rose, ``total``
    when it fell, 0 when flat and ``cur`` for the first month.
    """
    return monthly_from_periods(monthly_periods(revenue))


def monthly_gross_compat(revenue: DataFrame) -> DataFrame:
    """The original report's literal monthly revenue, made deterministic.

    Reports group by film, country and calendar month only, so equal months of
    different years merge (``year`` is the smallest stored year). Weeks outside
    1..53 give a NULL month. The previous value is taken only from the
    immediately preceding month number (so January never has one), and an
    unchanged counter gives NULL.
    """
    month = F.when(F.col("week").between(1, 53), F.month(report_date("year", "week")))
    grouped = (revenue
               .select(*SERIES, "year", month.alias("month"), "gross_profit", "gross_up_to_date")
               .groupBy(*SERIES, "month")
               .agg(F.min("year").alias("year"),
                    F.max("gross_up_to_date").alias("cur"),
                    F.sum("gross_profit").alias("total")))
    w = Window.partitionBy(*SERIES).orderBy(F.col("month").asc_nulls_first())
    with_prev = grouped.withColumn(
        "_prev", F.when(F.lag("month").over(w) == F.col("month") - 1, F.lag("cur").over(w)))
    cur, total, prev = F.col("cur"), F.col("total"), F.col("_prev")
    gross = (F.when(prev.isNull(), cur)
             .when(cur > prev, cur - prev)
             .when(cur < prev, total))
    return with_prev.select(*SERIES, "year", "month", gross.cast("long").alias("monthly_gross"))


def _as_of_year(as_of: dt.date | Column | None) -> Column:
    if as_of is None:
        return F.year(F.current_date())
    if isinstance(as_of, Column):
        return F.year(as_of)
    return F.lit(as_of.year)


def seasonal_matrix(monthly: DataFrame, as_of: dt.date | Column | None = None,
                    null_month_is_winter: bool = False) -> DataFrame:
    """Season x last-five-years revenue matrix over monthly rows.

    One conditional sum per year column in a single aggregation, so the
    monthly rows are scanned once. Empty cells are NULL; seasons are ordered
    Winter, Spring, Summer, Autumn.
    """
    y = _as_of_year(as_of)
    s = season("month", null_as_winter=null_month_is_winter)
    offsets = [4, 3, 2, 1, 0]
    aggs = [F.sum(F.when(F.col("year") == y - k, F.col("monthly_gross"))).cast("long").alias(name)
            for k, name in zip(offsets, SEASONAL_COLUMNS)]
    return (monthly.select(s.alias("season"), "year", "monthly_gross")
            .where(F.col("season").isNotNull())
            .groupBy("season").agg(*aggs)
            .orderBy(season_order("season")))


def seasonal_gross_5_years(revenue: DataFrame, as_of: dt.date | Column | None = None) -> DataFrame:
    """Season by last-five-years matrix built on :func:`monthly_gross`."""
    return seasonal_matrix(monthly_gross(revenue), as_of)


def seasonal_gross_5_years_compat(revenue: DataFrame, as_of: dt.date | Column | None = None) -> DataFrame:
    """The literal seasonal matrix over :func:`monthly_gross_compat` (NULL month is Winter)."""
    return seasonal_matrix(monthly_gross_compat(revenue), as_of, null_month_is_winter=True)


def country_monthly_gross(monthly: DataFrame) -> DataFrame:
    """Market size per country and month over all films."""
    return (monthly.groupBy("country", "year", "month")
            .agg(F.sum("monthly_gross").cast("long").alias("gross"),
                 F.countDistinct("film_id").alias("films")))


def film_monthly_gross(monthly: DataFrame) -> DataFrame:
    """Monthly revenue per film over all its countries (spellings count separately)."""
    return (monthly.groupBy("film_id", "year", "month")
            .agg(F.sum("monthly_gross").cast("long").alias("gross"),
                 F.countDistinct("country").alias("countries")))


def country_seasonal_gross(monthly: DataFrame) -> DataFrame:
    """Seasonal revenue per country and year."""
    return (monthly.select("country", "year", season("month").alias("season"), "monthly_gross")
            .groupBy("country", "year", "season")
            .agg(F.sum("monthly_gross").cast("long").alias("gross")))


def film_lifetime_gross(revenue: DataFrame) -> DataFrame:
    """Lifetime gross per film and country from the running total, with the report span."""
    return (revenue.groupBy(*SERIES)
            .agg(F.max("gross_up_to_date").alias("lifetime_gross"),
                 F.count(F.lit(1)).alias("reports"),
                 F.min("date").alias("first_date"),
                 F.max("date").alias("last_date")))


def film_gross(revenue: DataFrame) -> DataFrame:
    """Lifetime gross per film: the sum over its countries of the largest running total."""
    return (revenue.groupBy(*SERIES).agg(F.max("gross_up_to_date").alias("g"))
            .groupBy("film_id").agg(F.sum("g").cast("long").alias("film_gross")))


def revenue_calendar_mismatch(revenue: DataFrame) -> DataFrame:
    """Reports whose stored year or week disagrees with their stored date."""
    dy, dw = F.year("date"), monday_week("date")
    return (revenue.where(F.col("date").isNotNull())
            .select("id", "year", "week", dy.alias("date_year"), dw.alias("date_week"))
            .where(~F.col("year").eqNullSafe(F.col("date_year")) | ~F.col("week").eqNullSafe(F.col("date_week"))))


def gross_counter_drops(revenue: DataFrame) -> DataFrame:
    """Days on which a series' cumulative gross falls below its earlier peak.

    Reports are first reduced to one row per film, country and date (partial
    aggregate, so a heavily reported film is combined map-side); the running
    peak then windows over those daily rows, at most one per calendar day of a
    series, however many reports the series has.
    """
    days = (revenue.where(F.col("date").isNotNull())
            .groupBy(*SERIES, "date").agg(F.max("gross_up_to_date").alias("day_total")))
    w = Window.partitionBy(*SERIES).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    peak = F.max("day_total").over(w)
    return (days.select(*SERIES, "date", F.col("day_total").alias("gross_up_to_date"),
                        peak.alias("previous_peak"))
            .where(F.col("gross_up_to_date") < F.col("previous_peak"))
            .withColumn("drop", F.col("previous_peak") - F.col("gross_up_to_date")))


REPORT_CONTENT = ["film_id", "country", "city", "year", "week", "date", "day_of_week", "date_comment",
                  "days_in_theaters", "weeks_in_theaters", "currency", "gross_profit", "screens",
                  "viewers", "gross_up_to_date"]


def revenue_duplicate_reports(revenue: DataFrame) -> DataFrame:
    """Reports resent under a new id, linked to the smallest id of their copies.

    Copies agree on every column except id and the audit times (NULL equals
    NULL, as in grouping). One partial/final aggregate per content group gives
    the smallest id and the number of copies; only groups with copies are
    joined back (on a 64-bit content hash plus a null-safe comparison of every
    column), and that side is small enough for adaptive execution to broadcast
    it, so the reports are not shuffled a second time.
    """
    h = F.xxhash64(*[F.col(c) for c in REPORT_CONTENT])
    keyed = revenue.select("id", *REPORT_CONTENT, h.alias("_h"))
    copied = (keyed.groupBy("_h", *REPORT_CONTENT)
              .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1))
    a, b = keyed.alias("a"), copied.alias("b")
    cond = [F.col("a._h") == F.col("b._h")] + [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in REPORT_CONTENT]
    return (a.join(b, cond, "inner")
            .where(F.col("a.id") > F.col("b.first_id"))
            .select(F.col("a.id").alias("id"), F.col("b.first_id").alias("first_id")))


def revenue_weekdays(revenue: DataFrame) -> DataFrame:
    """Weekday name recomputed from the date, and whether the stored one differs."""
    wd = weekday_name("date")
    return revenue.select("id", wd.alias("day_of_week"),
                          (~F.col("day_of_week").eqNullSafe(wd)).alias("changed"))


def country_spelling_variants(revenue: DataFrame) -> DataFrame:
    """Country spellings that differ only by case or surrounding white space."""
    spellings = (revenue.groupBy(F.col("country").alias("spelling"))
                 .agg(F.count(F.lit(1)).alias("reports"))
                 .withColumn("folded", trim_fold("spelling")))
    w = Window.partitionBy("folded")
    return (spellings.withColumn("_n", F.count(F.lit(1)).over(w))
            .where((F.col("_n") > 1) & F.col("spelling").isNotNull())
            .select("folded", "spelling", "reports"))


def monthly_gross_late_months(revenue: DataFrame, cutoff: dt.datetime | Column) -> DataFrame:
    """Monthly figures that change because reports were created at or after ``cutoff``.

    One scan and one aggregate hold each month's counters twice, over the early
    reports and over all; one window then gives both previous counters. A month
    without early reports has no early version, so the early previous counter
    is that of the latest month before that has one.
    """
    cut = cutoff if isinstance(cutoff, Column) else F.lit(cutoff).cast("timestamp_ntz")
    early = F.coalesce(F.col("created_at") < cut, F.lit(True))
    d = report_date("year", "week")
    months = (revenue
              .select(*SERIES, F.year(d).alias("year"), F.month(d).alias("month"),
                      "gross_profit", "gross_up_to_date", early.alias("_early"))
              .groupBy(*SERIES, *PERIOD)
              .agg(F.max("gross_up_to_date").alias("cur"), F.sum("gross_profit").alias("total"),
                   F.max("_early").alias("_early"),
                   F.max(F.when(F.col("_early"), F.col("gross_up_to_date"))).alias("_early_cur"),
                   F.sum(F.when(F.col("_early"), F.col("gross_profit"))).alias("_early_total")))
    w = _by_month()
    seen = F.when(F.col("_early"), F.struct("_early_cur"))
    both = months.withColumns({
        "_prev": F.lag("cur").over(w),
        "_early_prev": F.last(seen, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))["_early_cur"],
    })
    before = F.when(F.col("_early"), _month_gross(F.col("_early_cur"), F.col("_early_total"), F.col("_early_prev")))
    after = _month_gross(F.col("cur"), F.col("total"), F.col("_prev"))
    return (both.select(*SERIES, *PERIOD, "_early", before.alias("before_gross"), after.alias("after_gross"))
            .where(~F.col("_early") | ~F.col("before_gross").eqNullSafe(F.col("after_gross")))
            .drop("_early"))


def assign_revenue_ids(revenue: DataFrame) -> DataFrame:
    """Dense ids in arrival order: created_at ascending (NULL last), then current id."""
    numbered = assign_ids(revenue.select(F.col("id").alias("old_id"), "created_at"),
                          [F.col("created_at").asc_nulls_last(), F.col("old_id").asc()], limit=None)
    return numbered.select("old_id", "id")


# ---------------------------------------------------------------------------
# Jobs: (spark, source folder) -> DataFrame over the delivered tables.


def _revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return TableStore(spark, source_dir).read("revenue")


def monthly_gross_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue report, registered as the view ``monthly_gross``."""
    df = monthly_gross(_revenue(spark, source_dir))
    df.createOrReplaceTempView("monthly_gross")
    return df


def monthly_gross_compat_job(spark: SparkSession, source_dir: str) -> DataFrame:
    df = monthly_gross_compat(_revenue(spark, source_dir))
    df.createOrReplaceTempView("monthly_gross_compat")
    return df


def seasonal_gross_5_years_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seasonal matrix as of today, registered as the view ``seasonal_gross_5_years``."""
    df = seasonal_gross_5_years(_revenue(spark, source_dir))
    df.createOrReplaceTempView("seasonal_gross_5_years")
    return df


def seasonal_gross_5_years_compat_job(spark: SparkSession, source_dir: str) -> DataFrame:
    df = seasonal_gross_5_years_compat(_revenue(spark, source_dir))
    df.createOrReplaceTempView("seasonal_gross_5_years_compat")
    return df


def revenue_report_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_periods(_revenue(spark, source_dir))


def country_monthly_gross_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return country_monthly_gross(monthly_gross(_revenue(spark, source_dir)))


def film_monthly_gross_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return film_monthly_gross(monthly_gross(_revenue(spark, source_dir)))


def country_seasonal_gross_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return country_seasonal_gross(monthly_gross(_revenue(spark, source_dir)))


def film_lifetime_gross_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return film_lifetime_gross(_revenue(spark, source_dir))


def revenue_calendar_mismatch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_calendar_mismatch(_revenue(spark, source_dir))


def gross_counter_drops_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return gross_counter_drops(_revenue(spark, source_dir))


def revenue_duplicate_reports_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_duplicate_reports(_revenue(spark, source_dir))


def revenue_weekdays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_weekdays(_revenue(spark, source_dir))


def country_spelling_variants_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return country_spelling_variants(_revenue(spark, source_dir))


def late_cutoff(revenue: DataFrame) -> Column:
    """Default refresh cutoff: midnight after the latest report date in the table.

    Reports created after it arrived once every reported day had passed, which
    is what an incremental refresh at that moment would have to pick up.
    """
    latest = revenue.agg(F.max("date").alias("d")).first()["d"]
    if latest is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(dt.datetime.combine(latest + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")


def monthly_gross_late_months_job(spark: SparkSession, source_dir: str) -> DataFrame:
    revenue = _revenue(spark, source_dir)
    return monthly_gross_late_months(revenue, late_cutoff(revenue))


def assign_revenue_ids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return assign_revenue_ids(_revenue(spark, source_dir))
