"""Figures for planning releases: festival strength, payback, weekly charts and a gross forecast.

Reports are reduced to one row per film, country and week or date by map-side
combined aggregates first; windows and joins then run over these small rows.
Here a country's spellings that differ only by case or surrounding white space
are one country.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.calendar import report_date
from marquee.functions.text import strip, trim_fold
from marquee.plans.catalog import first_by_id
from marquee.sources.tables import TableStore

CHART_SIZE = 10
# Films that start on or after this day are forecast, earlier ones are learnt from.
FORECAST_FROM = dt.date(2023, 1, 1)
FORECAST_DAYS = 14


def worldwide_gross(revenue: DataFrame) -> DataFrame:
    """Lifetime gross per film: the sum over its countries of the largest running total."""
    return (revenue.groupBy("film_id", trim_fold("country").alias("_country"))
            .agg(F.max("gross_up_to_date").alias("_gross"))
            .groupBy("film_id").agg(F.sum("_gross").cast("long").alias("lifetime_gross")))


def festival_winner_gross(nominations: DataFrame, categories: DataFrame, revenue: DataFrame) -> DataFrame:
    """Per festival and year: number and lifetime gross of winning films, and of films only nominated.

    A nomination whose category is unknown counts for the festival NULL. A film with any win at a
    festival in a year is a winner there, and counts once however many nominations it has.
    """
    festivals = first_by_id(categories, "event_id", ["event_name"]).withColumnRenamed("event_id", "award_id")
    films = (nominations.join(festivals, "award_id", "left")
             .groupBy("event_name", "year", "film_id")
             .agg(F.coalesce(F.max(F.col("award_result") == "Winner"), F.lit(False)).alias("_won")))
    won = F.col("_won")
    return (films.join(worldwide_gross(revenue), "film_id", "left")
            .groupBy("event_name", "year")
            .agg(F.count(F.when(won, F.col("film_id"))).alias("winner_films"),
                 F.sum(F.when(won, F.col("lifetime_gross"))).alias("winner_gross"),
                 F.count(F.when(~won, F.col("film_id"))).alias("nominee_films"),
                 F.sum(F.when(~won, F.col("lifetime_gross"))).alias("nominee_gross")))


def budget_payback(details: DataFrame, revenue: DataFrame, currency: str = "USD") -> DataFrame:
    """Per film with a budget in ``currency``: gross against budget, and the date that covered it.

    The worldwide gross at a date is the sum over countries of the highest counter up to it. Each
    country's counter is turned into its rises, so one running sum per film gives that gross.
    Of several details records of a film, the one with the largest budget counts.
    """
    budgets = (details.where((F.col("budget") > 0) & (F.upper("budget_currency") == currency))
               .groupBy("film_id").agg(F.max("budget").alias("budget")))
    dates = (revenue.join(budgets, "film_id", "left_semi")
             .groupBy("film_id", trim_fold("country").alias("_country"), report_date("year", "week").alias("_date"))
             .agg(F.coalesce(F.max("gross_up_to_date"), F.lit(0)).alias("_counter"))
             .where(F.col("_date").isNotNull()))
    before = Window.partitionBy("film_id", "_country").orderBy("_date").rowsBetween(Window.unboundedPreceding, -1)
    rise = F.greatest(F.col("_counter") - F.coalesce(F.max("_counter").over(before), F.lit(0)), F.lit(0))
    daily = dates.withColumn("_rise", rise).groupBy("film_id", "_date").agg(F.sum("_rise").alias("_rise"))
    so_far = Window.partitionBy("film_id").orderBy("_date").rowsBetween(Window.unboundedPreceding, 0)
    return (daily.withColumn("_gross", F.sum("_rise").over(so_far))
            .join(budgets, "film_id")
            .groupBy("film_id", "budget")
            .agg(F.max("_gross").alias("lifetime_gross"), F.min("_date").alias("_first"),
                 F.min(F.when(F.col("_gross") >= F.col("budget"), F.col("_date"))).alias("payback_date"))
            .select("film_id", "budget", "lifetime_gross",
                    (F.col("lifetime_gross") / F.col("budget")).alias("return_ratio"), "payback_date",
                    F.floor(F.datediff("payback_date", "_first") / 7).cast("int").alias("payback_weeks")))


def weekly_gross_chart(revenue: DataFrame, films: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Each country's best-grossing films of each week, with last week's rank and weeks on the chart.

    A week's gross is the rise of the film's counter since its latest earlier week with reports; when
    the counter fell, it is the week's summed gross. Films without gross in a week are not ranked.
    """
    weeks = (revenue.groupBy("film_id", F.upper(strip("country")).alias("country"),
                             report_date("year", "week").alias("week_date"))
             .agg(F.max("gross_up_to_date").alias("_cur"), F.sum("gross_profit").alias("_sum"))
             .where(F.col("week_date").isNotNull()))
    series = Window.partitionBy("film_id", "country").orderBy("week_date")
    cur, prev = F.col("_cur"), F.col("_prev")
    gross = F.when(prev.isNull() | (cur == prev), F.when(prev.isNull(), cur).otherwise(F.lit(0))) \
        .when(cur > prev, cur - prev).when(cur < prev, F.col("_sum"))
    chart = Window.partitionBy("country", "week_date").orderBy(F.col("weekly_gross").desc(), F.col("film_id"))
    ranked = (weeks.withColumn("_prev", F.lag("_cur").over(series))
              .withColumn("weekly_gross", gross.cast("long"))
              .where(F.col("weekly_gross") > 0)
              .withColumn("rank", F.row_number().over(chart))
              .where(F.col("rank") <= size))
    titles = first_by_id(films, "film_id", ["name", "original_name"])
    week_before = F.lag("week_date").over(series) == F.date_sub("week_date", 7)
    return (ranked.withColumns({"previous_rank": F.when(week_before, F.lag("rank").over(series)),
                                "weeks_on_chart": F.row_number().over(series).cast("long")})
            .join(titles, "film_id", "left")
            .select("country", "week_date", "rank", "film_id", F.coalesce("name", "original_name").alias("title"),
                    "weekly_gross", "previous_rank", "weeks_on_chart"))


# What a forecast may know: the film's first two weeks in cinemas and its catalogue data.
FORECAST_INPUTS = ["log_gross", "log_second_week", "log_profit", "countries", "log_reports", "runtime", "log_budget",
                   "has_budget", "genres", "log_credits"]


def _log(c: str | Column) -> Column:
    return F.coalesce(F.log1p(F.greatest(F.col(c) if isinstance(c, str) else c, F.lit(0))), F.lit(0.0))


def forecast_inputs(revenue: DataFrame, films: DataFrame, details: DataFrame, film_genres: DataFrame,
                    credits: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Per film with a dated report: ``start_date``, ``lifetime_gross``, and ``FORECAST_INPUTS`` of its first ``days``."""
    starts = revenue.groupBy("film_id").agg(F.min("date").alias("start_date")).where(F.col("start_date").isNotNull())
    day = F.datediff("date", "start_date")
    seen, week = day < days, day < 7
    counter = F.col("gross_up_to_date")
    per_country = (revenue.join(starts, "film_id")
                   .groupBy("film_id", "start_date", trim_fold("country").alias("_country"))
                   .agg(F.max(counter).alias("_life"), F.max(F.when(seen, counter)).alias("_seen"),
                        F.max(F.when(week, counter)).alias("_week"), F.sum(F.when(seen, F.col("gross_profit"))).alias("_profit"),
                        F.count(F.when(seen, F.lit(1))).alias("_reports")))
    known = (per_country.groupBy("film_id", "start_date")
             .agg(F.sum("_life").cast("long").alias("lifetime_gross"), F.coalesce(F.sum("_seen"), F.lit(0)).alias("_seen"),
                  F.coalesce(F.sum("_week"), F.lit(0)).alias("_week"), F.sum("_profit").alias("_profit"),
                  F.sum("_reports").alias("_reports"), F.count(F.when(F.col("_reports") > 0, F.lit(1))).alias("_markets")))
    budgets = details.groupBy("film_id").agg(F.max("budget").alias("_budget"))
    genres = film_genres.distinct().groupBy("film_id").agg(F.count(F.lit(1)).alias("_genres"))
    people = credits.groupBy("film_id").agg(F.count(F.lit(1)).alias("_credits"))
    joined = known.join(first_by_id(films, "film_id", ["runtime_min"]), "film_id", "left")
    for part in (budgets, genres, people):
        joined = joined.join(part, "film_id", "left")
    return joined.select(
        "film_id", "start_date", "lifetime_gross", F.col("_seen").cast("double").alias("first_gross"),
        _log("_seen").alias("log_gross"), _log(F.col("_seen") - F.col("_week")).alias("log_second_week"),
        _log("_profit").alias("log_profit"), F.col("_markets").cast("double").alias("countries"),
        _log("_reports").alias("log_reports"), F.coalesce(F.col("runtime_min"), F.lit(0)).cast("double").alias("runtime"),
        _log("_budget").alias("log_budget"), F.col("_budget").isNotNull().cast("double").alias("has_budget"),
        F.coalesce(F.col("_genres"), F.lit(0)).cast("double").alias("genres"), _log("_credits").alias("log_credits"))


def gross_forecast(inputs: DataFrame, since: dt.date = FORECAST_FROM) -> DataFrame:
    """Lifetime gross forecast for films that start on or after ``since``, learnt from the earlier ones.

    A linear regression on logarithms, so that errors count relative to a film's size. A forecast is
    never below what the film has already earned; without earlier films it is just that.
    """
    new = inputs.where(F.col("start_date") >= F.lit(since))
    past = inputs.where((F.col("start_date") < F.lit(since)) & F.col("lifetime_gross").isNotNull())
    if past.isEmpty():
        return new.select("film_id", "start_date", "lifetime_gross", F.col("first_gross").alias("predicted_gross"))
    vectors = VectorAssembler(inputCols=FORECAST_INPUTS, outputCol="_inputs")
    model = LinearRegression(featuresCol="_inputs", labelCol="_log_gross", predictionCol="_predicted", regParam=0.01)
    fitted = model.fit(vectors.transform(past.withColumn("_log_gross", _log("lifetime_gross"))))
    return (fitted.transform(vectors.transform(new))
            .select("film_id", "start_date", "lifetime_gross",
                    F.greatest(F.expm1("_predicted"), F.col("first_gross")).alias("predicted_gross")))


# ---------------------------------------------------------------------------
# Jobs over the delivered tables.


def festival_winner_gross_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = TableStore(spark, source_dir)
    return festival_winner_gross(s.read("nominations"), s.read("award_categories"), s.read("revenue"))


def budget_payback_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = TableStore(spark, source_dir)
    return budget_payback(s.read("details"), s.read("revenue"))


def weekly_gross_chart_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = TableStore(spark, source_dir)
    return weekly_gross_chart(s.read("revenue"), s.read("films"))


def gross_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = TableStore(spark, source_dir)
    return gross_forecast(forecast_inputs(s.read("revenue"), s.read("films"), s.read("details"),
                                          s.read("film_genres"), s.read("credits")))
