"""Market views over the box-office reports: where a film earns, who holds the
market, and whether an award moves a film's revenue.

All of them start from small per-(film, country) or per-(country, year)
aggregates, so their windows and joins run over aggregated rows only and are
clustered by film or year, never over the raw reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.text import strip
from marquee.plans.revenue import SERIES, monthly_gross
from marquee.sources.tables import TableStore

TOP_MARKETS = 3
OPENING_DAYS = 7
WEEKEND_COMMENT = "WEEKEND DATA"


def film_top_markets(revenue: DataFrame, k: int = TOP_MARKETS) -> DataFrame:
    """Each film's ``k`` largest markets by lifetime gross (ties broken by country text)."""
    lifetime = revenue.groupBy(*SERIES).agg(F.max("gross_up_to_date").alias("lifetime_gross"))
    w = Window.partitionBy("film_id").orderBy(F.col("lifetime_gross").desc(), F.col("country").asc_nulls_last())
    return (lifetime.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("film_id", F.col("rank").cast("int").alias("rank"), "country", "lifetime_gross"))


def country_market_share(monthly: DataFrame) -> DataFrame:
    """Per year and country: monthly revenue summed over films and its share of the year's total."""
    by_country = (monthly.groupBy("year", "country")
                  .agg(F.sum("monthly_gross").cast("long").alias("gross")))
    year_total = F.sum("gross").over(Window.partitionBy("year"))
    return by_country.select("year", "country", "gross",
                             F.when(year_total != 0, F.col("gross") / year_total).alias("share"))


def weekend_report_share(revenue: DataFrame, weekend_comment: str = WEEKEND_COMMENT) -> DataFrame:
    """Per film and country: reports, weekend reports and the weekend share."""
    weekend = (F.col("date_comment") == weekend_comment).cast("long")
    return (revenue.groupBy(*SERIES)
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.coalesce(F.sum(weekend), F.lit(0)).alias("weekend_reports"))
            .withColumn("weekend_share", F.col("weekend_reports") / F.col("reports")))


def award_gross_lift(nominations: DataFrame, revenue: DataFrame) -> DataFrame:
    """Per award-winning film with dated reports: gross earned before and from its first win year.

    A win is a nomination with result 'Winner'; ``first_win_year`` is the
    film's earliest win year and ``wins`` its distinct (award, year, person)
    wins. Per country, ``gross_before_win`` is the largest cumulative gross
    reported on a date before 1 January of that year (0 when there is none),
    and the lifetime gross is the largest overall; the film's figures are their
    sums over countries, with ``gross_from_win`` = lifetime - before. Reports
    without a date are left out.

    Reports are reduced to one row per film, country and calendar year by a
    partial aggregate before they meet the wins, so the join reads aggregated
    rows only.
    """
    nom = F.struct("award_id", "year", "person_id")
    wins = (nominations.where(F.col("award_result") == "Winner").groupBy("film_id")
            .agg(F.min("year").alias("first_win_year"), F.count_distinct(nom).alias("wins")))
    yearly = (revenue.where(F.col("date").isNotNull())
              .groupBy(*SERIES, F.year("date").alias("_y"))
              .agg(F.max("gross_up_to_date").alias("_g"), F.count(F.lit(1)).alias("_n")))
    before = F.col("_y") < F.col("first_win_year")
    per_country = (yearly.join(wins, "film_id")
                   .groupBy(*SERIES, "first_win_year", "wins")
                   .agg(F.coalesce(F.max(F.when(before, F.col("_g"))), F.lit(0)).alias("_before"),
                        F.max("_g").alias("_life"),
                        F.coalesce(F.sum(F.when(before, F.col("_n"))), F.lit(0)).alias("_nb"),
                        F.sum("_n").alias("_nall")))
    return (per_country.groupBy("film_id", "first_win_year", "wins")
            .agg(F.sum("_before").cast("long").alias("gross_before_win"),
                 F.sum("_life").cast("long").alias("lifetime_gross"),
                 F.sum("_nb").cast("long").alias("reports_before_win"),
                 F.sum("_nall").cast("long").alias("reports"))
            .select("film_id", "first_win_year", "wins", "gross_before_win",
                    (F.col("lifetime_gross") - F.col("gross_before_win")).alias("gross_from_win"),
                    "lifetime_gross", "reports_before_win",
                    (F.col("reports") - F.col("reports_before_win")).alias("reports_from_win")))


def opening_week_gross(revenue: DataFrame, days: int = OPENING_DAYS) -> DataFrame:
    """Per film and country: cumulative gross at the end of its opening week, and its lifetime share.

    The opening week is the ``days`` calendar days starting at the series'
    first dated report; ``opening_gross`` is the largest cumulative gross
    reported in it and ``lifetime_gross`` the largest overall, both over
    reports with a date. ``opening_share`` is their ratio (NULL for a zero
    lifetime).

    Reports are first reduced to one row per series and date (partial
    aggregate), so the join with each series' first date and the final
    aggregate run over at most one row per calendar day of a series.
    """
    daily = (revenue.where(F.col("date").isNotNull())
             .groupBy(*SERIES, "date").agg(F.max("gross_up_to_date").alias("_g")))
    firsts = daily.groupBy(*SERIES).agg(F.min("date").alias("first_date"))
    in_week = F.col("date") < F.date_add("first_date", days)
    return (daily.join(firsts, SERIES)
            .groupBy(*SERIES, "first_date")
            .agg(F.max(F.when(in_week, F.col("_g"))).alias("opening_gross"),
                 F.max("_g").alias("lifetime_gross"))
            .withColumn("opening_share", F.when(F.col("lifetime_gross") != 0,
                                                F.col("opening_gross") / F.col("lifetime_gross"))))


def market_similarity(revenue: DataFrame) -> DataFrame:
    """For every two countries with films in common: how alike these films perform in both.

    ``correlation`` is Pearson's, of the logarithms of lifetime gross, over the films that earned anything in
    both; NULL for fewer than three films or where all earned the same in one country.

    Pairs of countries are made within one film's markets and summed up where they are made, so
    each task sends on at most one row for every two countries.
    """
    gross = (revenue.groupBy("film_id", F.upper(strip("country")).alias("country"))
             .agg(F.max("gross_up_to_date").alias("gross")).where(F.col("gross") > 0))
    markets = gross.groupBy("film_id").agg(F.array_sort(F.collect_list(F.struct("country", "gross"))).alias("markets"))
    pairs = (markets.select("markets", F.posexplode("markets").alias("place", "a"))
             .select("a", F.explode(F.slice("markets", F.col("place") + 2, F.size("markets"))).alias("b")))
    a, b = F.col("a.gross"), F.col("b.gross")
    varied = (F.count("*") >= 3) & (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    correlation = F.try_divide(F.covar_pop(F.ln(a), F.ln(b)), F.stddev_pop(F.ln(a)) * F.stddev_pop(F.ln(b)))
    alike = F.when(correlation.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)))
    return (pairs.groupBy(F.col("a.country").alias("country_a"), F.col("b.country").alias("country_b"))
            .agg(F.count("*").alias("films"), F.sum(a).alias("gross_a"), F.sum(b).alias("gross_b"), F.when(varied, alike).alias("correlation")))


def film_top_markets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return film_top_markets(TableStore(spark, source_dir).read("revenue"))


def country_market_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return country_market_share(monthly_gross(TableStore(spark, source_dir).read("revenue")))


def weekend_report_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return weekend_report_share(TableStore(spark, source_dir).read("revenue"))


def award_gross_lift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = TableStore(spark, source_dir)
    return award_gross_lift(s.read("nominations"), s.read("revenue"))


def opening_week_gross_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return opening_week_gross(TableStore(spark, source_dir).read("revenue"))


def market_similarity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return market_similarity(TableStore(spark, source_dir).read("revenue"))
