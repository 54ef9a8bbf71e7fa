"""Numbers of films by market and period, rolled up from bitmaps.

Distinct films of a year are not the sum of its months' films. Films are therefore numbered, and
each country and month stores a bitmap of its films' numbers. Bitmaps are merged for seasons, years and
the world, so every level is exact and the reports are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.calendar import report_date, season
from marquee.functions.text import strip
from marquee.operators.keys import assign_ids
from marquee.session import new_run_dir
from marquee.sources.tables import TableStore

PERIOD = ["year", "season", "month"]
KEY = ["country", *PERIOD]


def _with_period(rows: DataFrame, day: str) -> DataFrame:
    return rows.withColumns({"year": F.year(day), "season": season(F.month(day)), "month": F.month(day)})


def film_months(revenue: DataFrame) -> DataFrame:
    """Each film's months with reports in a country, with its first report date in each."""
    booked = (revenue.select("film_id", F.upper(strip("country")).alias("country"), report_date("year", "week").alias("day"))
              .where(F.col("day").isNotNull()))
    return _with_period(booked, "day").groupBy("film_id", *KEY).agg(F.min("day").alias("first_day"))


def film_bitmaps(months: DataFrame) -> DataFrame:
    """The films of each country and month as bitmaps; ``part`` is the range of film numbers a bitmap covers."""
    numbers = assign_ids(months.select("film_id").distinct(), ["film_id"], id_col="number", limit=None)
    number = F.col("number")
    return (months.join(numbers, "film_id").groupBy(*KEY, F.bitmap_bucket_number(number).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("films")))


def _merged(rows: DataFrame, *dropped: str) -> DataFrame:
    """Bitmaps over all values of the dropped key columns, which become NULL."""
    kept = [c for c in [*KEY, "part"] if c not in dropped]
    merged = rows.groupBy(*kept).agg(F.bitmap_or_agg("films").alias("films"))
    return merged.withColumns({c: F.lit(None).cast(rows.schema[c].dataType) for c in dropped}).select(*rows.columns)


def _levels(rows: DataFrame, merge) -> DataFrame:
    """Rows by month for every country and the world, with those of seasons, years and the whole time."""
    months = rows.unionByName(merge(rows, "country"))
    seasons = merge(months, "month")
    years = merge(seasons, "season", "month")
    return months.unionByName(seasons).unionByName(years).unionByName(merge(years, *PERIOD))


def releases(months: DataFrame) -> DataFrame:
    """The number of films whose first report in a market lies in a period."""
    def added(rows: DataFrame, *dropped: str) -> DataFrame:
        total = rows.groupBy(*[c for c in KEY if c not in dropped]).agg(F.sum("releases").alias("releases"))
        return total.withColumns({c: F.lit(None).cast(rows.schema[c].dataType) for c in dropped}).select(*rows.columns)

    by_country = months.groupBy("film_id", "country").agg(F.min("first_day").alias("day"))
    worldwide = months.groupBy("film_id").agg(F.min("first_day").alias("day")).withColumn("country", F.lit(None).cast("string"))
    by_month = _with_period(by_country.unionByName(worldwide), "day").groupBy(*KEY).agg(F.count("*").alias("releases"))
    seasons = added(by_month, "month")
    years = added(seasons, "season", "month")
    return by_month.unionByName(seasons).unionByName(years).unionByName(added(years, *PERIOD))


def market_film_counts(bitmaps: DataFrame, months: DataFrame) -> DataFrame:
    """Films that ran and films released, for each market (NULL: worldwide) and period (NULL: all of them)."""
    films = _levels(bitmaps, _merged).select(*KEY, F.bitmap_count("films").alias("films"), F.lit(0).cast("bigint").alias("releases"))
    new = releases(months).select(*KEY, F.lit(0).cast("bigint").alias("films"), "releases")
    return films.unionByName(new).groupBy(*KEY).agg(F.sum("films").alias("films"), F.sum("releases").alias("releases"))


def market_film_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the films of each month as bitmaps, and count from these."""
    out = TableStore(spark, new_run_dir(spark, "film_counts"))
    months = out.write("film_months", film_months(TableStore(spark, source_dir).read("revenue")))
    return market_film_counts(out.write("film_bitmaps", film_bitmaps(months)), months)
