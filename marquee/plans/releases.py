"""Competition at release: which films a film opened against in a country.

Rivals are counted, not listed. Films are counted per country, opening day and set of genres;
sums over the days around each opening then run over at most one row a calendar day, and the
strongest rival is found among the two strongest films of each day. A film is counted under every
subset of its genres, so one with over 20 genres would be slow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.calendar import report_date
from marquee.functions.sets import overlap_sign, subsets
from marquee.functions.text import strip
from marquee.operators.materialize import checkpoint
from marquee.operators.skew import join_lookup
from marquee.sources.tables import TableStore

RIVAL_DAYS = 14


def openings(revenue: DataFrame) -> DataFrame:
    """Per film and country: the first day with a report and the lifetime gross."""
    day = F.coalesce("date", report_date("year", "week"))
    return (revenue.groupBy("film_id", F.upper(strip("country")).alias("country"))
            .agg(F.min(day).alias("opening_date"), F.max("gross_up_to_date").alias("gross")))


def release_competition(revenue: DataFrame, film_genres: DataFrame, days: int = RIVAL_DAYS) -> DataFrame:
    """Per film and country: the films that opened there up to ``days`` days before or after it.

    ``genre_rivals`` share a genre with the film; ``top_rival`` has the largest lifetime gross, then the
    smallest film_id. A film whose reports name no valid day has no rivals.
    """
    genres = film_genres.where(F.col("genre_id").isNotNull()).groupBy("film_id").agg(F.array_sort(F.collect_set("genre_id")).alias("genres"))
    opened = checkpoint(openings(revenue).join(genres, "film_id", "left")
                        .withColumn("genres", F.coalesce("genres", F.array().cast("array<bigint>"))))
    dated = opened.where(F.col("opening_date").isNotNull())

    def around(*keys: str):
        return Window.partitionBy(*keys).orderBy(F.unix_date("opening_date")).rangeBetween(-days, days)

    groups = dated.groupBy("country", "opening_date", "genres").agg(F.count("*").alias("members"))
    filed = groups.withColumn("kinds", F.explode(subsets("genres", "bigint")))
    near = (filed.groupBy("country", "kinds", "opening_date").agg(F.sum("members").alias("n"))
            .withColumn("n", F.sum("n").over(around("country", "kinds"))))
    counted = (filed.join(near, ["country", "kinds", "opening_date"]).groupBy("country", "opening_date", "genres", "members")
               .agg((F.sum(F.when(F.size("kinds") == 0, F.col("n"))) - 1).alias("rivals"),
                    (F.sum(overlap_sign("kinds") * F.col("n")) - F.when(F.size("genres") > 0, 1).otherwise(0)).alias("genre_rivals")))

    strength = F.struct(F.col("gross").isNull().alias("unknown"), (-F.col("gross")).alias("minus"), "film_id")
    daily = Window.partitionBy("country", "opening_date").orderBy("strength")
    strongest = (dated.select("country", "opening_date", strength.alias("strength"))
                 .withColumn("place", F.row_number().over(daily)).where(F.col("place") <= 2)
                 .groupBy("country", "opening_date").agg(F.collect_list("strength").alias("top"))
                 .withColumn("top", F.slice(F.array_sort(F.flatten(F.collect_list("top").over(around("country")))), 1, 2)))

    lookup = checkpoint(counted.join(strongest, ["country", "opening_date"]))
    rival = F.get(F.filter("top", lambda x: x["film_id"] != F.col("film_id")), F.lit(0))
    found = (join_lookup(dated, lookup, ["country", "opening_date", "genres"], "members", dated.count())
             .select("film_id", "country", "opening_date", "rivals", "genre_rivals", rival["film_id"].alias("top_rival"), (-rival["minus"]).alias("top_rival_gross")))
    undated = opened.where(F.col("opening_date").isNull()).select(
        "film_id", "country", "opening_date", F.lit(0).cast("bigint").alias("rivals"), F.lit(0).cast("bigint").alias("genre_rivals"),
        F.lit(None).cast("string").alias("top_rival"), F.lit(None).cast("bigint").alias("top_rival_gross"))
    return found.unionByName(undated)


def release_competition_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = TableStore(spark, source_dir)
    return release_competition(s.read("revenue"), s.read("film_genres"))
