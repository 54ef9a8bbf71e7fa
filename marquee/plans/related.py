"""Comparable titles: the films that share most people with a film.

Listing all pairs of films of every person would cost the square of a busy person's
films. Instead, people are split by the number of their films:

* People with up to ``OPEN`` films propose candidates: all pairs of their films are compared.
* Of busier people, a film sees only candidates that can still make its list. Films are
  filed under every set of their busy people and every set of their genres, and each file shows
  the smallest ids only. A film that shares exactly these people and genres, but has a larger id
  than all that are shown, has enough others ahead of it.

A pair is compared where it shares exactly the file's people and genres, or under its first common person
with few films, so no pair is counted twice, and only the best of each film are shuffled.
A film is filed ``2 ** (busy people + genres)`` times; ``OPEN`` is raised until no film has more than
``MOST_BUSY`` busy people.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.sets import subsets
from marquee.operators.materialize import checkpoint
from marquee.operators.skew import join_lookup
from marquee.sources.tables import TableStore

OPEN = 100
MOST_BUSY = 8


def film_profiles(films: DataFrame, credits: DataFrame, film_genres: DataFrame, open_limit: int = OPEN) -> DataFrame:
    """One row per credited film: its people with few films, its busy people and its genres, each sorted."""
    known = films.select("film_id").where(F.col("film_id").isNotNull()).distinct()
    cast = checkpoint(credits.where(F.col("person_id").isNotNull()).select("film_id", "person_id").distinct().join(known, "film_id", "left_semi"))
    filmographies = cast.groupBy("person_id").agg(F.count("*").alias("n_films"), F.count("*").alias("members"))
    counted = join_lookup(cast, filmographies, ["person_id"], "members", cast.count())
    genres = film_genres.where(F.col("genre_id").isNotNull()).groupBy("film_id").agg(F.array_sort(F.collect_set("genre_id")).alias("genres"))
    teams = checkpoint(counted.groupBy("film_id").agg(F.array_sort(F.collect_list(F.struct("person_id", "n_films"))).alias("people"))
                       .join(genres, "film_id", "left"))
    busiest = F.sort_array(F.transform("people", lambda p: p["n_films"]), asc=False)
    limit = F.lit(max(open_limit, teams.agg(F.max(F.get(busiest, F.lit(MOST_BUSY)))).first()[0] or 0))

    def ids(chosen: Column) -> Column:
        return F.transform(chosen, lambda p: p["person_id"])

    return teams.select("film_id", ids(F.filter("people", lambda p: p["n_films"] <= limit)).alias("few"),
                        ids(F.filter("people", lambda p: p["n_films"] > limit)).alias("busy"),
                        F.coalesce("genres", F.array().cast("array<bigint>")).alias("genres"))


def _compared(pairs: DataFrame) -> DataFrame:
    """Shared people and genres of pairs with the columns film and other, two profiles."""
    def common(part: str) -> Column:
        return F.array_intersect(F.col(f"film.{part}"), F.col(f"other.{part}"))

    return pairs.withColumns({part: common(part) for part in ("few", "busy", "genres")})


def _scored(pairs: DataFrame, film: str, other: str) -> DataFrame:
    return pairs.select(F.col(f"{film}.film_id").alias("film_id"), F.col(f"{other}.film_id").alias("related_film_id"),
                        (F.size("few") + F.size("busy")).cast("bigint").alias("shared_people"), F.size("genres").cast("bigint").alias("shared_genres"))


def related_films(films: DataFrame, credits: DataFrame, film_genres: DataFrame, most: int = 5, open_limit: int = OPEN) -> DataFrame:
    """Each film's ``most`` films with most shared people, then most shared genres, then the smallest film_id."""
    profiles = checkpoint(film_profiles(films, credits, film_genres, open_limit))
    profile = F.struct(*profiles.columns)

    # A person's films make far more pairs than rows, so partitions must not be merged by the size of the rows.
    tasks = int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    roles = profiles.select(profile.alias("film"), F.explode("few").alias("person")).repartition(tasks, "person")
    by_person = (roles.join(roles.withColumnRenamed("film", "other"), "person").where(F.col("film.film_id") < F.col("other.film_id"))
                 .where(F.get(F.array_intersect("film.few", "other.few"), F.lit(0)) == F.col("person")))
    by_person = _compared(by_person).withColumn("way", F.explode(F.array(F.struct("film", "other"), F.struct(F.col("other").alias("film"), F.col("film").alias("other")))))

    filed = (profiles.where(F.size("busy") > 0)
             .select("film_id", profile.alias("film"), F.explode(subsets(F.col("busy"), "string")).alias("people"), "genres")
             .where(F.size("people") > 0)
             .select("film_id", "film", "people", F.explode(subsets(F.col("genres"), "bigint")).alias("kinds")))
    key = ["people", "kinds"]
    first = filed.withColumn("place", F.row_number().over(Window.partitionBy(*key).orderBy("film_id"))).where(F.col("place") <= most + 1)
    files = (first.groupBy(*key).agg(F.collect_list("film").alias("shown"))
             .join(filed.groupBy(*key).agg(F.count("*").alias("members")), key))
    seen = join_lookup(filed, files, key, "members", filed.count()).select("film", *key, F.explode("shown").alias("other"))
    by_file = _compared(seen.where(F.col("film.film_id") != F.col("other.film_id"))).where((F.size("few") == 0) & (F.col("busy") == F.col("people")) & (F.col("genres") == F.col("kinds")))

    scored = _scored(by_person, "way.film", "way.other").unionByName(_scored(by_file, "film", "other"))
    order = Window.partitionBy("film_id").orderBy(F.desc("shared_people"), F.desc("shared_genres"), "related_film_id")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("film_id", "rank", "related_film_id", "shared_people", "shared_genres"))


def related_films_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = TableStore(spark, source_dir)
    return related_films(s.read("films"), s.read("credits"), s.read("film_genres"))
