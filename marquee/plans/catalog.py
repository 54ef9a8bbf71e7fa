"""The film catalogue: one denormalised card per film, and searches over cards.

Each bridge (genre links, director credits) is aggregated to one row per film
*before* it is joined to the films, so the card joins are 1:1 left joins with
no fan-out. Join strategies are left to the optimizer and adaptive execution
(broadcast when the runtime size allows it, otherwise a shuffled join on
``film_id`` / ``person_id``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.calendar import season
from marquee.functions.text import contains_pattern, matches, sorted_list, trim_fold
from marquee.plans.revenue import film_gross, monthly_gross
from marquee.schemas import DIRECTOR_ROLE, RUNTIME_SUFFIX
from marquee.session import new_run_dir
from marquee.sources.tables import TableStore

CARD_COLUMNS = ["film_id", "name", "original_name", "year", "country", "genres", "directors", "runtime"]
SEARCH_FIELDS = ["name", "original_name", "year", "country", "genres", "directors", "runtime"]


def first_by_id(df: DataFrame, key: str, cols: list[str], id_col: str = "id") -> DataFrame:
    """One row per ``key``: the columns of its row with the smallest ``id_col``.

    ``min_by`` is an ordinary aggregate, so it combines map-side and a hot key
    never has to be buffered in one task.
    """
    picked = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(id_col)).alias("_r")
    return df.groupBy(key).agg(picked).select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def is_director(role: Column | str = "role_in_team", director_role: str = DIRECTOR_ROLE) -> Column:
    """A director credit: the role equals ``director_role`` trimmed and ignoring case."""
    return trim_fold(role) == director_role.lower()


def genre_lists(film_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Sorted distinct genre names per film, and their number.

    The genre dimension carries no broadcast hint: Spark broadcasts it when its
    estimated (and, under adaptive execution, measured) size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides otherwise.
    """
    named = genres.where(F.col("name").isNotNull()).select(F.col("id").alias("genre_id"), "name")
    return (film_genres.select("film_id", "genre_id").join(named, "genre_id")
            .groupBy("film_id")
            .agg(sorted_list(F.col("name")).alias("genres"),
                 F.countDistinct("name").cast("int").alias("genre_count")))


def director_lists(credits: DataFrame, persons: DataFrame, director_role: str = DIRECTOR_ROLE) -> DataFrame:
    """Sorted distinct local names of each film's directors, and their number."""
    directors = credits.where(is_director("role_in_team", director_role)).select("film_id", "person_id")
    names = persons.where(F.col("name_local").isNotNull()).select("person_id", "name_local")
    return (directors.join(names, "person_id")
            .groupBy("film_id")
            .agg(sorted_list(F.col("name_local")).alias("directors"),
                 F.countDistinct("name_local").cast("int").alias("director_count")))


def film_cards(films: DataFrame, film_genres: DataFrame, genres: DataFrame, credits: DataFrame,
               persons: DataFrame, director_role: str = DIRECTOR_ROLE,
               runtime_suffix: str = RUNTIME_SUFFIX) -> DataFrame:
    """One card per film: titles, year, country, genre list, director list, runtime label.

    A missing local title falls back to the original title. No genre gives a
    NULL list, no director an empty string.
    """
    base = first_by_id(films, "film_id", ["name", "original_name", "year", "country", "runtime_min"])
    g = genre_lists(film_genres, genres).select("film_id", "genres")
    d = director_lists(credits, persons, director_role).select("film_id", "directors")
    return (base.join(g, "film_id", "left").join(d, "film_id", "left")
            .select("film_id",
                    F.coalesce("name", "original_name").alias("name"),
                    "original_name", "year", "country", "genres",
                    F.coalesce("directors", F.lit("")).alias("directors"),
                    F.concat(F.col("runtime_min").cast("string"), F.lit(runtime_suffix)).alias("runtime")))


def search_by_title(cards: DataFrame, text: str | None) -> DataFrame:
    """Cards whose local or original title contains ``text`` ignoring case.

    ``%`` and ``_`` in the text are wildcards; the text must not contain a backslash.
    """
    _check_text(text)
    p = contains_pattern(text)
    return cards.where(matches("name", p) | matches("original_name", p))


def cards_by_title(films: DataFrame, film_genres: DataFrame, genres: DataFrame, credits: DataFrame, persons: DataFrame,
                   text: str | None) -> DataFrame:
    """The cards that :func:`search_by_title` finds; genre and director lists are built for these films only."""
    found = search_by_title(first_by_id(films, "film_id", ["id", "name", "original_name", "year", "country", "runtime_min"]), text)
    hits = found.select("film_id")
    return film_cards(found, film_genres.join(hits, "film_id", "left_semi"), genres, credits.join(hits, "film_id", "left_semi"), persons)


def search_all_fields(cards: DataFrame, text: str | None) -> DataFrame:
    """Cards where any displayed field (all but ``film_id``) contains ``text``."""
    _check_text(text)
    p = contains_pattern(text)
    cond = F.lit(False)
    for field in SEARCH_FIELDS:
        cond = cond | matches(F.col(field).cast("string"), p)
    return cards.where(cond)


def _check_text(text: str | None) -> None:
    if text is not None and "\\" in text:
        raise ValueError("search text must not contain a backslash")


def catalogue_gaps(films: DataFrame, film_genres: DataFrame, genres: DataFrame, credits: DataFrame,
                   persons: DataFrame, details: DataFrame) -> DataFrame:
    """Films missing a director, a named genre or a details record."""
    ids = films.select("film_id").distinct()
    has_dir = director_lists(credits, persons).select("film_id", F.lit(True).alias("_d"))
    has_gen = genre_lists(film_genres, genres).select("film_id", F.lit(True).alias("_g"))
    has_det = details.select("film_id").distinct().withColumn("_t", F.lit(True))
    flags = (ids.join(has_dir, "film_id", "left").join(has_gen, "film_id", "left")
             .join(has_det, "film_id", "left")
             .select("film_id",
                     F.col("_d").isNull().alias("no_director"),
                     F.col("_g").isNull().alias("no_genre"),
                     F.col("_t").isNull().alias("no_details")))
    return flags.where(F.col("no_director") | F.col("no_genre") | F.col("no_details"))


def person_duplicate_links(persons: DataFrame) -> DataFrame:
    """Person records that repeat a folded local name and birthday, each linked to its group's first record.

    A group of records with the same trimmed, lower-cased ``name_local`` and
    the same non-NULL ``birthday`` is reported as one row per later record
    (``id_b``) naming the group's smallest id (``id_a``) and both person ids.
    Every duplicate appears once, so the output grows linearly with the
    records, not with the square of a group: all pairs of a group follow from
    the shared ``id_a``.

    The group heads come from a partial (map-side combined) aggregate kept to
    groups with more than one record, so the join back reads only repeated
    keys; a hot key on the record side is split by adaptive skew-join handling.
    """
    keyed = (persons.where(F.col("name_local").isNotNull() & F.col("birthday").isNotNull())
             .select("id", "person_id", trim_fold("name_local").alias("_n"), "birthday"))
    heads = (keyed.groupBy("_n", "birthday")
             .agg(F.min(F.struct("id", "person_id")).alias("_head"), F.count(F.lit(1)).alias("_records"))
             .where(F.col("_records") > 1)
             .select("_n", "birthday", F.col("_head.id").alias("id_a"), F.col("_head.person_id").alias("person_id_a")))
    return (keyed.join(heads, ["_n", "birthday"])
            .where(F.col("id") > F.col("id_a"))
            .select("id_a", F.col("id").alias("id_b"), "person_id_a", F.col("person_id").alias("person_id_b")))


def director_gross(revenue: DataFrame, credits: DataFrame, persons: DataFrame,
                   director_role: str = DIRECTOR_ROLE) -> DataFrame:
    """Films directed and their summed lifetime gross, per known director."""
    names = persons.groupBy("person_id").agg(F.min("name_local").alias("name_local"))
    directed = (credits.where(is_director("role_in_team", director_role))
                .select("person_id", "film_id").distinct()
                .join(names, "person_id"))
    return (directed.join(film_gross(revenue), "film_id", "left")
            .groupBy("person_id")
            .agg(F.min("name_local").alias("name_local"),
                 F.countDistinct("film_id").alias("films"),
                 F.sum("film_gross").cast("long").alias("lifetime_gross")))


def collection_gross(collections: DataFrame, film_collections: DataFrame, revenue: DataFrame) -> DataFrame:
    """Films per collection and their combined lifetime gross."""
    base = first_by_id(collections, "collection_id", ["name"])
    links = film_collections.select("collection_id", "film_id").distinct()
    return (base.join(links, "collection_id", "left")
            .join(film_gross(revenue), "film_id", "left")
            .groupBy("collection_id")
            .agg(F.min("name").alias("name"),
                 F.countDistinct("film_id").alias("films"),
                 F.sum("film_gross").cast("long").alias("lifetime_gross")))


def genre_seasonal_gross(monthly: DataFrame, film_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Seasonal revenue per genre name and year, over the films of that genre."""
    named = genres.where(F.col("name").isNotNull()).select(F.col("id").alias("genre_id"), "name")
    film_genre = film_genres.join(named, "genre_id").select("film_id", F.col("name").alias("genre")).distinct()
    rows = monthly.select("film_id", "year", season("month").alias("season"), "monthly_gross")
    return (rows.join(film_genre, "film_id")
            .groupBy("genre", "year", "season")
            .agg(F.sum("monthly_gross").cast("long").alias("gross"),
                 F.countDistinct("film_id").alias("films")))


def register_search_functions(spark: SparkSession, cards_view: str = "film_cards") -> None:
    """SQL table functions ``search_by_title(text)`` and ``search_in_film_general_info(text)``.

    Usable as ``SELECT * FROM search_by_title('k')`` once the cards view exists;
    the text is a bound parameter, never spliced into SQL.
    """
    cols = ", ".join(CARD_COLUMNS)
    title = ("coalesce(name ILIKE concat('%', text, '%'), false) OR "
             "coalesce(original_name ILIKE concat('%', text, '%'), false)")
    every = " OR ".join(f"coalesce(CAST({c} AS STRING) ILIKE concat('%', text, '%'), false)"
                        for c in SEARCH_FIELDS)
    schema = ("film_id STRING, name STRING, original_name STRING, year INT, country STRING, "
              "genres STRING, directors STRING, runtime STRING")
    for fname, cond in [("search_by_title", title), ("search_all_fields", every)]:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {fname}(text STRING) RETURNS TABLE ({schema}) "
                  f"RETURN SELECT {cols} FROM {cards_view} WHERE {cond}")


# ---------------------------------------------------------------------------
# Jobs over the delivered tables.


def film_cards_from(store: TableStore) -> DataFrame:
    """The cards of the tables in `store`."""
    return film_cards(store.read("films"), store.read("film_genres"), store.read("genres"),
                      store.read("credits"), store.read("persons"))


def film_cards_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the cards, write them as a table, and register the ``film_cards`` view over it."""
    cards = film_cards_from(TableStore(spark, source_dir))
    out = TableStore(spark, new_run_dir(spark, "film_cards"))
    written = out.write("film_cards", cards)
    written.createOrReplaceTempView("film_cards")
    register_search_functions(spark)
    return written


# Default search text of the registered search jobs.
DEFAULT_SEARCH_TEXT = "k"


def _register_search(spark: SparkSession, source_dir: str) -> None:
    """Register the cards view and the search functions."""
    film_cards_from(TableStore(spark, source_dir)).createOrReplaceTempView("film_cards")
    register_search_functions(spark)


def search_by_title_job(spark: SparkSession, source_dir: str, text: str | None = DEFAULT_SEARCH_TEXT) -> DataFrame:
    """Search titles; ``search_by_title(text)`` stays callable from SQL afterwards."""
    _register_search(spark, source_dir)
    s = TableStore(spark, source_dir)
    return cards_by_title(s.read("films"), s.read("film_genres"), s.read("genres"), s.read("credits"), s.read("persons"), text)


def search_all_fields_job(spark: SparkSession, source_dir: str, text: str | None = DEFAULT_SEARCH_TEXT) -> DataFrame:
    """Search all displayed fields; ``search_all_fields(text)`` stays callable from SQL afterwards."""
    _register_search(spark, source_dir)
    return spark.sql("SELECT * FROM search_all_fields(CAST(:text AS STRING))", args={"text": text})


def film_genre_lists_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = TableStore(spark, source_dir)
    return genre_lists(s.read("film_genres"), s.read("genres"))


def film_director_lists_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = TableStore(spark, source_dir)
    return director_lists(s.read("credits"), s.read("persons"))


def catalogue_gaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = TableStore(spark, source_dir)
    return catalogue_gaps(s.read("films"), s.read("film_genres"), s.read("genres"), s.read("credits"),
                          s.read("persons"), s.read("details"))


def person_duplicate_links_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return person_duplicate_links(TableStore(spark, source_dir).read("persons"))


def director_gross_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = TableStore(spark, source_dir)
    return director_gross(s.read("revenue"), s.read("credits"), s.read("persons"))


def collection_gross_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = TableStore(spark, source_dir)
    return collection_gross(s.read("collections"), s.read("film_collections"), s.read("revenue"))


def genre_seasonal_gross_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = TableStore(spark, source_dir)
    return genre_seasonal_gross(monthly_gross(s.read("revenue")), s.read("film_genres"), s.read("genres"))
