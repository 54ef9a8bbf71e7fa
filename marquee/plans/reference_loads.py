"""Loading film details, genres, franchises, and archives of awards.

Loads can be repeated: ids continue after the largest stored one, records that are stored already
are recognised, and links and nominations that name them follow the stored ones. Rejected records
and links are quarantined with the reason. All new keys of a delivery exist before any of it is
written, so a batch that would run out of keys leaves no trace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.text import null_safe
from marquee.operators import derive
from marquee.operators.integrity import declared_spelling
from marquee.operators.materialize import checkpoint
from marquee.plans import ingest
from marquee.plans.deliveries import load_links, numbered_deliveries
from marquee.session import new_run_dir
from marquee.sources.tables import TableStore

RATINGS = {"age_rating": schemas.AGE_RATINGS, "mpaa_rating": schemas.MPAA_RATINGS}


def prepare_details(batch: DataFrame, films: DataFrame, stored: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Validate film details: (accepted under their film's stored key with ratings in their declared spelling, rejected with reason).

    Of records with the same title reference, ignoring case, the one with the smallest film_id stays.
    A film or a reference that ``stored`` details have is a repeat.
    """
    details = ingest.with_known(derive.apply_defaults(batch, "details"), "film_id", films, "film_id", "_film_ok")
    details = details.withColumns({f"_{c}": declared_spelling(c, values) for c, values in RATINGS.items()})
    checks = ([(F.col("_film_ok").isNull(), "unknown_film")]
              + [(F.col(c).isNotNull() & F.col(f"_{c}").isNull(), f"not_in_domain:{c}") for c in RATINGS]
              + [(F.col("budget") < 0, "negative:budget")]
              + ingest.too_long({"studio": 150, "budget_currency": 3, "imdb_reference": 10}))
    if stored is not None:
        details = ingest.with_known(details, "film_id", stored, "film_id", "_held")
        checks.append((F.col("_held").isNotNull(), "stored_film"))
    details = details.withColumn("_failure", ingest.first_failure(checks))
    # Repeats are found without the long texts, then looked up by film: the texts are shuffled once, for all lookups by film.
    reference = F.lower("imdb_reference")
    valid = details.where(F.col("_failure").isNull()).select("film_id", "imdb_reference")
    repeats = (ingest.later_repeats(valid, [reference], "film_id", stored).where("_repeat")
               .groupBy("film_id").agg(F.collect_set(reference).alias("_repeats")))
    accepted, rejected = ingest.split_rejected(
        details.join(repeats, "film_id", "left"),
        F.coalesce("_failure", F.when(F.array_contains("_repeats", reference), F.lit("duplicate_title_reference"))), materialize=True)
    accepted = accepted.withColumns({"film_id": F.col("_film_ok")} | {c: F.col(f"_{c}") for c in RATINGS})
    columns = [f.name for f in schemas.DETAILS.fields]
    return accepted.select(*columns), rejected.select(*columns, "reason")


def load_details(store: TableStore, batch: DataFrame, films: DataFrame) -> DataFrame:
    """Add a delivery's new details to the store; returns them."""
    return ingest.load_batch(store, "details", *prepare_details(batch, films, store.read_or_empty("details")))


# table -> (its key, the prefix of new keys, the link table and its key column)
GROUPS = {
    "genres": ("id", None, "film_genres", "genre_id"),
    "collections": ("collection_id", schemas.KEY_PREFIX["collections"], "film_collections", "collection_id"),
}


def _group_checks(table: str) -> list[tuple[Column, str]]:
    if table == "genres":
        return ingest.too_long({"name": 100})
    return ingest.missing(["name"]) + ingest.too_long({"name": 255})


def prepare_groups(table: str, batch: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate genres or collections: (accepted with new keys and the incoming one in ``_incoming``, rejected).

    A name that a stored record has is a repeat; names may recur within a delivery.
    """
    key, prefix, _, _ = GROUPS[table]
    held = stored.select(null_safe("name").alias("_name")).distinct().withColumn("_held", F.lit(True))
    groups = (batch.select("*", F.col(key).alias("_incoming"), null_safe("name").alias("_name")).drop(*({key} - {"id"}))
              .withColumnRenamed("id", "source_id").join(held, "_name", "left").drop("_name"))
    accepted, rejected = ingest.number_accepted(groups, ingest.first_failure([*_group_checks(table), (F.col("_held"), "stored_name")]),
                                                stored, prefix, key)
    return accepted.drop("_held"), rejected.drop("_held")


def _group_keys(table: str, loaded: DataFrame, batch: DataFrame, stored: DataFrame) -> DataFrame:
    """For each incoming key its ``_stored`` one: that of the record that came in with it, else of the first with its name."""
    key, _, _, link_key = GROUPS[table]
    own = loaded.groupBy(F.col("_incoming").alias(link_key)).agg(F.min_by(key, "source_id").alias("_own"))
    named = (batch.where(ingest.first_failure(_group_checks(table)).isNull()).groupBy(F.col(key).alias(link_key))
             .agg(F.min_by(null_safe("name"), "id").alias("_name")))
    first = stored.groupBy(null_safe("name").alias("_name")).agg(F.min_by(key, "id").alias("_first"))
    return (named.join(first, "_name").join(own, link_key, "full")
            .select(link_key, F.coalesce("_own", "_first").alias("_stored")))


def load_groups(store: TableStore, deliveries: list[dict[str, DataFrame]], links: dict[str, DataFrame], films: DataFrame) -> DataFrame:
    """Load deliveries of genres and collections, then the film links; one row per new record with its links.

    Each delivery, and ``links``, hold a frame by table name.
    """
    loaded: dict[str, list[DataFrame]] = {table: [] for table in GROUPS}
    for delivery in deliveries:
        prepared = {table: prepare_groups(table, batch, store.read_or_empty(table)) for table, batch in delivery.items()}
        for table, (accepted, rejected) in prepared.items():
            loaded[table].append(ingest.load_batch(store, table, accepted, rejected))
    reports = []
    for table, (key, prefix, link_table, link_key) in GROUPS.items():
        groups = numbered_deliveries(loaded[table])
        keys = checkpoint(_group_keys(table, groups, deliveries[-1][table], store.read(table)))
        counts = load_links(store, link_table, links[link_table], keys, link_key, films).withColumnRenamed(link_key, key)
        record_key = F.col(key) if prefix else F.lit(None).cast("string")
        reports.append(groups.join(counts, key, "left").select(
            F.lit(table).alias("table_name"), "source_id", "delivery", "id", record_key.alias("record_key"), "name",
            F.coalesce("_links", F.lit(0)).alias("links")))
    return reports[0].unionByName(reports[1])


def _category_texts(nulls_match: bool) -> list[Column]:
    texts = [F.lower(c) for c in ("event_name", "event_award_name", "category")]
    return [null_safe(text) for text in texts] if nulls_match else texts


def prepare_categories(batch: DataFrame, stored: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Validate award categories: (accepted with new keys and the incoming one in ``_incoming``, rejected).

    A missing category takes the award's name. With ``stored`` categories, their three texts are
    repeats too, and then a missing award name equals another one.
    """
    texts = ["event_name", "event_award_name", "category"]
    categories = derive.fill_category(batch).withColumnsRenamed({"id": "source_id", "event_id": "_incoming"})
    valid, rejected = ingest.split_rejected(categories, category_failure())
    flagged = ingest.later_repeats(valid, _category_texts(stored is not None), "source_id", stored)
    accepted, repeats = ingest.number_accepted(flagged, F.when(F.col("_repeat"), F.lit("duplicate_category")),
                                               stored, schemas.KEY_PREFIX["award_categories"], "event_id")
    return accepted.select("source_id", "_incoming", "id", "event_id", *texts), rejected.unionByName(repeats.drop("_repeat"))


def category_failure() -> Column:
    """The rule that an award category breaks on its own, or NULL."""
    return ingest.first_failure(ingest.missing(["event_name", "category"])
                                + ingest.too_long({c: 255 for c in ("event_name", "event_award_name", "category")}))


def award_keys(categories: DataFrame) -> DataFrame:
    """The new key of each incoming one, from categories accepted by an empty store."""
    return (categories.groupBy(F.col("_incoming").alias("award_id"))
            .agg(F.min_by("event_id", "source_id").alias("_award")))


def stored_award_keys(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """For each incoming key of a sound category: the key under which its three texts are stored."""
    names = ["_t0", "_t1", "_t2"]
    texts = [text.alias(name) for text, name in zip(_category_texts(True), names)]
    sound = derive.fill_category(batch).where(category_failure().isNull())
    first = sound.groupBy(F.col("event_id").alias("award_id")).agg(F.min_by(F.struct(*texts), "id").alias("_t")).select("award_id", "_t.*")
    return first.join(stored.groupBy(*texts).agg(F.min_by("event_id", "id").alias("_award")), names).select("award_id", "_award")


def prepare_nominations(batch: DataFrame, awards: DataFrame, films: DataFrame, persons: DataFrame,
                        stored: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Validate nominations and point them to stored categories, films and people.

    ``awards`` gives the ``_award`` of each incoming award_id. Nominations repeat each other by film, year, award and
    person; a film's own nominations (no person) repeat only ``stored`` ones.
    """
    nominations = batch.withColumnRenamed("id", "source_id").join(awards, "award_id", "left")
    nominations = ingest.with_known(nominations, "film_id", films, "film_id", "_film_ok")
    nominations = ingest.with_known(nominations, "person_id", persons, "person_id", "_person_ok")
    nominations = nominations.withColumn("_result", declared_spelling("award_result", schemas.AWARD_RESULTS))
    checks = [(F.col("_film_ok").isNull(), "unknown_film"),
              (F.col("person_id").isNotNull() & F.col("_person_ok").isNull(), "unknown_person"),
              (F.col("_award").isNull(), "unknown_category"),
              (~F.col("year").between(*schemas.YEAR_RANGE), "year_out_of_range"),
              (F.col("award_result").isNotNull() & F.col("_result").isNull(), "not_in_domain:award_result")]
    helpers = ["_award", "_film_ok", "_person_ok", "_result", "_failure", "_repeat"]
    same_award = "award_id"
    if stored is not None:
        same_award = "_award"
        names = ["_k0", "_k1", "_k2", "_k3"]
        keys = {n: null_safe(c) for n, c in zip(names, ("film_id", "year", "_award", "person_id"))}
        held = stored.select(*[null_safe(c).alias(n) for n, c in zip(names, ("film_id", "year", "award_id", "person_id"))]).distinct()
        nominations = nominations.withColumns(keys).join(held.withColumn("_held", F.lit(True)), names, "left").drop(*names)
        checks.append((F.col("_held"), "stored_nomination"))
        helpers.append("_held")
    nominations = nominations.withColumn("_failure", ingest.first_failure(checks))
    flagged = ingest.later_repeats(nominations, [F.col(c) for c in ("film_id", "year", same_award, "person_id")], "source_id",
                                   among=F.col("_failure").isNull())
    accepted, rejected = ingest.number_accepted(
        flagged, F.coalesce("_failure", F.when(F.col("_repeat"), F.lit("duplicate_nomination"))), stored,
        schemas.KEY_PREFIX["nominations"], "nomination_id")
    accepted = accepted.withColumns({"film_id": F.col("_film_ok"), "person_id": F.col("_person_ok"), "award_id": F.col("_award"),
                                     "award_result": F.col("_result")})
    return accepted.select("source_id", *[f.name for f in schemas.NOMINATIONS.fields]), rejected.drop(*helpers)


def load_archive(store: TableStore, categories: DataFrame, nominations: DataFrame, films: DataFrame, persons: DataFrame) -> DataFrame:
    """Add an archive's new categories, then its new nominations, to the store; returns the latter."""
    ingest.load_batch(store, "award_categories", *prepare_categories(categories, store.read_or_empty("award_categories")))
    awards = checkpoint(stored_award_keys(categories, store.read("award_categories")))
    return ingest.load_batch(store, "nominations", *prepare_nominations(nominations, awards, films, persons, store.read_or_empty("nominations")))


# ---------------------------------------------------------------------------
# Jobs: the delivered tables are the batches.


def details_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, wh = TableStore(spark, source_dir), TableStore(spark, new_run_dir(spark, "details_ingest"))
    return ingest.load_batch(wh, "details", *prepare_details(src.read("details"), src.read("films")))


def _tables(store: TableStore, *names: str) -> dict[str, DataFrame]:
    return {name: store.read(name) for name in names}


def film_groups_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, wh = TableStore(spark, source_dir), TableStore(spark, new_run_dir(spark, "film_groups_ingest"))
    return load_groups(wh, [_tables(src, *GROUPS)], _tables(src, "film_genres", "film_collections"), src.read("films")).drop("delivery")


def awards_archive_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, wh = TableStore(spark, source_dir), TableStore(spark, new_run_dir(spark, "awards_archive_ingest"))
    categories, bad_categories = prepare_categories(src.read("award_categories"))
    nominations, bad_nominations = prepare_nominations(src.read("nominations"), award_keys(categories), src.read("films"),
                                                       src.read("persons"))
    ingest.load_batch(wh, "award_categories", categories, bad_categories)
    return ingest.load_batch(wh, "nominations", nominations, bad_nominations)


# In the following jobs the delivered tables arrive in two deliveries: what concerns years before this one, then all.
SECOND_YEAR = 2020


def film_facts_deliveries_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load details, genres and collections of older films first, then all of them with their film links."""
    src, wh = TableStore(spark, source_dir), TableStore(spark, new_run_dir(spark, "film_facts_deliveries"))
    films, details = src.read("films"), src.read("details")
    older = films.where(F.col("year") < SECOND_YEAR).select("film_id")
    links = _tables(src, "film_genres", "film_collections")
    first = {table: src.read(table).join(links[link_table].join(older, "film_id", "left_semi").select(F.col(link_key).alias(key)), key, "left_semi")
             for table, (key, _, link_table, link_key) in GROUPS.items()}
    loaded = numbered_deliveries([load_details(wh, batch, films) for batch in (details.join(older, "film_id", "left_semi"), details)])
    groups = load_groups(wh, [first, _tables(src, *GROUPS)], links, films)
    return (loaded.select(F.lit("details").alias("table_name"), F.col("film_id").alias("source_key"), "delivery", F.col("film_id").alias("record_key"),
                          F.lit(None).cast("bigint").alias("links"))
            .unionByName(groups.select("table_name", F.col("source_id").cast("string").alias("source_key"), "delivery",
                                       F.coalesce("record_key", F.col("id").cast("string")).alias("record_key"), "links")))


def awards_archive_deliveries_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load older nominations with their categories first, then the whole archive."""
    src, wh = TableStore(spark, source_dir), TableStore(spark, new_run_dir(spark, "awards_archives"))
    categories, nominations = src.read("award_categories"), src.read("nominations")
    older = nominations.where(F.col("year") < SECOND_YEAR)
    named = categories.join(older.select(F.col("award_id").alias("event_id")), "event_id", "left_semi")
    parents = src.read("films"), src.read("persons")
    loaded = [load_archive(wh, named, older, *parents), load_archive(wh, categories, nominations, *parents)]
    return numbered_deliveries(loaded).select("source_id", "delivery", *[f.name for f in schemas.NOMINATIONS.fields])
