"""Incremental load of festival awards.

An awards export is a flat list of rows. A film's nomination is one primary
title row; a person's nomination is a primary person row plus a non-primary
title row, and the two share no nomination id. The load:

1. types the export and quarantines rows that break the schema (ingest),
2. drops rows without an award and names category-less awards after the festival (clean),
3. appends unseen festival x award x category triples to ``award_categories`` with dense keys,
4. replaces each row's festival id with its category key (one narrow join key),
5. links title rows to films through ``details.imdb_reference`` and person rows to
   credited people, and appends the nominations that are not stored yet.

Person linkage never joins the staging table to itself per category (which is
quadratic in a category's size). Title rows are expanded through the film's
credits, then semi-joined to the staged person rows on (category, year, person
reference, result), so the intermediate size is bounded by the credits.

Every step is an anti-join against what is stored, so rerunning a load, or
restarting one that stopped between its writes, appends nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.text import flag_is_invalid, flag_value, fold, prefixed_key
from marquee.operators.keys import assign_ids, max_id
from marquee.operators.materialize import checkpoint
from marquee.plans.catalog import first_by_id
from marquee.plans.revenue import film_gross
from marquee.session import new_run_dir
from marquee.sources.awards_export import read_awards_export
from marquee.sources.tables import TableStore

STAGING_COLUMNS = [f.name for f in schemas.AWARDS_STAGING.fields]
NOMINATION_KEY = ["film_id", "year", "award_id", "award_result", "person_id"]
TRIPLE = ["eventName", "awardName", "categoryName"]
_FOLDED = ["_k1", "_k2", "_k3"]


# ---------------------------------------------------------------------------
# 1. Ingest


def staging_rejection(raw: DataFrame) -> Column:
    """The first schema rule a raw export row breaks, or NULL when it is valid.

    What the reader could not parse (``problem``, if the export has that column) comes first.
    """
    checks = [F.col("problem")] if "problem" in raw.columns else []
    checks += [F.when(flag_is_invalid(f), F.lit(f"invalid_flag:{f}")) for f in schemas.AWARD_FLAGS]
    checks.append(F.when(~F.col("year").between(*schemas.YEAR_RANGE), F.lit("year_out_of_range")))
    checks += [F.when(F.length(c) > n, F.lit(f"too_long:{c}")) for c, n in schemas.STAGING_TEXT_LIMITS.items()]
    return F.coalesce(*checks)


def ingest_awards(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type an export: (accepted rows with the 20 staging columns, rejected rows with a reason).

    Flags 'true'/'false' in any case and spacing become booleans, blank or NULL
    flags become NULL; other flag text, a year outside 1901..2155 or an
    over-long text rejects the row. Repeated rows are kept; ``notes`` is dropped.
    """
    checked = raw.withColumn("_reason", staging_rejection(raw))
    typed = [F.col(c) if c not in schemas.AWARD_FLAGS else flag_value(c).alias(c) for c in STAGING_COLUMNS]
    accepted = checked.where(F.col("_reason").isNull()).select(*typed)
    rejected = (checked.where(F.col("_reason").isNotNull())
                .select(*[F.col(c) for c in raw.columns if c != "problem"], F.col("_reason").alias("reason")))
    return accepted, rejected


# ---------------------------------------------------------------------------
# 2. Clean


def clean_awards(staged: DataFrame) -> DataFrame:
    """Drop rows without an award; an award without categories becomes '<festival> - <award>'.

    Both assignments read the old values (one ``withColumns``). NULL
    ``awardName`` rows are removed; rows whose condition is NULL are kept.
    """
    no_cat = F.col("categoryName").isNull()
    return (staged.where(F.col("awardName").isNotNull())
            .withColumns({
                "categoryName": F.when(no_cat, F.col("awardName")).otherwise(F.col("categoryName")),
                "awardName": F.when(no_cat, F.concat(F.col("eventName"), F.lit(" - "), F.col("awardName")))
                .otherwise(F.col("awardName")),
            }))


# ---------------------------------------------------------------------------
# 3. Categories


def _folded(cols: list[str]) -> list[Column]:
    return [fold(c).alias(k) for c, k in zip(cols, _FOLDED)]


def new_categories(cleaned: DataFrame, stored: DataFrame) -> DataFrame:
    """Triples seen in the cleaned rows and not stored, with dense ids and ``ee`` keys.

    Triples group ignoring case and keep each part's code-point-smallest
    spelling; numbering follows (event_name, event_award_name, category) and
    continues from the largest stored id.
    """
    triples = (cleaned.where(F.col("eventName").isNotNull() & F.col("awardName").isNotNull()
                             & F.col("categoryName").isNotNull())
               .select(*_folded(TRIPLE), *TRIPLE)
               .groupBy(*_FOLDED)
               .agg(F.min("eventName").alias("event_name"), F.min("awardName").alias("event_award_name"),
                    F.min("categoryName").alias("category")))
    known = stored.select(*_folded(["event_name", "event_award_name", "category"]))
    unseen = triples.join(known, _FOLDED, "left_anti").drop(*_FOLDED)
    numbered = assign_ids(unseen, ["event_name", "event_award_name", "category"], start=max_id(stored))
    return numbered.select("id", prefixed_key(schemas.KEY_PREFIX["award_categories"], "id").alias("event_id"),
                           "event_name", "event_award_name", "category")


# ---------------------------------------------------------------------------
# 4. Category keys


def with_category_keys(cleaned: DataFrame, categories: DataFrame) -> DataFrame:
    """Cleaned rows plus ``category_key``: the smallest event_id whose triple matches ignoring case."""
    keys = (categories.select(*_folded(["event_name", "event_award_name", "category"]), "event_id")
            .groupBy(*_FOLDED).agg(F.min("event_id").alias("category_key")))
    return (cleaned.select("*", *_folded(TRIPLE))
            .join(keys, _FOLDED, "left")
            .drop(*_FOLDED))


def staging_category_keys(keyed: DataFrame) -> DataFrame:
    """The staging columns with ``eventId`` replaced by the matched category key."""
    cols = [F.coalesce("category_key", "eventId").alias("eventId") if c == "eventId" else F.col(c)
            for c in STAGING_COLUMNS]
    return keyed.select(*cols)


# ---------------------------------------------------------------------------
# 5. Nominations


def win_or_not(flag: Column | str) -> Column:
    """'Winner' for a true flag, 'Nominee' for false or NULL."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return F.when(c, F.lit("Winner")).otherwise(F.lit("Nominee"))


def title_refs(details: DataFrame) -> DataFrame:
    return (details.where(F.col("imdb_reference").isNotNull())
            .select(F.col("imdb_reference").alias("const"), "film_id").distinct())


def film_candidates(keyed: DataFrame, details: DataFrame) -> DataFrame:
    """(film, year, category, result, NULL person) for primary rows naming a known title."""
    primary = keyed.where(F.col("isPrimary") & F.col("category_key").isNotNull() & F.col("year").isNotNull())
    return (primary.join(title_refs(details), "const")
            .select("film_id", "year", F.col("category_key").alias("award_id"),
                    win_or_not("isWinner").alias("award_result"),
                    F.lit(None).cast("string").alias("person_id"))
            .distinct())


def _title_person_pairs(keyed: DataFrame, details: DataFrame, credits: DataFrame, persons: DataFrame,
                        match_year: bool) -> DataFrame:
    """Non-primary title rows expanded to the people credited on the film, kept when a
    staged row lists that person in the same category (and year) with the same result.

    Credited people are first semi-joined to the person references that some
    staged row lists, so a film expands only to its listed people, not to its
    whole cast and crew; the final check is a semi-join on the full
    (category, person, result[, year]) key.
    """
    titles = (keyed.where(~F.col("isPrimary") & F.col("category_key").isNotNull()
                          & F.col("year").isNotNull() & F.col("isWinner").isNotNull())
              .join(title_refs(details), "const")
              .select("const", "film_id", "year", "category_key", "isWinner").distinct())
    listed_cols = ["category_key", "person_ref", "isWinner"] + (["year"] if match_year else [])
    listed = (keyed.where(F.col("category_key").isNotNull() & F.col("isWinner").isNotNull()
                          & F.col("const").isNotNull())
              .select("category_key", F.col("const").alias("person_ref"), "isWinner", "year")
              .select(*listed_cols).distinct())
    listed_refs = listed.select("person_ref").distinct()
    people = (credits.select("film_id", "person_id").distinct()
              .join(persons.where(F.col("imdb_reference").isNotNull())
                    .select("person_id", F.col("imdb_reference").alias("person_ref"))
                    .join(listed_refs, "person_ref", "left_semi").distinct(), "person_id"))
    expanded = titles.join(people, "film_id")
    return expanded.join(listed, listed_cols, "left_semi")


def person_candidates(keyed: DataFrame, details: DataFrame, credits: DataFrame, persons: DataFrame,
                      match_year: bool = True) -> DataFrame:
    """(film, year, category, result, person) for title rows paired with credited people."""
    pairs = _title_person_pairs(keyed, details, credits, persons, match_year)
    return (pairs.select("film_id", "year", F.col("category_key").alias("award_id"),
                         win_or_not("isWinner").alias("award_result"), "person_id")
            .distinct())


def not_stored(candidates: DataFrame, nominations: DataFrame, match_person: bool,
               film_only: bool = False) -> DataFrame:
    """Candidates with no stored nomination of the same film, year and award whose
    result is equal or NULL; ``match_person`` also requires a null-safe equal person,
    ``film_only`` only considers stored film nominations (NULL person)."""
    stored = nominations
    if film_only:
        stored = stored.where(F.col("person_id").isNull())
    s = stored.select(F.col("film_id").alias("_f"), F.col("year").alias("_y"), F.col("award_id").alias("_a"),
                      F.col("award_result").alias("_r"), F.col("person_id").alias("_p"))
    cond = ((F.col("film_id") == F.col("_f")) & (F.col("year") == F.col("_y"))
            & (F.col("award_id") == F.col("_a"))
            & (F.col("_r").isNull() | (F.col("_r") == F.col("award_result"))))
    if match_person:
        cond = cond & F.col("person_id").eqNullSafe(F.col("_p"))
    return candidates.join(s, cond, "left_anti")


def new_film_nominations(keyed, details, nominations, compat: bool = False) -> DataFrame:
    cands = film_candidates(keyed, details)
    if compat:
        return not_stored(cands, nominations, match_person=False)
    return not_stored(cands, nominations, match_person=False, film_only=True)


def new_person_nominations(keyed, details, credits, persons, nominations, compat: bool = False) -> DataFrame:
    cands = person_candidates(keyed, details, credits, persons, match_year=not compat)
    return not_stored(cands, nominations, match_person=not compat)


def number_nominations(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Dense ids from the largest stored id in natural-key order, and ``ec`` keys."""
    numbered = assign_ids(new, NOMINATION_KEY, start=max_id(stored))
    return numbered.select("id", prefixed_key(schemas.KEY_PREFIX["nominations"], "id").alias("nomination_id"),
                           *NOMINATION_KEY)


def unmatched_title_rows(keyed: DataFrame, details: DataFrame, credits: DataFrame,
                         persons: DataFrame) -> DataFrame:
    """Staged title rows (const 'tt...') that yield no nomination candidate, with the reason."""
    tt = keyed.where(F.col("const").startswith("tt"))
    known = title_refs(details).select("const").distinct().withColumn("_known", F.lit(True))
    paired = (_title_person_pairs(keyed, details, credits, persons, match_year=True)
              .select("const", "year", "category_key", "isWinner").distinct()
              .withColumn("_paired", F.lit(True)))
    flagged = (tt.join(known, "const", "left")
               .join(paired, ["const", "year", "category_key", "isWinner"], "left"))
    reason = (F.when(F.col("_known").isNull(), "unknown_title")
              .when(F.col("category_key").isNull(), "no_category")
              .when(F.col("year").isNull(), "no_year")
              .when(F.col("isPrimary").isNull(), "no_flag")
              .when(~F.col("isPrimary") & F.col("_paired").isNull(), "no_person"))
    cols = ["eventName", "awardName", "categoryName", "year", "isWinner", "isPrimary", "const"]
    return (flagged.select(*cols, reason.alias("reason"))
            .where(F.col("reason").isNotNull()).distinct())


# ---------------------------------------------------------------------------
# Reports over stored nominations


def nomination_result_conflicts(nominations: DataFrame) -> DataFrame:
    """Film, year, award and person (NULL equal) stored both as 'Nominee' and as 'Winner'."""
    g = ["film_id", "year", "award_id", "person_id"]
    return (nominations.groupBy(*g)
            .agg(F.count(F.lit(1)).alias("rows"), F.min("nomination_id").alias("first_nomination_id"),
                 F.max((F.col("award_result") == "Nominee").cast("int")).alias("_n"),
                 F.max((F.col("award_result") == "Winner").cast("int")).alias("_w"))
            .where((F.col("_n") == 1) & (F.col("_w") == 1))
            .select(*g, "rows", "first_nomination_id"))


def person_award_summary(nominations: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct nominations and wins per nominated person."""
    per_nom = (nominations.where(F.col("person_id").isNotNull())
               .groupBy("person_id", "film_id", "year", "award_id")
               .agg(F.max((F.col("award_result") == "Winner").cast("int")).alias("_won")))
    names = persons.groupBy("person_id").agg(F.min("name_local").alias("name_local"))
    return (per_nom.groupBy("person_id")
            .agg(F.count(F.lit(1)).alias("nominations"),
                 F.sum(F.coalesce(F.col("_won"), F.lit(0))).cast("long").alias("wins"))
            .join(names, "person_id", "left")
            .select("person_id", "name_local", "nominations", "wins"))


def festival_year_summary(nominations: DataFrame, categories: DataFrame) -> DataFrame:
    """Categories awarded, nominations and winners per festival and year."""
    festival = first_by_id(categories, "event_id", ["event_name"]).withColumnRenamed("event_id", "award_id")
    return (nominations.join(festival, "award_id", "left")
            .groupBy("event_name", "year")
            .agg(F.countDistinct("award_id").alias("categories"),
                 F.count(F.lit(1)).alias("nominations"),
                 F.sum((F.col("award_result") == "Winner").cast("long")).alias("winners"))
            .withColumn("winners", F.coalesce("winners", F.lit(0)).cast("long")))


def award_winner_gross(nominations: DataFrame, revenue: DataFrame) -> DataFrame:
    """Films with at least one win: distinct wins, distinct nominations and lifetime gross."""
    nom = F.struct("award_id", "year", "person_id")
    per_film = (nominations.groupBy("film_id")
                .agg(F.count_distinct(F.when(F.col("award_result") == "Winner", nom)).alias("wins"),
                     F.count_distinct(nom).alias("nominations"))
                .where(F.col("wins") > 0))
    return per_film.join(film_gross(revenue), "film_id", "left").select(
        "film_id", "wins", "nominations", F.col("film_gross").alias("lifetime_gross"))


# ---------------------------------------------------------------------------
# The load


@dataclass
class LoadResult:
    """What one awards load appended."""

    categories: DataFrame
    nominations: DataFrame
    rejected: DataFrame


def prepare_staging(raw: DataFrame, categories: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ingest, clean and key staged rows without writing: (keyed rows, new categories, rejected)."""
    accepted, rejected = ingest_awards(raw)
    cleaned = clean_awards(accepted)
    added = new_categories(cleaned, categories)
    keyed = with_category_keys(cleaned, categories.unionByName(added))
    return keyed, added, rejected


def load_cleaned(store: TableStore, cleaned: DataFrame, compat: bool = False,
                 reference: TableStore | None = None) -> LoadResult:
    """Extend categories, then append new nominations, from cleaned staged rows.

    Keys for new categories and nominations are all generated before the
    first write, so an overflow fails the load without writing. New categories
    are written before any nomination, so a load that stops between the two
    writes re-keys the same rows when it is run again.
    ``reference`` holds the read-only ``details``, ``credits`` and ``persons``
    tables (by default ``store`` itself).
    """
    reference = reference or store
    stored_categories = store.read_or_empty("award_categories")
    added = new_categories(cleaned, stored_categories)
    keyed = checkpoint(with_category_keys(cleaned, stored_categories.unionByName(added)))
    details, credits, persons = reference.read("details"), reference.read("credits"), reference.read("persons")
    stored_nominations = store.read_or_empty("nominations")
    new = (new_film_nominations(keyed, details, stored_nominations, compat)
           .unionByName(new_person_nominations(keyed, details, credits, persons, stored_nominations, compat))
           .distinct())
    return append_load(store, added, new, stored_nominations)


def append_load(store: TableStore, added: DataFrame, new: DataFrame, stored_nominations: DataFrame) -> LoadResult:
    """Number new nominations, then append new categories and these."""
    # Both numberings ran (and would have raised on overflow) before the first write.
    numbered = number_nominations(new, stored_nominations)
    added_written = store.write_batch("award_categories", added)
    store.append("award_categories", added_written)
    new_written = store.write_batch("nominations", numbered)
    store.append("nominations", new_written)
    empty = store.spark.createDataFrame([], schemas.AWARDS_EXPORT)
    return LoadResult(categories=added_written, nominations=new_written, rejected=empty)


def load_awards(store: TableStore, raw: DataFrame, compat: bool = False, clear_staging: bool = True,
                reference: TableStore | None = None) -> LoadResult:
    """Run a full awards load into ``store`` from a raw export.

    Writes, in order: the quarantine of rejected rows, the typed staging
    table, new categories, new nominations, and finally an empty staging table.
    """
    accepted, rejected = ingest_awards(raw)
    rejected = store.write_batch("awards_staging_rejected", rejected)
    store.overwrite("awards_staging_typed", accepted)
    result = load_cleaned(store, clean_awards(store.read("awards_staging_typed")), compat, reference)
    if clear_staging:
        store.truncate("awards_staging_typed")
    result.rejected = rejected
    return result


# ---------------------------------------------------------------------------
# Jobs over the delivered tables. The delivered ``awards_staging`` is the raw
# export; loads write into a fresh warehouse that starts from the delivered
# categories and nominations.


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_awards_export(spark, f"{source_dir}/awards_staging.parquet", fmt="parquet")


def awards_staging_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type the export, quarantine bad rows, write the typed staging table, return it."""
    accepted, rejected = ingest_awards(_raw(spark, source_dir))
    out = TableStore(spark, new_run_dir(spark, "awards_staging_ingest"))
    out.write("awards_staging_rejected", rejected)
    out.overwrite("awards_staging_typed", accepted)
    return out.read("awards_staging_typed")


def awards_staging_clean_job(spark: SparkSession, source_dir: str) -> DataFrame:
    accepted, _ = ingest_awards(_raw(spark, source_dir))
    return clean_awards(accepted)


def _keyed(spark: SparkSession, source_dir: str) -> tuple[TableStore, DataFrame, DataFrame]:
    src = TableStore(spark, source_dir)
    keyed, added, _ = prepare_staging(_raw(spark, source_dir), src.read("award_categories"))
    return src, keyed, added


def award_categories_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append unseen categories to a warehouse copy of the dimension; return the new rows."""
    src = TableStore(spark, source_dir)
    wh = TableStore(spark, new_run_dir(spark, "award_categories_load"))
    wh.copy_from(src, "award_categories")
    accepted, _ = ingest_awards(_raw(spark, source_dir))
    added = wh.write_batch("award_categories",
                           new_categories(clean_awards(accepted), wh.read("award_categories")))
    wh.append("award_categories", added)
    return added


def staging_category_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, keyed, _ = _keyed(spark, source_dir)
    return staging_category_keys(keyed)


def film_nominations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, keyed, _ = _keyed(spark, source_dir)
    return new_film_nominations(keyed, src.read("details"), src.read("nominations"))


def film_nominations_compat_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, keyed, _ = _keyed(spark, source_dir)
    return new_film_nominations(keyed, src.read("details"), src.read("nominations"), compat=True)


def person_nominations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, keyed, _ = _keyed(spark, source_dir)
    return new_person_nominations(keyed, src.read("details"), src.read("credits"), src.read("persons"),
                                  src.read("nominations"))


def person_nominations_compat_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, keyed, _ = _keyed(spark, source_dir)
    return new_person_nominations(keyed, src.read("details"), src.read("credits"), src.read("persons"),
                                  src.read("nominations"), compat=True)


# Tables a load appends to; the catalogue tables it links through are only read.
LOAD_TARGETS = ["award_categories", "nominations"]


def warehouse_for_load(spark: SparkSession, source_dir: str, label: str) -> TableStore:
    """A fresh warehouse holding copies of the delivered tables a load appends to."""
    src = TableStore(spark, source_dir)
    wh = TableStore(spark, new_run_dir(spark, label))
    for name in LOAD_TARGETS:
        wh.copy_from(src, name)
    return wh


def awards_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The repeatable awards load; returns the nominations it appended."""
    wh = warehouse_for_load(spark, source_dir, "awards_load")
    return load_awards(wh, _raw(spark, source_dir), reference=TableStore(spark, source_dir)).nominations


def awards_load_compat_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse_for_load(spark, source_dir, "awards_load_compat")
    return load_awards(wh, _raw(spark, source_dir), compat=True,
                       reference=TableStore(spark, source_dir)).nominations


def awards_unmatched_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, keyed, _ = _keyed(spark, source_dir)
    return unmatched_title_rows(keyed, src.read("details"), src.read("credits"), src.read("persons"))


def nomination_result_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return nomination_result_conflicts(TableStore(spark, source_dir).read("nominations"))


PREVIEW_ROWS = 100


def nominations_preview_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to 100 stored nominations, unchanged (a quick look, not a report)."""
    return TableStore(spark, source_dir).read("nominations").limit(PREVIEW_ROWS)


def person_award_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = TableStore(spark, source_dir)
    return person_award_summary(s.read("nominations"), s.read("persons"))


def festival_year_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = TableStore(spark, source_dir)
    return festival_year_summary(s.read("nominations"), s.read("award_categories"))


def award_winner_gross_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = TableStore(spark, source_dir)
    return award_winner_gross(s.read("nominations"), s.read("revenue"))


def register_award_functions(spark: SparkSession) -> None:
    """SQL function ``win_or_not(flag)``: 'Winner' for true, otherwise 'Nominee'."""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION win_or_not(flag BOOLEAN) RETURNS STRING "
              "RETURN CASE WHEN flag THEN 'Winner' ELSE 'Nominee' END")
