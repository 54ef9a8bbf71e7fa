"""Finding the films behind award titles whose reference no film has.

The awards load links a staged title to a film by its external reference and drops titles with an
unknown one. Here such references are matched by title to the films that have no reference yet.
Matches are counted, not listed: films and references are counted under each title, and each set of
titles, that they carry, so a title that very many of both share costs no more than its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.sets import overlap_sign, subsets
from marquee.functions.text import trim_fold
from marquee.operators.derive import apply_defaults
from marquee.operators.materialize import checkpoint
from marquee.operators.skew import join_lookup
from marquee.plans.awards import awards_staging_clean_job
from marquee.session import new_run_dir
from marquee.sources.tables import TableStore


def _titles(*columns: str) -> Column:
    """The distinct titles of a group, sorted; case and surrounding white space do not count, blank ones are left out."""
    found = F.array_distinct(F.flatten(F.array(*(F.collect_set(trim_fold(c)) for c in columns))))
    return F.array_sort(F.filter(found, lambda title: title != ""))


def _by_titles(rows: DataFrame, key: str, most: int | None = None) -> DataFrame:
    return rows.select(key, F.explode(subsets("titles", "string", most)).alias("shared")).where(F.size("shared") > 0)


def find_references(staged: DataFrame, films: DataFrame, details: DataFrame) -> DataFrame:
    """One row per unknown reference: its staged rows, the number of films it may mean, and the film found.

    A film is found when it is the only one to match the reference and no other unknown reference matches it.
    """
    known = details.where(F.col("imdb_reference").isNotNull())
    unknown = (staged.where(F.col("const").startswith("tt")).join(known.select(F.col("imdb_reference").alias("const")), "const", "left_anti")
               .groupBy("const").agg(F.count("*").alias("staged_rows"), _titles("name", "originalName").alias("titles")))
    nameless = (films.where(F.col("film_id").isNotNull()).join(known, "film_id", "left_anti")
                .groupBy("film_id").agg(_titles("name", "original_name").alias("titles")))
    unknown, nameless = checkpoint(unknown), checkpoint(nameless)

    most = nameless.agg(F.max(F.size("titles"))).first()[0] or 0
    references = _by_titles(unknown, "const", most)
    matches = checkpoint(references.groupBy("shared").agg(F.count("*").alias("references"), F.min("const").alias("const"))
                         .join(_by_titles(nameless, "film_id").groupBy("shared").agg(F.count("*").alias("films"), F.min("film_id").alias("film_id")), "shared"))
    counted = (join_lookup(references, matches.select("shared", "references", "films", "film_id"), ["shared"], "references", references.count())
               .groupBy("const").agg(F.sum(overlap_sign("shared") * F.col("films")).alias("candidates"), F.min("film_id").alias("film_id")))

    # A film matched by one reference alone shows that reference under each of its titles that match at all.
    proposed = checkpoint(counted)
    single = proposed.where(F.col("candidates") == 1)
    titles = nameless.join(single, "film_id", "left_semi").select("film_id", F.explode("titles").alias("title")).select("film_id", F.array("title").alias("shared"))
    alone = (titles.join(matches.select("shared", "references", "const"), "shared").groupBy("film_id")
             .agg(F.max("references").alias("references"), F.min("const").alias("const"), F.max("const").alias("last"))
             .where((F.col("references") == 1) & (F.col("const") == F.col("last"))))
    found = single.select("const", "film_id").join(alone.select("const", "film_id"), ["const", "film_id"], "left_semi")
    return (unknown.join(proposed.select("const", "candidates"), "const", "left").join(found, "const", "left")
            .select("const", "staged_rows", F.coalesce("candidates", F.lit(0)).alias("candidates"), "film_id"))


def with_references(details: DataFrame, found: DataFrame) -> DataFrame:
    """``details`` with the found references, and a new record for each found film that has none."""
    found = found.where(F.col("film_id").isNotNull()).select("film_id", F.col("const").alias("_found"))
    filled = details.join(found, "film_id", "left").withColumn("imdb_reference", F.coalesce("imdb_reference", "_found")).select(*details.columns)
    added = found.join(details, "film_id", "left_anti").withColumnRenamed("_found", "imdb_reference")
    return filled.unionByName(apply_defaults(added, "details"), allowMissingColumns=True)


def title_reference_repair_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the repaired details and report every unknown reference."""
    src, wh = TableStore(spark, source_dir), TableStore(spark, new_run_dir(spark, "title_repair"))
    report = checkpoint(find_references(awards_staging_clean_job(spark, source_dir), src.read("films"), src.read("details")))
    wh.overwrite("details", with_references(src.read("details"), report))
    return report
