"""Boilerplate lines by their frequency within a site.

A line that recurs on a host's pages, such as a menu or a footer, is boilerplate there and is dropped;
the same line on another host may stay. The share of pages that makes a line boilerplate is low, since
menus and ads often belong to one section of a site.

1. Pages are cut into lines of text. Each distinct line of a page counts once, by host and digest;
   Spark adds these counts up within each task first, so a host with a third of all pages is no
   hot group: its lines are many keys.
2. A line is boilerplate if it is on at least `LEAST_PAGES` pages and on more than `RATIO` of the
   host's pages. A host has fewer such lines than its pages have lines on average, divided by
   `RATIO`, so their list is short whatever the number of pages.
3. Each page drops the lines on its host's list.

All steps are Spark SQL functions.

Defined results: pages without a host (null or malformed URL) share the empty host; a null page has no
lines; blank lines are dropped; repeated rows count as pages of their own; an empty table gives an
empty result. Other columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import strip

RATIO = 0.05
LEAST_PAGES = 3
SALTS = 32
_BREAKS = r"(?i)<(?:/?(?:p|div|li|ul|ol|h[1-6]|br|tr|td|th|table|nav|article|section|header|footer|title|head|body|html|blockquote|pre)\b[^>]*|!doctype[^>]*)>"
_UNSEEN = r"(?is)<(script|style|noscript)\b.*?</\1\s*>|<!--.*?-->"


def host(url: Column) -> Column:
    """The host of an address in lower case; empty if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def page_lines(html: Column) -> Column:
    """The lines of text of a page, by its block elements, without tags and outer white space."""
    seen = F.regexp_replace(F.coalesce(html, F.lit("")), F.lit(_UNSEEN), F.lit("\n"))
    text = F.regexp_replace(F.regexp_replace(seen, F.lit(_BREAKS), F.lit("\n")), F.lit("<[^>]*>"), F.lit(""))
    return F.filter(F.transform(F.split(text, "\n"), strip), lambda x: x != "")


def boilerplate(lines: DataFrame, ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Each host's boilerplate, as an array of line digests; `lines` has host and lines, a row for each page."""
    pages = lines.groupBy("host").agg(F.count("*").alias("pages"))
    counts = (lines.select("host", F.explode(F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))).alias("line"))
              .groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= least_pages))
    return (counts.join(pages, "host").where(F.col("n") > ratio * F.col("pages"))
            .groupBy("host").agg(F.collect_list("line").alias("boilerplate")))


def without_boilerplate(pages: DataFrame, ratio: float = RATIO, least_pages: int = LEAST_PAGES, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """For every row: `row`, its `host`, its `lines`, and `kept`, the lines that are no boilerplate."""
    rest = [c for c in pages.columns if c != html_col]
    lines = pages.select(F.struct(*rest).alias("row"), host(F.col(url_col)).alias("host"), page_lines(F.col(html_col)).alias("lines"))
    found = boilerplate(lines.select("host", "lines"), ratio, least_pages)
    # Pages of a large host are spread over salts, each with a copy of the host's short list.
    found = found.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salt = F.pmod(F.xxhash64("lines"), F.lit(SALTS)).cast("int")
    return lines.withColumn("salt", salt).join(found, ["host", "salt"], "left").select(
        "row", "host", "lines",
        F.when(F.col("boilerplate").isNull(), F.col("lines")).otherwise(
            F.filter("lines", lambda x: ~F.array_contains("boilerplate", F.xxhash64(x)))).alias("kept"))


def site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every page, its lines without the site's boilerplate."""
    cleaned = without_boilerplate(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
    return cleaned.select("row.page_id", "host", F.size("lines").cast("bigint").alias("n_lines"),
                          (F.size("lines") - F.size("kept")).cast("bigint").alias("n_dropped"), F.array_join("kept", "\n").alias("text"))
