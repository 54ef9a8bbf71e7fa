"""SQL access: every stored table, the report views and the SQL functions.

After :func:`register_views`, analysts can write plain Spark SQL::

    SELECT * FROM seasonal_gross_5_years;
    SELECT * FROM search_by_title('k');
    SELECT film_id, win_or_not(true) FROM nominations;

Views are lazy: each query re-plans against the current files, and Catalyst
pushes filters and projections through the views into the Parquet scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from marquee import schemas
from marquee.plans import awards, catalog, revenue
from marquee.sources.tables import TableStore

STORED_TABLES = [t for t in schemas.TABLES if t != "awards_staging_typed"]


def register_tables(spark: SparkSession, store: TableStore) -> list[str]:
    """A temporary view per stored table that exists in ``store``."""
    registered = []
    for name in STORED_TABLES:
        if store.exists(name):
            store.read(name).createOrReplaceTempView(name)
            registered.append(name)
    return registered


def register_views(spark: SparkSession, store: TableStore, as_of: dt.date | None = None) -> None:
    """Tables, report views and SQL functions over ``store``.

    Views: ``monthly_gross``, ``monthly_gross_compat``, ``seasonal_gross_5_years``,
    ``seasonal_gross_5_years_compat`` (as of ``as_of``, default today) and
    ``film_cards``. Functions: ``search_by_title(text)``,
    ``search_all_fields(text)`` and ``win_or_not(flag)``.
    """
    register_tables(spark, store)
    rev = store.read("revenue")
    revenue.monthly_gross(rev).createOrReplaceTempView("monthly_gross")
    revenue.monthly_gross_compat(rev).createOrReplaceTempView("monthly_gross_compat")
    revenue.seasonal_gross_5_years(rev, as_of).createOrReplaceTempView("seasonal_gross_5_years")
    revenue.seasonal_gross_5_years_compat(rev, as_of).createOrReplaceTempView("seasonal_gross_5_years_compat")
    catalog.film_cards(store.read("films"), store.read("film_genres"), store.read("genres"),
                       store.read("credits"), store.read("persons")).createOrReplaceTempView("film_cards")
    catalog.register_search_functions(spark)
    awards.register_award_functions(spark)
    register_original_names(spark)


# Names under which the original application exposed its views and procedures.
ORIGINAL_VIEW_NAMES = {
    "monthly_gross_by_film_and_country": "monthly_gross_compat",
    "film_general_info": "film_cards",
}
ORIGINAL_FUNCTION_NAMES = {
    "search_by_film_name": "search_by_title",
    "search_in_film_general_info": "search_all_fields",
}


def register_original_names(spark: SparkSession) -> None:
    """Aliases so that SQL written against the original view and procedure names keeps working."""
    for alias, view in ORIGINAL_VIEW_NAMES.items():
        spark.table(view).createOrReplaceTempView(alias)
    schema = ("film_id STRING, name STRING, original_name STRING, year INT, country STRING, "
              "genres STRING, directors STRING, runtime STRING")
    for alias, fn in ORIGINAL_FUNCTION_NAMES.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {alias}(text STRING) RETURNS TABLE ({schema}) "
                  f"RETURN SELECT * FROM {fn}(text)")
