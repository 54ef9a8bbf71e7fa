"""Tables stored in buckets, so that reports over them need no shuffle.

Rows of a film and country lie in one bucket, sorted. Grouping, windows and joins on both columns then work on the
buckets as they are stored: monthly revenue runs without any shuffle, and lifetime figures shuffle one row per film
and country. The film with most reports has them spread over buckets by country.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

BUCKETS = 200


def write_bucketed(df: DataFrame, table: str, location: str, by: Sequence[str] = ("film_id", "country"), buckets: int = BUCKETS) -> DataFrame:
    """Write a new catalog table in buckets at ``location`` (shared by all machines) and return a frame that reads it.

    Choose ``buckets`` for a few hundred megabytes each, and keep the number the same for tables that are joined.
    Fails if the table exists. The catalog holds the bucketing; a plain read of the files does not know it.
    """
    (df.repartition(buckets, *by).write.bucketBy(buckets, *by).sortBy(*by)
     .option("path", location).mode("error").saveAsTable(table))
    return df.sparkSession.table(table)
