"""Reading festival award exports with their declared schema.

A CSV export is read as text first and typed afterwards, so that a value that
does not convert, or a row with too few or too many fields, is kept with the reason in
the column ``problem`` instead of turning into NULLs that look like missing data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.integrity import type_problem
from marquee.schemas import AWARDS_EXPORT

# CSV options of an export; quoting and the NULL spelling are reader options
# because exports from different tools differ.
CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "mode": "PERMISSIVE",
               "columnNameOfCorruptRecord": "_corrupt"}
CSV_TEXT = T.StructType([T.StructField(f.name, T.StringType()) for f in AWARDS_EXPORT.fields]
                        + [T.StructField("_corrupt", T.StringType())])


def type_export(text: DataFrame) -> DataFrame:
    """The declared columns of a CSV export read as ``CSV_TEXT``, and ``problem`` (NULL for a sound row)."""
    # A blank number is missing, not wrong.
    filled = text.withColumns({f.name: F.when(F.trim(f.name) != "", F.col(f.name))
                               for f in AWARDS_EXPORT.fields if f.dataType != T.StringType()})
    problem = F.coalesce(F.when(F.col("_corrupt").isNotNull(), F.lit("malformed_row")),
                         type_problem(filled, AWARDS_EXPORT))
    return filled.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in AWARDS_EXPORT.fields],
                         problem.alias("problem"))


def read_awards_export(spark: SparkSession, path: str, fmt: str = "csv", **options: str) -> DataFrame:
    """An awards export as delivered: 21 declared columns, the six flags as text.

    ``fmt`` is ``csv`` (the usual export) or ``parquet``. Nothing is inferred.
    A CSV export also has the column ``problem``, see :func:`type_export`.
    """
    if fmt == "csv":
        return type_export(spark.read.schema(CSV_TEXT).options(**{**CSV_OPTIONS, **options}).csv(path))
    return spark.read.schema(AWARDS_EXPORT).options(**options).format(fmt).load(path)


def stream_awards_export(spark: SparkSession, path: str, fmt: str = "parquet",
                         files_per_trigger: int | None = None) -> DataFrame:
    """The same columns as :func:`read_awards_export`, as a stream of the files that arrive at ``path``."""
    reader = spark.readStream
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if fmt == "csv":
        return type_export(reader.schema(CSV_TEXT).options(**CSV_OPTIONS).csv(path))
    return reader.schema(AWARDS_EXPORT).format(fmt).load(path)
