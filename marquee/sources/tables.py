"""Reading and writing the stored tables.

A :class:`TableStore` is a folder with one Parquet table per name, at
``<root>/<name>.parquet`` (a single file or a directory of part files).
Every read applies the declared schema, so column types never depend on what
a writer happened to produce.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types.

    Columns the frame lacks become typed NULLs; extra columns are dropped.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            col = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                col = col.cast(field.dataType)
            cols.append(col.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was ever written at its path (any other failure is real)."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class TableStore:
    """A folder of named Parquet tables with declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def schema(self, name: str) -> T.StructType:
        return schemas.TABLES[name]

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException as error:
            if is_missing(error):
                return False
            raise

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Scan a table with its declared schema (filters and projections push down)."""
        schema = schema or self.schema(name)
        df = self.spark.read.schema(schema).parquet(self.path(name))
        # Partition columns come back last; keep the declared order.
        return df.select(*[f.name for f in schema.fields])

    def read_or_empty(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Scan a table, or an empty frame of its schema when it was never written."""
        schema = schema or self.schema(name)
        if self.exists(name):
            return self.read(name, schema)
        return self.spark.createDataFrame([], schema)

    def read_declared(self, name: str) -> DataFrame:
        """Scan a table; an optional table (``schemas.OPTIONAL_TABLES``) reads as empty when absent."""
        return self.read_or_empty(name) if name in schemas.OPTIONAL_TABLES else self.read(name)

    def _writer(self, df: DataFrame, name: str, mode: str):
        parts = schemas.PARTITION_COLUMNS.get(name)
        if not parts:
            return df.write.mode(mode)
        # Rows of a partition meet in few tasks, so it gets few files; large partitions are split again.
        return df.hint("rebalance", *[F.col(c) for c in parts]).write.mode(mode).partitionBy(*parts)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows; the frame is conformed to the table's schema first."""
        schema = self.schema(name) if name in schemas.TABLES else df.schema
        self._writer(conform_to_schema(df, schema), name, "append").parquet(self.path(name))

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace a table's content.

        The frame must not be lazily reading the same table; callers
        materialise it first (see :func:`marquee.operators.materialize.checkpoint`).
        """
        schema = self.schema(name) if name in schemas.TABLES else df.schema
        # A full replacement, even for partitioned tables.
        writer = self._writer(conform_to_schema(df, schema), name, "overwrite")
        writer.option("partitionOverwriteMode", "static").parquet(self.path(name))

    def overwrite_partitions(self, name: str, df: DataFrame) -> None:
        """Replace only the partitions that ``df`` has rows of; like :meth:`overwrite`, not from a lazy read of them."""
        writer = self._writer(conform_to_schema(df, self.schema(name)), name, "overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path(name))

    def write(self, name: str, df: DataFrame, mode: str = "overwrite") -> DataFrame:
        """Write a result table of any schema and return a frame that reads it back."""
        df.write.mode(mode).parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def write_batch(self, name: str, df: DataFrame) -> DataFrame:
        """Materialise one run's rows for ``name`` under a unique batch folder and read them back.

        The rows stay readable after later runs, and appending the read-back
        frame to the table never re-evaluates the query that produced it.
        """
        path = f"{self.root}/_batches/{name}/{uuid.uuid4().hex}.parquet"
        df.write.mode("error").parquet(path)
        return self.spark.read.parquet(path)

    def truncate(self, name: str) -> None:
        """Empty a table, keeping its schema (``TRUNCATE TABLE``)."""
        schema = self.schema(name)
        self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(self.path(name))

    def copy_from(self, other: "TableStore", name: str) -> None:
        """Load a table from another store (a distributed copy)."""
        self.overwrite(name, other.read(name))
