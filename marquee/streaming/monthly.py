"""Monthly revenue kept current while box-office reports stream in.

Reports may arrive late and in any order, and a late report can revise its own
month and the month after it. The plan:

* A streaming aggregation keeps, per film, country and report month, the
  highest counter and the summed revenue (output mode ``update``: each trigger
  emits the months whose aggregate changed). The state store makes this
  exactly-once across restarts; no watermark is set, because a report may
  revise any month however late it is, so state is one row per month.
* ``foreachBatch`` merges the changed months into a ``periods`` table and
  recomputes the monthly figures of the affected series. Both tables are
  partitioned by a hash bucket of (film, country); a batch reads and rewrites only
  the buckets it touches (dynamic partition overwrite), from a checkpointed merge,
  so it never overwrites files it is reading. A large bucket is shared by several
  tasks, so the work of a batch is not limited to one task per bucket.
* Replaying a batch after a failure applies the same absolute values again, so
  the result never double-counts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.calendar import report_date
from marquee.operators.materialize import checkpoint
from marquee.plans.revenue import MONTHLY_COLUMNS, SERIES, monthly_from_periods, monthly_gross
from marquee.session import new_run_dir
from marquee.sources.tables import is_missing

DEFAULT_BUCKETS = 64
PERIOD_KEY = SERIES + ["year", "month"]


def _bucket(buckets: int):
    return F.pmod(F.xxhash64(*[F.col(c) for c in SERIES]), F.lit(buckets)).cast("int")


def period_updates(reports: DataFrame) -> DataFrame:
    """Streaming aggregate of reports to (film, country, year, month, cur, total)."""
    d = report_date("year", "week")
    return (reports.select(*SERIES, F.year(d).alias("year"), F.month(d).alias("month"),
                           "gross_profit", "gross_up_to_date")
            .groupBy(*PERIOD_KEY)
            .agg(F.max("gross_up_to_date").alias("cur"), F.sum("gross_profit").alias("total")))


class MonthlyGrossSink:
    """Merges changed months into the periods and result tables of ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.periods_path = f"{self.root}/periods"
        self.result_path = f"{self.root}/monthly_gross"

    def _read_or_none(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as error:
            if is_missing(error):
                return None
            raise

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        changed = checkpoint(updates.withColumn("bucket", _bucket(self.buckets)))
        # At most one number per bucket comes back.
        touched = [r["bucket"] for r in changed.select("bucket").distinct().collect()]
        stored = self._read_or_none(self.periods_path)
        if stored is None:
            merged = changed
        else:
            kept = (stored.where(F.col("bucket").isin(touched))
                    .join(changed.select(*PERIOD_KEY), PERIOD_KEY, "left_anti"))
            merged = kept.unionByName(changed)
        merged = checkpoint(merged)
        (merged.hint("rebalance", F.col("bucket")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(self.periods_path))
        monthly = monthly_from_periods(merged).withColumn("bucket", _bucket(self.buckets))
        (monthly.hint("rebalance", F.col("bucket")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(self.result_path))

    def result(self) -> DataFrame:
        """The current monthly figures (same columns as the batch report)."""
        df = self._read_or_none(self.result_path)
        if df is None:
            return monthly_gross(self.spark.createDataFrame([], schemas.REVENUE))
        return df.select(*MONTHLY_COLUMNS)


def start_monthly_gross_stream(spark: SparkSession, source: str, root: str, checkpoint_dir: str,
                               files_per_trigger: int | None = None, available_now: bool = True,
                               buckets: int = DEFAULT_BUCKETS):
    """Start the stream over report files at ``source`` (a folder or glob) and return (query, sink)."""
    reader = spark.readStream.schema(schemas.REVENUE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    sink = MonthlyGrossSink(spark, root, buckets)
    writer = (period_updates(reader.parquet(source)).writeStream.outputMode("update")
              .foreachBatch(sink).option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(), sink


def single_file_glob(folder: str, name: str) -> str:
    """A glob that matches exactly ``<folder>/<name>.parquet`` (file streams need a folder or glob)."""
    return f"{folder.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def monthly_gross_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the delivered reports to completion and return the maintained result table."""
    run = new_run_dir(spark, "monthly_gross_stream")
    query, sink = start_monthly_gross_stream(spark, single_file_glob(source_dir, "revenue"),
                                             f"{run}/tables", f"{run}/checkpoint")
    query.awaitTermination()
    return sink.result()
