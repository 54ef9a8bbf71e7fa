"""The awards load run continuously as export files arrive.

The cleaned rows of each micro-batch are first kept in a ``received`` table, in
buckets by category and, within them, one folder per batch id, which a replay
overwrites; a batch's rejected rows have such a folder too. A person's nomination
needs its title row and its person row, which may arrive in different batches, so
the load looks at every received row that shares a category with the new batch:
pairing needs the same category, so rows of other categories cannot gain a partner
from this batch. Only the buckets of these categories are read, not the whole
history. The load itself is the batch load (categories first, then nominations),
whose anti-joins against the stored tables make replays and restarts append
nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import fold
from marquee.operators.keys import max_id
from marquee.operators.materialize import checkpoint
from marquee.plans.awards import LOAD_TARGETS, STAGING_COLUMNS, TRIPLE, clean_awards, ingest_awards, load_cleaned
from marquee.session import new_run_dir
from marquee.sources.awards_export import stream_awards_export
from marquee.sources.tables import TableStore
from marquee.streaming.monthly import single_file_glob


TRIPLE_KEYS = [f"_t{i}" for i in range(len(TRIPLE))]
DEFAULT_BUCKETS = 64


class AwardsLoadSink:
    """foreachBatch target: store the batch, then load the rows it can affect.

    ``buckets`` divides the received rows by category; keep it for the life of a store.
    """

    def __init__(self, store: TableStore, compat: bool = False, reference: TableStore | None = None,
                 buckets: int = DEFAULT_BUCKETS):
        self.store = store
        self.compat = compat
        self.reference = reference
        self.buckets = buckets
        self.received_path = f"{store.root}/awards_received"

    def received(self, buckets: list[int]) -> DataFrame:
        """Cleaned rows received so far in the given buckets; other buckets are not read."""
        return self.store.spark.read.parquet(self.received_path).where(F.col("bucket").isin(buckets))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = ingest_awards(checkpoint(batch))
        rejected.write.mode("overwrite").parquet(f"{self.store.root}/awards_rejected/batch={batch_id}")
        folded = [fold(c).alias(k) for c, k in zip(TRIPLE, TRIPLE_KEYS)]
        new = checkpoint(clean_awards(accepted).select("*", *folded)
                         .withColumn("bucket", F.pmod(F.xxhash64(*TRIPLE_KEYS), F.lit(self.buckets)).cast("int")))
        # At most one number per bucket comes back.
        touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]
        if not touched:
            return
        (new.withColumn("batch", F.lit(batch_id)).hint("rebalance", F.col("bucket"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "batch").parquet(self.received_path))
        scoped = (self.received(touched)
                  .join(new.select(*TRIPLE_KEYS).distinct(), TRIPLE_KEYS, "left_semi")
                  .select(*STAGING_COLUMNS))
        load_cleaned(self.store, checkpoint(scoped), self.compat, self.reference)


def start_awards_stream(store: TableStore, source: str, checkpoint_dir: str, fmt: str = "parquet",
                        files_per_trigger: int | None = None, available_now: bool = True,
                        compat: bool = False, reference: TableStore | None = None):
    """Start the streaming load of export files at ``source`` into ``store``; returns the query."""
    stream = stream_awards_export(store.spark, source, fmt, files_per_trigger)
    writer = (stream.writeStream.foreachBatch(AwardsLoadSink(store, compat, reference))
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def appended_since(store: TableStore, start_id: int) -> DataFrame:
    """Nominations appended after the stored maximum id was ``start_id``."""
    return store.read("nominations").where(F.col("id") > start_id)


def awards_load_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the delivered export into a warehouse seeded from the delivered tables."""
    src = TableStore(spark, source_dir)
    run = new_run_dir(spark, "awards_load_stream")
    wh = TableStore(spark, f"{run}/tables")
    for name in LOAD_TARGETS:
        wh.copy_from(src, name)
    start = max_id(wh.read("nominations"))
    query = start_awards_stream(wh, single_file_glob(source_dir, "awards_staging"), f"{run}/checkpoint",
                                reference=src)
    query.awaitTermination()
    return appended_since(wh, start)
