import os

import pytest
from pyspark.sql import functions as F

from marquee.plans import awards as aw
from marquee.plans.revenue import monthly_gross
from marquee.sources.tables import TableStore
from marquee.streaming.awards import AwardsLoadSink, appended_since, start_awards_stream
from marquee.streaming.award_pairs import start_award_pairs
from marquee.streaming.monthly import start_monthly_gross_stream
from tests.oracle import assert_same_rows, rows_of_spark


def _split_files(df, folder, parts, key):
    """Write ``df`` as ``parts`` files, rows dealt to files by a hash of ``key`` (arrival out of order)."""
    tagged = df.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts)))
    for i in range(parts):
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def test_monthly_stream_matches_batch_with_restart(spark, sf01, tmp_dir):
    revenue = TableStore(spark, sf01).read("revenue")
    staged = _split_files(revenue, f"{tmp_dir}/staged", 6, F.col("id"))
    inbox = f"{tmp_dir}/inbox"
    os.makedirs(inbox)
    files = [os.path.join(d, f) for d in staged for f in os.listdir(d) if f.endswith(".parquet")]
    for f in files[:3]:
        os.link(f, os.path.join(inbox, os.path.basename(f)))
    q, sink = start_monthly_gross_stream(spark, inbox, f"{tmp_dir}/tables", f"{tmp_dir}/ckpt", files_per_trigger=1)
    q.awaitTermination()
    for f in files[3:]:
        os.link(f, os.path.join(inbox, os.path.basename(f)))
    q, sink = start_monthly_gross_stream(spark, inbox, f"{tmp_dir}/tables", f"{tmp_dir}/ckpt", files_per_trigger=2)
    q.awaitTermination()
    assert_same_rows(rows_of_spark(sink.result()), rows_of_spark(monthly_gross(revenue)))


def _nominations_by_category(nominations, categories):
    cats = categories.select(F.col("event_id").alias("award_id"),
                             F.lower("event_name").alias("e"), F.lower("event_award_name").alias("a"),
                             F.lower("category").alias("c"))
    return nominations.join(cats, "award_id").select("film_id", "year", "e", "a", "c", "award_result", "person_id")


def _seed(spark, src, root):
    wh = TableStore(spark, root)
    for name in ["award_categories", "nominations", "details", "credits", "persons"]:
        wh.copy_from(src, name)
    return wh


def test_awards_stream_matches_one_batch_load(spark, sf01, tmp_dir):
    src = TableStore(spark, sf01)
    raw = src.read("awards_staging")
    batch_wh = _seed(spark, src, f"{tmp_dir}/batch")
    once = aw.load_awards(batch_wh, raw).nominations
    expected = _nominations_by_category(once, batch_wh.read("award_categories"))

    stream_wh = _seed(spark, src, f"{tmp_dir}/stream")
    start = 0 if stream_wh.read("nominations").count() == 0 else \
        stream_wh.read("nominations").agg(F.max("id")).first()[0]
    # Title rows and person rows land in different files, so pairs span batches.
    folder = f"{tmp_dir}/exports"
    raw.where(F.col("const").startswith("tt")).coalesce(1).write.parquet(f"{folder}/a")
    raw.where(~F.col("const").startswith("tt") | F.col("const").isNull()).coalesce(1).write.parquet(f"{folder}/b")
    inbox = f"{tmp_dir}/inbox"
    os.makedirs(inbox)
    for sub in ["b", "a"]:
        for f in os.listdir(f"{folder}/{sub}"):
            if f.endswith(".parquet"):
                os.link(f"{folder}/{sub}/{f}", f"{inbox}/{sub}-{f}")
    q = start_awards_stream(stream_wh, inbox, f"{tmp_dir}/ckpt", files_per_trigger=1)
    q.awaitTermination()
    got = appended_since(stream_wh, start)
    assert got.count() == once.count()
    ids = sorted(r["id"] for r in got.collect())
    assert ids == list(range(start + 1, start + 1 + len(ids)))
    actual = _nominations_by_category(got, stream_wh.read("award_categories"))
    assert_same_rows(rows_of_spark(actual), rows_of_spark(expected))
    # A load reads only the buckets of its batch's categories.
    received = AwardsLoadSink(stream_wh)
    one = received.received([spark.read.parquet(received.received_path).first()["bucket"]])
    paths = [r[0] for r in one.select(F.input_file_name()).distinct().collect()]
    assert len({p.split("bucket=")[1].split("/")[0] for p in paths}) == 1
    assert "PartitionFilters: [bucket" in one._jdf.queryExecution().toString().replace("isnotnull(bucket#", "bucket#")
    # Replaying the last batch appends nothing.
    replay = [f"{inbox}/{f}" for f in sorted(os.listdir(inbox)) if f.startswith("a-")]
    AwardsLoadSink(stream_wh)(spark.read.schema(raw.schema).parquet(*replay), 1)
    assert appended_since(stream_wh, start).count() == once.count()


@pytest.mark.parametrize("first", ["titles", "people"])
def test_pairs_are_found_in_any_order_and_after_a_restart(spark, sf01, tmp_dir, first):
    src = TableStore(spark, sf01)
    raw = src.read("awards_staging")
    batch_wh, stream_wh = _seed(spark, src, f"{tmp_dir}/batch"), _seed(spark, src, f"{tmp_dir}/stream")
    expected = _nominations_by_category(aw.load_awards(batch_wh, raw).nominations, batch_wh.read("award_categories"))
    start = stream_wh.read("nominations").agg(F.max("id")).first()[0]
    is_title = F.coalesce(F.col("const").startswith("tt"), F.lit(False))
    for rows in (raw.where(is_title), raw.where(~is_title)) if first == "titles" else (raw.where(~is_title), raw.where(is_title)):
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_dir}/inbox")
        for query in start_award_pairs(stream_wh, f"{tmp_dir}/inbox", f"{tmp_dir}/state"):
            query.awaitTermination()
    actual = _nominations_by_category(appended_since(stream_wh, start), stream_wh.read("award_categories"))
    assert_same_rows(rows_of_spark(actual), rows_of_spark(expected))
    assert spark.read.parquet(f"{stream_wh.root}/awards_rejected").count() == aw.ingest_awards(raw)[1].count()
