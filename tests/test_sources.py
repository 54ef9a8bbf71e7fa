import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.operators.integrity import conform_types
from marquee.plans import awards as aw
from marquee.sources.awards_export import read_awards_export
from marquee.sources.tables import TableStore
from marquee.sql import register_views
from marquee.streaming.awards import AwardsLoadSink, start_awards_stream

HEADER = ",".join(f.name for f in schemas.AWARDS_EXPORT.fields)


def test_read_csv_export_with_declared_schema(spark, tmp_dir):
    # Invented export lines; the notes column holds a quoted multi-line text.
    lines = [
        HEADER,
        'ev0000001,Fest,Prize,2021,3,1609459200,Best Film,,Ann,,,,,TRUE,TRUE,False,false,True,FALSE,tt0000001,'
        '"a note, with a comma\nand a second line"',
        'ev0000001,Fest,Prize,2021,3,,,"Said ""hi""",Bo,,,,,yes,FALSE,,,,,nm0000002,',
    ]
    path = os.path.join(tmp_dir, "export.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    raw = read_awards_export(spark, path)
    assert raw.drop("problem").schema == schemas.AWARDS_EXPORT
    rows = raw.orderBy("name").collect()
    assert len(rows) == 2
    assert rows[0]["notes"] == "a note, with a comma\nand a second line"
    assert rows[1]["nomineeNote"] == 'Said "hi"'
    assert rows[0]["winAnnouncementTime"] == 1609459200
    accepted, rejected = aw.ingest_awards(raw)
    assert accepted.count() == 1 and "notes" not in accepted.columns
    assert rejected.first()["reason"] == "invalid_flag:isWinner"


def test_csv_values_that_do_not_parse_are_quarantined(spark, tmp_dir):
    # Made-up export lines, three of them damaged on purpose: a bad year, a bad number, a row cut off.
    rest = "Best Film,,Ann,,,,,TRUE,TRUE,False,false,True,FALSE,tt0000001,"
    lines = [HEADER, f"ev1,Sound,Prize,2021,3,,{rest}", f"ev1,Year,Prize,20x1,3,,{rest}",
             f"ev1,Number,Prize,2021,3,soon,{rest}", "ev1,Cut,Prize,2021"]
    path = os.path.join(tmp_dir, "export.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    accepted, rejected = aw.ingest_awards(read_awards_export(spark, path))
    assert [r["eventName"] for r in accepted.collect()] == ["Sound"]
    assert {r["eventName"]: r["reason"] for r in rejected.collect()} == {
        "Year": "bad_type:year", "Number": "bad_type:winAnnouncementTime", "Cut": "malformed_row"}

    store = TableStore(spark, f"{tmp_dir}/store")
    for name in ["award_categories", "nominations", "details", "credits", "persons"]:
        store.truncate(name)
    start_awards_stream(store, f"{tmp_dir}/*.csv", f"{tmp_dir}/ckpt", fmt="csv").awaitTermination()
    AwardsLoadSink(store)(read_awards_export(spark, path), 0)
    assert spark.read.parquet(f"{store.root}/awards_rejected").count() == 3
    assert store.read("award_categories").count() == 1


def test_few_files_for_each_year(spark, tmp_dir):
    reports = spark.range(4000).select("id", (2000 + F.col("id") % 10).cast("int").alias("year")).repartition(16)
    TableStore(spark, tmp_dir).append("revenue", reports)
    folders = [os.path.join(tmp_dir, "revenue.parquet", f"year={y}") for y in range(2000, 2010)]
    assert all(len([f for f in os.listdir(d) if f.endswith(".parquet")]) <= 2 for d in folders)


def test_only_a_missing_path_counts_as_an_absent_table(spark, tmp_dir):
    store = TableStore(spark, tmp_dir)
    assert not store.exists("films")
    os.makedirs(store.path("films"))
    # Made-up damage: the file is not Parquet.
    with open(os.path.join(store.path("films"), "part-0.parquet"), "w", encoding="utf-8") as fh:
        fh.write("not parquet")
    with pytest.raises(Exception):
        store.exists("films")


def test_sql_views_and_functions(spark, sf01):
    register_views(spark, TableStore(spark, sf01), as_of=dt.date(2024, 6, 30))
    seasons = [r[0] for r in spark.sql("SELECT season FROM seasonal_gross_5_years").collect()]
    assert seasons == ["Winter", "Spring", "Summer", "Autumn"]
    n_title = spark.sql("SELECT count(*) FROM search_by_title('k')").first()[0]
    n_all = spark.sql("SELECT count(*) FROM search_all_fields('k')").first()[0]
    assert 0 < n_title <= n_all
    assert spark.sql("SELECT count(*) FROM monthly_gross WHERE year = 2020").first()[0] > 0


def test_store_round_trip_keeps_declared_types(spark, sf001, tmp_dir):
    src, dst = TableStore(spark, sf001), TableStore(spark, tmp_dir)
    dst.copy_from(src, "revenue")
    assert dst.read("revenue").schema == schemas.REVENUE
    assert dst.read("revenue").count() == src.read("revenue").count()
    assert os.path.isdir(os.path.join(tmp_dir, "revenue.parquet", "year=2020"))


def test_original_names_resolve(spark, sf01):
    register_views(spark, TableStore(spark, sf01), as_of=dt.date(2024, 6, 30))
    a = spark.sql("SELECT count(*) FROM search_in_film_general_info('k')").first()[0]
    b = spark.sql("SELECT count(*) FROM search_all_fields('k')").first()[0]
    assert a == b
    assert spark.sql("SELECT count(*) FROM film_general_info").first()[0] > 0
    assert spark.sql("SELECT count(*) FROM monthly_gross_by_film_and_country").first()[0] > 0


def test_conform_types_rejects_unconvertible_values(spark):
    schema = T.StructType([T.StructField("d", T.DateType()), T.StructField("g", T.LongType()),
                           T.StructField("r", T.DecimalType(3, 1))])
    raw = spark.createDataFrame([("1950-01-00", "5", "7.3"), ("2021-06-03", "-1", "7.3"),
                                 ("2021-06-03", "x", None)], "d string, g string, r string")
    typed, rejected = conform_types(raw, schema)
    assert [tuple(r) for r in typed.collect()] == [(dt.date(2021, 6, 3), -1, decimal.Decimal("7.3"))]
    assert sorted(r["reason"] for r in rejected.collect()) == ["bad_type:d", "bad_type:g"]
