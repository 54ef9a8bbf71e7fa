import os

import pytest

from marquee.__main__ import jobs, main


def test_every_job_is_listed(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert names == sorted(jobs())
    for name in ["monthly_gross", "film_cards", "awards_load", "integrity_report", "monthly_gross_stream",
                 "opening_week_gross"]:
        assert name in names


def test_run_writes_a_new_folder_and_refuses_an_existing_one(spark, sf001, tmp_dir):
    out = os.path.join(tmp_dir, "monthly")
    assert main(["run", "monthly_gross", "--source", sf001, "--output", out], spark=spark) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["film_id", "country", "year", "month", "monthly_gross"]
    assert written.count() == jobs()["monthly_gross"](spark, sf001).count()
    with pytest.raises(Exception):
        main(["run", "monthly_gross", "--source", sf001, "--output", out], spark=spark)


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--source", "x", "--output", "y"])
