import datetime as dt

import pytest

from marquee.plans.database import TABLES, build_database, write_reports
from marquee.sources.tables import TableStore


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_every_rule_holds_in_the_stored_tables(spark, data_root, tmp_dir, folder):
    source, target = TableStore(spark, f"{data_root}/{folder}"), TableStore(spark, tmp_dir)
    report = {row.table_name: row for row in build_database(source, target, dt.datetime(2025, 1, 1)).collect()}
    assert list(report) == TABLES
    for table, row in report.items():
        assert row.received == source.read(table).count() == row.stored + row.rejected, row
    write_reports(target)
    assert [tuple(row) for row in spark.read.parquet(target.path("integrity_report")).collect()] == []
    assert spark.read.parquet(target.path("film_cards")).count() == report["films"].stored
