"""Reports about each film's series of counters in a country: its past figures, and a repaired counter.

Both need the state of a series while its reports pass in order, which no built-in operator keeps. Reports
are summed up first, sorted by Spark, and streamed through a small function; a task holds the months or the
days of one series at a time, however many reports it has.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.calendar import report_date
from marquee.functions.text import strip
from marquee.plans.revenue import SERIES
from marquee.sources.tables import TableStore

HISTORY = "film_id string, country string, year int, month int, monthly_gross bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"
REPAIRED = "film_id string, country string, day date, reported bigint, repaired double"

ROWS = 10_000
"""How many results are handed on at once."""

_ARROW = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "timestamp_ntz": pa.timestamp("us"), "date": pa.date32(), "double": pa.float64()}


def _by_series(rows: DataFrame, order: list[str], work: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Apply ``work`` to the rows of each film and country, in order; it takes and gives tuples without these two."""
    fields = [field.split() for field in schema.split(", ")]

    def batch(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else [[] for _ in fields]
        return pa.RecordBatch.from_arrays([pa.array(column, _ARROW[kind]) for column, (_, kind) in zip(columns, fields)], [name for name, _ in fields])

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        passing = (row for one in batches for row in zip(*(column.to_pylist() for column in one.columns)))
        for series, reports in groupby(passing, key=lambda row: row[:2]):
            for result in work(row[2:] for row in reports):
                found.append((*series, *result))
                if len(found) == ROWS:
                    yield batch(found)
                    found = []
        yield batch(found)

    return rows.repartition(*SERIES).sortWithinPartitions(*SERIES, *[F.col(c).asc_nulls_first() for c in order]).mapInArrow(stream, schema)


def _month_figure(cur: int | None, total: int | None, before: int | None) -> int | None:
    if before is None:
        return cur
    if cur is None or cur == before:
        return 0
    return cur - before if cur > before else total


def _figures(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Spans of equal monthly revenue, from (created_at, year, month, counter, revenue) by created_at."""
    order: list[tuple] = []
    months: dict[tuple, list] = {}

    def settle(now: dt.datetime | None, changed: set[tuple]) -> Iterator[tuple]:
        for key in sorted(changed | {order[at] for at in (bisect_left(order, k) + 1 for k in changed) if at < len(order)}):
            month, at = months[key], bisect_left(order, key)
            figure = _month_figure(month[0], month[1], months[order[at - 1]][0] if at else None)
            if len(month) == 2:
                month += [figure, now]
            elif figure != month[2]:
                yield (key[1] or None, key[2] or None, month[2], month[3], now)
                month[2:] = [figure, now]

    now, changed = None, set()
    for created, year, month, cur, total in rows:
        if created != now and changed:
            yield from settle(now, changed)
            changed = set()
        now = created
        key = (year is not None, year or 0, month or 0)
        if key not in months:
            insort(order, key)
            months[key] = [cur, total]
        else:
            known = months[key]
            known[0] = max((c for c in (known[0], cur) if c is not None), default=None)
            known[1] = (known[1] or 0) + (total or 0)
        changed.add(key)
    yield from settle(now, changed)
    for key, month in months.items():
        yield (key[1] or None, key[2] or None, month[2], month[3], None)


def monthly_gross_history(revenue: DataFrame) -> DataFrame:
    """Every figure that the monthly report has shown, and when it was valid.

    A report is known from its ``created_at`` on (always, if that is NULL). A figure holds from ``valid_from``
    (NULL: from the start) until ``valid_to`` (NULL: it still holds), which is not included. It changes with
    reports of its own month, and with those of the latest earlier month known at that time.
    """
    day = report_date("year", "week")
    known = (revenue.select(*SERIES, "created_at", F.year(day).alias("year"), F.month(day).alias("month"), "gross_up_to_date", "gross_profit")
             .groupBy(*SERIES, "created_at", "year", "month").agg(F.max("gross_up_to_date").alias("cur"), F.sum("gross_profit").alias("total")))
    return _by_series(known, ["created_at"], _figures, HISTORY)


def monthly_gross_as_of(history: DataFrame, at: dt.datetime | Column) -> DataFrame:
    """The monthly report as it was at a time, from :func:`monthly_gross_history`."""
    at = at if isinstance(at, Column) else F.lit(at).cast("timestamp_ntz")
    valid = (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(valid).drop("valid_from", "valid_to")


def _never_falling(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The nearest series that never falls: neighbours that fall are replaced by their mean until none does."""
    days, blocks = [], []
    for day, reported in rows:
        days.append((day, reported))
        total, count = reported, 1
        while blocks and blocks[-1][0] * count > total * blocks[-1][1]:
            before = blocks.pop()
            total, count = total + before[0], count + before[1]
        blocks.append((total, count))
    at = 0
    for total, count in blocks:
        for day, reported in days[at:at + count]:
            yield (day, reported, total / count)
        at += count


def gross_counter_repair(revenue: DataFrame) -> DataFrame:
    """Each film's highest counter by country and day, and the nearest series that never falls (least squares).

    Countries are compared without surrounding white space and in upper case. Reports without a date count on
    the day they are booked to; those with neither have no day and are left out.
    """
    day = F.coalesce("date", report_date("year", "week"))
    daily = (revenue.select("film_id", F.upper(strip("country")).alias("country"), day.alias("day"), "gross_up_to_date")
             .where(F.col("day").isNotNull() & F.col("gross_up_to_date").isNotNull()).groupBy(*SERIES, "day").agg(F.max("gross_up_to_date").alias("reported")))
    return _by_series(daily, ["day"], _never_falling, REPAIRED)


def monthly_gross_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_gross_history(TableStore(spark, source_dir).read("revenue"))


def gross_counter_repair_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return gross_counter_repair(TableStore(spark, source_dir).read("revenue"))
