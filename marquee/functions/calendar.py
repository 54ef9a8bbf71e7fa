"""Calendar expressions of the box-office reports, as JVM-side Columns.

Reports carry a mandatory ``(year, week)`` and an optional ``date``. The
revenue reports book a report to the Tuesday of a Sunday-first week, while the
write rules fill a missing week with the Monday-first week number. Both are
written with built-in functions so that they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season names in report order, with their months.
SEASONS = ["Winter", "Spring", "Summer", "Autumn"]
SEASON_MONTHS = {"Spring": [3, 4, 5], "Summer": [6, 7, 8], "Autumn": [9, 10, 11], "Winter": [12, 1, 2]}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_sunday(year: Column | str) -> Column:
    """The first Sunday on or after 1 January of ``year`` (NULL outside 1..9999)."""
    y = _col(year)
    jan1 = F.make_date(F.when(y.between(1, 9999), y), F.lit(1), F.lit(1))
    return F.next_day(F.date_sub(jan1, 1), "Sun")


def report_date(year: Column | str, week: Column | str) -> Column:
    """Tuesday of Sunday-first ``week`` of ``year``: first Sunday + 7*(week-1) + 2 days.

    Week 0 falls in the previous December; week 53 may fall in the next January.
    """
    return F.date_add(first_sunday(year), (_col(week) - 1) * 7 + 2)


def monday_week(d: Column | str) -> Column:
    """Monday-first week number 0..53 of a date.

    0 when the date's ISO week belongs to the previous ISO year, 53 when it
    belongs to the next, otherwise the ISO week number.
    """
    d = _col(d)
    iso_year = F.extract(F.lit("YEAROFWEEK"), d)
    return (F.when(d.isNull(), F.lit(None))
            .when(iso_year < F.year(d), F.lit(0))
            .when(iso_year > F.year(d), F.lit(53))
            .otherwise(F.weekofyear(d))).cast("int")


def weekday_name(d: Column | str) -> Column:
    """Full English weekday name ('Monday' .. 'Sunday'); NULL for a NULL date."""
    return F.date_format(_col(d), "EEEE")


def season(month: Column | str, null_as_winter: bool = False) -> Column:
    """Meteorological season of a month number.

    December, January and February are Winter of the same year. A NULL or
    out-of-range month is NULL, or Winter when ``null_as_winter`` is set.
    """
    m = _col(month)
    expr = (F.when(m.isin(*SEASON_MONTHS["Spring"]), "Spring")
            .when(m.isin(*SEASON_MONTHS["Summer"]), "Summer")
            .when(m.isin(*SEASON_MONTHS["Autumn"]), "Autumn"))
    if null_as_winter:
        return expr.otherwise("Winter")
    return expr.when(m.isin(*SEASON_MONTHS["Winter"]), "Winter")


def season_order(season_col: Column | str) -> Column:
    """Sort position of a season name: Winter, Spring, Summer, Autumn."""
    s = _col(season_col)
    expr = F.when(s == SEASONS[0], 0)
    for i, name in enumerate(SEASONS[1:], start=1):
        expr = expr.when(s == name, i)
    return expr
