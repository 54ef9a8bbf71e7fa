"""Text expressions: keys, flags, folded comparison and substring search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefixed_key(prefix: str, number: Column | str) -> Column:
    """``prefix`` followed by ``number`` zero-padded to 8 digits (``ff00000001``)."""
    return F.concat(F.lit(prefix), F.lpad(_col(number).cast("string"), 8, "0"))


def fold(c: Column | str) -> Column:
    """Case-folded text used to compare natural keys ignoring case."""
    return F.lower(_col(c))


# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def strip(c: Column | str) -> Column:
    """Text without surrounding white space (tabs and line breaks too, not only spaces)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def trim_fold(c: Column | str) -> Column:
    """Text without surrounding white space, lower-cased."""
    return F.lower(strip(c))


def null_safe(c: Column | str) -> Column:
    """A text that is equal for equal values and for two NULLs, to join and group by."""
    value = _col(c).cast("string")
    return F.when(value.isNull(), F.lit("")).otherwise(F.concat(F.lit("="), value))


def flag_value(c: Column | str) -> Column:
    """A yes/no text flag as boolean.

    'true'/'false' in any case with surrounding white space give True/False; NULL or
    blank text gives NULL; any other text also gives NULL (see :func:`flag_is_invalid`).
    """
    t = trim_fold(c)
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def flag_is_invalid(c: Column | str) -> Column:
    """True when a flag's text is neither blank, NULL, 'true' nor 'false'."""
    t = trim_fold(c)
    return F.coalesce(~t.isin("true", "false", ""), F.lit(False))


def contains_pattern(text: str | None) -> Column:
    """The LIKE pattern ``'%' + text + '%'`` as a literal (NULL text gives NULL).

    ``%`` and ``_`` inside the text keep their wildcard meaning.
    """
    if text is None:
        return F.lit(None).cast("string")
    return F.lit("%" + text + "%")


def matches(c: Column | str, pattern: Column) -> Column:
    """Case-insensitive LIKE; NULL field or pattern never matches."""
    return F.coalesce(F.ilike(_col(c), pattern), F.lit(False))


def sorted_list(values: Column, sep: str = ", ") -> Column:
    """Distinct values of a group, sorted by code point and joined by ``sep``.

    For use inside ``agg``; NULL values are skipped.
    """
    return F.array_join(F.array_sort(F.collect_set(values)), sep)
