"""Lookups that withstand hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1000


def join_lookup(rows: DataFrame, lookup: DataFrame, on: Sequence[str], members: str, total: int) -> DataFrame:
    """Inner join of ``rows`` to a ``lookup`` with one row per key.

    ``members`` names the lookup's column that tells how many of the ``total`` rows have the key.
    Keys with more than one in ``HOT_SHARE`` of all rows are joined by broadcast, so that their
    rows stay where they are; there are fewer than ``HOT_SHARE`` such keys at any size. The
    rest is an ordinary join. ``rows`` is read twice.
    """
    is_hot = F.col(members) * HOT_SHARE > total
    hot = F.broadcast(lookup.where(is_hot).drop(members))
    keys = list(on)
    return (rows.join(hot, keys)
            .unionByName(rows.join(hot, keys, "left_anti").join(lookup.where(~is_hot).drop(members), keys)))
