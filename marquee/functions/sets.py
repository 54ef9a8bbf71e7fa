"""Sets held as sorted arrays.

To count the rows whose set overlaps another one, no pair of rows is needed: rows are counted
under every subset of their set, and the counts of the subsets of the other set are added when
the subset is odd in size and subtracted when it is even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def subsets(items: Column | str, kind: str, most: int | None = None) -> Column:
    """All subsets of a sorted array of ``kind``, the empty one included; those of up to ``most`` items, if given."""
    none = F.array(F.array().cast(f"array<{kind}>"))

    def extend(sets: Column, item: Column) -> Column:
        smaller = sets if most is None else F.filter(sets, lambda s: F.size(s) < most)
        return F.concat(sets, F.transform(smaller, lambda s: F.concat(s, F.array(item))))

    return F.aggregate(items, none, extend)


def overlap_sign(subset: Column | str) -> Column:
    """How a subset's count enters the number of overlapping sets: 1, -1, or 0 for the empty subset."""
    return F.when(F.size(subset) == 0, 0).when(F.size(subset) % 2 == 1, 1).otherwise(-1)
