"""Document fingerprints that estimate how much of one text another contains.

A fingerprint holds the hashes of a text's 5-word shingles that lie below a fixed fraction of
all hashes, one in `FRACTION`. Its size follows the text's, so a page can be found in a book:
both keep the same hashes of the shingles they share. A text with few hashes in that range
keeps its `FEWEST` smallest, so short texts are not left without any.

From this follows up to which hash a fingerprint is complete. Two fingerprints are compared on
the range where both are, and the fingerprint of two texts together can be made from theirs.

Defined results: null, blank and empty texts have an empty fingerprint; a text with fewer words
than a shingle has one hash, of all its words; upper and lower case A-Z are the same. Equal
texts have equal fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.llm import words as w
from marquee.llm.jaccard_join import shingles

SHINGLE = 5
FRACTION = 32
FEWEST = 16

_LARGEST = 2**63 - 1
_BELOW = 2**63 // FRACTION


def sketch(texts: pa.Array) -> pa.Array:
    """The kept hashes of each text, ascending."""
    kept, sizes = [np.empty(0, dtype=np.int64)], [np.zeros(1, dtype=np.int64)]
    for _, data, offsets in w.slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text"):
        hashes, bounds = shingles(data, offsets, SHINGLE)
        hashes = (hashes >> np.uint64(1)).astype(np.int64)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        keep = (hashes < _BELOW) | (np.arange(len(hashes)) - bounds[text] < FEWEST)
        kept.append(hashes[keep])
        sizes.append(np.bincount(text[keep], minlength=len(offsets) - 1))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(kept)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, an ascending array of bigint."""
    return F.arrow_udf(sketch, "array<bigint>")(text)


def _complete_to(own: Column) -> Column:
    """The largest hash up to which a fingerprint holds all hashes of its text."""
    return F.when(F.size(own) < FEWEST, F.lit(_LARGEST)).otherwise(F.greatest(F.lit(_BELOW - 1), F.element_at(own, -1)))


def containment(own: Column, other: Column) -> Column:
    """The estimated share of a text's shingles that another text has, from 0 to 1.

    It is 1 for equal fingerprints, empty ones included, and else 0 if there is nothing to compare.
    """
    common = F.least(_complete_to(own), _complete_to(other))
    seen = F.filter(own, lambda h: h <= common)
    return (F.when(own == other, F.lit(1.0)).when(F.size(seen) == 0, F.lit(0.0))
            .otherwise(F.size(F.array_intersect(seen, other)) / F.size(seen)))


def merge(one: Column, other: Column) -> Column:
    """The fingerprint of all shingles of two texts."""
    return F.filter(F.array_sort(F.array_union(one, other)), lambda h, i: (h < _BELOW) | (i < FEWEST))
