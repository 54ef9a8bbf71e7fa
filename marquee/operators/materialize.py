"""Cutting lineage with reliable checkpoints in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marquee.session import ensure_checkpoint_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise a frame to the session's checkpoint folder and return it.

    Used where a frame is read more than once and must give the same rows each
    time (numbering, a table that is rewritten from itself). A reliable
    checkpoint survives the loss of executors, unlike a local one.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

