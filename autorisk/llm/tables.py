"""Intermediate tables and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from autorisk.session import fresh_work_path, remove_at_exit

BROADCAST_ROWS = 2_000_000


def key_columns(frame: DataFrame) -> list[str]:
    """The column row_key, if the frame has one: operators return it beside doc_id, which may repeat or be null."""
    return [c for c in frame.columns if c == "row_key"]


def stored(frame: DataFrame, name: str, compression: str = "snappy", partition_by: str | None = None) -> DataFrame:
    """The frame written to the shared work folder and read back.

    This cuts the lineage: a lost executor costs only the tasks it ran, and
    several readers do not repeat the work.  Long arrays of hashes do not shrink; written
    with compression "none" they take no native buffers either.  The folder is removed when
    the application ends; results to keep are written elsewhere by their user.
    """
    path = fresh_work_path(frame.sparkSession, name)
    frame.write.parquet(path, compression=compression, partitionBy=partition_by)
    remove_at_exit(frame.sparkSession, path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def broadcast_if_small(frame: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """A stored frame of a few narrow columns, marked for broadcast when it has at most `most_rows` rows.

    A larger one is left to a shuffled join.
    """
    return F.broadcast(frame) if frame.count() <= most_rows else frame
