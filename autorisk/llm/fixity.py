"""Merkle audit of replicated WARC files.

Records are hashed, and the hashes of all records that begin in an offset range are
hashed again, range by range and level by level up to one root for each file.  Two
replicas are compared from the roots down, and only ranges that differ are opened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from autorisk.llm.tables import stored

#: A range of level 1 holds 2^RANGE_BITS bytes of offsets; each further level joins 2^FAN_BITS ranges.
RANGE_BITS = 18
FAN_BITS = 6


def _digest(place: str) -> Column:
    """One hash of all rows of a group in the order of `place`."""
    parts = F.sort_array(F.collect_list(F.struct(place, "hash")))
    return F.sha2(F.array_join(F.transform(parts, lambda p: F.concat_ws(":", p[place].cast("string"), p["hash"])), ","), 256)


def hash_records(records: DataFrame) -> DataFrame:
    """Leaves of the trees: (warc_file, range, hash) of `records` (warc_file, offset, record), range being the offset.

    A null record hashes apart from an empty one.  Rows without a file or offset have
    no place in a tree and are left out.
    """
    rows = records.where("warc_file is not null and offset is not null")
    return rows.select("warc_file", F.col("offset").cast("long").alias("range"), F.coalesce(F.sha2("record", 256), F.lit("null")).alias("hash"))


def merkle_levels(leaves: DataFrame, height: int) -> list[DataFrame]:
    """The levels of the trees above their leaves, from the leaf ranges to the roots."""
    levels, below = [], leaves
    for level in range(height):
        bits = FAN_BITS if level else RANGE_BITS
        below = below.groupBy("warc_file", F.shiftright("range", bits).alias("above")).agg(_digest("range").alias("hash")).withColumnRenamed("above", "range")
        below = stored(below, "level")
        levels.append(below)
    return levels


def _different(one: DataFrame, other: DataFrame) -> DataFrame:
    other = other.withColumnRenamed("hash", "replica_hash")
    return one.join(other, ["warc_file", "range"], "full").where(~F.col("hash").eqNullSafe(F.col("replica_hash")))


def find_corruption(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two replicas of the same WARC files.

    Both frames have warc_file, offset and record (bytes); other columns are ignored.
    Returned are warc_file, offset, fault (`changed`, `missing` in the replica or `extra`
    there) and both hashes.  Several records at one offset are compared together, so a
    repeated row is a change.  Equal replicas and empty tables give no rows.
    """
    leaves = [stored(hash_records(r), "leaves") for r in (original, replica)]
    longest = max(r.agg(F.max("range")).first()[0] or 0 for r in leaves)
    height = 1
    while longest >> (RANGE_BITS + (height - 1) * FAN_BITS):
        height += 1
    trees = [merkle_levels(r, height) for r in leaves]
    suspects = _different(trees[0][-1], trees[1][-1])
    for level in range(height - 1, -1, -1):
        opened = suspects.select("warc_file", F.col("range").alias("above"))
        above = F.shiftright("range", FAN_BITS if level else RANGE_BITS)
        below = [(leaves[k] if level == 0 else trees[k][level - 1]).withColumn("above", above).join(opened, ["warc_file", "above"], "left_semi").drop("above") for k in (0, 1)]
        if level == 0:
            below = [r.groupBy("warc_file", "range").agg(F.array_join(F.sort_array(F.collect_list("hash")), ",").alias("hash")) for r in below]
        suspects = _different(*below)
    fault = F.when(F.col("replica_hash").isNull(), "missing").when(F.col("hash").isNull(), "extra").otherwise("changed")
    return suspects.select("warc_file", F.col("range").alias("offset"), fault.alias("fault"), "hash", "replica_hash")
