"""Looking up the words of a text in a table, inside the text's own row.

A join would make one row of every word.  Here the table becomes one array of small maps,
chosen by the hash of the key, so each look-up reads a single entry however many there are.
Every task holds the array: use it for tables of bounded size, such as word lists.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 12


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")


def _slotted(table: DataFrame, key: str, value: str) -> Column:
    """The table as one array with a map from key to value in each slot, null where a slot is empty."""
    entries = table.where(F.col(key).isNotNull()).groupBy(_slot(F.col(key)).alias("slot")).agg(
        F.map_from_entries(F.collect_list(F.struct(key, value))).alias("entries"))
    numbers = table.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot"))
    pairs = F.struct("slot", F.map_entries("entries").alias("pairs"))
    slots = numbers.join(entries, "slot", "left").agg(F.sort_array(F.collect_list(pairs)).alias("slots"))
    return slots.select(F.transform("slots", lambda s: F.map_from_entries(s["pairs"]))).scalar()


def with_lookup(df: DataFrame, out: str, table: DataFrame, key: str, value: str,
                compute: Callable[[Callable[[Column], Column]], Column]) -> DataFrame:
    """Add column ``out``, made by ``compute`` from a function that gives a key's value, or null.

    Keys of ``table`` are unique.  The function may be used on the elements of arrays.
    """
    # Spark takes no subquery inside a lambda, but the array can be the lambda's argument.
    found = F.transform(F.array("_slots"), lambda slots: compute(lambda k: F.element_at(F.get(slots, _slot(k)), k)))
    return df.withColumn("_slots", _slotted(table, key, value)).select(*df.columns, found[0].alias(out))
