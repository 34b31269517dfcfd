"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from autorisk.llm.tables import broadcast_if_small, stored
from autorisk.llm.words import word_count

SOURCE_WEIGHTS = (5, 2, 1)
#: Size of the whole mix, and the most that any source may be repeated.
MIX_PERCENT = 150
MOST_REPEATS = 2


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Sources in code-point order, null last, take the weights in turn and share
    MIX_PERCENT of all sizes by them.  No target exceeds MOST_REPEATS times its
    source's size; what is cut off goes to the others by weight.  A source is at its
    limit exactly if its share still exceeds the limit after all sources that reach
    theirs earlier are served, so one sort by limit over weight settles all of them.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn.cast("int")).cast("long")).withColumn("limit", MOST_REPEATS * F.col("source_size"))
    every = Window.partitionBy()
    earlier = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    sources = (
        sources.withColumn("all", F.sum("source_size").over(every) * MIX_PERCENT / 100)
        .withColumn("left", F.col("all") - F.coalesce(F.sum("limit").over(earlier), F.lit(0)))
        .withColumn("sharing", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0)))
        .withColumn("full", F.col("left") * F.col("weight") >= F.col("limit") * F.col("sharing"))
    )
    free = F.col("all") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0)).over(every)
    share = free * F.col("weight") / F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(every)
    return sources.select("source", "source_size", F.when(F.col("full"), F.col("limit").cast("double")).otherwise(share).cast("double").alias("target"))


def _crossed(start: Column, rate: Column, place: Column) -> Column:
    """Integer boundaries between a document's running totals of expected copies."""
    crossed = F.floor(start + place * rate) - F.floor(start + (place - 1) * rate)
    return F.greatest(F.lit(0), F.least(crossed, F.ceil(rate)))


def _row_key() -> Column:
    return F.xxhash64("doc_id", "source", "text")


def plan_mix(documents: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, seed: int = 1) -> DataFrame:
    """How often the mix takes each document, one row for every row of `documents` (doc_id, source, text).

    Returned are row_key, doc_id, source, size (words), source_size, target (words
    that the mix takes of the source) and copies.  Within a source, documents stand in
    order of size class and then at random; each adds its expected copies to a running
    total that begins at its source's random start, and is taken once for each integer the
    total passes.  Every document so has its expected copies on average over all seeds, and
    as neighbours are about equally long, a source's words miss its target by little more
    than its longest document.  Reruns give the same copies.  Null texts have size 0, a
    source without words has target 0, and null is a source of its own.
    """
    rows = stored(documents.select(_row_key().alias("row_key"), "doc_id", "source", word_count("text").alias("size")), "sizes")
    slices = max(16, rows.count() // 1_000_000)
    # A source may hold a third of all documents: its places are counted per size class and
    # slice, and the small table of counts gives each slice's first place.
    spread = F.xxhash64("row_key", F.lit(seed))
    rows = rows.withColumn("tier", F.floor(4 * F.log2(F.col("size") + 1))).withColumn("slice", F.pmod(spread, F.lit(slices)))
    before = Window.partitionBy("source").orderBy("tier", "slice").rowsBetween(Window.unboundedPreceding, -1)
    firsts = rows.groupBy("source", "tier", "slice").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    firsts = firsts.select(F.col("source").alias("s"), F.col("tier").alias("t"), F.col("slice").alias("l"), "before")
    inside = Window.partitionBy("source", "tier", "slice").orderBy("size", spread, "row_key", "doc_id")
    placed = rows.withColumn("place", F.row_number().over(inside)).join(firsts, F.col("source").eqNullSafe(F.col("s")) & F.expr("tier = t and slice = l"))
    placed = placed.select("row_key", "doc_id", "source", "size", (F.col("place") + F.col("before")).alias("place"))

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stored(source_targets(rows, weights).select(F.col("source").alias("s"), "source_size", "target", rate.alias("rate")), "targets")
    rated = placed.join(broadcast_if_small(targets), F.col("source").eqNullSafe(F.col("s")))

    start = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    copies = _crossed(start, F.col("rate"), F.col("place")).cast("long").alias("copies")
    return rated.select("row_key", "doc_id", "source", "size", "source_size", "target", copies)


def mix_documents(documents: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, seed: int = 1) -> DataFrame:
    """The mix itself: each document's row as often as `plan_mix` takes it, numbered from 1 in column copy.

    Rows that are equal in doc_id, source and text are taken as one document whose
    copies are added up.  A column of the input that is called copy is replaced.
    """
    copies = plan_mix(documents, weights, seed).groupBy("row_key").agg(F.sum("copies").alias("copies")).where("copies > 0")
    columns = [c for c in documents.columns if c.lower() != "copy"]
    rows = documents.select(F.struct(*columns).alias("row"), _row_key().alias("row_key"))
    first = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key")) == 1
    rows = rows.withColumn("first", first).where("first")
    return rows.join(copies, "row_key").select("row.*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
