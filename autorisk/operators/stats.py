"""Table-wide statistics attached to rows, and order positions that scale.

Statistics such as quantile clamp bounds or a column maximum are computed by one
aggregate and attached to every row as a scalar subquery: Spark runs the
aggregate once (partial aggregation on the map side) and inlines the one-row
result, so no cross join and no driver round trip is needed.

Ranks and positions over a whole table would normally use a window with no
partition, which runs in a single task.  ``average_rank_fraction`` and
``ordered_position`` instead split the order into value buckets: a tiny window
over bucket totals gives each bucket its offset, and the per-row rank is
computed inside each bucket in parallel.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK_BUCKETS = 4096


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the stored copy.

    Used on small aggregated tables (one row per vehicle) that many later steps
    read: the plan is cut there, so statistics, ranks and reports do not
    recompute the complaint aggregation, and a lost executor does not either.
    """
    from autorisk.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scalar_struct(df: DataFrame, **aggs: Column) -> dict[str, Column]:
    """One-row aggregate of ``df`` as a scalar subquery; returns a column per field."""
    struct = df.agg(F.struct(*[agg.alias(name) for name, agg in aggs.items()]).alias("s")).scalar()
    return {name: struct.getField(name) for name in aggs}


def with_statistics(df: DataFrame, by: list[str], **aggs: Column) -> tuple[DataFrame, dict[str, Column]]:
    """Statistics of the whole table or, with `by`, of each group, to use beside its rows.

    Returns the table and a column for each statistic.  Groups are snapshots (months, years),
    so their statistics are a few rows that go to every task; drop `_statistics` after use.
    """
    if not by:
        return df, scalar_struct(df, **aggs)
    found = df.groupBy(*by).agg(F.struct(*[agg.alias(name) for name, agg in aggs.items()]).alias("_statistics"))
    return df.join(F.broadcast(found), by), {name: F.col("_statistics").getField(name) for name in aggs}


def clamp_to(col: Column, lo: Column, hi: Column) -> Column:
    """Clamp keeping nulls (``least``/``greatest`` would turn a null into a bound)."""
    return F.when(col < lo, lo).when(col > hi, hi).otherwise(col)


def exact_quantiles(df: DataFrame, keys: list[str], value: str, fractions: list[float]) -> DataFrame:
    """One row per key with its exact, linearly interpolated quantiles of ``value``.

    Returns ``key`` (a struct of ``keys``, in which nulls are equal) and the array
    ``quantiles``; keys without values have no row.  Equal values are counted
    first and dealt to ranges of about even size.  Totals per range then tell where the
    wanted ranks are, and only those ranges are put in order, so no task ever holds a
    whole column or all values of a common key, however close together they lie.
    """
    v = F.col("_v")
    values = df.select(F.struct(*keys).alias("key"), F.col(value).cast("double").alias("_v")).where(v.isNotNull())
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The stored counts keep the input from being read once for the totals and again for the order.
    counts = materialize(values.groupBy("key", "_v").agg(F.count(F.lit(1)).alias("_n"))
                         .repartitionByRange(ranges, "key", "_v").withColumn("_bucket", F.spark_partition_id()))
    whole = Window.partitionBy("key")
    before = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = (counts.groupBy("key", "_bucket").agg(F.sum("_n").alias("_bucket_n"))
              .withColumn("_offset", F.coalesce(F.sum("_bucket_n").over(before), F.lit(0)))
              .withColumn("_total", F.sum("_bucket_n").over(whole)))
    places = [(F.col("_total") - 1) * F.lit(float(p)) for p in fractions]
    ranks = [rank for place in places for rank in (F.floor(place), F.ceil(place))]

    def holds(rank: Column, first: str, n: str) -> Column:
        return (F.col(first) <= rank) & (rank < F.col(first) + F.col(n))

    wanted = totals.where(reduce(or_, [holds(rank, "_offset", "_bucket_n") for rank in ranks]))
    inside = Window.partitionBy("key", "_bucket").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (counts.join(wanted.drop("_bucket_n"), ["key", "_bucket"])
              .withColumn("_first", F.col("_offset") + F.coalesce(F.sum("_n").over(inside), F.lit(0))))
    found = ranked.groupBy("key").agg(F.max("_total").alias("_total"), *[
        F.max(F.when(holds(rank, "_first", "_n"), v)).alias(f"_at{i}") for i, rank in enumerate(ranks)])
    between = [F.when(F.col(f"_at{2 * i}") == F.col(f"_at{2 * i + 1}"), F.col(f"_at{2 * i}")).otherwise(
        (F.ceil(place) - place) * F.col(f"_at{2 * i}") + (place - F.floor(place)) * F.col(f"_at{2 * i + 1}"))
        for i, place in enumerate(places)]
    return found.select("key", F.array(*between).alias("quantiles"))


def column_quantiles(df: DataFrame, columns: list[str], fractions: list[float]) -> Column:
    """Scalar map from each column's name to the array of its exact quantiles; no entry for an empty column."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in columns])).alias("x")).select("x.*")
    found = exact_quantiles(long, ["name"], "value", fractions)
    return found.agg(F.map_from_entries(F.collect_list(F.struct("key.name", "quantiles")))).scalar()


def _unit_bucket(value: Column, buckets: int, descending: bool = False) -> Column:
    """Monotone bucket of a value expected in [0, 1]; values outside go to the ends."""
    unit = F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0))
    if descending:
        unit = F.lit(1.0) - unit
    return F.when(value.isNull(), F.lit(buckets + 1)).otherwise(F.floor(unit * buckets).cast("int"))


def average_rank_fraction(df: DataFrame, score: str, out: str, digits: int = 12,
                          buckets: int = RANK_BUCKETS) -> DataFrame:
    """Add ``out`` = average ascending rank of ``score`` divided by the non-null count.

    Ties share the mean of their ranks; scores are compared rounded to ``digits``
    decimals; null scores get a null rank and are not counted.  Scores are
    expected in [0, 1] (risk scores are clamped), which makes the buckets even.
    """
    key = F.round(F.col(score), digits)
    keyed = df.withColumn("_rank_key", key)
    counts = (keyed.where(F.col("_rank_key").isNotNull())
              .groupBy("_rank_key").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_bucket", _unit_bucket(F.col("_rank_key"), buckets)))
    totals = counts.groupBy("_bucket").agg(F.sum("_n").alias("_bucket_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", F.coalesce(F.sum("_bucket_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_bucket").orderBy("_rank_key").rowsBetween(Window.unboundedPreceding, -1)
    n_total = scalar_struct(counts, n=F.sum("_n"))["n"]
    ranks = (counts.join(offsets, "_bucket")
             .withColumn("_less", F.col("_offset") + F.coalesce(F.sum("_n").over(inside), F.lit(0)))
             .select("_rank_key",
                     ((F.col("_less") + (F.col("_n") + F.lit(1)) / F.lit(2.0)) / n_total).alias(out)))
    return keyed.join(ranks, "_rank_key", "left").drop("_rank_key")


def position_by_buckets(df: DataFrame, bucket: Column, order: list[Column], out: str = "position",
                        limit: int | None = None) -> DataFrame:
    """Add a 1-based ``out`` position for the total order ``order``, computed per bucket.

    ``bucket`` must be non-decreasing along ``order``.  A tiny window over the
    bucket totals gives each bucket its offset; rows are then numbered inside
    their own bucket, in parallel across buckets.  With ``limit``, buckets that
    start beyond it are skipped and only positions up to it are returned.
    """
    keyed = df.withColumn("_bucket", bucket)
    totals = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_bucket_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", F.coalesce(F.sum("_bucket_n").over(before), F.lit(0)).alias("_offset"))
    if limit is not None:
        offsets = offsets.where(F.col("_offset") < limit)
    inside = Window.partitionBy("_bucket").orderBy(*order)
    ranked = (keyed.join(offsets, "_bucket")
              .withColumn(out, (F.col("_offset") + F.row_number().over(inside)).cast("long")))
    if limit is not None:
        ranked = ranked.where(F.col(out) <= limit)
    return ranked.drop("_bucket", "_offset")


def ordered_position(df: DataFrame, lead: str, descending: bool, order: list[Column], out: str = "position",
                     buckets: int = RANK_BUCKETS) -> DataFrame:
    """Add a 1-based ``out`` position for the total order ``order``.

    ``order`` must start with ``lead`` (a value in [0, 1], nulls last) in the
    given direction and end with a unique key.  Rows are numbered within value
    buckets of ``lead`` in parallel and shifted by the bucket offsets.
    """
    ranked = position_by_buckets(df, _unit_bucket(F.col(lead), buckets, descending), order, out)
    return ranked.withColumn(out, F.col(out).cast("int"))


def range_bucketed(df: DataFrame, lead: str, out: str = "range") -> DataFrame:
    """Store ``df`` with ``out``, a bucket that follows the order of ``lead``.

    Spark samples the column and cuts it into ranges of about equal size, so common
    beginnings of a text do not fill one bucket.  The stored copy keeps the ranges
    the same for all later readers.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(ranges, F.col(lead).asc()).withColumn(out, F.spark_partition_id()))


def top_k(df: DataFrame, order: list[Column], k: int, out: str = "position") -> DataFrame:
    """The first ``k`` rows of a total order with their 1-based positions."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("int"))


def small_position(df: DataFrame, order: list[Column], out: str = "position",
                   partition: list[str] | None = None) -> DataFrame:
    """1-based position over a small table (makes, components, columns)."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(out, F.row_number().over(w).cast("int"))


def share_of_total(df: DataFrame, count_col: str, out: str = "share") -> DataFrame:
    """Add ``out`` = count / total count of the table."""
    total = scalar_struct(df, n=F.sum(count_col))["n"]
    return df.withColumn(out, F.col(count_col) / total)
