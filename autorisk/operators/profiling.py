"""Data profiles: descriptive statistics, histograms and correlation matrices as tables.

Each profile is one wide aggregate over the input (so the table is read once
and combined on the map side), reshaped into long rows afterwards.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autorisk.operators.stats import column_quantiles, scalar_struct


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample deviation, min, quartiles (linear) and max per column."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs.append(F.struct(
            F.lit(c).alias("column_name"), F.count(v).alias("count"), F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
            F.max(v).alias("max")).alias(c))
    wide = df.agg(*aggs)
    rows = wide.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("r")).select("r.*")
    rows = rows.withColumn("_q", column_quantiles(df, columns, [0.25, 0.5, 0.75])[F.col("column_name")])
    return rows.select("column_name", "count", "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                       "min", F.col("_q").getItem(0).alias("p25"), F.col("_q").getItem(1).alias("p50"),
                       F.col("_q").getItem(2).alias("p75"), "max")


def histograms(df: DataFrame, columns: list[str], bins: int = 40) -> DataFrame:
    """Equal-width bin counts between each column's min and max; the last bin is closed.

    A constant column is widened by 0.5 on both sides; empty bins are listed
    with count 0; a column with no values has no rows.
    """
    ranges = scalar_struct(df, **{c: F.struct(F.min(F.col(c).cast("double")).alias("lo"),
                                               F.max(F.col(c).cast("double")).alias("hi")) for c in columns})
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])).alias("x")
    ).select("x.*").where(F.col("v").isNotNull())
    edges = df.sparkSession.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), ranges[c].getField("lo").alias("lo"),
                 ranges[c].getField("hi").alias("hi")) for c in columns])).alias("e")).select("e.*")
    edges = edges.where(F.col("lo").isNotNull()).select(
        "column_name",
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"))
    edges = edges.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    guess = F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int") + 1
    start = lambda b: F.col("lo") + (b - 1) * F.col("w")
    binned = long.join(edges, "column_name").withColumn("_g", guess).withColumn(
        "bin", F.when(F.col("v") < start(F.col("_g")), F.col("_g") - 1)
        .when(F.col("v") >= start(F.col("_g") + 1), F.col("_g") + 1).otherwise(F.col("_g")))
    binned = binned.withColumn("bin", F.least(F.greatest(F.col("bin"), F.lit(1)), F.lit(bins)))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = edges.select("column_name", "lo", "hi", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin", start(F.col("bin")).alias("bin_start"),
                    F.when(F.col("bin") == bins, F.col("hi"))
                    .otherwise(start(F.col("bin") + 1)).alias("bin_end"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are non-null.

    Null (not an error) when fewer than two such rows or a zero variance.  Each
    row is spread into one cell per pair, and a small aggregate per pair sums
    the co-moments; partial aggregation keeps one buffer per pair per task.
    """
    cells = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(x).cast("double").alias("a"),
                               F.col(y).cast("double").alias("b")) for x, y in product(columns, columns)])
    long = df.select(F.explode(cells).alias("c")).select("c.*")
    a, b = F.col("a"), F.col("b")
    sums = long.groupBy("x", "y").agg(
        F.count(F.when(a.isNotNull() & b.isNotNull(), F.lit(1))).alias("n"),
        F.regr_sxy(b, a).alias("sxy"), F.regr_sxx(b, a).alias("sxx"), F.regr_syy(b, a).alias("syy"))
    corr = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    return sums.select("x", "y", "n", F.when(F.col("n") >= 2, corr).alias("corr"))
