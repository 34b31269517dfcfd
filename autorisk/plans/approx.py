"""Approximate statistics for very large complaint tables: one-pass sketches with stated error.

- quantiles: ``percentile_approx`` (Greenwald-Khanna summaries merged across
  tasks); an accuracy of 10000 bounds the rank error by n / 10000;
- distinct counts: HyperLogLog++ with a 1% relative standard deviation;
- frequent values: a frequent-items sketch (``approx_top_k``) whose count error
  is at most a few n / maxItemsTracked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autorisk.operators import cleaning
from autorisk.plans.scoring import clean_complaints
from autorisk.sources.tables import read_table

QUANTILE_ACCURACY = 10000
DISTINCT_RSD = 0.01
TOP_ITEMS_TRACKED = 10000


def approx_winsorize_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1st and 99th percentile clamp bounds of miles and occurrences."""
    usable = cleaning.usable_complaints(read_table(spark, data_dir, "complaint_extract"))
    cells = []
    for c in ["MILES", "OCCURENCES"]:
        q = F.percentile_approx(F.col(c), [0.01, 0.99], QUANTILE_ACCURACY)
        cells.append(F.struct(F.lit(c).alias("column_name"), F.count(c).alias("n"), q.alias("q")))
    wide = usable.agg(F.array(*cells).alias("a"))
    return wide.select(F.explode("a").alias("c")).select(
        "c.column_name", "c.n", F.col("c.q").getItem(0).alias("p01"), F.col("c.q").getItem(1).alias("p99"))


def approx_median_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median mileage per vehicle from mergeable quantile summaries."""
    return clean_complaints(spark, data_dir).groupBy("MAKETXT", "MODELTXT", "YEARTXT").agg(
        F.count("MILES").alias("n"),
        F.percentile_approx("MILES", 0.5, QUANTILE_ACCURACY).alias("median_miles_approx"))


def approx_distinct_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct models and model-years per make."""
    return clean_complaints(spark, data_dir).groupBy("MAKETXT").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.approx_count_distinct("MODELTXT", DISTINCT_RSD).cast("double").alias("models_est"),
        F.approx_count_distinct(F.struct("MODELTXT", "YEARTXT"), DISTINCT_RSD).cast("double").alias("vehicles_est"))


def approx_top_components(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most reported first-level components with approximate counts, from one sketch pass."""
    top = clean_complaints(spark, data_dir).agg(
        F.expr(f"approx_top_k(compdesc_lvl1, {k}, {TOP_ITEMS_TRACKED})").alias("top"))
    return top.select(F.posexplode("top").alias("p", "t")).select(
        (F.col("p") + 1).cast("int").alias("position"), F.col("t.item").alias("compdesc_lvl1"),
        F.col("t.count").cast("long").alias("count_est"))
