"""Exact quantiles found in parallel equal those of Spark's own single-buffer function."""

from pyspark.sql import functions as F

from autorisk.operators.stats import column_quantiles, exact_quantiles

FRACTIONS = [0.0, 0.01, 0.25, 0.5, 0.99, 1.0]


def test_quantiles_per_key(spark):
    """Ties, negative and tiny values, a common key, null key parts, single values and keys without any."""
    rows = spark.range(6000).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("m"), F.col("id") % 11)).alias("make"),
        F.when(F.col("id") % 4 != 0, F.col("id") % 2).alias("year"),
        F.when(F.rand(3) < 0.9, F.round(F.randn(5) * F.pow(F.lit(10.0), F.col("id") % 6 - 2), 2)).alias("v"))
    rows = rows.union(spark.createDataFrame([("one", None, -0.5), ("none", 1, None)], "make string, year long, v double")).cache()
    want = rows.groupBy("make", "year").agg(F.percentile("v", F.array(*map(F.lit, FRACTIONS))).alias("q"))
    want = {(r.make, r.year): r.q for r in want.collect() if r.q is not None}
    got = {(r.key.make, r.key.year): r.quantiles for r in exact_quantiles(rows, ["make", "year"], "v", FRACTIONS).collect()}
    assert ("one", None) in got and ("none", 1) not in got
    assert got == want


def test_quantiles_of_columns(spark):
    """A column without values has no entry; an empty table has none at all."""
    rows = spark.createDataFrame([(1, None), (2, None), (4, None)], "a int, b double")
    for table, want in ((rows, {"a": [2.0]}), (rows.limit(0), {})):
        assert spark.range(1).select(column_quantiles(table, ["a", "b"], [0.5]).alias("q")).first().q == want
