"""Make-level views of the vehicle table: rankings, brand averages and peer ratios.

Brand rankings for many complaint thresholds are computed in one pass: per make,
vehicles are ordered by complaint count and running totals give the statistics
of "all vehicles with at least t complaints" for every t at once, so the vehicle
table is never copied per threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autorisk.operators.stats import scalar_struct, with_statistics

BRAND_LABELS = ["Excelente", "Buena", "Precaución", "Riesgosa"]
FLAT_BRAND_LABEL = "Sin suficiente dispersión"
BRAND_COLUMNS = ["MAKETXT", "models", "total_complaints", "avg_risk_score", "avg_risk_percentile",
                 "avg_crash_rate", "avg_fire_rate", "avg_injured_rate", "brand_label", "position"]
_MEANS = {"avg_risk_score": "risk_score", "avg_risk_percentile": "risk_percentile",
          "avg_crash_rate": "crash_rate", "avg_fire_rate": "fire_rate", "avg_injured_rate": "injured_rate"}


def brand_rankings(veh: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Brand ranking for every ``min_complaints`` value of ``thresholds``.

    Per threshold t the pool is the vehicles with at least t complaints, or all
    vehicles when none has that many.  One row per (min_complaints, make).
    """
    max_total = scalar_struct(veh, m=F.max("total_complaints"))["m"]
    thr = (thresholds.select(F.col("min_complaints").cast("int").alias("min_complaints")).distinct()
           .withColumn("_eff", F.when(max_total >= F.col("min_complaints"), F.col("min_complaints"))
                       .otherwise(F.lit(0))))
    wanted = scalar_struct(thr, t=F.collect_set(F.struct("min_complaints", "_eff")))["t"]

    sums = {}
    for out, src in _MEANS.items():
        sums[f"_s_{out}"] = F.coalesce(F.col(src), F.lit(0.0))
        sums[f"_n_{out}"] = F.col(src).isNotNull().cast("long")
    vehicle_events = veh.select(
        "MAKETXT", F.col("total_complaints").alias("_v"), F.lit(1).cast("long").alias("_vehicles"),
        F.lit(0).cast("long").alias("_models"), F.col("total_complaints").alias("_total"),
        *[c.alias(n) for n, c in sums.items()])
    model_events = veh.groupBy("MAKETXT", "MODELTXT").agg(F.max("total_complaints").alias("_v")).select(
        "MAKETXT", "_v", F.lit(0).cast("long").alias("_vehicles"), F.lit(1).cast("long").alias("_models"),
        F.lit(0).cast("long").alias("_total"),
        *[F.lit(0.0 if n.startswith("_s_") else 0).cast("double" if n.startswith("_s_") else "long").alias(n)
          for n in sums])
    stat_cols = ["_vehicles", "_models", "_total", *sums]
    by_value = (vehicle_events.unionByName(model_events).groupBy("MAKETXT", "_v")
                .agg(*[F.sum(c).alias(c) for c in stat_cols]))
    running = Window.partitionBy("MAKETXT").orderBy(F.col("_v").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    suffix = by_value.select(
        "MAKETXT", "_v", F.lit(0).alias("_is_threshold"), F.lit(None).cast("int").alias("min_complaints"),
        F.struct(*[F.sum(c).over(running).alias(c) for c in stat_cols]).alias("_stats"))
    probes = (veh.select("MAKETXT").distinct()
              .select("MAKETXT", F.explode(wanted).alias("_t"))
              .select("MAKETXT", F.col("_t._eff").cast("long").alias("_v"), F.lit(1).alias("_is_threshold"),
                      F.col("_t.min_complaints").alias("min_complaints"),
                      F.lit(None).cast(suffix.schema["_stats"].dataType).alias("_stats")))
    lookup = Window.partitionBy("MAKETXT").orderBy(F.col("_v").desc(), F.col("_is_threshold").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    at_threshold = (suffix.unionByName(probes)
                    .withColumn("_pool", F.last("_stats", ignorenulls=True).over(lookup))
                    .where((F.col("_is_threshold") == 1) & F.col("_pool").isNotNull()))
    brands = at_threshold.select(
        "min_complaints", "MAKETXT", F.col("_pool._models").alias("models"),
        F.col("_pool._total").alias("total_complaints"),
        *[F.try_divide(F.col(f"_pool._s_{out}"), F.col(f"_pool._n_{out}")).alias(out) for out in _MEANS])
    return label_brands(brands, ["min_complaints"])


def label_brands(brands: DataFrame, group: list[str]) -> DataFrame:
    """Quartile labels of mean risk and the ranking position within each group."""
    edges = brands.groupBy(*group).agg(
        F.percentile(F.col("avg_risk_score"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_edges"),
        F.count_distinct(F.round(F.col("avg_risk_score"), 12)).alias("_distinct"))
    x = F.col("avg_risk_score")
    e = F.col("_edges")
    label = (F.when(F.col("_distinct") < 4, F.lit(FLAT_BRAND_LABEL))
             .when(x <= e.getItem(0), BRAND_LABELS[0]).when(x <= e.getItem(1), BRAND_LABELS[1])
             .when(x <= e.getItem(2), BRAND_LABELS[2]).otherwise(BRAND_LABELS[3]))
    order = Window.partitionBy(*group).orderBy(F.col("avg_risk_score").asc_nulls_last(),
                                               F.col("total_complaints").desc(), F.col("MAKETXT").asc())
    return (brands.join(edges, group, "left").withColumn("brand_label", label)
            .withColumn("position", F.row_number().over(order).cast("int"))
            .drop("_edges", "_distinct"))


def brand_ranking(veh: DataFrame, min_complaints: int = 30) -> DataFrame:
    """Rank makes by the mean risk of their vehicles with at least ``min_complaints`` complaints."""
    thresholds = veh.sparkSession.range(1).select(F.lit(min_complaints).alias("min_complaints"))
    return brand_rankings(veh, thresholds).select(*BRAND_COLUMNS)


def ranking_by_snapshot(veh: DataFrame, by: list[str], min_complaints: int = 30) -> DataFrame:
    """`brand_ranking` of every snapshot; one without a vehicle of enough complaints ranks all its vehicles."""
    enough = F.col("total_complaints") >= min_complaints
    rows, any_ = with_statistics(veh, by, enough=F.max(enough))
    pool = rows.where(enough | ~any_["enough"])
    ranked = pool.groupBy(*by, "MAKETXT").agg(
        F.count_distinct("MODELTXT").alias("models"), F.sum("total_complaints").alias("total_complaints"),
        *[F.avg(source).alias(name) for name, source in _MEANS.items()])
    return label_brands(ranked, by).select(*by, *BRAND_COLUMNS)


def brand_average(veh: DataFrame) -> DataFrame:
    """Add the unweighted mean risk of the make's vehicles, the gap and whether it is above."""
    means = veh.groupBy("MAKETXT").agg(F.avg("risk_score").alias("brand_avg_risk"))
    out = veh.join(means, veh["MAKETXT"].eqNullSafe(means["MAKETXT"]), "left").drop(means["MAKETXT"])
    return out.withColumns({
        "gap": F.col("risk_score") - F.col("brand_avg_risk"),
        "above": (F.col("risk_score") - F.col("brand_avg_risk")) > 0,
    })


def brand_peer_ratio(veh: DataFrame, min_pool: int = 20, digits: int = 12) -> DataFrame:
    """Add ``pool_size`` and ``peer_ratio``: share of the make's well-reported vehicles strictly safer.

    Counts are taken per distinct (make, rounded score), so the window inside a
    make runs over distinct scores rather than over vehicles.
    """
    in_pool = (F.col("total_complaints") >= min_pool)
    keyed = veh.withColumn("_s", F.round(F.col("risk_score"), digits)).withColumn("_pool", in_pool.cast("long"))
    per_score = keyed.groupBy("MAKETXT", "_s").agg(
        F.sum(F.when(F.col("_s").isNotNull(), F.col("_pool")).otherwise(F.lit(0))).alias("_c"),
        F.sum("_pool").alias("_p"))
    lower = Window.partitionBy("MAKETXT").orderBy(F.col("_s").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy("MAKETXT")
    ranked = per_score.select(
        F.col("MAKETXT").alias("_make"), F.col("_s").alias("_score"),
        F.when(F.col("_s").isNull(), F.lit(0)).otherwise(F.coalesce(F.sum("_c").over(lower), F.lit(0))).alias("_less"),
        F.sum("_p").over(whole).alias("pool_size"))
    joined = keyed.join(ranked, keyed["MAKETXT"].eqNullSafe(ranked["_make"])
                        & keyed["_s"].eqNullSafe(ranked["_score"]), "left")
    return (joined.withColumn("peer_ratio", F.when(F.col("pool_size") > 0, F.col("_less") / F.col("pool_size")))
            .drop("_make", "_score", "_less", "_s", "_pool"))
