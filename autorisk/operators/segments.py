"""Risk segments of vehicles: profiles, names, descriptions and labels.

A segment assignment is a ``cluster_id`` column (and, inside the lowest-risk
segment, a ``subcluster`` column).  Profiles are one row per segment, so they
are tiny; attaching them back to vehicles is a broadcast-sized join that the
planner picks by size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autorisk.functions import rules
from autorisk.operators.stats import scalar_struct

CLUSTER_PROFILE_COLUMNS = ["cluster_id", "vehicles", "avg_risk_score", "avg_percentile", "avg_complaints",
                           "avg_crash_rate", "avg_fire_rate", "avg_injured_rate", "avg_age", "top_issue",
                           "cluster_label", "cluster_description", "position"]
SUBCLUSTER_PROFILE_COLUMNS = ["subcluster", "vehicles", "avg_risk_score", "avg_complaints", "avg_age",
                              "avg_crash_rate", "avg_fire_rate", "avg_injured_rate", "avg_miles", "top_issue",
                              "subcluster_label"]


def stand_in_segments(veh: DataFrame) -> DataFrame:
    """A fixed, rule-based assignment standing in for k-means (used to check downstream steps)."""
    cluster = (F.when(F.col("crash_rate") < 0.2, 0).when(F.col("crash_rate") < 0.5, 1).otherwise(2))
    sub = (F.when(F.col("fire_rate") > 0.1, 2).when(F.col("avg_age") > 3, 1).otherwise(0))
    return veh.withColumn("cluster_id", cluster.cast("int")).withColumn(
        "subcluster", F.when(F.col("cluster_id") == 0, sub).otherwise(F.lit(-1)).cast("int"))


def _means(prefix_rate: str = "avg_") -> list:
    return [
        F.avg("risk_score").alias("avg_risk_score"),
        F.avg("total_complaints").alias("avg_complaints"),
        F.avg("crash_rate").alias(f"{prefix_rate}crash_rate"),
        F.avg("fire_rate").alias(f"{prefix_rate}fire_rate"),
        F.avg("injured_rate").alias(f"{prefix_rate}injured_rate"),
        F.avg("avg_age").alias("avg_age"),
    ]


def cluster_profiles(veh: DataFrame) -> DataFrame:
    """One row per segment: size, means, dominant issue, rank name, description, position."""
    prof = veh.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("vehicles"), F.avg("risk_percentile").alias("avg_percentile"), *_means(),
        F.mode("top_issue", True).alias("top_issue"))
    clusters = scalar_struct(prof, n=F.count(F.lit(1)))["n"]
    by_risk = Window.orderBy(F.col("avg_risk_score").asc_nulls_last(), F.col("cluster_id").asc())
    prof = prof.withColumn("_rank", F.row_number().over(by_risk))
    prof = prof.withColumns({
        "cluster_label": rules.rank_cluster_label(F.col("_rank"), clusters),
        "cluster_description": rules.cluster_description(
            F.col("avg_risk_score"), F.col("avg_crash_rate"), F.col("avg_fire_rate"),
            F.col("avg_injured_rate"), F.col("avg_age"), F.col("avg_complaints")),
    })
    order = Window.orderBy(F.col("avg_risk_score").desc_nulls_last(), F.col("vehicles").desc(),
                           F.col("cluster_id").asc())
    return prof.withColumn("position", F.row_number().over(order).cast("int")).select(*CLUSTER_PROFILE_COLUMNS)


def subcluster_profiles(veh: DataFrame, names: rules.SubclusterNames = rules.CORE_SUBCLUSTER_NAMES) -> DataFrame:
    """One row per subsegment (subcluster >= 0) with its failure-pattern label."""
    prof = veh.where(F.col("subcluster") >= 0).groupBy("subcluster").agg(
        F.count(F.lit(1)).alias("vehicles"), *_means(), F.avg("median_miles").alias("avg_miles"),
        F.mode("top_issue", True).alias("top_issue"))
    med = scalar_struct(prof, c=F.median("avg_complaints"), a=F.median("avg_age"))
    label = rules.subcluster_label(F.col("avg_crash_rate"), F.col("avg_injured_rate"), F.col("avg_fire_rate"),
                                   F.col("avg_complaints"), F.col("avg_age"), med["c"], med["a"], names)
    return prof.withColumn("subcluster_label", label).select(*SUBCLUSTER_PROFILE_COLUMNS)


def rule_cluster_labels(profiles: DataFrame) -> DataFrame:
    """Threshold-based segment names over cluster profiles."""
    med = scalar_struct(profiles, c=F.median("avg_complaints"))["c"]
    return profiles.select("cluster_id", rules.rule_cluster_label(
        F.col("avg_crash_rate"), F.col("avg_injured_rate"), F.col("avg_fire_rate"), F.col("avg_risk_score"),
        F.col("avg_complaints"), med).alias("rule_label"))


def attach_segment_labels(veh: DataFrame, outside_label: str = rules.OUTSIDE_LOW_SEGMENT,
                          names: rules.SubclusterNames = rules.CORE_SUBCLUSTER_NAMES) -> DataFrame:
    """Copy segment names, descriptions and subsegment labels onto each vehicle."""
    cp = cluster_profiles(veh).select("cluster_id", "cluster_label", "cluster_description")
    sp = subcluster_profiles(veh, names).select(F.col("subcluster").alias("_sub"), "subcluster_label")
    out = veh.join(cp, "cluster_id", "left").join(sp, F.col("subcluster") == F.col("_sub"), "left")
    return out.withColumn("subcluster_label",
                          F.when(F.col("subcluster") < 0, F.lit(outside_label)).otherwise(F.col("subcluster_label"))
                          ).drop("_sub")


def extreme_clusters(veh: DataFrame) -> DataFrame:
    """The segments with the lowest and highest mean risk (ties to the smallest id)."""
    prof = veh.groupBy("cluster_id").agg(F.avg("risk_score").alias("avg_risk_score"),
                                         F.count(F.lit(1)).alias("vehicles"))
    low = prof.orderBy(F.col("avg_risk_score").asc_nulls_last(), "cluster_id").limit(1)
    high = prof.orderBy(F.col("avg_risk_score").desc_nulls_last(), "cluster_id").limit(1)
    return (low.select(F.lit("lowest").alias("extreme"), "cluster_id", "avg_risk_score", "vehicles")
            .unionByName(high.select(F.lit("highest").alias("extreme"), "cluster_id", "avg_risk_score", "vehicles")))
