"""Risk segmentation jobs: standardised features, k-means sweeps, diagnostics and segment labels."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from autorisk.functions import rules
from autorisk.operators import brands, kmeans, segments
from autorisk.operators.stats import materialize, ordered_position
from autorisk.plans.profiling import exploratory_scores
from autorisk.plans.scoring import SCORED_TABLES, published_root, vehicle_scores
from autorisk.sources import store

KEYS = ["MAKETXT", "MODELTXT", "YEARTXT"]
# Features of the risk segmentation, in order.
CLUSTER_FEATURES = ["severity_score", "component_risk_score", "log_total_complaints", "avg_age",
                    "log_median_miles", "log_avg_occurrences", "crash_rate", "fire_rate", "injured_rate"]
SUBCLUSTER_FEATURES = ["severity_score", "total_complaints", "avg_age", "median_miles", "avg_occurrences",
                       "crash_rate", "fire_rate", "injured_rate"]
EXPLORATORY_FEATURES = ["risk_score", "severity_score", "severity_binary", "total_complaints", "avg_age",
                        "median_miles", "avg_occurrences", "crash_rate", "fire_rate", "injured_rate"]
RESTARTS = 20
SEED = 42
MAX_K = 8
MIN_SPLIT = 10
THREE_WAY_SPLIT = 450


def _with_id(df: DataFrame) -> DataFrame:
    """A number for each vehicle; a null key part is a value like any other."""
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("\0")) for k in KEYS]
    return df.withColumn("_pid", F.xxhash64(*parts))


def feature_points(veh: DataFrame, features: list[str]) -> DataFrame:
    """Vehicle keys, a point id and the standardised feature vector, stored once for the iterations."""
    return materialize(_with_id(kmeans.standardize(veh, KEYS, features)))


@dataclass
class Sweep:
    """k-means fits of a sweep over k with their converged assignments and scores."""

    points: DataFrame
    labels: DataFrame
    ks: list[int]
    inertia: dict[int, float]
    silhouette: dict[int, float | None]
    best_k: int | None


def sweep(points: DataFrame, ks: list[int], restarts: int = RESTARTS, seed: int = SEED,
          with_silhouette: bool = True) -> Sweep:
    """Fit every k, converge each best fit to a stable assignment, and score it."""
    if not ks or points.isEmpty():
        return Sweep(points, points, [], {}, {}, None)
    fits = kmeans.fit_kmeans(points, "features", ks, restarts, seed)
    with ThreadPoolExecutor(len(ks)) as pool:
        centers = dict(zip(ks, pool.map(lambda k: kmeans.settle(points, "features", fits[k]), ks)))
    labelled = materialize(points.select("*", *[kmeans.nearest("features", centers[k]).alias(f"_k{k}") for k in ks]))
    inertia = kmeans.inertia(points, "features", centers)
    sil: dict[int, float | None] = {}
    if with_silhouette and ks:
        arr = labelled.withColumn("_labels", F.array(*[F.col(f"_k{k}") for k in ks]))
        for row in kmeans.silhouettes(arr, "features", "_labels").collect():
            sil[ks[row["m"]]] = row["silhouette"]
    best = None
    scored = [(s, k) for k, s in sil.items() if s is not None]
    if scored:
        best = max(scored, key=lambda t: (t[0], -t[1]))[1]
    return Sweep(points, labelled, ks, inertia, sil, best)


def candidate_ks(n: int, max_k: int = MAX_K) -> list[int]:
    return list(range(2, min(max_k, n - 1) + 1))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standardised nine-feature vector of every vehicle."""
    return kmeans.standardize(vehicle_scores(spark, data_dir), KEYS, CLUSTER_FEATURES)


def kmeans_segments(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """k risk segments by Euclidean k-means on the standardised features, best of 20 restarts."""
    points = feature_points(vehicle_scores(spark, data_dir), CLUSTER_FEATURES)
    k_eff = max(1, min(k, points.select("features").distinct().count()))
    s = sweep(points, [k_eff], with_silhouette=False)
    if not s.ks:
        return points.select(*KEYS, F.lit(0).alias("cluster"), F.lit(0.0).alias("inertia"))
    return s.labels.select(*KEYS, F.col(f"_k{k_eff}").alias("cluster"), F.lit(s.inertia[k_eff]).alias("inertia"))


def _stored_sweep(spark: SparkSession, root: str, compute: Callable[[], Sweep]) -> Sweep:
    """A sweep that is run once for a state of the input tables; later jobs read its results."""
    labels, results = store.read_current(spark, f"{root}/labels"), store.read_current(spark, f"{root}/results")
    if labels is None or results is None:
        done = compute()
        store.write_version(done.labels, f"{root}/labels")
        store.write_version(_diagnostics_frame(spark, done), f"{root}/results")
        labels, results = store.read_current(spark, f"{root}/labels"), store.read_current(spark, f"{root}/results")
    rows = sorted(results.collect(), key=lambda r: r["k"])
    best = next((r["k"] for r in rows if r["is_best"]), None)
    return Sweep(labels, labels, [r["k"] for r in rows], {r["k"]: r["inertia"] for r in rows},
                 {r["k"]: r["silhouette_score"] for r in rows}, best)


def _diagnostic_sweep(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Sweep]:
    scores = vehicle_scores(spark, data_dir)

    def compute() -> Sweep:
        points = feature_points(scores, CLUSTER_FEATURES)
        return sweep(points, candidate_ks(points.count()))

    return scores, _stored_sweep(spark, store.table_root(spark, data_dir, "segment_sweep", SCORED_TABLES), compute)


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia of the best k-means fit for each candidate number of segments."""
    _, s = _diagnostic_sweep(spark, data_dir)
    rows = [(k, s.inertia[k]) for k in s.ks]
    return spark.createDataFrame(rows, "k int, inertia double")


def _diagnostics_frame(spark: SparkSession, s: Sweep) -> DataFrame:
    rows = [(k, s.inertia[k], s.silhouette.get(k), k == s.best_k) for k in s.ks]
    return spark.createDataFrame(rows, "k int, inertia double, silhouette_score double, is_best boolean")


def clustering_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia and silhouette per candidate k, and the chosen k."""
    _, s = _diagnostic_sweep(spark, data_dir)
    return _diagnostics_frame(spark, s)


def renumber_by_risk(labelled: DataFrame, scores: DataFrame, raw: str, out: str = "cluster_id") -> DataFrame:
    """Renumber clusters 0..k-1 by ascending mean risk, then mean crash rate."""
    joined = _with_id(scores).join(labelled.select("_pid", raw), "_pid").drop("_pid")
    order = joined.groupBy(raw).agg(F.avg("risk_score").alias("_r"), F.avg("crash_rate").alias("_c"))
    by_risk = Window.orderBy(F.col("_r").asc_nulls_last(), F.col("_c").asc_nulls_last(), F.col(raw))
    ranks = order.select(raw, (F.row_number().over(by_risk) - 1).cast("int").alias(out))
    return joined.join(ranks, raw).drop(raw)


def assigned_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle scores with the k-means segment of the best k (by silhouette)."""
    scores, s = _diagnostic_sweep(spark, data_dir)
    if s.best_k is None:
        # Too few vehicles for a sweep: two segments when there are two vehicles, one for a single vehicle.
        s = sweep(s.points, [2] if s.points.count() >= 2 else [], with_silhouette=False)
        if not s.ks:
            return scores.withColumn("cluster_id", F.lit(0))
    k = s.best_k or s.ks[0]
    return materialize(renumber_by_risk(s.labels, scores, f"_k{k}"))


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vehicle's risk segment with the best k, named by rank and described by rules."""
    veh = assigned_clusters(spark, data_dir)
    prof = segments.cluster_profiles(veh).select("cluster_id", "cluster_label", "cluster_description")
    return veh.join(prof, "cluster_id", "left").select(*KEYS, "cluster_id", "cluster_label", "cluster_description")


def split_low_segment(veh: DataFrame, names: rules.SubclusterNames = rules.CORE_SUBCLUSTER_NAMES,
                      fixed_k: int | None = None) -> DataFrame:
    """Subsegments of the lowest-risk segment by failure profile; other vehicles get -1.

    Under 10 members the segment is not split.  Otherwise its members are
    re-standardised among themselves and split by k-means (3 parts from 450
    members, else 2, unless ``fixed_k`` is given).
    """
    means = veh.groupBy("cluster_id").agg(F.avg("risk_score").alias("_r"))
    low = means.orderBy(F.col("_r").asc_nulls_last(), "cluster_id").limit(1).collect()
    if not low:
        return veh.withColumn("subcluster", F.lit(-1)).withColumn("_unsplit", F.lit(False))
    low_id = low[0]["cluster_id"]
    members = veh.where(F.col("cluster_id") == low_id)
    size = members.count()
    if size < MIN_SPLIT:
        return veh.withColumn("subcluster", F.lit(-1)).withColumn("_unsplit", F.col("cluster_id") == low_id)
    k = fixed_k or (3 if size >= THREE_WAY_SPLIT else 2)
    points = feature_points(members, SUBCLUSTER_FEATURES)
    s = sweep(points, [k], with_silhouette=False)
    sub = s.labels.select("_pid", F.col(f"_k{s.ks[0]}").alias("_sub"))
    return (_with_id(veh).join(sub, "_pid", "left")
            .withColumn("subcluster", F.coalesce(F.col("_sub"), F.lit(-1)).cast("int")).drop("_sub", "_pid")
            .withColumn("_unsplit", F.lit(False)))


def label_subsegments(veh: DataFrame, names: rules.SubclusterNames = rules.CORE_SUBCLUSTER_NAMES,
                      outside: str = rules.OUTSIDE_LOW_SEGMENT) -> DataFrame:
    prof = segments.subcluster_profiles(veh, names).select(F.col("subcluster").alias("_s"), "subcluster_label")
    out = veh.join(prof, F.col("subcluster") == F.col("_s"), "left").drop("_s")
    return out.withColumn("subcluster_label",
                          F.when(F.col("_unsplit"), F.lit(rules.UNSPLIT_LOW_SEGMENT))
                          .when(F.col("subcluster") < 0, F.lit(outside)).otherwise(F.col("subcluster_label"))
                          ).drop("_unsplit")


def _segmented_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    veh = assigned_clusters(spark, data_dir)
    prof = segments.cluster_profiles(veh).select("cluster_id", "cluster_label", "cluster_description")
    veh = veh.join(prof, "cluster_id", "left")
    return label_subsegments(split_low_segment(veh))


def assign_subclusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subsegments of the lowest-risk segment and every vehicle's subsegment label."""
    return _segmented_metrics(spark, data_dir).select(*KEYS, "subcluster", "subcluster_label")


def vehicle_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full vehicle table: scores, segments and subsegments, riskiest first; the published one if there is one."""
    published = store.read_current(spark, published_root(spark, data_dir, "vehicle_metrics"))
    return compute_vehicle_metrics(spark, data_dir) if published is None else published


def compute_vehicle_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    from autorisk.operators.vehicles import SCORE_COLUMNS

    veh = _segmented_metrics(spark, data_dir)
    order = [F.col("risk_score").desc_nulls_last(), F.col("total_complaints").desc(),
             F.col("MAKETXT").asc(), F.col("MODELTXT").asc(), F.col("YEARTXT").asc()]
    ranked = ordered_position(veh, "risk_score", True, order)
    return ranked.select(*SCORE_COLUMNS, F.col("cluster_id").cast("int"), "cluster_label", "cluster_description",
                         F.col("subcluster").cast("int"), "subcluster_label", "position")


def _stand_in_points(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = vehicle_scores(spark, data_dir)
    points = feature_points(scores, CLUSTER_FEATURES)
    assigned = _with_id(segments.stand_in_segments(scores)).select("_pid", "cluster_id")
    return points.join(assigned, "_pid")


def inertia_for_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-segment dispersion of the rule-based assignment, per segment and in total."""
    per = kmeans.inertia_by_cluster(_stand_in_points(spark, data_dir), "features", "cluster_id")
    total = per.agg(F.lit(None).cast("int").alias("cluster_id"), F.sum("vehicles").alias("vehicles"),
                    F.sum("inertia").alias("inertia"))
    return per.select(F.col("cluster_id").cast("int"), "vehicles", "inertia").unionByName(total)


def silhouette_for_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Euclidean silhouette of the rule-based assignment."""
    pts = _stand_in_points(spark, data_dir).withColumn("_labels", F.array("cluster_id"))
    return kmeans.silhouettes(pts, "features", "_labels").select("clusters", "vehicles", "silhouette")


def approx_silhouette(spark: SparkSession, data_dir: str, max_sample: int = 20000) -> DataFrame:
    """Silhouette of the rule-based assignment estimated on a hash-chosen sample of vehicles."""
    pts = _stand_in_points(spark, data_dir)
    n = pts.count()
    frac = min(1.0, max_sample / max(n, 1))
    cut = int(frac * 2 ** 62)
    sample = pts.where(F.pmod(F.col("_pid"), F.lit(2 ** 62)) < F.lit(cut)) if frac < 1.0 else pts
    out = kmeans.silhouettes(sample.withColumn("_labels", F.array("cluster_id")), "features", "_labels")
    return out.select(F.col("vehicles").cast("long").alias("sample_size"), F.col("silhouette").alias("silhouette_est"))


def _exploratory_sweep(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Sweep]:
    scores = exploratory_scores(spark, data_dir)
    root = store.table_root(spark, data_dir, "exploratory_sweep", SCORED_TABLES)
    return scores, _stored_sweep(spark, root, lambda: sweep(feature_points(scores, EXPLORATORY_FEATURES), list(range(2, 10))))


def analysis_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle count, best segment count and silhouette, and the decision mix of the exploratory run."""
    scores, s = _exploratory_sweep(spark, data_dir)
    total = scores.agg(F.count(F.lit(1))).scalar()
    best_sil = s.silhouette.get(s.best_k) if s.best_k is not None else None
    return scores.groupBy("decision").agg(F.count(F.lit(1)).alias("_n")).select(
        "decision", (F.col("_n") / total).alias("share"), total.alias("vehicles"),
        F.lit(s.best_k).cast("int").alias("best_k"), F.lit(best_sil).cast("double").alias("best_silhouette"))


def exploratory_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploratory run in full: scores, k sweep, rule-named segments, brand gaps, subsegments."""
    scores, s = _exploratory_sweep(spark, data_dir)
    k = s.best_k or (s.ks[-1] if s.ks else None)
    if k is None:
        veh = scores.withColumn("cluster_id", F.lit(0))
    else:
        veh = materialize(renumber_by_risk(s.labels, scores, f"_k{k}"))
    prof = segments.cluster_profiles(veh)
    named = segments.rule_cluster_labels(prof).withColumnRenamed("rule_label", "cluster_label")
    veh = veh.join(named, "cluster_id", "left")
    veh = brands.brand_average(veh).withColumnRenamed("gap", "vs_brand_avg").drop("above")
    split = split_low_segment(veh, rules.EXPLORATORY_SUBCLUSTER_NAMES, fixed_k=3)
    labelled = label_subsegments(split, rules.EXPLORATORY_SUBCLUSTER_NAMES, outside="")
    top = veh.agg(F.max("cluster_id")).scalar()
    return labelled.withColumn(
        "subcluster_label",
        F.when(F.col("subcluster") >= 0, F.col("subcluster_label"))
        .when(F.col("cluster_id") == top, F.lit("Alto riesgo crítico")))
