"""Jobs behind the dashboard and the buying reports: brands, segments, lookups and briefs.

Segment-dependent reports here use the fixed rule-based stand-in assignment
(see ``operators.segments.stand_in_segments``) so that they are reproducible;
``plans.clustering`` produces the k-means assignment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autorisk.functions import rules
from autorisk.operators import brands, reports, segments
from autorisk.plans.scoring import published_root, vehicle_scores
from autorisk.sources import store
from autorisk.sources.tables import read_table

KEYS = ["MAKETXT", "MODELTXT", "YEARTXT"]


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle scores (stored once by the scoring job, so several reads share them)."""
    return vehicle_scores(spark, data_dir)


#: Complaints that a vehicle needs to count for its make in the published ranking.
PUBLISHED_MIN_COMPLAINTS = 30


def brand_ranking(spark: SparkSession, data_dir: str, min_complaints: int = PUBLISHED_MIN_COMPLAINTS) -> DataFrame:
    """Makes ranked by the mean risk of their well-reported vehicles, with quartile labels; the published table if it fits."""
    if min_complaints == PUBLISHED_MIN_COMPLAINTS:
        published = store.read_current(spark, published_root(spark, data_dir, "brand_ranking"))
        if published is not None:
            return published
    return brands.brand_ranking(_scores(spark, data_dir), min_complaints)


def best_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-ranked makes with their quartile labels."""
    ranking = brand_ranking(spark, data_dir)
    return ranking.where(F.col("position") <= 5).select(
        "position", "MAKETXT", "brand_label", "avg_risk_score", "total_complaints")


def brand_rankings_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The brand ranking for every complaint threshold that dashboard users asked for."""
    requests = read_table(spark, data_dir, "app_requests")
    out = brands.brand_rankings(_scores(spark, data_dir), requests.select("min_complaints"))
    return out.select("min_complaints", *brands.BRAND_COLUMNS)


def brand_average_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's risk against the unweighted mean risk of its make."""
    return brands.brand_average(_scores(spark, data_dir)).select(
        *KEYS, "risk_score", "brand_avg_risk", "gap", "above")


def brand_peer_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of comparable same-make vehicles (20+ complaints) that are strictly safer."""
    return brands.brand_peer_ratio(_scores(spark, data_dir)).select(*KEYS, "pool_size", "peer_ratio")


def _segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.stand_in_segments(_scores(spark, data_dir))


def attach_segment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment and subsegment ids, names and descriptions per vehicle (rule-based assignment)."""
    return segments.attach_segment_labels(_segmented(spark, data_dir)).select(
        *KEYS, "cluster_id", "cluster_label", "cluster_description", "subcluster", "subcluster_label")


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, means, dominant issue, name and description of each risk segment."""
    return segments.cluster_profiles(_segmented(spark, data_dir))


def subcluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile and failure-pattern label of each subsegment of the low-risk segment."""
    return segments.subcluster_profiles(_segmented(spark, data_dir))


def rule_cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold-based names of the risk segments."""
    return segments.rule_cluster_labels(cluster_profiles(spark, data_dir))


def extreme_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest- and highest-risk segments and their sizes."""
    return segments.extreme_clusters(_segmented(spark, data_dir))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.attach_segment_labels(_segmented(spark, data_dir))


def issue_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's dominant failure pattern from its subsegment label."""
    return _labelled(spark, data_dir).select(
        *KEYS, "subcluster_label", rules.issue_pattern(F.col("subcluster_label")).alias("issue_pattern"))


def inspection_checklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pre-purchase inspection checklist of every vehicle."""
    return reports.inspection_checklist(_labelled(spark, data_dir))


def vehicle_summary_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard summary card of every vehicle."""
    return reports.summary_cards(brands.brand_average(_labelled(spark, data_dir)))


def _brief_facts(scores: DataFrame) -> DataFrame:
    labelled = segments.attach_segment_labels(segments.stand_in_segments(scores))
    return brands.brand_peer_ratio(brands.brand_average(labelled)).withColumns({
        "percentile_band": rules.percentile_band(F.col("risk_percentile")),
        "above_brand_average": F.coalesce(F.col("above"), F.lit(False)),
        "issue_pattern": rules.issue_pattern(F.col("subcluster_label")),
    })


def vehicle_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A written buying brief for every vehicle with the facts it states."""
    scores = _scores(spark, data_dir)
    return reports.vehicle_briefs(_brief_facts(scores), brands.brand_ranking(scores, 30).where(F.col("position") <= 5))


def answer_brief_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """A written brief for every brief request, honest when the vehicle is unknown."""
    scores = _scores(spark, data_dir)
    requests = read_table(spark, data_dir, "app_requests")
    rankings = brands.brand_rankings(scores, requests.where(F.col("kind") == "brief").select("min_complaints"))
    return reports.answer_brief_requests(requests, _brief_facts(scores), rankings)


def lookup_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard lookup request answered with the vehicle's verdict and band."""
    return reports.lookup_vehicle(read_table(spark, data_dir, "app_requests"), _scores(spark, data_dir))


def compare_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two-vehicle comparison request answered, with the safer side."""
    return reports.compare_vehicles(read_table(spark, data_dir, "app_requests"), _scores(spark, data_dir))


def comparison_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data of every comparison: six metrics of both sides as long rows."""
    return reports.comparison_long(read_table(spark, data_dir, "app_requests"), _scores(spark, data_dir))


def risk_profile_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five risk axes of every vehicle as rows."""
    return reports.risk_profile_axes(vehicle_scores(spark, data_dir))


def family_share_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's complaint mix over the five component families as rows."""
    from autorisk.plans.scoring import vehicle_aggregates

    return reports.family_share_rows(vehicle_aggregates(spark, data_dir))


def vehicle_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cascading make, model and year options of the dashboard."""
    return reports.vehicle_catalog(vehicle_scores(spark, data_dir))


def serve_app_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the whole request log in one job: lookups, comparisons, checklists and briefs."""
    scores = _scores(spark, data_dir)
    labelled = segments.attach_segment_labels(segments.stand_in_segments(scores)).withColumn(
        "checks", rules.inspection_checks(F.col("subcluster_label"), F.col("top_issue"), F.col("crash_rate"),
                                          F.col("fire_rate"), F.col("injured_rate")))
    requests = reports.distinct_requests(read_table(spark, data_dir, "app_requests"))
    m = reports.match_side(requests, labelled, "a", ["decision", "risk_score", "checks"], "a_")
    m = reports.match_side(m, scores, "b", ["decision", "risk_score"], "b_")
    rankings = brands.brand_rankings(scores, requests.where(F.col("kind") == "brief").select("min_complaints"))
    top5 = (rankings.where(F.col("position") <= 5).groupBy("min_complaints")
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("position", "MAKETXT"))),
                             lambda s: s.getField("MAKETXT")).alias("_best"))
            .withColumnRenamed("min_complaints", "_t"))
    m = m.join(top5, (F.col("kind") == "brief") & (F.col("min_complaints") == F.col("_t")), "left")
    is_compare = F.col("kind") == "compare"
    found = F.col("a_found") & (~is_compare | F.col("b_found"))
    return m.select(
        "request_id", "kind", found.alias("found"),
        F.when(found, F.col("a_decision")).alias("decision_a"),
        F.when(found, F.col("a_risk_score")).alias("risk_a"),
        F.when(is_compare & found, F.col("b_decision")).alias("decision_b"),
        F.when(is_compare & found, F.col("b_risk_score")).alias("risk_b"),
        F.when(is_compare & found, reports.winner(F.col("a_risk_score"), F.col("b_risk_score"))).alias("winner"),
        F.when((F.col("kind") == "checklist") & found, F.col("a_checks")).alias("checks"),
        F.when(F.col("kind") == "brief", F.coalesce(F.col("_best"), F.array().cast("array<string>")))
        .alias("best_brands"))
