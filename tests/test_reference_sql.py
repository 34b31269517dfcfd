"""Every job with reference SQL returns exactly the rows the SQL states, on two data folders."""

from __future__ import annotations

import pytest

from autorisk.plans import advice, oracles, prepare, profiling, reports, scoring
from compare import assert_same_rows

JOBS = {
    **{name: getattr(scoring, name) for name in [
        "clean_complaints", "vehicle_aggregates", "vehicle_scores", "riskiest_vehicles", "safest_vehicles",
        "decision_shares", "make_year_risk_trend"]},
    **{name: getattr(reports, name) for name in [
        "brand_ranking", "best_brands", "brand_rankings_by_threshold", "brand_average_gap", "brand_peer_ratio",
        "cluster_profiles", "subcluster_profiles", "rule_cluster_labels", "extreme_clusters",
        "attach_segment_labels", "issue_patterns", "inspection_checklist", "vehicle_summary_cards",
        "lookup_vehicle", "compare_vehicles", "comparison_long", "risk_profile_axes", "family_share_rows",
        "vehicle_catalog", "serve_app_requests"]},
    **{name: getattr(profiling, name) for name in [
        "component_frequencies", "family_shares_by_make", "numeric_summary", "measure_histograms",
        "exploratory_scores", "incident_rates", "issues_by_make", "language_shares", "measure_correlations",
        "risk_correlation_ranking"]},
    "upcoming_failures": advice.upcoming_failures,
    **{name: getattr(prepare, name) for name in [
        "parse_complaint_dump", "column_null_profile", "duplicate_report", "scope_and_dedup_complaints",
        "dedup_narratives", "oldest_complaints", "narrative_batches", "write_prepared_csv",
        "quarantine_bad_complaints", "raw_to_vehicle_scores", "upsert_complaint_versions"]},
}


def test_every_reference_sql_has_a_job():
    assert set(oracles.oracle_queries()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, sf001, name):
    assert_same_rows(JOBS[name](spark, sf001), sf001, oracles.oracle_queries()[name])


@pytest.mark.parametrize("name", ["clean_complaints", "vehicle_scores", "brand_ranking", "scope_and_dedup_complaints",
                                  "raw_to_vehicle_scores", "exploratory_scores", "lookup_vehicle",
                                  "quarantine_bad_complaints", "measure_histograms", "upsert_complaint_versions",
                                  "upcoming_failures"])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    """The odd tables carry nulls, repeated rows and repeated keys."""
    assert_same_rows(JOBS[name](spark, odd_dir), odd_dir, oracles.oracle_queries()[name])
