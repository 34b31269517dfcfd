"""Reference SQL of the jobs whose result SQL can state exactly, by job name."""

from __future__ import annotations

from autorisk.plans import sql_prepare as p
from autorisk.plans import sql_reports as r
from autorisk.plans import sql_scoring as s


def oracle_queries() -> dict[str, str]:
    return {
        "clean_complaints": s.CLEAN_COMPLAINTS_SQL,
        "vehicle_aggregates": s.VEHICLE_AGGREGATES_SQL,
        "vehicle_scores": s.VEHICLE_SCORES_SQL,
        "riskiest_vehicles": s.RISKIEST_VEHICLES_SQL,
        "safest_vehicles": s.SAFEST_VEHICLES_SQL,
        "decision_shares": s.DECISION_SHARES_SQL,
        "make_year_risk_trend": s.MAKE_YEAR_RISK_TREND_SQL,
        "brand_ranking": r.BRAND_RANKING_SQL,
        "best_brands": r.BEST_BRANDS_SQL,
        "brand_rankings_by_threshold": r.BRAND_RANKINGS_BY_THRESHOLD_SQL,
        "brand_average_gap": r.BRAND_AVERAGE_GAP_SQL,
        "brand_peer_ratio": r.BRAND_PEER_RATIO_SQL,
        "cluster_profiles": r.CLUSTER_PROFILES_SQL,
        "subcluster_profiles": r.SUBCLUSTER_PROFILES_SQL,
        "rule_cluster_labels": r.RULE_CLUSTER_LABELS_SQL,
        "extreme_clusters": r.EXTREME_CLUSTERS_SQL,
        "attach_segment_labels": r.ATTACH_SEGMENT_LABELS_SQL,
        "issue_patterns": r.ISSUE_PATTERNS_SQL,
        "inspection_checklist": r.INSPECTION_CHECKLIST_SQL,
        "vehicle_summary_cards": r.VEHICLE_SUMMARY_CARDS_SQL,
        "lookup_vehicle": r.LOOKUP_VEHICLE_SQL,
        "compare_vehicles": r.COMPARE_VEHICLES_SQL,
        "comparison_long": r.COMPARISON_LONG_SQL,
        "risk_profile_axes": r.RISK_PROFILE_AXES_SQL,
        "family_share_rows": r.FAMILY_SHARE_ROWS_SQL,
        "vehicle_catalog": r.VEHICLE_CATALOG_SQL,
        "upcoming_failures": r.UPCOMING_FAILURES_SQL,
        "serve_app_requests": r.SERVE_APP_REQUESTS_SQL,
        "component_frequencies": s.COMPONENT_FREQUENCIES_SQL,
        "family_shares_by_make": s.FAMILY_SHARES_BY_MAKE_SQL,
        "numeric_summary": s.NUMERIC_SUMMARY_SQL,
        "measure_histograms": s.MEASURE_HISTOGRAMS_SQL,
        "parse_complaint_dump": p.PARSE_COMPLAINT_DUMP_SQL,
        "column_null_profile": p.COLUMN_NULL_PROFILE_SQL,
        "duplicate_report": p.DUPLICATE_REPORT_SQL,
        "scope_and_dedup_complaints": p.SCOPE_AND_DEDUP_COMPLAINTS_SQL,
        "dedup_narratives": p.DEDUP_NARRATIVES_SQL,
        "oldest_complaints": p.OLDEST_COMPLAINTS_SQL,
        "narrative_batches": p.NARRATIVE_BATCHES_SQL,
        "write_prepared_csv": p.WRITE_PREPARED_CSV_SQL,
        "quarantine_bad_complaints": p.QUARANTINE_BAD_COMPLAINTS_SQL,
        "raw_to_vehicle_scores": p.RAW_TO_VEHICLE_SCORES_SQL,
        "upsert_complaint_versions": p.UPSERT_COMPLAINT_VERSIONS_SQL,
        "exploratory_scores": p.EXPLORATORY_SCORES_SQL,
        "incident_rates": p.INCIDENT_RATES_SQL,
        "issues_by_make": p.ISSUES_BY_MAKE_SQL,
        "language_shares": p.LANGUAGE_SHARES_SQL,
        "measure_correlations": p.MEASURE_CORRELATIONS_SQL,
        "risk_correlation_ranking": p.RISK_CORRELATION_RANKING_SQL,
    }
