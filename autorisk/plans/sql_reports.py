"""Reference SQL (DuckDB dialect) for the brand, segment and dashboard report jobs."""

from __future__ import annotations

from autorisk.plans.sql_scoring import CLEAN_COMPLAINTS_SQL, VEHICLE_AGGREGATES_SQL, VEHICLE_SCORES_SQL

_KEYS = "MAKETXT, MODELTXT, YEARTXT"


def brand_ranking_sql(scores: str, thresholds: str) -> str:
    """Brand ranking per threshold; ``thresholds`` is SQL returning a column min_complaints."""
    return f"""
WITH v AS ({scores}),
t AS (SELECT DISTINCT CAST(min_complaints AS INTEGER) AS min_complaints FROM ({thresholds})),
te AS (SELECT min_complaints,
         CASE WHEN (SELECT max(total_complaints) FROM v) >= min_complaints THEN min_complaints ELSE 0 END AS eff
       FROM t),
pool AS (SELECT te.min_complaints, v.* FROM te JOIN v ON v.total_complaints >= te.eff),
b AS (
  SELECT min_complaints, MAKETXT, count(DISTINCT MODELTXT) AS models, sum(total_complaints) AS total_complaints,
    avg(risk_score) AS avg_risk_score, avg(risk_percentile) AS avg_risk_percentile, avg(crash_rate) AS avg_crash_rate,
    avg(fire_rate) AS avg_fire_rate, avg(injured_rate) AS avg_injured_rate
  FROM pool GROUP BY min_complaints, MAKETXT
), e AS (
  SELECT min_complaints, quantile_cont(avg_risk_score, 0.25) AS e1, quantile_cont(avg_risk_score, 0.5) AS e2,
    quantile_cont(avg_risk_score, 0.75) AS e3, count(DISTINCT round(avg_risk_score, 12)) AS nd
  FROM b GROUP BY min_complaints
)
SELECT b.min_complaints, b.MAKETXT, models, total_complaints, avg_risk_score, avg_risk_percentile, avg_crash_rate,
  avg_fire_rate, avg_injured_rate,
  CASE WHEN nd < 4 THEN 'Sin suficiente dispersión' WHEN avg_risk_score <= e1 THEN 'Excelente'
       WHEN avg_risk_score <= e2 THEN 'Buena' WHEN avg_risk_score <= e3 THEN 'Precaución' ELSE 'Riesgosa' END
    AS brand_label,
  CAST(row_number() OVER (PARTITION BY b.min_complaints ORDER BY avg_risk_score NULLS LAST,
       total_complaints DESC, b.MAKETXT) AS INTEGER) AS position
FROM b JOIN e ON b.min_complaints = e.min_complaints
"""


_BRAND_COLS = ("MAKETXT, models, total_complaints, avg_risk_score, avg_risk_percentile, avg_crash_rate, "
               "avg_fire_rate, avg_injured_rate, brand_label, position")
BRAND_RANKING_SQL = f"SELECT {_BRAND_COLS} FROM ({brand_ranking_sql(VEHICLE_SCORES_SQL, 'SELECT 30 AS min_complaints')})"
BEST_BRANDS_SQL = f"""
SELECT position, MAKETXT, brand_label, avg_risk_score, total_complaints FROM ({BRAND_RANKING_SQL}) WHERE position <= 5
"""
BRAND_RANKINGS_BY_THRESHOLD_SQL = f"""
SELECT min_complaints, {_BRAND_COLS}
FROM ({brand_ranking_sql(VEHICLE_SCORES_SQL, 'SELECT min_complaints FROM app_requests')})
"""

BRAND_AVERAGE_GAP_SQL = f"""
SELECT {_KEYS}, risk_score, avg(risk_score) OVER (PARTITION BY MAKETXT) AS brand_avg_risk,
  risk_score - avg(risk_score) OVER (PARTITION BY MAKETXT) AS gap,
  risk_score - avg(risk_score) OVER (PARTITION BY MAKETXT) > 0 AS above
FROM ({VEHICLE_SCORES_SQL})
"""

BRAND_PEER_RATIO_SQL = f"""
WITH v AS ({VEHICLE_SCORES_SQL})
SELECT a.MAKETXT, a.MODELTXT, a.YEARTXT,
  count(p.MAKETXT) AS pool_size,
  CASE WHEN count(p.MAKETXT) > 0 THEN
    count(*) FILTER (WHERE round(p.risk_score, 12) < round(a.risk_score, 12)) / count(p.MAKETXT) END AS peer_ratio
FROM v a LEFT JOIN v p ON p.MAKETXT = a.MAKETXT AND p.total_complaints >= 20
GROUP BY a.MAKETXT, a.MODELTXT, a.YEARTXT
"""

STAND_IN_SQL = f"""
SELECT *, CAST(CASE WHEN crash_rate < 0.2 THEN 0 WHEN crash_rate < 0.5 THEN 1 ELSE 2 END AS INTEGER) AS cluster_id,
  CAST(CASE WHEN crash_rate < 0.2 THEN (CASE WHEN fire_rate > 0.1 THEN 2 WHEN avg_age > 3 THEN 1 ELSE 0 END)
       ELSE -1 END AS INTEGER) AS subcluster
FROM ({VEHICLE_SCORES_SQL})
"""

CLUSTER_PROFILES_SQL = f"""
WITH v AS ({STAND_IN_SQL}),
top AS (
  SELECT cluster_id, top_issue FROM (
    SELECT cluster_id, top_issue, row_number() OVER (PARTITION BY cluster_id ORDER BY count(*) DESC, top_issue) AS rn
    FROM v WHERE top_issue IS NOT NULL GROUP BY cluster_id, top_issue) WHERE rn = 1
), p AS (
  SELECT cluster_id, count(*) AS vehicles, avg(risk_score) AS avg_risk_score, avg(risk_percentile) AS avg_percentile,
    avg(total_complaints) AS avg_complaints, avg(crash_rate) AS avg_crash_rate, avg(fire_rate) AS avg_fire_rate,
    avg(injured_rate) AS avg_injured_rate, avg(avg_age) AS avg_age
  FROM v GROUP BY cluster_id
), r AS (
  SELECT p.*, top.top_issue, row_number() OVER (ORDER BY avg_risk_score NULLS LAST, p.cluster_id) AS rk,
    count(*) OVER () AS nclusters
  FROM p LEFT JOIN top ON p.cluster_id = top.cluster_id
)
SELECT cluster_id, vehicles, avg_risk_score, avg_percentile, avg_complaints, avg_crash_rate, avg_fire_rate,
  avg_injured_rate, avg_age, top_issue,
  CASE WHEN nclusters = 2 THEN ['Menor nivel de alerta', 'Mayor nivel de alerta'][rk]
       ELSE ['Menor nivel de alerta', 'Comportamiento estable', 'Desgaste visible', 'Alertas de seguridad',
             'Alertas eléctricas o térmicas', 'Riesgo elevado', 'Riesgo alto', 'Riesgo muy alto'][least(rk, 8)]
  END AS cluster_label,
  CASE WHEN avg_risk_score >= 0.25 OR avg_crash_rate >= 0.25 OR avg_injured_rate >= 0.18 THEN 'major_alerts'
       WHEN avg_fire_rate >= 0.05 AND avg_fire_rate >= avg_crash_rate AND avg_fire_rate >= avg_injured_rate
         THEN 'electrical_thermal'
       WHEN avg_crash_rate >= 0.10 OR avg_injured_rate >= 0.08 THEN 'safety_injury'
       WHEN avg_age >= 6 AND avg_complaints >= 100 THEN 'wear'
       ELSE 'stable' END AS cluster_description,
  CAST(row_number() OVER (ORDER BY avg_risk_score DESC NULLS LAST, vehicles DESC, cluster_id) AS INTEGER) AS position
FROM r
"""

SUBCLUSTER_PROFILES_SQL = f"""
WITH v AS ({STAND_IN_SQL}),
top AS (
  SELECT subcluster, top_issue FROM (
    SELECT subcluster, top_issue, row_number() OVER (PARTITION BY subcluster ORDER BY count(*) DESC, top_issue) AS rn
    FROM v WHERE subcluster >= 0 AND top_issue IS NOT NULL GROUP BY subcluster, top_issue) WHERE rn = 1
), p AS (
  SELECT subcluster, count(*) AS vehicles, avg(risk_score) AS avg_risk_score, avg(total_complaints) AS avg_complaints,
    avg(avg_age) AS avg_age, avg(crash_rate) AS avg_crash_rate, avg(fire_rate) AS avg_fire_rate,
    avg(injured_rate) AS avg_injured_rate, avg(median_miles) AS avg_miles
  FROM v WHERE subcluster >= 0 GROUP BY subcluster
), m AS (SELECT median(avg_complaints) AS mc, median(avg_age) AS ma FROM p)
SELECT p.subcluster, vehicles, avg_risk_score, avg_complaints, avg_age, avg_crash_rate, avg_fire_rate,
  avg_injured_rate, avg_miles, top.top_issue,
  CASE WHEN avg_crash_rate > 0.15 OR avg_injured_rate > 0.10 THEN 'Alertas de seguridad'
       WHEN avg_fire_rate > 0.05 THEN 'Alertas eléctricas o de combustible'
       WHEN avg_complaints > mc THEN 'Muchos reportes acumulados'
       WHEN avg_age > ma THEN 'Mayor desgaste por antigüedad'
       ELSE 'Base confiable' END AS subcluster_label
FROM p CROSS JOIN m LEFT JOIN top ON p.subcluster = top.subcluster
"""

RULE_CLUSTER_LABELS_SQL = f"""
WITH p AS ({CLUSTER_PROFILES_SQL}), m AS (SELECT median(avg_complaints) AS mc FROM p)
SELECT cluster_id,
  CASE WHEN avg_crash_rate > 0.25 OR avg_injured_rate > 0.20 THEN 'Alto riesgo de seguridad'
       WHEN avg_fire_rate > 0.08 THEN 'Riesgo eléctrico o combustible'
       WHEN avg_risk_score < 0.15 THEN 'Base confiable'
       WHEN avg_complaints > mc THEN 'Desgaste y volumen alto'
       ELSE 'Riesgo moderado' END AS rule_label
FROM p CROSS JOIN m
"""

EXTREME_CLUSTERS_SQL = f"""
WITH p AS (SELECT cluster_id, avg(risk_score) AS avg_risk_score, count(*) AS vehicles FROM ({STAND_IN_SQL})
           GROUP BY cluster_id)
SELECT 'lowest' AS extreme, * FROM (SELECT * FROM p ORDER BY avg_risk_score NULLS LAST, cluster_id LIMIT 1)
UNION ALL
SELECT 'highest' AS extreme, * FROM (SELECT * FROM p ORDER BY avg_risk_score DESC NULLS LAST, cluster_id LIMIT 1)
"""

LABELLED_SQL = f"""
WITH v AS ({STAND_IN_SQL}), cp AS ({CLUSTER_PROFILES_SQL}), sp AS ({SUBCLUSTER_PROFILES_SQL})
SELECT v.*, cp.cluster_label, cp.cluster_description,
  CASE WHEN v.subcluster < 0 THEN 'Alto nivel de alerta' ELSE sp.subcluster_label END AS subcluster_label
FROM v LEFT JOIN cp ON v.cluster_id = cp.cluster_id LEFT JOIN sp ON v.subcluster = sp.subcluster
"""

ATTACH_SEGMENT_LABELS_SQL = f"""
SELECT {_KEYS}, cluster_id, cluster_label, cluster_description, subcluster, subcluster_label FROM ({LABELLED_SQL})
"""


def _pattern(col: str) -> str:
    low = f"lower({col})"
    return f"""CASE WHEN contains({low}, 'eléctrico') OR contains({low}, 'combustible') THEN 'electrical_fuel'
       WHEN contains({low}, 'seguridad') THEN 'safety_control'
       WHEN contains({low}, 'desgaste') OR contains({low}, 'antigüedad') THEN 'wear'
       WHEN contains({low}, 'base confiable') THEN 'none_dominant'
       WHEN contains({low}, 'alto riesgo crítico') THEN 'critical'
       ELSE 'inconclusive' END"""


ISSUE_PATTERNS_SQL = f"""
SELECT {_KEYS}, subcluster_label, {_pattern('subcluster_label')} AS issue_pattern FROM ({LABELLED_SQL})
"""


def _checks(label: str, top: str) -> str:
    lab, tp = f"coalesce(lower({label}), '')", f"coalesce(lower({top}), '')"
    rules = [
        (f"contains({lab}, 'eléctrico') OR contains({lab}, 'combustible') OR contains({tp}, 'fuel') "
         f"OR contains({tp}, 'electrical')", "fuel_electrical"),
        (f"contains({lab}, 'seguridad') OR contains({tp}, 'air bags') OR contains({tp}, 'brakes') "
         f"OR contains({tp}, 'steering')", "brakes_steering"),
        (f"contains({lab}, 'desgaste') OR contains({lab}, 'antigüedad') OR contains({tp}, 'suspension')",
         "general_wear"),
        (f"contains({tp}, 'structure') OR contains({tp}, 'air bags')", "structure_airbags"),
        (f"contains({tp}, 'power train') OR contains({tp}, 'engine') OR contains({tp}, 'propulsion')",
         "engine_transmission"),
        ("coalesce(crash_rate, 0) > 0.15", "crash_history"),
        ("coalesce(fire_rate, 0) > 0.05", "wiring_leaks"),
        ("coalesce(injured_rate, 0) > 0.10", "critical_safety"),
    ]
    items = ", ".join(f"CASE WHEN {cond} THEN '{code}' END" for cond, code in rules)
    fired = f"list_filter([{items}], lambda x: x IS NOT NULL)"
    return f"CASE WHEN len({fired}) = 0 THEN ['general_inspection'] ELSE {fired}[1:5] END"


INSPECTION_CHECKLIST_SQL = f"""
SELECT {_KEYS}, {_checks('subcluster_label', 'top_issue')} AS checks FROM ({LABELLED_SQL})
"""

_BAND = """CASE WHEN {c} <= 0.33 THEN 'low' WHEN {c} <= 0.66 THEN 'middle' WHEN {c} IS NOT NULL THEN 'high'
       ELSE 'unknown' END"""

VEHICLE_SUMMARY_CARDS_SQL = f"""
SELECT {_KEYS}, decision, risk_score, total_complaints, top_issue, risk_label,
  {_BAND.format(c='risk_percentile')} AS percentile_band, cluster_label, subcluster_label, cluster_description,
  avg(risk_score) OVER (PARTITION BY MAKETXT) AS brand_avg_risk
FROM ({LABELLED_SQL})
"""


def _matched(side: str, alias: str) -> str:
    return (f"LEFT JOIN ({VEHICLE_SCORES_SQL}) {alias} ON upper(r.make_{side}) = {alias}.MAKETXT "
            f"AND upper(r.model_{side}) = {alias}.MODELTXT AND r.year_{side} = {alias}.YEARTXT")


_REQUESTS = "(SELECT DISTINCT ON (request_id) * FROM app_requests)"

LOOKUP_VEHICLE_SQL = f"""
SELECT r.request_id, v.MAKETXT IS NOT NULL AS found, v.MAKETXT, v.MODELTXT, v.YEARTXT, v.decision, v.risk_label,
  v.risk_score, v.total_complaints, v.top_issue, v.risk_percentile,
  {_BAND.format(c='v.risk_percentile')} AS percentile_band
FROM {_REQUESTS} r {_matched('a', 'v')}
WHERE r.kind = 'lookup'
"""

_PAIRS = f"""
SELECT r.request_id, a.risk_score AS ra, b.risk_score AS rb, a.risk_percentile AS pa, b.risk_percentile AS pb,
  a.total_complaints AS ca, b.total_complaints AS cb, a.decision AS da, b.decision AS db,
  a.crash_rate AS cra, b.crash_rate AS crb, a.fire_rate AS fa, b.fire_rate AS fb,
  a.injured_rate AS ia, b.injured_rate AS ib
FROM {_REQUESTS} r {_matched('a', 'a')} {_matched('b', 'b')}
WHERE r.kind = 'compare' AND a.MAKETXT IS NOT NULL AND b.MAKETXT IS NOT NULL
"""

COMPARE_VEHICLES_SQL = f"""
SELECT request_id, ra AS risk_a, rb AS risk_b, pa AS percentile_a, pb AS percentile_b, ca AS complaints_a,
  cb AS complaints_b, da AS decision_a, db AS decision_b, CASE WHEN ra <= rb THEN 'A' ELSE 'B' END AS winner
FROM ({_PAIRS})
"""

COMPARISON_LONG_SQL = f"""
WITH p AS ({_PAIRS})
SELECT request_id, metric, side, value FROM (
  SELECT request_id, 'risk_score' AS metric, 'A' AS side, CAST(ra AS DOUBLE) AS value FROM p
  UNION ALL SELECT request_id, 'risk_score', 'B', rb FROM p
  UNION ALL SELECT request_id, 'risk_percentile', 'A', pa FROM p
  UNION ALL SELECT request_id, 'risk_percentile', 'B', pb FROM p
  UNION ALL SELECT request_id, 'total_complaints', 'A', ca FROM p
  UNION ALL SELECT request_id, 'total_complaints', 'B', cb FROM p
  UNION ALL SELECT request_id, 'crash_rate', 'A', cra FROM p
  UNION ALL SELECT request_id, 'crash_rate', 'B', crb FROM p
  UNION ALL SELECT request_id, 'fire_rate', 'A', fa FROM p
  UNION ALL SELECT request_id, 'fire_rate', 'B', fb FROM p
  UNION ALL SELECT request_id, 'injured_rate', 'A', ia FROM p
  UNION ALL SELECT request_id, 'injured_rate', 'B', ib FROM p)
"""

RISK_PROFILE_AXES_SQL = f"""
WITH v AS ({VEHICLE_SCORES_SQL})
SELECT {_KEYS}, axis, value FROM (
  SELECT {_KEYS}, 'crash_rate' AS axis, crash_rate AS value FROM v
  UNION ALL SELECT {_KEYS}, 'fire_rate', fire_rate FROM v
  UNION ALL SELECT {_KEYS}, 'injured_rate', injured_rate FROM v
  UNION ALL SELECT {_KEYS}, 'volume', least(total_complaints / 500.0, 1.0) FROM v
  UNION ALL SELECT {_KEYS}, 'severity_score', severity_score FROM v)
"""

FAMILY_SHARE_ROWS_SQL = f"""
WITH v AS ({VEHICLE_AGGREGATES_SQL})
SELECT {_KEYS}, family, share FROM (
  SELECT {_KEYS}, 'seguridad_pasiva' AS family, coalesce(seguridad_pasiva, 0.0) AS share FROM v
  UNION ALL SELECT {_KEYS}, 'seguridad_activa_control', coalesce(seguridad_activa_control, 0.0) FROM v
  UNION ALL SELECT {_KEYS}, 'propulsion_electrico_termico', coalesce(propulsion_electrico_termico, 0.0) FROM v
  UNION ALL SELECT {_KEYS}, 'asistencia_visibilidad', coalesce(asistencia_visibilidad, 0.0) FROM v
  UNION ALL SELECT {_KEYS}, 'otros', coalesce(otros, 0.0) FROM v)
"""

VEHICLE_CATALOG_SQL = f"""
SELECT MAKETXT, MODELTXT, list_sort(list_distinct(list(YEARTXT)), 'DESC') AS years
FROM ({VEHICLE_SCORES_SQL}) WHERE MAKETXT IS NOT NULL AND MODELTXT IS NOT NULL GROUP BY MAKETXT, MODELTXT
"""

SERVE_APP_REQUESTS_SQL = f"""
WITH r AS {_REQUESTS},
lc AS (SELECT MAKETXT, MODELTXT, YEARTXT, decision, risk_score, {_checks('subcluster_label', 'top_issue')} AS checks
       FROM ({LABELLED_SQL})),
v AS ({VEHICLE_SCORES_SQL}),
br AS ({brand_ranking_sql(VEHICLE_SCORES_SQL, "SELECT min_complaints FROM app_requests WHERE kind = 'brief'")}),
top AS (SELECT min_complaints, list(MAKETXT ORDER BY position) AS best FROM br WHERE position <= 5
        GROUP BY min_complaints),
m AS (
  SELECT r.request_id, r.kind, r.min_complaints, a.decision AS da, a.risk_score AS ra, a.checks AS ca,
    a.MAKETXT IS NOT NULL AS fa, b.decision AS db, b.risk_score AS rb, b.MAKETXT IS NOT NULL AS fb
  FROM r LEFT JOIN lc a ON upper(r.make_a) = a.MAKETXT AND upper(r.model_a) = a.MODELTXT AND r.year_a = a.YEARTXT
  LEFT JOIN v b ON upper(r.make_b) = b.MAKETXT AND upper(r.model_b) = b.MODELTXT AND r.year_b = b.YEARTXT
), f AS (SELECT *, fa AND (kind <> 'compare' OR fb) AS found FROM m)
SELECT f.request_id, f.kind, f.found,
  CASE WHEN found THEN da END AS decision_a, CASE WHEN found THEN ra END AS risk_a,
  CASE WHEN kind = 'compare' AND found THEN db END AS decision_b,
  CASE WHEN kind = 'compare' AND found THEN rb END AS risk_b,
  CASE WHEN kind = 'compare' AND found THEN (CASE WHEN ra <= rb THEN 'A' ELSE 'B' END) END AS winner,
  CASE WHEN kind = 'checklist' AND found THEN ca END AS checks,
  CASE WHEN kind = 'brief' THEN coalesce(top.best, []) END AS best_brands
FROM f LEFT JOIN top ON f.kind = 'brief' AND f.min_complaints = top.min_complaints
"""

UPCOMING_FAILURES_SQL = f"""
WITH windows AS (
  SELECT MAKETXT, MODELTXT, a.age, compdesc_lvl1, MILES
  FROM ({CLEAN_COMPLAINTS_SQL}) c JOIN (SELECT unnest(range(0, 1000))::INT AS age) a ON a.age < c.AGE AND c.AGE <= a.age + 3
), counts AS (
  SELECT MAKETXT, MODELTXT, age, compdesc_lvl1, count(*) AS complaints, median(MILES) AS median_miles FROM windows GROUP BY ALL
), everywhere AS (
  SELECT age, compdesc_lvl1, count(*) / sum(count(*)) OVER (PARTITION BY age) AS share_all
  FROM windows GROUP BY age, compdesc_lvl1
)
SELECT MAKETXT, MODELTXT, c.age, c.compdesc_lvl1, complaints, complaints / sum(complaints) OVER w AS share, share_all, median_miles,
  row_number() OVER (w ORDER BY complaints DESC, c.compdesc_lvl1) AS position
FROM counts c JOIN everywhere e ON c.age = e.age AND c.compdesc_lvl1 = e.compdesc_lvl1
WINDOW w AS (PARTITION BY MAKETXT, MODELTXT, c.age)
"""
