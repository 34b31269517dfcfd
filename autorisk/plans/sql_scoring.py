"""Reference SQL (DuckDB dialect) for the cleaning and scoring jobs.

These statements restate what the Spark jobs return, over the input tables
registered as views under their own names.  Tests run both and compare.
"""

from __future__ import annotations


# Python's str.isspace() characters, trimmed from both ends.
_SPACE_CHARS = " || ".join(f"chr({c})" for c in range(0x110000) if chr(c).isspace())


def _strip(col: str) -> str:
    return f"trim({col}, {_SPACE_CHARS})"


_EXTRACT_COLUMNS = ["CMPLID", "MAKETXT", "MODELTXT", "YEARTXT", "CRASH", "FAILDATE", "FIRE", "INJURED", "DEATHS",
                    "COMPDESC", "MILES", "OCCURENCES", "CDESCR", "PROD_TYPE", "MEDICAL_ATTN", "VEHICLES_TOWED_YN",
                    "AGE", "COMPDESC_len", "LANG"]


def clean_sql(source: str, columns: list[str]) -> str:
    """Core cleaning of prepared complaints given as SQL with the listed columns."""
    def out(c: str) -> str:
        if c == "MILES":
            return "CASE WHEN k.MILES < m_lo THEN m_lo WHEN k.MILES > m_hi THEN m_hi ELSE k.MILES END AS MILES"
        if c == "OCCURENCES":
            return ("coalesce(CASE WHEN k.OCCURENCES < o_lo THEN o_lo WHEN k.OCCURENCES > o_hi THEN o_hi "
                    "ELSE k.OCCURENCES END, 1.0) AS OCCURENCES")
        return f"k.{c}"

    return f"""
WITH src AS (
  SELECT * REPLACE (
    upper({_strip('MAKETXT')}) AS MAKETXT, upper({_strip('MODELTXT')}) AS MODELTXT,
    upper({_strip('COMPDESC')}) AS COMPDESC, upper({_strip('CDESCR')}) AS CDESCR,
    CASE CRASH WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS CRASH,
    CASE FIRE WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS FIRE)
  FROM ({source})
), kept AS (
  SELECT * REPLACE (
      CASE WHEN MILES >= 0 THEN MILES END AS MILES,
      CASE WHEN OCCURENCES >= 0 THEN OCCURENCES END AS OCCURENCES,
      CASE WHEN AGE >= 0 THEN AGE END AS AGE),
    COMPDESC AS compdesc_clean, split_part(COMPDESC, ':', 1) AS compdesc_lvl1
  FROM src
  WHERE YEARTXT IS NOT NULL AND MAKETXT IS NOT NULL AND MAKETXT <> 'NAN'
    AND MODELTXT IS NOT NULL AND MODELTXT <> 'NAN'
    AND coalesce(INJURED, 0) BETWEEN 0 AND 10 AND coalesce(DEATHS, 0) BETWEEN 0 AND 10
    AND COMPDESC IS NOT NULL
    AND COMPDESC NOT IN ('', 'UNKNOWN', 'NONE', 'NAN', 'OTHER/UNKNOWN', 'OTHER/I AM NOT SURE')
), bounds AS (
  SELECT quantile_cont(MILES, 0.01) AS m_lo, quantile_cont(MILES, 0.99) AS m_hi,
         quantile_cont(OCCURENCES, 0.01) AS o_lo, quantile_cont(OCCURENCES, 0.99) AS o_hi
  FROM kept
)
SELECT {", ".join(out(c) for c in columns)},
  k.compdesc_clean, k.compdesc_lvl1, coalesce(f.family, 'otros') AS component_family
FROM kept k CROSS JOIN bounds LEFT JOIN component_families f ON k.compdesc_lvl1 = f.component
"""


CLEAN_COMPLAINTS_SQL = clean_sql("SELECT * FROM complaint_extract", _EXTRACT_COLUMNS)

_FAMILIES = ["seguridad_pasiva", "seguridad_activa_control", "propulsion_electrico_termico",
             "asistencia_visibilidad", "otros"]
_FILLED = ["avg_age", "median_miles", "avg_occurrences", "crash_rate", "fire_rate", "injured_rate",
           "total_injured", "total_deaths"]


def aggregates_sql(clean_sql: str) -> str:
    """Per-vehicle aggregates over a cleaned complaint table given as SQL."""
    shares = ",\n    ".join(
        f"avg(CASE WHEN component_family = '{f}' THEN 1.0 ELSE 0.0 END) AS {f}" for f in _FAMILIES)
    filled = ", ".join(f"coalesce(g.{c}, m.{c}) AS {c}" for c in _FILLED)
    medians = ", ".join(f"median({c}) AS {c}" for c in _FILLED)
    return f"""
WITH clean AS ({clean_sql}),
g AS (
  SELECT MAKETXT, MODELTXT, YEARTXT, count(*) AS total_complaints, avg(AGE) AS avg_age,
    median(MILES) AS median_miles, avg(OCCURENCES) AS avg_occurrences, avg(CRASH) AS crash_rate,
    avg(FIRE) AS fire_rate, avg(CASE WHEN coalesce(INJURED, 0) > 0 THEN 1.0 ELSE 0.0 END) AS injured_rate,
    coalesce(sum(INJURED), 0.0) AS total_injured, coalesce(sum(DEATHS), 0.0) AS total_deaths,
    {shares}
  FROM clean GROUP BY MAKETXT, MODELTXT, YEARTXT
), issue AS (
  SELECT MAKETXT, MODELTXT, YEARTXT, compdesc_lvl1 AS top_issue FROM (
    SELECT MAKETXT, MODELTXT, YEARTXT, compdesc_lvl1,
      row_number() OVER (PARTITION BY MAKETXT, MODELTXT, YEARTXT ORDER BY count(*) DESC, compdesc_lvl1) AS rn
    FROM clean GROUP BY MAKETXT, MODELTXT, YEARTXT, compdesc_lvl1) WHERE rn = 1
), m AS (SELECT {medians} FROM g)
SELECT g.MAKETXT, g.MODELTXT, g.YEARTXT, g.total_complaints, {filled}, issue.top_issue,
  {", ".join("g." + f for f in _FAMILIES)}
FROM g JOIN issue ON g.MAKETXT IS NOT DISTINCT FROM issue.MAKETXT AND g.MODELTXT IS NOT DISTINCT FROM issue.MODELTXT
  AND g.YEARTXT IS NOT DISTINCT FROM issue.YEARTXT
CROSS JOIN m
"""


VEHICLE_AGGREGATES_SQL = aggregates_sql(CLEAN_COMPLAINTS_SQL)


def scores_sql(aggregates: str) -> str:
    """Core vehicle scores over vehicle aggregates given as SQL."""
    weight = lambda f: f"coalesce((SELECT max(weight) FROM component_families WHERE family = '{f}'), 0.0)"
    comp = " + ".join([f"{f} * {weight(f)}" for f in _FAMILIES])
    return f"""
WITH agg AS ({aggregates}),
s1 AS (
  SELECT *, ln(1 + total_complaints) AS log_total_complaints, ln(1 + median_miles) AS log_median_miles,
    ln(1 + avg_occurrences) AS log_avg_occurrences,
    crash_rate * 0.5::DOUBLE + fire_rate * 0.2::DOUBLE + injured_rate * 0.3::DOUBLE AS severity_score,
    crash_rate + injured_rate AS severity_binary,
    0.0::DOUBLE + {comp} AS component_risk_score
  FROM agg
), s2 AS (
  SELECT *, severity_score * 0.7::DOUBLE
      + coalesce(log_total_complaints / nullif(max(log_total_complaints) OVER (), 0), 0.0) * 0.15::DOUBLE
      + component_risk_score * 0.15::DOUBLE AS raw_score
  FROM s1
), s3 AS (
  SELECT * EXCLUDE (raw_score),
    CASE WHEN raw_score < 0 THEN 0.0 WHEN raw_score > 1 THEN 1.0 ELSE raw_score END AS risk_score
  FROM s2
), s4 AS (
  SELECT *, round(risk_score, 12) AS rk FROM s3
)
SELECT MAKETXT, MODELTXT, YEARTXT, total_complaints, avg_age, median_miles, avg_occurrences, crash_rate,
  fire_rate, injured_rate, total_injured, total_deaths, top_issue, seguridad_pasiva, seguridad_activa_control,
  propulsion_electrico_termico, asistencia_visibilidad, otros, log_total_complaints, log_median_miles,
  log_avg_occurrences, severity_score, severity_binary, component_risk_score, risk_score,
  CASE WHEN rk IS NULL THEN NULL ELSE
    ((count(*) FILTER (WHERE rk IS NOT NULL) OVER (ORDER BY rk RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      - count(*) OVER (PARTITION BY rk)) + (count(*) OVER (PARTITION BY rk) + 1) / 2.0)
    / count(rk) OVER () END AS risk_percentile,
  CASE WHEN risk_score <= 0.08 THEN 'Muy confiable' WHEN risk_score <= 0.15 THEN 'Confiable'
       WHEN risk_score <= 0.25 THEN 'Con precaución' WHEN risk_score <= 0.40 THEN 'Riesgoso'
       ELSE 'Muy riesgoso' END AS risk_label,
  CASE WHEN risk_score < 0.15 THEN 'Recomendado' WHEN risk_score < 0.25 THEN 'Con precaución'
       ELSE 'No recomendado' END AS decision
FROM s4
"""


VEHICLE_SCORES_SQL = scores_sql(VEHICLE_AGGREGATES_SQL)

_VERDICT = ("MAKETXT, MODELTXT, YEARTXT, total_complaints, risk_score, risk_percentile, risk_label, decision, "
            "crash_rate, fire_rate, injured_rate, top_issue")


def _verdicts(direction: str) -> str:
    return f"""
SELECT {_VERDICT}, CAST(row_number() OVER (ORDER BY risk_score {direction} NULLS LAST, total_complaints DESC,
  MAKETXT, MODELTXT, YEARTXT) AS INTEGER) AS position
FROM ({VEHICLE_SCORES_SQL}) QUALIFY position <= 20
"""


RISKIEST_VEHICLES_SQL = _verdicts("DESC")
SAFEST_VEHICLES_SQL = _verdicts("ASC")

DECISION_SHARES_SQL = f"""
SELECT decision, count(*) AS vehicles, count(*) / sum(count(*)) OVER () AS share
FROM ({VEHICLE_SCORES_SQL}) GROUP BY decision
"""

MAKE_YEAR_RISK_TREND_SQL = f"""
SELECT MAKETXT, YEARTXT, count(*) AS vehicles, sum(total_complaints) AS total_complaints,
  avg(risk_score) AS avg_risk_score, avg(severity_score) AS avg_severity_score,
  avg(CASE WHEN decision = 'Recomendado' THEN 1.0 ELSE 0.0 END) AS recommended_share
FROM ({VEHICLE_SCORES_SQL}) GROUP BY MAKETXT, YEARTXT
"""

_MEASURES = ["INJURED", "DEATHS", "MILES", "OCCURENCES", "AGE"]

COMPONENT_FREQUENCIES_SQL = f"""
SELECT compdesc_lvl1, component_family, complaints, complaints / sum(complaints) OVER () AS share,
  CAST(row_number() OVER (ORDER BY complaints DESC, compdesc_lvl1) AS INTEGER) AS position
FROM (SELECT compdesc_lvl1, component_family, count(*) AS complaints FROM ({CLEAN_COMPLAINTS_SQL})
      GROUP BY compdesc_lvl1, component_family)
"""

FAMILY_SHARES_BY_MAKE_SQL = f"""
SELECT MAKETXT, count(*) AS complaints,
  {", ".join(f"avg(CASE WHEN component_family = '{f}' THEN 1.0 ELSE 0.0 END) AS {f}" for f in _FAMILIES)}
FROM ({CLEAN_COMPLAINTS_SQL}) GROUP BY MAKETXT
"""

NUMERIC_SUMMARY_SQL = f"WITH c AS ({CLEAN_COMPLAINTS_SQL})\n" + "\nUNION ALL ".join(
    f"""SELECT '{col}' AS column_name, count({col}) AS count, avg(CAST({col} AS DOUBLE)) AS mean,
  CASE WHEN count({col}) >= 2 THEN stddev_samp(CAST({col} AS DOUBLE)) END AS std, min(CAST({col} AS DOUBLE)) AS min,
  quantile_cont(CAST({col} AS DOUBLE), 0.25) AS p25, quantile_cont(CAST({col} AS DOUBLE), 0.5) AS p50,
  quantile_cont(CAST({col} AS DOUBLE), 0.75) AS p75, max(CAST({col} AS DOUBLE)) AS max FROM c"""
    for col in ["INJURED", "DEATHS", "MILES", "OCCURENCES", "AGE", "YEARTXT", "CRASH", "FIRE"])

MEASURE_HISTOGRAMS_SQL = f"""
WITH c AS ({CLEAN_COMPLAINTS_SQL}),
v AS ({" UNION ALL ".join(f"SELECT '{m}' AS column_name, CAST({m} AS DOUBLE) AS v FROM c WHERE {m} IS NOT NULL"
                          for m in _MEASURES)}),
r AS (SELECT column_name, min(v) AS lo0, max(v) AS hi0 FROM v GROUP BY column_name),
e AS (SELECT column_name, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
        CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r),
w AS (SELECT *, (hi - lo) / 40 AS w FROM e),
g AS (SELECT v.column_name, v.v, w.lo, w.w, CAST(floor((v.v - w.lo) / w.w) AS INTEGER) + 1 AS g
      FROM v JOIN w ON v.column_name = w.column_name),
b AS (SELECT column_name, least(greatest(
        CASE WHEN v < lo + (g - 1) * w THEN g - 1 WHEN v >= lo + g * w THEN g + 1 ELSE g END, 1), 40) AS bin
      FROM g),
n AS (SELECT column_name, bin, count(*) AS cnt FROM b GROUP BY column_name, bin),
grid AS (SELECT w.*, CAST(unnest(range(1, 41)) AS INTEGER) AS bin FROM w)
SELECT grid.column_name, grid.bin, lo + (grid.bin - 1) * w AS bin_start,
  CASE WHEN grid.bin = 40 THEN hi ELSE lo + grid.bin * w END AS bin_end, coalesce(cnt, 0) AS count
FROM grid LEFT JOIN n ON grid.column_name = n.column_name AND grid.bin = n.bin
"""
