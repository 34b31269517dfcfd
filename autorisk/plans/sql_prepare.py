"""Reference SQL (DuckDB dialect) for the raw-record, preparation and profiling jobs."""

from __future__ import annotations

from autorisk.plans.sql_scoring import _strip, aggregates_sql, clean_sql, scores_sql
from autorisk.sources.raw import DATE_COLUMNS, DOUBLE_COLUMNS, ID_COLUMNS, INT_COLUMNS, LOAD_COLUMNS, RAW_COLUMNS
from autorisk.functions.text import NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _text(c: str) -> str:
    t = _strip(c)
    return f"CASE WHEN {t} = '' OR {t} IN ({_TOKENS}) THEN NULL ELSE {t} END"


def _number(c: str) -> str:
    t = _text(c)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END"


def _parsed(c: str) -> str:
    if c in ID_COLUMNS:
        return c
    if c in INT_COLUMNS:
        kind = "INTEGER" if INT_COLUMNS[c] == "int" else "BIGINT"
        return f"TRY_CAST(trunc({_number(c)}) AS {kind}) AS {c}"
    if c in DOUBLE_COLUMNS:
        return f"{_number(c)} AS {c}"
    if c in DATE_COLUMNS:
        t = _text(c)
        return f"CASE WHEN regexp_full_match({t}, '[0-9]{{8}}') THEN CAST(try_strptime({t}, '%Y%m%d') AS DATE) END AS {c}"
    return f"{_text(c)} AS {c}"


PARSE_COMPLAINT_DUMP_SQL = (
    "SELECT " + ",\n  ".join([_parsed(c) for c in RAW_COLUMNS] + LOAD_COLUMNS) + "\nFROM complaint_dump")

_PARSED_TYPES = {c: ("BIGINT" if c in ID_COLUMNS else INT_COLUMNS.get(c, "double" if c in DOUBLE_COLUMNS else
                                                                     "date" if c in DATE_COLUMNS else "string"))
                 for c in RAW_COLUMNS}
_PARSED_TYPES.update({"load_file": "string", "loaded_at": "timestamp"})
_TYPE_NAMES = {"BIGINT": "bigint", "int": "int", "bigint": "bigint", "double": "double", "date": "date",
               "string": "string", "timestamp": "timestamp"}

COLUMN_NULL_PROFILE_SQL = (
    "WITH p AS (" + PARSE_COMPLAINT_DUMP_SQL + "),\nc AS (\n"
    + "\n  UNION ALL ".join(
        f"SELECT '{c}' AS column_name, '{_TYPE_NAMES[_PARSED_TYPES[c]]}' AS data_type, count(*) AS rows, "
        f"count(*) - count({c}) AS nulls FROM p" for c in RAW_COLUMNS + LOAD_COLUMNS)
    + ")\nSELECT column_name, data_type, rows, nulls, 100.0 * nulls / rows AS null_pct,\n"
    "  CAST(row_number() OVER (ORDER BY nulls DESC, column_name) AS INTEGER) AS position FROM c")

DUPLICATE_REPORT_SQL = """
WITH r AS (SELECT count(*) AS n, count(DISTINCT CMPLID) AS ids,
                  count(DISTINCT CDESCR) + max(CASE WHEN CDESCR IS NULL THEN 1 ELSE 0 END) AS texts
           FROM complaint_dump),
w AS (SELECT count(*) AS whole FROM (SELECT DISTINCT * FROM complaint_dump))
SELECT 'whole_row' AS "check", whole AS distinct_values, n - whole AS duplicates FROM r, w
UNION ALL SELECT 'CMPLID', ids, n - ids FROM r
UNION ALL SELECT 'CDESCR', texts, n - texts FROM r
"""

PREPARED_COLUMNS = ["CMPLID", "MAKETXT", "MODELTXT", "YEARTXT", "CRASH", "FAILDATE", "FIRE", "INJURED", "DEATHS",
                    "COMPDESC", "MILES", "OCCURENCES", "CDESCR", "PROD_TYPE", "MEDICAL_ATTN",
                    "VEHICLES_TOWED_YN", "AGE", "COMPDESC_len"]

SCOPE_AND_DEDUP_COMPLAINTS_SQL = f"""
WITH p AS ({PARSE_COMPLAINT_DUMP_SQL}),
s AS (SELECT * FROM p WHERE upper(MAKETXT) IN (SELECT term FROM scope_lists WHERE kind = 'make')
                        AND upper(MODELTXT) IN (SELECT term FROM scope_lists WHERE kind = 'model')),
f AS (SELECT * REPLACE (coalesce(TRY_CAST(substr(CAST(FAILDATE AS VARCHAR), 1, 4) AS INTEGER), 0) AS FAILDATE)
      FROM s),
y AS (SELECT *, CAST(FAILDATE - YEARTXT AS DOUBLE) AS AGE FROM f
      WHERE YEARTXT BETWEEN 2000 AND 2027 AND FAILDATE BETWEEN 2000 AND 2027),
a AS (SELECT * REPLACE (abs(AGE) AS AGE) FROM y WHERE AGE >= -1),
m AS (SELECT * REPLACE (coalesce(MILES, (SELECT avg(MILES) FROM a)) AS MILES),
        CAST(coalesce(length(COMPDESC), 3) AS INTEGER) AS COMPDESC_len FROM a)
SELECT {", ".join(PREPARED_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY CDESCR ORDER BY COMPDESC_len DESC, CMPLID, LDATE DESC NULLS LAST,
                               loaded_at DESC, {", ".join(c + " NULLS FIRST" for c in PREPARED_COLUMNS if c != "CDESCR")}
                               ) AS rn
  FROM m WHERE CDESCR IS NOT NULL) WHERE rn = 1
"""

DEDUP_NARRATIVES_SQL = f"""
WITH p AS (SELECT *, CAST(coalesce(length(COMPDESC), 3) AS INTEGER) AS COMPDESC_len
           FROM ({PARSE_COMPLAINT_DUMP_SQL}) WHERE CDESCR IS NOT NULL)
SELECT CDESCR, CMPLID, COMPDESC, COMPDESC_len, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY CDESCR ORDER BY COMPDESC_len DESC, CMPLID, LDATE DESC NULLS LAST,
                               loaded_at DESC) AS rn,
         count(*) OVER (PARTITION BY CDESCR) AS copies
  FROM p) WHERE rn = 1
"""

OLDEST_COMPLAINTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY AGE DESC, CMPLID) AS INTEGER) AS position, CMPLID, MAKETXT, MODELTXT,
  YEARTXT, FAILDATE, AGE
FROM ({SCOPE_AND_DEDUP_COMPLAINTS_SQL}) QUALIFY position <= 5
"""

NARRATIVE_BATCHES_SQL = f"""
SELECT CMPLID, CDESCR, position, batch FROM (
  SELECT CMPLID, CDESCR, position,
    CAST(CASE WHEN position < 100000 THEN 1 WHEN position < 150000 THEN 2 WHEN position < 200000 THEN 3
              WHEN position BETWEEN 200001 AND 299999 THEN 4 WHEN position BETWEEN 300001 AND 399999 THEN 5
         END AS INTEGER) AS batch
  FROM (SELECT CMPLID, CDESCR, row_number() OVER (ORDER BY CDESCR) - 1 AS position
        FROM ({SCOPE_AND_DEDUP_COMPLAINTS_SQL})))
WHERE batch IS NOT NULL
"""

WRITE_PREPARED_CSV_SQL = SCOPE_AND_DEDUP_COMPLAINTS_SQL

_BAD = "('UNKNOWN', 'NONE', 'NAN', 'OTHER/UNKNOWN', 'OTHER/I AM NOT SURE')"
QUARANTINE_BAD_COMPLAINTS_SQL = f"""
SELECT CMPLID, load_file, loaded_at, reasons FROM (
  SELECT CMPLID, load_file, loaded_at, list_filter([
      CASE WHEN MAKETXT IS NULL OR upper(MAKETXT) = 'NAN' THEN 'missing_make' END,
      CASE WHEN MODELTXT IS NULL OR upper(MODELTXT) = 'NAN' THEN 'missing_model' END,
      CASE WHEN YEARTXT IS NULL THEN 'missing_year' END,
      CASE WHEN coalesce(INJURED < 0 OR INJURED > 10, false) OR coalesce(DEATHS < 0 OR DEATHS > 10, false)
           THEN 'bad_casualties' END,
      CASE WHEN COMPDESC IS NULL OR upper(COMPDESC) IN {_BAD} THEN 'unknown_component' END],
    lambda x: x IS NOT NULL) AS reasons
  FROM ({PARSE_COMPLAINT_DUMP_SQL}))
WHERE len(reasons) > 0
"""

RAW_TO_VEHICLE_SCORES_SQL = scores_sql(aggregates_sql(clean_sql(SCOPE_AND_DEDUP_COMPLAINTS_SQL, PREPARED_COLUMNS)))

# Exploratory cleaning: case kept, negatives nulled, miles and towed flag required, four clamps.
EXPLORATORY_CLEAN_SQL = f"""
WITH e0 AS (
  SELECT * EXCLUDE (LANG, COMPDESC_len) REPLACE (
    {_strip('MAKETXT')} AS MAKETXT, {_strip('MODELTXT')} AS MODELTXT, {_strip('COMPDESC')} AS COMPDESC,
    {_strip('CDESCR')} AS CDESCR,
    CASE CRASH WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS CRASH, CASE FIRE WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS FIRE,
    coalesce(OCCURENCES, 1.0) AS OCCURENCES)
  FROM complaint_extract
), e1 AS (
  SELECT * REPLACE (CASE WHEN MILES >= 0 THEN MILES END AS MILES,
    CASE WHEN OCCURENCES >= 0 THEN OCCURENCES END AS OCCURENCES, CASE WHEN AGE >= 0 THEN AGE END AS AGE,
    CASE WHEN INJURED >= 0 THEN INJURED END AS INJURED, CASE WHEN DEATHS >= 0 THEN DEATHS END AS DEATHS)
  FROM e0
), e2 AS (
  SELECT * FROM e1 WHERE coalesce(INJURED, 0) <= 10 AND coalesce(DEATHS, 0) <= 10 AND MILES IS NOT NULL
    AND VEHICLES_TOWED_YN IS NOT NULL
), b AS (
  SELECT quantile_cont(MILES, 0.01) AS mi_lo, quantile_cont(MILES, 0.99) AS mi_hi,
    quantile_cont(OCCURENCES, 0.01) AS oc_lo, quantile_cont(OCCURENCES, 0.99) AS oc_hi,
    quantile_cont(AGE, 0.01) AS ag_lo, quantile_cont(AGE, 0.99) AS ag_hi,
    quantile_cont(INJURED, 0.01) AS in_lo, quantile_cont(INJURED, 0.99) AS in_hi
  FROM e2
)
SELECT e2.* REPLACE (
  CASE WHEN MILES < mi_lo THEN mi_lo WHEN MILES > mi_hi THEN mi_hi ELSE MILES END AS MILES,
  CASE WHEN OCCURENCES < oc_lo THEN oc_lo WHEN OCCURENCES > oc_hi THEN oc_hi ELSE OCCURENCES END AS OCCURENCES,
  CASE WHEN AGE < ag_lo THEN ag_lo WHEN AGE > ag_hi THEN ag_hi ELSE AGE END AS AGE,
  CASE WHEN INJURED < in_lo THEN in_lo WHEN INJURED > in_hi THEN in_hi ELSE INJURED END AS INJURED)
FROM e2 CROSS JOIN b
"""

EXPLORATORY_SCORES_SQL = f"""
WITH c AS ({EXPLORATORY_CLEAN_SQL}),
g AS (
  SELECT MAKETXT, MODELTXT, YEARTXT, count(*) AS total_complaints, avg(AGE) AS avg_age,
    median(MILES) AS median_miles, avg(OCCURENCES) AS avg_occurrences, avg(CRASH) AS crash_rate,
    avg(FIRE) AS fire_rate, avg(CASE WHEN coalesce(INJURED, 0) > 0 THEN 1.0 ELSE 0.0 END) AS injured_rate,
    coalesce(sum(INJURED), 0.0) AS total_injured, coalesce(sum(DEATHS), 0.0) AS total_deaths
  FROM c GROUP BY MAKETXT, MODELTXT, YEARTXT
), issue AS (
  SELECT * FROM (
    SELECT MAKETXT, MODELTXT, YEARTXT, COMPDESC AS top_issue,
      row_number() OVER (PARTITION BY MAKETXT, MODELTXT, YEARTXT ORDER BY count(*) DESC, COMPDESC) AS rn
    FROM c WHERE COMPDESC IS NOT NULL GROUP BY MAKETXT, MODELTXT, YEARTXT, COMPDESC) WHERE rn = 1
), s1 AS (
  SELECT g.*, issue.top_issue,
    g.crash_rate * 0.5::DOUBLE + g.fire_rate * 0.2::DOUBLE + g.injured_rate * 0.3::DOUBLE AS severity_score,
    g.crash_rate + g.injured_rate AS severity_binary, ln(1 + g.total_complaints) AS log_total_complaints,
    ln(1 + g.median_miles) AS log_median_miles, ln(1 + g.avg_occurrences) AS log_avg_occurrences
  FROM g LEFT JOIN issue ON g.MAKETXT IS NOT DISTINCT FROM issue.MAKETXT
    AND g.MODELTXT IS NOT DISTINCT FROM issue.MODELTXT AND g.YEARTXT IS NOT DISTINCT FROM issue.YEARTXT
), s2 AS (
  SELECT *, severity_score * 0.85::DOUBLE
    + coalesce(log_total_complaints / nullif(max(log_total_complaints) OVER (), 0), 0.0) * 0.15::DOUBLE AS raw
  FROM s1
), s3 AS (
  SELECT * EXCLUDE (raw), CASE WHEN raw < 0 THEN 0.0 WHEN raw > 1 THEN 1.0 ELSE raw END AS risk_score FROM s2
), s4 AS (SELECT *, round(risk_score, 12) AS rk FROM s3)
SELECT MAKETXT, MODELTXT, YEARTXT, total_complaints, avg_age, median_miles, avg_occurrences, crash_rate, fire_rate,
  injured_rate, total_injured, total_deaths, top_issue, severity_score, severity_binary, log_total_complaints,
  log_median_miles, log_avg_occurrences, risk_score,
  CASE WHEN rk IS NULL THEN NULL ELSE
    ((count(*) FILTER (WHERE rk IS NOT NULL) OVER (ORDER BY rk RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      - count(*) OVER (PARTITION BY rk)) + (count(*) OVER (PARTITION BY rk) + 1) / 2.0)
    / count(rk) OVER () END AS risk_percentile,
  CASE WHEN risk_score < 0.14 THEN 'Recomendado' WHEN risk_score < 0.25 THEN 'Con precaución'
       ELSE 'No recomendado' END AS decision
FROM s4
"""

INCIDENT_RATES_SQL = f"""
SELECT count(*) AS complaints, avg(CRASH) AS crash_rate, avg(FIRE) AS fire_rate,
  avg(CASE WHEN INJURED > 0 THEN 1.0 ELSE 0.0 END) AS injured_rate,
  avg(CASE WHEN DEATHS > 0 THEN 1.0 ELSE 0.0 END) AS death_rate
FROM ({EXPLORATORY_CLEAN_SQL})
"""

ISSUES_BY_MAKE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY MAKETXT NULLS LAST, complaints DESC, COMPDESC NULLS LAST) AS INTEGER)
  AS position, MAKETXT, COMPDESC, complaints
FROM (SELECT MAKETXT, COMPDESC, count(*) AS complaints FROM ({EXPLORATORY_CLEAN_SQL}) GROUP BY MAKETXT, COMPDESC)
QUALIFY position <= 20
"""

LANGUAGE_SHARES_SQL = """
SELECT LANG, count(*) AS complaints, count(*) / sum(count(*)) OVER () AS share FROM complaint_extract GROUP BY LANG
"""

_CORRELATED = ["total_complaints", "avg_age", "median_miles", "avg_occurrences", "crash_rate", "fire_rate",
               "injured_rate", "severity_score", "severity_binary", "risk_score", "risk_percentile"]


def _corr_cell(x: str, y: str) -> str:
    a, b = f"CAST({x} AS DOUBLE)", f"CAST({y} AS DOUBLE)"
    n = f"count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    den = f"sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a}))"
    return (f"SELECT '{x}' AS x, '{y}' AS y, {n} AS n, CASE WHEN {n} >= 2 AND {den} > 0 "
            f"THEN regr_sxy({b}, {a}) / {den} END AS corr FROM s")


MEASURE_CORRELATIONS_SQL = (f"WITH s AS ({EXPLORATORY_SCORES_SQL})\n"
                            + "\nUNION ALL ".join(_corr_cell(x, y) for x in _CORRELATED for y in _CORRELATED))

RISK_CORRELATION_RANKING_SQL = f"""
SELECT x, corr, CAST(row_number() OVER (ORDER BY corr DESC NULLS LAST, x) AS INTEGER) AS position
FROM ({MEASURE_CORRELATIONS_SQL}) WHERE y = 'risk_score'
"""

_VERSION_ORDER = ", ".join(c + " DESC NULLS LAST" for c in RAW_COLUMNS + LOAD_COLUMNS if c != "CMPLID")
UPSERT_COMPLAINT_VERSIONS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY CMPLID
    ORDER BY CASE WHEN regexp_full_match({_text('LDATE')}, '[0-9]{{8}}')
                  THEN CAST(try_strptime({_text('LDATE')}, '%Y%m%d') AS DATE) END DESC NULLS LAST,
             loaded_at DESC, {_VERSION_ORDER}) AS rn
  FROM complaint_dump) WHERE rn = 1
"""
