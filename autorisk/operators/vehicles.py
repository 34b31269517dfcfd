"""Vehicle-level aggregation and risk scoring.

A vehicle is the key (make, model, model year).  All per-vehicle measures come
out of one ``groupBy`` over the complaint fact table, so the complaints are
shuffled once; partial aggregation combines rows on the map side first, which
keeps a hot vehicle from flooding one task with raw rows.  The median mileage is
found apart, with the values of a common vehicle split over tasks.

Functions with a parameter `by` score several snapshots of the complaints in one
plan: the columns it names are part of every key, and each statistic over "all"
complaints or vehicles is that of the snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autorisk.functions.rules import (
    CORE_DECISION, EXPLORATORY_DECISION, FAMILIES, purchase_decision, risk_label,
)
from autorisk.operators.stats import average_rank_fraction, exact_quantiles, materialize, with_statistics

KEYS = ["MAKETXT", "MODELTXT", "YEARTXT"]
FILLED_MEASURES = ["avg_age", "median_miles", "avg_occurrences", "crash_rate", "fire_rate",
                   "injured_rate", "total_injured", "total_deaths"]
AGG_COLUMNS = KEYS + ["total_complaints"] + FILLED_MEASURES + ["top_issue"] + FAMILIES
SCORE_COLUMNS = AGG_COLUMNS + [
    "log_total_complaints", "log_median_miles", "log_avg_occurrences", "severity_score",
    "severity_binary", "component_risk_score", "risk_score", "risk_percentile", "risk_label", "decision",
]

# Weights of the overall risk score: severity, component risk, complaint volume.
CORE_WEIGHTS = (0.70, 0.15, 0.15)
EXPLORATORY_WEIGHTS = (0.85, 0.0, 0.15)


def _measures(issue_col: str) -> list:
    injured_any = F.when(F.coalesce(F.col("INJURED"), F.lit(0.0)) > 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return [
        F.count(F.lit(1)).alias("total_complaints"),
        F.avg("AGE").alias("avg_age"),
        F.avg("OCCURENCES").alias("avg_occurrences"),
        F.avg("CRASH").alias("crash_rate"),
        F.avg("FIRE").alias("fire_rate"),
        F.avg(injured_any).alias("injured_rate"),
        F.coalesce(F.sum("INJURED"), F.lit(0.0)).alias("total_injured"),
        F.coalesce(F.sum("DEATHS"), F.lit(0.0)).alias("total_deaths"),
        F.mode(F.col(issue_col), True).alias("top_issue"),
    ]


def median_fill(df: DataFrame, columns: list[str], by: list[str] | None = None) -> DataFrame:
    """Replace nulls of each column by its (interpolated) median over the vehicles."""
    df, medians = with_statistics(df, by or [], **{c: F.median(c) for c in columns})
    return df.withColumns({c: F.coalesce(F.col(c), medians[c]) for c in columns}).drop("_statistics")


def _aggregate(clean: DataFrame, keys: list[str], measures: list) -> DataFrame:
    """The measures and the median mileage of each vehicle, stored; missing key parts are values like others."""
    medians = exact_quantiles(clean, keys, "MILES", [0.5]).select("key", F.col("quantiles")[0].alias("median_miles"))
    agg = clean.groupBy(*keys).agg(*measures)
    return materialize(agg.join(medians, F.struct(*keys) == F.col("key"), "left").drop("key"))


def vehicle_aggregates(clean: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per vehicle: counts, rates, medians, top issue and component family shares."""
    shares = [F.avg((F.col("component_family") == f).cast("double")).alias(f) for f in FAMILIES]
    by = by or []
    agg = _aggregate(clean, by + KEYS, [*_measures("compdesc_lvl1"), *shares])
    return median_fill(agg, FILLED_MEASURES, by).select(*by, *AGG_COLUMNS)


def family_weights(families: DataFrame) -> dict[str, object]:
    """Weight of each family from the family table, as scalar columns (0 when absent)."""
    return {
        f: F.coalesce(families.where(F.col("family") == f).agg(F.max("weight")).scalar(), F.lit(0.0))
        for f in FAMILIES
    }


def _rank_in_snapshot(df: DataFrame, by: list[str], digits: int = 12) -> DataFrame:
    """risk_percentile among the vehicles of a snapshot, which one task can put in order."""
    score = F.round("risk_score", digits)
    below, ties = Window.partitionBy(*by).orderBy(score.asc_nulls_last()), Window.partitionBy(*by, score)
    rank = F.rank().over(below) + (F.count(F.lit(1)).over(ties) - 1) / F.lit(2.0)
    return df.withColumn("risk_percentile", F.when(score.isNotNull(), rank / F.count(score).over(Window.partitionBy(*by))))


def score_vehicles(veh: DataFrame, weights: tuple[float, float, float], component_risk,
                   decision_cuts, by: list[str] | None = None) -> DataFrame:
    """Logs, severity, volume, overall risk, percentile rank, label and decision."""
    w_sev, w_comp, w_vol = weights
    df = veh.withColumns({
        "log_total_complaints": F.log1p(F.col("total_complaints")),
        "log_median_miles": F.log1p(F.col("median_miles")),
        "log_avg_occurrences": F.log1p(F.col("avg_occurrences")),
        "severity_score": 0.5 * F.col("crash_rate") + 0.2 * F.col("fire_rate") + 0.3 * F.col("injured_rate"),
        "severity_binary": F.col("crash_rate") + F.col("injured_rate"),
    })
    if component_risk is not None:
        df = df.withColumn("component_risk_score", component_risk)
    df, most = with_statistics(df, by or [], log=F.max("log_total_complaints"))
    volume = F.coalesce(F.try_divide(F.col("log_total_complaints"), most["log"]), F.lit(0.0))
    raw = w_sev * F.col("severity_score") + w_vol * volume
    if component_risk is not None:
        raw = raw + w_comp * F.col("component_risk_score")
    df = df.withColumn("risk_score", F.when(raw < 0, 0.0).when(raw > 1, 1.0).otherwise(raw))
    df = _rank_in_snapshot(df, by) if by else average_rank_fraction(df, "risk_score", "risk_percentile")
    return df.withColumns({
        "risk_label": risk_label(F.col("risk_score")),
        "decision": purchase_decision(F.col("risk_score"), decision_cuts),
    })


def vehicle_scores(aggregates: DataFrame, families: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Score every vehicle with the core weights."""
    weights = family_weights(families)
    component_risk = sum((F.col(f) * weights[f] for f in FAMILIES), F.lit(0.0))
    scored = score_vehicles(aggregates, CORE_WEIGHTS, component_risk, CORE_DECISION, by)
    return materialize(scored.select(*(by or []), *SCORE_COLUMNS))


EXPLORATORY_COLUMNS = KEYS + ["total_complaints"] + FILLED_MEASURES + ["top_issue"] + [
    "severity_score", "severity_binary", "log_total_complaints", "log_median_miles", "log_avg_occurrences",
    "risk_score", "risk_percentile", "decision",
]


def exploratory_scores(clean: DataFrame) -> DataFrame:
    """Exploratory scoring: full-path top issue, no family term, no median fill."""
    agg = _aggregate(clean, KEYS, _measures("COMPDESC"))
    scored = score_vehicles(agg, EXPLORATORY_WEIGHTS, None, EXPLORATORY_DECISION)
    return materialize(scored.select(*EXPLORATORY_COLUMNS))
