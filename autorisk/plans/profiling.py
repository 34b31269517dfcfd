"""Profiling jobs: incident rates, component mixes, descriptive statistics and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autorisk.functions.rules import FAMILIES
from autorisk.operators import cleaning, profiling, vehicles
from autorisk.operators.stats import share_of_total, small_position, top_k
from autorisk.plans.scoring import clean_complaints
from autorisk.sources.tables import read_table

MEASURES = ["INJURED", "DEATHS", "MILES", "OCCURENCES", "AGE"]
CORRELATED = ["total_complaints", "avg_age", "median_miles", "avg_occurrences", "crash_rate", "fire_rate",
              "injured_rate", "severity_score", "severity_binary", "risk_score", "risk_percentile"]


def exploratory_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.exploratory_clean(read_table(spark, data_dir, "complaint_extract"))


def exploratory_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle scores of the exploratory analysis (own cleaning, no component term, 0.14 cut)."""
    return vehicles.exploratory_scores(exploratory_clean(spark, data_dir))


def incident_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table-wide crash, fire, injury and death rates of the cleaned complaints."""
    df = exploratory_clean(spark, data_dir)
    any_of = lambda c: F.avg(F.when(F.col(c) > 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return df.agg(F.count(F.lit(1)).alias("complaints"), F.avg("CRASH").alias("crash_rate"),
                  F.avg("FIRE").alias("fire_rate"), any_of("INJURED").alias("injured_rate"),
                  any_of("DEATHS").alias("death_rate"))


def component_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each first-level component is reported, with shares and rank."""
    counts = clean_complaints(spark, data_dir).groupBy("compdesc_lvl1", "component_family").agg(
        F.count(F.lit(1)).alias("complaints"))
    shared = share_of_total(counts, "complaints")
    return small_position(shared, [F.col("complaints").desc(), F.col("compdesc_lvl1").asc()])


def family_shares_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each make's complaint mix over the five component families."""
    return clean_complaints(spark, data_dir).groupBy("MAKETXT").agg(
        F.count(F.lit(1)).alias("complaints"),
        *[F.avg((F.col("component_family") == f).cast("double")).alias(f) for f in FAMILIES])


def issues_by_make(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The most reported (make, component path) pairs, ordered by make then count."""
    counts = exploratory_clean(spark, data_dir).groupBy("MAKETXT", "COMPDESC").agg(
        F.count(F.lit(1)).alias("complaints"))
    order = [F.col("MAKETXT").asc_nulls_last(), F.col("complaints").desc(), F.col("COMPDESC").asc_nulls_last()]
    return top_k(counts, order, k).select("position", "MAKETXT", "COMPDESC", "complaints")


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, deviation, quartiles and range of the clean complaints' measures."""
    return profiling.describe(clean_complaints(spark, data_dir),
                              ["INJURED", "DEATHS", "MILES", "OCCURENCES", "AGE", "YEARTXT", "CRASH", "FIRE"])


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty-bin histograms of the clean complaints' measures as rows."""
    return profiling.histograms(clean_complaints(spark, data_dir), MEASURES, 40)


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among eleven exploratory vehicle measures, as a long matrix."""
    return profiling.correlations(exploratory_scores(spark, data_dir), CORRELATED)


def risk_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures ordered by their signed correlation with the risk score."""
    corr = measure_correlations(spark, data_dir).where(F.col("y") == "risk_score").select("x", "corr")
    return small_position(corr, [F.col("corr").desc_nulls_last(), F.col("x").asc()])


def language_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language mix of the prepared complaints by their upstream tag."""
    counts = read_table(spark, data_dir, "complaint_extract").groupBy("LANG").agg(
        F.count(F.lit(1)).alias("complaints"))
    return share_of_total(counts, "complaints")
