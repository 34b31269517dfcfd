"""Jobs from the prepared complaint file to scored vehicles and their reports.

Every job takes the Spark session and the folder holding the input tables and
returns a lazy DataFrame; nothing is collected on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autorisk.operators import cleaning, vehicles
from autorisk.operators.stats import materialize, share_of_total, top_k
from autorisk.sources import store
from autorisk.sources.tables import read_table

#: The tables that vehicle scores, and all that is made from them, depend on.
SCORED_TABLES = ["complaint_extract", "component_families"]
VERDICT_COLUMNS = ["MAKETXT", "MODELTXT", "YEARTXT", "total_complaints", "risk_score", "risk_percentile",
                   "risk_label", "decision", "crash_rate", "fire_rate", "injured_rate", "top_issue"]


def published_root(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the published form of a risk table is stored for the present state of its input."""
    return store.table_root(spark, data_dir, f"published/{name}", SCORED_TABLES)


def clean_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complaint fact table: prepared complaints cleaned with the core rules."""
    return cleaning.clean_complaints(read_table(spark, data_dir, "complaint_extract"),
                                     read_table(spark, data_dir, "component_families"))


def vehicle_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-vehicle counts, rates, medians, top issue and family shares."""
    return vehicles.vehicle_aggregates(clean_complaints(spark, data_dir))


def vehicle_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vehicle with its severity, component risk, overall risk, rank, label and decision.

    The table is computed once for a state of the input tables and stored; lookups,
    reports and segments read the stored copy.
    """
    root = store.table_root(spark, data_dir, "vehicle_scores", SCORED_TABLES)
    if (current := store.read_current(spark, root)) is not None:
        return current
    families = read_table(spark, data_dir, "component_families")
    store.write_version(vehicles.vehicle_scores(vehicle_aggregates(spark, data_dir), families), root)
    return store.read_current(spark, root)


def _verdicts(scores: DataFrame, descending: bool, k: int = 20) -> DataFrame:
    risk = F.col("risk_score").desc_nulls_last() if descending else F.col("risk_score").asc_nulls_last()
    order = [risk, F.col("total_complaints").desc(), F.col("MAKETXT").asc(), F.col("MODELTXT").asc(),
             F.col("YEARTXT").asc()]
    return top_k(scores.select(*VERDICT_COLUMNS), order, k)


def riskiest_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 riskiest vehicles and the verdict on each."""
    return _verdicts(vehicle_scores(spark, data_dir), descending=True)


def safest_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vehicles with the lowest risk scores and the verdict on each."""
    return _verdicts(vehicle_scores(spark, data_dir), descending=False)


def decision_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vehicles get each purchase decision, as counts and shares."""
    counts = vehicle_scores(spark, data_dir).groupBy("decision").agg(F.count(F.lit(1)).alias("vehicles"))
    return share_of_total(counts, "vehicles").select("decision", "vehicles", "share")


def make_year_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles, complaints and mean scores per make and model year."""
    return (vehicle_scores(spark, data_dir).groupBy("MAKETXT", "YEARTXT").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.sum("total_complaints").alias("total_complaints"),
        F.avg("risk_score").alias("avg_risk_score"),
        F.avg("severity_score").alias("avg_severity_score"),
        F.avg((F.col("decision") == "Recomendado").cast("double")).alias("recommended_share"),
    ))


def score_prepared_csv(spark: SparkSession, path: str, families: DataFrame) -> DataFrame:
    """Score every vehicle straight from a prepared complaint CSV, the form in which such data are handed over."""
    prepared = store.scan_prepared_csv(spark, path)
    # A quoted field can span lines, so Spark reads each file whole: it is parsed once and kept.
    clean = cleaning.clean_complaints(materialize(prepared.drop("CDESCR")), families)
    return vehicles.vehicle_scores(vehicles.vehicle_aggregates(clean), families)
