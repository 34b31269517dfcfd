"""Jobs for buyers and their assistant: failures to expect, complaints to quote, components told from narratives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autorisk.functions.text import clean_narrative, strip_space
from autorisk.operators import advice, cleaning, language
from autorisk.plans.scoring import SCORED_TABLES, clean_complaints, vehicle_scores
from autorisk.plans.text import stored_model
from autorisk.sources import store
from autorisk.sources.tables import read_table


def upcoming_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """What tends to fail next: components reported over the three years after each age of a model."""
    return advice.upcoming_failures(clean_complaints(spark, data_dir))


def complaint_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three owner narratives that best typify each vehicle's top issue, for briefs to quote."""
    return advice.typical_complaints(clean_complaints(spark, data_dir), vehicle_scores(spark, data_dir))


def recover_unknown_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components learned from narratives for the complaints that cleaning drops because theirs is unknown.

    The model learns from all clean complaints and is stored until they change.  Complaints
    without words keep a null component.
    """
    extract = read_table(spark, data_dir, "complaint_extract")
    words = clean_narrative(F.col("CDESCR")).alias("clean_text")
    known = cleaning.usable_complaints(extract).where(~F.col("compdesc_lvl1").startswith("UNKNOWN"))
    root = store.table_root(spark, data_dir, "component_model", SCORED_TABLES)
    model, components = stored_model(spark, root, known.select("compdesc_lvl1", words).where("clean_text != ''"), "compdesc_lvl1")

    unusable = F.upper(strip_space(F.col("COMPDESC"))).isin(cleaning.UNUSABLE_COMPONENTS)
    # With any usable component in its place, the other rules of cleaning decide.
    lost = cleaning.usable_complaints(extract.where(F.coalesce(unusable, F.lit(True))).withColumn("COMPDESC", F.lit("TO BE LEARNED")))
    keyed = lost.select(F.struct("CMPLID", "MAKETXT", "MODELTXT", "YEARTXT").alias("complaint"), words)
    learned = language.predict(keyed, model, components, "complaint", "clean_text", out="component", min_words=1)
    named = learned.select("complaint.*", F.nullif("component", F.lit(language.UNKNOWN)).alias("compdesc_lvl1"))
    filed = cleaning.attach_family(named, read_table(spark, data_dir, "component_families"))
    return filed.select("CMPLID", "MAKETXT", "MODELTXT", "YEARTXT", F.col("compdesc_lvl1").alias("component"),
                        F.when(F.col("compdesc_lvl1").isNotNull(), F.col("component_family")).alias("component_family"))
