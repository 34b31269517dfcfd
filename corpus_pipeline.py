"""From raw documents to a training mix: filter, deduplicate, decontaminate, mix.

Each stage takes (spark, docs, data folder), works on all that its predecessor kept
and returns the columns of documents; the last one adds the number of the copy.
Every row is judged by its own text, also where ids repeat or are missing.  Null and empty
texts fail the quality rules; the later stages keep them, as they are neither toxic, nor
copies, nor benchmark text.  Extra columns pass through all stages, whatever their names.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from autorisk.llm.contamination import find_benchmark_text, is_contaminated
from autorisk.llm.jobs import TOXIC_SCORE
from autorisk.llm.mixing import mix_documents
from autorisk.llm.near_duplicates import similar_documents
from autorisk.llm.quality_rules import judge_quality
from autorisk.llm.tables import broadcast_if_small, stored
from autorisk.llm.toxicity import score_toxicity
from autorisk.sources.tables import read_table


def _row_key() -> Column:
    """Tells rows apart that differ in id or text; in order of ids, missing ones last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("content"))


def _without(docs: DataFrame, rejected: DataFrame, key: str = "row_key") -> DataFrame:
    """docs but for the rows whose keys `rejected` has in column `key`."""
    keys = broadcast_if_small(stored(rejected.select(F.col(key).alias("rejected")).distinct(), "rejected"))
    return docs.join(keys, _row_key().eqNullSafe(keys["rejected"]), "left_anti")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    trusted = read_table(spark, sf_dir, "labels").where("quality = 1").select("doc_id")
    return _without(docs, judge_quality(docs.withColumn("row_key", _row_key()), trusted).where("not kept"))


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    rows = docs.withColumn("row_key", _row_key()).withColumn("held_out", F.lit(False))
    return _without(docs, score_toxicity(rows, labels).where(F.col("score") >= TOXIC_SCORE))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    groups = stored(similar_documents(docs.withColumn("doc_id", _row_key())), "groups")
    kept = _without(docs, groups.where("doc_id != component_id"), "doc_id")
    # Rows equal in id and text have one key; those without words are in no group and all stay.
    repeated = stored(groups.where("n_shingles > 0").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    again = broadcast_if_small(repeated.withColumnRenamed("doc_id", "again"))
    same = _row_key().eqNullSafe(again["again"])
    key = next(name for name in (f"row_key{n}" for n in count()) if name not in docs.columns)
    once = kept.join(again, same, "left_semi").withColumn(key, _row_key()).dropDuplicates([key])
    return kept.join(again, same, "left_anti").unionByName(once.select(*docs.columns))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a considerable share of benchmark text."""
    found = find_benchmark_text(docs.withColumn("doc_id", _row_key()), read_table(spark, sf_dir, "benchmark"))
    return _without(docs, found.where(is_contaminated()), "doc_id")


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents as often as their source's target asks for."""
    return mix_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxicity),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each result is stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
