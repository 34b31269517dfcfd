"""What a buyer should know beyond the score: what tends to fail next, and what owners wrote."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autorisk.functions.text import clean_narrative
from autorisk.operators.narratives import tokens
from autorisk.operators.stats import exact_quantiles, materialize

MODEL = ["MAKETXT", "MODELTXT"]
VEHICLE = [*MODEL, "YEARTXT"]


def upcoming_failures(clean: DataFrame, years: int = 3) -> DataFrame:
    """Components reported within ``years`` years after each whole age of a model, most common first.

    A failure at age 4.5 is still to come for cars aged 2, 3 and 4.  Failures at age 0 or at an
    unknown age belong to no window.  ``share_all`` is the component's share among all makes.
    """
    # NaN sorts above infinity, so one bound leaves out both.
    aged = clean.where((F.col("AGE") > 0) & (F.col("AGE") < F.lit(float("inf"))))
    first, last = F.greatest(F.ceil(F.col("AGE") - years), F.lit(0)), F.ceil("AGE") - 1
    # Totals and medians both read these narrow rows; the stored copy keeps the cleaning from running twice.
    reports = materialize(aged.select(*MODEL, "compdesc_lvl1", "MILES", F.sequence(first.cast("int"), last.cast("int")).alias("ages")))
    windows = reports.select(*MODEL, F.explode("ages").alias("age"), "compdesc_lvl1", "MILES")
    keys = [*MODEL, "age", "compdesc_lvl1"]

    counts = windows.groupBy(*keys).agg(F.count(F.lit(1)).alias("complaints"))
    everywhere = counts.groupBy("age", "compdesc_lvl1").agg(F.sum("complaints").alias("n"))
    everywhere = everywhere.withColumn("share_all", F.col("n") / F.sum("n").over(Window.partitionBy("age"))).drop("n")
    medians = exact_quantiles(windows, keys, "MILES", [0.5]).select("key.*", F.col("quantiles")[0].alias("median_miles"))
    window = Window.partitionBy(*MODEL, "age")
    ranked = counts.withColumns({
        "share": F.col("complaints") / F.sum("complaints").over(window),
        "position": F.row_number().over(window.orderBy(F.desc("complaints"), "compdesc_lvl1"))})
    return ranked.join(everywhere, ["age", "compdesc_lvl1"]).join(medians, keys, "left").select(
        *keys, "complaints", "share", "share_all", "median_miles", "position")


def word_weights(text: Column) -> Column:
    """The different words of a text with their counts, scaled to a vector of length 1.

    The words are sorted, so each one's count is the distance to where the next one starts.
    """
    def weigh(words: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: (i == 0) | (F.get(words, i) != F.get(words, i - 1)))
        return F.transform(F.array(starts), lambda at: F.transform(at, lambda i, k: F.struct(
            F.get(words, i).alias("word"), (F.coalesce(F.get(at, k + 1), F.size(words)) - i).cast("double").alias("n"))))[0]

    counts = F.transform(F.array(F.sort_array(tokens(text))), weigh)[0]
    length = lambda c: F.sqrt(F.aggregate(c, F.lit(0.0), lambda total, w: total + w["n"] * w["n"]))
    return F.transform(F.array(counts), lambda c: F.transform(F.array(length(c)), lambda size: F.transform(
        c, lambda w: F.struct(w["word"].alias("word"), (w["n"] / size).alias("weight"))))[0])[0]


def typical_complaints(clean: DataFrame, scores: DataFrame, k: int = 3) -> DataFrame:
    """For every vehicle the ``k`` complaints about its top issue whose words are most like the others'.

    Typicality is the mean cosine similarity with the vehicle's other complaints on that issue.
    The cosines with all others add up to the product with the sum of their vectors, so no two
    complaints are ever compared.  Narratives that are the same once cleaned count as one.
    """
    top = scores.select(*VEHICLE, "top_issue")
    texts = clean.select(*VEHICLE, "compdesc_lvl1", "CMPLID", "CDESCR", clean_narrative(F.col("CDESCR")).alias("text"))
    about = texts.where("text != ''").join(top, VEHICLE).where("compdesc_lvl1 = top_issue")
    complaints = materialize(about.groupBy(*VEHICLE, "top_issue", F.sha2("text", 256).alias("form")).agg(
        F.min(F.struct("CMPLID", "CDESCR", "text")).alias("c")).select(*VEHICLE, "top_issue", "form", "c.*"))

    words = complaints.select(*VEHICLE, "form", "CMPLID", F.inline(word_weights(F.col("text"))))
    sums = words.groupBy(*VEHICLE, "word").agg(F.sum("weight").alias("all_weights"))
    others = complaints.groupBy(*VEHICLE).agg((F.count(F.lit(1)) - 1).alias("others"))
    likeness = words.join(sums, [*VEHICLE, "word"]).groupBy(*VEHICLE, "form", "CMPLID").agg(
        F.sum(F.col("weight") * (F.col("all_weights") - F.col("weight"))).alias("cosines"))
    scored = likeness.join(others, VEHICLE).withColumn("typicality", F.try_divide("cosines", "others"))
    order = Window.partitionBy(*VEHICLE).orderBy(F.round("typicality", 9).desc_nulls_last(), "CMPLID", "form")
    chosen = scored.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return chosen.join(complaints.drop("text", "CMPLID"), [*VEHICLE, "form"]).select(
        *VEHICLE, "position", "top_issue", "CMPLID", "CDESCR", "typicality")
