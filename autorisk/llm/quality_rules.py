"""Rule-based quality checks and an n-gram likelihood ratio, as column expressions only.

A document is compared with two multinomials over hashed n-grams: one counted on a
trusted sample, one on the whole corpus.  The n-grams are single words and pairs of
neighbours, as they are written; hashing puts them into a bounded number of buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from autorisk.llm.tables import broadcast_if_small, key_columns, stored
from autorisk.llm.words import BLANKS, words

BUCKETS = 1 << 14
REPEAT_WINDOW = 5
#: Ratios are whole millionths, so that sums do not depend on their order.
UNIT = 1_000_000
#: Mean log ratio (natural) of an n-gram below which a document is rejected.
LEAST_RATIO = -0.1


def _followers(column: str, expression, length: int) -> Column:
    """expression(this, next, ...) over each run of `length` elements of an array."""
    every = F.col(column)
    starts = F.slice(every, 1, F.greatest(F.size(every) - (length - 1), F.lit(0)))
    return F.transform(starts, lambda x, i: expression(x, *(F.get(every, i + k) for k in range(1, length))))


def _bucket(*words: Column) -> Column:
    return F.pmod(F.hash(*words), F.lit(BUCKETS))


def text_measures(documents: DataFrame) -> DataFrame:
    """doc_id, counts of words, characters, symbols and repeats, and the hashed n-grams of each text."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    ids = ["doc_id", *key_columns(documents)]
    rows = documents.select(
        *ids,
        words("text").alias("words"),
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.coalesce(lines, F.array().cast("array<string>")).alias("lines"),
    )
    rows = rows.select(
        *ids, "word_chars", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    kept = [*ids, "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    rows = rows.select(*kept, _followers("hashes", F.xxhash64, REPEAT_WINDOW).alias("windows"), F.concat(F.transform("hashes", lambda w: _bucket(w)), _followers("hashes", lambda a, b: _bucket(a, b), 2)).alias("grams"))
    # Only texts in which a window repeats are sorted to find where.
    again = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.select(*kept, "grams", F.when(again, F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))).alias("sorted"))
    place = lambda k: F.get(F.col("sorted"), k)["w"]
    repeated = F.filter("sorted", lambda e, i: F.coalesce(e["w"] == place(i - 1), F.lit(False)) | F.coalesce(e["w"] == place(i + 1), F.lit(False)))
    rows = rows.select(*kept, "grams", F.sort_array(F.transform(repeated, lambda e: e["i"])).alias("places"))
    covered = F.aggregate(
        "places", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda have, at: F.struct((at + REPEAT_WINDOW).alias("end"), (have["n"] + at + REPEAT_WINDOW - F.greatest(at, have["end"])).alias("n")),
    )
    return rows.select(*kept, F.coalesce(covered["n"], F.lit(0)).cast("long").alias("n_repeat_words"), "grams")


def _log_ratios(measures: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row: for every bucket, log(trusted share / corpus share) in whole UNITs.

    As many n-grams as there are buckets, spread like those of the corpus, are added to the
    trusted ones: with few of these, the ratios stay near 0 instead of following chance.
    """
    sample = broadcast_if_small(stored(trusted.select("doc_id").distinct(), "trusted"))
    grams = lambda rows, name: rows.select(F.explode("grams").alias("gram")).groupBy("gram").agg(F.count("*").alias(name))
    buckets = measures.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("gram"))
    counts = buckets.join(grams(measures, "raw"), "gram", "left").join(grams(measures.join(sample, "doc_id", "left_semi"), "good"), "gram", "left").fillna(0)
    totals = counts.agg(F.sum("raw").alias("all_raw"), F.sum("good").alias("all_good"))
    expected = F.when(F.col("raw") > 0, F.col("good") * F.col("all_raw") / F.col("raw")).otherwise(F.col("all_good"))
    ratio = F.round(F.log((expected + BUCKETS) / (F.col("all_good") + BUCKETS)) * UNIT).cast("long")
    ranked = counts.join(F.broadcast(totals)).select(F.struct("gram", ratio.alias("ratio")).alias("at"))
    return ranked.agg(F.transform(F.sort_array(F.collect_list("at")), lambda x: x["ratio"]).alias("ratios"))


def judge_quality(documents: DataFrame, trusted: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Quality measures and verdict for every row of `documents` (doc_id, text).

    `trusted` (doc_id) names documents of known good quality; all of them give the
    target multinomial.  log_ratio is a text's mean log ratio per
    n-gram; a text without n-grams has 0.  base_failed marks texts of under 10 words or
    with over a fifth of their words in repeated passages; kept holds for the others
    whose log_ratio is at least `least_ratio`.  Null texts count as empty; rows that
    repeat an id are judged each by its own text; a column row_key is kept.  Without trusted documents every
    ratio is near 0 and only the rules decide.
    """
    measures = stored(text_measures(documents), "measures", compression="none")
    ratios = stored(_log_ratios(measures, trusted), "ratios")
    rows = measures.withColumn("ratios", ratios.scalar())
    total = F.aggregate("grams", F.lit(0).cast("long"), lambda sum_, g: sum_ + F.get(F.col("ratios"), g))
    rows = rows.withColumn("log_ratio", F.when(F.size("grams") > 0, total / F.size("grams") / UNIT).otherwise(0.0)).drop("grams", "ratios")
    rows = rows.withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= least_ratio))
