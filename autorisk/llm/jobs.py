"""Corpus jobs over a data folder: each takes (spark, data folder) and returns a DataFrame.

The folder holds `documents` (doc_id, text, lang, source), `labels` (doc_id, quality,
toxic), `benchmark` (item_id, text) and `pages` (page_id, url) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from autorisk.llm.common_lines import drop_common_lines
from autorisk.llm.contamination import find_benchmark_text, is_contaminated
from autorisk.llm.language_model import read_pieces, score_texts
from autorisk.llm.mixing import plan_mix
from autorisk.llm.near_duplicates import similar_documents
from autorisk.llm.quality_classifier import classify_quality
from autorisk.llm.quality_rules import judge_quality
from autorisk.llm.token_lengths import length_totals, read_ranks, token_lengths
from autorisk.llm.toxicity import score_toxicity
from autorisk.llm.url_rules import Rule, judge_urls, parse_filter_list
from autorisk.sources.tables import read_table

#: Toxic from this score on.
TOXIC_SCORE = 0.3

#: Sections of the crawl that are blocked or allowed as a whole; the longest fitting rule holds.
SECTION_RULES = [
    Rule("net/", "block", anchored=True),
    Rule("example.net/en/", "allow", anchored=True),
    Rule("example.com/de/", "block", anchored=True),
    Rule("org/fr/", "allow", anchored=True),
]

#: Words in addresses that mark advertising, gambling, adult content and link farms.
BLOCKED_WORDS = [
    Rule(word, "block")
    for word in ("ads", "adserver", "adult", "bet", "bets", "betting", "casino", "doubleclick", "escort", "jackpot", "payday-loan", "pills", "poker", "porn", "sex", "spam", "viagra", "xxx")
]

#: Hosts and paths that serve advertisements, tracking, logins and carts, in the syntax of public blocking lists.
ADDRESS_FILTERS = """
||ad.*^
||banner.*^
||click.*^
||track.*^
||tracking.*^
/adclick^
/affiliate/*?id=
/banners/*
/cart/checkout^
/popunder^
/wp-login.php^
^utm_medium=affiliate^
@@/robots.txt|
""".splitlines()


def _fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts, rule verdicts and likelihood ratio of every document."""
    trusted = read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    return judge_quality(read_table(spark, data_dir, "documents"), trusted)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-trained quality score of every document."""
    return classify_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def corpus_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of the corpus for every context limit."""
    return length_totals(token_lengths(read_table(spark, data_dir, "documents"), read_ranks()))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes of every document."""
    return plan_mix(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of them is held out from all labels."""
    documents = read_table(spark, data_dir, "documents").withColumn("held_out", _fold(4) == 2)
    scores = score_toxicity(documents, read_table(spark, data_dir, "labels").select("doc_id", "toxic"))
    return scores.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of shingles and group of near copies of every document."""
    return similar_documents(read_table(spark, data_dir, "documents"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document; a seventh of them is held out from the counts."""
    documents = read_table(spark, data_dir, "documents").withColumn("learn", F.coalesce(_fold(7) != 2, F.lit(True)))
    scores = score_texts(documents, read_pieces())
    return scores.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page's address is allowed, and by which rule."""
    return judge_urls(read_table(spark, data_dir, "pages"), SECTION_RULES, [*BLOCKED_WORDS, *parse_filter_list(ADDRESS_FILTERS)])


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much benchmark text every document contains."""
    found = find_benchmark_text(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"), "spans",
    )


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines every document loses because ten or more documents have them, and the hash of what stays."""
    kept = drop_common_lines(read_table(spark, data_dir, "documents"), min_documents=10, min_characters=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
