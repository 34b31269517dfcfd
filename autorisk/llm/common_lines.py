"""Lines that many documents share, found batch by batch with levelled sorted runs of line hashes.

The index takes documents in batches, as crawls deliver them.  It has sorted runs of
(line hash, number of documents) in levels, and one more set of runs for the settled lines,
those already known to be in enough documents.  A new batch is merge-anti-joined with the
settled runs, so that a line found everywhere is not counted for ever, and its other lines
become a run of their own on the lowest level.  A full level is compacted into one run of
the next.  Column expressions only.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, functions as F

from autorisk.llm.tables import stored
from autorisk.llm.words import BLANKS

#: Runs on a level that are compacted into one run of the next.
FANOUT = 4
BATCHES = 8
#: A line is broadcast if it had more than this share of all lines of all documents when it was settled, so at most 100,000 are.
HOT_SHARE = 1 / 100_000
#: Two differently seeded 64-bit hashes: one alone would confuse lines of a very large corpus.
LINE = ["h1", "h2"]


def line_keys(text: str) -> Column:
    """What lines are compared by: without blanks at the ends, A-Z in lower case.  Null text is one empty line."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.translate(F.btrim(line, F.lit(BLANKS)), ascii_uppercase, ascii_lowercase))


class LineRuns:
    """Counts of the lines seen so far, as levelled sorted runs; `min_documents` settle a line."""

    def __init__(self, min_documents: int):
        self.min_documents = min_documents
        self.levels: list[list[DataFrame]] = [[]]
        self.settled: DataFrame | None = None

    def add(self, lines: DataFrame) -> None:
        """Take a batch with one row (h1, h2) for every document that has the line."""
        self.levels[0].append(_sorted_run(self._unsettled(lines.groupBy(*LINE).agg(F.count("*").alias("documents")))))
        level = 0
        while len(self.levels[level]) == FANOUT:
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(self._compact(self.levels[level]))
            self.levels[level] = []
            level += 1

    def common(self) -> DataFrame | None:
        """The settled lines (h1, h2 and documents, their number when the line was settled).

        Compacts all levels first, so that counts in different runs meet; None before the first batch.
        """
        if runs := [run for level in self.levels for run in level]:
            self.levels = [[], [self._compact(runs)]]
        return self.settled

    def _unsettled(self, lines: DataFrame) -> DataFrame:
        return lines if self.settled is None else lines.join(self.settled.hint("merge"), LINE, "left_anti")

    def _compact(self, runs: list[DataFrame]) -> DataFrame:
        """One run of the sums, without the lines that are now settled."""
        merged = reduce(DataFrame.unionByName, runs).groupBy(*LINE).agg(F.sum("documents").alias("documents"))
        merged = _sorted_run(self._unsettled(merged))
        enough = F.col("documents") >= self.min_documents
        known = merged.where(enough)
        self.settled = _sorted_run(known if self.settled is None else known.unionByName(self.settled))
        return merged.where(~enough)


def _sorted_run(lines: DataFrame) -> DataFrame:
    return stored(lines.sortWithinPartitions(*LINE), "line-run")


def drop_common_lines(documents: DataFrame, min_documents: int = 10, min_characters: int = 1, batches: int = BATCHES) -> DataFrame:
    """Documents without the lines that at least `min_documents` of them have.

    documents: doc_id, text.  Lines are compared without blanks at their ends and without
    the case of A-Z; those with fewer than `min_characters` characters always stay.
    Returns doc_id, n_lines (before), n_dropped and kept (the other lines as they were,
    joined by line feeds).  Every row is a document of its own, also where ids repeat or
    are missing; a null or empty text is one empty line.
    """
    key = [F.xxhash64("doc_id").alias("id"), F.xxhash64("doc_id", "text").alias("content")]
    hashed = lambda line, at: F.when(F.length(line) >= min_characters, F.struct(F.xxhash64(line).alias("h1"), F.xxhash64(F.lit(1), line).alias("h2"), at.alias("at")))
    # The documents of one input split are in one batch, so each batch has files of its own.
    rows = documents.select(*key, F.array_compact(F.transform(line_keys("text"), hashed)).alias("lines"), F.pmod(F.spark_partition_id(), F.lit(batches)).alias("batch"))
    rows = stored(rows.where(F.size("lines") > 0), "lines", partition_by="batch")
    sizes = dict(rows.groupBy("batch").agg(F.sum(F.size("lines"))).collect())

    runs = LineRuns(min_documents)
    for batch in sorted(sizes):
        found = rows.where(F.col("batch") == batch).select(F.sort_array(F.transform("lines", lambda x: F.struct(x["h1"], x["h2"]))).alias("found"))
        once = F.filter("found", lambda x, i: F.coalesce(x != F.get("found", i - 1), F.lit(True)))
        runs.add(found.select(F.inline(once).alias(*LINE)))
    common = runs.common()
    if common is None:
        return _without_lines(documents.select("doc_id", "text", *key), None)

    # Most documents may share a line.  Such lines go to all tasks; what is left of any other line fits one.
    hot = F.col("documents") > sum(sizes.values()) * HOT_SHARE
    every = rows.select("id", "content", F.inline("lines"))
    of_hot = every.join(F.broadcast(common.where(hot)), LINE, "left_semi")
    of_rest = every.join(F.broadcast(common.where(hot)), LINE, "left_anti").join(common.where(~hot), LINE, "left_semi")
    drops = of_hot.unionByName(of_rest).groupBy("id", "content").agg(F.sort_array(F.collect_set("at")).alias("drops"))
    return _without_lines(documents.select("doc_id", "text", *key), drops)


def _without_lines(documents: DataFrame, drops: DataFrame | None) -> DataFrame:
    """The texts without the lines at the places `drops`: the stretches between these are taken whole."""
    none = F.array().cast("array<int>")
    rows = documents.withColumn("drops", none) if drops is None else documents.join(drops, ["id", "content"], "left")
    rows = rows.select("doc_id", F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"), F.coalesce("drops", none).alias("drops"))
    rows = rows.select("doc_id", "lines", "drops", F.size("lines").alias("n"), F.concat(F.array(F.lit(-1)), "drops", F.array(F.size("lines"))).alias("bounds"))
    stretch = lambda end, i: F.slice("lines", F.get("bounds", i) + 2, end - F.get("bounds", i) - 1)
    kept = F.flatten(F.transform(F.slice("bounds", 2, F.size("bounds") - 1), stretch))
    return rows.select("doc_id", F.col("n").cast("long").alias("n_lines"), F.size("drops").cast("long").alias("n_dropped"), F.array_join(kept, "\n").alias("kept"))
