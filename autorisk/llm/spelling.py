"""Spelling variants: words one edit apart, grouped under the form that most texts use.

Two words one edit apart share either the half before the edit or the half after it, so
words only meet others with the same half.  Spark deals the halves to tasks and sorts them;
each task scans its sorted words with one table of edit distances, of which it keeps the
rows that the next word's common prefix leaves valid, and skips all words that share a
prefix already more than one edit away.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from autorisk.llm.tables import stored

WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Words that a task counts before it sends the counts on.
COUNTED_WORDS = 200_000
#: Far more than one edit: outside the band of three cells.
FAR = 9
LAST_CHARACTER = "\U0010FFFF"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def flush() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        counts.clear()
        return batch

    for batch in batches:
        for text in batch.column(0):
            # bytes.lower() changes A-Z only.
            counts.update(WORD.findall((text.as_py() or "").encode().lower().decode()))
            if len(counts) > COUNTED_WORDS:
                yield flush()
    yield flush()


def count_words(documents: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """word, n: runs of Latin letters with A-Z in lower case, counted over all texts."""
    counts = documents.select("text").mapInArrow(_count_words, "word string, n long").where(F.length("word") >= min_length)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _halves() -> Column:
    """The groups that a word belongs to, for pairs whose shorter word has its length or one character less.

    The suffix side holds reversed words, so that both sides share a prefix.
    """
    def groups(shorter: Column) -> list[Column]:
        half = F.floor(shorter / 2).cast("int")
        return [
            F.struct(shorter.alias("shorter"), F.lit(side).alias("reversed"), F.left(text, half).alias("half"), text.alias("text"))
            for side, text in ((False, F.col("word")), (True, F.reverse("word")))
        ]

    length = F.length("word")
    return F.array(*groups(length), *groups(length - 1))


def one_edit_pairs(words: list[str], keep: int = 0) -> Iterator[tuple[int, int]]:
    """Index pairs (i < j) of sorted distinct words that are exactly one edit apart.

    All words share their first `keep` characters, which are not compared again.  For each
    word, row d of the table has the distances of its prefixes of d-1, d and d+1 characters
    to the first d characters of the word scanned; further ones are over one edit.
    """
    for i, word in enumerate(words):
        size, rows, previous, j = len(word), {keep: (FAR, 0, 1)}, word, i + 1
        valid = keep
        while j < len(words):
            other = words[j]
            # Rows up to the common prefix with the word scanned before still hold.
            most = min(valid, len(other), len(previous))
            depth = keep
            while depth < most and other[depth] == previous[depth]:
                depth += 1
            low, at, high = rows[depth]
            while depth < len(other):
                character = other[depth]
                depth += 1
                # Cells of the new row stand for prefixes of depth-1, depth and depth+1 characters of `word`.
                cells, left = [], FAR
                for end, diagonal, above in ((depth - 1, low, at), (depth, at, high), (depth + 1, high, FAR)):
                    if end > size:
                        left = FAR
                    else:
                        left = min(diagonal + (end < 1 or word[end - 1] != character), above + 1, left + 1)
                    cells.append(left)
                low, at, high = rows[depth] = tuple(cells)
                if min(cells) > 1:
                    break
            valid, previous = depth, other
            if min(low, at, high) > 1:
                j = bisect_right(words, other[:depth] + LAST_CHARACTER, j)
                continue
            if depth == len(other) and -1 <= size - depth <= 1 and (low, at, high)[size - depth + 1] == 1:
                yield i, j
            j += 1


def _scan_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs within each group of the sorted rows, both ways round."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(name).to_pylist() for name in ("shorter", "reversed", "half", "text", "n")))

    def found(group: Iterable[tuple], shorter: int, reverse: bool, half: str) -> Iterator[tuple]:
        words, counts = zip(*((text, n) for *_, text, n in group))
        for i, j in one_edit_pairs(words, len(half)) if len(words) > 1 else ():
            a, b = words[i], words[j]
            if min(len(a), len(b)) != shorter:
                continue
            if reverse:
                a, b = a[::-1], b[::-1]
                if a[:len(half)] == b[:len(half)]:
                    continue  # the pair is found in the group of its first half
            yield a, b, counts[j]
            yield b, a, counts[i]

    out: list[tuple] = []
    names = ["word", "near", "near_n"]
    for (shorter, reverse, half), group in groupby(rows(), key=lambda row: row[:3]):
        for pair in found(group, shorter, reverse, half):
            out.append(pair)
            if len(out) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)
                out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """word, near, near_n for every ordered pair of words of the vocabulary (word, n) one edit apart."""
    groups = vocabulary.select("n", F.inline(_halves()))
    order = ["shorter", "reversed", "half"]
    ranked = groups.repartition(*order).sortWithinPartitions(*order, "text")
    return ranked.mapInArrow(_scan_groups, "word string, near string, near_n long")


def _follow(forms: DataFrame) -> DataFrame:
    """word, root: each step doubles the stretch of forms that a word has behind it."""
    links = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if longer.where("moved").isEmpty():
            return longer.select("word", "root")
        links = longer.select("word", "root")


def group_variants(documents: DataFrame, min_length: int = 6, min_count: int = 5, dominance: int = 5) -> DataFrame:
    """The words of all texts with the more common spelling that each stands for.

    documents: text.  Words are runs of Latin letters, A-Z in lower case, with at least
    `min_length` characters and `min_count` occurrences.  Two words are near if one inserted,
    deleted or replaced character tells them apart.  Returns word, n (occurrences), n_near
    (near words), form and form_n (the most common near word, the first in order on ties, and
    its occurrences, if these are at least `dominance` times n; else null) and root (the
    last word when forms are followed from word to word).  Null and empty texts have no
    words; no texts give no rows.
    """
    if min_length < 2:
        raise ValueError("words of one character have no half to share")
    vocabulary = stored(count_words(documents, min_length, min_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near"))).alias("best")
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best)
    rows = vocabulary.join(near, "word", "left")
    strong = -F.col("best.order") >= dominance * F.col("n")
    rows = stored(rows.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(strong, F.col("best.near")).alias("form"), F.when(strong, -F.col("best.order")).alias("form_n")), "variants")
    roots = _follow(rows.where("form is not null"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
