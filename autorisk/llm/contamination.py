"""Finding benchmark questions and answers inside documents.

One Aho-Corasick automaton over the benchmark's words scans every document once.
Any run of `window` words of an item holds a whole block of `window // 2 + 1`
words that starts at a multiple of that length, so the automaton stores only
these blocks (one node a benchmark word) and each match is extended to both sides
to the longest common run.

A benchmark that is too large for one automaton is cut into parts.  Every part has
its own automaton and its own scan, and the runs of all scans are united per text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from autorisk.llm.tables import stored

WINDOW_WORDS = 13
#: Words of one automaton; a worker holds about 100 bytes for each.
MOST_BENCHMARK_WORDS = 4_000_000

#: Lower-cases A-Z and turns every other ASCII character but a-z and 0-9 into a space; length stays.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))

#: Runs as places of the first word and the one after the last, and as character positions.
_RUN = pa.struct([(name, pa.int32()) for name in ("first", "last", "begin", "end")])
_FOUND = "doc_id {id}, content binary, n_words long, items array<string>, runs array<struct<first:int,last:int,begin:int,end:int>>"


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(NORMAL).split()


def _merged(runs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs in order, those that touch or overlap as one."""
    merged: list[tuple[int, int]] = []
    for begin, end in sorted(runs):
        if merged and begin <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((begin, end))
    return merged


class Matcher:
    """The automaton over all items, and the word runs that documents share with them."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int) -> None:
        self.window, self.ids, self.names = window, {}, [name for name, _ in items]
        self.words = [tuple(self.ids.setdefault(w, len(self.ids) + 1) for w in words) for _, words in items]
        block, places = window // 2 + 1, {}
        for item, words in enumerate(self.words):
            if len(words) < window:
                places.setdefault(words, []).append((item, 0))
            else:
                for at in range(0, len(words) - block + 1, block):
                    places.setdefault(words[at : at + block], []).append((item, at))
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for key, found in places.items():
            self.automaton.add_word(key, (len(key), found))
        if places:
            self.automaton.make_automaton()
        self.empty = not places

    def runs(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Merged runs (first word, word after the last) that lie in windows of items, and those items."""
        runs, items, done = [], set(), {}
        if self.empty or not words:
            return runs, items
        text = tuple(map(self.ids.get, words, repeat(0)))
        for last, (length, places) in self.automaton.iter(text):
            first = last - length + 1
            for item, at in places:
                own = self.words[item]
                if done.get((item, first - at), 0) > first:
                    continue  # inside a run that is already known
                begin, end, left, right = first, last + 1, at, at + length
                while left and begin and own[left - 1] == text[begin - 1]:
                    begin, left = begin - 1, left - 1
                while right < len(own) and end < len(text) and own[right] == text[end]:
                    end, right = end + 1, right + 1
                done[item, first - at] = end
                if end - begin >= min(self.window, len(own)):
                    runs.append((begin, end))
                    items.add(item)
        return _merged(runs), items


def _placed(text: str, runs: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Runs of normalised words with their character positions in the original text."""
    raw = text.encode("utf-8", "replace")
    places = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(NORMAL))]
    chars = lambda at: len(raw[:at].decode("utf-8", "replace"))
    return [{"first": a, "last": b, "begin": chars(places[a][0]), "end": chars(places[b - 1][1])} for a, b in runs]


def _parts(items: Iterable[tuple[str | None, str]], window: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """Items as normalised text, in lists of at most MOST_BENCHMARK_WORDS words.

    A longer item is cut into pieces that overlap by a word less than a window, so that
    each of its windows lies whole in a piece.
    """
    part, size, step = [], 0, max(1, MOST_BENCHMARK_WORDS - window + 1)
    for name, text in items:
        words = normal_words(text)
        for at in range(0, max(len(words) - window + 1, min(len(words), 1)), step):
            piece = words[at : at + step + window - 1]
            if part and size + len(piece) > MOST_BENCHMARK_WORDS:
                yield part
                part, size = [], 0
            part.append((name, b" ".join(piece)))
            size += len(piece)
    if part:
        yield part


def _scan(part, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher([(name, text.split()) for name, text in part.value], window)
        for batch in batches:
            out: dict[str, list] = {"content": [], "n_words": [], "items": [], "runs": []}
            for value in batch.column("text"):
                words = normal_words(text := value.as_py())
                runs, found = matcher.runs(words)
                out["content"].append(hashlib.blake2b((text or "").encode("utf-8", "replace"), digest_size=16).digest())
                out["n_words"].append(len(words))
                out["items"].append(sorted({matcher.names[i] for i in found} - {None}))
                out["runs"].append(_placed(text, runs) if runs else [])
            kinds = {"content": pa.binary(), "n_words": pa.int64(), "items": pa.list_(pa.string()), "runs": pa.list_(_RUN)}
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(out[k], t) for k, t in kinds.items())], ["doc_id", *kinds])

    return run


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for runs in batch.column("runs").to_pylist():
            begins, ends = {r["first"]: r["begin"] for r in runs}, {r["last"]: r["end"] for r in runs}
            out.append([{"first": a, "last": b, "begin": begins[a], "end": ends[b]} for a, b in _merged((r["first"], r["last"]) for r in runs)])
        yield batch.set_column(batch.schema.get_field_index("runs"), "runs", pa.array(out, pa.list_(_RUN)))


def _united(found: DataFrame, others: list[DataFrame]) -> DataFrame:
    """The rows of `found` with the runs and items that other scans found in the same texts."""
    more = reduce(DataFrame.unionByName, others).groupBy("content").agg(*(F.flatten(F.collect_list(c)).alias(f"more_{c}") for c in ("items", "runs")))
    both = lambda c: F.concat(c, F.coalesce(f"more_{c}", F.array().cast(found.schema[c].dataType)))
    rows = found.join(stored(more, "more-runs"), "content", "left")
    rows = rows.select("doc_id", "content", "n_words", F.array_sort(F.array_distinct(both("items"))).alias("items"), both("runs").alias("runs"))
    return rows.mapInArrow(_merge_runs, found.schema)


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Benchmark text in each document: (doc_id, n_words, n_hit, items, spans), one row for every row given.

    Texts are compared as words of letters and digits in lower case.  A word is hit
    when it lies in an occurrence of `window` consecutive words of an item, or of a
    shorter item's whole text.  items are the distinct ids, as text, of the items
    found; spans are the hit passages as character positions in the original text.
    Null texts have no words; items without words are left out; the text of an item
    without id is hit as any other, but adds nothing to items; equal items are each
    reported; columns other than doc_id, item_id and text are ignored.

    The documents are scanned once for every MOST_BENCHMARK_WORDS words of the
    benchmark, of which a task holds no more at a time.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = _parts(items.collect() if size <= 8 * MOST_BENCHMARK_WORDS else items.toLocalIterator(), window)
    schema = _FOUND.format(id=documents.schema["doc_id"].dataType.simpleString())

    def scanned(part: list[tuple[str | None, bytes]]) -> DataFrame:
        return documents.select("doc_id", "text").mapInArrow(_scan(documents.sparkSession.sparkContext.broadcast(part), window), schema)

    found = scanned(next(parts, []))
    # Equal texts have equal runs: one row for each text is enough.
    others = [stored(scanned(part).where("size(runs) > 0").select("content", "items", "runs").dropDuplicates(["content"]), "runs") for part in parts]
    if others:
        found = _united(found, others)
    n_hit = F.aggregate("runs", F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"])
    spans = F.transform("runs", lambda run: F.struct(run["begin"].alias("begin"), run["end"].alias("end")))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), "items", spans.alias("spans"))


def is_contaminated() -> Column:
    """True where at least a twentieth of a document's words come from the benchmark."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
