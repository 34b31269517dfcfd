"""Probability of whole texts under a subword lattice.

A text's words are independent, and each word's probability is the sum over all ways
to cut it into pieces of an existing subword vocabulary, found by a forward recursion
in log space.  The pieces are weighted by how often the vocabulary's own segmentation
uses them in the training texts.  As words are independent, the recursion runs once for
each different word of the corpus, not for each text.

The most frequent words travel to the tasks as one table of bounded size; all others
are joined with the word table by a shuffle.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from autorisk.llm.tables import stored
from autorisk.llm.wordhash import WordHasher, text_buffer

PIECES_FILE = "piece_bpe_32k.model"
COMMON_WORDS = 300_000
#: Probability that a token is the end of a text before any is seen.
END = 0.001

_MARK = "▁".encode()
_BYTES = [bytes([b]) for b in range(256)]
_SCORED = (
    "row long, doc_id {id}, learn boolean, n_tokens long, n_known long, base_score double, score double, rare array<long>, times array<long>"
)


def read_pieces(path: str | None = None) -> bytes:
    """A sentencepiece model file; without a path, PIECES_FILE in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE), "rb") as file:
        return file.read()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            raw, offsets = text_buffer(part.column("text"))
            words = hasher(raw, offsets)
            learn = np.repeat(part.column("learn").to_numpy(zero_copy_only=False).astype(np.int64), np.diff(words.bounds))
            hashes, first, place, total = np.unique(words.hashes, return_index=True, return_inverse=True, return_counts=True)
            learned = np.bincount(place, weights=learn, minlength=len(hashes)).astype(np.int64)
            text = raw.tobytes().lower()
            spelled = [text[a:b] for a, b in zip(words.begins[first].tolist(), words.ends[first].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(spelled, pa.binary()), pa.array(learned), pa.array(total)], ["hash", "word", "learned", "total"])


def _count_pieces(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = sentencepiece.SentencePieceProcessor(model_proto=model)
        first, later = (np.zeros(cutter.vocab_size(), dtype=np.int64) for _ in range(2))
        for batch in batches:
            cut = cutter.encode([w.decode("utf-8", "replace") for w in batch.column("word").to_pylist()], num_threads=1)
            times = batch.column("learned").to_pylist()
            for ids, n in zip(cut, times):
                if ids:
                    first[ids[0]] += n
                    for i in ids[1:]:
                        later[i] += n
        used = np.flatnonzero(first + later)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(first[used]), pa.array(later[used])], ["piece", "first", "later"])

    return run


class Lattice(NamedTuple):
    """Log probabilities of the pieces that begin a word, of those inside it, and of its end."""

    first: dict[bytes, float]
    later: dict[bytes, float]
    stop: float
    longest: int

    def log_probability(self, word: bytes) -> float:
        """Natural log of the summed probability of all segmentations of a word."""
        sums = [0.0]
        for end in range(1, len(word) + 1):
            terms = []
            for begin in range(max(0, end - self.longest), end):
                score = (self.later if begin else self.first).get(word[begin:end])
                if score is not None:
                    terms.append(sums[begin] + score)
            top = max(terms)
            sums.append(top + math.log(sum([math.exp(t - top) for t in terms])) if len(terms) > 1 else top)
        return sums[-1] + self.stop


def fit_lattice(model: bytes, counts: list[tuple[int, int, int]]) -> Lattice:
    """Weights of a vocabulary's pieces from (piece, times first in a word, times later in one); any byte is a piece."""
    cutter = sentencepiece.SentencePieceProcessor(model_proto=model)
    first, later = dict.fromkeys(_BYTES, 0.01), dict.fromkeys(_BYTES, 0.01)
    words, alone = sum(c[1] for c in counts), 0
    for piece, begins, inside in counts:
        name = cutter.id_to_piece(piece)
        text = bytes([int(name[3:-1], 16)]) if cutter.is_byte(piece) else name.encode()
        own = text.removeprefix(_MARK)
        if not own:
            alone += begins
        else:
            first[own] = first.get(own, 0) + begins
            later[own] = later.get(own, 0) + inside
    inner, whole = sum(later.values()) + words + 1, sum(first.values()) + alone
    # The mark of a word's beginning may stand alone; what follows is then an inner piece.
    starts = {piece: first.get(piece, 0) / whole + alone / whole * later.get(piece, 0) / inner for piece in {*first, *later}}
    logs = lambda weights, total: {piece: math.log(n / total) for piece, n in weights.items() if n}
    return Lattice(logs(starts, 1), logs(later, inner), math.log((words + 1) / inner), max(map(len, later)))


def _spell(lattice):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Lattice(*lattice.value)
        for batch in batches:
            scores = [model.log_probability(w) for w in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("hash"), batch.column("learned"), batch.column("total"), pa.array(scores, pa.float64())], ["hash", "learned", "total", "spelled"])

    return run


def _common(words: DataFrame) -> pa.Table:
    """The most frequent words, COMMON_WORDS at most."""
    level = F.floor(16 * F.log2("total"))
    levels = sorted(((r[0], r[1]) for r in words.groupBy(level).count().collect()), reverse=True)
    least, n = math.inf, 0
    for at, count in levels:
        if (n := n + count) > COMMON_WORDS:
            break
        least = at
    return words.where(level >= float(least) if least < math.inf else F.lit(False)).select("hash", "learned", "spelled").toArrow()


def _score(common, tokens: int, types: int, ends: int, end_share: float):
    """Scores of each text from the common words and its end; the other words are listed."""
    base = lambda c: np.log10((c + 1) / (tokens + types + 1))
    own = lambda spelled: spelled / math.log(10) + math.log10(1 - end_share)
    last = (float(base(ends)), math.log10(end_share))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, row = WordHasher(), TaskContext.get().partitionId() << 40
        keys, learned, spelled = common.value
        tables = [np.append(x, 0.0) for x in (learned > 0, base(learned), own(spelled))]
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                words = hasher(*text_buffer(part.column("text")))
                place = np.searchsorted(keys, words.hashes)
                if len(keys):
                    place[keys[np.minimum(place, len(keys) - 1)] != words.hashes] = len(keys)
                text = np.repeat(np.arange(part.num_rows), np.diff(words.bounds))
                known, lower, upper = (np.bincount(text, weights=t[place], minlength=part.num_rows) for t in tables)
                rare, times, ends_at = [], [], [0]
                for a, b in zip(words.bounds[:-1], words.bounds[1:]):
                    found, n = np.unique(words.hashes[a:b][place[a:b] == len(keys)], return_counts=True)
                    rare.append(found.view(np.int64))
                    times.append(n)
                    ends_at.append(ends_at[-1] + len(found))
                lists = [pa.ListArray.from_arrays(pa.array(ends_at, pa.int32()), pa.array(np.concatenate(x).astype(np.int64))) for x in (rare, times)]
                rows = pa.array(np.arange(row, row + part.num_rows))
                row += part.num_rows
                counts = [pa.array(np.diff(words.bounds) + 1), pa.array(known.astype(np.int64) + (ends > 0))]
                yield pa.RecordBatch.from_arrays(
                    [rows, part.column("doc_id"), part.column("learn"), *counts, pa.array(lower + last[0]), pa.array(upper + last[1]), *lists],
                    ["row", "doc_id", "learn", "n_tokens", "n_known", "base_score", "score", "rare", "times"],
                )

    return run


def score_texts(documents: DataFrame, pieces: bytes) -> DataFrame:
    """log10 probabilities of every row of `documents` (doc_id, text, learn), learning from rows where learn holds.

    Returned are doc_id, learn, n_tokens (words and one end), n_known (tokens that occur
    in the training texts), train_tokens, base_score (single words with one added to each
    count) and score (the lattice's).  Words are compared with A-Z in lower case.  Null
    and empty texts are an end alone; a null learn counts as false.  With nothing to learn
    from, all pieces are about equally likely.  Rows that repeat an id are scored each.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    counted = rows.select("text", "learn").mapInArrow(_count_words, "hash long, word binary, learned long, total long")
    words = stored(counted.groupBy("hash", "word").agg(F.sum("learned").alias("learned"), F.sum("total").alias("total")), "words")
    found = words.where("learned > 0").select("word", "learned").mapInArrow(_count_pieces(pieces), "piece long, first long, later long")
    counts = [tuple(r) for r in found.groupBy("piece").agg(F.sum("first"), F.sum("later")).orderBy("piece").collect()]
    lattice = spark.sparkContext.broadcast(tuple(fit_lattice(pieces, counts)))
    words = stored(words.mapInArrow(_spell(lattice), "hash long, learned long, total long, spelled double"), "spelled")

    ends = rows.where("learn").count()
    totals = words.agg(F.coalesce(F.sum("learned"), F.lit(0)).alias("tokens"), F.count_if(F.col("learned") > 0).alias("types")).first()
    tokens, types = totals["tokens"] + ends, totals["types"] + (ends > 0)
    end_share = (ends + END) / (tokens + 1)

    table = _common(words)
    columns = [table.column(c).to_numpy() for c in ("hash", "learned", "spelled")]
    order = np.argsort(columns[0].view(np.uint64))
    common = spark.sparkContext.broadcast((columns[0].view(np.uint64)[order], columns[1][order], columns[2][order]))
    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = stored(rows.mapInArrow(_score(common, tokens, types, ends, end_share), _SCORED.format(id=kind)), "scored")

    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("row", F.col("w.rare").alias("hash"), F.col("w.times").alias("times"))
    base = F.log10((F.col("learned") + 1) / (tokens + types + 1))
    own = F.col("spelled") / math.log(10) + math.log10(1 - end_share)
    more = rare.join(words, "hash").groupBy("row").agg(
        F.sum(F.when(F.col("learned") > 0, F.col("times")).otherwise(0)).alias("known"), F.sum(F.col("times") * base).alias("lower"), F.sum(F.col("times") * own).alias("upper")
    )
    plus = lambda column, other: (F.col(column) + F.coalesce(other, F.lit(0))).alias(column)
    return scored.join(more, "row", "left").select(
        "doc_id", "learn", "n_tokens", plus("n_known", "known"), F.lit(tokens).cast("long").alias("train_tokens"), plus("base_score", "lower"), plus("score", "upper")
    )
