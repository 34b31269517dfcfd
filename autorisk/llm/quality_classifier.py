"""Document quality by co-training on two views.

One classifier sees the words of the text, the other only the
document's metadata: language, source, length and line layout.  In each round, each
labels the unlabelled documents it is surest about for the other one.  Calibrated on
labelled documents that neither has learnt from, both views together score every
document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from autorisk.llm.logistic import fit_logistic, log_odds, sigmoid
from autorisk.llm.tables import stored
from autorisk.llm.wordhash import WordHasher, mix, text_buffer

#: Documents that training may use: labelled ones, and unlabelled ones to exchange.
MOST_LABELLED = 12_000
MOST_UNLABELLED = 12_000
ROUNDS = 3
#: Share of the unlabelled documents that a view labels in a round.
SURE = 0.1
BUCKETS = 1024
NAMES = 32
LEAST_SCORE = 0.5


def _text_view(part: pa.RecordBatch, hasher: WordHasher) -> np.ndarray:
    """Square roots of the shares of hashed words."""
    raw, offsets = text_buffer(part.column("text"))
    words = hasher(raw, offsets)
    text = np.repeat(np.arange(part.num_rows), np.diff(words.bounds))
    counts = np.bincount(text * BUCKETS + (mix(words.hashes) % np.uint64(BUCKETS)).astype(np.int64), minlength=part.num_rows * BUCKETS).reshape(-1, BUCKETS)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _meta_view(part: pa.RecordBatch) -> np.ndarray:
    """Hashed language and source, and the logs of length and line lengths."""
    out = np.zeros((part.num_rows, NAMES + 3))
    for column in ("lang", "source"):
        for row, name in enumerate(part.column(column).to_pylist()):
            out[row, crc32(f"{column}={name}".encode()) % NAMES] += 1
    size, lines = (np.asarray(part.column(c).to_numpy(zero_copy_only=False), dtype=float) for c in ("size", "lines"))
    out[:, NAMES:] = np.log1p(np.column_stack([size, lines, size / (lines + 1)])) / 5
    return out


class Views(NamedTuple):
    """Coefficients of the text view, the metadata view and the combination of their log odds."""

    text: np.ndarray
    meta: np.ndarray
    both: np.ndarray


def co_train(text: np.ndarray, meta: np.ndarray, label: np.ndarray) -> Views:
    """Fit both views on rows with a label of 0 or 1, exchanging labels for those with -1."""
    views = (text, meta)
    known = np.flatnonzero(label >= 0)
    check, learn = known[::4], np.setdiff1d(known, known[::4])
    open_rows = np.flatnonzero(label < 0)
    targets = [dict(zip(learn.tolist(), label[learn].tolist())) for _ in views]

    def fit(k: int) -> np.ndarray:
        rows = np.fromiter(targets[k], dtype=np.int64)
        return fit_logistic(views[k][rows], np.fromiter(targets[k].values(), dtype=float))

    share = label[learn].mean()
    for _ in range(ROUNDS):
        betas = [fit(k) for k in (0, 1)]
        for k in (0, 1):
            free = np.array([r for r in open_rows.tolist() if r not in targets[1 - k]], dtype=np.int64)
            odds = log_odds(views[k][free], betas[k])
            order = np.argsort(odds, kind="stable")
            take = int(SURE * len(open_rows))
            low, high = order[: round(take * (1 - share))], order[len(order) - round(take * share) :]
            # A view passes on only what it is sure of.
            targets[1 - k].update({int(free[i]): 0 for i in low if sigmoid(odds[i]) < 0.05})
            targets[1 - k].update({int(free[i]): 1 for i in high if sigmoid(odds[i]) > 0.95})
    text_beta, meta_beta = fit(0), fit(1)
    odds = np.column_stack([log_odds(text[check], text_beta), log_odds(meta[check], meta_beta)])
    return Views(text_beta, meta_beta, fit_logistic(odds, label[check].astype(float), ridge=0.1))


def _rows(documents: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", text.alias("text"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")), F.length(text).alias("size"), (F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1).alias("lines"))


def _sample_views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        views = np.column_stack([_text_view(batch, hasher), _meta_view(batch)]).astype(np.float32)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(list(views), pa.list_(pa.float32()))], ["doc_id", "label", "views"])


def classify_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality scores of every row of `documents` (doc_id, text, lang, source).

    `labels` (doc_id, quality of 0 or 1) name good and bad documents; training uses the
    first MOST_LABELLED of them by hash and about MOST_UNLABELLED other documents.
    Returned are doc_id, text_score and meta_score (each view's probability of good
    quality), score (both combined) and kept, true from LEAST_SCORE on.  Null texts count
    as empty, null names as a name of their own; repeated rows are scored each.  Without
    labels of both kinds every score is 1 and every document is kept.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = _rows(documents)
    known = stored(labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").cast("long").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED), "labelled")
    every = max(1, rows.count() // MOST_UNLABELLED)
    sample = rows.join(F.broadcast(known), "doc_id", "left").where(F.col("label").isNotNull() | (F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)).withColumn("label", F.coalesce("label", F.lit(-1)))
    table = sample.mapInArrow(_sample_views, f"doc_id {kind}, label long, views array<float>").orderBy("doc_id").toArrow()
    label = table.column("label").to_numpy()
    if not (label == 0).any() or not (label == 1).any():
        one = F.lit(1.0)
        return documents.select("doc_id", one.alias("text_score"), one.alias("meta_score"), one.alias("score"), F.lit(True).alias("kept"))
    views = np.array(table.column("views").combine_chunks().flatten()).reshape(len(label), -1).astype(float)
    model = co_train(views[:, :BUCKETS], views[:, BUCKETS:], label)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                odds = np.column_stack([log_odds(_text_view(part, hasher), model.text), log_odds(_meta_view(part), model.meta)])
                both = sigmoid(log_odds(odds, model.both))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, (sigmoid(odds[:, 0]), sigmoid(odds[:, 1]), both, both >= LEAST_SCORE))], ["doc_id", "text_score", "meta_score", "score", "kept"])

    return rows.mapInArrow(score, f"doc_id {kind}, text_score double, meta_score double, score double, kept boolean")
