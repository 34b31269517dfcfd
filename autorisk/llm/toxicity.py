"""Toxicity scores by weak supervision.

Words and word beginnings that stand out in labelled toxic texts make up lexicons and
patterns; each group of them is a voter.  A generative label model estimates from the
votes on all documents how often each voter is right and which voters repeat each
other, and gives every combination of votes a probability of being toxic.  A linear
classifier learns these probabilities from the single words and patterns.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from autorisk.llm.logistic import sigmoid
from autorisk.llm.tables import key_columns, stored

#: Labelled texts from which the voters are made.
MOST_LABELLED = 20_000
BEGINNINGS = (4, 5, 6)
#: Penalty on squared coefficients, against the summed loss of all documents.
RIDGE = 0.1
#: A beginning that a text has at least so often is a clue of its own.
OFTEN = 3
#: Words, each length of beginnings and of frequent ones vote apart; so do clues that some clean text has.
VOTERS = 2 * (1 + 2 * len(BEGINNINGS))

#: Lower-case letters and bytes of other scripts stay; all else separates words.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def plain(text: str | None) -> str:
    """Words in lower case, each between spaces; one character per UTF-8 byte."""
    return (b" " + (text or "").lower().encode("utf-8", "replace").translate(_LETTERS) + b" ").decode("latin-1")


def clues_in(text: str) -> set[str]:
    """Clues of a plain text: ` word `, ` beginning` and, where it occurs OFTEN, ` beginning+`."""
    words = Counter(text.split())
    beginnings: Counter[str] = Counter()
    for word, n in words.items():
        for length in BEGINNINGS:
            if len(word) > length:
                beginnings[f" {word[:length]}"] += n
    return {f" {w} " for w in words} | {*beginnings} | {f"{b}+" for b, n in beginnings.items() if n >= OFTEN}


def _count_clues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part, counts = batch.slice(at, 500), (Counter(), Counter())
            for text, toxic in zip(part.column("text"), part.column("toxic").to_pylist()):
                counts[bool(toxic)].update(clues_in(plain(text.as_py())))
            found = list({*counts[0], *counts[1]})
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), *(pa.array([c[f] for f in found], pa.int64()) for c in counts)], ["clue", "clean", "toxic"])


def _clues(labelled: DataFrame) -> dict[str, bool]:
    """Words and beginnings that occur in toxic texts too often for chance, and whether any clean text has them.

    They come from MOST_LABELLED texts at most, so the driver can hold them.
    """
    sizes = dict(labelled.groupBy(F.col("toxic").cast("boolean")).count().collect())
    if not sizes.get(True) or not sizes.get(False):
        return {}
    rate = sizes[True] / (sizes[True] + sizes[False])
    counts = labelled.mapInArrow(_count_clues, "clue string, clean long, toxic long").groupBy("clue").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counts = stored(counts, "clues")
    n, share = F.col("clean") + F.col("toxic"), F.col("toxic") / (F.col("clean") + F.col("toxic"))
    other = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - rate))).otherwise(0.0)
    surprise = n * (share * F.log(share / rate) + other)
    # As many clues are tried as there are rows; the surprise must outweigh that.
    clear = counts.where((F.col("toxic") > 0) & (share > max(0.9, rate))).withColumn("surprise", F.round(surprise, 6)).where(F.col("surprise") > math.log(counts.count()) + 5)
    return {r["clue"]: r["clean"] > 0 for r in clear.orderBy(F.desc("surprise"), "clue").collect()}


def _find(clues: dict[str, bool]):
    """For mapInArrow: replaces the text by the numbers of its clues and the votes they cast, a bit for each voter."""
    voters = [_voter(*clue) for clue in clues.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = {clue: k for k, clue in enumerate(clues)}
        automaton = ahocorasick.Automaton()
        for clue in clues:
            text = clue.removesuffix("+")
            automaton.add_word(text, (places.get(text), places.get(f"{text}+")))
        if clues:
            automaton.make_automaton()

        def hits(text: str) -> list[int]:
            found: Counter[tuple] = Counter()
            for end, (once, often) in automaton.iter(text):
                # A beginning is only one where the word goes on.
                if text[end] == " " or text[end + 1] != " ":
                    found[once, often] += 1
            return sorted({k for (once, often), n in found.items() for k in (once, often if n >= OFTEN else None) if k is not None})

        for batch in batches:
            found = [hits(plain(t.as_py())) if clues else [] for t in batch.column("text")]
            kept = [c for c in batch.schema.names if c != "text"]
            votes = [sum(1 << v for v in {voters[k] for k in ks}) for ks in found]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(found, pa.list_(pa.int64())), pa.array(votes, pa.int32())], [*kept, "clues", "votes"])

    return run


def _voter(clue: str, doubtful: bool) -> int:
    often = clue.endswith("+")
    kind = 0 if clue.endswith(" ") else 1 + 2 * BEGINNINGS.index(len(clue) - 1 - often) + often
    return 2 * kind + doubtful


def label_model(votes: np.ndarray, counts: np.ndarray, known: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of being toxic for each combination of votes.

    votes has a row of 0 and 1 for each combination; counts says how many unlabelled
    documents have it, and known how many that are labelled clean and toxic.
    Expectation-maximisation finds how often each voter speaks up on toxic and on clean
    documents; the labelled ones keep the two classes what they are.  Voters that agree
    beyond what the label explains are correlated, and each one's evidence is divided by
    the number of voters it amounts to.  A voter that is silent while others speak says
    nothing; that all are silent counts as one vote of its own.
    """
    silent = ~votes.any(axis=1)
    ballots = np.column_stack([votes, silent])
    share = (known[:, 1].sum() + 1) / (known.sum() + 2)
    toxic = np.where(silent, 0.01, 0.9)
    for _ in range(rounds):
        masses = [(1 - toxic) * counts + known[:, 0], toxic * counts + known[:, 1]]
        rates = [(mass @ ballots + 0.01) / (mass.sum() + 1) for mass in masses]
        together = np.zeros((votes.shape[1],) * 2)
        for mass, rate in zip(masses, rates):
            apart = votes - rate[:-1]
            spread = np.sqrt(rate[:-1] * (1 - rate[:-1]) + 1e-9)
            together += (apart * mass[:, None]).T @ apart / np.outer(spread, spread) / sum(m.sum() for m in masses)
        np.fill_diagonal(together, 0)
        weight = np.append(1 / (1 + np.clip(together, 0, 1).sum(axis=0)), 1)
        after = sigmoid(math.log(share / (1 - share)) + ballots @ (weight * np.log(rates[1] / rates[0])))
        if np.abs(after - toxic).max() < 1e-6:
            break
        toxic = after
    return toxic


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score) for every row of `documents` (doc_id, text, held_out).

    `labels` (doc_id, toxic) are used only for documents that are not held out, and of
    these at most MOST_LABELLED, the first by hash.  The classifier learns from all documents
    that are not held out, labelled by the label model; all documents are scored.  The score, from 0 to 1, depends on
    the text alone.  Null and empty texts have no clues and get the lowest score; a
    null held_out counts as held out.  Rows that repeat an id are scored each by its own
    text; a column row_key is kept.  Without labels of both kinds, every document has
    score 0.
    """
    ids = ["doc_id", *key_columns(documents)]
    rows = documents.select(*ids, "text", F.coalesce("held_out", F.lit(True)).alias("held_out"))
    chosen = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    open_rows = rows.where("not held_out").select("doc_id")
    chosen = stored(chosen.join(open_rows, "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED), "labelled")
    labelled = stored(rows.join(F.broadcast(chosen), "doc_id").where("text is not null").select("text", "toxic").distinct(), "labelled_texts")
    clues = _clues(labelled)
    kinds = ", ".join(f"{c} {documents.schema[c].dataType.simpleString()}" for c in ids)
    found = stored(rows.mapInArrow(_find(clues), f"{kinds}, held_out boolean, clues array<long>, votes int"), "found")
    if not clues:
        return found.select(*ids, "held_out", F.lit(0.0).alias("score"))

    # Three rows for each of 2^VOTERS combinations at most.
    tally = found.join(F.broadcast(chosen), "doc_id", "left").groupBy("votes", F.col("toxic").cast("int").alias("label")).count().collect()
    combinations = sorted({r["votes"] for r in tally})
    counts = np.zeros((len(combinations), 3))
    for r in tally:
        counts[combinations.index(r["votes"]), 2 if r["label"] is None else int(r["label"] > 0)] += r["count"]
    votes = np.array([[c >> k & 1 for k in range(VOTERS)] for c in combinations], dtype=float)
    chance = dict(zip(combinations, label_model(votes, counts[:, 2], counts[:, :2])))

    # Documents with the same clues are one training row; its two labels weigh what the label model gives them.
    spark = documents.sparkSession
    chances = spark.createDataFrame([(c, float(p)) for c, p in chance.items()], "votes int, chance double")
    alike = found.where("not held_out").groupBy("clues", "votes").count().join(F.broadcast(chances), "votes")
    label = F.explode(F.array(*[F.struct(F.lit(y).alias("label"), (F.col("count") * p).alias("weight"))
                                for y, p in ((1.0, F.col("chance")), (0.0, 1 - F.col("chance")))])).alias("l")
    known = CountVectorizerModel.from_vocabulary([str(k) for k in range(len(clues))], "names", "features")
    names = F.col("clues").cast("array<string>")
    training = known.transform(stored(alike.select(names.alias("names"), label).select("names", "l.*"), "training"))
    total = training.agg(F.sum("weight")).first()[0]
    model = LogisticRegression(weightCol="weight", regParam=RIDGE / total, standardization=False, maxIter=200, tol=1e-9).fit(training)
    scored = model.transform(known.transform(found.withColumn("names", names)))
    return scored.select(*ids, "held_out", F.round(vector_to_array("probability")[1], 9).alias("score"))
