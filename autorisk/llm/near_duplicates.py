"""Exact Jaccard self-join of documents on word shingles.

The join is a sparse product of the document-by-shingle incidence matrix with its
transpose, cut down by bounds that follow from the sets' sizes and never lose a
pair:

1. Documents with equal sets become one class.
2. Each class puts its first shingles in hash order into an index.  Two sets that
   are similar enough must have a known number of these in common, so a class
   with too few shared ones is linked to nothing.  That settles most documents.
3. Among the rest, shingles are ordered from rare to common, and a class enters
   only the few columns of which a partner must have one.  Classes that meet in a
   column, directly or through others, form a group.
4. Groups are cut into blocks of bounded size; each pair of blocks is multiplied
   in one task, which returns a spanning forest of its links, not the pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from autorisk.llm.components import connected_components
from autorisk.llm.tables import broadcast_if_small, stored
from autorisk.llm.wordhash import SHINGLE_WORDS, WordHasher, shingle_sets

BLOCK_SHINGLES = 1 << 19
BLOCK_CLASSES = 1024
HOT_SAMPLE = 20_000
HOT_COUNT = 10
PRODUCT_CELLS = 1 << 23

_SKETCH = "row long, row_key long, doc_id {id}, n long, class binary, heads array<long>"
_SETS = "class binary, n long, shingles array<long>"


def _least_overlap(n: int, percent: int) -> int:
    """Shingles that a set of n shares with any partner, at least."""
    return (percent * n + 99) // 100


def _class_of(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)])
    values = np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))


def _sketches(percent: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, row = WordHasher(), TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = pa.array(np.arange(row, row + part.num_rows))
                row += part.num_rows
                sets = shingle_sets(part.column("text"), hasher, width)
                need = [_least_overlap(len(s), percent) for s in sets]
                heads = [s[: len(s) - k + len(s) // 10 + 1] for s, k in zip(sets, need)]
                yield pa.RecordBatch.from_arrays(
                    [rows, part.column("row_key"), part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([_class_of(s) for s in sets], pa.binary()), _lists(heads)],
                    ["row", "row_key", "doc_id", "n", "class", "heads"],
                )

    return run


def _whole_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                sets = shingle_sets(batch.slice(at, 1000).column("text"), hasher, width)
                yield pa.RecordBatch.from_arrays([pa.array([_class_of(s) for s in sets], pa.binary()), pa.array([len(s) for s in sets], pa.int64()), _lists(sets)], ["class", "n", "shingles"])

    return run


def _classes(sketches: DataFrame, percent: int) -> DataFrame:
    """(mark, copies, first, row_key, needed): each class with its first row and the indexed shingles it must share."""
    needed = F.floor(F.floor((percent * F.col("n") + 99) / 100) / 10) + 1
    marked = sketches.where("n > 0").groupBy(F.xxhash64("class").alias("mark"))
    return marked.agg(F.count("*").alias("copies"), F.min("row").alias("first"), F.min("row_key").alias("row_key"), F.min(needed).alias("needed"))


def _index(sketches: DataFrame, classes: DataFrame) -> DataFrame:
    """(mark, heads), one row for each class: copies of a text would only repeat its shingles."""
    copied = broadcast_if_small(classes.where("copies > 1").select("mark", "first"))
    rows = sketches.where("n > 0").select("row", F.xxhash64("class").alias("mark"), "heads")
    return rows.join(copied, "mark", "left").where("first is null or row = first").select("mark", "heads")


def _possible(sketches: DataFrame, percent: int) -> DataFrame:
    """row_key of one document of each class that shares enough indexed shingles with other classes."""
    classes = stored(_classes(sketches, percent), "marks")
    index = _index(sketches, classes)
    every = F.greatest(F.lit(1), F.ceil(F.lit(classes.count() / HOT_SAMPLE))).cast("long")
    # Shingles that are common in a sample of bounded size are shared for certain; spreading
    # them over the tasks keeps any one task from getting a third of all classes.
    common = (
        index.where(F.pmod("mark", every) == 0).select("mark", F.explode("heads").alias("shingle")).distinct()
        .groupBy("shingle").count().where(F.col("count") >= HOT_COUNT).select("shingle", F.lit(True).alias("common"))
    )
    entries = index.select("mark", F.explode("heads").alias("shingle")).join(F.broadcast(common), "shingle", "left")
    column = Window.partitionBy("shingle", F.when(F.col("common"), F.pmod("mark", F.lit(997))))
    shared = (
        entries.withColumn("shared", F.col("common").isNotNull() | (F.min("mark").over(column) < F.max("mark").over(column)))
        .where("shared").groupBy("mark").count()
    )
    return shared.join(classes, "mark").where("count >= needed").select("row_key")


def _groups(sets: DataFrame, percent: int) -> DataFrame:
    """(class, part): classes that may be linked, by the group that holds all their possible partners."""
    entries = sets.select("class", "n", F.explode("shingles").alias("shingle"))
    often = entries.groupBy("shingle").agg(F.count("*").alias("often")).where("often > 1")
    rows = entries.join(often, "shingle").groupBy("class").agg(F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("often", "shingle"))).alias("shared"))
    need = F.floor((percent * F.col("n") + 99) / 100).cast("int")
    columns = rows.where(F.size("shared") >= need).select("class", F.explode(F.slice("shared", 1, F.size("shared") - need + 1)).alias("at")).select("class", "at.shingle")
    columns = stored(columns, "columns")
    first = columns.groupBy("shingle").agg(F.min("class").alias("first"))
    return connected_components(columns.join(first, "shingle").select("class", "first")).toDF("class", "part")


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Common shingles of each left and each right set: the product of two blocks of the incidence matrix."""
    every, column = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    row = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in [*left, *right]])
    mine = row < len(left)
    both = np.intersect1d(column[mine], column[~mine], assume_unique=False)
    place = np.full(len(every), -1)
    place[both] = np.arange(len(both))
    at = place[column]
    row, at = row[at >= 0], at[at >= 0]
    order = np.argsort(at, kind="stable")
    row, at = row[order], at[order]
    out = np.zeros((len(left), len(right)), dtype=np.float32)
    step = max(1, PRODUCT_CELLS // (len(left) + len(right)))
    for begin in range(0, len(both), step):
        a, b = np.searchsorted(at, (begin, begin + step))
        block = np.zeros((len(left) + len(right), min(step, len(both) - begin)), dtype=np.float32)
        block[row[a:b], at[a:b] - begin] = 1
        out += block[: len(left)] @ block[len(left) :].T
    return out


def _forest(linked: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Edges that connect what the links between left and right connect: (side, place) to (side, place)."""
    edges = []
    free_left, free_right = linked.any(axis=1), np.ones(linked.shape[1], dtype=bool)
    for root in np.flatnonzero(free_left).tolist():
        if not free_left[root]:
            continue
        free_left[root] = False
        front = np.array([root])
        while len(front):
            right = np.flatnonzero(linked[front].any(axis=0) & free_right)
            free_right[right] = False
            front = np.flatnonzero(linked[:, right].any(axis=1) & free_left)
            free_left[front] = False
            edges += [(0, root, 1, k) for k in right.tolist()] + [(0, root, 0, k) for k in front.tolist()]
    return edges


def _link_blocks(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, part in rows.groupby("part", sort=False):
            sets = [np.asarray(s).view(np.uint64) if len(s) else np.zeros(0, np.uint64) for s in part["shingles"]]
            names, side = part["class"].to_list(), part["side"].to_numpy()
            left, right = np.flatnonzero(side <= 0), np.flatnonzero(side != 0)
            if not len(left) or not len(right):
                continue
            common = _overlaps([sets[i] for i in left], [sets[i] for i in right])
            sizes = np.array([len(s) for s in sets])
            union = sizes[left][:, None] + sizes[right][None, :] - common
            at = (left, right)
            out += [(names[at[s][i]], names[at[t][j]]) for s, i, t, j in _forest(100 * common >= percent * union)]
        return pd.DataFrame([e for e in out if e[0] != e[1]], columns=["a", "b"])

    return run


def _links(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links between classes, as many as connect what is connected."""
    members = sets.select("class", "n").join(groups, "class")
    sizes = members.groupBy("part").agg(F.greatest(F.ceil(F.sum("n") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_CLASSES)).cast("int").alias("blocks"))
    # side -1: the block meets itself; 0 and 1: the two blocks of a pair.
    own = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    bins = max(1, int(members.agg(F.sum("n")).first()[0] or 0) // BLOCK_SHINGLES * 4)
    placed = (
        groups.join(sizes, "part").withColumn("own", own).withColumn("other", other)
        .withColumn("side", F.when(F.col("own") == F.col("other"), -1).when(F.col("own") < F.col("other"), 0).otherwise(1))
        .withColumn("cell", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("part"), F.lit(bins))).otherwise(F.xxhash64("part", F.least("own", "other"), F.greatest("own", "other"))))
        .select("class", "part", "side", "cell")
    )
    return sets.select("class", "shingles").join(placed, "class").groupBy("cell").applyInPandas(_link_blocks(percent), "a binary, b binary")


def similar_documents(documents: DataFrame, percent: int = 80, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `documents` (doc_id, text).

    Two documents are linked when their sets of `width`-word shingles have a Jaccard
    similarity of `percent` or more.  component_id is the smallest doc_id that can be
    reached over links.  A shorter text is one shingle; a null or wordless text has
    none, is linked with nothing and has its own id.  Rows that repeat an id are
    documents of their own; a component in which every id is null has a null id.
    Other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
    sketches = stored(rows.mapInArrow(_sketches(percent, width), _SKETCH.format(id=kind)), "sketches")
    possible = broadcast_if_small(stored(_possible(sketches, percent), "possible"))
    sets = stored(rows.join(possible, "row_key", "left_semi").select("text").mapInArrow(_whole_sets(width), _SETS), "sets")
    linked = connected_components(_links(sets, stored(_groups(sets, percent), "groups"), percent))

    classes = sketches.where("n > 0").groupBy("class").agg(F.min("doc_id").alias("least"))
    classes = classes.join(linked.toDF("class", "root"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    classes = stored(classes, "classes")
    named = classes.join(classes.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("class", "component_id")
    return sketches.select("doc_id", "n", "class").join(named, "class", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
