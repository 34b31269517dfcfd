"""A Merkle manifest of a dataset, stored as parent-linked nodes and climbed by a recursive query.

Rows are leaves.  Within a language they are put in order of their ids, and every eight
neighbours give one node above, until one is left; the tops of the languages go on in the
same way to the root.  Each stored node has the digests below it and the name of its own
parent, so that one recursive query can carry every leaf to the root side by side,
folding the digest of the row as received into the digests recorded beside it.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window, functions as F

from autorisk.llm.tables import broadcast_if_small, stored
from autorisk.operators.stats import position_by_buckets

FANOUT = 8
DIGEST_BYTES = 32
#: Leaves that meet one copy of a node.  Nodes high up are met by all leaves, so they are stored once for every such block.
BLOCK_LEAVES = 4096


def row_digest(*values: Column | str) -> Column:
    """Hex SHA-256 of the values in order, each led by its length in bytes, so that no two rows read alike."""
    def field(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[field(v) for v in values]), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _joined(digests: Column) -> Column:
    """Digest of several digests, given as bytes one after the other, as their hex text."""
    return F.unhex(F.sha2(_hex(digests), 256))


def _place_leaves(rows: DataFrame) -> DataFrame:
    """The leaves with their place in the whole order and the number of their language.

    Ranges of the order are sampled and numbered side by side, so no task orders a
    language that holds most rows.
    """
    order = [F.col(c).asc_nulls_first() for c in ("lang", "doc_id", "leaf", "received")]
    leaves = rows.select("doc_id", "lang", F.unhex("leaf").alias("leaf"), F.unhex("received").alias("received"))
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(leaves.repartitionByRange(ranges, *order).withColumn("range", F.spark_partition_id()), "ranges")
    return stored(position_by_buckets(ranged, F.col("range"), order, "number").drop("range"), "leaves")


def _levels(nodes: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """The nodes above `nodes`, level by level, and the top of each tree.

    nodes: tree, place, siblings (nodes of the tree on this level, `most` at most), digest,
    and the numbers of the first and last leaf below.
    """
    levels, tops = [], []
    while True:
        tops.append(nodes.where("siblings = 1").select("tree", "digest", "first", "last"))
        if most <= 1:
            return levels, reduce(DataFrame.unionByName, tops)
        most = ceil(most / FANOUT)
        open_ = nodes.where("siblings > 1")
        below = F.transform(F.sort_array(F.collect_list(F.struct("place", "digest"))), lambda x: _hex(x["digest"]))
        above = open_.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("at"), "siblings").agg(
            F.unhex(F.array_join(below, "")).alias("below"), F.min("first").alias("first"), F.max("last").alias("last"))
        nodes = stored(above.select(
            "tree", F.lit(len(levels) + 1).alias("level"), F.col("at").alias("place"), F.ceil(F.col("siblings") / FANOUT).alias("siblings"),
            "below", _joined(F.col("below")).alias("digest"), "first", "last"), "level")
        levels.append(nodes)


def _name(tree: Column, level: Column, place: Column) -> Column:
    return F.concat_ws("/", tree.cast("string"), level.cast("string"), place.cast("string"))


def _parent(level: Column) -> Column:
    """Name of the node above one at `place`; the top of a language is a leaf of tree 0."""
    top = F.col("siblings") == 1
    within = _name(F.col("tree"), level + 1, F.floor(F.col("place") / FANOUT))
    return F.when(~top, within).when(F.col("tree") > 0, _name(F.lit(0), F.lit(1), F.floor((F.col("tree") - 1) / FANOUT)))


def _seat() -> Column:
    """Place among the nodes that share the parent."""
    return F.pmod(F.when(F.col("siblings") == 1, F.col("tree") - 1).otherwise(F.col("place")), F.lit(FANOUT)).cast("int")


#: LIMIT ALL: Spark would else end the recursion at a million rows, and every leaf has one for each level.
CLIMB = f"""
WITH RECURSIVE climb AS (
  SELECT number, block, parent, seat, 0 AS level, CAST('' AS BINARY) AS beside, received AS digest FROM {{leaves}}
  UNION ALL
  SELECT number, block, parent, seat, level, concat(before, after) AS beside,
         unhex(sha2(lower(hex(concat(before, digest, after))), 256)) AS digest
  FROM (
    SELECT c.number, c.block, n.parent, n.seat, c.level + 1 AS level, c.digest,
           substring(n.below, 1, {DIGEST_BYTES} * c.seat) AS before,
           substring(n.below, {DIGEST_BYTES} * (c.seat + 1) + 1) AS after
    FROM climb c JOIN {{nodes}} n ON c.parent = n.name AND c.block = n.block))
SELECT number, level, beside, digest FROM climb LIMIT ALL
"""


def _climb(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """number, proof (the digests beside the leaf's path) and folded (what the path gives at the root)."""
    steps = leaves.sparkSession.sql(CLIMB, leaves=leaves, nodes=nodes)
    path = F.transform(F.sort_array(F.collect_list(F.struct("level", "beside"))), lambda x: F.hex(x["beside"]))
    return steps.groupBy("number").agg(F.unhex(F.array_join(path, "")).alias("proof"), F.max_by("digest", "level").alias("folded"))


def audit_rows(rows: DataFrame) -> DataFrame:
    """Proof and verdict for every row of a dataset.

    rows: doc_id, lang, leaf (digest as recorded, see row_digest) and received (digest of
    the row as it is now).  Returns doc_id, leaf, subroot (top of the row's language),
    root, proof (the digests beside the row's path, from the leaf up, as one hex text),
    folded_root (what the received row and the proof give) and verified (whether that is
    the root).  Missing ids and languages come first in the order; rows that repeat an id
    are leaves of their own, in order of their digests.  A single row is its own root, with
    an empty proof.  No rows give no rows.
    """
    leaves = _place_leaves(rows)
    languages = leaves.groupBy("lang").agg(F.min("number").alias("start"), F.count("*").alias("siblings"))
    # One row a language: numbering them takes one small task.
    languages = stored(languages.withColumn("tree", F.row_number().over(Window.orderBy("start"))), "languages")
    of_language = broadcast_if_small(languages.withColumnRenamed("lang", "of_lang"))
    placed = leaves.join(of_language, F.col("lang").eqNullSafe(F.col("of_lang"))).withColumn("place", F.col("number") - F.col("start"))
    ground = placed.select("tree", "place", "siblings", F.col("leaf").alias("digest"), F.col("number").alias("first"), F.col("number").alias("last"))
    trees, most = languages.agg(F.count("*"), F.coalesce(F.max("siblings"), F.lit(0))).first()
    inner, tops = _levels(ground, most)
    tops = stored(tops, "tops")
    upper, root = _levels(tops.select(F.lit(0).alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(trees).alias("siblings"), "digest", "first", "last"), trees)

    block = lambda number: F.floor(F.col(number) / BLOCK_LEAVES)
    linked = [level.select(
        _name(F.col("tree"), F.col("level"), F.col("place")).alias("name"), F.explode(F.sequence(block("first"), block("last"))).alias("block"),
        "below", _parent(F.col("level")).alias("parent"), _seat().alias("seat")) for level in inner + upper]
    climbing = placed.select("number", block("number").alias("block"), _parent(F.lit(0)).alias("parent"), _seat().alias("seat"), "received")
    paths = _climb(climbing, stored(reduce(DataFrame.unionByName, linked), "nodes")) if linked else climbing.select("number", F.lit(b"").alias("proof"), F.col("received").alias("folded"))
    named = tops.select("tree", F.col("digest").alias("subroot"))
    found = paths.join(placed.join(broadcast_if_small(named), "tree"), "number")
    top = root.select("digest").scalar()
    return found.select(
        "doc_id", _hex(F.col("leaf")).alias("leaf"), _hex(F.col("subroot")).alias("subroot"), _hex(top).alias("root"), _hex(F.col("proof")).alias("proof"),
        _hex(F.col("folded")).alias("folded_root"), (F.col("folded") == top).alias("verified"))
