"""Exact token counts of a corpus for every context limit, from one length histogram."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window, functions as F

#: How the byte-level vocabulary's texts are cut before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """A vocabulary file: one base64 token and its rank a line.

    Without a path, the file RANKS_FILE in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_lengths(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_tokens) for every row of `documents` (doc_id, text); null and empty texts have 0."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={})
        for batch in batches:
            lengths = [len(encoding.encode_ordinary(t.as_py() or "")) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64())], ["doc_id", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(count, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_tokens long")


def length_totals(lengths: DataFrame) -> DataFrame:
    """The length histogram with totals for every context limit, from rows with n_tokens.

    One row for each length that occurs: n_docs of that length; docs_over and tokens_over,
    the documents longer than it and their tokens; share_within, the share of documents
    that are not longer, which gives every quantile; and truncated_tokens, what is left
    if each document is cut to this length.  For a limit between two lengths take the row
    of the next lower one and add docs_over for each further token.  The rows are as many
    as there are different lengths, so one sort of them is bounded by the longest text,
    not by the number of documents.
    """
    histogram = lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    after = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    over = lambda column: F.coalesce(F.sum(column).over(after), F.lit(0)).cast("long")
    rows = histogram.withColumn("tokens", F.col("n_tokens") * F.col("n_docs"))
    rows = rows.withColumn("docs_over", over("n_docs")).withColumn("tokens_over", over("tokens"))
    return rows.select(
        "n_tokens", "n_docs", "docs_over", "tokens_over",
        (1 - F.col("docs_over") / F.sum("n_docs").over(every)).alias("share_within"),
        (F.sum("tokens").over(every) - F.col("tokens_over") + F.col("n_tokens") * F.col("docs_over")).cast("long").alias("truncated_tokens"),
    )
