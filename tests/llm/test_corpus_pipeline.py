"""The stages judge every row by its own text, on made-up rows with repeated and missing ids."""

from __future__ import annotations

import pytest

import corpus_pipeline

GOOD = [" ".join(f"{word}{k}" for k in range(30)) for word in ("apple", "birch", "cedar", "daisy")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    # Made-up labels: texts with the word "vile" stand for toxic ones.
    labels = [(k, int(k < 1009), int(k >= 1040)) for k in range(1000, 1080)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, GOOD[3])], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def _kept(spark, stage, folder, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return sorted(((r.doc_id, r.text) for r in stage(spark, docs, folder).collect()), key=str)


def test_a_rejected_row_leaves_others_with_its_id(spark, folder):
    good = [(1, GOOD[0]), (None, GOOD[1]), (None, GOOD[2])]
    trusted = [(k, GOOD[k % 3]) for k in range(1000, 1009)]
    kept = _kept(spark, corpus_pipeline.quality_rules, folder, [*good, *trusted, (1, "too short"), (None, "short")])
    assert kept == sorted([*good, *trusted], key=str)
    assert _kept(spark, corpus_pipeline.decontamination, folder, [*good, (1, GOOD[3]), (None, GOOD[3])]) == sorted(good, key=str)
    labelled = [(k, f"{GOOD[k % 3]} n{k}" + " vile" * (k >= 1040)) for k in range(1000, 1080)]
    kept = _kept(spark, corpus_pipeline.toxicity, folder, [*good, *labelled, (1, f"{GOOD[0]} vile"), (None, f"{GOOD[1]} vile")])
    assert kept == sorted([*good, *labelled[:40]], key=str)


def test_one_row_of_each_group_of_near_copies_stays(spark, folder):
    rows = [(1, GOOD[0]), (1, GOOD[1]), (None, GOOD[2]), (None, GOOD[3]), (None, f"{GOOD[0]} more"), (None, GOOD[3]), (2, f"{GOOD[1]} more"), (3, None), (3, None)]
    assert _kept(spark, corpus_pipeline.near_duplicates, folder, rows) == sorted([*rows[:4], (3, None), (3, None)], key=str)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_extra_columns_and_empty_tables(spark, folder, stage):
    """Columns with the names of inner ones come through unchanged."""
    texts = [*(f"{GOOD[k % 3]} n{k}" + " vile" * (k >= 1040) for k in range(1000, 1080)), GOOD[3], GOOD[3], None, ""]
    rows = [(1000 + k, text, "en", "s", 1, k, "again", k % 2 == 0) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[-4:-2], "doc_id long, text string, lang string, source string, rejected int, row_key int, again string, held_out boolean")
    kept = stage(spark, docs, folder)
    assert kept.columns[:len(docs.columns)] == docs.columns
    assert {*map(tuple, kept.select(docs.columns).collect())} <= {*rows}
    assert stage(spark, docs.limit(0), folder).isEmpty()
