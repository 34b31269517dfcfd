"""Round trips and merges: CSV export, raw TSV scan, versioned upserts, quarantine and stream restarts."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from autorisk.operators import prep
from autorisk.plans import prepare, reports, scoring
from autorisk.sources import store
from autorisk.sources.raw import RAW_COLUMNS, parse_complaint_dump, scan_raw_tsv, stored_schema
from autorisk.sources.tables import table_state


def test_csv_round_trip_keeps_tricky_text(spark):
    rows = [(1, "comma, inside", "say \"hi\"", 1.5), (2, "tab\there", "line\nbreak", None),
            (3, "", None, 2.0 / 3.0), (4, "ñandú ü 漢字", "trailing \\ backslash", -0.0)]
    df = spark.createDataFrame(rows, "id long, a string, b string, x double")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    store.write_csv(df, path)
    store.write_csv(df, path)
    back = store.read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_raw_tsv_pads_short_lines_and_drops_long_ones(spark):
    folder = tempfile.mkdtemp(prefix="tsv-")
    line = ["1", "2"] + ["x"] * 47
    with open(os.path.join(folder, "flat.txt"), "w", encoding="utf-8") as fh:
        fh.write("\t".join(line) + "\n")
        fh.write("\t".join(line[:48]) + "\n")
        fh.write("\t".join(line + ["extra"]) + "\n")
    got = scan_raw_tsv(spark, folder).collect()
    assert len(got) == 2 and got[1][RAW_COLUMNS[-1]] is None and got[0][RAW_COLUMNS[-1]] == "x"


def _raw_rows(spark, rows):
    base = {c: None for c in RAW_COLUMNS}
    full = []
    for r in rows:
        d = dict(base)
        d.update(r)
        full.append(tuple(d[c] for c in RAW_COLUMNS) + (d.get("load_file"), d.get("loaded_at")))
    return spark.createDataFrame(full, stored_schema())


T0 = datetime.datetime(2024, 1, 1)


def _delivery(spark, tag, rows):
    return _raw_rows(spark, [dict(r, load_file=tag) for r in rows])


def test_latest_versions_ignore_merge_order_and_repeats(spark):
    jan = _delivery(spark, "jan", [
        {"CMPLID": 1, "ODINO": 1, "LDATE": "20240105", "MAKETXT": "OLD", "loaded_at": T0},
        {"CMPLID": 2, "ODINO": 2, "LDATE": "20240106", "MAKETXT": "KEEP", "loaded_at": T0}])
    feb = _delivery(spark, "feb", [
        {"CMPLID": 1, "ODINO": 1, "LDATE": "20240201", "MAKETXT": "NEW", "loaded_at": T0.replace(month=2)},
        {"CMPLID": 2, "ODINO": 2, "LDATE": "bad", "MAKETXT": "INVALID DATE LOSES", "loaded_at": T0.replace(month=3)}])
    a = prep.latest_versions(jan.unionByName(feb))
    b = prep.latest_versions(prep.latest_versions(feb).unionByName(jan).unionByName(feb))
    want = {1: "NEW", 2: "KEEP"}
    assert {r.CMPLID: r.MAKETXT for r in a.collect()} == want
    assert sorted(a.collect()) == sorted(b.collect())


def test_only_complaints_with_several_versions_are_put_in_order(spark, monkeypatch):
    """Made-up rows: one id has a single version, one has copies, one ties with itself, and one is missing."""
    row = lambda cmplid, make, date="20240105": {"CMPLID": cmplid, "ODINO": 1, "LDATE": date, "MAKETXT": make, "loaded_at": T0}
    rows = _delivery(spark, "jan", [row(1, "ONE"), row(2, "COPY"), row(2, "COPY"), row(3, "A"), row(3, "B"), row(3, "OLD", "20240104"),
                                    row(None, "X"), row(None, "Y")])
    want, moved, latest = prep.latest_versions(rows).collect(), [], prep.latest_versions
    monkeypatch.setattr(prep, "latest_versions", lambda rows: moved.append(rows.count()) or latest(rows))
    key = lambda row: (row.CMPLID or 0, row.MAKETXT)
    assert sorted(prep.latest_stored_versions(rows).collect(), key=key) == sorted(want, key=key) and moved == [7]


def test_quarantine_reasons(spark):
    raw = _raw_rows(spark, [
        {"CMPLID": 1, "MAKETXT": "nan", "MODELTXT": "X", "YEARTXT": "2015", "COMPDESC": "UNKNOWN:X"},
        {"CMPLID": 2, "MAKETXT": "A", "MODELTXT": None, "YEARTXT": "abc", "INJURED": "11", "COMPDESC": "unknown"},
        {"CMPLID": 3, "MAKETXT": "A", "MODELTXT": "B", "YEARTXT": "2015", "DEATHS": "-1", "COMPDESC": "ENGINE"},
        {"CMPLID": 4, "MAKETXT": "A", "MODELTXT": "B", "YEARTXT": "2015", "COMPDESC": "ENGINE"}])
    good, bad = prep.split_quarantine(prep.with_quarantine_reasons(parse_complaint_dump(raw)))
    reasons = {r.CMPLID: r.reasons for r in bad.collect()}
    assert reasons == {1: ["missing_make"], 2: ["missing_model", "missing_year", "bad_casualties", "unknown_component"],
                       3: ["bad_casualties"]}
    assert [r.CMPLID for r in good.collect()] == [4]


def test_versioned_table_reads_newest_complete_version(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="versions-"), "t")
    assert store.read_current(spark, root) is None
    store.write_version(spark.range(3), root)
    store.write_version(spark.range(5), root)
    os.makedirs(os.path.join(root, "v-999999999999999-unfinished"))
    assert store.read_current(spark, root).count() == 5


@pytest.fixture()
def own_tables(spark, sf0001):
    """A folder of tables that the test may change; complaint_extract has a folder for each language."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in ("complaint_extract", "component_families", "lang_samples"):
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        rows.write.parquet(f"{folder}/{name}.parquet", partitionBy="LANG" if name == "complaint_extract" else None)
    return folder


def test_scores_follow_a_change_in_any_partition(spark, own_tables):
    count = lambda: scoring.vehicle_scores(spark, own_tables).agg(F.sum("total_complaints")).first()[0]
    table = f"{own_tables}/complaint_extract.parquet"
    before = count()
    assert before == scoring.clean_complaints(spark, own_tables).count()
    spark.read.parquet(f"{table}/LANG=es").write.mode("append").parquet(f"{table}/LANG=en")
    assert count() == scoring.clean_complaints(spark, own_tables).count() > before
    state = table_state(spark, own_tables, ["complaint_extract"])
    for name in os.listdir(f"{table}/LANG=es"):
        if name.endswith(".parquet"):
            os.remove(f"{table}/LANG=es/{name}")
    assert table_state(spark, own_tables, ["complaint_extract"]) != state
    assert count() == scoring.clean_complaints(spark, own_tables).count()


def test_reports_read_the_published_ranking_of_the_present_input(spark, own_tables):
    ranking = reports.brand_ranking(spark, own_tables)
    marked = ranking.withColumn("brand_label", F.lit("published"))
    store.write_version(marked, scoring.published_root(spark, own_tables, "brand_ranking"))
    assert {r.brand_label for r in reports.best_brands(spark, own_tables).collect()} == {"published"}
    table = f"{own_tables}/complaint_extract.parquet/LANG=en"
    spark.read.parquet(table).limit(1).write.mode("append").parquet(table)
    assert "published" not in {r.brand_label for r in reports.best_brands(spark, own_tables).collect()}


def test_new_deliveries_are_merged_into_the_stored_table(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="deliveries-")
    table = f"{folder}/complaint_dump.parquet"
    jan = _delivery(spark, "jan", [{"CMPLID": 1, "ODINO": 1, "LDATE": "20240105", "MAKETXT": "OLD", "loaded_at": T0}])
    feb = _delivery(spark, "feb", [{"CMPLID": 1, "ODINO": 1, "LDATE": "20240205", "MAKETXT": "NEW", "loaded_at": T0.replace(month=2)},
                                   {"CMPLID": 2, "ODINO": 2, "LDATE": "20240206", "MAKETXT": "B", "loaded_at": T0.replace(month=2)}])
    merged = []
    latest = prep.latest_versions
    monkeypatch.setattr(prep, "latest_versions", lambda rows: merged.append(rows.count()) or latest(rows))
    makes = lambda: {r.CMPLID: r.MAKETXT for r in prepare.upsert_complaint_versions(spark, folder).collect()}
    jan.union(jan).coalesce(1).write.parquet(table)
    assert makes() == makes() == {1: "OLD"}
    feb.coalesce(1).write.mode("append").parquet(table)
    assert makes() == {1: "NEW", 2: "B"}
    # The second merge read the stored row and the two new ones; without new files nothing was merged.
    assert merged == [2, 3]
    feb.where("CMPLID = 2").write.mode("overwrite").parquet(table)
    assert makes() == {2: "B"}


def test_prepared_csv_is_scored_as_the_table(spark, sf001):
    extract, families = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("complaint_extract", "component_families"))
    path = os.path.join(tempfile.mkdtemp(prefix="prepared-"), "csv")
    order = sorted(extract.columns, reverse=True)
    store.write_csv(extract.select(*[F.col(c).alias(f"{c}_ " if c == "LANG" else f" {c} ") for c in order]), path)
    got = scoring.score_prepared_csv(spark, path, families)
    want = scoring.vehicle_scores(spark, sf001)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_prepared_csv_nulls_and_numbers(spark):
    """Made-up fields: tokens count as missing only as they stand, and only numbers are read as such."""
    folder = tempfile.mkdtemp(prefix="fields-")
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write(' MAKETXT,YEARTXT ,MILES,CDESCR\nNA,2015.0,1.5E3,"a, ""b""\nc"\n"None",x,NaN,\n NA,2016, 7,""\nnull,,1d,n/a \n')
    got = store.scan_prepared_csv(spark, folder).collect()
    assert [tuple(r) for r in got] == [(None, 2015, 1500.0, 'a, "b"\nc'), (None, None, None, None), (" NA", 2016, 7.0, None), (None, None, None, "n/a ")]
