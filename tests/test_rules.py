"""Hand-built cases for thresholds, null rules, ties and text cleaning."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from autorisk.functions import rules
from autorisk.functions.text import (clean_narrative, clean_narrative_py, null_tokens, parse_double, parse_integer,
                                     parse_yyyymmdd)
from autorisk.operators import brands, profiling, vehicles
from autorisk.operators.prep import failure_year
from autorisk.operators.stats import average_rank_fraction, ordered_position

FAMILY_ROWS = [("AIR BAGS", "seguridad_pasiva", 0.45), ("STRUCTURE", "seguridad_pasiva", 0.45),
               ("STEERING", "seguridad_activa_control", 0.30), ("ENGINE", "propulsion_electrico_termico", 0.15),
               ("VISIBILITY", "asistencia_visibilidad", 0.10)]


def families(spark):
    return spark.createDataFrame(FAMILY_ROWS, "component string, family string, weight double")


CLEAN_SCHEMA = ("MAKETXT string, MODELTXT string, YEARTXT int, CRASH int, FIRE int, INJURED double, DEATHS double, "
                "compdesc_lvl1 string, component_family string, MILES double, OCCURENCES double, AGE double")


def worked_example(spark):
    rows = [
        ("ACME", "ONE", 2015, 1, 0, 2.0, 0.0, "AIR BAGS", "seguridad_pasiva", 10000.0, 1.0, 1.0),
        ("ACME", "ONE", 2015, 0, 0, 0.0, 0.0, "ENGINE", "propulsion_electrico_termico", 30000.0, 1.0, 3.0),
        ("ACME", "ONE", 2015, None, 1, None, 0.0, "ENGINE", "propulsion_electrico_termico", 50000.0, 4.0, 5.0),
        ("ZETA", "TWO", 2018, 0, 0, 0.0, 0.0, "STEERING", "seguridad_activa_control", None, 1.0, 2.0),
        ("ZETA", "SIX", 2018, 0, 0, 0.0, 0.0, "SEATS", "otros", 20000.0, 1.0, 0.0),
    ]
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def test_worked_example_scores(spark):
    scored = vehicles.vehicle_scores(vehicles.vehicle_aggregates(worked_example(spark)), families(spark))
    got = {r["MODELTXT"]: r for r in scored.collect()}
    one, two, six = got["ONE"], got["TWO"], got["SIX"]
    assert (one.total_complaints, two.total_complaints, six.total_complaints) == (3, 1, 1)
    assert (one.median_miles, two.median_miles, six.median_miles) == (30000.0, 25000.0, 20000.0)
    assert one.crash_rate == pytest.approx(0.5) and one.fire_rate == pytest.approx(1 / 3)
    assert one.injured_rate == pytest.approx(1 / 3)
    assert one.top_issue == "ENGINE" and two.top_issue == "STEERING" and six.top_issue == "SEATS"
    assert one.severity_score == pytest.approx(0.416667, abs=1e-6)
    assert (one.component_risk_score, two.component_risk_score, six.component_risk_score) == pytest.approx(
        (0.25, 0.30, 0.0))
    assert (one.risk_score, two.risk_score, six.risk_score) == pytest.approx((0.479167, 0.12, 0.075), abs=1e-6)
    assert (one.risk_percentile, two.risk_percentile, six.risk_percentile) == pytest.approx((1, 2 / 3, 1 / 3))
    assert (one.risk_label, two.risk_label, six.risk_label) == ("Muy riesgoso", "Confiable", "Muy confiable")
    assert (one.decision, two.decision, six.decision) == ("No recomendado", "Recomendado", "Recomendado")
    ranking = brands.brand_ranking(scored, 30).orderBy("position").collect()
    assert [r.MAKETXT for r in ranking] == ["ZETA", "ACME"]
    assert ranking[0].avg_risk_score == pytest.approx(0.0975)
    assert {r.brand_label for r in ranking} == {"Sin suficiente dispersión"}


def test_average_rank_ties(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate([0.1, 0.2, 0.2, 0.3, None])], "id int, s double")
    out = {r.id: r.p for r in average_rank_fraction(df, "s", "p").collect()}
    assert [out[i] for i in range(4)] == pytest.approx([0.25, 0.625, 0.625, 1.0])
    assert out[4] is None


def test_ordered_position_is_a_total_order(spark):
    rng = np.random.RandomState(3)
    rows = [(i, float(rng.choice([0.0, 0.1, 0.5, 1.0, 0.25]))) for i in range(300)] + [(300, None)]
    df = spark.createDataFrame(rows, "id int, s double")
    order = [F.col("s").desc_nulls_last(), F.col("id").asc()]
    got = [r.id for r in ordered_position(df, "s", True, order, buckets=7).orderBy("position").collect()]
    want = [i for i, _ in sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))]
    assert got == want


@pytest.mark.parametrize("score,label,decision", [(0.15, "Confiable", "Con precaución"),
                                                  (0.25, "Con precaución", "No recomendado"),
                                                  (0.08, "Muy confiable", "Recomendado"),
                                                  (0.4, "Riesgoso", "No recomendado")])
def test_label_and_decision_bounds(spark, score, label, decision):
    row = spark.range(1).select(rules.risk_label(F.lit(score)).alias("l"),
                                rules.purchase_decision(F.lit(score)).alias("d")).first()
    assert (row.l, row.d) == (label, decision)


def test_checklist_keeps_first_five_rules(spark):
    row = spark.range(1).select(rules.inspection_checks(
        F.lit("Alertas eléctricas o de combustible"), F.lit("AIR BAGS"), F.lit(0.2), F.lit(0.2),
        F.lit(0.2)).alias("c")).first()
    assert row.c == ["fuel_electrical", "brakes_steering", "structure_airbags", "crash_history", "wiring_leaks"]
    none = spark.range(1).select(rules.inspection_checks(
        F.lit("Base confiable"), F.lit("SEATS"), F.lit(0.0), F.lit(0.0), F.lit(0.0)).alias("c")).first()
    assert none.c == ["general_inspection"]


def test_issue_pattern_of_outside_label_is_inconclusive(spark):
    row = spark.range(1).select(rules.issue_pattern(F.lit(rules.OUTSIDE_LOW_SEGMENT)).alias("p")).first()
    assert row.p == "inconclusive"


@pytest.mark.parametrize("raw,cleaned", [("¡Dirección FALLÓ!", "direccion fallo"), ("don't", "don t"),
                                         ("don’t", "dont"), ("Straße", "strae"), ("???", ""),
                                         ("  Two\tlines\nhere  ", "two lines here")])
def test_clean_narrative_examples(spark, raw, cleaned):
    assert spark.range(1).select(clean_narrative(F.lit(raw)).alias("c")).first().c == cleaned
    assert clean_narrative_py(raw) == cleaned


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=20))
def test_clean_narrative_matches_unicode_decomposition(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.c for r in df.select("i", clean_narrative(F.col("t")).alias("c")).collect()}
    assert [got[i] for i in range(len(texts))] == [clean_narrative_py(t) for t in texts]


def test_parsing_guards(spark):
    df = spark.createDataFrame([(v,) for v in ["2015.0", "abc", "1d", "45,000", "NaN", " -3 ", None, "N/A",
                                               "\t7.5 "]], "v string")
    got = df.select(parse_integer(null_tokens(F.col("v"))).alias("i"),
                    parse_double(null_tokens(F.col("v"))).alias("d")).collect()
    assert [r.i for r in got] == [2015, None, None, None, None, -3, None, None, 7]
    assert [r.d for r in got] == [2015.0, None, None, None, None, -3.0, None, None, 7.5]
    dates = spark.createDataFrame([("20150230",), ("20151231",), ("2015123",), ("20151399",)], "v string")
    assert [r.d for r in dates.select(parse_yyyymmdd(F.col("v")).alias("d")).collect()][1].isoformat() == "2015-12-31"
    assert sum(r.d is None for r in dates.select(parse_yyyymmdd(F.col("v")).alias("d")).collect()) == 3


def test_failure_year(spark):
    df = spark.createDataFrame([(20151399,), (None,), (20150615,)], "f bigint")
    assert [r.y for r in df.select(failure_year(F.col("f")).alias("y")).collect()] == [2015, 0, 2015]


def test_histogram_matches_numpy(spark):
    values = [0.0, 1.0, 2.0, 3.0, 4.0, 2.5, 7.25, 9.0]
    df = spark.createDataFrame([(v, 5.0) for v in values], "a double, k double")
    out = profiling.histograms(df, ["a", "k"], bins=4).orderBy("column_name", "bin").collect()
    counts, edges = np.histogram(values, bins=4)
    assert [r["count"] for r in out if r.column_name == "a"] == counts.tolist()
    assert [r.bin_start for r in out if r.column_name == "a"] == pytest.approx(edges[:-1].tolist())
    const = [r for r in out if r.column_name == "k"]
    assert [r["count"] for r in const] == np.histogram([5.0] * 8, bins=4)[0].tolist()
    assert const[0].bin_start == 4.5 and const[-1].bin_end == 5.5


def test_correlations_match_pandas_and_tolerate_constants(spark):
    rng = np.random.RandomState(0)
    data = [(float(x), float(2 * x + rng.randn()), 1.0, (None if i % 5 == 0 else float(rng.randn())))
            for i, x in enumerate(rng.randn(50))]
    df = spark.createDataFrame(data, "a double, b double, c double, d double")
    got = {(r.x, r.y): r for r in profiling.correlations(df, ["a", "b", "c", "d"]).collect()}
    pdf = df.toPandas()
    for x, y in [("a", "b"), ("a", "d"), ("b", "d")]:
        assert got[(x, y)].corr == pytest.approx(pdf[x].corr(pdf[y]))
        assert got[(x, y)].corr == pytest.approx(got[(y, x)].corr)
    assert got[("a", "c")].corr is None and got[("a", "d")].n == 40
    assert got[("a", "a")].corr == pytest.approx(1.0)


def test_positions_by_text_range_follow_code_point_order(spark):
    from autorisk.operators.stats import position_by_buckets, range_bucketed

    words = ["b", "a", "ab", "aa", "Z", "é", "漢", "😀", "a b", "", "ba", "bb"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    ranked = position_by_buckets(range_bucketed(df, "w"), F.col("range"), [F.col("w").asc()], "p", limit=8)
    got = [r.w for r in ranked.orderBy("p").collect()]
    assert got == sorted(words, key=lambda s: [ord(c) for c in s])[:8]


def test_text_ranges_stay_even_where_most_texts_begin_alike(spark):
    from autorisk.operators.stats import range_bucketed

    df = spark.range(4000).select(F.concat(F.when(F.col("id") % 4 > 0, "THE CAR ").otherwise("A "), F.sha1(F.col("id").cast("string"))).alias("w"))
    sizes = [r["count"] for r in range_bucketed(df, "w").groupBy("range").count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 4000 / 3


VEH_SCHEMA = ("MAKETXT string, MODELTXT string, YEARTXT int, total_complaints long, risk_score double, "
              "risk_percentile double, crash_rate double, fire_rate double, injured_rate double")


def _vehicles(spark):
    rows = [("A", "X", 2010, 40, 0.10, 0.2, 0.1, 0.0, 0.0), ("A", "X", 2011, 25, 0.30, 0.6, 0.3, 0.0, 0.1),
            ("A", "Y", 2012, 5, None, None, 0.0, 0.0, 0.0), ("B", "Z", 2010, 60, 0.20, 0.4, 0.2, 0.1, 0.0),
            ("B", "Z", 2011, 21, 0.20, 0.4, 0.2, 0.0, 0.0), ("C", "Q", 2015, 3, 0.05, 0.1, 0.0, 0.0, 0.0),
            ("D", "R", 2015, 35, 0.50, 0.8, 0.5, 0.2, 0.3), ("E", "S", 2016, 30, 0.15, 0.3, 0.1, 0.0, 0.0)]
    return spark.createDataFrame(rows, VEH_SCHEMA)


def _brute_ranking(rows, t):
    pool = [r for r in rows if r[3] >= t] or rows
    makes = {}
    for r in pool:
        makes.setdefault(r[0], []).append(r)
    out = {}
    for make, rs in makes.items():
        scores = [r[4] for r in rs if r[4] is not None]
        out[make] = (len({r[1] for r in rs}), sum(r[3] for r in rs), sum(scores) / len(scores) if scores else None)
    return out


def test_brand_rankings_for_many_thresholds_match_brute_force(spark):
    veh = _vehicles(spark)
    rows = [tuple(r) for r in veh.collect()]
    thresholds = spark.createDataFrame([(1,), (30,), (30,), (100,), (22,)], "min_complaints int")
    got = brands.brand_rankings(veh, thresholds).collect()
    for t in (1, 22, 30, 100):
        want = _brute_ranking(rows, t)
        mine = {r.MAKETXT: (r.models, r.total_complaints, r.avg_risk_score) for r in got if r.min_complaints == t}
        assert set(mine) == set(want)
        for make in want:
            assert mine[make][:2] == want[make][:2]
            assert mine[make][2] == pytest.approx(want[make][2])
        positions = sorted(r.position for r in got if r.min_complaints == t)
        assert positions == list(range(1, len(want) + 1))
    at_one = {r.MAKETXT: r.brand_label for r in got if r.min_complaints == 1}
    assert at_one["C"] == "Excelente" and at_one["D"] == "Riesgosa"


def test_peer_ratio_matches_brute_force(spark):
    veh = _vehicles(spark)
    rows = [tuple(r) for r in veh.collect()]
    got = {(r.MAKETXT, r.MODELTXT, r.YEARTXT): (r.pool_size, r.peer_ratio)
           for r in brands.brand_peer_ratio(veh).collect()}
    for r in rows:
        pool = [p for p in rows if p[0] == r[0] and p[3] >= 20]
        lower = [p for p in pool if p[4] is not None and r[4] is not None and p[4] < r[4]]
        ratio = len(lower) / len(pool) if pool else None
        size, mine = got[(r[0], r[1], r[2])]
        assert size == len(pool)
        assert mine == (pytest.approx(ratio) if ratio is not None else None)
