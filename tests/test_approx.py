"""Approximate statistics stay within their stated error of the exact values."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from autorisk.operators import cleaning
from autorisk.plans import approx, scoring
from autorisk.sources.tables import read_table


def test_winsorize_bounds_rank_error(spark, sf001):
    usable = cleaning.usable_complaints(read_table(spark, sf001, "complaint_extract"))
    got = {r.column_name: r for r in approx.approx_winsorize_bounds(spark, sf001).collect()}
    for col in ["MILES", "OCCURENCES"]:
        values = np.sort(np.array([r[0] for r in usable.select(col).where(F.col(col).isNotNull()).collect()]))
        n = len(values)
        assert got[col].n == n
        for q, bound in [(0.01, got[col].p01), (0.99, got[col].p99)]:
            ranks = np.nonzero(values == bound)[0]
            assert len(ranks) > 0
            assert np.min(np.abs(ranks - q * n)) <= max(1.0, 0.01 * n)


def test_distinct_counts_within_five_percent(spark, sf001):
    clean = scoring.clean_complaints(spark, sf001)
    exact = {r.MAKETXT: r for r in clean.groupBy("MAKETXT").agg(
        F.count_distinct("MODELTXT").alias("m"), F.count_distinct("MODELTXT", "YEARTXT").alias("v"),
        F.count(F.lit(1)).alias("c")).collect()}
    for r in approx.approx_distinct_models(spark, sf001).collect():
        e = exact[r.MAKETXT]
        assert r.complaints == e.c
        assert abs(r.models_est - e.m) <= 0.05 * e.m
        assert abs(r.vehicles_est - e.v) <= 0.05 * e.v


def test_top_components_count_error(spark, sf001):
    clean = scoring.clean_complaints(spark, sf001)
    exact = {r.compdesc_lvl1: r["count"] for r in clean.groupBy("compdesc_lvl1").count().collect()}
    n = sum(exact.values())
    got = approx.approx_top_components(spark, sf001).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r.count_est - exact[r.compdesc_lvl1]) <= 0.001 * n
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    must = {k for k, v in exact.items() if v > tenth + 0.002 * n}
    assert must <= {r.compdesc_lvl1 for r in got}


def test_median_miles_rank_error(spark, sf001):
    clean = scoring.clean_complaints(spark, sf001)
    miles = {}
    for r in clean.select("MAKETXT", "MODELTXT", "YEARTXT", "MILES").collect():
        miles.setdefault((r.MAKETXT, r.MODELTXT, r.YEARTXT), []).append(r.MILES)
    got = approx.approx_median_miles(spark, sf001).collect()
    assert len(got) == len(miles)
    for r in got:
        values = np.sort(np.array([v for v in miles[(r.MAKETXT, r.MODELTXT, r.YEARTXT)] if v is not None]))
        assert r.n == len(values)
        if len(values) == 0:
            assert r.median_miles_approx is None
            continue
        ranks = np.nonzero(values == r.median_miles_approx)[0] + 1
        assert np.min(np.abs(ranks - len(values) / 2)) <= max(1.0, 0.01 * len(values))


def test_sampled_silhouette_equals_exact_on_whole_table(spark, sf0001):
    from autorisk.plans import clustering

    exact = clustering.silhouette_for_assignment(spark, sf0001).first()
    est = clustering.approx_silhouette(spark, sf0001).first()
    assert est.sample_size == exact.vehicles
    assert abs(est.silhouette_est - exact.silhouette) <= 1e-12
