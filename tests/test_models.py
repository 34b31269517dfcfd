"""Clustering and language identification checked against brute force and held-out labels."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from autorisk.operators import kmeans
from autorisk.plans import clustering, profiling, reports, scoring


def _points(spark, coords, labels=None):
    rows = [(i, [float(v) for v in c], [int(l) for l in (labels[i] if labels is not None else [0])])
            for i, c in enumerate(coords)]
    return spark.createDataFrame(rows, "_pid long, features array<double>, labels array<int>")


def _brute_silhouette(x, lab):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    out = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        out.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(out))


def test_silhouette_of_two_pairs(spark):
    pts = _points(spark, [[0], [1], [4], [5]], [[0], [0], [1], [1]])
    row = kmeans.silhouettes(pts, "features", "labels").first()
    assert row.silhouette == pytest.approx(0.746032, abs=1e-6)
    inertia = kmeans.inertia_by_cluster(pts.withColumn("c", F.col("labels")[0]), "features", "c")
    assert inertia.agg(F.sum("inertia")).first()[0] == pytest.approx(1.0)


def test_silhouette_matches_brute_force_across_blocks(spark):
    rng = np.random.RandomState(7)
    x = rng.randn(61, 3)
    lab = np.stack([rng.randint(0, 3, 61), rng.randint(0, 2, 61)], axis=1)
    lab[0, 0] = 5  # a singleton cluster scores 0
    pts = _points(spark, x, lab)
    got = {r.m: r for r in kmeans.silhouettes(pts, "features", "labels", block_rows=10).collect()}
    for m in range(2):
        assert got[m].silhouette == pytest.approx(_brute_silhouette(x, lab[:, m]))
        assert got[m].vehicles == 61


def test_kmeans_recovers_planted_blobs_and_laws_hold(spark):
    rng = np.random.RandomState(11)
    centres = np.array([[0, 0, 0], [10, 10, 0], [0, 10, 10]])
    x = np.concatenate([c + 0.3 * rng.randn(40, 3) for c in centres])
    truth = np.repeat([0, 1, 2], 40)
    pts = _points(spark, x)
    fits = kmeans.fit_kmeans(pts, "features", [3], restarts=5, seed=42)
    labelled = pts.withColumn("c", kmeans.nearest("features", kmeans.settle(pts, "features", fits[3])))
    got = {r._pid: r.c for r in labelled.collect()}
    pred = np.array([got[i] for i in range(len(x))])
    for t in range(3):
        assert len(set(pred[truth == t])) == 1
    assert len(set(pred)) == 3
    means = np.array([x[pred == c].mean(axis=0) for c in range(3)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    assert np.all(d[np.arange(len(x)), pred] <= d.min(axis=1) + 1e-9)


def test_vehicle_metrics_laws(spark, sf0001):
    from autorisk.plans import clustering

    vm = clustering.vehicle_metrics(spark, sf0001).collect()
    n = len(vm)
    ids = sorted({r.cluster_id for r in vm})
    assert ids == list(range(len(ids))) and 2 <= len(ids) <= min(8, n - 1)
    means = [np.mean([r.risk_score for r in vm if r.cluster_id == c]) for c in ids]
    assert all(a <= b + 1e-12 for a, b in zip(means, means[1:]))
    assert all(r.subcluster == -1 for r in vm if r.cluster_id != 0)
    labels = {}
    for r in vm:
        assert None not in (r.cluster_label, r.cluster_description, r.subcluster, r.subcluster_label)
        labels.setdefault(r.cluster_id, set()).add(r.cluster_label)
    assert all(len(v) == 1 for v in labels.values())
    assert sorted(r.position for r in vm) == list(range(1, n + 1))


def test_every_k_keeps_its_row_with_few_different_vectors(spark):
    x = np.repeat(np.array([[0.0, 0.0], [5.0, 5.0], [9.0, 0.0]]), 4, axis=0)
    s = clustering.sweep(_points(spark, x), [2, 3, 5], restarts=2)
    assert s.ks == [2, 3, 5]
    assert s.inertia[2] > 0 and abs(s.inertia[3]) < 1e-9 and abs(s.inertia[5]) < 1e-9


def test_exploratory_run_keeps_vehicles_with_unknown_parts(spark, odd_dir):
    keys = ["MAKETXT", "MODELTXT", "YEARTXT"]
    scored = clustering.exploratory_scores(spark, odd_dir).select(keys).collect()
    full = clustering.exploratory_metrics(spark, odd_dir).select(keys).collect()
    assert sorted(map(str, scored)) == sorted(map(str, full))


def test_brief_requests_state_their_facts_in_order(spark, sf0001):
    for r in reports.answer_brief_requests(spark, sf0001).collect():
        facts = [f"{r.vehicles_total:,}", *(x for pair in zip(r.best_brands, r.brand_labels) for x in pair)]
        if r.found:
            facts += [r.MAKETXT, r.MODELTXT, str(r.YEARTXT), r.decision, r.risk_label, str(r.total_complaints), r.top_issue]
        else:
            assert r.decision is None
            facts.append("too little information")
        at = 0
        for fact in facts:
            at = r.brief.index(fact, at) + len(fact)


@pytest.fixture(scope="module")
def segmented(spark, sf0001):
    """Vehicles with scores, standardised features, segment and subsegment, as one pandas table."""
    keys = clustering.KEYS
    table = scoring.vehicle_scores(spark, sf0001).toPandas()
    for job in (clustering.standardized_features, clustering.assign_clusters, clustering.assign_subclusters):
        table = table.merge(job(spark, sf0001).toPandas(), on=keys, validate="one_to_one")
    return table


def _z_scores(table, features):
    x = table[features].astype(float).replace([np.inf, -np.inf], np.nan)
    x = x.fillna(x.median())
    return ((x - x.mean()) / x.std(ddof=0).replace(0, np.inf)).to_numpy()


def _assert_nearest_mean(x, labels):
    means = np.array([x[labels == c].mean(axis=0) for c in range(labels.max() + 1)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    assert np.all(d[np.arange(len(x)), labels] <= d.min(axis=1) + 1e-9)


def test_features_are_standardized(segmented):
    assert np.stack(segmented.features) == pytest.approx(_z_scores(segmented, clustering.CLUSTER_FEATURES), abs=1e-9)


def test_segments_follow_their_means_and_risk(spark, sf0001, segmented):
    x, labels = np.stack(segmented.features), segmented.cluster_id.to_numpy()
    _assert_nearest_mean(x, labels)
    assert segmented.groupby("cluster_id").risk_score.mean().is_monotonic_increasing
    rows = {r.k: r for r in clustering.clustering_diagnostics(spark, sf0001).collect()}
    best = [r for r in rows.values() if r.is_best]
    assert len(best) == 1 and best[0].k == min(k for k, r in rows.items() if r.silhouette_score == max(r.silhouette_score for r in rows.values()))
    assert best[0].k == len(set(labels)) and best[0].silhouette_score == pytest.approx(_brute_silhouette(x, labels))
    assert best[0].inertia == pytest.approx(sum(((x[labels == c] - x[labels == c].mean(axis=0)) ** 2).sum() for c in set(labels)))
    assert {r.k: r.inertia for r in clustering.elbow_curve(spark, sf0001).collect()} == {k: r.inertia for k, r in rows.items()}


def test_only_the_lowest_segment_is_split(segmented):
    low = segmented[segmented.cluster_id == 0]
    assert (segmented[segmented.cluster_id != 0].subcluster == -1).all()
    if len(low) < clustering.MIN_SPLIT:
        assert (low.subcluster == -1).all()
    else:
        _assert_nearest_mean(_z_scores(low, clustering.SUBCLUSTER_FEATURES), low.subcluster.to_numpy())


def test_summary_shares_are_those_of_the_exploratory_scores(spark, sf0001):
    decisions = [r.decision for r in profiling.exploratory_scores(spark, sf0001).select("decision").collect()]
    rows = clustering.analysis_summary(spark, sf0001).collect()
    assert {r.decision: r.share for r in rows} == pytest.approx({d: decisions.count(d) / len(decisions) for d in set(decisions)})
    assert {r.vehicles for r in rows} == {len(decisions)} and len({(r.best_k, r.best_silhouette) for r in rows}) == 1
