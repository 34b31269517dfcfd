"""Euclidean k-means with restarts, inertia and exact silhouette, distributed over vehicles.

Every fit is one run of Spark's own k-means; the runs for all candidate k and all
restarts share one table of feature vectors and are submitted side by side.

The silhouette is exact: points are split into blocks, every pair of blocks
meets in one task (a cogroup), and each task returns per-point, per-cluster
distance sums, so no pair of points is ever materialised as a row.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from autorisk.operators.stats import materialize, scalar_struct

PARALLEL_FITS = 8
POINTS_PER_TASK = 50_000
MAX_ITERATIONS = 100
BLOCK_ROWS = 2048


def standardize(df: DataFrame, keys: list[str], features: list[str], out: str = "features") -> DataFrame:
    """Median-filled (infinities first nulled) z-scores with the population deviation; 0 for a constant."""
    finite = {f: F.when(~(F.isnan(F.col(f)) | (F.abs(F.col(f)) == float("inf"))), F.col(f).cast("double"))
              for f in features}
    base = materialize(df.select(*keys, *[c.alias(f) for f, c in finite.items()]))
    med = scalar_struct(base, **{f: F.median(f) for f in features})
    filled = base.select(*keys, *[F.coalesce(F.col(f), med[f]).alias(f) for f in features])
    mom = scalar_struct(filled, **{f: F.struct(F.avg(f).alias("m"), F.stddev_pop(f).alias("s")) for f in features})
    z = [F.when(F.coalesce(mom[f].getField("s"), F.lit(0.0)) == 0, F.lit(0.0))
         .otherwise((F.col(f) - mom[f].getField("m")) / mom[f].getField("s")) for f in features]
    return filled.select(*keys, F.array(*z).alias(out))


def _sqdist(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Squared distances, one feature at a time, so that only one rows x rows array is held."""
    total = np.zeros((len(x), len(c)))
    for k in range(x.shape[1]):
        total += np.subtract.outer(x[:, k], c[:, k]) ** 2
    return total


def fit_kmeans(points: DataFrame, feature_col: str, ks: list[int], restarts: int = 20, seed: int = 42) -> dict[int, np.ndarray]:
    """Centres of the best of ``restarts`` fits (lowest inertia) for every k in ``ks``.

    With fewer different points than k there are fewer centres.
    """
    # One partition holds the vectors of a small vehicle table; each of the many rounds then is one task.
    parts = 1 + points.count() // POINTS_PER_TASK
    vectors = points.select(array_to_vector(feature_col).alias("features")).repartition(parts).persist()

    def fit(run: tuple[int, int]) -> tuple[int, float, int, list]:
        k, restart = run
        model = KMeans(k=k, seed=seed + 1000 * k + restart, maxIter=MAX_ITERATIONS).fit(vectors)
        return k, model.summary.trainingCost, restart, model.clusterCenters()

    vectors.count()  # cached before the runs start together
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        fits = list(pool.map(fit, [(k, r) for k in ks for r in range(restarts)]))
    vectors.unpersist()
    return {k: np.array(min(f for f in fits if f[0] == k)[3]) for k in ks}


def _distances(feature_col: str, centers: np.ndarray) -> Column:
    """Squared distances of a point to all centres."""
    dists = []
    for c in centers:
        lit = F.array(*[F.lit(float(v)) for v in c])
        dists.append(F.aggregate(F.zip_with(F.col(feature_col), lit, lambda a, b: (a - b) * (a - b)),
                                 F.lit(0.0), lambda acc, v: acc + v))
    return F.array(*dists)


def nearest(feature_col: str, centers: np.ndarray) -> Column:
    """Index of the nearest centre of a point (ties to the lowest), as a native Spark expression."""
    arr = _distances(feature_col, centers)
    return (F.array_position(arr, F.array_min(arr)) - 1).cast("int")


def inertia(points: DataFrame, feature_col: str, centers: dict[int, np.ndarray]) -> dict[int, float]:
    """Summed squared distance of all points to their nearest centre, for several sets of centres at once."""
    row = points.agg(*[F.sum(F.array_min(_distances(feature_col, c))).alias(str(k)) for k, c in centers.items()]).first()
    return {k: float(row[str(k)] or 0.0) for k in centers}


def settle(points: DataFrame, feature_col: str, centers: np.ndarray) -> np.ndarray:
    """Centres moved to their members' means until no point changes its centre.

    Every returned centre is the mean of the points nearest to it and has at least
    one; a centre without points is dropped.  Each round lowers the inertia, so the
    rounds end; when rounding alone keeps them going, the last means stand.
    """
    before = math.inf
    while True:
        labelled = points.select(feature_col, nearest(feature_col, centers).alias("_c"))
        rows = sorted(centroids(labelled, feature_col, "_c").collect(), key=lambda r: r["_c"])
        means = np.array([r["centroid"] for r in rows], dtype=float)
        now = inertia(points, feature_col, {0: means})[0]
        same = len(means) == len(centers) and labelled.where(F.col("_c") != nearest(feature_col, means)).isEmpty()
        if same or (len(means) == len(centers) and now >= before):
            return means
        centers, before = means, now


def centroids(df: DataFrame, feature_col: str, cluster: str) -> DataFrame:
    """Mean feature vector and size of each cluster; tasks send sums, not members."""
    per = (df.select(F.col(cluster), F.posexplode(feature_col).alias("_i", "_v"))
           .groupBy(cluster, "_i").agg(F.count(F.lit(1)).alias("vehicles"), F.avg("_v").alias("_m")))
    return per.groupBy(cluster).agg(
        F.max("vehicles").alias("vehicles"),
        F.transform(F.sort_array(F.collect_list(F.struct("_i", "_m"))), lambda x: x["_m"]).alias("centroid"))


def inertia_by_cluster(df: DataFrame, feature_col: str, cluster: str) -> DataFrame:
    """Per cluster: members and summed squared distance to the cluster mean."""
    cent = centroids(df, feature_col, cluster).select(F.col(cluster).alias("_c"), "centroid")
    joined = df.join(cent, F.col(cluster) == F.col("_c"))
    sq = F.aggregate(F.zip_with(F.col(feature_col), F.col("centroid"), lambda a, b: (a - b) * (a - b)),
                     F.lit(0.0), lambda acc, v: acc + v)
    return joined.groupBy(cluster).agg(F.count(F.lit(1)).alias("vehicles"), F.sum(sq).alias("inertia"))


_SIL_SCHEMA = T.StructType([
    T.StructField("_pid", T.LongType()), T.StructField("m", T.IntegerType()), T.StructField("c", T.IntegerType()),
    T.StructField("s", T.DoubleType()), T.StructField("n", T.LongType()),
])


def silhouettes(points: DataFrame, feature_col: str, labels_col: str, id_col: str = "_pid",
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Exact mean silhouette of several assignments at once.

    ``labels_col`` holds an array of cluster ids, one per assignment.  Returns
    one row per assignment index ``m``: clusters, vehicles, silhouette (null
    with fewer than two clusters).  Distances are plain Euclidean; a point
    alone in its cluster scores 0.
    """
    n = points.count()
    blocks = max(1, math.ceil(n / block_rows))
    pts = materialize(points.select(
        F.col(id_col).alias("_pid"), F.col(feature_col).alias("_f"), F.col(labels_col).alias("_l"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(blocks)).cast("int").alias("_b")))
    left = pts.select("*", F.explode(F.sequence(F.col("_b"), F.lit(blocks - 1))).alias("_j")).select(
        (F.col("_b") * blocks + F.col("_j")).alias("_pair"), "_pid", "_f", "_l")
    right = pts.select("*", F.explode(F.sequence(F.lit(0), F.col("_b"))).alias("_i")).select(
        (F.col("_i") * blocks + F.col("_b")).alias("_pair"), "_pid", "_f", "_l")
    diagonal = blocks + 1  # pair i * blocks + j has i == j exactly when it is a multiple of blocks + 1

    def block_sums(lp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        if lp.empty or rp.empty:
            return pd.DataFrame(columns=["_pid", "m", "c", "s", "n"])
        xl, xr = np.stack(lp["_f"].to_numpy()).astype(float), np.stack(rp["_f"].to_numpy()).astype(float)
        ll, lr = np.stack(lp["_l"].to_numpy()), np.stack(rp["_l"].to_numpy())
        d = np.sqrt(np.maximum(_sqdist(xl, xr), 0.0))
        same = int(lp["_pair"].iloc[0]) % diagonal == 0
        out = []
        for m in range(ll.shape[1]):
            for c in np.unique(lr[:, m]):
                mask = lr[:, m] == c
                out.append(pd.DataFrame({"_pid": lp["_pid"].to_numpy(), "m": m, "c": int(c),
                                         "s": d[:, mask].sum(axis=1), "n": int(mask.sum())}))
            if not same:
                for c in np.unique(ll[:, m]):
                    mask = ll[:, m] == c
                    out.append(pd.DataFrame({"_pid": rp["_pid"].to_numpy(), "m": m, "c": int(c),
                                             "s": d[mask, :].sum(axis=0), "n": int(mask.sum())}))
        return pd.concat(out, ignore_index=True)

    sums = (left.groupBy("_pair").cogroup(right.groupBy("_pair")).applyInPandas(block_sums, _SIL_SCHEMA)
            .groupBy("_pid", "m", "c").agg(F.sum("s").alias("s"), F.sum("n").alias("n")))
    own = pts.select("_pid", F.posexplode("_l").alias("m", "own"))
    per = sums.join(own, ["_pid", "m"])
    per_point = per.groupBy("_pid", "m").agg(
        F.max(F.when(F.col("c") == F.col("own"), F.col("s") / F.greatest(F.col("n") - 1, F.lit(1)))).alias("a"),
        F.max(F.when(F.col("c") == F.col("own"), F.col("n") - 1)).alias("mates"),
        F.min(F.when(F.col("c") != F.col("own"), F.col("s") / F.col("n"))).alias("b"))
    s = (F.when((F.col("mates") == 0) | F.col("b").isNull(), F.lit(0.0))
         .when(F.greatest("a", "b") == 0, F.lit(0.0))
         .otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b")))
    clusters = own.groupBy("m").agg(F.count_distinct("own").alias("clusters"), F.count(F.lit(1)).alias("vehicles"))
    mean_s = per_point.groupBy("m").agg(F.avg(s).alias("_sil"))
    return clusters.join(mean_s, "m", "left").select(
        "m", "clusters", "vehicles", F.when(F.col("clusters") >= 2, F.col("_sil")).alias("silhouette"))
