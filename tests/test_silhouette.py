"""Silhouette and choice of k against direct numpy formulas."""

from __future__ import annotations

import numpy as np

from curbscope.operators import segments as S


def silhouette_np(v, lab):
    d = np.sqrt(((v[:, None, :] - v[None, :, :]) ** 2).sum(-1))
    labels = np.unique(lab)
    if len(labels) < 2:
        return -1.0
    out = []
    for i in range(len(v)):
        own = lab == lab[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == L].mean() for L in labels if L != lab[i])
        out.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(out))


def test_silhouette_matches_numpy(spark):
    rng = np.random.default_rng(5)
    v = np.vstack([rng.normal(c, 0.4, size=(30, 4)) for c in (0, 2, 4)])
    v[3] = v[4]  # two areas with equal measures
    lab = np.arange(len(v)) % 3
    lab2 = rng.integers(0, 4, len(v))
    rows = [(f"a{i:03d}", *map(float, v[i]), int(lab[i]), int(lab2[i])) for i in range(len(v))]
    df = spark.createDataFrame(rows, "k string, m0 double, m1 double, m2 double, m3 double, l1 int, l2 int")
    got = S.silhouettes(df, "k", ["m0", "m1", "m2", "m3"], ["l1", "l2"])
    assert np.isclose(got[0], silhouette_np(v, lab))
    assert np.isclose(got[1], silhouette_np(v, lab2))
    sampled = S.silhouettes(df, "k", ["m0", "m1", "m2", "m3"], ["l1"], sample=10_000)
    assert np.isclose(sampled[0], got[0])


def test_single_label_is_minus_one(spark):
    df = spark.createDataFrame([("a", 0.0, 0), ("b", 1.0, 0), ("c", 2.0, 0)], "k string, m double, l int")
    assert S.silhouettes(df, "k", ["m"], ["l"]) == [-1.0]


def test_best_k_ties_to_smallest(spark):
    curve = spark.createDataFrame([(2, 0.5), (3, 0.7), (4, 0.7)], "k int, silhouette double")
    best = [r["k"] for r in S.best_k(curve).collect() if r["is_best"]]
    assert best == [3]


def test_kmeans_is_a_fixed_point(spark):
    rng = np.random.default_rng(9)
    v = np.vstack([rng.normal(c, 0.3, size=(25, 2)) for c in (0, 3, 6)])
    df = spark.createDataFrame([(f"p{i:03d}", float(a), float(b)) for i, (a, b) in enumerate(v)], "k string, x double, y double")
    fit = S.fit_kmeans(df, "k", ["x", "y"], [3])[3]
    lab = {r["k"]: r["neighborhood_cluster"] for r in S.assign_segments(df, "k", ["x", "y"], fit).collect()}
    assert sorted(set(lab.values())) == [0, 1, 2]
    # Every centre is the mean of the points nearest to it.
    c = np.array(fit.centers)
    near = np.argmin(((v[:, None, :] - c[None, :, :]) ** 2).sum(-1), axis=1)
    for j in range(3):
        assert np.allclose(c[j], v[near == j].mean(0))
    assert np.isclose(fit.inertia, ((v - c[near]) ** 2).sum())
