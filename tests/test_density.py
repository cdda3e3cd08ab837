"""Exact density clustering against a brute-force DBSCAN on small point
sets, including exact copies, a crowded spot and isolated points."""

from __future__ import annotations

import numpy as np
import pytest

from curbscope.operators import density
from curbscope.operators.density import dbscan


def brute_force(ids, xy, eps, m):
    d = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1))
    near = d <= eps
    core = near.sum(1) >= m
    n = len(ids)
    comp = -np.ones(n, dtype=int)
    for i in np.argsort(ids):
        if not core[i] or comp[i] >= 0:
            continue
        stack, comp[i] = [i], i
        while stack:
            j = stack.pop()
            for k in np.nonzero(near[j] & core)[0]:
                if comp[k] < 0:
                    comp[k] = i
                    stack.append(k)
    roots = sorted({comp[i] for i in range(n) if core[i]}, key=lambda r: ids[r])
    number = {r: c for c, r in enumerate(roots)}
    label, role = {}, {}
    for i in range(n):
        if core[i]:
            label[ids[i]], role[ids[i]] = number[comp[i]], "core"
        else:
            cl = [number[comp[k]] for k in np.nonzero(near[i] & core)[0]]
            label[ids[i]] = min(cl) if cl else -1
            role[ids[i]] = "border" if cl else "noise"
    return label, role


def _points(seed):
    rng = np.random.default_rng(seed)
    blobs = [rng.normal(c, 0.15, size=(60, 2)) for c in ((0, 0), (1.2, 0.3), (3, 3))]
    spot = np.repeat([[5.0, -1.0]], 25, axis=0)  # many reports at one location
    loose = rng.uniform(-2, 6, size=(40, 2))
    xy = np.vstack(blobs + [spot, loose])
    return xy


@pytest.mark.parametrize("seed,eps,m", [(1, 0.3, 5), (2, 0.5, 10), (3, 0.2, 3)])
def test_matches_brute_force(spark, scratch, seed, eps, m):
    xy = _points(seed)
    ids = np.arange(len(xy)) * 7 + 3
    df = spark.createDataFrame(
        [(int(i), float(a), float(b)) for i, (a, b) in zip(ids, xy)], "label_id long, z_lon double, z_lat double"
    )
    got = dbscan(df, "z_lon", "z_lat", "label_id", eps, m, run_dir=f"{scratch}/run").collect()
    label, role = brute_force(ids, xy, eps, m)
    assert len(got) == len(ids)
    for r in got:
        assert r["issue_cluster"] == label[r["label_id"]], r
        assert r["role"] == role[r["label_id"]], r


def test_crowded_cell_is_not_gathered(spark, monkeypatch):
    """Locations meet the few cells where they are, not in one task per cell."""
    plans, tiles = [], density._Run.tiles

    def recorded(run, locs, *args, **kwargs):
        plans.append(locs._jdf.queryExecution().executedPlan().toString())
        return tiles(run, locs, *args, **kwargs)

    monkeypatch.setattr(density._Run, "tiles", recorded)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        points = spark.range(200).selectExpr("id AS label_id", "id / 1000 AS z_lon", "0D AS z_lat")
        assert dbscan(points).where("issue_cluster = 0").count() == 200
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(ci" not in plans[0]
