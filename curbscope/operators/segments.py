"""Segmentation of areas: batched k-means, silhouette and choice of k.

K-means runs every candidate (each k and each seeded restart) in the same
passes over the data: the centroids of all candidates are small model
parameters shipped with the expression (as MLlib ships its centres), each
point is assigned for every candidate at once, and one aggregation per
iteration gives every candidate's new centroids. Seeding is k-means++
(Arthur and Vassilvitskii, 2007) with exponential races keyed by a hash of
seed, candidate, round and point key, so results do not depend on
partitioning or row order.

The silhouette (Rousseeuw, 1987) uses Euclidean distance. Its exact value
needs every pairwise distance; these are computed block against block in
vectorised tasks, and only per-point sums by label leave a task. For very
large area tables a seeded sample of points is scored against all points.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

_TWO63 = float(2**63)


def _uniform(*parts: Column) -> Column:
    """A value in (0, 1) from a 64-bit hash of the parts."""
    h = F.xxhash64(*parts)
    return (F.abs(h.cast("double")) + F.lit(0.5)) / F.lit(_TWO63 + 1.0)


def _vec_lit(v) -> Column:
    return F.array(*[F.lit(float(x)) for x in v])


def _centers_lit(nested, depth: int) -> Column:
    """Nested lists of doubles as one constant array column.

    The values travel as a single JSON text that the optimizer folds into
    one literal, instead of an expression node per coordinate, which keeps
    planning and code generation cheap however many candidates there are.
    """
    typ = "double"
    for _ in range(depth):
        typ = f"array<{typ}>"
    return F.from_json(F.lit(json.dumps(nested)), typ)


def _d2(v: Column, c: Column) -> Column:
    return F.aggregate(
        F.zip_with(v, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
    )


def _nearest(v: Column, centers: Column) -> Column:
    """struct(idx, d2) of the nearest centre, the first one on ties."""
    ds = F.transform(centers, lambda c: _d2(v, c))
    best = F.array_min(ds)
    return F.struct((F.array_position(ds, best) - 1).cast("int").alias("idx"), best.alias("d2"))


@dataclass
class KMeansFit:
    k: int
    restart: int
    centers: list
    inertia: float
    iterations: int


def _points(df: DataFrame, key: str, features: list[str]) -> DataFrame:
    return df.select(F.col(key).alias("key"), F.array(*[F.col(c).cast("double") for c in features]).alias("v"))


def _seed_centers(pts: DataFrame, cands: list[tuple[int, int]], seed: int) -> list[list[list[float]]]:
    """k-means++ seeding for every candidate, one grouped aggregation per
    round: each point is expanded once per candidate still seeding, and the
    exponential race picks each candidate's next centre."""
    centers: list[list[list[float]]] = [[] for _ in cands]
    kmax = max(k for k, _ in cands)
    for rnd in range(kmax):
        active = [ci for ci, (k, _) in enumerate(cands) if rnd < k]
        ks = _centers_lit([cands[ci][0] for ci in active], 1)
        rs = _centers_lit([cands[ci][1] for ci in active], 1)
        ex = pts.select("key", "v", F.posexplode(ks).alias("a", "k"))
        ex = ex.withColumn("r", F.element_at(rs, F.col("a") + 1))
        u = _uniform(F.lit(seed), F.col("k").cast("int"), F.col("r").cast("int"), F.lit(rnd), F.col("key"))
        if rnd == 0:
            order = u
        else:
            cs = F.element_at(_centers_lit([centers[ci] for ci in active], 3), F.col("a") + 1)
            d2 = F.array_min(F.transform(cs, lambda c: _d2(F.col("v"), c)))
            order = F.when(d2 > 0, -F.log(u) / d2).otherwise(F.lit(float("inf")))
        ex = ex.withColumn("o", order)
        rows = ex.groupBy("a").agg(F.min_by(F.struct("v", "o"), "o").alias("pick")).collect()
        picks = {r["a"]: r["pick"] for r in rows}
        for j, ci in enumerate(active):
            pick = picks.get(j)
            if rnd > 0 and (pick is None or math.isinf(pick["o"])):
                pick = None
            centers[ci].append(list(pick["v"]) if pick is not None else list(centers[ci][0]))
    return centers


def _lloyd(pts: DataFrame, cands, centers, max_iter: int):
    """Iterate all candidates together until none changes (or max_iter)."""
    done = [False] * len(cands)
    iters = [0] * len(cands)
    for _ in range(max_iter):
        active = [i for i, d in enumerate(done) if not d]
        if not active:
            break
        lit = _centers_lit([centers[i] for i in active], 3)
        assigned = pts.select(
            F.posexplode(F.transform(lit, lambda cs: _nearest(F.col("v"), cs))).alias("a", "n"), "v"
        )
        dim = len(centers[active[0]][0])
        sums = (
            assigned.groupBy("a", F.col("n.idx").alias("idx"))
            .agg(
                F.count(F.lit(1)).alias("cnt"),
                *[F.sum(F.col("v")[d]).alias(f"s{d}") for d in range(dim)],
            )
            .collect()
        )
        new = {i: [list(c) for c in centers[i]] for i in active}
        seen = {i: set() for i in active}
        for r in sums:
            ci = active[r["a"]]
            seen[ci].add(r["idx"])
            new[ci][r["idx"]] = [r[f"s{d}"] / r["cnt"] for d in range(dim)]
        empty = [(ci, j) for ci in active for j in range(len(centers[ci])) if j not in seen[ci]]
        moved = _relocate_empty(pts, new, empty)
        for ci in active:
            iters[ci] += 1
            shift = max(abs(a - b) for c0, c1 in zip(centers[ci], new[ci]) for a, b in zip(c0, c1))
            if shift <= 1e-12 and ci not in moved:
                done[ci] = True
            centers[ci] = new[ci]
    return centers, iters


def _relocate_empty(pts: DataFrame, centers, empty) -> set[int]:
    """Move each emptied centre to the point farthest from its own centre. Returns
    the candidates changed: none where every point already lies on a centre."""
    moved = set()
    for ci, j in empty:
        cs = _centers_lit(centers[ci], 2)
        far = pts.select("v", _nearest(F.col("v"), cs)["d2"].alias("d2")).orderBy(
            F.desc("d2")
        ).first()
        if far is not None and far["d2"] > 1e-18:
            centers[ci][j] = list(far["v"])
            moved.add(ci)
    return moved


def _inertias(pts: DataFrame, centers) -> list[float]:
    lit = _centers_lit(centers, 3)
    near = pts.select(F.posexplode(F.transform(lit, lambda cs: _nearest(F.col("v"), cs))).alias("a", "n"))
    rows = near.groupBy("a").agg(F.sum("n.d2").alias("inertia")).collect()
    out = [0.0] * len(centers)
    for r in rows:
        out[r["a"]] = float(r["inertia"])
    return out


def fit_kmeans(
    df: DataFrame,
    key: str,
    features: list[str],
    ks: list[int],
    restarts: int = 10,
    seed: int = 42,
    max_iter: int = 300,
) -> dict[int, KMeansFit]:
    """Best-of-``restarts`` k-means for every k in ``ks``, fitted together.

    Returns, per k, the restart with the least inertia (sum of squared
    distances to the own centroid). Only centroids reach the driver.
    """
    pts = _points(df, key, features).persist()
    cands = [(k, r) for k in ks for r in range(restarts)]
    centers = _seed_centers(pts, cands, seed)
    centers, iters = _lloyd(pts, cands, centers, max_iter)
    inert = _inertias(pts, centers)
    best: dict[int, KMeansFit] = {}
    for i, (k, r) in enumerate(cands):
        fit = KMeansFit(k, r, centers[i], inert[i], iters[i])
        if k not in best or fit.inertia < best[k].inertia:
            best[k] = fit
    pts.unpersist()
    return best


def assign_segments(df: DataFrame, key: str, features: list[str], fit: KMeansFit, out: str = "neighborhood_cluster") -> DataFrame:
    """Label each row with its nearest centroid of ``fit``; segments are
    renumbered 0..k-1 by their smallest member key, so equal fits give
    equal labels."""
    cs = _centers_lit(fit.centers, 2)
    v = F.array(*[F.col(c).cast("double") for c in features])
    lab = df.withColumn("_seg", _nearest(v, cs)["idx"])
    first = lab.groupBy("_seg").agg(F.min(key).alias("_first"))
    first = first.select(
        "_seg",
        (F.row_number().over(Window.orderBy("_first")) - 1).cast("int").alias(out),
    )
    return lab.join(F.broadcast(first), "_seg").drop("_seg")


def fill_segments(segmented: DataFrame, key: str, features: list[str], k: int, out: str = "neighborhood_cluster") -> DataFrame:
    """Use all k segments where rows have fewer distinct points: rows that repeat
    another's point, the first by key, get the empty segments. Both segments
    then lie on that point, so every row stays in a nearest one."""
    used = segmented.agg(F.max(out)).first()[0]
    missing = 0 if used is None else k - 1 - used
    if missing <= 0:
        return segmented
    at_point = Window.partitionBy(*features).orderBy(key)
    repeats = segmented.select(key, F.row_number().over(at_point).alias("_copy"), *features).filter("_copy > 1")
    moved = repeats.orderBy(key).limit(missing).select(key, (F.row_number().over(Window.orderBy(key)) + used).cast("int").alias("_moved"))
    filled = segmented.join(F.broadcast(moved), key, "left").withColumn(out, F.coalesce("_moved", out))
    return filled.drop("_moved")


def kmeans_segments(df: DataFrame, key: str, features: list[str], k: int = 3, restarts: int = 10, seed: int = 42, max_iter: int = 300) -> DataFrame:
    """Segment rows with the best of ``restarts`` seeded k-means fits."""
    fit = fit_kmeans(df, key, features, [k], restarts, seed, max_iter)[k]
    return fill_segments(assign_segments(df, key, features, fit), key, features, k)


# -- silhouette ---------------------------------------------------------------

_SUMS_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("li", T.IntegerType()),
        T.StructField("own", T.LongType()),
        T.StructField("other", T.LongType()),
        T.StructField("dsum", T.DoubleType()),
        T.StructField("cnt", T.LongType()),
    ]
)


def _block_sums(batches):
    """Per query point, labelling and reference label: the sum of Euclidean
    distances to the reference block's points with that label, and their
    number."""
    for pdf in batches:
        out = []
        for q, r in zip(pdf["q"], pdf["r"]):
            qk = np.array([p["key"] for p in q], dtype=object)
            qv = np.array([p["v"] for p in q], dtype=float)
            ql = np.array([p["labels"] for p in q], dtype=np.int64)
            rv = np.array([p["v"] for p in r], dtype=float)
            rl = np.array([p["labels"] for p in r], dtype=np.int64)
            d = np.sqrt(((qv[:, None, :] - rv[None, :, :]) ** 2).sum(-1))
            for li in range(rl.shape[1]):
                for lab in np.unique(rl[:, li]):
                    m = rl[:, li] == lab
                    out.append(
                        pd.DataFrame(
                            {
                                "key": qk,
                                "li": np.full(len(qk), li, dtype=np.int32),
                                "own": ql[:, li],
                                "other": np.full(len(qk), lab, dtype=np.int64),
                                "dsum": d[:, m].sum(1),
                                "cnt": np.full(len(qk), int(m.sum()), dtype=np.int64),
                            }
                        )
                    )
        if out:
            yield pd.concat(out, ignore_index=True)


def _blocks(df: DataFrame, nblocks: int) -> DataFrame:
    return df.groupBy(F.pmod(F.xxhash64("key"), F.lit(nblocks)).alias("b")).agg(
        F.collect_list(F.struct("key", "v", "labels")).alias("pts")
    )


def silhouette_values(query: DataFrame, ref: DataFrame, block_size: int = 2048) -> DataFrame:
    """Per-point silhouette of ``query`` rows against all ``ref`` rows, for
    every labelling at once.

    Both frames have ``key`` (string, unique), ``v`` (array<double>) and
    ``labels`` (array<long>, one label per labelling). Points are packed in
    blocks of about ``block_size``; each task compares one query block with
    one reference block. Returns ``key, li, s``.
    """
    nq = max(1, math.ceil(query.count() / block_size))
    nr = max(1, math.ceil(ref.count() / block_size))
    qb = _blocks(query, nq).select(F.col("b").alias("qb"), F.col("pts").alias("q"))
    rb = _blocks(ref, nr).select(F.col("b").alias("rb"), F.col("pts").alias("r"))
    pairs = qb.withColumn("rb", F.explode(F.sequence(F.lit(0), F.lit(nr - 1)))).join(rb, "rb")
    sums = pairs.select("q", "r").mapInPandas(_block_sums, _SUMS_SCHEMA)
    per = sums.groupBy("key", "li", "own", "other").agg(F.sum("dsum").alias("d"), F.sum("cnt").alias("n"))
    own = per.where(F.col("own") == F.col("other")).select(
        "key", "li", (F.col("n") - 1).alias("n_own"), F.when(F.col("n") > 1, F.col("d") / (F.col("n") - 1)).alias("a")
    )
    oth = (
        per.where(F.col("own") != F.col("other"))
        .groupBy("key", "li")
        .agg(F.min(F.col("d") / F.col("n")).alias("b"))
    )
    return own.join(oth, ["key", "li"], "left").select(
        "key",
        "li",
        F.when((F.col("n_own") == 0) | F.col("b").isNull(), F.lit(0.0))
        .when(F.greatest("a", "b") == 0, F.lit(0.0))
        .otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b"))
        .alias("s"),
    )


def _labelled_points(df: DataFrame, key: str, features: list[str], labels: list[str]) -> DataFrame:
    return df.select(
        F.col(key).cast("string").alias("key"),
        F.array(*[F.col(c).cast("double") for c in features]).alias("v"),
        F.array(*[F.col(c).cast("long") for c in labels]).alias("labels"),
    )


def silhouettes(df: DataFrame, key: str, features: list[str], labels: list[str], sample: int | None = None, seed: int = 42) -> list[float]:
    """Mean Euclidean silhouette of each labelling column in ``labels``;
    -1 for a labelling with a single label.

    With ``sample``, the mean is over a seeded sample of that many distinct
    points (those with the smallest seeded hash), each scored against all
    points; it is exact when there are at most ``sample`` points.
    """
    pts = _labelled_points(df, key, features, labels).persist()
    distinct = pts.agg(
        *[F.count_distinct(F.col("labels")[i]).alias(f"n{i}") for i in range(len(labels))]
    ).first()
    query = pts
    if sample is not None:
        query = pts.orderBy(F.xxhash64(F.lit(seed), F.col("key")), "key").limit(sample)
    vals = silhouette_values(query, pts)
    means = {r["li"]: r["m"] for r in vals.groupBy("li").agg(F.avg("s").alias("m")).collect()}
    pts.unpersist()
    return [
        -1.0 if distinct[f"n{i}"] < 2 else float(means.get(i, 0.0)) for i in range(len(labels))
    ]


def silhouette(df: DataFrame, key: str, features: list[str], label: str) -> DataFrame:
    """Mean Euclidean silhouette of one labelling, as a one-row table."""
    v = silhouettes(df, key, features, [label])[0]
    return df.sparkSession.createDataFrame([(v,)], "silhouette double")


def sampled_silhouette(df: DataFrame, key: str, features: list[str], label: str, sample: int = 10_000, seed: int = 42) -> DataFrame:
    """Silhouette over a seeded sample of points scored against all points."""
    v = silhouettes(df, key, features, [label], sample=sample, seed=seed)[0]
    return df.sparkSession.createDataFrame([(v,)], "silhouette double")


def best_k(curve: DataFrame) -> DataFrame:
    """Mark the k with the highest silhouette, ties to the smallest k."""
    best = curve.orderBy(F.desc("silhouette"), "k").limit(1).select("k").scalar()
    return curve.withColumn("is_best", F.col("k") == best).orderBy("k")


def k_sweep(df: DataFrame, key: str, features: list[str], k_max: int = 8, restarts: int = 10, seed: int = 42, max_iter: int = 300):
    """Inertia and silhouette for k = 2 .. min(k_max, n - 1).

    Returns the curve (``k, inertia, silhouette``) and the best fit per k.
    All k are fitted together and scored in one silhouette pass.
    """
    spark = df.sparkSession
    n = df.count()
    ks = list(range(2, min(k_max, n - 1) + 1))
    schema = "k int, inertia double, silhouette double"
    if not ks:
        return spark.createDataFrame([], schema), {}
    fits = fit_kmeans(df, key, features, ks, restarts, seed, max_iter)
    lab = df
    for k in ks:
        lab = lab.withColumn(f"_k{k}", _nearest(F.array(*[F.col(c).cast("double") for c in features]), _centers_lit(fits[k].centers, 2))["idx"])
    sils = silhouettes(lab, key, features, [f"_k{k}" for k in ks])
    rows = [(k, float(fits[k].inertia), sils[i]) for i, k in enumerate(ks)]
    return spark.createDataFrame(rows, schema), fits


def segment_profiles(areas: DataFrame, label: str = "neighborhood_cluster", measures=("issue_count", "cluster_count", "avg_severity", "temp_issue_ratio")) -> DataFrame:
    """Per segment: number of areas and the plain mean of each measure."""
    return areas.groupBy(label).agg(
        F.count(F.lit(1)).cast("long").alias("areas"),
        *[F.avg(F.col(m).cast("double")).alias(m) for m in measures],
    )
