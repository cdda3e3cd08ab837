"""Exact density clustering (DBSCAN) of points as Spark joins and aggregations.

Definition (Ester et al., 1996): a point is *core* when at least
``min_samples`` points, itself and exact copies included, lie within Euclidean
distance ``eps``. Clusters are the connected components of core points, two
cores being linked when within ``eps``. Clusters are numbered 0, 1, ... in
increasing order of their smallest core id. A non-core point within ``eps``
of a core point is a *border* point of the smallest such cluster; every other
point is *noise* (-1).

Nothing here lists all neighbour pairs: with ``eps`` half a standard
deviation, pairs grow quadratically, and a single crowded spot may hold a
large share of all points. The method follows the grid approach of Gan and
Tao (SIGMOD 2015):

1. Points collapse to distinct locations with weights, then to square cells
   of side ``0.7 eps``; any two points of a cell are within ``eps`` and every
   neighbour lies in the surrounding 5 x 5 block of cells.
2. A cell holding at least ``min_samples`` points makes all of them core.
   Points of sparser cells count their neighbours against a quadtree of tile
   summaries (weight and bounding box per tile): a tile entirely inside the
   ``eps`` circle adds its weight, one entirely outside adds nothing, and
   only tiles crossing the circle are split further. Once the remaining
   comparisons fit a fixed budget they are made against the distinct
   locations directly. A point stops as soon as it is decided.
3. Two neighbouring cells are linked when some pair of their core points is
   within ``eps``. Pairs of core tiles are accepted as soon as one of their
   extreme points (eight per tile) lie within ``eps``, rejected when their
   bounding boxes are farther apart than ``eps``, and split otherwise.
4. Connected components of the cell graph come from iterated min-label
   propagation with pointer jumping (Kiveris et al., SoCC 2014); every round
   is checkpointed and a run that does not converge raises an error.
5. Border points are decided against core tiles the same way as in step 2.

The main stages are written to a run folder and read back, which cuts
lineage and lets a stopped run resume from its last finished stage. Tiles
are summarised only when a refinement asks for them.

With ``rho`` set, step 3 also accepts a tile pair whose boxes are within
``eps`` and whose diameters add at most ``rho * eps`` to that distance: the
rho-approximate DBSCAN of Gan and Tao, which never needs exact point pairs
when linking cells. Core points and border points stay exact.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import BROADCAST_ROW_LIMIT, checkpoint_root, small_side, stage_table

CELL_RATIO = 0.7  # cell side as a fraction of eps; the cell diagonal is < eps

_DIRS = ("xmin", "xmax", "ymin", "ymax", "smin", "smax", "dmin", "dmax")


def _dir_value(d: str, x: Column, y: Column) -> Column:
    axis = d[0]
    if axis == "x":
        return x
    if axis == "y":
        return y
    if axis == "s":
        return x + y
    return x - y


@dataclass
class DensityParams:
    eps: float = 0.5
    min_samples: int = 10
    levels: int = 10
    rho: float | None = None
    max_rounds: int = 64
    exact_budget: int = 20_000_000


def _offsets(radius: int, half: bool = False) -> Column:
    pairs = [
        (dx, dy)
        for dx in range(-radius, radius + 1)
        for dy in range(-radius, radius + 1)
        if not half or (dx > 0 or (dx == 0 and dy > 0))
    ]
    return F.array(
        *[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in pairs]
    )


def _child_offsets() -> Column:
    return F.array(
        *[
            F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"))
            for a in (0, 1)
            for b in (0, 1)
        ]
    )


def _sq(c: Column) -> Column:
    return c * c


def _point_box_d2(px, py, x0, x1, y0, y1) -> tuple[Column, Column]:
    """Squared smallest and largest distance from a point to a box."""
    zero = F.lit(0.0)
    dxn = F.greatest(x0 - px, px - x1, zero)
    dyn = F.greatest(y0 - py, py - y1, zero)
    dxf = F.greatest(px - x0, x1 - px)
    dyf = F.greatest(py - y0, y1 - py)
    return _sq(dxn) + _sq(dyn), _sq(dxf) + _sq(dyf)


def _box_box_min_d2(a, b) -> Column:
    zero = F.lit(0.0)
    dx = F.greatest(F.col(f"{a}x0") - F.col(f"{b}x1"), F.col(f"{b}x0") - F.col(f"{a}x1"), zero)
    dy = F.greatest(F.col(f"{a}y0") - F.col(f"{b}y1"), F.col(f"{b}y0") - F.col(f"{a}y1"), zero)
    return _sq(dx) + _sq(dy)


def _box_diag(p) -> Column:
    return F.sqrt(
        _sq(F.col(f"{p}x1") - F.col(f"{p}x0")) + _sq(F.col(f"{p}y1") - F.col(f"{p}y0"))
    )



def _materialize(df: DataFrame) -> DataFrame:
    """Compute a loop state once into the checkpoint folder and continue from
    the written copy: later rounds neither recompute it nor carry its plan."""
    return df.checkpoint(eager=True)


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROW_LIMIT else df


class _Run:
    """One clustering run: its parameters, run folder and stage tables."""

    def __init__(self, spark: SparkSession, params: DensityParams, run_dir: str | None):
        self.spark = spark
        self.p = params
        self.eps2 = params.eps * params.eps
        self.side = params.eps * CELL_RATIO
        ckpt = checkpoint_root(spark)
        root = run_dir or f"{ckpt}/dbscan-{uuid.uuid4().hex}"
        self.dir = root.rstrip("/")

    def stage(self, name: str, build) -> DataFrame:
        return stage_table(self.spark, f"{self.dir}/{name}", build)

    # -- step 1: locations, cells and tile summaries ------------------------

    def locations(self, points: DataFrame, x: str, y: str, id_col: str) -> DataFrame:
        """Distinct locations with their weight, smallest id, cell and the
        finest tile they fall in."""
        loc = points.groupBy(F.col(x).alias("x"), F.col(y).alias("y")).agg(
            F.count(F.lit(1)).alias("w"), F.min(id_col).alias("min_id")
        )
        tx = F.col("x") / F.lit(self.side)
        ty = F.col("y") / F.lit(self.side)
        fine = F.lit(float(1 << self.p.levels))
        return loc.select(
            "x",
            "y",
            "w",
            "min_id",
            F.floor(tx).cast("long").alias("ci"),
            F.floor(ty).cast("long").alias("cj"),
            F.floor(tx * fine).cast("long").alias("fi"),
            F.floor(ty * fine).cast("long").alias("fj"),
        )

    def key_at(self, lvl: int) -> list[Column]:
        """Tile key (i, j) of a location at level ``lvl`` (0 = cells)."""
        sh = self.p.levels - lvl
        return [F.shiftright("fi", sh).alias("i"), F.shiftright("fj", sh).alias("j")]

    def tiles(self, locs: DataFrame, lvl: int, core: bool, keys: DataFrame | None = None) -> DataFrame:
        """Tile summaries at one level: i, j, w, x0, x1, y0, y1 and, for core
        tiles, the eight extreme points (``reps``) and the smallest id. With
        ``keys``, only the tiles (i, j) listed there."""
        aggs = [
            F.sum("w").alias("w"),
            F.min("x").alias("x0"),
            F.max("x").alias("x1"),
            F.min("y").alias("y0"),
            F.max("y").alias("y1"),
        ]
        if core:
            pt = F.struct(F.col("x").alias("x"), F.col("y").alias("y"))
            for d in _DIRS:
                v = _dir_value(d, F.col("x"), F.col("y"))
                fn = F.min_by if d.endswith("min") else F.max_by
                aggs.append(fn(pt, v).alias(f"r_{d}"))
            aggs.append(F.min("min_id").alias("min_id"))
        at = locs.select(*self.key_at(lvl), "x", "y", "w", "min_id")
        if keys is not None:
            at = at.join(small_side(keys.select("i", "j").distinct()), ["i", "j"], "left_semi")
        t = at.groupBy("i", "j").agg(*aggs)
        if core:
            t = t.withColumn("reps", F.array(*[F.col(f"r_{d}") for d in _DIRS])).drop(
                *[f"r_{d}" for d in _DIRS]
            )
        return t

    def tile_levels(self, locs: DataFrame, core: bool, first: DataFrame | None = None):
        """Summaries of the tiles that a refinement asks for, by level; ``first`` holds level 0."""

        def get(lvl: int, keys: DataFrame) -> DataFrame:
            if lvl == 0 and first is not None:
                return first
            return self.tiles(locs, lvl, core, keys).persist()

        return get

    def locs_at(self, locs: DataFrame, lvl: int, prefix: str = "q") -> DataFrame:
        return locs.select(
            *self.key_at(lvl),
            F.col("x").alias(f"{prefix}x"),
            F.col("y").alias(f"{prefix}y"),
            F.col("w").alias(f"{prefix}w"),
        )

    # -- step 2: core flags for points of sparse cells ----------------------

    def core_counts(self, sparse: DataFrame, locs: DataFrame, cells: DataFrame) -> DataFrame:
        """(x, y, core) for every location of a sparse cell."""
        m = self.p.min_samples
        eps2 = F.lit(self.eps2)
        cand = sparse.select("x", "y", "ci", "cj", F.explode(_offsets(2)).alias("o")).select(
            "x", "y", (F.col("ci") + F.col("o.dx")).alias("i"), (F.col("cj") + F.col("o.dy")).alias("j")
        )
        # When comparing every sparse location with every location of its 25
        # surrounding cells fits the budget, do exactly that in one pass.
        cw = cells.select(F.col("ci").alias("i"), F.col("cj").alias("j"), F.col("cw").alias("w"))
        stats = cand.join(cw, ["i", "j"]).agg(
            F.count(F.lit(1)).alias("n"), F.sum("w").alias("work")
        ).first()
        if stats["work"] is None or stats["work"] <= self.p.exact_budget:
            return self._exact_counts(cand, locs, 0, stats["n"], sparse.select("x", "y", F.lit(0).cast("long").alias("acc")))
        tiles = self.tile_levels(locs, core=False)
        acc = sparse.select("x", "y", F.lit(0).cast("long").alias("acc"))
        decided = []
        for lvl in range(0, self.p.levels + 1):
            j = cand.join(tiles(lvl, cand), ["i", "j"])
            mind2, maxd2 = _point_box_d2(F.col("x"), F.col("y"), F.col("x0"), F.col("x1"), F.col("y0"), F.col("y1"))
            j = _materialize(
                j.select("x", "y", "i", "j", "w", (maxd2 <= eps2).alias("inside"), ((mind2 <= eps2) & (maxd2 > eps2)).alias("cross"))
            )
            per = j.groupBy("x", "y").agg(
                F.sum(F.when(F.col("inside"), F.col("w")).otherwise(0)).alias("ins"),
                F.sum(F.when(F.col("cross"), F.col("w")).otherwise(0)).alias("crs"),
            )
            st = acc.join(per, ["x", "y"], "left").select(
                "x",
                "y",
                (F.col("acc") + F.coalesce("ins", F.lit(0))).alias("acc"),
                F.coalesce("crs", F.lit(0)).alias("crs"),
            )
            st = _materialize(
                st.withColumn(
                    "state",
                    F.when(F.col("acc") >= m, F.lit(1)).when(F.col("acc") + F.col("crs") < m, F.lit(0)),
                )
            )
            decided.append(st.where(F.col("state").isNotNull()).select("x", "y", (F.col("state") == 1).alias("core")))
            acc = st.where(F.col("state").isNull()).select("x", "y", "acc")
            crossing = j.where("cross").select("x", "y", "i", "j", "w").join(acc.select("x", "y"), ["x", "y"], "left_semi")
            stats = crossing.agg(F.count(F.lit(1)).alias("n"), F.sum("w").alias("work")).first()
            if stats["n"] == 0:
                break
            if lvl == self.p.levels or stats["work"] <= self.p.exact_budget:
                decided.append(self._exact_counts(crossing.drop("w"), locs, lvl, stats["n"], acc))
                break
            cand = crossing.select("x", "y", "i", "j", F.explode(_child_offsets()).alias("o")).select(
                "x", "y", (F.col("i") * 2 + F.col("o.dx")).alias("i"), (F.col("j") * 2 + F.col("o.dy")).alias("j")
            )
        out = decided[0]
        for d in decided[1:]:
            out = out.unionByName(d)
        return out

    def _exact_counts(self, cand: DataFrame, locs: DataFrame, lvl: int, n: int, acc: DataFrame) -> DataFrame:
        """Finish counting by comparing with the locations of the candidate
        tiles at ``lvl``; ``acc`` holds the weight already counted."""
        eps2 = F.lit(self.eps2)
        near = (
            self.locs_at(locs, lvl)
            .join(_maybe_broadcast(cand, n), ["i", "j"])
            .where(_sq(F.col("qx") - F.col("x")) + _sq(F.col("qy") - F.col("y")) <= eps2)
        )
        extra = near.groupBy("x", "y").agg(F.sum("qw").alias("extra"))
        return acc.join(extra, ["x", "y"], "left").select(
            "x", "y", ((F.col("acc") + F.coalesce("extra", F.lit(0))) >= self.p.min_samples).alias("core")
        )

    # -- step 3: links between neighbouring core cells ----------------------

    @staticmethod
    def _side(t: DataFrame, p: str) -> DataFrame:
        cols = [F.col("i").alias(f"{p}i"), F.col("j").alias(f"{p}j"), F.col("w").alias(f"{p}w")]
        cols += [F.col(c).alias(f"{p}{c}") for c in ("x0", "x1", "y0", "y1", "reps")]
        return t.select(*cols)

    def links(self, cells: DataFrame, core_locs: DataFrame) -> DataFrame:
        """Pairs of distinct core cells (ai, aj, bi, bj) that are linked."""
        eps = self.p.eps
        eps2 = F.lit(self.eps2)
        tiles = self.tile_levels(core_locs, core=True, first=cells)
        keys = cells.select("i", "j")
        pairs = (
            keys.select(F.col("i").alias("ai"), F.col("j").alias("aj"), F.explode(_offsets(2, half=True)).alias("o"))
            .select("ai", "aj", (F.col("ai") + F.col("o.dx")).alias("bi"), (F.col("aj") + F.col("o.dy")).alias("bj"))
            .join(keys.select(F.col("i").alias("bi"), F.col("j").alias("bj")), ["bi", "bj"])
        )
        roots = ["rai", "raj", "rbi", "rbj"]
        pend = pairs.select(
            F.col("ai").alias("rai"), F.col("aj").alias("raj"), F.col("bi").alias("rbi"), F.col("bj").alias("rbj"),
            "ai", "aj", "bi", "bj",
        )
        linked = []
        for lvl in range(0, self.p.levels + 1):
            both = pend.select(F.col("ai").alias("i"), F.col("aj").alias("j")).union(pend.select("bi", "bj"))
            level = tiles(lvl, both)
            j = pend.join(self._side(level, "a"), ["ai", "aj"]).join(self._side(level, "b"), ["bi", "bj"])
            close = F.exists(
                "areps",
                lambda u: F.exists("breps", lambda v: _sq(u["x"] - v["x"]) + _sq(u["y"] - v["y"]) <= eps2),
            )
            mind2 = _box_box_min_d2("a", "b")
            accept = close
            if self.p.rho is not None:
                reach = F.sqrt(mind2) + _box_diag("a") + _box_diag("b")
                accept = accept | ((mind2 <= eps2) & (reach <= F.lit(eps * (1 + self.p.rho))))
            j = _materialize(
                j.select(*roots, "ai", "aj", "bi", "bj", "aw", "bw", accept.alias("acc"), (mind2 > eps2).alias("rej"))
            )
            got = j.where("acc").select(*roots).distinct()
            linked.append(got)
            rest = j.where(~F.col("acc") & ~F.col("rej")).join(got, roots, "left_anti")
            rest = rest.select(*roots, "ai", "aj", "bi", "bj", "aw", "bw")
            stats = rest.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("aw") * F.col("bw")).alias("work")).first()
            if stats["n"] == 0:
                break
            exact_now = self.p.rho is None and (lvl == self.p.levels or stats["work"] <= self.p.exact_budget)
            if exact_now or lvl == self.p.levels:
                la = self.locs_at(core_locs, lvl, "a").withColumnsRenamed({"i": "ai", "j": "aj"})
                lb = self.locs_at(core_locs, lvl, "b").withColumnsRenamed({"i": "bi", "j": "bj"})
                ra = rest.select(*roots, "ai", "aj", "bi", "bj")
                near = (
                    la.join(_maybe_broadcast(ra, stats["n"]), ["ai", "aj"])
                    .join(lb, ["bi", "bj"])
                    .where(_sq(F.col("ax") - F.col("bx")) + _sq(F.col("ay") - F.col("by")) <= eps2)
                    .select(*roots)
                    .distinct()
                )
                linked.append(near)
                break
            ch = _child_offsets()
            pend = (
                rest.select(*roots, "ai", "aj", "bi", "bj", F.explode(ch).alias("oa"))
                .select(*roots, "bi", "bj", (F.col("ai") * 2 + F.col("oa.dx")).alias("ai"), (F.col("aj") * 2 + F.col("oa.dy")).alias("aj"))
                .select(*roots, "ai", "aj", "bi", "bj", F.explode(ch).alias("ob"))
                .select(*roots, "ai", "aj", (F.col("bi") * 2 + F.col("ob.dx")).alias("bi"), (F.col("bj") * 2 + F.col("ob.dy")).alias("bj"))
            )
        out = linked[0]
        for d in linked[1:]:
            out = out.unionByName(d)
        return out.distinct().select(
            F.col("rai").alias("ai"), F.col("raj").alias("aj"), F.col("rbi").alias("bi"), F.col("rbj").alias("bj")
        )

    # -- step 4: connected components of the cell graph ---------------------

    def components(self, keys: DataFrame, links: DataFrame) -> DataFrame:
        """Component id (smallest member key) for every core cell (i, j)."""

        def key(i: str, j: str) -> Column:
            return F.struct(F.col(i).alias("i"), F.col(j).alias("j"))

        if links.isEmpty():
            return keys.select("i", "j", key("i", "j").alias("comp"))
        edges = links.select(key("ai", "aj").alias("u"), key("bi", "bj").alias("v"))
        edges = _materialize(edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))))
        lab = _materialize(keys.select(key("i", "j").alias("u")).withColumn("lab", F.col("u")))
        for _ in range(self.p.max_rounds):
            nb = edges.join(lab, "u").groupBy(F.col("v").alias("u")).agg(F.min("lab").alias("nb"))
            step = lab.join(nb, "u", "left").select("u", F.least("lab", F.coalesce("nb", "lab")).alias("lab"))
            jump = step.join(
                step.select(F.col("u").alias("lab"), F.col("lab").alias("lab2")), "lab", "left"
            ).select("u", F.least("lab", F.coalesce("lab2", "lab")).alias("lab"))
            jump = _materialize(jump)
            changed = (
                jump.join(lab.withColumnRenamed("lab", "old"), "u")
                .where(F.col("lab") != F.col("old"))
                .limit(1)
                .count()
            )
            lab = jump
            if changed == 0:
                return lab.select(F.col("u.i").alias("i"), F.col("u.j").alias("j"), F.col("lab").alias("comp"))
        raise RuntimeError(f"cell grouping did not converge in {self.p.max_rounds} rounds")

    # -- step 5: border points ----------------------------------------------

    def borders(self, noncore: DataFrame, cells: DataFrame, cell_cluster: DataFrame, core_locs: DataFrame) -> DataFrame:
        """Smallest reachable cluster for each non-core location (x, y)."""
        eps2 = F.lit(self.eps2)
        tiles = self.tile_levels(core_locs, core=True, first=cells)
        cand = (
            noncore.select("x", "y", "ci", "cj", F.explode(_offsets(2)).alias("o"))
            .select("x", "y", (F.col("ci") + F.col("o.dx")).alias("i"), (F.col("cj") + F.col("o.dy")).alias("j"))
            .join(cell_cluster.select("i", "j", "cluster"), ["i", "j"])
        )
        found = []
        best = None
        for lvl in range(0, self.p.levels + 1):
            j = cand.join(tiles(lvl, cand).select("i", "j", "w", "x0", "x1", "y0", "y1", "reps"), ["i", "j"])
            if best is not None:
                j = j.join(best, ["x", "y"], "left").where(
                    F.col("best").isNull() | (F.col("cluster") < F.col("best"))
                ).drop("best")
            mind2, maxd2 = _point_box_d2(F.col("x"), F.col("y"), F.col("x0"), F.col("x1"), F.col("y0"), F.col("y1"))
            near = F.exists("reps", lambda r: _sq(r["x"] - F.col("x")) + _sq(r["y"] - F.col("y")) <= eps2)
            j = _materialize(
                j.select("x", "y", "cluster", "i", "j", "w", ((maxd2 <= eps2) | near).alias("acc"), (mind2 > eps2).alias("rej"))
            )
            got = j.where("acc").groupBy("x", "y").agg(F.min("cluster").alias("best"))
            found.append(got)
            best = got if best is None else best.unionByName(got).groupBy("x", "y").agg(F.min("best").alias("best"))
            best = _materialize(best)
            rest = j.where(~F.col("acc") & ~F.col("rej")).select("x", "y", "cluster", "i", "j", "w")
            rest = _materialize(
                rest.join(best, ["x", "y"], "left")
                .where(F.col("best").isNull() | (F.col("cluster") < F.col("best")))
                .drop("best")
            )
            stats = rest.agg(F.count(F.lit(1)).alias("n"), F.sum("w").alias("work")).first()
            if stats["n"] == 0:
                break
            if lvl == self.p.levels or stats["work"] <= self.p.exact_budget:
                hit = (
                    self.locs_at(core_locs, lvl)
                    .join(_maybe_broadcast(rest.drop("w"), stats["n"]), ["i", "j"])
                    .where(_sq(F.col("qx") - F.col("x")) + _sq(F.col("qy") - F.col("y")) <= eps2)
                    .groupBy("x", "y")
                    .agg(F.min("cluster").alias("best"))
                )
                best = best.unionByName(hit)
                break
            cand = rest.select("x", "y", "cluster", "i", "j", F.explode(_child_offsets()).alias("o")).select(
                "x", "y", "cluster", (F.col("i") * 2 + F.col("o.dx")).alias("i"), (F.col("j") * 2 + F.col("o.dy")).alias("j")
            )
        return best.groupBy("x", "y").agg(F.min("best").alias("cluster"))


def dbscan(
    points: DataFrame,
    x: str = "z_lon",
    y: str = "z_lat",
    id_col: str = "label_id",
    eps: float = 0.5,
    min_samples: int = 10,
    levels: int = 10,
    rho: float | None = None,
    run_dir: str | None = None,
    max_rounds: int = 64,
    exact_budget: int = 20_000_000,
) -> DataFrame:
    """Label every row of ``points`` with ``issue_cluster`` and ``role``.

    ``x`` and ``y`` are the (already scaled) coordinates; ``id_col`` orders
    clusters by their smallest core id. Rows at one location share a label.
    ``run_dir`` names a folder for the stage tables; reusing it resumes a
    stopped run. ``rho`` switches linking to the rho-approximate rule.
    ``exact_budget`` bounds the point comparisons made at once before a
    refinement switches to exact distances.
    """
    spark = points.sparkSession
    params = DensityParams(eps, min_samples, levels, rho, max_rounds, exact_budget)
    run = _Run(spark, params, run_dir)
    m = min_samples

    locs = run.stage("locations", lambda: run.locations(points, x, y, id_col))
    cells = _materialize(locs.groupBy("ci", "cj").agg(F.sum("w").alias("cw")))
    n_cells = cells.count()

    def within(some_cells: DataFrame) -> DataFrame:
        # One cell may hold most locations: these stay where they are as long as the cells are few.
        return locs.join(_maybe_broadcast(some_cells, n_cells), ["ci", "cj"], "left_semi")

    sparse = within(cells.where(F.col("cw") < m))

    def _core_flags() -> DataFrame:
        if sparse.isEmpty():
            return locs.limit(0).select("x", "y", F.lit(True).alias("core"))
        return run.core_counts(sparse, locs, cells)

    flags = run.stage("sparse_core", _core_flags)
    dense_locs = within(cells.where(F.col("cw") >= m))
    core_sparse = sparse.join(flags.where("core"), ["x", "y"], "left_semi")
    core_locs = dense_locs.unionByName(core_sparse)
    core_cells = run.stage("core_cells", lambda: run.tiles(core_locs, 0, core=True))

    def _clusters() -> DataFrame:
        links = run.links(core_cells, core_locs)
        comp = run.components(core_cells.select("i", "j"), links)
        comp = comp.join(core_cells.select("i", "j", "min_id"), ["i", "j"])
        first = comp.groupBy("comp").agg(F.min("min_id").alias("first_id"))
        # One row per cluster: few rows, numbered in one small window.
        first = first.withColumn(
            "cluster",
            (F.row_number().over(Window.orderBy("first_id", "comp")) - 1).cast("int"),
        )
        return comp.join(first.select("comp", "cluster"), "comp").select("i", "j", "cluster")

    cell_cluster = run.stage("cell_clusters", _clusters)

    def _sparse_labels() -> DataFrame:
        sl = sparse.join(flags, ["x", "y"])
        core_part = sl.where("core").join(
            cell_cluster.select(F.col("i").alias("ci"), F.col("j").alias("cj"), "cluster"),
            ["ci", "cj"],
        ).select("x", "y", "cluster", F.lit("core").alias("role"))
        noncore = sl.where(~F.col("core"))
        if noncore.isEmpty():
            return core_part
        b = run.borders(noncore, core_cells, cell_cluster, core_locs)
        nc = noncore.join(b, ["x", "y"], "left").select(
            "x",
            "y",
            F.coalesce("cluster", F.lit(-1)).cast("int").alias("cluster"),
            F.when(F.col("cluster").isNull(), "noise").otherwise("border").alias("role"),
        )
        return core_part.unionByName(nc)

    sparse_labels = run.stage("sparse_labels", _sparse_labels)

    # Cells: dense ones give their cluster to every point inside them.
    cell_info = cells.join(
        cell_cluster.select(F.col("i").alias("ci"), F.col("j").alias("cj"), "cluster"),
        ["ci", "cj"],
        "left",
    ).select("ci", "cj", (F.col("cw") >= m).alias("dense"), F.col("cluster").alias("cell_cluster"))
    side = F.lit(run.side)
    rows = points.withColumns(
        {
            "_ci": F.floor(F.col(x) / side).cast("long"),
            "_cj": F.floor(F.col(y) / side).cast("long"),
        }
    )
    info = small_side(cell_info.select(F.col("ci").alias("_ci"), F.col("cj").alias("_cj"), "dense", "cell_cluster"))
    lab = small_side(
        sparse_labels.select(
            F.col("x").alias("_x"), F.col("y").alias("_y"),
            F.col("cluster").alias("_sc"), F.col("role").alias("_sr"),
        )
    )
    out = rows.join(info, ["_ci", "_cj"], "left").join(
        lab, (rows[x] == F.col("_x")) & (rows[y] == F.col("_y")), "left"
    )
    cluster = F.when(F.col("dense"), F.col("cell_cluster")).otherwise(F.col("_sc")).cast("int")
    role = F.when(F.col("dense"), F.lit("core")).otherwise(F.col("_sr"))
    return out.withColumns({"issue_cluster": cluster, "role": role}).drop(
        "_ci", "_cj", "dense", "cell_cluster", "_x", "_y", "_sc", "_sr"
    )
