"""Placing points in area outlines.

The outlines are laid over a grid. A cell that no edge of an outline passes through
lies wholly inside or outside it, so its centre speaks for every point. In the
other cells a point is tested by the even-odd rule, against only those edges that lie
beside or right of the cell at its height. Each cell lists its outlines in one row, so the
join with the points keeps one row for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.values import is_finite, normalize_name
from ..session import small_side
from .maps import outlines

#: Cells along each axis of the outlines' common extent.
GRID = 256


def outline_edges(shapes: DataFrame) -> DataFrame:
    """One row for each edge of every ring: feature_id, part, ring, x1, y1, x2, y2.
    Open rings are closed."""
    rings = outlines(shapes).select("feature_id", F.posexplode("geometry").alias("part", "rings"))
    rings = rings.select("feature_id", "part", F.posexplode("rings").alias("ring", "points"))
    after = F.concat(F.slice("points", 2, F.size("points")), F.slice("points", 1, 1))
    edges = rings.select("feature_id", "part", "ring", F.explode(F.arrays_zip(F.col("points").alias("a"), after.alias("b"))).alias("e"))
    return edges.select(
        "feature_id", "part", "ring", F.col("e.a")[0].alias("x1"), F.col("e.a")[1].alias("y1"), F.col("e.b")[0].alias("x2"), F.col("e.b")[1].alias("y2")
    )


def contains(edges: Column, x: Column, y: Column) -> Column:
    """Whether a point lies inside the first ring of some part and inside none of the
    part's other rings. ``edges`` must hold all that a ray to the right can cross."""
    crossed = F.filter(
        edges, lambda e: ((e["y1"] > y) != (e["y2"] > y)) & (x < e["x1"] + F.try_divide((e["x2"] - e["x1"]) * (y - e["y1"]), e["y2"] - e["y1"]))
    )
    odd = lambda e: F.size(F.filter(crossed, lambda o: (o["part"] == e["part"]) & (o["ring"] == e["ring"]))) % 2 == 1
    hole = lambda e: F.exists(crossed, lambda o: (o["part"] == e["part"]) & (o["ring"] > 0) & odd(o))
    return F.exists(crossed, lambda e: (e["ring"] == 0) & odd(e) & ~hole(e))


class Grid:
    """Square numbering of the cells over a common extent."""

    def __init__(self, edges: DataFrame, cells: int = GRID):
        low_high = edges.agg(*(f(c) for c in ("x1", "y1") for f in (F.min, F.max))).first()
        low_x, high_x, low_y, high_y = (v if v is not None else 0.0 for v in low_high)
        self.low, self.size = (low_x, low_y), tuple((high - low) / cells or 1.0 for low, high in ((low_x, high_x), (low_y, high_y)))

    def cell(self, value: Column, axis: int) -> Column:
        return F.floor((value - self.low[axis]) / self.size[axis])

    def start(self, cell: Column, axis: int) -> Column:
        return self.low[axis] + cell * self.size[axis]


def outline_cells(edges: DataFrame, grid: Grid) -> DataFrame:
    """The cells (cx, cy) that outlines reach into, each with ``outlines``: feature_id,
    whole (the cell lies wholly inside) and otherwise the edges to test, by feature_id."""
    span = lambda low, high, axis: F.sequence(grid.cell(low, axis), grid.cell(high, axis))
    least, most = lambda c: F.least(f"{c}1", f"{c}2"), lambda c: F.greatest(f"{c}1", f"{c}2")
    crossed = edges.select("feature_id", span(least("x"), most("x"), 0).alias("xs"), F.explode(span(least("y"), most("y"), 1)).alias("cy"))
    crossed = crossed.select("feature_id", F.explode("xs").alias("cx"), "cy").distinct().withColumn("crossed", F.lit(True))
    boxes = edges.groupBy("feature_id").agg(span(F.min("x1"), F.max("x1"), 0).alias("xs"), span(F.min("y1"), F.max("y1"), 1).alias("ys"))
    cells = boxes.select("feature_id", "xs", F.explode("ys").alias("cy"))
    cells = cells.select("feature_id", F.explode("xs").alias("cx"), "cy").join(crossed, ["feature_id", "cx", "cy"], "left")

    # the edges at a cell's height, found by rows of cells, not cell by cell
    rows = edges.withColumn("cy", F.explode(span(least("y"), most("y"), 1))).withColumn("last", grid.cell(most("x"), 0))
    rows = rows.groupBy("feature_id", "cy").agg(F.collect_list(F.struct("part", "ring", "x1", "y1", "x2", "y2", "last")).alias("edges"))
    cells = cells.join(rows, ["feature_id", "cy"]).withColumn("edges", F.filter("edges", lambda e: e["last"] >= F.col("cx")))
    middle = [grid.start(F.col(c) + 0.5, axis) for axis, c in enumerate(("cx", "cy"))]
    cells = cells.withColumn("whole", F.col("crossed").isNull() & contains(F.col("edges"), *middle))
    cells = cells.filter(F.col("crossed") | F.col("whole"))
    one = F.struct("feature_id", "whole", F.when(~F.col("whole"), F.col("edges")).alias("edges"))
    return cells.groupBy("cx", "cy").agg(F.array_sort(F.collect_list(one)).alias("outlines"))


def locate(points: DataFrame, shapes: DataFrame, cells: int = GRID) -> DataFrame:
    """``points`` with feature_id: the outline that holds (longitude, latitude), the
    smallest of several; null outside all of them or without a finite location."""
    edges = outline_edges(shapes).persist()
    grid = Grid(edges, cells)
    x, y = F.col("longitude"), F.col("latitude")
    finite = is_finite("longitude") & is_finite("latitude")
    placed = points.withColumns({"_cx": F.when(finite, grid.cell(x, 0)), "_cy": F.when(finite, grid.cell(y, 1))})
    index = small_side(outline_cells(edges, grid).withColumnsRenamed({"cx": "_cx", "cy": "_cy", "outlines": "_outlines"}))
    holding = F.filter("_outlines", lambda o: o["whole"] | contains(o["edges"], x, y))
    found = placed.join(index, ["_cx", "_cy"], "left")
    return found.select(*points.columns, F.get(holding, F.lit(0))["feature_id"].alias("feature_id"))


def check_locations(reports: DataFrame, shapes: DataFrame) -> DataFrame:
    """Every report with the outline it lies in and whether that is the area it names:
    no_location, outside, no_name, agrees or differs."""
    names = outlines(shapes).select("feature_id", F.col("name_norm").alias("outline_name"))
    found = locate(reports, shapes).join(small_side(names), "feature_id", "left")
    verdict = (
        F.when(~(is_finite("longitude") & is_finite("latitude")), "no_location")
        .when(F.col("feature_id").isNull(), "outside")
        .when(F.col("neighborhood").isNull() | F.col("outline_name").isNull(), "no_name")
        .when(normalize_name("neighborhood") == F.col("outline_name"), "agrees")
        .otherwise("differs")
    )
    return found.select("label_id", "neighborhood", "feature_id", "outline_name", verdict.alias("verdict"))


def area_density(issues: DataFrame, areas: DataFrame) -> DataFrame:
    """Per outline name: its issues, its area, and how they compare with issues spread
    evenly over all outlines. ``areas`` has name_norm and area, a row for each outline."""
    areas = areas.filter("name_norm is not null").groupBy("name_norm").agg(F.sum("area").alias("area"))
    counts = issues.groupBy(normalize_name("neighborhood").alias("name_norm")).agg(F.count("*").alias("issues"))
    rows = areas.join(counts, "name_norm", "left").withColumn("issues", F.coalesce("issues", F.lit(0)).cast("long")).persist()
    total = rows.agg(F.sum("issues").alias("all_issues"), F.sum("area").alias("all_area"))
    expected = F.try_divide(F.col("all_issues") * F.col("area"), F.col("all_area"))
    rows = rows.join(F.broadcast(total)).withColumn("expected_issues", expected)
    above = lambda x: F.when(F.col("expected_issues") > 0, x)
    return rows.select(
        "name_norm", "issues", "area", "expected_issues",
        above(F.col("issues") / F.col("expected_issues")).alias("density_ratio"),
        above((F.col("issues") - F.col("expected_issues")) / F.sqrt("expected_issues")).alias("z_score"),
    )
