"""Area outlines and the map layers drawn from them.

Outlines are matched to areas by normalised name (outer white space removed,
lower case). Outlines whose name matches an area with clustered reports form
the *reported* layer; the others get a score estimated by the severity model
at their centroid and form the *estimated* layer. The two layers' scores are
on different scales and are coloured separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.values import normalize_name
from ..sources.shapes import geometry_json, parsed_shapes
from .areas import ESTIMATED_STATUS, SCORE_WEIGHTS

# Number of equal-width colour classes, 1 (green, low) to 6 (red, high).
SCORE_BINS = 6


def outlines(shapes: DataFrame) -> DataFrame:
    """Parsed outlines with ``name_norm`` (null when the name is absent)."""
    return parsed_shapes(shapes).withColumn("name_norm", normalize_name("name"))


def outline_summary(shapes: DataFrame) -> DataFrame:
    """Per feature: raw name, geometry type, and the number of parts, rings
    and vertex positions (closing repeats included)."""
    p = outlines(shapes)
    g = F.col("geometry")
    return p.select(
        "feature_id",
        "name",
        "geometry_type",
        F.size(g).cast("int").alias("parts"),
        F.aggregate(g, F.lit(0), lambda acc, part: acc + F.size(part)).cast("int").alias("rings"),
        F.aggregate(
            g,
            F.lit(0),
            lambda acc, part: acc + F.aggregate(part, F.lit(0), lambda a2, ring: a2 + F.size(ring)),
        )
        .cast("int")
        .alias("vertices"),
    )


def _next_ring(ring: Column) -> Column:
    """The ring's vertices rotated by one: vertex i+1 at position i."""
    n = F.size(ring)
    return F.concat(F.slice(ring, 2, n), F.slice(ring, 1, 1))


def polygon_centroids(shapes: DataFrame) -> DataFrame:
    """Planar area-weighted centroid and area of every outline.

    In each part the first ring is the outer boundary and the others are
    holes, whatever their winding: outer rings add their absolute area and
    holes subtract theirs. Coordinates are shifted to the feature's first
    vertex before the shoelace sums to limit cancellation. A feature of zero
    area gets the mean of its vertices (closing repeats excluded).
    """
    p = outlines(shapes).select("feature_id", "geometry")
    p = p.withColumns(
        {
            "ox": F.col("geometry")[0][0][0][0],
            "oy": F.col("geometry")[0][0][0][1],
        }
    )
    parts = p.select("feature_id", "ox", "oy", F.explode("geometry").alias("part"))
    rings = parts.select("feature_id", "ox", "oy", F.posexplode("part").alias("ri", "ring"))
    ox, oy = F.col("ox"), F.col("oy")
    local = F.transform("ring", lambda v: F.array(v[0] - ox, v[1] - oy))
    rings = rings.withColumn("loc", local).withColumn("nxt", _next_ring(F.col("loc")))
    terms = F.zip_with(
        "loc",
        "nxt",
        lambda a, b: F.struct(
            (a[0] * b[1] - b[0] * a[1]).alias("c"),
            ((a[0] + b[0]) * (a[0] * b[1] - b[0] * a[1])).alias("cx"),
            ((a[1] + b[1]) * (a[0] * b[1] - b[0] * a[1])).alias("cy"),
        ),
    )
    zero = F.struct(F.lit(0.0).alias("c"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy"))
    sums = F.aggregate(
        terms,
        zero,
        lambda acc, t: F.struct(
            (acc["c"] + t["c"]).alias("c"), (acc["cx"] + t["cx"]).alias("cx"), (acc["cy"] + t["cy"]).alias("cy")
        ),
    )
    n = F.size("ring")
    closed = (n > 1) & (F.col("ring")[0] == F.element_at("ring", -1))
    open_pts = F.when(closed, F.slice("loc", 1, n - 1)).otherwise(F.col("loc"))
    rings = rings.withColumns({"s": sums, "pts": open_pts})
    sign = F.when(F.col("ri") == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
    area2 = F.col("s.c")  # twice the signed area
    orient = F.signum(area2)
    per = rings.select(
        "feature_id",
        "ox",
        "oy",
        (sign * F.abs(area2) / 2).alias("a"),
        (sign * orient * F.col("s.cx") / 6).alias("mx"),
        (sign * orient * F.col("s.cy") / 6).alias("my"),
        F.aggregate("pts", F.lit(0.0), lambda acc, v: acc + v[0]).alias("vx"),
        F.aggregate("pts", F.lit(0.0), lambda acc, v: acc + v[1]).alias("vy"),
        F.size("pts").alias("vn"),
        F.transform("pts", lambda v: v[0]).alias("c0"),
        F.transform("pts", lambda v: v[1]).alias("c1"),
    ).withColumn("extent", F.greatest(*[F.array_max(c) - F.array_min(c) for c in ("c0", "c1")]))
    agg = per.groupBy("feature_id", "ox", "oy").agg(
        F.sum("a").alias("area"),
        F.sum("mx").alias("mx"),
        F.sum("my").alias("my"),
        F.sum("vx").alias("vx"),
        F.sum("vy").alias("vy"),
        F.sum("vn").alias("vn"),
        F.max("extent").alias("extent"),
    )
    # rounding leaves a flat outline a little area, tiny against its extent
    has_area = F.abs("area") > 1e-10 * F.col("extent") * F.col("extent")
    return agg.select(
        "feature_id",
        (F.col("ox") + F.when(has_area, F.col("mx") / F.col("area")).otherwise(F.col("vx") / F.col("vn"))).alias("centroid_lon"),
        (F.col("oy") + F.when(has_area, F.col("my") / F.col("area")).otherwise(F.col("vy") / F.col("vn"))).alias("centroid_lat"),
        F.abs(F.col("area")).alias("area"),
    )


def first_shape_per_name(shapes: DataFrame) -> DataFrame:
    """Per normalised name: the first feature (smallest id) and how many
    features carry the name."""
    return (
        outlines(shapes)
        .where(F.col("name_norm").isNotNull())
        .groupBy("name_norm")
        .agg(F.min("feature_id").alias("feature_id"), F.count(F.lit(1)).cast("long").alias("features"))
    )


def _summary_keyed(summary: DataFrame) -> DataFrame:
    return summary.withColumn("area_norm", normalize_name("neighborhood"))


def join_shape_scores(shapes: DataFrame, summary: DataFrame) -> DataFrame:
    """Every outline with the summary rows whose normalised name matches; an
    outline matching nothing (or unnamed) keeps null summary columns."""
    o = outlines(shapes).select("feature_id", "name_norm", "geometry_type", "coordinates")
    s = _summary_keyed(summary)
    return o.join(s, o["name_norm"] == s["area_norm"], "left").drop("area_norm")


def areas_without_outline(shapes: DataFrame, summary: DataFrame) -> DataFrame:
    """Summary areas whose normalised name matches no outline."""
    names = outlines(shapes).where(F.col("name_norm").isNotNull()).select(F.col("name_norm").alias("area_norm"))
    s = _summary_keyed(summary)
    return s.join(names, "area_norm", "left_anti").withColumnRenamed("area_norm", "name_norm")


def missing_areas(shapes: DataFrame, summary: DataFrame) -> DataFrame:
    """Distinct outline names with no summary area (set difference)."""
    names = outlines(shapes).where(F.col("name_norm").isNotNull()).select("name_norm")
    have = summary.select(normalize_name("neighborhood").alias("name_norm"))
    return names.subtract(have)


def cold_start_features(shapes: DataFrame, missing: DataFrame, n_features: int) -> DataFrame:
    """One model input per missing area: the centroid of its first outline
    as location and every other feature 0 (no type assumed)."""
    first = first_shape_per_name(shapes).join(missing, "name_norm", "left_semi")
    cen = polygon_centroids(shapes)
    rows = first.join(cen, "feature_id").select(
        "name_norm", F.col("centroid_lon").alias("longitude"), F.col("centroid_lat").alias("latitude")
    )
    zeros = [F.lit(0.0)] * (n_features - 2)
    return rows.withColumn("features", F.array(F.col("longitude"), F.col("latitude"), *zeros))


def estimated_scores(predicted: DataFrame, weight: float = SCORE_WEIGHTS[2]) -> DataFrame:
    """Score of an area without data: the score formula with the predicted
    severity and every other measure 0."""
    return predicted.select(
        "name_norm",
        "predicted_severity",
        (F.lit(weight) * F.col("predicted_severity")).alias("accessibility_score"),
        F.lit(ESTIMATED_STATUS).alias("is_predicted"),
    )


def score_class(s: Column, lo: Column, hi: Column, bins: int = SCORE_BINS) -> Column:
    """1 + floor(bins (s - lo) / (hi - lo)), capped at ``bins``; the middle
    class for a flat range; null for a null score."""
    raw = F.floor(F.lit(float(bins)) * (s - lo) / (hi - lo)) + 1
    cls = F.when(hi == lo, F.lit((bins + 1) // 2)).otherwise(F.least(raw, F.lit(bins)))
    return F.when(s.isNull(), F.lit(None)).otherwise(cls).cast("int")


def score_classes(df: DataFrame, col: str = "accessibility_score", out: str = "score_class", bins: int = SCORE_BINS) -> DataFrame:
    """Add equal-width colour classes over the frame's own score range; the
    range is a scalar subquery, so this stays a projection."""
    rng = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    return df.withColumn(out, score_class(F.col(col), rng.select("lo").scalar(), rng.select("hi").scalar(), bins))


def reported_layer(shapes: DataFrame, summary: DataFrame) -> DataFrame:
    """Outlines with reported data, one row per matching summary row."""
    j = join_shape_scores(shapes, summary).where(F.col("accessibility_score").isNotNull())
    j = j.withColumn("geometry", geometry_json("geometry_type", "coordinates"))
    return score_classes(j).select(
        "feature_id",
        "name_norm",
        "geometry_type",
        "geometry",
        "cluster_label",
        "main_issue_type",
        "issue_count",
        "avg_severity",
        "accessibility_score",
        "score_class",
    )


def estimated_layer(shapes: DataFrame, estimates: DataFrame) -> DataFrame:
    """Outlines without data, every feature of a missing name included,
    with the estimated score and classes over this layer only."""
    o = outlines(shapes).where(F.col("name_norm").isNotNull())
    j = o.join(estimates, "name_norm").withColumn("geometry", geometry_json("geometry_type", "coordinates"))
    return score_classes(j).select(
        "feature_id", "name_norm", "geometry", "is_predicted", "accessibility_score", "score_class"
    )
