"""Jobs over the area outlines and the two map layers.

``map_layers_job`` reads the outlines (checking the name property exists),
matches them by normalised name to the area summary, estimates a score for
outlines without data from the severity forest at their centroid, writes
the reported and estimated layers with their geometry for drawing, and
returns one row per named outline with its layer, score and colour class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import maps as G
from ..operators import severity as M
from ..session import output_root
from ..sources import catalog
from . import context
from .areas import area_summary
from .severity import severity_model

JOIN_COLUMNS = (
    "feature_id",
    "name_norm",
    "neighborhood",
    "issue_count",
    "avg_severity",
    "accessibility_score",
    "cluster_label",
    "main_issue_type",
)


def read_area_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Per outline: raw name, geometry type, parts, rings and vertices;
    fails when no outline carries the name property."""
    return G.outline_summary(catalog.shapes(spark, root))


def polygon_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Planar area-weighted centroid and area of every outline."""
    return G.polygon_centroids(catalog.shapes(spark, root))


def first_shape_per_name(spark: SparkSession, root: str) -> DataFrame:
    """The first outline of every normalised name and how many share it."""
    return G.first_shape_per_name(catalog.shapes(spark, root))


def join_shape_scores(spark: SparkSession, root: str) -> DataFrame:
    """Outlines with every matching area summary row (left join)."""
    return G.join_shape_scores(catalog.shapes(spark, root), area_summary(spark, root)).select(*JOIN_COLUMNS)


def areas_without_outline(spark: SparkSession, root: str) -> DataFrame:
    """Summary areas whose normalised name matches no outline."""
    return G.areas_without_outline(catalog.shapes(spark, root), area_summary(spark, root)).select(
        "neighborhood", "name_norm", "issue_count", "accessibility_score"
    )


def missing_areas(spark: SparkSession, root: str) -> DataFrame:
    """Outline names without any area in the summary."""
    return G.missing_areas(catalog.shapes(spark, root), area_summary(spark, root))


def cold_start_features(spark: SparkSession, root: str) -> DataFrame:
    """One model input per missing area, located at its outline's centroid."""
    shapes = catalog.shapes(spark, root)
    vocab = M.vocabulary_list(context.clean(spark, root))
    n = len(M.feature_names(vocab))
    return G.cold_start_features(shapes, G.missing_areas(shapes, area_summary(spark, root)), n)


def _estimates(spark: SparkSession, root: str) -> DataFrame:
    def build() -> DataFrame:
        shapes = catalog.shapes(spark, root)
        sm = severity_model(spark, root)
        n = len(M.feature_names(sm.vocab))
        cold = G.cold_start_features(shapes, G.missing_areas(shapes, area_summary(spark, root)), n)
        return G.estimated_scores(M.predict_arrays(sm.model, cold, sm.vocab)).persist()

    return context._memo(spark, ("estimates", root), build)


def estimated_scores(spark: SparkSession, root: str) -> DataFrame:
    """Forest-estimated score of every outline name without data."""
    return _estimates(spark, root)


def reported_layer(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Outlines with reported data, written with geometry for drawing."""
    # One row per outline (a fixed, small table): kept so the write, the
    # colour classes and the caller share one evaluation.
    layer = G.reported_layer(catalog.shapes(spark, root), area_summary(spark, root)).persist()
    path = out or f"{output_root(spark, root)}/map_layers/reported"
    layer.write.mode("overwrite").json(path)
    return layer


def estimated_layer(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Outlines without data with their estimated scores, written with
    geometry for drawing."""
    layer = G.estimated_layer(catalog.shapes(spark, root), _estimates(spark, root)).persist()
    path = out or f"{output_root(spark, root)}/map_layers/estimated"
    layer.write.mode("overwrite").json(path)
    return layer


def map_layers_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole map flow: both layers written; one row per named outline with
    its layer, score (the largest when several summary names match) and
    colour class within its layer."""
    base = out or f"{output_root(spark, root)}/map_layers"
    reported = reported_layer(spark, root, f"{base}/reported")
    estimated = estimated_layer(spark, root, f"{base}/estimated")
    rep = reported.groupBy("feature_id", "name_norm").agg(F.max("accessibility_score").alias("score"))
    rep = G.score_classes(rep, "score").withColumn("layer", F.lit("reported"))
    est = estimated.select("feature_id", "name_norm", F.col("accessibility_score").alias("score"))
    est = G.score_classes(est, "score").withColumn("layer", F.lit("estimated"))
    cols = ["feature_id", "name_norm", "layer", "score", "score_class"]
    return rep.select(*cols).unionByName(est.select(*cols))
