"""Jobs that relate reports to the outlines they lie in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import location as L
from ..operators.maps import outlines, polygon_centroids
from ..sources import catalog
from . import context


def locate_reports(spark: SparkSession, root: str) -> DataFrame:
    """The outline that every report lies in, and whether it is the area that the
    report names."""
    return L.check_locations(catalog.reports(spark, root), catalog.shapes(spark, root))


def area_density(spark: SparkSession, root: str) -> DataFrame:
    """Issues per area outline against the city's average density, and how far an
    excess goes beyond chance."""
    shapes = catalog.shapes(spark, root)
    areas = polygon_centroids(shapes).join(outlines(shapes).select("feature_id", "name_norm"), "feature_id")
    return L.area_density(context.clean(spark, root), areas)
