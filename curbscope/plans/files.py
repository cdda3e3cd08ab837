"""The whole flow from a report export and an outline file, as projects exchange them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.areas import area_context
from ..operators.cleaning import clean_issues
from ..operators.maps import join_shape_scores, outline_summary
from ..session import output_root, write_table
from ..sources.reports import read_report_csv
from ..sources.shapes import read_geojson
from ..sources.sinks import write_delimited
from . import context
from .areas import build_summary

REPORT_COLUMNS = ("label_id", "longitude", "latitude", "label_type", "neighborhood", "severity", "is_temporary", "description")


def read_report_file(spark: SparkSession, path: str) -> DataFrame:
    """The reports of a delimited export, with short column names."""
    return read_report_csv(spark, path).select(*REPORT_COLUMNS)


def file_issues(spark: SparkSession, path: str) -> DataFrame:
    """The clean issues of a delimited export, with all its columns."""
    return clean_issues(read_report_csv(spark, path, keep=None), columns=None)


def summary_from_files(spark: SparkSession, report_file: str, outline_file: str, out: str | None = None) -> DataFrame:
    """Every outline of a GeoJSON file with the summary of the areas that match it, from
    the reports of a delimited export.

    Also writes, under ``out``, all clean issues with their source columns, hotspot number
    and area context, and the area summary in name order. Stops if no outline has the
    name property, or if too few issues or areas are left to summarize.
    """
    base = out or f"{output_root(spark, report_file)}/summary_from_files"
    shapes = read_geojson(spark, outline_file).persist()  # one row for each outline of the city
    described = outline_summary(shapes).select("feature_id", "vertices")
    identity = context.file_identity(spark, report_file)
    folder = context.run_folder(spark, "file-reports", identity)
    issues = write_table(file_issues(spark, report_file), f"{folder}/issues")
    labelled = context.labelled_from(issues, "file-hotspots", identity).persist()
    summary = write_table(build_summary(labelled), f"{folder}/summary")
    write_delimited(area_context(labelled).drop("z_lon", "z_lat", "role"), f"{base}/issues_clustered")
    write_delimited(summary, f"{base}/neighborhoods_clustered", order_by=["neighborhood"])
    return join_shape_scores(shapes, summary).join(described, "feature_id").select(
        "name_norm", "geometry_type", "vertices", "neighborhood", "issue_count", "avg_severity", "accessibility_score", "cluster_label", "main_issue_type"
    )
