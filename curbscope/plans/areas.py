"""Jobs from clean issues to hotspots and the area summary.

The whole flow (``area_summary_job``) reads raw reports, cleans them, finds
density hotspots on standardised coordinates, then measures, scores, labels
and segments every area with clustered reports, and writes the clustered
issues and the area summary as delimited files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import areas as A
from ..operators import segments as S
from ..operators.maps import score_classes as add_score_classes
from ..session import output_root, small_table, write_table
from ..sources import catalog
from ..sources.sinks import write_delimited, read_delimited
from . import context
from pyspark.sql import types as T

Z_MEASURES = ["z_" + m for m in A.MEASURES]

SUMMARY_COLUMNS = (
    "neighborhood",
    "issue_count",
    "cluster_count",
    "avg_severity",
    "temp_issue_ratio",
    "neighborhood_cluster",
    "accessibility_score",
    "cluster_label",
    "main_issue_type",
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("neighborhood", T.StringType()),
        T.StructField("issue_count", T.LongType()),
        T.StructField("cluster_count", T.LongType()),
        T.StructField("avg_severity", T.DoubleType()),
        T.StructField("temp_issue_ratio", T.DoubleType()),
        T.StructField("neighborhood_cluster", T.IntegerType()),
        T.StructField("accessibility_score", T.DoubleType()),
        T.StructField("cluster_label", T.StringType()),
        T.StructField("main_issue_type", T.StringType()),
    ]
)

ISSUES_SCHEMA = T.StructType(
    [
        T.StructField("label_id", T.LongType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("label_type", T.StringType()),
        T.StructField("neighborhood", T.StringType()),
        T.StructField("severity_num", T.DoubleType()),
        T.StructField("is_temporary_num", T.IntegerType()),
        T.StructField("issue_cluster", T.IntegerType()),
        T.StructField("issues_in_neighborhood", T.LongType()),
        T.StructField("avg_severity_in_neighborhood", T.DoubleType()),
    ]
)


# -- hotspots ------------------------------------------------------------------


def dbscan_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Every clean issue with its hotspot number (-1 noise) and role."""
    return context.labelled_issues(spark, root).select("label_id", "longitude", "latitude", "issue_cluster", "role")


def approx_dbscan_hotspots(spark: SparkSession, root: str, rho: float = 0.001) -> DataFrame:
    """Hotspots with rho-approximate linking of core cells, for very large
    inputs: exact core points, links guaranteed within eps (1 + rho)."""
    return context.labelled_issues(spark, root, rho=rho).select("label_id", "issue_cluster")


def hotspot_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Issues per hotspot number, noise included."""
    return A.hotspot_sizes(context.labelled_issues(spark, root))


def clustered_issue_guard(spark: SparkSession, root: str) -> DataFrame:
    """Whether at least ten issues lie inside hotspots."""
    return A.clustered_issue_guard(context.labelled_issues(spark, root))


# -- area measures ---------------------------------------------------------------


def area_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per area, over hotspot issues: count, hotspots, mean severity, share
    of temporary issues."""
    return context.area_table(spark, root)


def accessibility_scores(spark: SparkSession, root: str) -> DataFrame:
    """Weighted burden score per area; higher is worse."""
    return A.accessibility_scores(context.area_table(spark, root)).select(
        "neighborhood", "issue_count", "accessibility_score"
    )


def count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """33rd and 66th percentiles of the area issue counts."""
    return A.count_quantiles(context.area_table(spark, root))


def approx_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of the area issue counts."""
    return A.approx_count_quantiles(context.area_table(spark, root))


def issue_level_labels(spark: SparkSession, root: str) -> DataFrame:
    """High / Medium / Low Issue per area, with the mostly-temporary mark."""
    return A.issue_level_labels(context.area_table(spark, root)).select(
        "neighborhood", "issue_count", "temp_issue_ratio", "cluster_label"
    )


def area_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hotspot issues per area and type."""
    return A.area_type_counts(context.labelled_issues(spark, root))


def main_issue_type(spark: SparkSession, root: str) -> DataFrame:
    """Each area's commonest hotspot issue type, or Unknown."""
    return A.main_issue_type(context.labelled_issues(spark, root), context.area_table(spark, root))


def score_classes(spark: SparkSession, root: str) -> DataFrame:
    """Six equal-width colour classes of the area scores."""
    s = A.accessibility_scores(context.area_table(spark, root))
    return add_score_classes(s).select("neighborhood", "accessibility_score", "score_class")


# -- segmentation ----------------------------------------------------------------


def area_zscores(spark: SparkSession, root: str) -> DataFrame:
    """The four area measures standardised over the areas."""
    return A.area_zscores(context.area_table(spark, root)).select("neighborhood", *Z_MEASURES)


def segment_area_guard(spark: SparkSession, root: str) -> DataFrame:
    """Whether at least three areas exist to segment."""
    return A.segment_area_guard(context.area_table(spark, root))


def kmeans_segments(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Areas segmented by best-of-ten seeded k-means on their z-scores."""
    z = A.area_zscores(context.area_table(spark, root)).persist()
    k = min(k, z.count())
    return S.kmeans_segments(z, "neighborhood", Z_MEASURES, k).select("neighborhood", "neighborhood_cluster")


def k_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Inertia and silhouette for each candidate number of segments."""
    z = A.area_zscores(context.area_table(spark, root)).persist()
    curve, _ = S.k_sweep(z, "neighborhood", Z_MEASURES)
    return curve


# -- whole flow ------------------------------------------------------------------


def segment_areas(stats: DataFrame) -> DataFrame:
    """Add ``neighborhood_cluster``: k chosen by the best silhouette over
    k = 2..8, and that sweep's fitted model reused for the labels."""
    z = A.area_zscores(stats).persist()
    curve, fits = S.k_sweep(z, "neighborhood", Z_MEASURES)
    best = curve.orderBy(F.desc("silhouette"), "k").first()["k"]
    seg = S.assign_segments(z, "neighborhood", Z_MEASURES, fits[best])
    return stats.join(seg.select("neighborhood", "neighborhood_cluster"), "neighborhood")


def build_summary(labelled: DataFrame) -> DataFrame:
    """The nine-column area summary from hotspot-labelled issues; stops when
    fewer than 10 issues are clustered or fewer than 3 areas result."""
    stats = small_table(A.area_stats(labelled))
    context.check_guards(labelled, stats)
    described = context.described_areas(labelled, stats)
    seg = segment_areas(stats).select("neighborhood", "neighborhood_cluster")
    return described.join(seg, "neighborhood").select(*SUMMARY_COLUMNS)


def area_summary(spark: SparkSession, root: str) -> DataFrame:
    """The area summary of a dataset, written once per application to the
    shared checkpoint storage and read back: the jobs that use it then
    start from a plain scan instead of the segmentation's long lineage."""

    def build() -> DataFrame:
        path = catalog.table_path(root, catalog.REPORTS)
        folder = context.run_folder(spark, "summary", context.file_identity(spark, path))
        written = write_table(build_summary(context.labelled_issues(spark, root)), folder)
        return written.persist()

    return context._memo(spark, ("summary", root), build)


def clustered_issues(labelled: DataFrame) -> DataFrame:
    """Clean issues with hotspot number and area context, noise included."""
    ctx = A.area_context(labelled)
    return ctx.select(*[f.name for f in ISSUES_SCHEMA.fields])


def area_summary_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole hotspot flow; writes the clustered issues and the area summary
    (in name order) as delimited files under ``out``."""
    base = out or f"{output_root(spark, root)}/area_summary_job"
    labelled = context.labelled_issues(spark, root)
    summary = area_summary(spark, root)
    write_delimited(clustered_issues(labelled), f"{base}/issues_clustered")
    write_delimited(summary, f"{base}/neighborhoods_clustered", order_by=["neighborhood"])
    return summary


def area_summary_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The area summary written as a delimited file in name order, read back."""
    path = out or f"{output_root(spark, root)}/exports/neighborhoods_clustered"
    write_delimited(area_summary(spark, root), path, order_by=["neighborhood"])
    return read_delimited(spark, path, SUMMARY_SCHEMA)


def clustered_issues_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every clean issue with hotspot and area context, written as a
    delimited file and read back."""
    path = out or f"{output_root(spark, root)}/exports/issues_clustered"
    write_delimited(clustered_issues(context.labelled_issues(spark, root)), path)
    return read_delimited(spark, path, ISSUES_SCHEMA)


def hotspot_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per hotspot and problem type (noise left out, null types kept as
    their own group): issues and mean severity, with the hotspot's total,
    to describe what each hotspot is made of rather than only its areas."""
    hot = context.labelled_issues(spark, root).where(F.col("issue_cluster") != -1)
    mix = hot.groupBy("issue_cluster", "label_type").agg(
        F.count(F.lit(1)).cast("long").alias("issues"),
        F.avg("severity_num").alias("avg_severity"),
    )
    size = hot.groupBy("issue_cluster").agg(F.count(F.lit(1)).cast("long").alias("hotspot_issues"))
    return mix.join(size, "issue_cluster").withColumn("share", F.col("issues") / F.col("hotspot_issues"))
