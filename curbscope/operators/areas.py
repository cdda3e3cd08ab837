"""Area-level measures over clustered issues: counts, scores, labels, types.

An *area* is a raw neighbourhood name exactly as typed ('X', 'x' and ' X'
are three areas). Only issues inside hotspots (``issue_cluster != -1``)
count toward an area's measures. All per-area results come from
``groupBy`` with partial aggregation, so an area holding a large share of
all issues costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import small_side
from .scaling import zscore

MEASURES = ("issue_count", "cluster_count", "avg_severity", "temp_issue_ratio")

# Weights of the accessibility score, in the order of MEASURES; applied to
# the unscaled measures, so the issue count dominates.
SCORE_WEIGHTS = (0.4, 0.2, 0.3, 0.1)

# Cut points of the issue-level labels: percentiles of the area issue counts.
LABEL_PERCENTILES = (0.33, 0.66)

# Share of temporary issues above which an area is marked mostly temporary.
TEMPORARY_ABOVE = 0.5

ESTIMATED_STATUS = "PREDICTION (Modeled Estimation)"


def in_hotspots(labelled: DataFrame) -> DataFrame:
    """Issues inside a hotspot (noise removed)."""
    return labelled.where(F.col("issue_cluster") != -1)


def area_stats(labelled: DataFrame) -> DataFrame:
    """Per area, over hotspot issues: issue count, distinct hotspots, mean
    severity and share of temporary issues. Areas whose issues are all
    noise are absent."""
    return (
        in_hotspots(labelled)
        .groupBy("neighborhood")
        .agg(
            F.count(F.lit(1)).alias("issue_count"),
            F.count_distinct("issue_cluster").alias("cluster_count"),
            F.avg("severity_num").alias("avg_severity"),
            F.avg("is_temporary_num").alias("temp_issue_ratio"),
        )
        .select(
            "neighborhood",
            F.col("issue_count").cast("long"),
            F.col("cluster_count").cast("long"),
            "avg_severity",
            "temp_issue_ratio",
        )
    )


def score_expr(weights=SCORE_WEIGHTS, cols=MEASURES) -> Column:
    """Weighted sum of the unscaled measures, added left to right."""
    expr = None
    for w, c in zip(weights, cols):
        term = F.col(c) * F.lit(w)
        expr = term if expr is None else expr + term
    return expr


def accessibility_scores(stats: DataFrame, weights=SCORE_WEIGHTS) -> DataFrame:
    """Add ``accessibility_score``; higher means a heavier burden."""
    return stats.withColumn("accessibility_score", score_expr(weights))


def count_quantiles(stats: DataFrame, probs=LABEL_PERCENTILES) -> DataFrame:
    """Exact, linearly interpolated percentiles of the area issue counts
    (position p (n - 1) in ascending order), one row ``q33, q66``."""
    q = F.percentile(F.col("issue_count").cast("double"), list(probs))
    return stats.agg(q.alias("q")).select(
        F.col("q")[0].alias("q33"), F.col("q")[1].alias("q66")
    )


def approx_count_quantiles(stats: DataFrame, probs=LABEL_PERCENTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of the area issue counts for area tables too
    large to sort: each result is an input value whose rank is within
    ``n / accuracy`` of the exact one."""
    q = F.percentile_approx(F.col("issue_count").cast("double"), list(probs), accuracy)
    return stats.agg(q.alias("q")).select(
        F.col("q")[0].cast("double").alias("q33"), F.col("q")[1].cast("double").alias("q66")
    )


def issue_level_label(count: Column, ratio: Column, q33: Column, q66: Column, temporary_above: float = TEMPORARY_ABOVE) -> Column:
    """'High Issue' above q66, 'Medium Issue' above q33, else 'Low Issue';
    ', Mostly Temporary' appended when the ratio is above the threshold.
    All comparisons are strict."""
    level = (
        F.when(count > q66, F.lit("High Issue"))
        .when(count > q33, F.lit("Medium Issue"))
        .otherwise(F.lit("Low Issue"))
    )
    return F.when(
        ratio > F.lit(temporary_above), F.concat(level, F.lit(", Mostly Temporary"))
    ).otherwise(level)


def issue_level_labels(stats: DataFrame, quantiles: DataFrame | None = None) -> DataFrame:
    """Add ``cluster_label``. The cut points are a one-row table used as
    scalar subqueries, so labelling is a plain projection of the areas."""
    q = quantiles if quantiles is not None else count_quantiles(stats)
    return stats.withColumn(
        "cluster_label",
        issue_level_label(
            F.col("issue_count"),
            F.col("temp_issue_ratio"),
            q.select("q33").scalar(),
            q.select("q66").scalar(),
        ),
    )


def area_type_counts(labelled: DataFrame) -> DataFrame:
    """Hotspot issues per area and non-null type."""
    return (
        in_hotspots(labelled)
        .where(F.col("label_type").isNotNull())
        .groupBy("neighborhood", "label_type")
        .agg(F.count(F.lit(1)).alias("issues"))
        .select("neighborhood", "label_type", F.col("issues").cast("long"))
    )


def main_issue_type(labelled: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Each area's commonest hotspot issue type, ties to the smallest name
    in binary order; 'Unknown' when none of its hotspot issues is typed."""
    counts = area_type_counts(labelled)
    top = counts.groupBy("neighborhood").agg(
        F.min_by("label_type", F.struct(-F.col("issues"), F.col("label_type"))).alias(
            "main_issue_type"
        )
    )
    areas = stats if stats is not None else area_stats(labelled)
    return areas.select("neighborhood").join(top, "neighborhood", "left").select(
        "neighborhood", F.coalesce("main_issue_type", F.lit("Unknown")).alias("main_issue_type")
    )


def area_context(issues: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Add each issue's area issue count and mean severity, noise included. Both are
    taken over ``known`` issues, all of ``issues`` unless given, and are null for an area
    without any.

    Built as an aggregation joined back to the issues rather than a window,
    so a crowded area is never gathered into one task. The area table is
    broadcast only after its size is checked.
    """
    per_area = (issues if known is None else known).groupBy("neighborhood").agg(
        F.count(F.lit(1)).cast("long").alias("issues_in_neighborhood"),
        F.avg("severity_num").alias("avg_severity_in_neighborhood"),
    )
    return issues.join(small_side(per_area), "neighborhood", "left")


def area_zscores(stats: DataFrame, cols=MEASURES, prefix: str = "z_") -> DataFrame:
    """Each measure standardised over the areas (each area weighs one)."""
    agg = stats.agg(
        *[F.avg(c).alias(f"m_{c}") for c in cols],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in cols],
    )
    return stats.withColumns(
        {
            prefix + c: zscore(c, agg.select(f"m_{c}").scalar(), agg.select(f"s_{c}").scalar())
            for c in cols
        }
    )


def require_count(n: int, minimum: int, what: str) -> None:
    """Raise ``ValueError`` when a guard count is below its minimum."""
    if n < minimum:
        raise ValueError(f"too few {what}: {n} < {minimum}")


def clustered_issue_guard(labelled: DataFrame, minimum: int = 10) -> DataFrame:
    """One row: how many issues lie inside hotspots and whether the area
    analysis may go on (at least ``minimum``)."""
    return labelled.agg(F.count_if(F.col("issue_cluster") != -1).alias("clustered_issues")).select(
        F.col("clustered_issues").cast("long"), (F.col("clustered_issues") >= minimum).alias("passes")
    )


def segment_area_guard(stats: DataFrame, minimum: int = 3) -> DataFrame:
    """One row: how many areas exist and whether segmentation may go on."""
    return stats.agg(F.count(F.lit(1)).alias("areas")).select(
        F.col("areas").cast("long"), (F.col("areas") >= minimum).alias("passes")
    )


def hotspot_sizes(labelled: DataFrame) -> DataFrame:
    """Issues per hotspot number, noise (-1) included, largest first."""
    return (
        labelled.groupBy("issue_cluster")
        .agg(F.count(F.lit(1)).cast("long").alias("issues"))
        .orderBy(F.desc("issues"), "issue_cluster")
    )
