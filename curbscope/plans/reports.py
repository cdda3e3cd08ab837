"""Jobs over the raw report export: reading, profiling, cleaning, audits.

Every job takes the Spark session and a dataset folder holding
``access_reports.parquet`` (and, where named, ``area_shapes.parquet``) and
returns its result as a DataFrame. Jobs that keep a table (quarantine,
deduplicated reports) write it under the session's output folder and return
what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import areas as A
from ..operators import cleaning as C
from ..operators import exports as X
from ..operators import names as N
from ..operators.hotspots import coordinate_zscores as zscores
from ..functions.values import normalize_name
from ..session import output_root, write_table
from ..sources import catalog
from ..sources.reports import READ_COLUMNS, missing_profile
from . import context


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """The export with a declared schema, markers as nulls, no row dropped."""
    return catalog.reports(spark, root).select(*READ_COLUMNS)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the raw export."""
    return missing_profile(catalog.raw_reports(spark, root))


def report_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first reports by id (then creation time), for a quick look."""
    return C.preview(catalog.reports(spark, root), ["label_id", "time_created"], n).select(
        "label_id", "neighborhood", "label_type", "time_created"
    )


def clean_reports(spark: SparkSession, root: str) -> DataFrame:
    """Analysable issues: located, in a named area, with numeric severity."""
    return context.clean(spark, root)


def severity_values(spark: SparkSession, root: str) -> DataFrame:
    """Each raw severity text with its parsed value and row count."""
    return C.severity_values(catalog.raw_reports(spark, root))


def temporary_flag_values(spark: SparkSession, root: str) -> DataFrame:
    """Each raw temporary-flag text with its 0/1 value and row count."""
    return C.temporary_flag_values(catalog.raw_reports(spark, root))


def rejected_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows cleaning drops, with the first failing rule; written to a
    quarantine table."""
    path = out or f"{output_root(spark, root)}/quarantine/rejected_reports"
    return write_table(C.rejected_reports(catalog.raw_reports(spark, root)), path)


def report_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Reports exported more than once, with copies and distinct versions."""
    return X.report_duplicates(catalog.raw_reports(spark, root))


def latest_report_exports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per report, its latest export; the full deduplicated table is
    written and the summary columns returned."""
    path = out or f"{output_root(spark, root)}/tables/latest_reports"
    table = write_table(X.latest_exports(catalog.raw_reports(spark, root)), path)
    return table.select("label_id", "severity", "neighborhood", "agree_count", "disagree_count", "copies")


def area_name_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every raw area spelling in reports and outlines with its match key."""
    return N.area_name_keys(catalog.raw_reports(spark, root), catalog.shapes(spark, root))


def area_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Areas whose clean reports use several spellings."""
    return N.area_name_variants(context.clean(spark, root))


def coordinate_zscores(spark: SparkSession, root: str) -> DataFrame:
    """Clean issue coordinates, each axis standardised over all issues."""
    return zscores(context.clean(spark, root)).select("label_id", "longitude", "latitude", "z_lon", "z_lat")


def area_context(spark: SparkSession, root: str) -> DataFrame:
    """Each clean issue with its area's issue count and mean severity."""
    return A.area_context(context.clean(spark, root)).select(
        "label_id", "neighborhood", "severity_num", "issues_in_neighborhood", "avg_severity_in_neighborhood"
    )


def validation_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How far validators agree with the reports behind each area and type.

    Over each report's latest export (one row per report id), grouped by the
    area's match key (outer white space removed, lower case) and the problem
    type: reports, agreeing and disagreeing validations (a missing count is
    none), and the agreement rate, null when a group has no validation.
    A low rate flags an area's picture as doubtful before it is mapped.
    """
    latest = X.latest_exports(catalog.reports(spark, root))
    g = latest.groupBy(normalize_name("neighborhood").alias("name_norm"), "label_type").agg(
        F.count(F.lit(1)).cast("long").alias("reports"),
        F.sum(F.coalesce("agree_count", F.lit(0))).cast("long").alias("agree"),
        F.sum(F.coalesce("disagree_count", F.lit(0))).cast("long").alias("disagree"),
    )
    total = F.col("agree") + F.col("disagree")
    return g.withColumn("agreement_rate", F.when(total > 0, F.col("agree") / total))


def reporter_concentration(spark: SparkSession, root: str, most_active: int = 3) -> DataFrame:
    """Per area, the share of clean reports by its most active reporters, to flag
    areas whose picture rests on a few people. Reports without a reporter count
    for the area only."""
    issues = C.clean_issues(catalog.reports(spark, root), columns=("neighborhood", "user_id"))
    placed = issues.groupBy(normalize_name("neighborhood").alias("name_norm"), "user_id").agg(F.count("*").alias("placed"))
    order = Window.partitionBy("name_norm").orderBy(F.col("user_id").isNull(), F.desc("placed"))
    top = (F.row_number().over(order) <= most_active) & F.col("user_id").isNotNull()
    areas = placed.withColumn("top", top).groupBy("name_norm").agg(
        F.sum("placed").alias("issues"),
        F.count("user_id").alias("reporters"),
        (F.coalesce(F.sum(F.when(F.col("top"), F.col("placed"))), F.lit(0)) / F.sum("placed")).alias("top_share"),
    )
    return areas.withColumn("rests_on_few", F.col("top_share") > 0.5)
