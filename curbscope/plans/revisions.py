"""Jobs that merge the revision feed into the reports.

The current state of the reports is the latest export of each report with
every valid edit applied and removed reports dropped. It is written as a
table keyed by report id; edits that are not applied are written to a
quarantine table with the reason. The area summary can then be recomputed on
the current state with the same cleaning, hotspot and area steps as on the
raw export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import revisions as R
from ..session import output_root, stage_table, write_table
from ..sources import catalog
from ..sources.reports import normalize_reports
from ..operators.cleaning import clean_issues
from ..streaming import tables
from . import context
from .areas import build_summary

ISSUE_COLUMNS = (
    "label_id",
    "longitude",
    "latitude",
    "label_type",
    "neighborhood",
    "severity",
    "is_temporary",
    "time_created",
    "agree_count",
    "disagree_count",
)


def apply_report_revisions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Current state of every report after all edits and removals. The state table
    gets an upsert of what changed since the last run; ignored edits are written
    to a quarantine table."""
    raw = catalog.raw_reports(spark, root)
    rev = catalog.revisions(spark, root)
    base = out or f"{output_root(spark, root)}/current_reports"
    write_table(R.revision_quarantine(rev, raw), f"{base}/quarantine")
    return tables.replace_rows(R.apply_revisions(raw, rev), f"{base}/state", "label_id").select(*R.STATE_COLUMNS)


def revision_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delivered edits that are not applied, with the first reason."""
    path = out or f"{output_root(spark, root)}/quarantine/revisions"
    rev = catalog.revisions(spark, root)
    return write_table(R.revision_quarantine(rev, catalog.raw_reports(spark, root)), path)


def deleted_reports(spark: SparkSession, root: str) -> DataFrame:
    """Reports removed by the feed, when, and how many edits came after."""
    return R.deleted_reports(catalog.revisions(spark, root), catalog.raw_reports(spark, root))


def current_reports(spark: SparkSession, root: str) -> DataFrame:
    """The current report rows with the columns that cleaning and the choice of
    the latest export need, normalised like a fresh export. Free text, tags and
    the like would only be shuffled along."""
    raw = catalog.raw_reports(spark, root).select(*ISSUE_COLUMNS)
    cur = R.apply_revisions(raw, catalog.revisions(spark, root), keep_all_columns=True)
    return normalize_reports(cur.select(*raw.columns))


def current_area_summary(spark: SparkSession, root: str) -> DataFrame:
    """The area summary recomputed on the current state of the reports."""
    identity = "|".join(
        context.file_identity(spark, catalog.table_path(root, t)) for t in (catalog.REPORTS, catalog.REVISIONS)
    )
    # Written once: the clustering reads its issues several times.
    folder = context.run_folder(spark, "current-issues", identity)
    issues = stage_table(spark, folder, lambda: clean_issues(current_reports(spark, root)))
    labelled = context.labelled_from(issues, "current-hotspots", identity).persist()
    return build_summary(labelled)


def monthly_area_trend(spark: SparkSession, root: str) -> DataFrame:
    """Clean issues per raw area and month of creation (UTC, as yyyy-MM),
    with how many of them the revision feed later removed and that share,
    and the mean severity: whether an area's reported problems are being
    dealt with.

    The removed reports (one row per report id) are joined by id; both sides
    shuffle on the id, and the month groups are aggregated partially per
    task before their shuffle.
    """
    raw = catalog.raw_reports(spark, root)
    removed = R.deleted_reports(catalog.revisions(spark, root), raw).select(
        "label_id", F.lit(True).alias("_removed")
    )
    issues = clean_issues(catalog.reports(spark, root)).join(removed, "label_id", "left")
    tz = spark.conf.get("spark.sql.session.timeZone")
    month = F.date_format(F.to_utc_timestamp("time_created", tz), "yyyy-MM")
    g = issues.groupBy("neighborhood", month.alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("issues"),
        F.count_if(F.col("_removed").isNotNull()).cast("long").alias("removed"),
        F.avg("severity_num").alias("avg_severity"),
    )
    return g.withColumn("removed_share", F.col("removed") / F.col("issues"))
