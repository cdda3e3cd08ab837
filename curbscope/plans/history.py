"""Jobs that follow areas over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.values import is_finite
from ..operators.exports import latest_exports
from ..operators.history import score_history
from ..session import write_table
from ..sources import catalog
from . import context


def score_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Each area's accessibility score at the end of every year. Hotspots are found
    once, over all reports, so that years can be compared."""
    path = catalog.table_path(root, catalog.REPORTS)
    identity = context.file_identity(spark, path)
    latest = latest_exports(catalog.reports(spark, root))
    latest = latest.where(is_finite("longitude") & is_finite("latitude") & F.col("neighborhood").isNotNull())
    columns = ("label_id", "longitude", "latitude", "neighborhood", "severity", "is_temporary", "time_created")
    reports = write_table(latest.select(*columns), f"{context.run_folder(spark, 'history-reports', identity)}/reports")
    hotspots = context.labelled_from(reports, "history-hotspots", identity)
    return score_history(reports, catalog.revisions(spark, root), hotspots).select(
        "year", "neighborhood", "issue_count", "cluster_count", "avg_severity", "temp_issue_ratio", "accessibility_score"
    )
