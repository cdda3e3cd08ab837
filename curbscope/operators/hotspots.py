"""Hotspots of clean issues: standardised coordinates and density labels.

Each axis is scaled on its own to zero mean and unit population deviation
over all clean issues, so ``eps`` is measured in deviations, not metres.
The two means and deviations are the only values brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage_table
from .density import dbscan
from .scaling import column_stats, zscore

EPS = 0.5
MIN_SAMPLES = 10


def _scaling(issues: DataFrame, run_dir: str | None) -> dict[str, tuple[float, float]]:
    """Mean and deviation of each axis. A run keeps them with its stages: computed
    anew from other partitions, they can differ in the last bits, and scaled
    coordinates would no longer equal the stored ones."""
    axes = ["longitude", "latitude"]
    if run_dir is None:
        return column_stats(issues, axes)
    spark = issues.sparkSession

    def build() -> DataFrame:
        rows = [(axis, *stats) for axis, stats in column_stats(issues, axes).items()]
        return spark.createDataFrame(rows, "axis string, mean double, deviation double")

    return {r.axis: (r.mean, r.deviation) for r in stage_table(spark, f"{run_dir}/scaling", build).collect()}


def coordinate_zscores(issues: DataFrame, run_dir: str | None = None) -> DataFrame:
    """Add ``z_lon`` and ``z_lat``: each axis standardised over all rows."""
    st = _scaling(issues, run_dir)
    return issues.withColumns(
        {
            "z_lon": zscore("longitude", *st["longitude"]),
            "z_lat": zscore("latitude", *st["latitude"]),
        }
    )


def label_hotspots(
    issues: DataFrame,
    eps: float = EPS,
    min_samples: int = MIN_SAMPLES,
    run_dir: str | None = None,
    rho: float | None = None,
) -> DataFrame:
    """Add ``z_lon, z_lat, issue_cluster, role`` to every clean issue.

    ``run_dir`` keeps the clustering's stage tables, so a rerun over the same
    input resumes (or reuses) the finished stages.
    """
    z = coordinate_zscores(issues, run_dir)
    return dbscan(z, "z_lon", "z_lat", "label_id", eps, min_samples, rho=rho, run_dir=run_dir)


def require_clustered(labelled: DataFrame, minimum: int = 10) -> int:
    """Raise ``ValueError`` when fewer than ``minimum`` issues are clustered."""
    n = labelled.where(F.col("issue_cluster") != -1).count()
    if n < minimum:
        raise ValueError(
            f"only {n} issues lie in hotspots, {minimum} are needed; a larger eps or a smaller min_samples finds more"
        )
    return n
