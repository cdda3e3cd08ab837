"""A dataset folder: one parquet table per name, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .reports import read_raw_reports, read_reports
from .revisions import read_revisions
from .shapes import read_shape_table

REPORTS = "access_reports"
SHAPES = "area_shapes"
REVISIONS = "report_revisions"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in the dataset folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def raw_reports(spark: SparkSession, root: str) -> DataFrame:
    """The report export exactly as stored."""
    return read_raw_reports(spark, table_path(root, REPORTS))


def reports(spark: SparkSession, root: str) -> DataFrame:
    """The report export with missing-value markers turned into nulls."""
    return read_reports(spark, table_path(root, REPORTS))


def shapes(spark: SparkSession, root: str) -> DataFrame:
    """The flattened outline feature table."""
    return read_shape_table(spark, table_path(root, SHAPES))


def revisions(spark: SparkSession, root: str) -> DataFrame:
    """The revision feed as delivered."""
    return read_revisions(spark, table_path(root, REVISIONS))
