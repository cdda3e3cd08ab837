"""Cleaning and auditing of report exports.

A raw report becomes an analysable issue when it has a finite location, an
area name and a numeric severity. Cleaning adds ``severity_num`` and a 0/1
``is_temporary_num``; it never removes repeats (each exported row is one
issue). The audits list what cleaning rejects and how each raw severity and
flag text is read, so a data team can see the effect of every rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.values import (
    is_finite,
    parse_number,
    temporary_flag,
)
from ..sources.reports import normalize_reports

CLEAN_COLUMNS = (
    "label_id",
    "longitude",
    "latitude",
    "label_type",
    "neighborhood",
    "severity_num",
    "is_temporary_num",
    "time_created",
)

# Rejection rules in the order they are checked; the first failing one is
# the reason a row is dropped.
REJECT_RULES = (
    "no_longitude",
    "no_latitude",
    "no_neighborhood",
    "no_severity",
    "bad_severity",
)


def with_parsed_values(reports: DataFrame) -> DataFrame:
    """Add ``severity_num`` and ``is_temporary_num`` to normalised reports."""
    return reports.withColumns(
        {
            "severity_num": parse_number("severity"),
            "is_temporary_num": temporary_flag("is_temporary"),
        }
    )


def _keep_condition() -> F.Column:
    return (
        is_finite("longitude")
        & is_finite("latitude")
        & F.col("neighborhood").isNotNull()
        & F.col("severity_num").isNotNull()
    )


def clean_issues(reports: DataFrame, columns=CLEAN_COLUMNS) -> DataFrame:
    """Rows that pass cleaning, with the parsed severity and flag.

    Accepts raw or already normalised reports (normalising is idempotent).
    ``columns`` picks the output columns; pass ``None`` to keep every input
    column as well.
    """
    df = with_parsed_values(normalize_reports(reports)).where(_keep_condition())
    return df if columns is None else df.select(*columns)


def rejection_reason() -> F.Column:
    """The first failing cleaning rule of a row, null when it passes."""
    sev = F.col("severity")
    return (
        F.when(~is_finite("longitude"), F.lit("no_longitude"))
        .when(~is_finite("latitude"), F.lit("no_latitude"))
        .when(F.col("neighborhood").isNull(), F.lit("no_neighborhood"))
        .when(sev.isNull(), F.lit("no_severity"))
        .when(F.col("severity_num").isNull(), F.lit("bad_severity"))
    )


def rejected_reports(raw: DataFrame) -> DataFrame:
    """Every row that cleaning drops, with its first failing rule.

    ``raw_severity`` is the severity text as exported (before markers are
    turned into nulls), so a quarantine table shows what was received.
    """
    norm = normalize_reports(raw.withColumn("raw_severity", F.col("severity")), keep=("raw_severity",))
    df = with_parsed_values(norm).withColumn("reason", rejection_reason())
    return df.where(F.col("reason").isNotNull()).select(
        "label_id", "reason", F.col("raw_severity")
    )


def unrated_reports(reports: DataFrame) -> DataFrame:
    """Reports that only lack a numeric severity: location and area are known."""
    rows = with_parsed_values(normalize_reports(reports))
    return rows.filter(rejection_reason().isin("no_severity", "bad_severity"))


def severity_values(raw: DataFrame) -> DataFrame:
    """Each distinct raw severity text, the number it parses to, and how many
    rows carry it. Aggregated before parsing, so the parse runs once per
    distinct text."""
    counts = raw.groupBy(F.col("severity").alias("raw_severity")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.select(
        "raw_severity",
        parse_number("raw_severity").alias("severity_num"),
        "rows",
    )


def temporary_flag_values(raw: DataFrame) -> DataFrame:
    """Each distinct raw temporary-flag text, its 0/1 value and row count."""
    counts = raw.groupBy(F.col("is_temporary").alias("raw_flag")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.select(
        "raw_flag",
        temporary_flag("raw_flag").alias("is_temporary_num"),
        "rows",
    )


def preview(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given order (a top-n, not a full sort)."""
    return df.orderBy(*order_by).limit(n)
