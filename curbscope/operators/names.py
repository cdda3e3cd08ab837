"""Area names as typed in reports and outlines, and the keys that match them.

Names are matched after removing outer white space and lower-casing. The
area summary itself keeps raw spellings apart, so these audits show which
spellings exist and which areas are split by them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.values import normalize_name
from ..sources.shapes import NAME_KEY, shape_name


def area_name_keys(reports: DataFrame, shapes: DataFrame, key: str = NAME_KEY) -> DataFrame:
    """Each distinct non-null raw name per source ('report' or 'outline'),
    its normalised key and how many report rows or outline features carry
    it."""
    rep = (
        reports.where(F.col("neighborhood").isNotNull())
        .groupBy(F.col("neighborhood").alias("raw_name"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("source", F.lit("report"))
    )
    out = (
        shapes.select(shape_name("properties", key).alias("raw_name"))
        .where(F.col("raw_name").isNotNull())
        .groupBy("raw_name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("source", F.lit("outline"))
    )
    return rep.unionByName(out).select(
        "source",
        "raw_name",
        normalize_name("raw_name").alias("name_norm"),
        F.col("rows").cast("long"),
    )


def area_name_variants(issues: DataFrame) -> DataFrame:
    """Normalised names shared by two or more raw spellings among clean
    issues: how many spellings, rows across them, and the spelling with the
    most rows (ties to the smallest in binary order)."""
    per = issues.groupBy("neighborhood").agg(F.count(F.lit(1)).alias("n"))
    per = per.withColumn("name_norm", normalize_name("neighborhood"))
    agg = per.groupBy("name_norm").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("n").alias("rows"),
        F.min_by("neighborhood", F.struct(-F.col("n"), F.col("neighborhood"))).alias(
            "top_spelling"
        ),
    )
    return agg.where(F.col("spellings") >= 2).select(
        "name_norm",
        F.col("spellings").cast("long"),
        F.col("rows").cast("long"),
        "top_spelling",
    )
