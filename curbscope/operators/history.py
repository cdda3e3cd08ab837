"""The state of reports at the end of every year.

Each report's edits are folded into spans of years in which its severity and temporary
flag don't change. Equal spans of an area and hotspot are summed, and only these sums
are spread over the years, so nothing is replayed for each year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.values import parse_number, temporary_flag
from .areas import accessibility_scores
from .revisions import valid_revisions


def utc_year(time: str, zone: str) -> Column:
    return F.year(F.to_utc_timestamp(time, zone))


def yearly_spans(reports: DataFrame, revisions: DataFrame, last_year: int) -> DataFrame:
    """Every report's states as (label_id, severity, is_temporary, since, until), both
    years included, up to ``last_year``. A report stands from the year it was created in
    to the one before its removal; edits dated before its creation count from the start.
    Within a year the last edit holds. Without a time of creation it never stands. ``reports`` has one row for each label_id."""
    zone = reports.sparkSession.conf.get("spark.sql.session.timeZone")
    last = lambda c: F.max(F.when((F.col("act") == "update") & F.col(c).isNotNull(), F.struct("pos", c)))[c]
    edits = valid_revisions(revisions, reports).groupBy("label_id", utc_year("revised_at", zone).alias("year")).agg(
        last("new_severity").alias("severity"), last("new_is_temporary").alias("is_temporary"), F.bool_or(F.col("act") == "delete").alias("removed")
    )
    created = reports.select("label_id", utc_year("time_created", zone).alias("created")).filter("created is not null")
    start = reports.select("label_id", F.lit(0).alias("year"), "severity", "is_temporary", F.lit(False).alias("removed"))
    states = start.unionByName(edits)

    in_order = Window.partitionBy("label_id").orderBy("year")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = states.select(
        "label_id",
        F.last("severity", ignorenulls=True).over(so_far).alias("severity"),
        F.last("is_temporary", ignorenulls=True).over(so_far).alias("is_temporary"),
        F.max("removed").over(so_far).alias("removed"),
        F.col("year").alias("since"),
        (F.coalesce(F.lead("year").over(in_order), F.lit(last_year + 1)) - 1).alias("until"),
    )
    spans = states.filter("not removed").join(created, "label_id").withColumn("since", F.greatest("since", "created"))
    return spans.filter("since <= until").drop("removed", "created")


def score_history(reports: DataFrame, revisions: DataFrame, hotspots: DataFrame) -> DataFrame:
    """Per year and area, over the reports standing at the year's end inside hotspots:
    issues, hotspots, mean severity, share of temporary issues and accessibility score.

    ``reports`` has one row for each label_id, ``hotspots`` its issue_cluster. Years are
    those in which a report was created. Reports whose severity is no number at a
    year's end don't count there.
    """
    zone = reports.sparkSession.conf.get("spark.sql.session.timeZone")
    years = [r.year for r in reports.select(utc_year("time_created", zone).alias("year")).distinct().collect() if r.year is not None]
    spans = yearly_spans(reports, revisions, max(years, default=0)).join(reports.select("label_id", "neighborhood"), "label_id")
    spans = spans.join(hotspots.select("label_id", "issue_cluster"), "label_id").filter("issue_cluster <> -1")
    spans = spans.withColumn("value", parse_number("severity")).filter("value is not null")
    sums = spans.groupBy("neighborhood", "issue_cluster", "since", "until").agg(
        F.count("*").alias("n"), F.sum("value").alias("severity"), F.sum(temporary_flag("is_temporary")).alias("temporary")
    )
    yearly = sums.withColumn("year", F.explode(F.sequence("since", "until"))).filter(F.col("year").isin(years))
    rows = yearly.groupBy("year", "neighborhood").agg(
        F.sum("n").alias("issue_count"),
        F.countDistinct("issue_cluster").alias("cluster_count"),
        (F.sum("severity") / F.sum("n")).alias("avg_severity"),
        (F.sum("temporary") / F.sum("n")).alias("temp_issue_ratio"),
    )
    return accessibility_scores(rows)
