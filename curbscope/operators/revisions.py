"""Applying the revision feed to the reports.

Revisions arrive with exact repeats, odd action spellings, ids of reports
that do not exist and out of order. Valid revisions are the distinct rows
whose action, trimmed and lower-cased, is 'update' or 'delete' ('remove'
meaning 'delete') and whose report exists. Per report they apply in order of
``revised_at`` then ``revision_id``: an update replaces each non-null new
value, a delete removes the report for good.

Because the last non-null value of each field and the first delete are
order statistics, the current state is one aggregation per report (with
map-side partial aggregation), not a sequential replay; the result is the
same whatever order or batches the feed arrives in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.values import strip_outer_space
from .exports import latest_exports

STATE_COLUMNS = (
    "label_id",
    "severity",
    "is_temporary",
    "label_type",
    "neighborhood",
    "revision_count",
    "last_revised_at",
)


def normalized_action() -> F.Column:
    a = F.lower(strip_outer_space("action"))
    return F.when(a == "remove", F.lit("delete")).otherwise(a)


def known_actions(revisions: DataFrame) -> DataFrame:
    """Distinct revisions with a known action, with ``act`` ('update' or
    'delete') and an ordering key ``pos``."""
    d = revisions.distinct().withColumn("act", normalized_action())
    return d.where(F.col("act").isin("update", "delete")).withColumn("pos", F.struct("revised_at", "revision_id"))


def valid_revisions(revisions: DataFrame, reports: DataFrame) -> DataFrame:
    """The revisions with a known action whose report exists."""
    return known_actions(revisions).join(reports.select("label_id").distinct(), "label_id", "left_semi")


def revision_state(valid: DataFrame) -> DataFrame:
    """Per report: the last non-null new value of each field, the first
    delete, the number of valid revisions and the latest revision time."""

    def last_value(c: str) -> F.Column:
        upd = (F.col("act") == "update") & F.col(c).isNotNull()
        return F.max(F.when(upd, F.struct(F.col("pos").alias("pos"), F.col(c).alias("v"))))["v"]

    return valid.groupBy("label_id").agg(
        last_value("new_severity").alias("new_severity"),
        last_value("new_is_temporary").alias("new_is_temporary"),
        last_value("new_label_type").alias("new_label_type"),
        F.min(F.when(F.col("act") == "delete", F.col("pos"))).alias("deleted"),
        F.count(F.lit(1)).cast("long").alias("revision_count"),
        F.max("revised_at").alias("last_revised_at"),
    )


def revised(latest: DataFrame, state: DataFrame) -> DataFrame:
    """``latest`` (one row per report) with the revised fields of ``state``
    replaced and deleted reports left out. States of unknown reports have no effect."""
    kept = latest.join(state, "label_id", "left").where(F.col("deleted").isNull())
    return kept.withColumns(
        {
            "severity": F.coalesce("new_severity", "severity"),
            "is_temporary": F.coalesce("new_is_temporary", "is_temporary"),
            "label_type": F.coalesce("new_label_type", "label_type"),
            "revision_count": F.coalesce("revision_count", F.lit(0).cast("long")),
        }
    )


def apply_revisions(raw_reports: DataFrame, revisions: DataFrame, keep_all_columns: bool = False) -> DataFrame:
    """Current state of every report not deleted: its latest export with the
    revised fields replaced. Both sides are keyed by ``label_id``, so the
    join reuses the aggregations' partitioning; it also leaves out revisions
    of unknown reports."""
    cur = revised(latest_exports(raw_reports), revision_state(known_actions(revisions)))
    if keep_all_columns:
        return cur.select(*raw_reports.columns, "revision_count", "last_revised_at")
    return cur.select(*STATE_COLUMNS)


def revision_quarantine(revisions: DataFrame, reports: DataFrame) -> DataFrame:
    """Delivered revisions that are not applied, with the first reason:
    'repeat' (n - 1 of n identical rows), 'bad_action', 'unknown_report'.

    Repeats are counted by an aggregation and emitted in chunks spread over
    tasks, so a row delivered very many times never sits in one task.
    """
    cols = revisions.columns
    grouped = revisions.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    chunk = 4096
    reps = grouped.where(F.col("_m") > 1).withColumn(
        "_c", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_m") - 2) / chunk)))
    )
    nparts = max(1, revisions.sparkSession.sparkContext.defaultParallelism)
    reps = reps.repartition(nparts).withColumn(
        "_i", F.explode(F.sequence(F.col("_c") * chunk, F.least(F.col("_m") - 1, (F.col("_c") + 1) * chunk) - 1))
    )
    repeat_rows = reps.select("revision_id", "label_id", "action", F.lit("repeat").alias("reason"))
    ids = reports.select("label_id").distinct().withColumn("_known", F.lit(True))
    one = grouped.drop("_m").withColumn("act", normalized_action())
    one = one.join(ids, "label_id", "left")
    reason = F.when(~F.col("act").isin("update", "delete"), F.lit("bad_action")).when(
        F.col("_known").isNull(), F.lit("unknown_report")
    )
    bad = one.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return repeat_rows.unionByName(bad.select("revision_id", "label_id", "action", "reason"))


def deleted_reports(revisions: DataFrame, reports: DataFrame) -> DataFrame:
    """Reports removed by the feed: when the first valid delete took effect
    and how many valid revisions of the report come after it."""
    valid = valid_revisions(revisions, reports)
    first = valid.where(F.col("act") == "delete").groupBy("label_id").agg(F.min("pos").alias("dpos"))
    after = valid.join(first, "label_id").groupBy("label_id", "dpos").agg(
        F.count_if(F.col("pos") > F.col("dpos")).cast("long").alias("edits_after")
    )
    return after.select("label_id", F.col("dpos.revised_at").alias("deleted_at"), "edits_after")
