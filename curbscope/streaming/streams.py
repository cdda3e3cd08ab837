"""Streaming jobs over arriving report files and the revision feed.

Each job reads a landing folder of parquet files with a declared schema as
an unbounded stream and keeps a durable table current. Progress lives in a
checkpoint folder, so a stopped job started again with the same folders
resumes where it stopped: no file is skipped and none is counted twice.
``trigger_once=True`` processes what has arrived and stops (for scheduled
runs); otherwise the job runs until stopped, one micro-batch per interval.

* ``start_report_intake``: clean reports, drop exact repeats, append to a
  clean-issue table; rejected rows go to a quarantine table with a reason.
* ``start_area_totals``: running per-area totals of clean issues, updated in
  place in a keyed table.
* ``start_revision_feed``: keep the revised fields of every report, by idempotent
  upsert of the touched reports; with the base they give the current state.
* ``start_hotspot_refresh``: keep the hotspot labels of all reports received
  so far, replacing the labelled table after each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import cleaning as C
from ..operators import revisions as R
from ..operators.exports import latest_exports
from ..operators.hotspots import EPS, MIN_SAMPLES, label_hotspots
from ..session import committed, write_table
from ..sources.reports import REPORT_SCHEMA
from ..sources.revisions import REVISION_SCHEMA
from . import tables

AREA_TOTAL_COLUMNS = ("neighborhood", "issues", "avg_severity", "temp_issue_ratio", "last_created")
BASE_COLUMNS = ("label_id", "severity", "is_temporary", "label_type", "neighborhood")
COMPACT_EVERY = 100
HOTSPOT_COLUMNS = ("label_id", "longitude", "latitude", "issue_cluster", "role")


def _stream(spark: SparkSession, landing: str, schema, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def _trigger(writer, trigger_once: bool, interval: str):
    return writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime=interval)


def _keep(rows: DataFrame, table: str, key: str, batch_id: int) -> None:
    """Upsert a micro-batch. Now and then the table is compacted, so that readers
    never face more than COMPACT_EVERY small batches."""
    tables.upsert(rows, table, batch_id)
    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
        tables.compact(rows.sparkSession, table, key)


# -- intake ------------------------------------------------------------------------


def start_report_intake(
    spark: SparkSession,
    landing: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    trigger_once: bool = True,
    interval: str = "1 minute",
) -> list[StreamingQuery]:
    """Two queries over the same arriving files: clean, repeat-free issues
    appended to ``table`` and rejected rows appended to ``quarantine``.

    Repeats are dropped by streaming deduplication on every output column
    (null equal to null). No watermark is set: a row is a repeat however
    late it arrives, and a late row is never dropped for its age. The
    deduplication keys are the query's state, kept in the checkpoint.
    Both sinks are parquet file sinks, whose commit log makes each batch
    appear exactly once.
    """
    tables.prepare_session(spark)
    raw = _stream(spark, landing, REPORT_SCHEMA, files_per_trigger)
    clean = C.clean_issues(raw).dropDuplicates(list(C.CLEAN_COLUMNS))
    w1 = (
        clean.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", f"{checkpoint}/clean")
        .outputMode("append")
    )
    rejected = C.rejected_reports(raw)
    w2 = (
        rejected.writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/rejected")
        .outputMode("append")
    )
    return [_trigger(w1, trigger_once, interval).start(), _trigger(w2, trigger_once, interval).start()]


def read_intake(spark: SparkSession, table: str) -> DataFrame:
    """The clean-issue table written by the intake job."""
    return spark.read.schema(C.clean_issues(spark.createDataFrame([], REPORT_SCHEMA)).schema).parquet(table)


# -- per-area totals ------------------------------------------------------------


def area_totals(issues: DataFrame) -> DataFrame:
    """Per raw area name: issues, mean severity, share temporary, latest
    creation time (works on batch and streaming frames alike)."""
    return issues.groupBy("neighborhood").agg(
        F.count(F.lit(1)).cast("long").alias("issues"),
        F.avg("severity_num").alias("avg_severity"),
        F.avg(F.col("is_temporary_num").cast("double")).alias("temp_issue_ratio"),
        F.max("time_created").alias("last_created"),
    )


def start_area_totals(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    trigger_once: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Running totals per area, in update mode: each micro-batch emits the
    new totals of the areas it touched, which are upserted into ``table``.

    The aggregation is partial per task before its shuffle, and its state
    holds one row per area name, so the cost per batch follows the batch
    size, not the history. No watermark: late reports count in full.
    """
    tables.prepare_session(spark)
    totals = area_totals(C.clean_issues(_stream(spark, landing, REPORT_SCHEMA, files_per_trigger)))

    def merge(batch: DataFrame, batch_id: int) -> None:
        _keep(batch, table, "neighborhood", batch_id)

    w = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _trigger(w, trigger_once, interval).start()


def read_area_totals(spark: SparkSession, table: str) -> DataFrame:
    return tables.read_keyed(spark, table, "neighborhood").select(*AREA_TOTAL_COLUMNS)


# -- revision feed ----------------------------------------------------------------


def start_revision_feed(
    spark: SparkSession,
    reports: DataFrame,
    landing: str,
    table: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    trigger_once: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep ``table`` so that ``read_current_reports`` gives the reports with
    every revision received so far applied.

    The base (each report's latest export) is written once, beside the table.
    Revisions are deduplicated (exact repeats), checked for their action and folded
    per report into order statistics: last non-null value of each field by
    (revised_at, revision_id), first delete, count and latest time. These are
    independent of arrival order, so a late edit takes its place. A micro-batch
    writes the folded revisions of the reports it touches and reads nothing else:
    base and revisions meet only when the current state is read.
    """
    tables.prepare_session(spark)
    base_path = _base_path(table)
    if not committed(spark, base_path):
        write_table(latest_exports(reports.select(*BASE_COLUMNS, "agree_count", "disagree_count")).select(*BASE_COLUMNS), base_path)
    folded = R.revision_state(R.known_actions(_stream(spark, landing, REVISION_SCHEMA, files_per_trigger)))

    def merge(batch: DataFrame, batch_id: int) -> None:
        _keep(batch, table, "label_id", batch_id)

    w = folded.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _trigger(w, trigger_once, interval).start()


def _base_path(table: str) -> str:
    return f"{table.rstrip('/')}_base"


def read_current_reports(spark: SparkSession, table: str) -> DataFrame:
    """The current state of all reports kept by the revision feed job."""
    state = tables.read_keyed(spark, table, "label_id")
    return R.revised(spark.read.parquet(_base_path(table)), state).select(*R.STATE_COLUMNS)


# -- hotspot refresh -----------------------------------------------------------------


def start_hotspot_refresh(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    trigger_once: bool = True,
    interval: str = "10 minutes",
    eps: float = EPS,
    min_samples: int = MIN_SAMPLES,
) -> StreamingQuery:
    """After each micro-batch, label every clean issue received so far.

    New reports shift the coordinate scaling and may join clusters, so the
    labels of the whole history are recomputed; the received clean issues
    are kept in ``<table>_issues`` (one folder per batch, rewritten as a
    whole when a batch is replayed) and the labels are written as a new
    version of ``table``. The clustering keeps its stage tables under the
    checkpoint folder, named by batch, so a replayed batch resumes them.
    """
    tables.prepare_session(spark)
    issues_path = f"{table.rstrip('/')}_issues"
    clean = C.clean_issues(_stream(spark, landing, REPORT_SCHEMA, files_per_trigger))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{issues_path}/batch={batch_id:012d}")
        every = spark.read.parquet(issues_path).where(F.col("batch") <= batch_id).drop("batch")
        run = f"{checkpoint}/clustering/batch={batch_id:012d}"
        labelled = label_hotspots(every, eps, min_samples, run_dir=run)
        tables.write_version(labelled.select(*HOTSPOT_COLUMNS), table, batch_id)

    w = clean.writeStream.option("checkpointLocation", checkpoint).foreachBatch(refresh)
    return _trigger(w, trigger_once, interval).start()


def read_hotspots(spark: SparkSession, table: str) -> DataFrame:
    return tables.read_latest(spark, table)
