"""Repeated exports of one report: finding them and keeping the latest.

A report can be exported more than once; between exports its validation
counts only grow. Both operators aggregate by ``label_id`` with partial
(map-side) aggregation, so a report exported very many times costs no more
than a common key in any aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What ranks the exports of a report, in this order.
RANKING_COUNTS = ("agree_count", "disagree_count")
RANKING_TEXTS = ("neighborhood", "label_type", "severity", "is_temporary")


def report_duplicates(raw: DataFrame) -> DataFrame:
    """Reports exported more than once: ``copies`` rows, ``versions`` of them
    distinct when every column is compared (null equals null, NaN equals
    NaN, lists element by element).

    Identical rows collapse first in a grouping on all columns, whose keys
    Spark compares exactly that way; the second grouping counts versions.
    """
    cols = raw.columns
    exact = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    per_id = exact.groupBy("label_id").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions")
    )
    return per_id.where(F.col("copies") > 1).select(
        "label_id", F.col("copies").cast("long"), F.col("versions").cast("long")
    )


def latest_exports(raw: DataFrame) -> DataFrame:
    """One row per ``label_id``: its latest export, every column from that row.

    Latest means the largest ``agree_count`` then ``disagree_count``, a null
    count ranking lowest; of equal ones the last in text order, so that every
    evaluation takes the same. ``copies`` is how many rows carried the id.
    """
    texts = [c for c in RANKING_TEXTS if c in raw.columns]
    rank = [*[F.col(c) for c in RANKING_COUNTS], *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in texts]]
    if set(raw.columns) == {"label_id", *RANKING_COUNTS, *texts}:
        # The highest rank holds every value, so no row is shuffled beside it.
        latest = F.max(F.struct(*rank, *[F.col(c).isNotNull().alias(f"has_{c}") for c in texts]))
        values = {c: F.when(F.col("row")[f"has_{c}"], F.col("row")[c]) for c in texts} | {"label_id": F.col("label_id")}
    else:
        latest, values = F.max_by(F.struct(*raw.columns), F.struct(*rank)), {}
    agg = raw.groupBy("label_id").agg(latest.alias("row"), F.count(F.lit(1)).alias("copies"))
    columns = [values[c] if c in values else F.col("row")[c] for c in raw.columns]
    return agg.select(*[v.alias(c) for c, v in zip(raw.columns, columns)], F.col("copies").cast("long"))
