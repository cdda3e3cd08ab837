"""Reader for the report revision feed: one row per edit or removal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVISION_SCHEMA = T.StructType(
    [
        T.StructField("revision_id", T.LongType()),
        T.StructField("label_id", T.LongType()),
        T.StructField("revised_at", T.TimestampType()),
        T.StructField("action", T.StringType()),
        T.StructField("new_severity", T.StringType()),
        T.StructField("new_is_temporary", T.StringType()),
        T.StructField("new_label_type", T.StringType()),
        T.StructField("editor_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)


def read_revisions(spark: SparkSession, path: str) -> DataFrame:
    """The revision feed as delivered, with its declared schema."""
    return spark.read.schema(REVISION_SCHEMA).parquet(path)
