"""Delimited-text writers for the job outputs (issues, areas, predictions).

Spark writes a folder of part files. Text keeps its outer spaces, a header
row is written, and a rerun replaces the folder. Rows in a requested order
are written by a range-partitioned sort, so the part files concatenated in
name order are in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CSV_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "escape": '"',
    "quoteAll": False,
    "emptyValue": '""',
    "nullValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_delimited(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Write ``df`` as CSV with a header to ``path``, replacing it."""
    if order_by:
        df = df.orderBy(*order_by)
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_delimited`` with a declared schema."""
    return spark.read.schema(schema).options(multiLine=True, **_CSV_OPTIONS).csv(path)
