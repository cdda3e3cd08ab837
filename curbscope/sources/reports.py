"""Readers for report exports.

Two layouts are supported: the columnar export (one parquet table with the
columns of ``REPORT_SCHEMA``) and the flat CSV export whose headers are the
feature paths (``geometry/coordinates/0``, ``properties/severity``, ...).
Both are read with declared schemas, never inferred, and both end in the same
normalised frame: missing-value markers become nulls and NaN coordinates
become nulls. No row is dropped here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.values import is_missing_token, null_if_missing, null_if_nan

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("label_id", T.LongType()),
        T.StructField("feature_type", T.StringType()),
        T.StructField("geometry_type", T.StringType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("label_type", T.StringType()),
        T.StructField("neighborhood", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("is_temporary", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("user_id", T.StringType()),
        T.StructField("pano_id", T.StringType()),
        T.StructField("time_created", T.TimestampType()),
        T.StructField("agree_count", T.IntegerType()),
        T.StructField("disagree_count", T.IntegerType()),
    ]
)

# Columns a report reader keeps under their names, in this order.
READ_COLUMNS = (
    "label_id",
    "longitude",
    "latitude",
    "label_type",
    "neighborhood",
    "severity",
    "is_temporary",
    "user_id",
    "time_created",
)

# Header names of the flat CSV export and the names they are given.
CSV_RENAMES = {
    "geometry/coordinates/0": "longitude",
    "geometry/coordinates/1": "latitude",
    "properties/label_type": "label_type",
    "properties/neighborhood": "neighborhood",
    "properties/severity": "severity",
    "properties/is_temporary": "is_temporary",
}


def read_raw_reports(spark: SparkSession, path: str) -> DataFrame:
    """The columnar export exactly as stored, with the declared schema."""
    return spark.read.schema(REPORT_SCHEMA).parquet(path)


def normalize_reports(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Turn missing-value markers in text columns and NaN coordinates into
    nulls; every other value and every row is kept, and columns named in
    ``keep`` pass unchanged. Idempotent."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in keep:
            out.append(c)
        elif isinstance(f.dataType, T.StringType):
            out.append(null_if_missing(c).alias(f.name))
        elif f.name in ("longitude", "latitude"):
            out.append(null_if_nan(c).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read the columnar export and normalise missing values (all columns)."""
    return normalize_reports(read_raw_reports(spark, path))


def rename_columns(df: DataFrame, mapping: dict[str, str] = CSV_RENAMES) -> DataFrame:
    """Rename path-style headers; names absent from the frame are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def read_report_csv(spark: SparkSession, path: str, keep: tuple[str, ...] | None = ("description",)) -> DataFrame:
    """Read a flat CSV export; its columns are those that its header row names.

    Every value is read as text, so it keeps its spaces, quotes and line breaks.
    The path-style names are shortened, and columns of ``REPORT_SCHEMA`` other than
    lists get their types; an unparsable value becomes null. Missing-value markers
    become nulls, except in the columns named in ``keep``. With ``None`` all are left
    to a later ``normalize_reports``, as in cleaning: each one checks every value again.
    """
    raw = (
        spark.read
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )
    df = rename_columns(raw)
    types = {f.name: f.dataType for f in REPORT_SCHEMA if not isinstance(f.dataType, (T.StringType, T.ArrayType))}
    df = df.withColumns({c: F.col(c).try_cast(types[c]) for c in df.columns if c in types})
    return df if keep is None else normalize_reports(df, keep)


def missing_profile(df: DataFrame) -> DataFrame:
    """How many rows lack a value, per column of the frame.

    A value is missing when it is null, a NaN double, or text equal to a
    missing-value marker. Computed in one aggregation pass, then unpivoted
    to one row per column in the frame's column order.
    """
    aggs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            miss = c.isNull() | is_missing_token(c)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            miss = c.isNull() | F.isnan(c)
        else:
            miss = c.isNull()
        aggs.append(F.count_if(miss).alias(f.name))
    counts = df.agg(*aggs)
    pos = {f.name: i for i, f in enumerate(df.schema.fields)}
    long = counts.unpivot([], list(counts.columns), "column_name", "missing_count")
    order = F.create_map(*[x for n, i in pos.items() for x in (F.lit(n), F.lit(i))])
    return long.orderBy(order[F.col("column_name")]).select(
        "column_name", F.col("missing_count").cast("long")
    )
