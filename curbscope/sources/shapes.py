"""Readers for area outlines.

An outline is a polygon feature: a property bag holding the area name and a
Polygon or MultiPolygon geometry. Two layouts are read:

* the flattened feature table (``feature_id``, ``geometry_type``,
  ``coordinates`` as GeoJSON text, ``properties`` map), and
* GeoJSON files, either a FeatureCollection per file or one feature per line.

Geometries are parsed with ``from_json`` into one shape for both kinds,
``array<array<array<array<double>>>>`` (part, ring, vertex, [lon, lat]); a
Polygon is wrapped as a MultiPolygon of one part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

# Property that carries the area name.
NAME_KEY = "S_HOOD"

SHAPE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("feature_id", T.LongType()),
        T.StructField("geometry_type", T.StringType()),
        T.StructField("coordinates", T.StringType()),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    ]
)

MULTIPOLYGON = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))

_FEATURE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
        T.StructField(
            "geometry",
            T.StructType(
                [
                    T.StructField("type", T.StringType()),
                    # Kept as raw JSON text; parsed below for both kinds.
                    T.StructField("coordinates", T.StringType()),
                ]
            ),
        ),
    ]
)
_COLLECTION = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("features", T.ArrayType(_FEATURE)),
    ]
)


def read_shape_table(spark: SparkSession, path: str) -> DataFrame:
    """The flattened feature table, with its declared schema."""
    return spark.read.schema(SHAPE_TABLE_SCHEMA).parquet(path)


def read_geojson(spark: SparkSession, path: str, per_line: bool = False) -> DataFrame:
    """GeoJSON outlines as the flattened feature table.

    With ``per_line`` each line is one feature and the files split across
    tasks; otherwise each file is a FeatureCollection read by one task.
    ``feature_id`` is the feature's position in its file, plus the file's
    position among the input files.
    """
    if per_line:
        raw = spark.read.schema(_FEATURE).json(path)
        feats = raw.select(
            F.monotonically_increasing_id().alias("feature_id"), F.struct("*").alias("f")
        )
    else:
        raw = spark.read.schema(_COLLECTION).option("multiLine", True).json(path)
        files = raw.select(F.input_file_name().alias("file"), "features")
        w = files.select(
            F.dense_rank().over(Window.orderBy("file")).alias("file_no"),
            F.posexplode("features").alias("pos", "f"),
        )
        feats = w.select(
            ((F.col("file_no") - 1) * F.lit(1 << 32) + F.col("pos")).alias("feature_id"),
            "f",
        )
    return feats.select(
        F.col("feature_id").cast("long"),
        F.col("f.geometry.type").alias("geometry_type"),
        F.col("f.geometry.coordinates").alias("coordinates"),
        F.col("f.properties").alias("properties"),
    )


def parse_geometry(geometry_type, coordinates) -> F.Column:
    """Coordinates text to ``array<array<array<array<double>>>>``.

    A Polygon's rings get one more pair of brackets so both kinds parse with
    one schema. Unknown geometry types give null.
    """
    gt = F.col(geometry_type) if isinstance(geometry_type, str) else geometry_type
    co = F.col(coordinates) if isinstance(coordinates, str) else coordinates
    text = (
        F.when(gt == "Polygon", F.concat(F.lit("["), co, F.lit("]")))
        .when(gt == "MultiPolygon", co)
    )
    return F.from_json(text, MULTIPOLYGON)


def shape_name(properties, key: str = NAME_KEY) -> F.Column:
    """The raw name property, null when the key is absent or null."""
    p = F.col(properties) if isinstance(properties, str) else properties
    return F.try_element_at(p, F.lit(key))


def require_name_key(shapes: DataFrame, key: str = NAME_KEY) -> None:
    """Raise ``ValueError`` when no feature carries the name property."""
    has = shapes.agg(
        F.bool_or(F.map_contains_key("properties", F.lit(key))).alias("has")
    ).first()
    if not (has and has["has"]):
        raise ValueError(f"{key} not found in the outline properties")


def parsed_shapes(shapes: DataFrame, key: str = NAME_KEY) -> DataFrame:
    """One row per feature with its raw name and parsed geometry.

    Columns: ``feature_id, name, geometry_type, coordinates, geometry``.
    Checks that the name property exists on at least one feature.
    """
    require_name_key(shapes, key)
    return shapes.select(
        "feature_id",
        shape_name("properties", key).alias("name"),
        "geometry_type",
        "coordinates",
        parse_geometry("geometry_type", "coordinates").alias("geometry"),
    )


def geometry_json(geometry_type, coordinates) -> F.Column:
    """The feature's GeoJSON geometry object as text, for drawing."""
    gt = F.col(geometry_type) if isinstance(geometry_type, str) else geometry_type
    co = F.col(coordinates) if isinstance(coordinates, str) else coordinates
    return F.concat(
        F.lit('{"type":"'), gt, F.lit('","coordinates":'), co, F.lit("}")
    )
