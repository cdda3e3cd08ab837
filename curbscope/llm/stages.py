"""Intermediate tables of the text operators, kept in the shared checkpoint
folder so that a lost executor costs only the tasks it ran."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbscope.session import checkpoint_root


class Stages:
    """A folder of Parquet tables for one run of one operator.

    ``keep`` writes a table and returns it read back, which cuts the lineage.
    ``drop`` removes a table that this object wrote and that no later step reads.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
        self.paths: dict[str, str] = {}
        self.written = 0

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        self.written += 1
        path = f"{self.root}/{self.written}-{name}"
        df.write.option("compression", "zstd").parquet(path)
        self.paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def side(self, df: DataFrame, name: str, most: int = 1_000_000) -> DataFrame:
        """The smaller side of a join, written first. It is broadcast if it has at
        most ``most`` narrow rows; else Spark shuffles both sides."""
        df = self.keep(df, name)
        return F.broadcast(df) if df.count() <= most else df

    def drop(self, *names: str) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
            path.getFileSystem(conf).delete(path, True)
