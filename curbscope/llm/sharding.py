"""Stable assignment of rows to shards by jump consistent hashing.

The shard follows from the key and the number of shards alone. There is no ring
and no table of shards, and when a shard is appended only the rows that move into
it change place: one row in n + 1.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbscope.llm.stages import Stages


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards`` - 1, of each 64-bit key. Every key jumps
    to ever later shards, as far as its own random numbers carry it, and stays at
    the last one that exists."""
    state = keys.astype(np.int64).view(np.uint64).copy()
    place, target = np.zeros(len(state), np.int64), np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        place[moving] = target[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        target[moving] = ((place[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        moving = moving[target[moving] < shards]
    return place


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column of any type. Null is a key like any other."""
    if shards < 1:
        raise ValueError(f"the number of shards must be 1 or more, not {shards}")

    @F.pandas_udf("int")
    def place(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(np.int64), shards), dtype="int32")

    return place(F.xxhash64(key))


def numbered(rows: DataFrame, group: str, stages: Stages) -> DataFrame:
    """``rows`` with slot: 0, 1, 2 and so on within each value of ``group``.

    A group may hold most rows, so it isn't sorted in one task. The rows are
    written once with their place in the table; each stretch of that table numbers
    its own rows, and the counts of the stretches before it are added.
    """
    rows = stages.keep(rows.withColumn("_place", F.monotonically_increasing_id()), "rows")
    rows = rows.withColumn("_stretch", F.shiftright("_place", 16))
    counts = rows.groupBy(group, "_stretch").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = stages.side(counts.select(group, "_stretch", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")), "before")
    own = F.row_number().over(Window.partitionBy(group, "_stretch").orderBy("_place")) - 1
    rows = rows.withColumn("_own", own).join(before, [group, "_stretch"])
    return rows.withColumn("slot", F.col("_before") + F.col("_own")).drop("_place", "_stretch", "_own", "_before")


def write_shards(documents: DataFrame, key: str, shards: int, path: str) -> None:
    """Write every row below ``path``/shard=N. A shard has many files, so none
    is held up by a key that most rows share."""
    documents.withColumn("shard", shard_of(F.col(key), shards)).write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document out of eight, its place there, and the shard it
    would have out of nine. Equal and null texts and ids are rows like others."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), 8).alias("shard"),
        shard_of(F.col("doc_id"), 9).alias("grown_shard"),
    )
    found = numbered(rows, "shard", Stages(spark, "shards"))
    return found.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
