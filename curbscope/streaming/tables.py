"""Durable tables that streaming jobs keep up to date.

Plain parquet folders on shared storage. What is written is never changed, so a
job that breaks off at any point loses nothing:

* a keyed table is a series of batches, each with the new rows of the keys it
  touched. Readers take the newest row of each key. ``compact`` writes all live
  rows as one whole version, and readers start from there;
* a replaced table is written as a new numbered version folder; readers
  take the highest complete one.

Batches and versions older than the newest whole one are never read again. Clear
them by the storage's own retention rules.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root, committed, file_system, path_exists

TOMBSTONE = "_removed"
CHANGES, WHOLE = "changes", "whole"


def prepare_session(spark: SparkSession) -> None:
    """Make sure checkpoints have a shared home and that large streaming
    state (deduplication keys, per-key aggregates) is kept in RocksDB on
    local disk rather than in executor memory, unless a state store is
    already configured."""
    checkpoint_root(spark)
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None) or ""
    if "HDFSBackedStateStoreProvider" in current or not current:
        spark.conf.set(
            key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        )


def _batches(spark: SparkSession, path: str, kind: str) -> dict[int, str]:
    """The folder of every completely written batch. A write that broke off has
    no ``_SUCCESS`` and doesn't count."""
    fs, pattern = file_system(spark, f"{path.rstrip('/')}/{kind}/batch=*/attempt=*/_SUCCESS")
    found: dict[int, str] = {}
    for status in fs.globStatus(pattern) or []:
        attempt = status.getPath().getParent()
        found.setdefault(int(attempt.getParent().getName().split("=")[1]), attempt.toString())
    return found


def _write(rows: DataFrame, path: str, kind: str, batch: int) -> None:
    if batch not in _batches(rows.sparkSession, path, kind):
        rows.write.parquet(f"{path.rstrip('/')}/{kind}/batch={batch}/attempt={uuid.uuid4().hex}")


def upsert(updates: DataFrame, path: str, batch: int) -> None:
    """Add the new rows of some keys (each key once) to the keyed table ``path``;
    ``_removed`` true marks a key as gone. Only these rows are written. A batch
    that is already complete is left as it is, so a replay changes nothing."""
    if TOMBSTONE not in updates.columns:
        updates = updates.withColumn(TOMBSTONE, F.lit(False))
    _write(updates, path, CHANGES, batch)


def _newest(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The newest row of every key, gone ones included."""
    whole, changes = _batches(spark, path, WHOLE), _batches(spark, path, CHANGES)
    start = max(whole, default=-1)
    newer = [folder for batch, folder in changes.items() if batch > start]
    if not whole and not newer:
        raise FileNotFoundError(f"no complete batch under {path}")
    if whole:
        base = spark.read.parquet(whole[start])
        if not newer:
            return base
    rows = spark.read.option("basePath", f"{path.rstrip('/')}/{CHANGES}").parquet(*newer)
    columns = [c for c in rows.columns if c not in ("batch", "attempt")]
    # The key stays the one grouped by: a join on it then needs no second shuffle.
    rows = rows.groupBy(key).agg(F.max_by(F.struct(*[c for c in columns if c != key]), "batch").alias("_row"))
    rows = rows.select(key, "_row.*").select(*columns)
    if not whole:
        return rows
    touched = rows.select(F.col(key).alias("_key"))
    return base.join(touched, base[key].eqNullSafe(touched["_key"]), "left_anti").unionByName(rows)


def read_keyed(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The live rows of a keyed table."""
    return _newest(spark, path, key).where(~F.col(TOMBSTONE)).drop(TOMBSTONE)


def compact(spark: SparkSession, path: str, key: str) -> None:
    """Write the live rows of a keyed table as one whole version."""
    last = max(_batches(spark, path, CHANGES), default=-1)
    if last >= 0:
        _write(_newest(spark, path, key).where(~F.col(TOMBSTONE)), path, WHOLE, last)


def replace_rows(rows: DataFrame, path: str, key: str) -> DataFrame:
    """Make a keyed table hold exactly ``rows`` (each key once), by an upsert of
    those that are new or differ and of the keys that are gone. Returns the table."""
    spark = rows.sparkSession
    written = _batches(spark, path, CHANGES)
    if written:
        old, now = read_keyed(spark, path, key), rows.select(F.col(key).alias("_key"))
        gone = old.join(now, old[key].eqNullSafe(now["_key"]), "left_anti").withColumn(TOMBSTONE, F.lit(True))
        rows = rows.subtract(old.select(rows.columns)).withColumn(TOMBSTONE, F.lit(False)).unionByName(gone)
    upsert(rows, path, max(written, default=-1) + 1)
    return read_keyed(spark, path, key)


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/version={version:012d}"


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Write ``df`` as version ``version`` of a replaced table (idempotent:
    the same version is simply written again)."""
    df.write.mode("overwrite").parquet(version_path(path, version))


def latest_version(spark: SparkSession, path: str) -> int | None:
    """The highest complete version of a replaced table, or None."""
    if not path_exists(spark, path):
        return None
    fs, folder = file_system(spark, path)
    best = None
    for st in fs.listStatus(folder):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("version="):
            v = int(name.split("=", 1)[1])
            if committed(spark, version_path(path, v)) and (best is None or v > best):
                best = v
    return best


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a replaced table."""
    v = latest_version(spark, path)
    if v is None:
        raise FileNotFoundError(f"no complete version under {path}")
    return spark.read.parquet(version_path(path, v))
