"""Session-level helpers: where durable intermediate tables live, and joins
against tables whose size is checked before they are broadcast."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Output folder for tables that jobs write (quarantine, exports, layers).
OUTPUT_DIR_CONF = "spark.curbscope.outputDir"

# Default row bound under which a derived table is broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and resumable stage tables.

    It is the cluster's ``spark.checkpoint.dir``, the same for every application,
    so a restarted job finds its stages there. When it is unset and the
    session runs in local mode, a fresh local folder is taken and registered;
    on a cluster an unset directory is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")  # getCheckpointDir() names a folder that only this application knows
    root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="curbscope-ckpt-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def output_root(spark: SparkSession, dataset: str | None = None) -> str:
    """Folder for tables written by jobs: ``spark.curbscope.outputDir`` if set,
    else a folder beside the checkpoints. With ``dataset``, a subfolder
    named by that dataset folder, so jobs over different datasets in one
    application never overwrite each other's tables."""
    out = spark.conf.get(OUTPUT_DIR_CONF, None)
    base = out.rstrip("/") if out else checkpoint_root(spark) + "/curbscope-output"
    if dataset is None:
        return base
    name = dataset.rstrip("/").rsplit("/", 1)[-1]
    return f"{base}/{name}-{fingerprint(dataset)[:8]}"


def fingerprint(*parts: object) -> str:
    """Short stable hash of the given values, for naming run folders."""
    h = hashlib.sha1("\x1f".join(str(p) for p in parts).encode("utf-8"))
    return h.hexdigest()[:16]


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as its own object."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster file system (local, HDFS, S3...)."""
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a table folder was completely written (has ``_SUCCESS``)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write a parquet table and return it read back from storage."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def small_table(df: DataFrame) -> DataFrame:
    """A derived table written once, to a folder of its own, and read back. It then has
    as many partitions as its size asks for, while a cached one keeps those of the
    shuffle behind it: many small jobs over few rows would each start them all."""
    return write_table(df, f"{checkpoint_root(df.sparkSession)}/curbscope-runs/small-{uuid.uuid4().hex}")


def stage_table(spark: SparkSession, path: str, build) -> DataFrame:
    """A resumable stage: read ``path`` if an earlier run committed it,
    else build the DataFrame, write it there and read it back.

    Reading the written copy cuts the lineage, so later stages do not
    recompute earlier ones and a restarted job continues where it stopped.
    """
    if committed(spark, path):
        return spark.read.parquet(path)
    return write_table(build(), path)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a derived table for broadcast only when its row count is proven
    small; otherwise leave it to a shuffle join (with adaptive skew handling).

    The table is cached first, so the count and the join share one
    evaluation and the planner sees its real size.
    """
    df = df.persist()
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
