"""Shared intermediates of the jobs over one dataset folder.

Several jobs start from the same clean issues, hotspot labels, area table or
fitted model. Within one Spark application these are computed once and
kept; the hotspot stages also live on the shared checkpoint storage under a
folder named by the input files' identity and the parameters, so a rerun
(or a restarted job) reuses them instead of clustering again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import areas as A
from ..operators.cleaning import clean_issues
from ..operators.hotspots import EPS, MIN_SAMPLES, label_hotspots, require_clustered
from ..session import checkpoint_root, fingerprint, path_exists, small_table
from ..sources import catalog

_MEMO: dict[tuple, object] = {}


def _memo(spark: SparkSession, key: tuple, build):
    """``build``'s result, kept for the application as long as the dataset's files
    stay the same. ``key`` is the job's name, the dataset folder and parameters."""
    tables = [catalog.table_path(key[1], name) for name in (catalog.REPORTS, catalog.SHAPES)]
    k = (spark.sparkContext.applicationId, *key, *(file_identity(spark, t) for t in tables if path_exists(spark, t)))
    if k not in _MEMO:
        _MEMO[k] = build()
    return _MEMO[k]


def file_identity(spark: SparkSession, path: str) -> str:
    """Path, size and modification time of every file under ``path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    it = fs.listFiles(p, True)
    parts = []
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return "|".join(sorted(parts))


def run_folder(spark: SparkSession, job: str, *identity: object) -> str:
    """Durable folder for a job's stage tables, named by its inputs."""
    return f"{checkpoint_root(spark)}/curbscope-runs/{job}-{fingerprint(job, *identity)}"


def clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_issues(catalog.raw_reports(spark, root))


def labelled_issues(
    spark: SparkSession, root: str, eps: float = EPS, min_samples: int = MIN_SAMPLES, rho: float | None = None
) -> DataFrame:
    """Clean issues with standardised coordinates and hotspot labels."""

    def build():
        path = catalog.table_path(root, catalog.REPORTS)
        run = run_folder(spark, "hotspots", file_identity(spark, path), eps, min_samples, rho)
        lab = label_hotspots(clean(spark, root), eps, min_samples, run_dir=run, rho=rho)
        return lab.persist()

    return _memo(spark, ("labelled", root, eps, min_samples, rho), build)


def labelled_from(issues: DataFrame, job: str, identity: str, rho: float | None = None) -> DataFrame:
    """Hotspot labels for issues derived from other tables (e.g. revised
    reports); ``identity`` names the inputs for the run folder."""
    spark = issues.sparkSession
    run = run_folder(spark, job, identity, EPS, MIN_SAMPLES, rho)
    return label_hotspots(issues, EPS, MIN_SAMPLES, run_dir=run, rho=rho)


def area_table(spark: SparkSession, root: str) -> DataFrame:
    """Area measures over hotspot issues (small; written once)."""
    return _memo(spark, ("areas", root), lambda: small_table(A.area_stats(labelled_issues(spark, root))))


def described_areas(labelled: DataFrame, stats: DataFrame) -> DataFrame:
    """Area measures with score, issue-level label and main issue type."""
    scored = A.accessibility_scores(stats)
    labelled_areas = A.issue_level_labels(scored, A.count_quantiles(stats))
    main = A.main_issue_type(labelled, stats)
    return labelled_areas.join(main, "neighborhood", "left")


def check_guards(labelled: DataFrame, stats: DataFrame) -> None:
    """Stop when too few issues are clustered or too few areas result."""
    require_clustered(labelled, 10)
    A.require_count(stats.count(), 3, "areas to segment")
