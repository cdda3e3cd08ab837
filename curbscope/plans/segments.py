"""Jobs that measure segmentations of the areas.

The silhouette, the choice of k and the segment profiles are checked here on
a fixed reference labelling as well as on fitted k-means labels: areas
numbered 0, 1, ... by raw name in binary order, each labelled with its
number modulo k. A fixed labelling makes the measures reproducible and
independent of how k-means converged, so they can be compared across runs
and engines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators import areas as A
from ..operators import segments as S
from . import context
from .areas import Z_MEASURES

SEGMENTS = 3
SILHOUETTE_SAMPLE = 10_000


def round_robin_labels(stats: DataFrame, ks: list[int], prefix: str = "_k") -> DataFrame:
    """Add one label column per k: the area's rank by raw name (binary
    order, from 0) modulo k.

    The area table has one row per distinct area name, so this window over
    all of it stays small.
    """
    ranked = stats.withColumn("_rank", F.row_number().over(Window.orderBy("neighborhood")) - 1)
    return ranked.withColumns({f"{prefix}{k}": F.pmod(F.col("_rank"), F.lit(k)).cast("int") for k in ks}).drop(
        "_rank"
    )


def _labelled_zscores(spark: SparkSession, root: str, ks: list[int]) -> DataFrame:
    stats = context.area_table(spark, root)
    return round_robin_labels(A.area_zscores(stats), ks)


def silhouette_score(spark: SparkSession, root: str, k: int = SEGMENTS) -> DataFrame:
    """Exact Euclidean silhouette of the round-robin labelling with k labels."""
    return S.silhouette(_labelled_zscores(spark, root, [k]), "neighborhood", Z_MEASURES, f"_k{k}")


def sampled_silhouette(
    spark: SparkSession, root: str, k: int = SEGMENTS, sample: int = SILHOUETTE_SAMPLE, seed: int = 42
) -> DataFrame:
    """Silhouette of the round-robin labelling over a seeded sample of areas,
    each scored against all areas; exact when there are at most ``sample``."""
    lab = _labelled_zscores(spark, root, [k])
    return S.sampled_silhouette(lab, "neighborhood", Z_MEASURES, f"_k{k}", sample=sample, seed=seed)


def best_k(spark: SparkSession, root: str, k_max: int = 8) -> DataFrame:
    """Silhouette per k of the round-robin labellings, the best one marked;
    every k is scored in the same pass over the pairwise distances."""
    stats = context.area_table(spark, root)
    n = stats.count()
    ks = list(range(2, min(k_max, n - 1) + 1))
    if not ks:
        return spark.createDataFrame([], "k int, silhouette double, is_best boolean")
    lab = round_robin_labels(A.area_zscores(stats), ks)
    sils = S.silhouettes(lab, "neighborhood", Z_MEASURES, [f"_k{k}" for k in ks])
    curve = spark.createDataFrame([(k, s) for k, s in zip(ks, sils)], "k int, silhouette double")
    return S.best_k(curve)


def segment_profiles(spark: SparkSession, root: str, k: int = SEGMENTS) -> DataFrame:
    """Areas and plain measure means per round-robin segment."""
    lab = round_robin_labels(context.area_table(spark, root), [k]).withColumnRenamed(
        f"_k{k}", "neighborhood_cluster"
    )
    return S.segment_profiles(lab)


def fitted_segment_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Areas and plain measure means per segment of the area summary."""
    from .areas import area_summary

    areas = area_summary(spark, root)
    names = areas.groupBy("neighborhood_cluster").agg(F.array_sort(F.collect_list("neighborhood")).alias("neighborhoods"))
    found = names.join(S.segment_profiles(areas), "neighborhood_cluster")
    return found.select("neighborhood_cluster", "neighborhoods", *[c for c in found.columns if c not in names.columns])
