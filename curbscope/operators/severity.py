"""Severity model: features, an exact seeded split, a random forest, metrics.

Features of an issue are its location, temporary flag, its area's issue
count and mean severity (noise included), then one 0/1 indicator per
observed issue type in sorted order. The area mean includes the issue's own
severity, so the target leaks into a feature; this is kept on purpose, since
the published figures were measured that way.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from itertools import count

from pyspark.ml import PipelineModel
from pyspark.ml.feature import QuantileDiscretizer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import checkpoint_root, small_side, write_table
from .areas import area_context

BASE_FEATURES = (
    "longitude",
    "latitude",
    "is_temporary_num",
    "issues_in_neighborhood",
    "avg_severity_in_neighborhood",
)
TYPE_PREFIX = "type_"
#: Features with many values, and the columns that hold their bins.
BINNED = {c: f"{c}_bin" for c in BASE_FEATURES if c != "is_temporary_num"}
#: Issues that are equal in severity and binned features are fitted as so many weighted rows at most.
EQUAL_ROWS = 4
#: Predictions, of two numbers each, that are sent to every task rather than joined by a shuffle of all issues.
SENT_PREDICTIONS = 2_000_000

# Forest settings: 100 trees, depth at most 10, seed 42. A node needs at
# least 5 rows to be split in the original method; MLlib bounds child size
# instead. With 3 rows per child no smaller node is split, but one of exactly
# 5 rows isn't either. All features are tried at every split.
FOREST = dict(
    numTrees=100,
    maxDepth=10,
    minInstancesPerNode=3,
    featureSubsetStrategy="all",
    maxBins=128,
    seed=42,
    subsamplingRate=1.0,
    maxMemoryInMB=256,
    cacheNodeIds=True,
)

# Smallest positive double step, the floor of the MAPE denominator.
MAPE_FLOOR = 2.220446049250313e-16


def type_vocabulary(issues: DataFrame) -> DataFrame:
    """One row per distinct non-null type: its feature name, 0-based
    position in binary order and number of issues."""
    counts = issues.where(F.col("label_type").isNotNull()).groupBy("label_type").agg(
        F.count(F.lit(1)).cast("long").alias("issues")
    )
    # One row per type: a handful of rows, ranked in one small window.
    return counts.select(
        "label_type",
        F.concat(F.lit(TYPE_PREFIX), "label_type").alias("feature_name"),
        (F.row_number().over(Window.orderBy("label_type")) - 1).cast("int").alias("position"),
        "issues",
    )


def vocabulary_list(issues: DataFrame) -> list[str]:
    """The sorted type vocabulary as a list (it sizes the model input)."""
    return [r["label_type"] for r in type_vocabulary(issues).orderBy("position").collect()]


def feature_names(vocab: list[str]) -> list[str]:
    return list(BASE_FEATURES) + [TYPE_PREFIX + t for t in vocab]


def with_features(issues: DataFrame, vocab: list[str], known: DataFrame | None = None) -> DataFrame:
    """Add the area context, taken over ``known`` issues if given, and one indicator
    column per vocabulary type."""
    ctx = area_context(issues, known)
    ind = {
        TYPE_PREFIX + t: F.col("label_type").eqNullSafe(F.lit(t)).cast("int") for t in vocab
    }
    return ctx.withColumns(ind) if ind else ctx


def feature_array(vocab: list[str]) -> Column:
    """The feature vector as ``array<double>``, missing values as 0."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in feature_names(vocab)])


# -- exact seeded split --------------------------------------------------------

_CHUNK = 4096
_BUCKET_SHIFT = 44  # 2**20 hash buckets


def exact_split(df: DataFrame, fraction: float = 0.2, seed: int = 42, name: str = "split") -> DataFrame:
    """Add ``split`` ('test' or 'train') with exactly ceil(fraction * n) test
    rows, drawn with ``seed`` independently of partitioning and row order.

    Identical rows are interchangeable, so each row is identified by its
    content and its copy number among identical rows. Copies are counted by
    an aggregation and numbered in chunks spread over tasks, so a row
    repeated very many times never lands in a single task. The test set is
    the rows with the smallest seeded hash: a bucket histogram finds the
    boundary bucket and only that bucket is ranked.
    """
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    # Asking for the count keeps both sides' aggregation the same, so it runs once.
    first = grouped.where("_m > 0").select(*cols, F.lit(0).cast("long").alias("_copy"))
    chunks = grouped.where("_m > 1").withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_m") - 2) / _CHUNK)))
    )
    more = F.sequence(F.col("_chunk") * _CHUNK + 1, F.least(F.col("_m") - 1, (F.col("_chunk") + 1) * _CHUNK))
    copies = first.unionByName(chunks.hint("rebalance").select(*cols, F.explode(more).alias("_copy")))
    keyed = copies.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], F.col("_copy")))
    keyed = keyed.withColumn("_b", F.shiftright("_h", _BUCKET_SHIFT))
    # Stored by column: the histogram reads the buckets alone.
    keyed = write_table(keyed, f"{checkpoint_root(df.sparkSession)}/split-{uuid.uuid4().hex}")
    n = keyed.count()
    n_test = int(math.ceil(fraction * n))
    if n_test == 0:
        return keyed.withColumn(name, F.lit("train")).drop("_h", "_b", "_copy")
    hist = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("c"))
    # At most 2**20 bucket rows: a bounded running sum in one window.
    hist = hist.withColumn("cum", F.sum("c").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)))
    edge = hist.where(F.col("cum") >= n_test).orderBy("_b").first()
    b_star, before = edge["_b"], edge["cum"] - edge["c"]
    need = n_test - before
    boundary = keyed.where(F.col("_b") == b_star).withColumn(
        "_r", F.row_number().over(Window.orderBy("_h", *cols, "_copy"))
    )
    boundary = boundary.withColumn(name, F.when(F.col("_r") <= need, "test").otherwise("train")).drop("_r")
    rest = keyed.where(F.col("_b") != b_star).withColumn(
        name, F.when(F.col("_b") < b_star, "test").otherwise("train")
    )
    return rest.unionByName(boundary).drop("_h", "_b", "_copy")


# -- model -------------------------------------------------------------------


def _size_mb(text: str) -> float:
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    t = text.strip().lower().rstrip("b")
    return float(t[:-1]) * units[t[-1]] if t and t[-1] in units else float(t) / (1024 * 1024)


def tree_memory_mb(spark, cap: int = 256) -> int:
    """Node-statistics buffer per task for tree training.

    Every running task holds its own buffer, so it is sized from the heap
    of one executor (the driver's in local mode) shared by its task slots,
    within the unified memory fraction and with half left to other use;
    at most ``cap`` (MLlib's default) and at least 16 MB.
    """
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        heap = sc._jvm.java.lang.Runtime.getRuntime().maxMemory() / (1024 * 1024)
        slots = sc.defaultParallelism
    else:
        heap = _size_mb(spark.conf.get("spark.executor.memory", "1g"))
        slots = int(spark.conf.get("spark.executor.cores", "1"))
    fraction = float(spark.conf.get("spark.memory.fraction", "0.6"))
    return int(max(16, min(cap, heap * fraction / max(1, slots) / 2)))


def fit_forest(train: DataFrame, vocab: list[str], label: str = "severity_num", **overrides) -> PipelineModel:
    """Fit the random-forest regression of severity on the training rows.

    Trees only see which bin a feature falls into, so the rows are binned first, and rows
    that are equal then are fitted together, by weight. Their number follows the variety
    of the issues rather than their count. Up to ``EQUAL_ROWS`` equal rows stay rows of
    their own: enough for a node's smallest size, and each tree still draws them apart.
    """
    params = dict(FOREST)
    params["maxMemoryInMB"] = tree_memory_mb(train.sparkSession, FOREST["maxMemoryInMB"])
    params.update(overrides)
    names = feature_names(vocab)
    rows = train.select(label, *names).fillna(0, subset=names)
    bins = QuantileDiscretizer(
        inputCols=list(BINNED), outputCols=list(BINNED.values()), numBucketsArray=[params["maxBins"]] * len(BINNED)
    ).fit(rows)
    inputs = [BINNED.get(c, c) for c in names]
    equal = bins.transform(rows).groupBy(label, *inputs).agg(F.count("*").alias("_rows"))
    parts = F.least("_rows", F.lit(EQUAL_ROWS))
    equal = equal.withColumn("_weight", F.col("_rows") / parts).withColumn("_part", F.explode(F.sequence(F.lit(1), parts.cast("int"))))
    # Bins are marked as categories, which trees would split in any order; they are numbers in order.
    for c in BINNED.values():
        equal = equal.withMetadata(c, {})
    # Every tree level reads the rows again, so all cores share them; sorted, each fit draws the same ones.
    order = [label, *inputs, "_part"]
    equal = equal.repartition(train.sparkSession.sparkContext.defaultParallelism, *order).sortWithinPartitions(*order)
    vectors = VectorAssembler(inputCols=inputs, outputCol="_vector")
    forest = RandomForestRegressor(
        featuresCol="_vector", labelCol=label, weightCol="_weight", predictionCol="predicted_severity", **params
    ).fit(vectors.transform(equal))
    return PipelineModel([bins, vectors, forest])


def _keys(inputs: list[str]) -> Iterator[Column]:
    """Hashes of a combination of features, to be tried until no two combinations share one."""
    return (F.xxhash64(F.lit(seed), *inputs) for seed in count())


def predict(model: PipelineModel, df: DataFrame, vocab: list[str]) -> DataFrame:
    """Add ``predicted_severity`` from the features of ``df`` (missing values as 0).

    Rows whose binned features are equal get the same prediction, so each combination
    passes the trees once and is joined back, by one number that no other combination has.
    """
    bins, vectors, forest = model.stages
    rows, inputs = bins.transform(df.fillna(0, subset=feature_names(vocab))), vectors.getInputCols()
    distinct = rows.select(*inputs).distinct().repartition(df.sparkSession.sparkContext.defaultParallelism).persist()
    key = next(k for k in _keys(inputs) if distinct.agg(F.count("*") == F.count_distinct(k)).first()[0])
    found = forest.transform(vectors.transform(distinct)).select(key.alias("_key"), "predicted_severity")
    found = small_side(found, SENT_PREDICTIONS)
    distinct.unpersist()
    return rows.withColumn("_key", key).join(found, "_key").drop("_key", *BINNED.values())


def predict_arrays(model: PipelineModel, df: DataFrame, vocab: list[str], col: str = "features") -> DataFrame:
    """Predict from a feature column held as ``array<double>``."""
    names = feature_names(vocab)
    return predict(model, df.withColumns({c: F.col(col)[i] for i, c in enumerate(names)}), vocab).drop(*names)


def save_model(model: PipelineModel, vocab: list[str], folder: str, spark: SparkSession) -> None:
    """Write a forest and the types it knows, for ``load_model``."""
    model.write().overwrite().save(f"{folder}/forest")
    types = spark.createDataFrame([*enumerate(vocab)], "position int, label_type string")
    types.write.mode("overwrite").parquet(f"{folder}/vocabulary")


def load_model(spark: SparkSession, folder: str) -> tuple[PipelineModel, list[str]]:
    """A saved forest and the types it knows, in the order of its features."""
    types = spark.read.parquet(f"{folder}/vocabulary").orderBy("position").collect()
    return PipelineModel.load(f"{folder}/forest"), [r.label_type for r in types]


def leak_free_predictions(scored: DataFrame, vocab: list[str], out: str) -> DataFrame:
    """Add the predictions of a forest that is fitted on the same train rows, but whose
    area features come from train rows alone, so that no test severity reaches them."""
    rows = scored.drop("issues_in_neighborhood", "avg_severity_in_neighborhood", *(TYPE_PREFIX + t for t in vocab))
    rows = rows.withColumnRenamed("predicted_severity", "_before")
    rows = with_features(rows, vocab, rows.filter("split = 'train'"))
    model = fit_forest(rows.filter("split = 'train'"), vocab)
    return predict(model, rows, vocab).withColumnsRenamed({"predicted_severity": out, "_before": "predicted_severity"})


def importances(model: PipelineModel, vocab: list[str]):
    """(feature, importance) pairs of the fitted forest, in feature order."""
    imp = model.stages[-1].featureImportances.toArray()
    return [(n, float(v)) for n, v in zip(feature_names(vocab), imp)]


# -- metrics -----------------------------------------------------------------


def regression_metrics(scored: DataFrame, y: str = "severity_num", p: str = "predicted_severity", split: str = "split") -> DataFrame:
    """Per split: rows, R2, RMSE, MAE, MAPE (a fraction) and accuracy.

    R2 is 1 - SSres / SStot with SStot around the split's own mean; if SStot
    is 0, R2 is 1 when the predictions are exact and 0 otherwise. Two passes
    (means, then squared deviations) keep the sums numerically stable.
    """
    means = scored.groupBy(split).agg(F.avg(y).alias("_my"))
    joined = scored.join(F.broadcast(means), split)
    err = F.col(y) - F.col(p)
    agg = joined.groupBy(split).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum(err * err).alias("ss_res"),
        F.sum((F.col(y) - F.col("_my")) * (F.col(y) - F.col("_my"))).alias("ss_tot"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(F.abs(err) / F.greatest(F.abs(F.col(y)), F.lit(MAPE_FLOOR))).alias("mape"),
    )
    r2 = F.when(F.col("ss_tot") == 0, F.when(F.col("ss_res") == 0, 1.0).otherwise(0.0)).otherwise(
        1 - F.col("ss_res") / F.col("ss_tot")
    )
    return agg.select(
        F.col(split).alias("split"),
        "rows",
        r2.alias("r2"),
        F.sqrt(F.col("ss_res") / F.col("rows")).alias("rmse"),
        "mae",
        "mape",
        (100 * (1 - F.col("mape"))).alias("accuracy_pct"),
    )


def baseline_improvement(scored: DataFrame, y: str = "severity_num", p: str = "predicted_severity", split: str = "split") -> DataFrame:
    """Test MAE of the model and of always predicting the train mean, and
    the model's percentage gain; nulls when either split is empty."""
    train_mean = scored.where(F.col(split) == "train").agg(F.avg(y)).first()[0]
    test = scored.where(F.col(split) == "test")
    agg = test.agg(
        F.avg(F.abs(F.col(y) - F.col(p))).alias("model_mae"),
        F.avg(F.abs(F.col(y) - F.lit(train_mean).cast("double"))).alias("baseline_mae"),
    )
    ok = F.col("model_mae").isNotNull() & F.col("baseline_mae").isNotNull()
    return agg.select(
        F.when(ok, F.col("model_mae")).alias("model_mae"),
        F.when(ok, F.col("baseline_mae")).alias("baseline_mae"),
        F.when(ok & (F.col("baseline_mae") != 0), 100 * (F.col("baseline_mae") - F.col("model_mae")) / F.col("baseline_mae")).alias(
            "improvement_pct"
        ),
    )


def compare_gains(scored: DataFrame, predictions: dict[str, str], y: str = "severity_num") -> DataFrame:
    """For each named prediction column, its mean absolute error over the test rows and
    its percentage gain over always predicting the train mean."""
    mean = F.lit(scored.filter("split = 'train'").agg(F.avg(y)).first()[0]).cast("double")
    error = lambda p: F.avg(F.abs(F.col(y) - p))
    sums = scored.filter("split = 'test'").agg(
        F.count("*").alias("test_rows"), error(mean).alias("baseline_mae"),
        F.array(*(F.struct(F.lit(name).alias("features"), error(F.col(c)).alias("model_mae")) for name, c in predictions.items())).alias("models"),
    )
    gain = F.try_divide(100 * (F.col("baseline_mae") - F.col("model_mae")), F.col("baseline_mae"))
    rows = sums.select("test_rows", "baseline_mae", F.inline("models"))
    return rows.select("features", "test_rows", "model_mae", "baseline_mae", gain.alias("improvement_pct"))


def prediction_summary(scored: DataFrame, y: str = "severity_num", p: str = "predicted_severity") -> DataFrame:
    """Means of actual severity, prediction and absolute error over all rows."""
    return scored.agg(
        F.avg(y).alias("mean_actual"),
        F.avg(p).alias("mean_predicted"),
        F.avg(F.abs(F.col(y) - F.col(p))).alias("mean_abs_error"),
    )


def top_features(imp: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most important features, largest first, ties by name."""
    top = imp.orderBy(F.desc("importance"), "feature").limit(n)
    # At most n rows: ranked in one small window.
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("importance"), "feature")).cast("int").alias("rank"),
        "feature",
        "importance",
    )


# -- reference predictor -------------------------------------------------------


def modulo_split(issues: DataFrame, every: int = 5, name: str = "split") -> DataFrame:
    """A fixed split for comparing metric code across engines: a row is
    'test' when its report id is a multiple of ``every``."""
    return issues.withColumn(
        name, F.when(F.pmod(F.col("label_id"), F.lit(every)) == 0, F.lit("test")).otherwise(F.lit("train"))
    )


def type_mean_predictions(
    issues: DataFrame, y: str = "severity_num", key: str = "label_type", split: str = "split", out: str = "predicted_severity"
) -> DataFrame:
    """Predict each row by the mean train target of its type (null types
    form one group), falling back to the overall train mean.

    The per-type table has one row per distinct type; it is broadcast only
    when its size is proven small, else joined by shuffle.
    """
    train = issues.where(F.col(split) == "train")
    overall = train.agg(F.avg(y)).scalar()
    by_type = small_side(train.groupBy(F.col(key).alias("_t")).agg(F.avg(y).alias("_tm")))
    j = issues.join(by_type, issues[key].eqNullSafe(by_type["_t"]), "left")
    return j.withColumn(out, F.coalesce(F.col("_tm"), F.lit(overall).cast("double"))).drop("_t", "_tm")


def split_baseline_mae(scored: DataFrame, y: str = "severity_num", split: str = "split") -> DataFrame:
    """Per split: mean absolute error of always predicting the train mean."""
    train_mean = scored.where(F.col(split) == "train").agg(F.avg(y)).first()[0]
    m = F.lit(train_mean).cast("double")
    return scored.groupBy(split).agg(F.avg(F.abs(F.col(y) - m)).alias("baseline_mae"))
