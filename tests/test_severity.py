"""The severity model: features, saved forests, estimates and gains."""

from __future__ import annotations

import pytest

from curbscope.operators import severity as M

COLUMNS = "label_id long, longitude double, latitude double, label_type string, neighborhood string, severity_num double, is_temporary_num int"


@pytest.fixture
def issues(spark):
    """Made-up issues in two areas, whose severity follows the type."""
    types = {"Obstacle": 5.0, "Other": 1.0, None: 3.0}
    rows = [(i, i / 100, 1.0, t, "north" if i % 3 else "south", types[t] + i % 2 * 0.5, i % 2) for i in range(120) for t in types]
    return spark.createDataFrame(rows, COLUMNS)


def test_features_by_hand(issues):
    known = issues.filter("neighborhood = 'north' and label_id < 10")
    row = M.with_features(issues, ["Obstacle", "Other"], known).withColumn("f", M.feature_array(["Obstacle", "Other"]))
    got = {(r.label_id, r.label_type): r.f for r in row.collect()}
    mean = sum(r.severity_num for r in known.collect()) / known.count()
    assert got[1, "Obstacle"] == pytest.approx([0.01, 1.0, 1.0, known.count(), mean, 1.0, 0.0])
    assert got[3, None] == [0.03, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0]  # no known issue in this area, no type


def test_saved_forest_predicts_the_same(spark, issues, scratch):
    vocab = M.vocabulary_list(issues)
    rows = M.with_features(issues, vocab)
    model = M.fit_forest(rows, vocab, numTrees=5)
    M.save_model(model, vocab, scratch, spark)
    again, types = M.load_model(spark, scratch)
    values = lambda m: sorted((r.label_id, r.severity_num, r.predicted_severity) for r in M.predict(m, rows, types).collect())
    assert types == vocab == ["Obstacle", "Other"] and values(again) == values(model)
    assert all(abs(y - p) < 0.6 for _, y, p in values(model))
    top = M.top_features(spark.createDataFrame(M.importances(model, vocab), "feature string, importance double"), 2).collect()
    assert {r.feature for r in top} <= {"type_Obstacle", "type_Other"} and top[0].importance >= top[1].importance


def test_equal_issues_are_fitted_and_scored_once(spark, issues, monkeypatch):
    from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor

    copies = issues.crossJoin(spark.range(50).select()).persist()
    vocab, seen = M.vocabulary_list(copies), []
    rows = M.with_features(copies, vocab)
    fit, transform = RandomForestRegressor.fit, RandomForestRegressionModel.transform
    monkeypatch.setattr(RandomForestRegressor, "fit", lambda self, df: (seen.append(df.count()), fit(self, df))[1])
    monkeypatch.setattr(RandomForestRegressionModel, "transform", lambda self, df: (seen.append(df.count()), transform(self, df))[1])
    model = M.fit_forest(rows, vocab, numTrees=5)
    got = M.predict(model, rows, vocab).collect()
    assert " in {" not in model.stages[-1].toDebugString  # measured features are split by order, not as categories
    assert seen == [issues.count() * M.EQUAL_ROWS, issues.count()]
    assert len(got) == 50 * issues.count() and all(abs(r.severity_num - r.predicted_severity) < 0.6 for r in got)


def test_combinations_with_one_hash_keep_their_predictions(spark, issues, monkeypatch):
    from pyspark.sql import functions as F

    vocab = M.vocabulary_list(issues)
    rows = M.with_features(issues, vocab)
    model = M.fit_forest(rows, vocab, numTrees=5)
    values = lambda: sorted((r.label_id, r.severity_num, r.predicted_severity) for r in M.predict(model, rows, vocab).collect())
    want, keys = values(), M._keys
    monkeypatch.setattr(M, "_keys", lambda inputs: iter([F.lit(7).cast("long"), next(keys(inputs))]))
    assert values() == want and len(want) == issues.count()


def test_split_is_exact_and_seeded(spark, issues):
    rows = issues.unionAll(issues.limit(100))  # some rows repeat
    draw = lambda df: sorted(map(str, M.exact_split(df).filter("split = 'test'").collect()))
    assert draw(rows) == draw(rows.repartition(5)) and len(draw(rows)) == -(-rows.count() // 5)


def test_metrics_by_hand(spark):
    rows = [("train", 1.0, 2.0), ("train", 3.0, 3.0), ("test", 4.0, 2.0), ("test", 2.0, 2.0)]
    scored = spark.createDataFrame(rows, "split string, severity_num double, predicted_severity double")
    assert tuple(M.baseline_improvement(scored).first()) == (1.0, 1.0, 0.0)
    assert tuple(M.prediction_summary(scored).first()) == (2.5, 2.25, 0.75)
    assert {r.split: r.baseline_mae for r in M.split_baseline_mae(scored).collect()} == {"train": 1.0, "test": 1.0}
