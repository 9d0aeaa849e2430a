"""Classifiers: classes, votes, persistence, empty inputs and evaluation arithmetic."""

from __future__ import annotations

import os
import tempfile
from pyspark.sql import functions as F

from motionkit import jobs
from motionkit.ml import classifiers as clf
from motionkit.ml.registry import ModelStore
from motionkit.operators.sessions import session_window_features
from motionkit.plans.training import recognize, retrain_models, train_and_describe, training_rows, training_set_with_fallback
from motionkit.schemas import FEATURE_COLUMNS, FEATURE_SCHEMA, SAMPLE_SCHEMA
from motionkit.sources.uploads import parse_uploads


def _features(spark, path):
    return spark.read.parquet(path)


def test_tied_votes_go_to_the_lowest_class(spark):
    df = spark.createDataFrame([([0, 5, 5],), ([3, 3, 4],), ([10, 0, 0],)], "votes array<int>")
    assert [r[0] for r in df.select(clf.vote_winner(F.col("votes"))).collect()] == [1, 2, 0]


def test_models_have_three_classes_even_without_class_two(spark):
    rows = [(float(i % 2), *[float(i % 2) + 0.01 * j for j in range(11)]) for i in range(40)]
    df = spark.createDataFrame(rows, "label double, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS))
    data = clf.with_vector(df)
    for algorithm in (clf.FOREST, clf.TREE):
        model = clf.fit(algorithm, data)
        assert model.numClasses == 3
        assert {r["prediction"] for r in clf.predict(algorithm, model, data).collect()} <= {0, 1}


def test_training_on_stored_features_beats_the_majority_rate_and_reloads(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    samples = spark.read.parquet(f"{folder}/sample_store.parquet")
    features = spark.read.parquet(f"{folder}/feature_store.parquet")
    store = ModelStore(spark, tempfile.mkdtemp(prefix="motionkit-models-"))
    report = retrain_models(samples, features, store).collect()
    assert {r["algorithm"] for r in report} == {"random_forest", "decision_tree"}
    assert all(r["source"] == "features" and r["num_classes"] == 3 for r in report)
    rows = clf.with_vector(training_rows(samples, features))
    labels = rows.groupBy("label").count().collect()
    majority = max(r["count"] for r in labels) / sum(r["count"] for r in labels)
    for algorithm in (clf.FOREST, clf.TREE):
        _, model = store.load_latest(algorithm)
        predicted = clf.predict(algorithm, model, rows)
        assert clf.error_rate(predicted) < 1 - majority
        again = ModelStore(spark, store.location).load_latest(algorithm)[1]
        a = clf.predict(algorithm, model, rows).select("row_key", F.col("prediction").alias("a"))
        b = clf.predict(algorithm, again, rows).select("row_key", F.col("prediction").alias("b"))
        assert a.join(b, "row_key").where("a != b").count() == 0


def test_no_data_means_no_model_and_null_predictions(spark):
    empty_samples = spark.createDataFrame([], SAMPLE_SCHEMA)
    empty_features = spark.createDataFrame([], FEATURE_SCHEMA)
    store = ModelStore(spark, tempfile.mkdtemp(prefix="motionkit-models-"))
    assert retrain_models(empty_samples, empty_features, store).count() == 0
    assert store.latest_version("random_forest") is None
    bodies = spark.createDataFrame(
        [("r", "recognize", None, '[{"imei":1,"timestamp":0},{"imei":1,"timestamp":2600}]')],
        "upload_id string, endpoint string, received_at timestamp, body string")
    out = recognize(parse_uploads(bodies), None).collect()
    assert len(out) == 1 and out[0]["prediction"] is None


def separable_features(spark):
    """60 stored windows whose features all equal ten times their activity, but for 6 with another label."""
    rows = [(i, 0, 0, 0, 0, (i + (i % 10 == 0)) % 3, *[i % 3 * 10.0] * 11, i, i + 5000) for i in range(60)]
    return spark.createDataFrame(rows, FEATURE_SCHEMA)


def test_descriptions_of_fitted_models(spark):
    features, samples = separable_features(spark), spark.createDataFrame([], SAMPLE_SCHEMA)
    tree = train_and_describe("decision_tree", samples, features).first().asDict()
    assert tree == {"algorithm": "decision_tree", "num_classes": 3, "depth": 2, "num_nodes": 5, "training_rows": 60, "training_error": 0.1}
    forest = train_and_describe("random_forest", samples, features).first().asDict()
    assert 1 <= forest.pop("max_depth") <= 9
    assert forest == {"algorithm": "random_forest", "num_classes": 3, "num_trees": 10, "training_rows": 60, "training_error": 0.1}


def test_without_stored_features_training_rows_come_from_samples(spark):
    rows = [(1, 0, 0, 0, 0, 2, t, t % 900 / 100, 1.0, 2.0) for t in range(0, 15_000, 100)]
    samples = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    found = training_set_with_fallback(samples, spark.createDataFrame([], FEATURE_SCHEMA)).collect()
    expected = [[r[c] for c in FEATURE_COLUMNS] for r in session_window_features(samples).collect()]
    assert len(found) == 2 and {(r.source, r.label) for r in found} == {("raw", 2.0)}
    assert sorted(r.features for r in found) == sorted(expected)


def test_feature_subsets_hold_the_values_of_their_groups(spark, tmp_path):
    row = (7, 0, 0, 0, 0, 1, *[float(i) for i in range(1, 12)], 5, 5005)
    spark.createDataFrame([row], FEATURE_SCHEMA).write.parquet(str(tmp_path / "feature_store.parquet"))
    found = {r.subset: r for r in jobs.feature_subsets(spark, str(tmp_path)).collect()}
    assert len(found) == 31 and all((r.imei, r.timestamp_start, r.label) == (7, 5, 1.0) for r in found.values())
    values = {"M": [1, 2, 3], "V": [4, 5, 6], "A": [7, 8, 9], "R": [10], "P": [11]}
    assert all(r.features == [v for letter in subset for v in values[letter]] for subset, r in found.items())
