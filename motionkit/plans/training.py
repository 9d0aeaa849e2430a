"""Training, recognition and model lifecycle jobs.

The training set is the stored feature table when it has any row, otherwise
features built from stored samples (the raw training set). Both classifiers fit
on the same cached set; each fitted model is saved as a new version. Recognition
featurizes uploads exactly as ingestion does and classifies every window with
the newest complete forest, training one first when none was ever saved.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionkit.config import DEFAULT_PARAMS, Params
from motionkit.ml import classifiers as clf
from motionkit.ml.evaluation import suspect_labels
from motionkit.ml.registry import ModelStore
from motionkit.operators.sessions import session_window_features
from motionkit.plans.upload_features import upload_window_features
from motionkit.schemas import FEATURE_COLUMNS, FEATURE_KEY

SOURCE_FEATURES = "features"
SOURCE_RAW = "raw"
ALGORITHMS = (clf.FOREST, clf.TREE)


def stored_training_rows(features: DataFrame) -> DataFrame:
    """Training rows from the feature table: source, row_key, label, the 11 features."""
    return features.select(
        F.lit(SOURCE_FEATURES).alias("source"),
        F.xxhash64("imei", "timestamp_start", "timestamp_stop").alias("row_key"),
        F.col("activity").cast("double").alias("label"),
        *FEATURE_COLUMNS,
    )


def raw_training_rows(samples: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Training rows built from stored samples (session windows)."""
    raw = session_window_features(samples, params)
    return raw.select(
        F.lit(SOURCE_RAW).alias("source"),
        F.xxhash64("imei", "activity", "window_start").alias("row_key"),
        F.col("activity").cast("double").alias("label"),
        *FEATURE_COLUMNS,
    )


def training_rows(samples: DataFrame, features: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """The stored feature rows if there are any, else the raw training rows."""
    if not features.isEmpty():
        return stored_training_rows(features)
    return raw_training_rows(samples, params)


def training_set_with_fallback(samples: DataFrame, features: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """source, label and the 11 features as an array, in table order."""
    rows = training_rows(samples, features, params)
    return rows.select("source", "label", F.array(*FEATURE_COLUMNS).alias("features"))


def _fit_all(rows: DataFrame, params: Params, algorithms=ALGORITHMS):
    """Fit each algorithm on the same cached rows; returns (n_rows, source, {algorithm: model}, data)."""
    data = clf.with_vector(rows, FEATURE_COLUMNS, params).persist(StorageLevel.MEMORY_AND_DISK)
    first = data.select("source").first()
    if first is None:
        data.unpersist()
        return 0, None, {}, None
    n = data.count()
    with ThreadPoolExecutor(max_workers=len(algorithms)) as pool:
        models = dict(zip(algorithms, pool.map(lambda algorithm: clf.fit(algorithm, data, params), algorithms)))
    return n, first["source"], models, data


def train_and_describe(algorithm: str, samples: DataFrame, features: DataFrame,
                       params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Fit one classifier on the training set; one row describing the model."""
    spark = samples.sparkSession
    n, _, models, data = _fit_all(training_rows(samples, features, params), params, (algorithm,))
    if not models:
        return _describe_frame(spark, algorithm, [])
    model = models[algorithm]
    error = clf.error_rate(clf.predict(algorithm, model, data, params))
    data.unpersist()
    d = clf.describe(algorithm, model)
    if algorithm == clf.FOREST:
        row = (algorithm, d["num_classes"], d["num_trees"], d["max_depth"], n, error)
    else:
        row = (algorithm, d["num_classes"], d["depth"], d["num_nodes"], n, error)
    return _describe_frame(spark, algorithm, [row])


def _describe_frame(spark: SparkSession, algorithm: str, rows: list) -> DataFrame:
    if algorithm == clf.FOREST:
        schema = ("algorithm string, num_classes int, num_trees int, max_depth int, training_rows bigint, "
                  "training_error double")
    else:
        schema = "algorithm string, num_classes int, depth int, num_nodes int, training_rows bigint, training_error double"
    return spark.createDataFrame(rows, schema)


def retrain_models(samples: DataFrame, features: DataFrame, store: ModelStore,
                   params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Fit forest and tree on the training set with fallback and save each as the newest version.

    With no training data nothing is fitted or saved. One row per fitted model:
    algorithm, source, training_rows, num_classes.
    """
    return fit_and_save(training_rows(samples, features, params), store, params)


def fit_and_save(training: DataFrame, store: ModelStore, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Fit both classifiers on training rows and save them; without rows the saved models stay as they are."""
    spark = training.sparkSession
    n, source, models, data = _fit_all(training, params)
    with ThreadPoolExecutor(max_workers=len(ALGORITHMS)) as pool:
        list(pool.map(store.save, models, models.values()))
    rows = [(algorithm, source, n, model.numClasses) for algorithm, model in models.items()]
    if data is not None:
        data.unpersist()
    return spark.createDataFrame(rows, "algorithm string, source string, training_rows bigint, num_classes int")


def train_from_raw(samples: DataFrame, store: ModelStore, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Fit and save both classifiers on features built from stored samples.

    One row per algorithm: algorithm, training_rows, num_classes, training_error.
    """
    spark = samples.sparkSession
    n, _, models, data = _fit_all(raw_training_rows(samples, params), params)
    rows = []
    for algorithm, model in models.items():
        store.save(algorithm, model)
        error = clf.error_rate(clf.predict(algorithm, model, data, params))
        rows.append((algorithm, n, model.numClasses, error))
    if data is not None:
        data.unpersist()
    return spark.createDataFrame(rows, "algorithm string, training_rows bigint, num_classes int, training_error double")


def load_or_train(algorithm: str, samples: DataFrame, features: DataFrame, store: ModelStore,
                  params: Params = DEFAULT_PARAMS):
    """(origin, model): the newest saved model, or a freshly trained and saved one.

    Returns (None, None) when nothing is saved and there is no training data.
    """
    _, model = store.load_latest(algorithm)
    if model is not None:
        return "loaded", model
    _, _, models, data = _fit_all(training_rows(samples, features, params), params, (algorithm,))
    if not models:
        return None, None
    store.save(algorithm, models[algorithm])
    data.unpersist()
    return "trained", models[algorithm]


def classify_stored_features(features: DataFrame, algorithm: str, model, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Classify every stored feature row: imei, timestamp_start, timestamp_stop, prediction (+ votes)."""
    rows = clf.with_vector(features, FEATURE_COLUMNS, params, label=None)
    out = clf.predict(algorithm, model, rows, params)
    cols = ["imei", "timestamp_start", "timestamp_stop"] + (["votes"] if algorithm == clf.FOREST else []) + ["prediction"]
    return out.select(*cols)


def recognize(uploads: DataFrame, model, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Classify every kept window of ok recognition uploads by the forest's majority vote.

    Columns: upload_id, window_start, window_end, prediction (null when ``model`` is None).
    """
    windows = upload_window_features(uploads.where(F.col("endpoint") == "recognize"), params)
    if model is None:
        return windows.select("upload_id", "window_start", "window_end", F.lit(None).cast("long").alias("prediction"))
    voted = clf.forest_votes(model, clf.with_vector(windows, FEATURE_COLUMNS, params, label=None), params)
    return voted.select("upload_id", "window_start", "window_end", "prediction")


def count_towards_retrain(counts, pending: int, retrains: int, threshold: int):
    """Advance the retrain counter over (upload_id, feature rows) in arrival order.

    Returns (events, pending, retrains); an event (retrain_no, upload_id, pending)
    fires when the counter exceeds ``threshold``, after which it restarts at 0.
    """
    events = []
    for upload_id, n in counts:
        pending += n
        if pending > threshold:
            retrains += 1
            events.append((retrains, upload_id, pending))
            pending = 0
    return events, pending, retrains


def rows_by_refit(computed: DataFrame, features: DataFrame, triggers: list[tuple[int, str]]) -> DataFrame:
    """The feature table once the ``computed`` rows are stored, each row with its ``period``.

    That is the number of refits before the row came in; refit n knows the rows of periods below n.
    ``computed`` has ``arrived`` and upload_id besides the feature columns, and ``triggers`` holds
    both for each upload that causes a refit. Of rows with one key, the first to arrive is stored.
    """
    first = computed.groupBy(*FEATURE_KEY).agg(
        F.min_by(F.struct("arrived", "upload_id", "activity", *FEATURE_COLUMNS), F.struct("arrived", "upload_id")).alias("row"))
    added = first.join(features.select(*FEATURE_KEY), FEATURE_KEY, "left_anti").select(*FEATURE_KEY, "row.*")
    # as many models are fitted as there are triggers, so the list of them is short
    earlier = [F.when(F.struct("arrived", "upload_id") > F.struct(F.lit(at), F.lit(upload)), 1).otherwise(0) for at, upload in triggers]
    period = F.aggregate(F.array(*earlier), F.lit(0), lambda a, b: a + b) if earlier else F.lit(0)
    return added.withColumn("period", period).drop("arrived", "upload_id").unionByName(
        features.select(*FEATURE_KEY, "activity", *FEATURE_COLUMNS, F.lit(0).alias("period")))


def clean_training_labels(features: DataFrame, store: ModelStore, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Find stored windows that probably carry the wrong activity and refit both models without them.

    Returns :func:`motionkit.ml.evaluation.suspect_labels`; the feature table stays as it is.
    """
    judged = suspect_labels(features, params=params)
    trusted = features.join(judged.where("not suspect").select(*FEATURE_KEY), FEATURE_KEY, "left_semi")
    fit_and_save(stored_training_rows(trusted), store, params)
    return judged
