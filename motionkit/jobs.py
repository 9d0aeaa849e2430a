"""Ready-to-run jobs over a folder holding the Parquet tables.

Every function takes a SparkSession and the folder (``data_dir``) that holds
``upload_bodies.parquet``, ``sample_store.parquet``, ``feature_store.parquet`` and
``csv_exports.parquet``, and returns a DataFrame. Read-only jobs are lazy plans;
jobs that write (tables, models, streams) do their writes in a fresh folder below
the session's checkpoint directory and return the resulting state.

Where a job needs one device, it takes the device holding the most rows (ties to
the smallest imei), which is the case that matters at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionkit.functions.checkpoints import new_workspace, reliable_checkpoint
from motionkit.functions.features import plain_y
from motionkit.ml import classifiers as clf
from motionkit.ml.evaluation import feature_subsets as all_feature_subsets
from motionkit.ml.evaluation import holdout_errors
from motionkit.ml.evaluation import repeated_holdout as run_repeated_holdout
from motionkit.ml.evaluation import subset_columns, unseen_devices
from motionkit.ml.registry import ModelStore
from motionkit.operators import audit, lookups, monitoring, sessions, smoothing, windows
from motionkit.plans import erasure
from motionkit.plans import ingest as ingest_plans
from motionkit.plans import training
from motionkit.plans.backtest import backtest
from motionkit.plans import upload_features as uf
from motionkit.plans.personal import personal_models as fit_personal_models
from motionkit.plans.research_data import publish_samples
from motionkit.schemas import FEATURE_COLUMNS, FEATURE_KEY, SAMPLE_KEY
from motionkit.sources import uploads as up
from motionkit.sources.compaction import compact
from motionkit.sources.csv_exports import quarantined_axis_lines, read_axis_csv
from motionkit.sources.quarantine import set_aside
from motionkit.sources.tables import TableStore

SAMPLES = "sample_store"
FEATURES = "feature_store"
BODIES = "upload_bodies"
CSV = "csv_exports"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return up.parse_by_upload(table(spark, data_dir, BODIES))


# ---- uploads -------------------------------------------------------------------------------

def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every received upload body: ok, empty or rejected."""
    return up.validate_uploads(table(spark, data_dir, BODIES))


def read_uploads(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """One typed sample row per element of every ok upload.

    Rejected uploads are listed in the folder ``quarantine`` (default: a new one)."""
    uploads = reliable_checkpoint(up.parse_uploads(table(spark, data_dir, BODIES)))
    set_aside(up.rejected_uploads(uploads), quarantine or new_workspace(spark, "rejected-uploads"), ["upload_id"])
    return up.decoded_samples(uploads)


def upload_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept 5-second windows of every ok upload with their element counts."""
    return windows.upload_windows(_uploads(spark, data_dir))


def window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 11 motion features of every kept window of every ok upload."""
    return uf.upload_window_features(_uploads(spark, data_dir)).drop("n_peaks")


def _feature_slice(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return uf.upload_window_features(_uploads(spark, data_dir)).select("upload_id", "window_start", *cols)


def axis_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each axis per kept upload window."""
    return _feature_slice(spark, data_dir, "mean_x", "mean_y", "mean_z")


def axis_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample variance of each axis per kept upload window."""
    return _feature_slice(spark, data_dir, "variance_x", "variance_y", "variance_z")


def axis_avg_abs_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute deviation from the window mean, per axis and kept upload window."""
    return _feature_slice(spark, data_dir, "avg_abs_diff_x", "avg_abs_diff_y", "avg_abs_diff_z")


def resultant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean acceleration magnitude per kept upload window."""
    return _feature_slice(spark, data_dir, "resultant")


def avg_time_between_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak count and mean time between peaks (truncated x against 0.9 max y) per kept window."""
    return _feature_slice(spark, data_dir, "n_peaks", "avg_time_peak")


def peak_time_y_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The peak feature with y itself as the peak signal."""
    feats = uf.upload_window_features(_uploads(spark, data_dir), peak_signal=plain_y)
    return feats.select("upload_id", "window_start", "n_peaks", "avg_time_peak")


def peak_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements of kept upload windows that pass the peak threshold test."""
    return uf.peak_samples(_uploads(spark, data_dir))


def feature_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored stamps of every kept upload window."""
    return windows.feature_timestamps(_uploads(spark, data_dir))


def attach_upload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device, profile and label of each upload's element 0 on all its kept windows."""
    return windows.attach_upload_profile(_uploads(spark, data_dir))


def upload_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of every ok labelled upload, as the feature table stores them."""
    return uf.upload_features(_uploads(spark, data_dir))


# ---- stored samples ------------------------------------------------------------------------

def scan_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored sample with imei, activity, timestamp, x, y, z."""
    return lookups.scan_samples(table(spark, data_dir, SAMPLES))


def scan_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and the 11 features of every stored window."""
    return lookups.scan_training_features(table(spark, data_dir, FEATURES))


def samples_is_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: whether the sample table holds no rows."""
    empty = table(spark, data_dir, SAMPLES).isEmpty()
    return spark.createDataFrame([(empty,)], "is_empty boolean")


def samples_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """All samples of the busiest device."""
    samples = table(spark, data_dir, SAMPLES)
    device = lookups.busiest_device(samples)
    return lookups.samples_by_device(samples, device if device is not None else -1)


def features_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """All feature rows of the device with the most feature rows."""
    features = table(spark, data_dir, FEATURES)
    device = lookups.busiest_device(features)
    return lookups.features_by_device(features, device if device is not None else -1)


def samples_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest device's samples from its first time + 1 minute, for one hour (half-open)."""
    samples = table(spark, data_dir, SAMPLES)
    device = lookups.busiest_device(samples)
    if device is None:
        return lookups.samples_in_range(samples, -1, 0, 0)
    first = samples.where(F.col("imei") == device).agg(F.min("timestamp")).first()[0]
    lo = int(first) + 60_000
    return lookups.samples_in_range(samples, device, lo, lo + 3_600_000)


def activity_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-ranked timestamps of the busiest device's most frequent activity."""
    samples = table(spark, data_dir, SAMPLES)
    device = lookups.busiest_device(samples)
    if device is None:
        return spark.createDataFrame([], "timestamp bigint, seq bigint")
    activity = lookups.busiest_activity(samples, device)
    return lookups.activity_timestamps(samples, device, activity)


def time_ordered_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample with its 1-based time rank within its device."""
    return lookups.time_ordered_samples(table(spark, data_dir, SAMPLES))


def distinct_devices_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices and distinct activities of the sample table."""
    return lookups.distinct_devices_activities(table(spark, data_dir, SAMPLES))


def eligible_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """(imei, activity) groups with more than 100 samples."""
    return sessions.eligible_groups(table(spark, data_dir, SAMPLES))


def time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sample time of every (imei, activity) group."""
    return sessions.time_bounds(table(spark, data_dir, SAMPLES)).select(
        "imei", "activity", "first_ts", "last_ts", "n_samples")


def device_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (imei, activity): counts, bounds, jumps, sessions, windows and eligibility."""
    return sessions.device_activity_summary(table(spark, data_dir, SAMPLES))


def sample_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample with its predecessor in its (imei, activity) group."""
    return sessions.sample_gaps(table(spark, data_dir, SAMPLES))


def recording_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaks over 400 ms in every (imei, activity) recording."""
    return sessions.recording_jumps(table(spark, data_dir, SAMPLES))


def recording_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap sessions of eligible groups with their window counts."""
    return sessions.recording_sessions(table(spark, data_dir, SAMPLES))


def sessions_always_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap sessions with the window count rounded half up in every group."""
    return sessions.recording_sessions(table(spark, data_dir, SAMPLES), always_round=True)


def session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-second windows laid over eligible sessions."""
    samples = table(spark, data_dir, SAMPLES)
    return sessions.session_windows(sessions.recording_sessions(samples)).select(
        "imei", "activity", "session_start", "window_start", "window_end")


def window_sample_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session window paired with every sample of its device inside it."""
    samples = table(spark, data_dir, SAMPLES)
    wins = sessions.session_windows(sessions.recording_sessions(samples))
    return sessions.window_sample_join(wins, samples).select(
        "imei", "activity", "window_start", "timestamp", "sample_activity", "x", "y", "z")


def raw_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled feature rows of session windows built from stored samples."""
    return sessions.session_window_features(table(spark, data_dir, SAMPLES))


def session_windows_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session-window features from samples of the window's own activity and session."""
    return sessions.session_window_features(table(spark, data_dir, SAMPLES), clipped=True)


# ---- stored features -----------------------------------------------------------------------

def labeled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored feature row as (label, 11-feature array) with its key."""
    features = table(spark, data_dir, FEATURES)
    return features.select(
        "imei", "timestamp_start", "timestamp_stop",
        F.col("activity").cast("double").alias("label"),
        F.array(*[F.col(c) for c in FEATURE_COLUMNS]).alias("features"),
    )


def feature_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored feature row projected onto each of the 31 feature-group subsets."""
    features = table(spark, data_dir, FEATURES)
    projections = F.array(*[
        F.struct(F.lit(s).alias("subset"), F.array(*[F.col(c) for c in subset_columns(s)]).alias("features"))
        for s in all_feature_subsets()
    ])
    exploded = features.select("imei", "timestamp_start", "timestamp_stop",
                               F.col("activity").cast("double").alias("label"),
                               F.explode(projections).alias("_p"))
    return exploded.select("_p.subset", "imei", "timestamp_start", "timestamp_stop", "label", "_p.features")


# ---- models --------------------------------------------------------------------------------

def _tables(spark: SparkSession, data_dir: str):
    return table(spark, data_dir, SAMPLES), table(spark, data_dir, FEATURES)


def training_set_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows: stored features if any, else features built from stored samples."""
    return training.training_set_with_fallback(*_tables(spark, data_dir))


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tree classifier on the training set and describe it."""
    return training.train_and_describe("decision_tree", *_tables(spark, data_dir))


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest classifier on the training set and describe it."""
    return training.train_and_describe("random_forest", *_tables(spark, data_dir))


def _model_store(spark: SparkSession, name: str):
    return ModelStore(spark, new_workspace(spark, name))


def retrain_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training job: fit forest and tree on the training set and save both."""
    return training.retrain_models(*_tables(spark, data_dir), _model_store(spark, "models"))


def train_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save both classifiers on features built from stored samples."""
    return training.train_from_raw(table(spark, data_dir, SAMPLES), _model_store(spark, "models"))


def model_load_or_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two calls per algorithm on an empty model location: train-and-save, then load."""
    samples, features = _tables(spark, data_dir)
    store = _model_store(spark, "models")
    rows = []
    for algorithm in ("random_forest", "decision_tree"):
        first_model = None
        for call in (1, 2):
            origin, model = training.load_or_train(algorithm, samples, features, store)
            if model is None:
                continue
            if first_model is None:
                first_model, same = model, True
            else:
                a = training.classify_stored_features(features, algorithm, first_model).select(
                    "imei", "timestamp_start", "timestamp_stop", F.col("prediction").alias("a"))
                b = training.classify_stored_features(features, algorithm, model).select(
                    "imei", "timestamp_start", "timestamp_stop", F.col("prediction").alias("b"))
                differing = a.join(b, ["imei", "timestamp_start", "timestamp_stop"]).where(
                    ~F.col("a").eqNullSafe(F.col("b"))).limit(1).count()
                same = differing == 0
            rows.append((algorithm, call, origin, same))
    return spark.createDataFrame(rows, "algorithm string, call int, origin string, same_predictions boolean")


def _fitted(spark: SparkSession, data_dir: str, algorithm: str):
    samples, features = _tables(spark, data_dir)
    rows = clf.with_vector(training.training_rows(samples, features))
    return features, clf.fit(algorithm, rows)


def predict_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored feature row classified by majority vote of the fitted forest."""
    features, model = _fitted(spark, data_dir, "random_forest")
    return training.classify_stored_features(features, "random_forest", model)


def predict_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored feature row classified by the fitted tree."""
    features, model = _fitted(spark, data_dir, "decision_tree")
    return training.classify_stored_features(features, "decision_tree", model)


def predict_forest_mean_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored feature row classified by the forest's averaged class probabilities."""
    features, model = _fitted(spark, data_dir, "random_forest")
    out = clf.forest_mean_probability(model, clf.with_vector(features, label=None))
    return out.select("imei", "timestamp_start", "timestamp_stop", "probability", "prediction")


def recognize_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every window of every ok recognition upload with the saved forest
    (trained and saved first, as the model location is new)."""
    samples, features = _tables(spark, data_dir)
    _, model = training.load_or_train("random_forest", samples, features, _model_store(spark, "models"))
    return training.recognize(_uploads(spark, data_dir), model)


def holdout_error(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Test error of both classifiers on a seeded half split of the training set."""
    errors = holdout_errors(training.training_rows(*_tables(spark, data_dir)), [seed])
    return errors.select("algorithm", "seed", "n_train", "n_test", "error")


def repeated_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """25 seeded half splits per classifier: mean, smallest and largest test error."""
    out = run_repeated_holdout(training.training_rows(*_tables(spark, data_dir)))
    return out.select("algorithm", "repeats", "n_samples", "n_features", "mean_error", "min_error", "max_error")


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated half-split error of both classifiers on each of the 31 feature subsets."""
    out = run_repeated_holdout(training.training_rows(*_tables(spark, data_dir)), subsets=all_feature_subsets())
    return out.select("algorithm", "subset", "n_features", "n_samples", "mean_error", "min_error", "max_error")


def unseen_device_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """What both classifiers make of each device's windows when trained on other devices only."""
    return unseen_devices(table(spark, data_dir, FEATURES))


def clean_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored windows that probably carry the wrong activity; both models are refitted without them."""
    return training.clean_training_labels(table(spark, data_dir, FEATURES), _model_store(spark, "models"))


def personal_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's own forest against the shared one; the better ones are saved for their devices."""
    return fit_personal_models(table(spark, data_dir, FEATURES), _model_store(spark, "models"))


def backtest_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each forest that the ingest stream would have fitted classifies what arrived until the next."""
    return backtest(_uploads(spark, data_dir), table(spark, data_dir, FEATURES))


# ---- tables --------------------------------------------------------------------------------

def rebuild_tables_from_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill empty tables in a new location from every archived labelled upload;
    returns the rebuilt feature table."""
    store = TableStore(spark, new_workspace(spark, "rebuild"))
    ingest_plans.rebuild_tables(store, table(spark, data_dir, BODIES))
    return store.features()


def upload_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled upload: elements that are new, already stored, or repeats."""
    return ingest_plans.upload_duplicate_report(_uploads(spark, data_dir), table(spark, data_dir, SAMPLES))


def read_samples_csv(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Parsed rows of the three-axis CSV exports.

    Lines that do not parse go to the folder ``quarantine`` (default: a new one)."""
    lines = table(spark, data_dir, CSV)
    set_aside(quarantined_axis_lines(lines), quarantine or new_workspace(spark, "unparsed-lines"), ["path", "line_no"])
    return read_axis_csv(lines)


def compact_tables(spark: SparkSession, data_dir: str, output: str | None = None, file_rows: int = 100_000) -> DataFrame:
    """Write both stored tables as few files in key order to the folder ``output`` (default: a new
    one), and list these files."""
    output = output or new_workspace(spark, "compacted")
    parts = [compact(rows, key, f"{output}/{name}", file_rows).select(F.lit(name).alias("table_name"), "*")
             for name, rows, key in zip(("samples", "features"), _tables(spark, data_dir), (SAMPLE_KEY, FEATURE_KEY))]
    return parts[0].unionByName(parts[1])


def erase_device(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write all four tables without the busiest device to the folder ``output`` (default: a new
    one), and report how many rows of each were removed or altered."""
    samples, features = _tables(spark, data_dir)
    device = lookups.busiest_device(samples)
    return erasure.erase_device(samples, features, table(spark, data_dir, BODIES), table(spark, data_dir, CSV),
                                device if device is not None else -1, output or new_workspace(spark, "without-device"))


def publish_research_data(spark: SparkSession, data_dir: str, output: str | None = None, keys: str | None = None) -> DataFrame:
    """Write the samples without device ids, real times and rare profiles to the folder ``output``, and
    which number stands for which device to the folder ``keys`` (default: a new one each)."""
    return publish_samples(table(spark, data_dir, SAMPLES), output or new_workspace(spark, "research-data"),
                           keys or new_workspace(spark, "research-keys"))


# ---- monitoring ----------------------------------------------------------------------------

def upload_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day and endpoint: uploads by outcome (ok or why set aside), bytes, share."""
    return monitoring.upload_outcome_report(table(spark, data_dir, BODIES))


def device_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and activity: stored feature averages per day and their change since the last day."""
    return monitoring.device_feature_drift(table(spark, data_dir, FEATURES))


def _recognized_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recognition uploads' windows with the device of the upload's element 0 and their ``prediction``."""
    samples, features = _tables(spark, data_dir)
    _, model = training.load_or_train("random_forest", samples, features, _model_store(spark, "models"))
    windows = uf.upload_features(_uploads(spark, data_dir), endpoint="recognize", with_arrival=True)
    if model is None:
        return windows.withColumns({"votes": F.lit(None).cast("array<int>"), "prediction": F.lit(None).cast("long")})
    return clf.forest_votes(model, clf.with_vector(windows, FEATURE_COLUMNS, label=None))


def recognize_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recognition results per device (element 0 of each upload) and hour: share of each
    predicted activity, classified by the saved forest (trained and saved first, as the
    model location is new)."""
    return monitoring.recognition_rollup(_recognized_by_device(spark, data_dir))


def activity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's unbroken stretches of one recognised activity."""
    return monitoring.activity_timeline(_recognized_by_device(spark, data_dir))


def smooth_recognition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recognition results without flicker: the activities that fit the trees' votes with few changes."""
    return smoothing.smooth_activities(_recognized_by_device(spark, data_dir))


def audit_feature_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored feature window checked against the stored samples of its time range."""
    samples, features = _tables(spark, data_dir)
    return audit.audit_feature_windows(features, samples)
