"""Uploads to feature rows: windows, the 11 features, identity and stamps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionkit.config import DEFAULT_PARAMS, Params
from motionkit.functions.features import PeakSignal, truncated_x, window_features, with_window_stats
from motionkit.operators.windows import HEAD_COLUMNS, stamp_windows, windowed_elements
from motionkit.schemas import FEATURE_COLUMNS

UPLOAD_KEY = ["upload_id", "window_start"]


def upload_window_features(uploads: DataFrame, params: Params = DEFAULT_PARAMS,
                           peak_signal: PeakSignal = truncated_x) -> DataFrame:
    """The 11 motion features of every kept window of every ok upload.

    Columns: upload_id, window_start, window_end, n_samples, the 11 features, n_peaks.
    """
    elements = windowed_elements(uploads, params)
    feats = window_features(elements, UPLOAD_KEY, peak_signal, params)
    return feats.select(
        *UPLOAD_KEY,
        F.try_add("window_start", F.lit(params.window_ms)).alias("window_end"),
        "n_samples",
        *FEATURE_COLUMNS,
        "n_peaks",
    )


def upload_features(uploads: DataFrame, params: Params = DEFAULT_PARAMS, endpoint: str | None = "data",
                    with_arrival: bool = False) -> DataFrame:
    """Feature rows of ok uploads, one per kept window, as the feature table stores them.

    Identity (device, profile, label) comes from the upload's element 0; stamps
    from :func:`motionkit.operators.windows.stamp_windows`. Features use every
    element of the upload, repeats included.
    Columns: upload_id, window_start, then the 19 feature-table columns, and
    received_at when ``with_arrival`` (for first-write-wins ordering).
    """
    if endpoint is not None:
        uploads = uploads.where(F.col("endpoint") == endpoint)
    elements = windowed_elements(uploads, params, with_head=True)
    heads = [f"head_{c}" for c in HEAD_COLUMNS]
    feats = window_features(elements, UPLOAD_KEY, truncated_x, params, carry=["received_at", "first_ts", *heads])
    stamped = stamp_windows(feats, params)
    out = stamped.select(
        *UPLOAD_KEY,
        *[F.col(f"head_{c}").alias(c) for c in HEAD_COLUMNS],
        *FEATURE_COLUMNS,
        "timestamp_start",
        "timestamp_stop",
        "received_at",
    )
    return out if with_arrival else out.drop("received_at")


def peak_samples(uploads: DataFrame, params: Params = DEFAULT_PARAMS,
                 peak_signal: PeakSignal = truncated_x) -> DataFrame:
    """Elements of kept upload windows that pass the peak test.

    Columns: upload_id, window_start, pos, timestamp, x, y, threshold (= peak_ratio * max(y)).
    """
    elements = windowed_elements(uploads, params)
    tested = with_window_stats(elements, UPLOAD_KEY, peak_signal, params)
    return tested.where("is_peak").select(*UPLOAD_KEY, "pos", "timestamp", "x", "y", "threshold")
