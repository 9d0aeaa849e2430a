"""The 11 window features on hand-made windows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import bodies_frame, element
from motionkit.functions.features import window_features
from motionkit.plans.upload_features import upload_window_features
from motionkit.sources.uploads import parse_uploads

# Ten three-axis rows with a separate peak signal, one per millisecond.
AXIS = [(-5, 8, 1), (-5, 8, 1.3), (-5.4, 8.1, 1.3), (-5.4, 8.1, 1.3), (-5.3, 8.3, 1.1),
        (-5.2, 8.2, 1.1), (-5.1, 8.1, 1.2), (-5.3, 8.1, 1.3), (-5.3, 8.1, 1.3), (-5.3, 8.1, 1.3)]
PEAK_SIGNAL = [8, 8, 8.1, 8.1, 8.3, 8.2, 8.1, 8.1, 8.1, 4.1]


def _window(spark):
    rows = [("w", t + 1, float(x), float(y), float(z), float(int(s)))
            for t, ((x, y, z), s) in enumerate(zip(AXIS, PEAK_SIGNAL))]
    df = spark.createDataFrame(rows, "k string, timestamp long, x double, y double, z double, s double")
    return df.select("k", "timestamp", *[F.col(c).cast("float").alias(c) for c in "xyz"], "s")


def test_feature_values_of_the_ten_row_window(spark):
    df = _window(spark)
    out = window_features(df, ["k"], peak_signal=lambda d: d["s"]).first()
    assert out["mean_x"] == pytest.approx(-5.23, abs=1e-6)
    assert out["mean_y"] == pytest.approx(8.11, abs=1e-6)
    assert out["mean_z"] == pytest.approx(1.22, abs=1e-6)
    assert out["variance_x"] == pytest.approx(0.022333, abs=1e-6)
    assert out["variance_y"] == pytest.approx(0.007667, abs=1e-6)
    assert out["variance_z"] == pytest.approx(0.012889, abs=1e-6)
    assert out["avg_abs_diff_x"] == pytest.approx(0.124, abs=1e-6)
    assert out["avg_abs_diff_y"] == pytest.approx(0.056, abs=1e-6)
    assert out["avg_abs_diff_z"] == pytest.approx(0.096, abs=1e-6)
    assert out["resultant"] == pytest.approx(9.728086, abs=1e-6)
    assert out["avg_time_peak"] == pytest.approx(1.0)
    assert out["n_peaks"] == 9


def test_default_peak_signal_truncates_x(spark):
    # truncated x is negative here, so nothing passes 0.9 * max(y)
    out = window_features(_window(spark), ["k"]).first()
    assert out["avg_time_peak"] == 0.0 and out["n_peaks"] == 0


def _features_of(spark, elements):
    return upload_window_features(parse_uploads(bodies_frame(spark, [("u", elements)]))).orderBy("window_start")


def test_peak_threshold_uses_y_but_tests_truncated_x(spark):
    elements = [element(0, 9.9, 10), element(100, 10, 1), element(200, 0, 9.5), element(400, 10, 1),
                element(9000, 0, 0)]
    default = _features_of(spark, elements).first()
    assert default["avg_time_peak"] == pytest.approx(300.0)
    from motionkit.functions.features import plain_y
    by_y = upload_window_features(parse_uploads(bodies_frame(spark, [("u", elements)])), peak_signal=plain_y)
    assert by_y.orderBy("window_start").first()["avg_time_peak"] == pytest.approx(200.0)


def test_repeated_peak_times_count_once(spark):
    # peaks at 0, 0, 100, 300: distinct times 0, 100, 300 give 150
    elements = [element(0, 9, 1), element(0, 9, 1), element(100, 9, 1), element(300, 9, 1), element(9000, 0, 0)]
    first = _features_of(spark, elements).first()
    assert first["avg_time_peak"] == pytest.approx(150.0)
    assert first["n_peaks"] == 4


def test_one_row_window_has_zero_spread(spark):
    out = _features_of(spark, [element(0, 1, 2, 3), element(5000, 1, 1, 1), element(7501, 2, 2, 2)]).collect()
    assert [r["window_start"] for r in out] == [0, 5000]
    first = out[0]
    assert first["n_samples"] == 1
    for c in ("variance_x", "variance_y", "variance_z", "avg_abs_diff_x", "avg_abs_diff_y", "avg_abs_diff_z",
              "avg_time_peak"):
        assert first[c] == 0.0
