"""Upload outcomes, the outcome report, feature drift and the recognition rollup."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import defaultdict

import duckdb

from builders import bodies_frame, element
from motionkit.operators import monitoring, monitoring_sql
from motionkit.sources.uploads import upload_outcomes
from motionkit.schemas import FEATURE_SCHEMA

DAY = 86_400_000


def test_every_outcome_is_named(spark):
    # made-up bodies, each broken in one way
    bodies = [
        ("ok", [element(1000), element(1050)]),
        ("empty", "[ ]"),
        ("cut", '[{"imei": 350000000000001, "timestamp": 10'),
        ("nan", '[{"imei": 350000000000001, "timestamp": 10, "x": NaN}]'),
        ("comma", '[{"imei": 350000000000001, "timestamp": 10},]'),
        ("object", '{"imei": 350000000000001, "timestamp": 10}'),
        ("number", "42"),
        ("null_element", [None, element(1000)]),
        ("scalar_element", [element(1000), 7]),
        ("string_imei", [element(1000, imei="a")]),
        ("fraction_height", [element(1000, height=170.5)]),
        ("huge_age", [element(1000, age=2**40)]),
        ("type_beats_range", [element(1000, age=2**40), element(1050, imei="a")]),
    ]
    got = {r["upload_id"]: r["outcome"] for r in upload_outcomes(bodies_frame(spark, bodies)).collect()}
    assert got == {
        "ok": "ok", "empty": "empty", "cut": "malformed", "nan": "malformed", "comma": "malformed",
        "object": "not_array", "number": "not_array", "null_element": "not_object",
        "scalar_element": "not_object", "string_imei": "wrong_type", "fraction_height": "wrong_type",
        "huge_age": "out_of_range", "type_beats_range": "wrong_type",
    }


def test_outcomes_agree_with_validation(spark):
    from motionkit.sources.uploads import validate_uploads

    bodies = bodies_frame(spark, [
        ("a", [element(1000)]), ("b", "[]"), ("c", "[1, 2]"), ("d", [element(1000, x="fast")]), ("e", "nope"),
    ])
    status = {r["upload_id"]: r["status"] for r in validate_uploads(bodies).collect()}
    outcome = {r["upload_id"]: r["outcome"] for r in upload_outcomes(bodies).collect()}
    for upload_id, s in status.items():
        assert (s == "ok") == (outcome[upload_id] == "ok")
        assert (s == "empty") == (outcome[upload_id] == "empty")


def test_outcome_report_matches_sql_on_made_up_bodies(spark):
    bodies = [
        ("ok1", [element(1000)]), ("ok2", [element(2000), element(2100)]), ("e", "[]"),
        ("bad", '[{"x": NaN}]'), ("typed", [element(1000, gender="f")]), ("huge", [element(1000, weight=2**33)]),
        ("nulls", [element(1000, height=None, x=None)]), ("pooled", [element(1000), element(1100, imei=350000000000002)]),
    ]
    frame = bodies_frame(spark, bodies)
    report = monitoring.upload_outcome_report(frame)
    folder = tempfile.mkdtemp(prefix="motionkit-outcomes-")
    path = os.path.join(folder, "upload_bodies.parquet")
    frame.toPandas().to_parquet(path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW upload_bodies AS SELECT * FROM read_parquet('{path}')")
    expected = sorted(con.execute(monitoring_sql.UPLOAD_OUTCOME_REPORT).fetchall())
    actual = sorted(tuple(r) for r in report.collect())
    assert [r[:5] for r in actual] == [r[:5] for r in expected]
    assert all(math.isclose(a[5], e[5]) for a, e in zip(actual, expected))
    outcomes = {r["outcome"]: r["n_uploads"] for r in report.collect()}
    assert outcomes == {"ok": 4, "empty": 1, "malformed": 1, "wrong_type": 1, "out_of_range": 1}


def _feature_rows(rows):
    """rows: (imei, activity, timestamp_start, resultant); other features derive from resultant."""
    out = []
    for imei, activity, start, res in rows:
        out.append((imei, 0, 0, 0, 0, activity, res / 3, res / 2, res, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, res,
                    res * 10, start, start + 5000))
    return out


def test_feature_drift_against_brute_force(spark):
    base = 1_790_000_000_000 - 1_790_000_000_000 % DAY
    rows = [
        (1, 0, base + 10, 9.0), (1, 0, base + 20_000, 11.0),      # day 0: mean 10
        (1, 0, base + 2 * DAY + 5, 12.0),                          # day 2: one window
        (1, 0, base + 2 * DAY + DAY - 1, 14.0),                    # last millisecond of day 2
        (1, 1, base + DAY, 5.0),                                   # other activity, its own series
        (2, 0, base + 5 * DAY, 7.0), (2, 0, base + 5 * DAY, 7.0),  # repeated rows count twice
    ]
    features = spark.createDataFrame(_feature_rows(rows), FEATURE_SCHEMA)
    got = {(r["imei"], r["activity"], r["day"]): r for r in monitoring.device_feature_drift(features).collect()}

    groups = defaultdict(list)
    for imei, activity, start, res in rows:
        day = dt.date(1970, 1, 1) + dt.timedelta(days=start // DAY)
        groups[(imei, activity, day)].append(res)
    assert set(got) == set(groups)
    by_series = defaultdict(list)
    for (imei, activity, day), values in groups.items():
        by_series[(imei, activity)].append((day, sum(values) / len(values), len(values)))
    for (imei, activity), days in by_series.items():
        days.sort()
        for i, (day, mean, n) in enumerate(days):
            r = got[(imei, activity, day)]
            assert r["n_windows"] == n
            assert math.isclose(r["day_resultant"], mean)
            assert math.isclose(r["day_avg_time_peak"], mean * 10)
            if i == 0:
                assert r["prev_day"] is None and r["delta_resultant"] is None
            else:
                prev_day, prev_mean, _ = days[i - 1]
                assert r["prev_day"] == prev_day
                assert r["days_since_prev"] == (day - prev_day).days
                assert math.isclose(r["delta_resultant"], mean - prev_mean)


def test_recognition_rollup_shares(spark):
    hour = 3_600_000
    base = 1_790_000_000_000 - 1_790_000_000_000 % hour
    rows = [
        (1, base + 0, 0), (1, base + 5000, 0), (1, base + 10_000, 2), (1, base + hour - 1, 0),
        (1, base + hour, 1),                       # next hour
        (2, base + 0, None), (2, base + 5000, None),  # no model: null predictions
    ]
    predicted = spark.createDataFrame(rows, "imei long, window_start long, prediction long")
    got = {(r["imei"], r["hour_start"], r["prediction"]): (r["n_windows"], r["share"])
           for r in monitoring.recognition_rollup(predicted).collect()}
    assert got == {
        (1, base, 0): (3, 0.75), (1, base, 2): (1, 0.25), (1, base + hour, 1): (1, 1.0), (2, base, None): (2, 1.0),
    }


def test_recognize_by_device_equals_rollup_of_recognized_windows(spark, data_root):
    from motionkit import jobs

    data_dir = os.path.join(data_root, "sf0.001")
    windows = jobs.recognize_uploads(spark, data_dir).collect()
    heads = {r["upload_id"]: r["imei"]
             for r in jobs.read_uploads(spark, data_dir).where("pos = 0").select("upload_id", "imei").collect()}
    counts = defaultdict(int)
    for w in windows:
        start = w["window_start"]
        counts[(heads[w["upload_id"]], start - start % 3_600_000, w["prediction"])] += 1
    totals = defaultdict(int)
    for (imei, hour, _), n in counts.items():
        totals[(imei, hour)] += n
    got = {(r["imei"], r["hour_start"], r["prediction"]): (r["n_windows"], r["share"])
           for r in jobs.recognize_by_device(spark, data_dir).collect()}
    assert set(got) == set(counts)
    for key, n in counts.items():
        assert got[key][0] == n
        assert math.isclose(got[key][1], n / totals[key[:2]])


def test_report_days_are_utc_whatever_the_session_zone(spark):
    midnight = dt.datetime(2026, 10, 5, tzinfo=dt.timezone.utc)
    before = int(midnight.timestamp() * 1000) - 1
    features = spark.createDataFrame(_feature_rows([(1, 0, before, 9.0), (1, 0, before + 1, 9.0)]), FEATURE_SCHEMA)
    bodies = spark.createDataFrame(
        [("a", "data", midnight - dt.timedelta(microseconds=1), "[]"), ("b", "data", midnight, "[]")],
        "upload_id string, endpoint string, received_at timestamp, body string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        drift_days = sorted(r["day"] for r in monitoring.device_feature_drift(features).collect())
        report_days = sorted(r["day"] for r in monitoring.upload_outcome_report(bodies).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert drift_days == [dt.date(2026, 10, 4), dt.date(2026, 10, 5)]
    assert report_days == [dt.date(2026, 10, 4), dt.date(2026, 10, 5)]
