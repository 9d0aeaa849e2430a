"""Timelines, window audits and evaluations by device or by time, each against its definition."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from motionkit.functions.ordering import runs_in_groups
from motionkit.ml import classifiers as clf
from motionkit.operators.audit import audit_feature_windows
from motionkit.operators.monitoring import activity_timeline
from motionkit.plans.upload_features import upload_features
from motionkit.schemas import FEATURE_SCHEMA
from motionkit.sources.uploads import parse_uploads

HOUR = 3_600_000


def test_timeline_equals_a_walk_over_each_device(spark):
    rng = random.Random(3)
    sent, at = [], {1: HOUR - 30_000, 2: 0}
    for i in range(400):
        imei = rng.choice([1, 1, 2])
        at[imei] += rng.choice([5000, 5000, 2500, 10_000, 10_001, 4 * HOUR])
        row = (imei, at[imei], rng.choice([0, 0, 0, 1, None]))
        sent.append((*row, dt.datetime(2026, 9, 1), f"u{i:03}"))
        if i % 9 == 0:  # sent again later, with another result
            sent.append((*row[:2], 2, dt.datetime(2026, 9, 2), "a"))
    frame = spark.createDataFrame(sent, "imei long, window_start long, prediction long, received_at timestamp, upload_id string")
    first: dict = {}
    for imei, start, activity, received, upload in sorted(sent, key=lambda r: (r[3], r[4])):
        first.setdefault((imei, start), activity)
    expected: list[list] = []
    for (imei, start), activity in sorted(first.items()):
        last = expected[-1] if expected else None
        if last and last[:2] == [imei, activity] and start <= last[3] + 5000:
            last[3:] = [start + 5000, last[4] + 1]
        else:
            expected.append([imei, activity, start, start + 5000, 1])
    found = [list(r) for r in activity_timeline(frame).collect()]
    assert sorted(found, key=lambda r: (r[0], r[2])) == expected


def test_runs_survive_the_widest_gap(spark):
    frame = spark.createDataFrame([(1, -(2**63)), (1, 2**63 - 1), (1, 2**63 - 2)], "k int, t long")
    runs = runs_in_groups(frame, ["k"], "t", "t", 400, HOUR).orderBy("run").collect()
    assert [(r.run, r.n_rows) for r in runs] == [(1, 1), (2, 2)]


def features_frame(spark, rows):
    """rows: (imei, activity, timestamp_start, value of all features)."""
    full = [(i, 0, 0, 0, 0, a, *[float(x)] * 11, t, t + 5000) for i, a, t, x in rows]
    return spark.createDataFrame(full, FEATURE_SCHEMA)


def test_audit_keeps_windows_without_samples(spark):
    samples = spark.createDataFrame([(1, 0, 999), (1, 2, 1000), (1, 1, 5999), (1, 0, 6000), (1, 0, 7000), (2, 2, 1000)],
                                    "imei long, activity int, timestamp long")
    features = features_frame(spark, [(1, 1, 1000, 0), (1, 2, 1500, 0), (1, 0, 20_000, 0), (3, 0, 1000, 0)])
    found = {(r.imei, r.timestamp_start): (r.n_samples, r.sample_activity, r.finding)
             for r in audit_feature_windows(features, samples).collect()}
    assert found == {(1, 1000): (2, 1, "ok"), (1, 1500): (2, 0, "other_activity"), (1, 20_000): (0, None, "no_samples"),
                     (3, 1000): (0, None, "no_samples")}


@pytest.fixture
def fitted_partitions(spark, monkeypatch):
    """Partitions of the rows of each fit, with tables too large to broadcast."""
    seen, fit = [], clf.fit

    def counted(algorithm, train, params):
        seen.append(train.rdd.getNumPartitions())
        return fit(algorithm, train, params)

    monkeypatch.setattr(clf, "fit", counted)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield seen
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
