"""Smoothed recognition results against every possible sequence of activities."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from motionkit import jobs
from motionkit.config import DEFAULT_PARAMS
from motionkit.operators.smoothing import smooth_activities

SCHEMA = ("imei long, window_start long, upload_id string, received_at timestamp, votes array<int>, prediction long")
NOON = dt.datetime(2026, 9, 1, 12)


def cheapest(run):
    """The first of the cheapest sequences, in order of activities."""
    def cost(sequence):
        return (sum(sum(votes) - votes[a] for votes, a in zip(run, sequence))
                + 10 * sum(a != b for a, b in zip(sequence, sequence[1:])))
    return min(itertools.product(range(3), repeat=len(run)), key=lambda s: (cost(s), s))


def made_up_votes(rng):
    winner = rng.randrange(3)
    votes = [0, 0, 0]
    for _ in range(10):
        votes[winner if rng.random() < 0.6 else rng.randrange(3)] += 1
    return votes


@pytest.mark.parametrize("slice_ms", [7_000, 23_000, 3_600_000])
def test_every_run_gets_its_cheapest_sequence(spark, slice_ms):
    rng = random.Random(5)
    rows, expected = [], {}
    for imei in range(12):
        start = rng.randrange(-20_000, 20_000)
        for _ in range(4):
            run = [rng.choice([[5, 5, 0], [0, 5, 5], [10, 0, 0], made_up_votes(rng)]) for _ in range(rng.randrange(1, 8))]
            for votes, activity in zip(run, cheapest(run)):
                rows.append((imei, start, "u", NOON, votes, votes.index(max(votes))))
                expected[imei, start] = activity
                start += rng.choice([5_000, 10_000])
            start = rows[-1][1] + 10_001
    rng.shuffle(rows)
    found = smooth_activities(spark.createDataFrame(rows, SCHEMA), params=DEFAULT_PARAMS.with_(order_bucket_ms=slice_ms))
    assert {(r.imei, r.window_start): r.activity for r in found.collect()} == expected
    assert found.columns == ["imei", "window_start", "upload_id", "votes", "prediction", "activity"]


def test_flicker_goes_and_windows_count_as_first_received(spark):
    steady, flicker = [9, 1, 0], [2, 8, 0]
    rows = [(1, 5_000 * i, "b", NOON, flicker if i == 3 else steady, int(i == 3)) for i in range(6)]
    rows += [(1, 0, "a", NOON, [0, 0, 10], 2), (1, 5_000, "c", NOON, [0, 0, 10], 2)]
    found = smooth_activities(spark.createDataFrame(rows, SCHEMA)).orderBy("window_start").collect()
    assert [r.upload_id for r in found] == ["a", "b", "b", "b", "b", "b"]
    assert [r.prediction for r in found] == [2, 0, 0, 1, 0, 0]
    assert [r.activity for r in found] == [0, 0, 0, 0, 0, 0]


def test_without_votes_or_windows(spark):
    found = smooth_activities(spark.createDataFrame([(1, 0, "a", NOON, None, None)], SCHEMA)).collect()
    assert [tuple(r) for r in found] == [(1, 0, "a", None, None, None)]
    assert smooth_activities(spark.createDataFrame([], SCHEMA)).count() == 0


def test_recognised_uploads_keep_their_predictions(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = jobs.smooth_recognition(spark, folder)
    plain = jobs.recognize_uploads(spark, folder).select("upload_id", "window_start", F.col("prediction").alias("plain"))
    both = found.join(plain, ["upload_id", "window_start"]).collect()
    assert len(both) == found.count() > 0
    assert all(r.prediction == r.plain and sum(r.votes) == 10 and r.activity in (0, 1, 2) for r in both)
