"""Gap sessions, session windows and the skew-safe ordering helper."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import samples_frame
from motionkit.config import DEFAULT_PARAMS
from motionkit.functions.ordering import order_in_groups
from motionkit.operators.sessions import (
    all_sessions,
    eligible_groups,
    recording_jumps,
    recording_sessions,
    sample_gaps,
    session_window_features,
    session_windows,
    window_sample_join,
)

TIMES = [100, 300, 500, 700, 1600, 1800, 2000, 3000, 3200, 3400, 3700, 3800, 4800, 5000, 6000, 6200, 6300, 6400]
DEVICE = 350000000000001


def _one_group(spark, times, activity=0, imei=DEVICE):
    return samples_frame(spark, [(imei, activity, t, 1.0, 2.0, 3.0) for t in times])


def test_gaps_jumps_and_sessions_of_the_eighteen_timestamps(spark):
    params = DEFAULT_PARAMS.with_(window_ms=500, min_samples=0)
    samples = _one_group(spark, TIMES)
    gaps = sample_gaps(samples, params).orderBy("timestamp").collect()
    assert len(gaps) == 17
    assert [(g["prev_ts"], g["timestamp"], g["gap_ms"]) for g in gaps[:3]] == [(100, 300, 200), (300, 500, 200),
                                                                              (500, 700, 200)]
    jumps = recording_jumps(samples, params).orderBy("later").collect()
    assert [(j["earlier"], j["later"]) for j in jumps] == [(700, 1600), (2000, 3000), (3800, 4800), (5000, 6000)]
    sessions = recording_sessions(samples, params).orderBy("session_start").collect()
    assert [(s["session_start"], s["session_end"], s["n_windows"]) for s in sessions] == [
        (100, 700, 1), (1600, 2000, 1), (3000, 3800, 2), (4800, 5000, 0), (6000, 6400, 1)]
    assert sum(s["n_samples"] for s in sessions) == len(TIMES)


def test_gap_of_400_joins_and_401_splits(spark):
    params = DEFAULT_PARAMS.with_(min_samples=0)
    sessions = recording_sessions(_one_group(spark, [0, 400, 801]), params).orderBy("session_start").collect()
    assert [(s["session_start"], s["session_end"]) for s in sessions] == [(0, 400), (801, 801)]


def test_groups_need_more_than_100_samples(spark):
    rows = [(DEVICE, 0, t, 0.0, 0.0, 0.0) for t in range(100)] + [(DEVICE, 1, t, 0.0, 0.0, 0.0) for t in range(101)]
    kept = eligible_groups(samples_frame(spark, rows)).collect()
    assert [(r["activity"], r["n_samples"]) for r in kept] == [(1, 101)]


def test_window_count_floors_without_a_jump_and_rounds_with_one(spark):
    params = DEFAULT_PARAMS.with_(min_samples=0)
    alone = recording_sessions(_one_group(spark, range(0, 8001, 100)), params).collect()
    assert [s["n_windows"] for s in alone] == [1]
    with_jump = list(range(0, 8001, 100)) + [20000]
    counts = {s["session_start"]: s["n_windows"]
              for s in recording_sessions(_one_group(spark, with_jump), params).collect()}
    assert counts[0] == 2
    rounded = recording_sessions(_one_group(spark, range(0, 8001, 100)), params, always_round=True).collect()
    assert [s["n_windows"] for s in rounded] == [2]


def test_session_windows_take_other_activities_unless_clipped(spark):
    # activity 0: a session [0, 3000] and a much later one; activity 1 starts at 4000
    rows = [(DEVICE, 0, t, 1.0, 1.0, 1.0) for t in range(0, 3001, 30)]
    rows += [(DEVICE, 0, t, 1.0, 1.0, 1.0) for t in range(100000, 103001, 30)]
    rows += [(DEVICE, 1, t, 5.0, 5.0, 5.0) for t in range(4000, 10001, 30)]
    samples = samples_frame(spark, rows)
    windows = session_windows(recording_sessions(samples))
    paired = window_sample_join(windows, samples).where((F.col("activity") == 0) & (F.col("window_start") == 0))
    activities = {r["sample_activity"] for r in paired.collect()}
    assert activities == {0, 1}
    clipped = session_window_features(samples, clipped=True).where("activity = 0 and window_start = 0").first()
    loose = session_window_features(samples).where("activity = 0 and window_start = 0").first()
    assert clipped["n_samples"] == 101 and clipped["mean_x"] == 1.0
    assert loose["n_samples"] > 101 and loose["mean_x"] > 1.0


def test_sessions_do_not_depend_on_slice_width(spark):
    rng = random.Random(7)
    rows, t = [], 0
    for _ in range(3000):
        t += rng.choice([20, 50, 100, 400, 401, 2000, 30000])
        rows.append((DEVICE + rng.randint(0, 2), rng.randint(0, 1), t, 0.0, 0.0, 0.0))
    samples = samples_frame(spark, rows)
    narrow = DEFAULT_PARAMS.with_(order_bucket_ms=1000, min_samples=0)
    wide = DEFAULT_PARAMS.with_(order_bucket_ms=10**15, min_samples=0)
    key = ["imei", "activity", "session_start"]
    a = sorted(tuple(r) for r in all_sessions(samples, narrow).orderBy(*key).collect())
    b = sorted(tuple(r) for r in all_sessions(samples, wide).orderBy(*key).collect())
    assert a == b


def test_ordering_helper_matches_a_plain_window(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 3), t) for t in rng.sample(range(10**6), 2000)]
    df = spark.createDataFrame(rows, "g int, t long")
    got = order_in_groups(df, ["g"], "t", 5000, previous=True, following=True, rank=True)
    w = Window.partitionBy("g").orderBy("t")
    want = df.select("g", "t", F.lag("t").over(w).alias("prev"), F.lead("t").over(w).alias("next"),
                     F.row_number().over(w).cast("long").alias("seq"))
    assert sorted(got.select("g", "t", "prev", "next", "seq").collect()) == sorted(want.collect())
