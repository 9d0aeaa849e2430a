"""Published samples: shared profiles, relative times and numbers in place of device ids."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from motionkit import jobs
from motionkit.plans.research_data import publish_samples
from motionkit.schemas import SAMPLE_SCHEMA


def expected_profiles(samples):
    """Final (height, weight, age, gender) of each device, one comparison after the other."""
    latest = {}
    for row in sorted(samples, key=lambda r: r[6]):
        latest[row[0]] = [row[1] // 10 * 10, row[2] // 10 * 10, row[3] // 10 * 10, row[4]]
    final, rest = {}, dict(latest)
    for given_up in (None, 1, 0, 2, 3):
        if given_up is not None:
            for profile in rest.values():
                profile[given_up] = None
        sizes = Counter(map(tuple, rest.values()))
        final |= {d: tuple(p) for d, p in rest.items() if sizes[tuple(p)] >= 5 or given_up == 3}
        rest = {d: p for d, p in rest.items() if d not in final}
    return final


def made_up_samples(devices):
    rng = random.Random(3)
    rows = []
    for imei in range(devices):
        for i in range(3):
            profile = (rng.choice([0, 165, 169, 171]), rng.choice([0, 61, 75, 88]), rng.choice([0, 19, 34]), rng.randrange(2))
            rows.append((imei, *profile, i % 3, 1_000_000 * imei + 40 * i, float(i), 0.5, -1.0))
    return rows


@pytest.mark.parametrize("devices", [0, 1, 4, 60, 200])
def test_profiles_are_shared_and_devices_unnamed(spark, tmp_path, devices):
    rows = made_up_samples(devices)
    public = publish_samples(spark.createDataFrame(rows, SAMPLE_SCHEMA), str(tmp_path / "public"), str(tmp_path / "keys"))
    assert public.columns == ["device", "height", "weight", "age", "gender", "timestamp", "activity", "x", "y", "z"]
    numbers = {r.imei: r.device for r in spark.read.parquet(str(tmp_path / "keys" / "devices")).collect()}
    assert len(set(numbers.values())) == len(numbers) == devices
    profiles = expected_profiles(rows)
    expected = [(numbers[r[0]], *profiles[r[0]], r[6] - 1_000_000 * r[0], r[5], *r[7:]) for r in rows]
    found = [tuple(r) for r in public.collect()]
    assert sorted(found, key=lambda r: (r[0], r[5])) == sorted(expected, key=lambda r: (r[0], r[5]))
    shared = Counter(profiles.values())
    assert all(n >= 5 or profile == (None,) * 4 for profile, n in shared.items())


def test_numbers_differ_from_run_to_run(spark, tmp_path):
    samples = spark.createDataFrame(made_up_samples(40), SAMPLE_SCHEMA)
    drawn = []
    for run in ("a", "b"):
        publish_samples(samples, str(tmp_path / run), str(tmp_path / f"{run}-keys"))
        drawn.append({r.imei: r.device for r in spark.read.parquet(str(tmp_path / f"{run}-keys" / "devices")).collect()})
    assert drawn[0] != drawn[1]


def test_every_stored_sample_is_published(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    public, samples = jobs.publish_research_data(spark, folder), jobs.scan_samples(spark, folder)
    assert public.count() == public.select("device", "timestamp").distinct().count() == samples.count()
    values = ["activity", "x", "y", "z"]
    assert public.select(values).exceptAll(samples.select(values)).isEmpty()
