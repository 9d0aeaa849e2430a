"""Neighbour search and hard negatives against plain versions, on small random vectors."""

from __future__ import annotations

import numpy as np
import pytest

from motionkit.llm.hard_negatives import hard_negatives, negative_range, score_bounds, angles_to, whole_scores
from motionkit.llm.neighbours import encode, nearest_neighbours, rotation

SCHEMA = "vec_id long, embedding array<float>, label int, all string"
UNUSABLE = [(9001, None, 1, "x"), (9002, [None, 1.0], 1, "x"), (9003, [float("nan"), 1.0], 1, "x"),
            (9004, [float("inf"), 1.0], 1, "x"), (None, [1.0, 1.0], 1, "x")]


def made_up(count: int, width: int, seed: int) -> np.ndarray:
    """Random directions, a third of them copies of one vector, with some near it."""
    rng = np.random.default_rng(seed)
    vectors = rng.standard_normal((count, width))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[: count // 3] = vectors[0]
    vectors[count // 3 : count // 2] = vectors[0] + 0.05 * vectors[count // 3 : count // 2]
    return vectors.astype(np.float32)


def test_nearest_neighbours_equal_brute_force(spark):
    vectors = made_up(600, 20, 1)
    rows = [(i, v.tolist(), None, "x") for i, v in enumerate(vectors)] + UNUSABLE + [(9005, [0.0, 0.0], 1, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    found: dict[int, list] = {}
    for r in sorted(nearest_neighbours(table.where("vec_id % 20 = 0"), table, 7).collect(), key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    exact = vectors.astype(float)
    hits = 0
    assert set(found) == set(range(0, 600, 20))
    for query, got in found.items():
        scores = (exact * exact[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:7]
        assert [rank for rank, _, _ in got] == list(range(1, 8))
        assert all(abs(score - scores[i]) < 1e-12 for _, i, score in got)
        hits += len({i for _, i, _ in got} & set(order))
    assert hits >= 0.98 * 7 * len(found)


def test_few_or_no_neighbours(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 1, "x"), (1, [2.0], 1, "x"), (1, [2.0], 1, "x")], SCHEMA)
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in nearest_neighbours(few, few).collect())
    assert got == [(0, 1, 1, 2.0), (0, 2, 1, 2.0), (1, 1, 0, 2.0)]
    assert nearest_neighbours(few.limit(0), few).count() == nearest_neighbours(few, few.limit(0)).count() == 0


def test_estimates_stay_within_their_error():
    vectors = np.random.default_rng(3).standard_normal((2000, 48))
    turn = rotation(48)
    codes, factor, error = encode(vectors, turn)
    signs = np.unpackbits(codes, axis=1) * 2.0 - 1
    query = vectors[7] / np.linalg.norm(vectors[7])
    off = np.abs((signs @ (query @ turn)) * factor - vectors @ query) / error
    assert (off < 3).mean() > 0.99 and (off > 1).mean() > 0.05


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_hard_negatives_equal_brute_force(spark, scale):
    rng = np.random.default_rng(5)
    vectors = made_up(400, 12, 5) * np.float32(scale)
    labels = rng.integers(0, 3, 400)
    rows = [(i, v.tolist(), int(k), "x") for i, (v, k) in enumerate(zip(vectors, labels))]
    table = spark.createDataFrame(rows + UNUSABLE + [(9006, [1.0], None, "x")], SCHEMA)
    found = sorted(tuple(r) for r in hard_negatives(table, table.where("vec_id % 25 = 0")).collect())
    whole = [[int(x) for x in np.floor(v.astype(float) * 256)] for v in vectors]
    expected = []
    for a in range(0, 400, 25):
        scores = [sum(x * y for x, y in zip(whole[a], v)) for v in whole]
        order = sorted(range(400), key=lambda i: (-scores[i], i))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            expected += [(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(fit[:3], 1)]
    assert found == sorted(expected) and len(found) > 50


def test_no_hard_negatives(spark):
    one = spark.createDataFrame([(0, [1.0], 1, "x"), (50, [0.0], 1, "x")], SCHEMA)
    assert hard_negatives(one, one).count() == hard_negatives(one.limit(0), one).count() == hard_negatives(one, one.limit(0)).count() == 0


def test_bounds_hold_and_ranges_are_exact():
    rng = np.random.default_rng(2)
    vectors = np.floor(rng.standard_normal((200, 5)) * 256)
    norms = np.linalg.norm(vectors, axis=1)
    reference = np.array([[1.0, 0, 0, 0, 0]])
    angles = angles_to(reference, vectors, norms)
    low, high = score_bounds(angles, norms, angles[:, 0], norms)
    scores = whole_scores(vectors, vectors)
    assert (low <= scores).all() and (scores <= high).all()
    for positive in [*range(-60, 200), 2**63 - 1]:
        low, high = negative_range(positive)
        assert 50 * positive <= 100 * low < 50 * positive + 100 and 95 * positive - 100 < 100 * high <= 95 * positive
