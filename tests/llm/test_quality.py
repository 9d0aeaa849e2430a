"""Quality rules against a plain-Python count, and verdicts on planted junk. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

import numpy as np

from motionkit.llm.quality import (CONCENTRATION_STEPS, CONSISTENCY, FEATURES, STARTS, keep_good, quality_report,
                                   robust_estimate)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = "the of and house river garden stone walk light under over morning quiet green long road".split()


def prose(rng, n):
    return " ".join(rng.choice(VOCABULARY) + rng.choice(["", "", "s", "ly"]) for _ in range(n))


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    windows = defaultdict(list)
    for i in range(len(words) - 7):
        windows[tuple(words[i : i + 8])].append(i)
    inside = {j for starts in windows.values() if len(starts) > 1 for i in starts for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside))


def test_statistics_match_plain_count_on_odd_texts(make_documents, save_table, spark):
    rng = random.Random(3)
    phrase = prose(rng, 9)
    texts = [None, "", " \t\n\x0b\x0c\r ", "one", "é ü # $", "a " * 5000, f"{phrase}\n{phrase}\n\n{phrase}",
             prose(rng, 7), prose(rng, 8), prose(rng, 3000), "x" * 100000, "\n".join(["same line"] * 30)]
    texts += [prose(rng, rng.randint(1, 60)) + " " + phrase for _ in range(30)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, None), (None, texts[-1])]
    folder = save_table("documents", make_documents(rows))
    got = sorted((tuple(r)[:6] for r in quality_report(spark, folder).collect()), key=str)
    assert got == sorted(((i, *expected(t)) for i, t in rows), key=str)


def test_junk_goes_and_clean_stays(make_documents):
    rng = random.Random(5)
    clean = [(i, prose(rng, rng.randint(30, 300)), "en", None if i % 3 else "web") for i in range(300)]
    symbols = [(1000 + i, prose(rng, 60).replace(" ", " #$%& "), "en", "web") for i in range(20)]
    kept = {r.doc_id for r in keep_good(make_documents(clean + symbols + [(5000, None, None, None)])).collect()}
    assert kept == {r[0] for r in clean}


def test_junk_goes_where_it_is_two_fifths_of_a_source(make_documents):
    rng = random.Random(6)
    clean = [(i, prose(rng, rng.randint(30, 300)), "en", "web") for i in range(300)]
    symbols = [(1000 + i, prose(rng, 60).replace(" ", " #$%& "), "en", "web") for i in range(200)]
    kept = {r.doc_id for r in keep_good(make_documents(clean + symbols)).collect()}
    assert kept == {r[0] for r in clean}


def test_mostly_duplicate_lines_go_and_a_third_stays(make_documents):
    rng = random.Random(7)

    def page(distinct, menus):
        lines = [prose(rng, 20) for _ in range(distinct)]
        for i in range(menus):
            lines[i % distinct] += "\nmenu"
        return "\n".join(lines)

    clean = [(i, prose(rng, rng.randint(30, 300)), "en", "web") for i in range(200)]
    third = [(1000 + i, page(7, 5), "en", "web") for i in range(20)]  # 4 of 12 lines repeat an earlier one
    most = [(2000 + i, page(7, 13), "en", "web") for i in range(20)]  # 12 of 20
    kept = {r.doc_id for r in keep_good(make_documents(clean + third + most)).collect()}
    assert kept == {r[0] for r in clean + third}


def test_empty_table(make_documents):
    assert keep_good(make_documents([])).collect() == []


def plain_estimate(rows, starts, steps):
    """Centre and covariance of the start whose concentrated half has the least determinant."""
    def quantile(values, share):
        return np.sort(values, axis=0)[max(0, math.ceil(share * len(values)) - 1)]

    floors = np.diag(np.array(list(FEATURES.values())) ** 2)
    spread = (quantile(rows, 0.75) - quantile(rows, 0.25)) / 1.349
    results = []
    for start in starts:
        centre, covariance = quantile(rows, start), np.diag(spread**2)
        for _ in range(steps):
            away = rows - centre
            distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(covariance + floors), away)
            core = rows[distance <= quantile(distance, 0.5)]
            centre, covariance = core.mean(axis=0), CONSISTENCY * np.cov(core.T, bias=True)
        results.append((np.linalg.det(covariance + floors), centre, covariance))
    return min(results, key=lambda r: r[0])[1:]


def test_estimate_has_the_least_determinant_of_all_starts(spark):
    rng = np.random.default_rng(4)
    good = rng.multivariate_normal([2, 1, 1, 1], np.diag([0.3, 0.2, 0.2, 0.4]) + 0.1, 220)
    rows = np.concatenate([good, rng.normal(4, 0.2, (180, 4))])  # the median lies between the two clouds
    frame = spark.createDataFrame([("en", *map(float, r)) for r in rows], "lang string, " + ", ".join(f"{n} double" for n in FEATURES))
    found = robust_estimate(frame, ["lang"]).first()
    centre, covariance = plain_estimate(rows, STARTS, CONCENTRATION_STEPS)
    assert found.n == 400 and np.allclose([found[f"m_{i}"] for i in range(4)], centre)
    assert np.allclose([found[f"c_{i}_{j}"] for i in range(4) for j in range(i + 1)], [covariance[i, j] for i in range(4) for j in range(i + 1)])


def test_small_sources_lean_on_their_language(make_documents):
    rng = random.Random(8)
    clean = [(i, prose(rng, rng.randint(30, 300)), "en", "web") for i in range(200)]
    few = [(1000 + i, prose(rng, 60).replace(" ", " #$%& "), "en", "tiny") for i in range(3)] + [(2000, prose(rng, 60), "en", "tiny")]
    kept = {r.doc_id for r in keep_good(make_documents(clean + few)).collect()}
    assert kept >= {r[0] for r in clean} | {2000}
