"""Text operators against brute-force versions on small made-up documents, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from motionkit.llm.decontamination import contamination_report, drop_contaminated
from motionkit.llm.line_dedup import line_dedup_report
from motionkit.llm.near_dedup import FINE_FLOOR, FINE_REGISTERS, _rest_of_buckets, keep_one_of_each, near_duplicate_classes, sketch
from motionkit.llm.repeated_spans import repeated_spans_report

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = {i: i + 32 for i in range(65, 91)}
SYLLABLES = "ba ko lu mi re sa tu vo né ça Zi Qu".split()


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def prose(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    passage, item = prose(rng, 120), prose(rng, 30)
    rows = [prose(rng, rng.randint(1, 200)) for _ in range(40)]
    rows += [f"{prose(rng, 50)}\n  Shared LINE é \n{passage} {i}\n\nshared line é" for i in range(12)]
    words = passage.split()
    rows += [" ".join(words[:i] + ["other"] + words[i + 1 :]) for i in range(0, 40, 4)]
    rows += [f"{prose(rng, 20)} {item.upper()} {prose(rng, 5)}", item, f"{prose(rng, 400)} {' '.join(item.split()[3:17])}"]
    rows += [None, "", "\n", " \t", "x" * 3000, "ab" * 700, passage, passage, "é" * 500]
    return [*((i, t) for i, t in enumerate(rows)), (3, rows[3]), (None, rows[4]), (None, None)], item


def test_common_lines(texts, make_documents, save_table):
    docs, _ = texts
    folder = save_table("documents", make_documents(docs))
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(FOLD)
    holders = Counter(k for _, t in docs for k in {key(x) for x in (t or "").split("\n")})
    expected = Counter()
    for i, t in docs:
        lines = (t or "").split("\n")
        kept = [x for x in lines if not key(x) or holders[key(x)] < 10]
        expected[i, len(lines), len(lines) - len(kept), sha("\n".join(kept))] += 1
    assert Counter(map(tuple, line_dedup_report(make_documents([]).sparkSession, folder).collect())) == expected


def test_contamination(texts, make_documents, save_table, spark):
    docs, item = texts
    items = [(7, item), (12, " ".join(item.split()[:3])), (3, None), (4, "..."), (7, item)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    folder = save_table("documents", make_documents(docs))
    save_table("benchmark", benchmark)
    windows = defaultdict(set)
    for i, t in items:
        words = WORD.findall((t or "").translate(FOLD))
        n = min(13, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[k : k + n])].add(str(i))
    expected = Counter()
    for i, t in docs:
        words, hit, found = WORD.findall((t or "").translate(FOLD)), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[tuple(words[k : k + n])]
        expected[i, len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(words)] += 1
    assert Counter(map(tuple, contamination_report(spark, folder).collect())) == expected
    kept = drop_contaminated(make_documents(docs), benchmark).count()
    assert kept == sum(n for row, n in expected.items() if not row[-1])


def test_repeated_spans(texts, make_documents, save_table, spark):
    docs, _ = texts
    raw = [(i, (t or "").encode()) for i, t in docs]
    places = Counter(t[p : p + 400] for _, t in raw for p in range(len(t) - 399))
    expected = Counter()
    for i, t in raw:
        gone = bytearray(len(t))
        for p in range(len(t) - 399):
            if places[t[p : p + 400]] > 1:
                gone[p : p + 400] = b"\1" * 400
        runs = len(re.findall(b"\1+", bytes(gone)))
        expected[i, len(t), sum(gone), runs, sha(bytes(c for c, g in zip(t, gone) if not g))] += 1
    folder = save_table("documents", make_documents(docs))
    found = repeated_spans_report(spark, folder).collect()
    assert Counter(tuple(r)[:5] for r in found) == expected
    assert all(r.has_repeats == (r.n_removed > 0) for r in found)


def test_near_duplicate_classes(texts, make_documents, save_table, spark):
    docs = [(i, t) for i, (_, t) in enumerate(texts[0])]
    sets = []
    for _, t in docs:
        words = WORD.findall((t or "").translate(FOLD))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else {t or ""})
    root = list(range(len(docs)))
    for a in range(len(docs)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    folder = save_table("documents", make_documents(docs))
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(spark, folder).collect()} == dict(enumerate(root))
    repeated = make_documents(docs + docs[:3])
    named_alike = repeated.selectExpr("*", "n_chars as times", "lang as text_id", "source as root")
    kept = keep_one_of_each(named_alike)
    assert kept.columns == named_alike.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root))


def test_sketch_estimates_weighted_similarity():
    rng = np.random.default_rng(2)
    hashes = rng.integers(-(2**63), 2**63 - 1, 300)
    both = np.concatenate([hashes[:200], hashes[100:]])
    owner = np.repeat([0, 1], 200)
    marks = sketch(both, owner, 2, registers=4000)
    assert abs((marks[0] == marks[1]).mean() - 1 / 3) < 0.03
    weights = np.where(np.isin(both, hashes[100:200]), 4.0, 1.0)
    marks = sketch(both, owner, 2, weights, registers=4000)
    assert abs((marks[0] == marks[1]).mean() - 400 / 600) < 0.03


def test_no_candidate_between_classes_of_a_bucket_is_missed(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(-(2**63), 2**63 - 1, 150)
    texts = np.where(rng.random((700, 150)) < rng.uniform(0, 0.3, (700, 1)), rng.integers(-(2**63), 2**63 - 1, (700, 150)), base)
    sketches = sketch(texts.ravel(), np.repeat(np.arange(700), 150), 700, registers=FINE_REGISTERS).astype(np.uint8)
    rows = []
    for i in range(700):  # bucket 0 takes several blocks; bucket 2 holds one class only
        bucket = 0 if i < 600 else 1 + i % 2
        # a third of the texts share bucket 9 too, where none of their pairs may be found again
        rows.append((i, [bucket, 9 if i % 3 == 0 else 100 + i], "r" if bucket == 2 or i % 5 else f"r{i % 3}"))
    expected, similar = set(), set()
    for a, buckets, root in rows:
        for b, others, other_root in rows[:a]:
            if root != other_root and (buckets[0] == others[0] or buckets[1] == others[1]):
                pair = tuple(sorted((f"t{a}", f"t{b}")))
                if (sketches[a] == sketches[b]).mean(dtype=np.float32) >= FINE_FLOOR:
                    expected.add(pair)
                common = (texts[a] == texts[b]).sum()
                if common >= 0.8 * (300 - common):
                    similar.add(pair)
    members = [(f"t{i}", bucket, b"", root, buckets) for i, buckets, root in rows for bucket in buckets]
    labelled = spark.createDataFrame(members, "id string, bucket long, marks binary, root string, buckets array<long>")
    sets = spark.createDataFrame([(f"t{i}", t.tolist()) for i, t in enumerate(texts)], "id string, shingles array<long>")
    found = [tuple(r) for r in _rest_of_buckets(labelled, sets).collect()]
    assert {tuple(sorted(r)) for r in found} == expected and len(found) == len(set(found))
    assert similar and similar <= expected
