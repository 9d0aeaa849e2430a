"""Mixing, sharding, URL rules, token files and personal data on small made-up tables."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from motionkit.llm.mixing import mix_documents, mixing_report
from motionkit.llm.personal_data import (KINDS, find_personal_data, label_by_patterns, pattern_spans, tagged_spans,
                                         train_tagger)
from motionkit.llm.sequence_tagger import BiLstmCrf, encode_characters
from motionkit.llm.sharding import assign_shards, sharding_report
from motionkit.llm.token_files import END_ID, VOCABULARY, encode_texts, token_index, read_tokens, write_tokens
from motionkit.llm.url_filters import judge_urls


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    made = [(i, " ".join(["wörd"] * rng.randint(1, 80)), "en", rng.choice(["a", "b", "c", None])) for i in range(900)]
    return made + [(None, None, None, None), (5, "", "en", "a"), (5, "", "en", "a"), (6, "a\t b<|endoftext|>c  İ", "en", "b")]


def test_mix_comes_near_targets(rows, make_documents, save_table, spark):
    folder = save_table("documents", make_documents(rows))
    taken = {}
    found = mixing_report(spark, folder).collect()
    for r in found:
        taken[r.source_size, r.target] = taken.get((r.source_size, r.target), 0) + r.taken
        assert r.taken <= 3 * r.size
    assert len(found) == len(rows) and all(abs(got / target - 1) < 0.02 for (_, target), got in taken.items())
    assert abs(sum(target for _, target in taken) - sum(r.size for r in found)) < 1e-6
    mixed = mix_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(taken.values())
    assert mix_documents(make_documents([])).count() == 0


def test_shards_are_even_and_slots_gapless(rows, make_documents, save_table, spark):
    found = sharding_report(spark, save_table("documents", make_documents(rows))).collect()
    sizes, slots = {}, {}
    for r in found:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(found) == len(rows) and set(sizes) == set(range(24))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in found)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_copies_of_one_text_are_numbered_by_many_tasks(make_documents, spark):
    docs = make_documents([(i, "" if i % 3 == 0 else f"text {i} " * 30) for i in range(6000)])
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = assign_shards(docs).select(F.spark_partition_id().alias("task"), "shard", "slot").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    tasks, slots = {}, {}
    for r in found:
        tasks[r.task] = tasks.get(r.task, 0) + 1
        slots.setdefault(r.shard, []).append(r.slot)
    assert max(tasks.values()) < 600  # 2,000 rows have the same text
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_url_rules(spark):
    urls = ["http://a.example.net/en/x?q", "http://example.net/fr", "http://EXAMPLE.com/de/", "https://xexample.com/de/1",
            "http://net", None, "no scheme", "x://y.org/fr/#://net/", "http://a.net/en/"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    rules = spark.createDataFrame([("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
                                   ("allow", "org", "/fr/")], "action string, host string, path string")
    found = [r.rule for r in judge_urls(pages, rules).orderBy("page_id").collect()]
    assert found == ["example.net/en/", "net/", "example.com/de/", None, None, None, None, "org/fr/", "net/"]


def test_token_files_round_trip(rows, make_documents, spark, tmp_path):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    write_tokens(make_documents(rows), str(tmp_path / "tokens"), vocabulary)
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = sorted((i is not None, i or 0, [*tokenizer.encode(t or "", add_special_tokens=False).ids, END_ID])
                      for i, t, *_ in rows)
    stored = read_tokens(spark, str(tmp_path / "tokens"))
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.tokens) for r in stored.collect()) == expected
    at = 0
    sums = {zlib.crc32(np.array(ids, "<u4").tobytes()) for *_, ids in expected}
    for r in sorted(token_index(stored).collect(), key=lambda r: r.start):
        assert r.start == at and r.ids_crc32 in sums
        at += r.n_tokens
    assert {r.doc_id for r in read_tokens(spark, str(tmp_path / "tokens"), 10, 12).collect()} == {10, 11, 12}


@pytest.mark.parametrize("odd", ["", "\x01", "a\x01b \x01 c"])
def test_word_by_word_encoding_equals_whole_texts(odd):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    texts = ["a<|endoftext|>b  ΑΣ Σ. don't é x\u0301 y İ \x0b\x85 123 ½ 中文 I'LL ﬁ\n\n", "", "  ", "word " * 3000, odd]
    # Made-up edge cases: letters that lower-casing takes apart, accents written apart, control characters.
    texts = [*texts, "\u0130, a.b ,.", "E\u0301t. \u0301,", "<|endoftext|>. x", "it's. 3.5,a", "a\x1cb\x85c\x0b\x0cd", "x\x01y, z"]
    expected = [[*tokenizer.encode(t, add_special_tokens=False).ids, END_ID] for t in texts]
    assert encode_texts(tokenizer, pa.array(texts), END_ID).to_pylist() == expected


def test_tagger_gradients():
    rng = np.random.default_rng(1)
    model, codes, tags = BiLstmCrf(3, 4), rng.integers(0, 5, (2, 6)), rng.integers(0, 3, (2, 6))
    _, grads = model.loss_and_gradients(codes, tags)
    for name, weights in model.w.items():
        at = (int(codes[0, 0]) if name[0] == "x" else 0,) + (1,) * (weights.ndim - 1)
        weights[at] += 1e-5
        above = model.loss_and_gradients(codes, tags)[0]
        weights[at] -= 2e-5
        below = model.loss_and_gradients(codes, tags)[0]
        weights[at] += 1e-5
        assert abs((above - below) / 2e-5 - grads[name][at]) < 1e-6


def test_window_margins_count_only_at_the_edges_of_a_run():
    class MarginTagger:
        """Sees a card number in the margins of every window and nothing in its middle."""

        def decode(self, codes):
            return np.tile(np.repeat([6, 0, 6], [16, 32, 16]), (len(codes), 1))

    # Made-up text: three windows, from 0 to 128, then none.
    assert tagged_spans(["7" * 96 + "a" * 200], MarginTagger()) == [[("card", 0, 16), ("card", 112, 128)]]


def test_personal_data(make_documents):
    """The addresses and numbers are invented."""
    rng = random.Random(8)
    makers = [lambda: f"user{rng.randint(1, 99)}@mail.example.com", lambda: ".".join(str(rng.randint(1, 255)) for _ in range(4)),
              lambda: "4111 1111 1111 1111", lambda: f"+1 (555) {rng.randint(100, 999)}-{rng.randint(1000, 9999)}",
              lambda: str(rng.randint(1, 3000))]
    docs = make_documents([(i, f"some words {rng.choice(makers)()} and more words, {rng.choice(makers)()}.") for i in range(600)]
                          + [(None, None), (1, ""), (2, "9" * 5000 + "@")])
    labelled = label_by_patterns(docs).cache()
    tagger = train_tagger(labelled, 800)
    sample = labelled.limit(300).collect()
    found = tagger.decode(encode_characters([r.window for r in sample], 64))
    assert (found == np.array([r.tags for r in sample])).mean() > 0.97
    texts = {(r.doc_id, r.text or "") for r in docs.collect()}
    result = find_personal_data(docs, tagger).collect()
    assert len(result) == 603
    base = {(r.doc_id, r.base_spans) for r in result}
    assert base == {(i, ",".join(f"{k}:{a}:{b}" for k, a, b in pattern_spans(t))) for i, t in texts}
    assert all(set(r.base_spans.split(",")) <= set(r.spans.split(",")) for r in result if r.base_spans)
    assert all(sum(r[f"n_{k}"] for k in KINDS) == len([s for s in r.spans.split(",") if s]) for r in result)
