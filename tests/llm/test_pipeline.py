"""The whole corpus pipeline on made-up documents with one of each thing that must go."""

from __future__ import annotations

import random

import corpus_pipeline


def test_only_clean_documents_reach_the_shards(make_documents, save_table, spark):
    rng = random.Random(9)
    words = [f"{a}{b}" for a in ("stone", "river", "light", "garden", "winter") for b in ("", "s", "ing", "ed", "ward", "less", "ful")]

    def prose(count):
        return " ".join(rng.choice(words) for _ in range(count))

    clean = [(i, prose(rng.randint(60, 200))) for i in range(80)]
    passage = prose(40)
    junk = [(100, clean[3][1]), (101, clean[4][1] + " end"), (102, passage), (103, "too short"), (104, prose(5) + " # $ %" * 50), (105, None)]
    save_table("benchmark", spark.createDataFrame([("item", passage)], "item_id string, text string"))
    folder = save_table("documents", make_documents(clean + junk))
    found = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == [i for i, _ in clean]
    assert {r.doc_id: r.text for r in found} == dict(clean)
    slots: dict[int, list[int]] = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
