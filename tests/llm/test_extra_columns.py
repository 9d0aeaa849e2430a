"""Extra columns survive every operator, also where they are named like its own."""

from __future__ import annotations

import pytest

from motionkit.llm.decontamination import drop_contaminated, find_contamination
from motionkit.llm.line_dedup import drop_common_lines
from motionkit.llm.quality import judge_quality, keep_good
from motionkit.llm.repeated_spans import remove_repeats
from motionkit.llm.url_filters import judge_urls

TEXT = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"
CLASHES = ["words", "spans", "dropped", "best", "marks", "k1", "s1", "n1", "h1", "d1", "b1", "pool", "start", "n", "lines", "times"]


@pytest.fixture(scope="module")
def docs(spark):
    schema = "doc_id long, text string, lang string, source string, url string, " + ", ".join(f"{c} string" for c in CLASHES)
    rows = [(i, f"{TEXT} {i} " * 3, "en", "web", "http://a.example.net/", *[f"{c}{i}" for c in CLASHES]) for i in range(12)]
    return spark.createDataFrame(rows, schema)


def operators(spark):
    benchmark = spark.createDataFrame([("b", "not in any text")], "item_id string, text string")
    rules = spark.createDataFrame([("block", "net", "/")], "action string, host string, path string")
    return {
        "lines": lambda d: drop_common_lines(d),
        "urls": lambda d: judge_urls(d, rules),
        "quality": lambda d: judge_quality(d),
        "good": lambda d: keep_good(d),
        "spans": lambda d: remove_repeats(d, ["doc_id", *CLASHES]),
        "clean": lambda d: drop_contaminated(d, benchmark),
        "marked": lambda d: find_contamination(d.drop("k1", "marks"), benchmark)[0],
    }


@pytest.mark.parametrize("name", ["lines", "urls", "quality", "good", "spans", "clean", "marked"])
def test_extra_columns_are_kept(spark, docs, name):
    found = operators(spark)[name](docs)
    kept = [c for c in CLASHES if name != "marked" or c not in ("k1", "marks")]
    assert len(set(found.columns)) == len(found.columns)
    rows = found.collect()
    assert len(rows) == (0 if name == "good" else 12)
    assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in kept)
