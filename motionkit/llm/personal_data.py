"""Find e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Fixed patterns give the base spans. A character tagger, trained on labelled spans, then
adds what the patterns miss because they take the leftmost match only: a card number
after other digits, an address inside a longer dotted number. What it adds must satisfy
the kind's own rule (checksum, ranges, number of digits) and overlap no base span.

All four kinds need a digit or an ``@``, so only windows that hold one are decoded. The
windows overlap; each character takes its tag from the window in whose middle it lies. At
the edges of a run of windows it lies in one window only, and takes that one's.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionkit.llm.common import send_with_tasks
from motionkit.llm.sequence_tagger import BiLstmCrf, encode_characters

send_with_tasks(__name__)

KINDS = ("email", "ip", "card", "phone")
WIDTH = 64
STEP = 32
#: Labelled windows that the tagger is fitted on, at most: those with the least hashes.
TRAINING_WINDOWS = 3000
#: Windows decoded at a time.
DECODED = 1024

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive runs and the look-behind change no match; they keep long digit runs linear.
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
Span = tuple[str, int, int]


def is_valid(kind: str, found: str) -> bool:
    """The rule that a match of each kind must satisfy besides its form."""
    if kind == "email":
        return bool(re.fullmatch(r"[A-Za-z0-9._%+-]+" + DOMAIN.pattern, found))
    if kind == "ip":
        parts = found.split(".")
        return len(parts) == 4 and all(re.fullmatch("0*[0-9]{1,3}", p) and int(p[-3:]) <= 255 for p in parts)
    digits = [int(c) for c in found if "0" <= c <= "9"]
    if kind == "phone":
        return 9 <= len(digits) <= 15
    doubled = sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[-1::-2]) + doubled) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind that are valid, by start, then kind."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at)
        if found and start < at:
            spans.append(("email", start, found.end()))
        free = found.end() if found and start < at else at + 1
        at = text.find("@", free)
    for kind, pattern in PATTERNS.items():
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if is_valid(kind, m.group())]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def window_starts(text: str) -> list[int]:
    """Starts of the overlapping windows around every digit and ``@``."""
    places = {m.start() // STEP for m in re.finditer("[0-9@]", text)}
    return sorted({STEP * k for p in places for k in (p - 1, p) if k >= 0})


def window_tags(spans: list[Span], start: int) -> list[int]:
    """0 outside; 1 + 2k where a span of kind k begins, 2 + 2k inside it."""
    tags = [0] * WIDTH
    for kind, since, until in spans:
        code = 1 + 2 * KINDS.index(kind)
        for i in range(max(since, start), min(until, start + WIDTH)):
            tags[i - start] = code + (i > since)
    return tags


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, tags = [], []
        for text in batch.column("text").filter(pc.match_substring_regex(batch.column("text"), "[0-9@]")).to_pylist():
            spans = pattern_spans(text)
            for start in window_starts(text):
                texts.append(text[start : start + WIDTH])
                tags.append(window_tags(spans, start))
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pa.array(tags, pa.list_(pa.int32()))], ["window", "tags"])


def label_by_patterns(docs: DataFrame) -> DataFrame:
    """Windows of the texts (``window``, ``tags``), labelled with the pattern matches."""
    return docs.where("text is not null").select("text").mapInArrow(_labelled, "window string, tags array<int>")


def train_tagger(labelled: DataFrame, windows: int = TRAINING_WINDOWS) -> BiLstmCrf | None:
    """Fit on at most ``windows`` labelled windows, half of them with spans; None without any."""
    inside = F.array_max("tags") > 0
    rows = [r for part in (inside, ~inside)
            for r in labelled.where(part).orderBy(F.xxhash64("window"), "window").limit(windows // 2).collect()]
    if not rows:
        return None
    tagger = BiLstmCrf(1 + 2 * len(KINDS))
    tagger.fit(encode_characters([r["window"] for r in rows], WIDTH), np.array([r["tags"] for r in rows]))
    return tagger


def tagged_spans(texts: list[str], tagger: BiLstmCrf) -> list[list[Span]]:
    """Decode all windows of the texts together and read the spans off the reconciled tags."""
    places = [(row, start) for row, text in enumerate(texts) for start in window_starts(text)]
    windows = set(places)
    tags: list[dict[int, int]] = [{} for _ in texts]
    margin = (WIDTH - STEP) // 2
    for first in range(0, len(places), DECODED):
        part = places[first : first + DECODED]
        decoded = tagger.decode(encode_characters([texts[r][s : s + WIDTH] for r, s in part], WIDTH))
        for (row, start), path in zip(part, decoded):
            since = margin if (row, start - STEP) in windows else 0
            until = WIDTH - margin if (row, start + STEP) in windows else WIDTH
            for i in np.flatnonzero(path[since:until]) + since:
                tags[row][start + int(i)] = int(path[i])
    found = []
    for text, marks in zip(texts, tags):
        spans: list[Span] = []
        for i in sorted(marks):
            kind = KINDS[(marks[i] - 1) // 2]
            if i < len(text) and spans and spans[-1][2] == i and spans[-1][0] == kind and marks[i] % 2 == 0:
                spans[-1] = (kind, spans[-1][1], i + 1)
            elif i < len(text):
                spans.append((kind, i, i + 1))
        found.append(spans)
    return found


def _finder(tagger: BiLstmCrf | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def joined(spans: list[Span]) -> str:
        return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, every = [""] * batch.num_rows, [""] * batch.num_rows
            counts = np.zeros((len(KINDS), batch.num_rows), np.int64)
            rows = np.flatnonzero(pc.match_substring_regex(batch.column("text"), "[0-9@]").to_numpy(zero_copy_only=False))
            texts = batch.column("text").take(pa.array(rows)).to_pylist()
            added = tagged_spans(texts, tagger) if tagger else [[] for _ in texts]
            for row, text, more in zip(rows.tolist(), texts, added):
                spans = pattern_spans(text)
                base[row] = joined(spans)
                taken = np.zeros(len(text) + 1, bool)
                for _, a, b in spans:
                    taken[a:b] = True
                spans += [s for s in more if not taken[s[1] : s[2]].any() and is_valid(s[0], text[s[1] : s[2]])]
                spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
                every[row] = joined(spans)
                for kind, _, _ in spans:
                    counts[KINDS.index(kind), row] += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c) for c in counts], pa.array(base), pa.array(every)],
                ["doc_id", *[f"n_{k}" for k in KINDS], "base_spans", "spans"])
    return find


def find_personal_data(docs: DataFrame, tagger: BiLstmCrf | None) -> DataFrame:
    """Counts by kind, ``base_spans`` and ``spans`` (``kind:start:end``, comma-joined) of every row.

    Offsets are code points, ends exclusive. A null text has no spans.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return rows.mapInArrow(_finder(tagger), f"doc_id long, {counts}, base_spans string, spans string")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the documents' own pattern matches, then search every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_personal_data(docs, train_tagger(label_by_patterns(docs)))
    return found.select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2("base_spans", 256).alias("base_sha256"), "spans")
