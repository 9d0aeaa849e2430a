"""Remove long byte strings that stand in more than one place, by a sorted suffix comparison.

A string of 400 bytes that repeats anywhere is removed wherever it stands. Only suffixes
that can repeat are ever sorted:

* Each window of 400 bytes is led by the least of its 64-byte tokens. Equal windows have
  equal leads, so successive windows with one lead form a piece, and only pieces with the
  same lead need comparing. Equal pieces are counted, not compared.
* The pieces left are range-partitioned by lead, with splitters that Spark samples. Each
  task sorts the suffixes of its pieces token by token, going on only with those still
  tied, as multikey quicksort does. A lead never straddles two tasks, so no two suffixes
  that could be equal are on different sides of a boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionkit.llm.common import send_with_tasks, settled, text_keys

send_with_tasks(__name__)

SPAN = 400
TOKEN = 64
#: Places in a window whose tokens together cover all of it.
TOKEN_PLACES = (*range(0, SPAN - TOKEN, TOKEN), SPAN - TOKEN)
#: Bytes of pieces that a task sorts together; a lead's pieces are never split.
SORT_BYTES = 4_000_000


def token_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the TOKEN bytes at each place, built from runs of doubled length."""
    hashes = data.astype(np.uint64) + np.uint64(1)
    step = 1
    while step < TOKEN:
        hashes = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + hashes[step:]
        hashes ^= hashes >> np.uint64(29)
        step *= 2
    return hashes * np.uint64(0xBF58476D1CE4E5B9)


def window_leads(tokens: np.ndarray) -> np.ndarray:
    """The least token hash of every window, by running minima within blocks of one window."""
    width = SPAN - TOKEN + 1
    count = len(tokens) - width + 1
    blocks = -(-len(tokens) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(tokens)] = tokens
    padded = padded.reshape(blocks, width)
    forward = np.minimum.accumulate(padded, axis=1).ravel()
    backward = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:count], forward[width - 1 : width - 1 + count])


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each piece: its lead, its digest, where it starts and its length."""
    for batch in batches:
        owners, leads, digests, starts, sizes, loops = [], [], [], [], [], []
        for row, text in enumerate(batch.column("text")):
            raw = text.as_buffer()
            data = np.frombuffer(raw, np.uint8)
            if len(data) < SPAN:
                continue
            tokens = token_hashes(data)
            lead = window_leads(tokens)
            first = np.concatenate(([0], np.flatnonzero(lead[1:] != lead[:-1]) + 1))
            last = np.concatenate((first[1:], [len(lead)])) + (SPAN - 1)
            view = memoryview(raw)
            for start, stop, value in zip(first.tolist(), last.tolist(), lead[first]):
                digests.append(xxhash.xxh3_128_digest(view[start:stop]))
                # A lead that stands twice in a piece: the piece may repeat within itself.
                loops.append(np.count_nonzero(tokens[start : stop - TOKEN + 1] == value) > 1)
            owners.append(np.full(len(first), row))
            leads.append(lead[first])
            starts.append(first)
            sizes.append(last - first)
        if owners:
            owner = pa.array(np.concatenate(owners))
            yield pa.RecordBatch.from_arrays(
                [batch.column("k1").take(owner), batch.column("k2").take(owner),
                 pa.array(np.concatenate(leads).view(np.int64)), pa.array(digests, pa.binary()),
                 pa.array(np.concatenate(starts), pa.int32()), pa.array(np.concatenate(sizes), pa.int32()),
                 pa.array(loops, pa.bool_())],
                ["k1", "k2", "lead", "digest", "start", "size", "loops"])


def repeated_windows(data: np.ndarray, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which of the windows of ``data`` at ``starts`` equal another one of their group.

    The suffixes are sorted by their first token; ties are sorted by the next, and so on.
    """
    tokens = token_hashes(data)
    alive, key = np.arange(len(starts)), group
    for place in TOKEN_PLACES:
        token = tokens[starts[alive] + place]
        order = np.lexsort((token, key))
        alive, key, token = alive[order], key[order], token[order]
        new = np.concatenate(([True], (key[1:] != key[:-1]) | (token[1:] != token[:-1])))
        name = np.cumsum(new)
        tied = np.bincount(name)[name] > 1
        alive, key = alive[tied], name[tied]
        if not len(alive):
            break
    return np.sort(alive)


def _compare_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of pieces that repeat, as byte ranges. The rows come sorted by lead."""

    def compared(rows: pa.Table) -> pa.RecordBatch:
        pieces = rows["piece"].to_pylist()
        sizes = np.array([len(p) for p in pieces])
        begin = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        windows = sizes - SPAN + 1
        piece = np.repeat(np.arange(len(pieces)), windows)
        offset = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        lead = rows["lead"].to_numpy()
        hit = repeated_windows(np.frombuffer(b"".join(pieces), np.uint8), begin[piece] + offset, lead[piece])
        piece, offset = piece[hit], offset[hit]
        opens = np.ones(len(hit), bool)
        opens[1:] = (piece[1:] != piece[:-1]) | (offset[1:] - offset[:-1] > SPAN)
        first = np.flatnonzero(opens)
        last = np.concatenate((first[1:], [len(hit)]))[: len(first)] - 1
        return pa.RecordBatch.from_arrays(
            [pa.array(lead[piece[first]]), rows["digest"].combine_chunks().take(pa.array(piece[first])),
             pa.array(offset[first], pa.int32()), pa.array(offset[last] + SPAN, pa.int32())],
            ["lead", "digest", "since", "until"])

    held: list[pa.RecordBatch] = []
    weight = 0
    for batch in batches:
        lead = batch.column("lead").to_numpy()
        ends = [*(np.flatnonzero(lead[1:] != lead[:-1]) + 1).tolist(), batch.num_rows]
        size = np.cumsum(pc.binary_length(batch.column("piece")).to_numpy())
        done = 0
        if held and batch.num_rows and held[-1].column("lead")[-1].as_py() != lead[0] and weight >= SORT_BYTES:
            yield compared(pa.Table.from_batches(held))
            held, weight = [], 0
        for end in ends[:-1]:
            if weight + size[end - 1] - (size[done - 1] if done else 0) >= SORT_BYTES:
                yield compared(pa.Table.from_batches([*held, batch.slice(done, end - done)]))
                held, weight, done = [], 0, end
        if done < batch.num_rows:
            held.append(batch.slice(done))
            weight += int(size[-1] - (size[done - 1] if done else 0))
    if held:
        yield compared(pa.Table.from_batches(held))


def find_repeats(docs: DataFrame) -> DataFrame:
    """(``k1``, ``k2``, ``spans``): for each distinct text the byte ranges that repeat, unmerged."""
    texts = docs.select(*text_keys(docs["text"]), F.encode(F.coalesce(docs["text"], F.lit("")), "UTF-8").alias("text"))
    long_texts = texts.where(F.octet_length("text") >= SPAN)
    pieces = settled(long_texts.mapInArrow(
        _cut_pieces, "k1 long, k2 long, lead long, digest binary, start int, size int, loops boolean"), "pieces")

    kinds = settled(pieces.groupBy("lead", "digest").agg(
        F.count("*").alias("times"), F.max("loops").alias("loops"), F.min(F.struct("k1", "k2", "start", "size")).alias("at")),
        "distinct-pieces")
    whole = kinds.where("times > 1").select("lead", "digest", F.lit(0).alias("since"), F.col("at.size").alias("until"))
    leads = kinds.groupBy("lead").agg(F.count("*").alias("n"), F.max("loops").alias("loops"))
    open_leads = leads.where("n > 1 or loops").select("lead")
    places = settled(kinds.join(open_leads, "lead", "left_semi").select("lead", "digest", "at.*"), "open-pieces")

    wanted = places.select("k1", "k2").distinct()
    sources = long_texts.join(wanted, ["k1", "k2"], "left_semi").groupBy("k1", "k2").agg(F.min("text").alias("text"))
    cut = settled(sources.join(places, ["k1", "k2"]).select(
        "lead", "digest", F.expr("substring(text, start + 1, size)").alias("piece")), "open-texts")
    partial = (cut.repartitionByRange("lead").sortWithinPartitions("lead")
               .mapInArrow(_compare_pieces, "lead long, digest binary, since int, until int"))
    ranges = settled(whole.unionByName(partial), "repeated-ranges")

    found = pieces.select("k1", "k2", "lead", "digest", "start").join(ranges, ["lead", "digest"])
    spans = found.select("k1", "k2", (F.col("start") + F.col("since")).alias("since"),
                         (F.col("start") + F.col("until")).alias("until")).distinct()
    return spans.groupBy("k1", "k2").agg(F.sort_array(F.collect_list(F.struct("since", "until"))).alias("spans"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's spans and cut them out."""
    for batch in batches:
        sizes, removed, runs, kept_texts = [], [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
            raw = memoryview(text.as_buffer())
            merged: list[list[int]] = []
            for span in spans or []:
                if merged and span["since"] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span["until"])
                else:
                    merged.append([span["since"], span["until"]])
            ends = [0, *(x for m in merged for x in m), len(raw)]
            kept = b"".join(raw[a:b] for a, b in zip(ends[::2], ends[1::2]))
            sizes.append(len(raw))
            removed.append(len(raw) - len(kept))
            runs.append(len(merged))
            kept_texts.append(kept)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
             pa.array(kept_texts, pa.binary())], ["row", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    ``kept`` is binary: a repeated string may begin or end inside a character. A null text
    is empty. Rows with equal texts of 400 bytes or more repeat each other and lose all.
    """
    spans = find_repeats(docs).withColumnsRenamed({"k1": "s1", "k2": "s2"})
    k1, k2 = text_keys(docs["text"])
    rows = docs.join(spans, (k1 == spans["s1"]) & (k2 == spans["s2"]), "left").select(
        F.struct(*[docs[c] for c in keep]).alias("row"),
        F.encode(F.coalesce(docs["text"], F.lit("")), "UTF-8").alias("text"), spans["spans"])
    row_type = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_remove, f"row {row_type}, n_bytes long, n_removed long, n_spans long, kept binary").select(
        "row.*", "n_bytes", "n_removed", "n_spans", "kept")


def repeated_spans_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and spans removed from every document, with the hash of what is kept and whether anything repeats."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs, ["doc_id"]).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                                                (F.col("n_removed") > 0).alias("has_repeats"))
