"""Shards of near-equal bytes by histogram sort.

Documents are ordered by a key that places equal texts side by side. The bytes below
candidate boundaries are counted exactly, over all partitions; only intervals that hold
a wanted splitter are probed again, more finely, until each splitter is within tolerance.
Then every document knows its shard, and the rows move once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionkit.llm.common import settled

SHARDS = 24
#: Bytes that storing a document takes besides its text.
ROW_OVERHEAD = 8
#: How far a shard boundary may be from its ideal place, in parts of a shard.
TOLERANCE = 0.001
#: Keys have 62 bits: 40 from the text, so that equal texts are neighbours, then 22 from
#: the document, so that a large group of equal texts can still be divided.
KEY_BITS = 62
#: Each count looks at this many more bits of the key, in the intervals still open.
PROBE_BITS = 10
#: Rows that one task numbers at a time, about.
SLOT_ROWS = 200_000
#: A block with more than this many times the mean rows of a block is cut further.
CROWDED = 2


def order_key(text: Column, doc_id: Column) -> Column:
    by_text = F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 24)
    by_document = F.shiftrightunsigned(F.xxhash64(doc_id), 42)
    return F.shiftleft(by_text, 22).bitwiseOR(by_document)


def find_splitters(rows: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> list[int]:
    """The keys that start shards 1, 2, ... of ``rows`` (``key``, ``size``).

    The driver holds one count for each probed boundary: 1,024 for each open splitter.
    """
    shift = KEY_BITS - PROBE_BITS
    counts = rows.groupBy(F.shiftright("key", shift).alias("part")).agg(F.sum("size").alias("bytes")).collect()
    total = sum(r["bytes"] for r in counts)
    slack = tolerance * total / shards
    found = {i: 1 << KEY_BITS for i in range(1, shards)}
    open_at = {0: (0, [i * total / shards for i in range(1, shards)], list(range(1, shards)))} if total else {}
    while open_at:
        by_interval: dict[int, list] = {}
        for r in counts:
            by_interval.setdefault(r["part"] >> PROBE_BITS, []).append((r["part"], r["bytes"]))
        probe_again = {}
        for interval, (below, goals, numbers) in open_at.items():
            parts = sorted(by_interval[interval])
            at = 0
            for goal, number in zip(goals, numbers):
                while below + parts[at][1] < goal:
                    below += parts[at][1]
                    at += 1
                part, size = parts[at]
                if goal - below <= slack:
                    found[number] = part << shift
                elif below + size - goal <= slack:
                    found[number] = (part + 1) << shift
                elif shift == 0:  # one key: the nearer side of it
                    found[number] = part + (goal - below > size / 2)
                else:
                    _, more, which = probe_again.setdefault(part, (below, [], []))
                    more.append(goal)
                    which.append(number)
        open_at = probe_again
        if open_at:
            inside = F.shiftright("key", shift).isin(list(open_at))
            step = min(PROBE_BITS, shift)
            shift -= step
            if step < PROBE_BITS:
                open_at = {k >> (PROBE_BITS - step): v for k, v in open_at.items()}
            counts = (rows.where(inside).groupBy(F.shiftright("key", shift).alias("part"))
                      .agg(F.sum("size").alias("bytes")).collect())
    return [found[i] for i in range(1, shards)]


def _start(key: Column, bits: int) -> Column:
    """The least key that shares its first ``bits`` bits with ``key``."""
    return F.shiftleft(F.shiftright(key, KEY_BITS - bits), KEY_BITS - bits)


def slot_block(keys: DataFrame) -> Column:
    """The first key of the block that a row's ``key`` lies in; ``keys`` has those of all rows.

    Blocks share the first bits of the key. Equal texts share 40 of them, so a block that many
    copies of a text crowd is cut by all of these and as many bits of the document again.
    """
    total = keys.count()
    bits = max(0, (total // SLOT_ROWS).bit_length() + 6)
    start = _start(F.col("key"), bits)
    sizes = keys.groupBy(start.alias("start")).agg(F.count("*").alias("n"))
    crowded = [r["start"] for r in sizes.where(F.col("n") > CROWDED * max(1, total >> bits)).collect()]
    return F.when(start.isin(crowded), _start(F.col("key"), min(KEY_BITS, 40 + bits))).otherwise(start)


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (the place in the shard, from 0, no gaps).

    A null text counts as empty. Repeated rows keep their own slots. Fewer documents
    than shards leave some shards empty; one document larger than a shard fills one.
    """
    size = (F.coalesce(F.octet_length(docs["text"]), F.lit(0)) + ROW_OVERHEAD).cast("long")
    key = order_key(docs["text"], docs["doc_id"])
    keys = settled(docs.select(key.alias("key"), size.alias("size")), "shard-keys")
    splitters = find_splitters(keys, shards)
    shard = sum((F.when(F.col("key") >= s, 1).otherwise(0) for s in splitters), F.lit(0)).cast("int")

    # A shard is numbered in blocks of neighbouring keys: a block's first slot is the
    # number of rows in the shard's earlier blocks.
    block = slot_block(keys)
    counts = keys.groupBy(shard.alias("b_shard"), block.alias("b_block")).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("b_shard").orderBy("b_block").rowsBetween(Window.unboundedPreceding, -1)
    first = settled(counts.select("b_shard", "b_block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("b_first")),
                    "shard-blocks")
    placed = (docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), key.alias("key"), size.alias("size"))
              .select("row", "key", "size", shard.alias("shard"), block.alias("block")))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("key"))
    numbered = placed.withColumn("within", within)
    joined = numbered.join(first, (F.col("shard") == F.col("b_shard")) & (F.col("block") == F.col("b_block")))
    return joined.select("row", "size", "shard", (F.col("b_first") + F.col("within") - 1).alias("slot"))


def sharding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document under the law that shards hold equal bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    whole = F.coalesce("text", F.lit(""))
    slim = docs.select("doc_id", "text")
    return assign_shards(slim).select(
        "row.doc_id", "size", F.crc32(F.coalesce("row.text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def shard_documents(docs: DataFrame) -> DataFrame:
    """All columns of the documents, in a struct-free table with ``shard`` and ``slot`` added."""
    taken = [c for c in docs.columns if c not in ("shard", "slot")]
    return assign_shards(docs).select(*[F.col("row")[c].alias(c) for c in taken], "shard", "slot")
