"""Near-duplicate texts by ProbMinHash sketches, banding and exact verification.

Every shingle of five words starts a Poisson process whose rate is the shingle's weight;
each arrival falls on a random register, and a register keeps the shingle that reached it
first. Two texts agree in a register with probability equal to their probability Jaccard
similarity (plain Jaccard at equal weights). A shingle's process ends as soon as its next
arrival is later than all the registers of its text.

Texts that agree in a band of registers are candidates. A bucket is sorted by the rest of
the sketch, so that alike texts are neighbours, and each text is paired with the most
similar text of another class near it, before and after. Pairs are verified on the whole
shingle sets. This repeats with the classes found so far until no link is added: work per
round is linear in the texts, however many share a bucket. What then is left are buckets
that hold more than one class. There every text outside the largest class is compared with
the whole bucket, in blocks, so that no candidate is missed for being far away in the order.
These texts get finer sketches first: most pairs left there fall just short of the similarity,
and the more registers, the fewer of them must be verified for the same risk of missing a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionkit.llm.common import join_hashes, let, plain_words, send_with_tasks, settled
from motionkit.llm.components import connected_components

send_with_tasks(__name__)

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 24 bands of 5 registers: a pair at similarity 0.8 misses all bands with probability 7e-5.
BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS
#: Sketches that agree in fewer registers than this share are not verified: for a pair at
#: similarity 0.8, that is more than four standard deviations below what is expected.
SKETCH_FLOOR = 0.64
#: Finer sketches for the rest of the buckets; their floor is as safe, at more than four standard deviations.
FINE_REGISTERS, FINE_FLOOR = 3 * REGISTERS, 0.7
#: How far apart in a sorted bucket two texts are compared.
REACH = 32
#: Texts in a block, about, where the rest of a bucket is compared block by block.
BLOCK = 256
#: Shingles that are sketched at a time, which bounds a task's memory.
CHUNK = 1_000_000


def text_id(text: Column) -> Column:
    return F.md5(F.coalesce(text, F.lit("")))


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words; a shorter text is one shingle, an empty one has none."""
    def runs(words: Column) -> Column:
        five = let(join_hashes(words, 1), lambda two: let(join_hashes(two, 2), lambda four: F.zip_with(
            F.slice(four, F.lit(1), F.greatest(F.size(four) - 1, F.lit(0))),
            F.slice(words, F.lit(SHINGLE_WORDS), F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(0))),
            lambda a, b: F.xxhash64(a, b))))
        return F.when(F.size(words) >= SHINGLE_WORDS, five).when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(
            F.array().cast("array<bigint>"))
    return let(plain_words(text), runs)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sketch(hashes: np.ndarray, owner: np.ndarray, n_texts: int, weights: np.ndarray | None = None,
           registers: int = REGISTERS) -> np.ndarray:
    """Sketch many texts at once: ``hashes[i]`` is a shingle of text ``owner[i]``.

    Returns one row of ``registers`` 32-bit shingle marks for each text. A register holds
    the earliest arrival time and the mark of its shingle in one integer, so keeping the
    least integer keeps both. A text without shingles has all registers at the maximum.
    """
    first = np.full(n_texts * registers, np.iinfo(np.uint64).max, np.uint64)
    latest = np.zeros(n_texts, np.uint64)
    hashes = hashes.view(np.uint64)
    time = np.zeros(len(hashes), np.float32)
    arrival = np.uint64(0)
    with np.errstate(over="ignore"):
        while len(hashes):
            arrival += np.uint64(0x9E3779B97F4A7C15)
            random = _mix(hashes + arrival)
            step = -np.log((np.float32(0.5) + (random >> np.uint64(40)).astype(np.float32)) / np.float32(1 << 24))
            time = time + (step if weights is None else (step / weights).astype(np.float32))
            register = owner * registers + ((random & np.uint64(0xFFFFFF)) % np.uint64(registers)).astype(np.int64)
            value = (time.view(np.uint32).astype(np.uint64) << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))
            np.minimum.at(first, register, value)
            open_texts = np.flatnonzero(np.bincount(owner, minlength=n_texts))
            latest[open_texts] = first.reshape(n_texts, registers)[open_texts].max(axis=1) >> np.uint64(32)
            going = time.view(np.uint32) < latest[owner]
            hashes, owner, time = hashes[going], owner[going], time[going]
            weights = None if weights is None else weights[going]
    return (first & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(n_texts, registers)


def _band_keys(marks: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each sketch."""
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(marks), 1))
    with np.errstate(over="ignore"):
        for row in range(ROWS):
            keys = _mix(keys * np.uint64(0x9E3779B97F4A7C15) + marks[:, row::ROWS])
    return keys.view(np.int64)


def _sketch_parts(batches: Iterator[pa.RecordBatch], registers: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and sketches of a bounded number of shingles at a time."""
    for batch in batches:
        column = batch.column("shingles")
        ends = column.offsets.to_numpy().astype(np.int64)
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + CHUNK, side="right")) - 1)
            part = column.values.to_numpy(zero_copy_only=False)[ends[start] : ends[stop]]
            owner = np.repeat(np.arange(stop - start), np.diff(ends[start : stop + 1]))
            yield batch.column("id").slice(start, stop - start), sketch(part, owner, stop - start, registers=registers)
            start = stop


def _last_bytes(marks: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in marks.astype(np.uint8)], pa.binary())


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, marks in _sketch_parts(batches, REGISTERS):
        buckets = pa.array(list(_band_keys(marks)), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([ids, buckets, _last_bytes(marks)], ["id", "buckets", "marks"])


def _fine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, marks in _sketch_parts(batches, FINE_REGISTERS):
        yield pa.RecordBatch.from_arrays([ids, _last_bytes(marks)], ["id", "marks"])


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """One row per text and band that it shares with another text: ``bucket``, ``id``, ``buckets`` (all
    that the text is in) and ``marks``, turned so that the band comes first.

    Nearly all buckets hold one text. Only keys and ids are shuffled to find the others.
    """
    placed = sketches.select("id", F.posexplode("buckets").alias("band", "bucket"))
    shared = settled(placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket"), "shared-buckets")
    members = settled(placed.join(shared, "bucket", "left_semi"), "bucket-members").join(sketches, "id")
    turned = F.concat(F.expr(f"substring(marks, band * {ROWS} + 1)"), F.expr(f"substring(marks, 1, band * {ROWS})"))
    return settled(members.select("id", "bucket", "buckets", turned.alias("marks")), "marked-members")


def _nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each text with the most similar one of another class near it, on either side.

    The rows come sorted by bucket and marks; the last REACH rows of a batch are kept for the next.
    """
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        held = table.slice(max(0, table.num_rows - REACH))
        bucket = table["bucket"].to_numpy()
        root = table["root"].combine_chunks().dictionary_encode().indices.to_numpy()
        marks = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint8).reshape(-1, REGISTERS)
        n = len(bucket)
        likeness, partner = np.zeros((2, n), np.float32), np.full((2, n), -1)
        at = np.arange(n)
        for lag in range(1, REACH + 1):
            at = at[at + lag < n]
            at = at[bucket[at] == bucket[at + lag]]
            if not len(at):
                break
            pairs = at[root[at] != root[at + lag]]
            for part in np.array_split(pairs, len(pairs) // 100_000 + 1):
                share = (marks[part] == marks[part + lag]).mean(axis=1, dtype=np.float32)
                for side, one, other in ((0, part, part + lag), (1, part + lag, part)):
                    better = share > likeness[side, one]
                    likeness[side, one[better]] = share[better]
                    partner[side, one[better]] = other[better]
        side, one = np.nonzero(likeness >= SKETCH_FLOOR)
        ids = table["id"].combine_chunks()
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(one)), ids.take(pa.array(partner[side, one]))], ["a", "b"])


def _near_in_order(labelled: DataFrame) -> DataFrame:
    """Candidates (``a``, ``b``) among neighbours in the sorted buckets."""
    spread = labelled.drop("buckets").repartitionByRange("bucket", "marks", "id").sortWithinPartitions("bucket", "marks", "id")
    return spread.mapInArrow(_nearest, "a string, b string")


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All pairs between two blocks (``some``, ``others``) that differ in class and agree in enough registers.

    Texts that share several buckets are paired in the first of them only, and once if neither is
    in the largest class, ``main``.
    """
    def unpack(block: pa.StructArray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        marks = np.frombuffer(b"".join(block.field("marks").to_pylist()), np.uint8).reshape(-1, FINE_REGISTERS)
        buckets = block.field("buckets").flatten().to_numpy().reshape(len(marks), -1)
        return np.array(block.field("id").to_pylist(), np.bytes_), block.field("root").to_numpy(zero_copy_only=False), marks, buckets

    for batch in batches:
        left, right = [], []
        for bucket, main, some, others in zip(*(batch.column(c).to_pylist() for c in ("bucket", "main")),
                                              batch.column("some"), batch.column("others")):
            (ids, roots, marks, buckets), (other_ids, other_roots, other_marks, other_buckets) = unpack(some.values), unpack(others.values)
            for row in range(len(ids)):
                alike = (other_marks == marks[row]).mean(axis=1, dtype=np.float32) >= FINE_FLOOR
                once = (other_roots == main) | (other_ids > ids[row])
                partners = np.flatnonzero(alike & once & (other_roots != roots[row]))
                first = (other_buckets[partners] == buckets[row]).argmax(axis=1)
                partners = partners[buckets[row][first] == bucket]
                left.append(np.full(len(partners), ids[row]))
                right.append(other_ids[partners])
        if left:
            pairs = [pa.array(np.concatenate(side).astype(str), pa.string()) for side in (left, right)]
            yield pa.RecordBatch.from_arrays(pairs, ["a", "b"])


def _rest_of_buckets(labelled: DataFrame, sets: DataFrame) -> DataFrame:
    """Candidates (``a``, ``b``) between the classes that share a bucket; ``sets`` has the shingles of each id.

    Texts of a bucket's largest class are not compared with each other, so a large group
    of copies costs one pass for each block of texts that are not in it.
    """
    classes = labelled.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    mixed = classes.groupBy("bucket").agg(F.sum("n").alias("size"), F.max(F.struct("n", "root")).alias("largest"))
    mixed = settled(mixed.where("size > largest.n").select("bucket", "size", F.col("largest.root").alias("main")), "mixed-buckets")
    rows = labelled.drop("marks").join(mixed, "bucket").withColumn("blocks", F.ceil(F.col("size") / BLOCK))
    fine = sets.join(rows.select("id").distinct(), "id", "left_semi").mapInArrow(_fine_batches, "id string, marks binary")
    rows = rows.join(settled(fine, "fine-sketches"), "id")

    def blocks(part: DataFrame, name: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), "blocks").alias("block")
        return part.groupBy("bucket", "main", "blocks", block).agg(F.collect_list(F.struct("id", "root", "marks", "buckets")).alias(name))

    # each block of texts outside the largest class meets each block of its bucket, in a task of its own
    some = blocks(rows.where("root != main"), "some").select("bucket", "main", "some", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    met = some.join(blocks(rows, "others").drop("main"), ["bucket", "block"])
    return met.select("bucket", "main", "some", "others").mapInArrow(_compare_blocks, "a string, b string")


def link_texts(docs: DataFrame) -> DataFrame:
    """(``id``, ``root``): the class of every text that is similar to a different text.

    ``docs`` has ``text``. Texts without words equal only themselves. Classes are the
    connected components of pairs with a Jaccard similarity of at least 0.8.
    """
    rows = docs.select(text_id(docs["text"]).alias("id"), shingles(docs["text"]).alias("shingles"))
    sketched = rows.where(F.size("shingles") > 0).mapInArrow(
        _sketch_batches, "id string, buckets array<bigint>, marks binary")
    sketches = sketched.groupBy("id").agg(F.min(F.struct("marks", "buckets")).alias("sketch"))
    members = _bucket_members(settled(sketches.select("id", "sketch.*"), "sketches"))

    in_buckets = members.select("id").distinct()
    sets = docs.select(text_id(docs["text"]).alias("id"), docs["text"].alias("text")).join(in_buckets, "id", "left_semi")
    sets = settled(sets.groupBy("id").agg(F.min("text").alias("text"))
                   .select("id", F.array_distinct(shingles(F.col("text"))).alias("shingles")), "shingle-sets")

    left, right = sets.toDF("a", "a_set"), sets.toDF("b", "b_set")
    common = F.size(F.array_intersect("a_set", "b_set"))
    similar = common >= SIMILARITY * (F.size("a_set") + F.size("b_set") - common)

    spark = docs.sparkSession
    classes = spark.createDataFrame([], "id string, root string")
    links = tested = spark.createDataFrame([], "a string, b string")
    searches = [_near_in_order, lambda rows: _rest_of_buckets(rows, sets)]
    while searches:
        labelled = members.join(classes, "id", "left").withColumn("root", F.coalesce("root", "id"))
        found = searches[0](labelled)
        pairs = found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        pairs = settled(pairs.join(tested, ["a", "b"], "left_anti"), "candidate-pairs")
        new = settled(pairs.join(left, "a").join(right, "b").where(similar).select("a", "b"), "links")
        added = not new.isEmpty()
        if added:
            links, tested = links.unionByName(new), tested.unionByName(pairs)
            classes = settled(connected_components(links), "classes")
        if not added or len(searches) == 1:  # the rest is complete after one pass
            searches = searches[1:]
    return classes


def classify(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_id`` and ``root`` of every row; equal texts have equal roots."""
    classes = link_texts(docs).withColumnRenamed("id", "class_text")
    rows = docs.select("doc_id", text_id(docs["text"]).alias("text_id"))
    joined = rows.join(classes, F.col("text_id") == F.col("class_text"), "left")
    return joined.select("doc_id", "text_id", F.coalesce("root", "text_id").alias("root"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its class, named by its least document id, and the class's size."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    rows = settled(classify(docs), "classified")
    named = rows.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return rows.join(named, "root").select("doc_id", "class_id", "class_size")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the least id, with all its columns.

    Rows that agree in id and text are one document; which of them stays is arbitrary.
    """
    rows = classify(docs.select("doc_id", "text"))
    first = rows.groupBy("root").agg(F.min(F.struct("doc_id", "text_id")).alias("first"))
    same = rows.groupBy("doc_id", "text_id").agg(F.count("*").alias("times"))
    winners = same.join(first, F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_id") == F.col("first.text_id")))
    winners = settled(winners.select(F.struct(F.col("doc_id").alias("doc"), F.col("text_id").alias("text"), "times").alias("_kept")),
                      "kept-documents")
    on = docs["doc_id"].eqNullSafe(winners["_kept.doc"]) & (text_id(docs["text"]) == winners["_kept.text"])
    single = docs.join(winners.where("_kept.times = 1"), on, "left_semi")
    repeated = docs.join(winners.where("_kept.times > 1"), on).dropDuplicates(["_kept"]).drop("_kept")
    return single.unionByName(repeated)
