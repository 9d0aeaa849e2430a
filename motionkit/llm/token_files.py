"""Token ids as Parquet: one list column, in document order, readable in part.

Documents are range-partitioned and sorted by id, encoded, and written once. The token
lists are dictionary-encoded (two bytes an id for vocabularies of this size), the ids and
places delta-encoded. Small row groups and pages with indexes let a reader fetch a range
of documents, or only their lengths, without reading the other tokens.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from motionkit.functions.checkpoints import new_workspace
from motionkit.llm.common import send_with_tasks

send_with_tasks(__name__)

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
MARK = "\x01"
WORDS_A_CALL = 1000
#: A Latin letter and the full stop or comma after it. Letters that normalisation can take
#: apart are left out, as their last part may join the full stop.
LETTER_THEN_STOP = r"([A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{17F}])([.,])"
FILE_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#place": "false",
}
#: Bytes of text that are encoded at a time, which bounds a task's memory.
CHUNK_BYTES = 6 << 20


def word_ends(tokenizer: Tokenizer) -> np.ndarray:
    """Which ids end a word; none where the vocabulary does not mark word ends."""
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if suffix:
        ends[[i for token, i in tokenizer.get_vocab(with_added_tokens=False).items() if token.endswith(suffix)]] = True
    return ends


def _encode_joined(tokenizer: Tokenizer, words: pa.Array, between: str) -> list[np.ndarray]:
    """Ids of many words in few calls, which saves most of the time and memory of separate calls."""
    calls = pa.array(np.append(np.arange(0, len(words), WORDS_A_CALL), len(words)), pa.int32())
    joined = pc.binary_join(pa.ListArray.from_arrays(calls, words), between).to_pylist()
    # One call at a time: what the tokenizer returns takes many times the memory of the ids.
    return [np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32) for text in joined]


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in a row, and how many each has.

    A control character stands between the words, one id of its own that shows where each ends.
    """
    mark = tokenizer.encode(MARK, add_special_tokens=False).ids
    if len(mark) == 1 and not pc.any(pc.match_substring(words, MARK)).as_py():
        ids = np.concatenate([part for found in _encode_joined(tokenizer, words, f" {MARK} ") for part in (found, mark)] or [[]])
        ends = np.flatnonzero(ids == mark[0])
        return ids[ids != mark[0]].astype(np.int32), np.diff(ends, prepend=-1) - 1
    single = [e.ids for e in tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
    lengths = np.array([len(ids) for ids in single])
    return np.fromiter((i for ids in single for i in ids), np.int32, lengths.sum()), lengths


def _encode_distinct(tokenizer: Tokenizer, words: pa.Array, ends_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`_encode_words`; words of letters alone need no marks if their last ids show it."""
    letters = pc.match_substring_regex(words, r"^\p{L}+$")
    plain = words.filter(letters)
    ids = np.concatenate([*_encode_joined(tokenizer, plain, " "), np.empty(0, np.int32)])
    ends = np.flatnonzero(ends_word[ids])
    if len(ends) != len(plain):  # a letter that the tokenizer takes apart, or no marked word ends
        return _encode_words(tokenizer, words)
    others, other_lengths = _encode_words(tokenizer, words.filter(pc.invert(letters)))
    place = np.argsort(np.concatenate([np.flatnonzero(letters), np.flatnonzero(pc.invert(letters))]))
    lengths = np.concatenate([np.diff(ends, prepend=-1), other_lengths]).astype(np.int64)
    return _spread(np.concatenate([ids, others]), lengths, place)[0], lengths[place]


def _spread(ids: np.ndarray, lengths: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of ``units`` in a row, and where each one's begin, the end included."""
    count = lengths[units]
    before = np.concatenate(([0], np.cumsum(count)))
    starts = np.cumsum(lengths) - lengths
    return ids[np.repeat(starts[units] - before[:-1], count) + np.arange(before[-1])], before


def encode_texts(tokenizer: Tokenizer, texts: pa.Array, end_id: int, ends_word: np.ndarray | None = None) -> pa.ListArray:
    """Ids of each text and ``end_id``, as the tokenizer gives for the whole text.

    The tokenizer drops white space, never merges across it, nor a Latin letter with the full
    stop or comma after it. So each distinct word is encoded once, without these, and its ids are
    copied to where it stands. ``ends_word`` is what :func:`word_ends` gives, for repeated calls.
    """
    ends_word = word_ends(tokenizer) if ends_word is None else ends_word
    words = pc.ascii_split_whitespace(texts)
    coded = words.values.dictionary_encode()
    parts = pc.split_pattern(pc.replace_substring_regex(coded.dictionary, LETTER_THEN_STOP, r"\1 \2"), " ")
    pieces = parts.values.dictionary_encode()
    ids, before = _spread(*_encode_distinct(tokenizer, pieces.dictionary, ends_word), pieces.indices.to_numpy())
    lengths = np.diff(before[parts.offsets.to_numpy()])

    ids, before = _spread(ids, lengths, coded.indices.to_numpy())
    text_ends = before[words.offsets.to_numpy()]
    out = np.full(before[-1] + len(texts), end_id, np.int32)
    out[np.arange(before[-1]) + np.repeat(np.arange(len(texts)), np.diff(text_ends))] = ids
    return pa.ListArray.from_arrays(pa.array((text_ends + np.arange(len(texts) + 1)).astype(np.int32)), pa.array(out))


def _encoder(model: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(model)
        ends_word = word_ends(tokenizer)
        for batch in batches:
            size = np.cumsum(pc.binary_length(batch.column("text")).to_numpy())
            start = 0
            while start < batch.num_rows:
                done = size[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(size, done + CHUNK_BYTES, side="right")))
                part = batch.slice(start, stop - start)
                tokens = encode_texts(tokenizer, part.column("text"), end_id, ends_word)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("place"), tokens], ["doc_id", "place", "tokens"])
                start = stop
    return encode


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Write ``doc_id``, ``place`` and ``tokens`` of every row to ``path``, in ascending ``doc_id`` order.

    ``place`` orders all rows: file number, then row. ``vocabulary`` is a local file of the
    tokenizers library; its content travels with the tasks. A null text gives only
    ``end_id``; null ids come first; rows with equal ids are ordered by text.
    """
    with open(vocabulary, encoding="utf-8") as file:
        model = file.read()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    placed = ordered.select("doc_id", F.monotonically_increasing_id().alias("place"), "text")
    placed.mapInArrow(_encoder(model, end_id), "doc_id long, place long, tokens array<int>").write.options(**FILE_OPTIONS).parquet(path)


def read_tokens(spark: SparkSession, path: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """The token rows with ids from ``first`` to ``last``; page statistics skip the others."""
    rows = spark.read.schema("doc_id long, place long, tokens array<int>").parquet(path)
    if first is not None:
        rows = rows.where(F.col("doc_id") >= first)
    if last is not None:
        rows = rows.where(F.col("doc_id") <= last)
    return rows


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column("tokens")
        ends = tokens.offsets.to_numpy()
        raw = memoryview(tokens.values.to_numpy().astype("<u4")).cast("B")
        sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("place"), pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
            ["doc_id", "place", "n_tokens", "ids_crc32"])


def token_index(tokens: DataFrame) -> DataFrame:
    """For every row where its ids start in the whole sequence, how many they are, and their CRC-32.

    Running sums are per file; files are joined with the sum of those before them.
    """
    rows = tokens.mapInArrow(_checksums, "doc_id long, place long, n_tokens long, ids_crc32 long")
    rows = rows.withColumn("file", F.shiftright("place", 33))
    earlier = Window.orderBy("f").rowsBetween(Window.unboundedPreceding, -1)
    files = tokens.groupBy(F.shiftright("place", 33).alias("f")).agg(F.sum(F.size("tokens")).alias("n"))
    files = files.select("f", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    running = rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    return running.join(files, F.col("file") == F.col("f")).select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokens of all documents, then index them from the files.

    The vocabulary is taken from the folder that TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = new_workspace(spark, "tokens")
    write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return token_index(read_tokens(spark, path))
